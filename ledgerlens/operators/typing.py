"""Typing raw text cells into dates and decimals, with a quarantine.

A raw row is typed in one projection. Each typed field either parses, is
missing (NULL or blank, giving NULL), or holds other text. A row with any
other text is not output; it goes to the quarantine with its raw values and
a reason naming every offending raw column. Typed rows plus quarantined rows
always equal the input rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import serial_to_date
from ledgerlens.functions.text import parse_stripped_decimal, strip_cell


@dataclass(frozen=True)
class Field:
    """One typed output column read from one raw text column.

    ``parse`` maps the raw text, already stripped of surrounding white space,
    to the typed value (NULL when it does not parse). When ``required`` is
    true a missing cell is also quarantined.
    """

    name: str
    source: str
    parse: Callable[[Column], Column]
    required: bool = False


def decimal_field(name: str, source: str, precision: int, scale: int) -> Field:
    """A plain-decimal text column rounded half away from zero to ``scale`` places."""
    return Field(name, source, lambda s: parse_stripped_decimal(s, precision, scale))


def serial_field(name: str, source: str, required: bool = False, then: Callable[[Column], Column] | None = None) -> Field:
    """A day-serial text column (stripped digits only, at most 9999-12-31) as a date.

    ``then`` moves the label date to the period end it stands for.
    """

    def parse(s: Column) -> Column:
        d = serial_to_date(s)
        return then(d) if then is not None else d

    return Field(name, source, parse, required)


@dataclass(frozen=True)
class Checked:
    """Rows that passed and rows that were set aside, both derived from one classified plan.

    ``classified`` holds every input row with a ``reason`` column that is
    empty for rows that pass. ``row_cols`` and ``quarantine_cols`` project
    it to the two outputs. ``accepted`` may give the passing rows by a shorter
    way, for readers who don't need the others.
    """

    classified: DataFrame
    row_cols: tuple
    quarantine_cols: tuple
    accepted: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        passed = self.classified.where(F.col("reason") == "") if self.accepted is None else self.accepted
        return passed.select(*self.row_cols)

    @property
    def quarantine(self) -> DataFrame:
        return self.classified.where(F.col("reason") != "").select(*self.quarantine_cols)

    def with_rows(self, *cols) -> "Checked":
        """The same classification with a different projection of the passing rows."""
        return Checked(self.classified, tuple(cols), self.quarantine_cols, self.accepted)


def type_fields(
    df: DataFrame, fields: list[Field], keep: list[str] | None = None, carry: list[str] | None = None
) -> Checked:
    """Type ``fields`` of ``df`` and quarantine rows with unparseable cells.

    ``keep`` columns are copied to both outputs and ``carry`` raw columns to
    the quarantine only. Typed rows hold ``keep``
    and the typed fields; the quarantine holds ``keep``, every raw source
    column as written and ``reason``. Both come from one projection, so the
    raw table is scanned once per output and never shuffled.
    """
    keep = keep or []
    raw_cols = list(dict.fromkeys([*(carry or []), *(f.source for f in fields)]))
    sources = list(dict.fromkeys(f.source for f in fields))
    stripped = df.select(
        *[F.col(c) for c in keep],
        *[F.col(c).alias(f"_raw_{c}") for c in raw_cols],
        *[strip_cell(c).alias(f"_s_{c}") for c in sources],
    )
    typed = {f.name: f.parse(F.col(f"_s_{f.source}")) for f in fields}
    bad = []
    for f in fields:
        offending = typed[f.name].isNull()
        if not f.required:
            s = F.col(f"_s_{f.source}")
            offending = offending & s.isNotNull() & (s != F.lit(""))
        bad.append(F.when(offending, F.lit(f"invalid {f.source}")))
    classified = stripped.select(
        *[F.col(c) for c in keep],
        *[F.col(f"_raw_{c}") for c in raw_cols],
        *[v.alias(n) for n, v in typed.items()],
        F.concat_ws("; ", *bad).alias("reason"),
    )
    return Checked(
        classified,
        (*keep, *typed),
        (*keep, *[F.col(f"_raw_{c}").alias(c) for c in raw_cols], "reason"),
    )

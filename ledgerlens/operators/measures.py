"""Period-aware measures over an entity-by-period fact.

Balances add across entities at one date and never across dates, so every
measure first totals the selected rows per group and date, then reads the
group's own latest date (its *endpoint*). A prior period is looked up by
exact date on those totals, never with ``lag``, which would be wrong across
gaps. Ratios are ratios of sums, never means of ratios.

All functions reduce the fact to one row per group and date before any
join, so the joins and windows here run over aggregated rows, not fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import months_before


def select_rows(
    fact: DataFrame,
    banks: list[str] | None = None,
    first=None,
    last=None,
    entity_col: str = "bank_code",
    date_col: str = "report_date",
) -> DataFrame:
    """Fact rows inside a selection: listed entities and a date range, both optional."""
    out = fact
    if banks is not None:
        out = out.where(F.col(entity_col).isin(list(banks)))
    if first is not None:
        out = out.where(F.col(date_col) >= F.lit(first))
    if last is not None:
        out = out.where(F.col(date_col) <= F.lit(last))
    return out


def period_totals(
    fact: DataFrame, sums: dict[str, Column | str], by: list[str], date_col: str = "report_date"
) -> DataFrame:
    """Sums per group and date; groups with no rows do not appear."""
    return fact.groupBy(*by, date_col).agg(*[F.sum(c).alias(name) for name, c in sums.items()])


def latest_per_group(totals: DataFrame, values: list[str], by: list[str], date_col: str = "report_date") -> DataFrame:
    """The row of each group at its latest date.

    With ``by`` empty the result is one row, holding NULLs when ``totals``
    is empty, as a card showing an empty selection does.
    """
    packed = F.max_by(F.struct(F.col(date_col), *[F.col(v) for v in values]), F.col(date_col)).alias("_e")
    return totals.groupBy(*by).agg(packed).select(*by, *[F.col(f"_e.{c}").alias(c) for c in [date_col, *values]])


def with_prior(
    totals: DataFrame,
    values: list[str],
    by: list[str],
    months: int,
    date_col: str = "report_date",
    prior_totals: DataFrame | None = None,
) -> DataFrame:
    """Attach ``prior_date`` and ``prior_<value>`` from the same group exactly ``months`` earlier.

    ``prior_date`` is the month end ``months`` months before (2021-02-28
    gives 2020-02-29). ``prior_totals`` defaults to ``totals``; passing the
    totals of a wider date selection reads the prior period from outside the
    current one. A missing prior gives NULLs; group keys match NULL-safely.
    """
    prior_totals = totals if prior_totals is None else prior_totals
    cur = totals.withColumn("prior_date", months_before(date_col, months))
    prior = prior_totals.select(
        *[F.col(b).alias(f"_p_{b}") for b in by],
        F.col(date_col).alias("_p_date"),
        *[F.col(v).alias(f"prior_{v}") for v in values],
    )
    cond = cur["prior_date"] == prior["_p_date"]
    for b in by:
        cond = cond & cur[b].eqNullSafe(prior[f"_p_{b}"])
    return cur.join(prior, cond, "left").drop("_p_date", *[f"_p_{b}" for b in by])


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating-point ratio; NULL for a zero or missing denominator."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def growth(current: Column | str, prior: Column | str) -> Column:
    """(current - prior) / prior on exact values; NULL when prior is missing or 0."""
    cur = F.col(current) if isinstance(current, str) else current
    pri = F.col(prior) if isinstance(prior, str) else prior
    return ratio(cur - pri, pri)


def scaled(c: Column | str, divisor: float) -> Column:
    """Value as floating point divided by ``divisor`` (1000 for millions to billions)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double") / F.lit(float(divisor))

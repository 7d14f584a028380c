"""General audits of text tables, calendars and keys.

Audits return small DataFrames of counts and change no data. Each is built
so that the raw rows are read once and reduced map-side: counts that share
a scan share one aggregate, and per-period checks first reduce to one row
per (group, period) before the per-group aggregate, so a group holding a
large share of the rows costs one partial count per task, not one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import is_month_end, month_index, quarter_index, serial_to_date
from ledgerlens.functions.text import is_missing, is_number_text, strip_cell

PERIOD_INDEX = {"month": month_index, "quarter": quarter_index}


# Cell classes of a numeric profile.
MISSING, UNPARSEABLE, NEGATIVE, ZERO, POSITIVE = range(5)


def cell_class(c: Column | str, stripped: bool = False) -> Column:
    """The class of a text cell: missing, unparseable, negative, zero or positive.

    With ``stripped`` the input is text already stripped of surrounding white space.
    """
    s = (F.col(c) if isinstance(c, str) else c) if stripped else strip_cell(c)
    value = s.try_cast("double")
    return (
        F.when(s.isNull() | (s == F.lit("")), F.lit(MISSING))
        .when(~F.coalesce(s.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), F.lit(False)), F.lit(UNPARSEABLE))
        .when(value < 0, F.lit(NEGATIVE))
        .when(value == 0, F.lit(ZERO))
        .otherwise(F.lit(POSITIVE))
        .cast("tinyint")
    )


def numeric_profile(df: DataFrame, columns: list[str], metric_col: str = "metric") -> DataFrame:
    """Per text column: rows checked and missing, unparseable, negative and zero cells.

    Missing cells are NULL or blank after stripping; other cells parse when
    they are plain decimal text with an optional sign. Each cell is
    stripped once and classified once in projections; one aggregate then counts the classes
    of all columns, and its single row is unpivoted afterwards, so the rows
    are never multiplied by the number of columns.
    """
    stripped = df.select(*[strip_cell(c).alias(f"_s{i}") for i, c in enumerate(columns)])
    classes = stripped.select(*[cell_class(f"_s{i}", stripped=True).alias(f"_k{i}") for i in range(len(columns))])
    aggs = []
    for i, c in enumerate(columns):
        k = F.col(f"_k{i}")
        aggs.append(
            F.struct(
                F.lit(c).alias(metric_col),
                F.count(F.lit(1)).alias("rows_checked"),
                F.count_if(k == MISSING).alias("missing_count"),
                F.count_if(k == UNPARSEABLE).alias("cast_fail_count"),
                F.count_if(k == NEGATIVE).alias("negative_count"),
                F.count_if(k == ZERO).alias("zero_count"),
            ).alias(f"_p{i}")
        )
    one_row = classes.agg(*aggs)
    return one_row.select(F.inline(F.array(*[F.col(f"_p{i}") for i in range(len(columns))])))


def bounded_serial_date(text: Column | str) -> Column:
    """The audit date rule: ASCII digits only, no white space, at most 9999-12-31."""
    return serial_to_date(text)


def calendar_audit(
    df: DataFrame,
    date_text: str,
    by: list[str] | None = None,
    frequency: str = "month",
    label_ok=is_month_end,
    expected_first: _dt.date | None = None,
    expected_last: _dt.date | None = None,
) -> DataFrame:
    """Calendar health per group: invalid dates, wrong labels, repeated periods, gaps, endpoints.

    ``row_count``, ``invalid_date_count`` (text failing the audit date rule,
    NULL included), ``wrong_label_count`` (valid dates failing
    ``label_ok``), ``distinct_<frequency>s``, ``duplicate_<frequency>_count``
    (periods holding more than one valid row), ``first_date``,
    ``last_date``, ``gap_count`` (periods spanned minus distinct periods,
    NULL without valid dates) and, when expected endpoints are given,
    ``endpoint_mismatch``. With ``by`` empty the result is one row, also for
    an empty table.
    """
    by = by or []
    d = bounded_serial_date(date_text)
    idx = PERIOD_INDEX[frequency]
    per_period = df.groupBy(*by, idx(d).alias("_period")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(d.isNull()).alias("_invalid"),
        F.count_if(~F.coalesce(label_ok(d), F.lit(True))).alias("_wrong"),
        F.count(d).alias("_valid"),
        F.min(d).alias("_first"),
        F.max(d).alias("_last"),
    )
    per_group = per_period.groupBy(*by).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_invalid"), F.lit(0)).cast("bigint").alias("invalid_date_count"),
        F.coalesce(F.sum("_wrong"), F.lit(0)).cast("bigint").alias("wrong_label_count"),
        F.count("_period").alias(f"distinct_{frequency}s"),
        F.count_if(F.col("_valid") > 1).alias(f"duplicate_{frequency}_count"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
    )
    span = idx(F.col("last_date")) - idx(F.col("first_date")) + 1
    out = per_group.withColumn("gap_count", (span - F.col(f"distinct_{frequency}s")).cast("bigint"))
    if expected_first is not None and expected_last is not None:
        out = out.withColumn(
            "endpoint_mismatch",
            (F.col("first_date") != F.lit(expected_first)) | (F.col("last_date") != F.lit(expected_last)),
        )
    return out


def duplicate_keys(df: DataFrame, keys: dict[str, Column], count_col: str = "duplicate_count") -> DataFrame:
    """Key groups holding more than one row, with their row count (NULL keys group together)."""
    return (
        df.groupBy(*[c.alias(n) for n, c in keys.items()])
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def counts_long(one_row: DataFrame, checks: list[str], name_col: str, value_col: str) -> DataFrame:
    """Unpivot a one-row table of counts into ``(name_col, value_col)`` rows."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias(name_col), F.col(c).cast("bigint").alias(value_col)) for c in checks]
    )
    return one_row.select(F.inline(pairs))


def pass_fail(ok: Column) -> Column:
    """'PASS' when ``ok`` is true, 'FAIL' when it is false or NULL."""
    return F.when(F.coalesce(ok, F.lit(False)), F.lit("PASS")).otherwise(F.lit("FAIL"))


def expectation_report(actual: DataFrame, expected: DataFrame, checks: list[str]) -> DataFrame:
    """PASS/FAIL rows from two one-row tables of counts with the same check columns.

    ``status`` is PASS only when the actual count equals the expected one,
    so a NULL actual fails. Both sides are unpivoted and joined on the check
    name, so only a handful of rows meet in the join.
    """
    a = counts_long(actual, checks, "check_name", "actual_count")
    e = counts_long(expected, checks, "check_name", "expected_count")
    out = a.join(e, "check_name", "full")
    return out.select(
        "check_name",
        "actual_count",
        "expected_count",
        pass_fail(F.col("actual_count") == F.col("expected_count")).alias("status"),
    )


def judged(one_row: DataFrame, expected: dict[str, Column | int]) -> DataFrame:
    """PASS/FAIL rows from one row of counts: each named column against its expected count, which may use other columns."""
    checks = [
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("actual_count"), (F.lit(n) if isinstance(n, int) else n).cast("bigint").alias("expected_count"))
        for name, n in expected.items()
    ]
    rows = one_row.select(F.inline(F.array(*checks)))
    return rows.withColumn("status", pass_fail(F.col("actual_count") == F.col("expected_count")))

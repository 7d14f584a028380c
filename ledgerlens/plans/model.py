"""The star schema: calendar, bank facts and macro facts.

Facts are loaded from staging under key, required-value and period-end
constraints; rejected rows are kept with reasons. Macro facts are aligned
to the bank facts' own dates by exact date match, never nearest date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import is_month_end, is_quarter_end, quarter_end
from ledgerlens.operators.combine import union_all
from ledgerlens.operators.constraints import enforce_constraints
from ledgerlens.operators.rollup import guarded_quarter_means
from ledgerlens.operators.typing import Checked
from ledgerlens.plans import columns as C

FACT_BANK_MONTHLY_COLUMNS = ["bank_code", "report_date", *C.BANK_MONTHLY_AMOUNTS]
FACT_BANK_QUARTERLY_COLUMNS = [
    "bank_code",
    "report_date",
    "entity_quarter_end",
    *C.BANK_QUARTERLY_AMOUNTS,
    *C.BANK_QUARTERLY_RATIOS,
    "capital_framework",
]
FACT_MACRO_MONTHLY_COLUMNS = ["report_date", *C.RATE_SERIES, *C.CPI_MONTHLY_SERIES]
FACT_MACRO_QUARTERLY_COLUMNS = ["report_date", *C.RATE_QUARTER_MEANS, *C.CPI_QUARTERLY_SERIES]


def calendar_columns(d: Column) -> dict[str, Column]:
    """The calendar's labels, sort keys and period ends of a date, by column name."""
    return {
        "calendar_year": F.year(d).cast("smallint"),
        "quarter_number": F.quarter(d).cast("tinyint"),
        "month_number": F.month(d).cast("tinyint"),
        "month_name": F.date_format(d, "MMMM"),
        "year_quarter": F.concat(F.year(d).cast("string"), F.lit(" Q"), F.quarter(d).cast("string")),
        "year_quarter_sort": (F.year(d) * 10 + F.quarter(d)).cast("int"),
        "year_month": F.date_format(d, "yyyy-MM"),
        "year_month_sort": (F.year(d) * 100 + F.month(d)).cast("int"),
        "month_end_date": F.last_day(d),
        "quarter_end_date": quarter_end(d),
        "is_month_end": is_month_end(d),
        "is_quarter_end": is_quarter_end(d),
    }


def dim_date(spark: SparkSession, first: _dt.date = C.CALENDAR_FIRST, last: _dt.date = C.CALENDAR_LAST) -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive, with calendar labels and flags."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("calendar_date")
    )
    return days.select("calendar_date", *[c.alias(name) for name, c in calendar_columns(F.col("calendar_date")).items()])


def dates_without_calendar(calendar: DataFrame, dated: dict[str, DataFrame]) -> DataFrame:
    """``table_name`` and ``report_date`` of every date in the tables that the calendar lacks."""
    days = calendar.select(F.col("calendar_date").alias("report_date"))
    dates = [df.where("report_date IS NOT NULL").select(F.lit(n).alias("table_name"), "report_date").distinct() for n, df in dated.items()]
    return union_all(dates).join(days, "report_date", "left_anti").select("table_name", "report_date")


def fact_bank_monthly(staged: DataFrame) -> Checked:
    """Monthly bank fact: every column required, month-end dates, unique (bank_code, report_date)."""
    checked = enforce_constraints(
        staged,
        key=["bank_code", "report_date"],
        required=FACT_BANK_MONTHLY_COLUMNS,
        checks={"not_month_end": is_month_end("report_date")},
    )
    return checked.with_rows(*FACT_BANK_MONTHLY_COLUMNS)


def fact_bank_quarterly(staged: DataFrame) -> Checked:
    """Quarterly capital fact: only liquidity ratios nullable, quarter-end dates, unique key."""
    required = [c for c in FACT_BANK_QUARTERLY_COLUMNS if c not in C.BANK_QUARTERLY_NULLABLE]
    checked = enforce_constraints(
        staged,
        key=["bank_code", "report_date"],
        required=required,
        checks={"not_quarter_end": is_quarter_end("report_date")},
    )
    return checked.with_rows(*FACT_BANK_QUARTERLY_COLUMNS)


def _single_match(df: DataFrame, values: list[str], prefix: str) -> DataFrame:
    """Per report_date: the number of rows and their values (meaningful only for one row)."""
    return df.groupBy("report_date").agg(
        F.count(F.lit(1)).alias(f"_{prefix}_rows"),
        *[F.first(c).alias(c) for c in values],
    )


def fact_macro_monthly(bank_fact: DataFrame, rates: DataFrame, cpi: DataFrame) -> Checked:
    """Rates and price index at each month end of the bank fact, matched by exact date.

    The spine is the bank fact's distinct dates: reducing to it before the
    joins keeps them at one row per month whatever the fact's size. A date
    with no rate row or a NULL rate is rejected as ``missing_rate``; a date
    matched by more than one rate or price row as ``duplicate_match``. A date
    without a price row keeps NULL price columns.
    """
    spine = bank_fact.select("report_date").distinct()
    rate_cols, cpi_cols = list(C.RATE_SERIES), list(C.CPI_MONTHLY_SERIES)
    joined = spine.join(_single_match(rates, rate_cols, "rate"), "report_date", "left").join(
        _single_match(cpi, cpi_cols, "cpi"), "report_date", "left"
    )
    missing_rate = F.col("_rate_rows").isNull()
    for c in rate_cols:
        missing_rate = missing_rate | ((F.col("_rate_rows") == 1) & F.col(c).isNull())
    duplicate = (F.col("_rate_rows") > 1) | (F.col("_cpi_rows") > 1)
    reason = F.concat_ws(
        ";",
        F.when(missing_rate, F.lit("missing_rate")),
        F.when(F.coalesce(duplicate, F.lit(False)), F.lit("duplicate_match")),
    )
    classified = joined.select(*FACT_MACRO_MONTHLY_COLUMNS, reason.alias("reason"))
    return Checked(classified, tuple(FACT_MACRO_MONTHLY_COLUMNS), (*FACT_MACRO_MONTHLY_COLUMNS, "reason"))


def fact_macro_quarterly(bank_fact: DataFrame, rates: DataFrame, cpi: DataFrame) -> Checked:
    """Guarded quarterly rate means and the quarterly price index at each bank quarter end.

    A quarter whose rate months are incomplete keeps NULL means. A date
    without exactly one price row holding both values is rejected as
    ``missing_cpi`` or ``duplicate_match``.
    """
    spine = bank_fact.select("report_date").distinct()
    means = guarded_quarter_means(rates, C.RATE_QUARTER_MEANS).select("report_date", *C.RATE_QUARTER_MEANS)
    cpi_cols = list(C.CPI_QUARTERLY_SERIES)
    joined = spine.join(means, "report_date", "left").join(_single_match(cpi, cpi_cols, "cpi"), "report_date", "left")
    missing = F.col("_cpi_rows").isNull()
    for c in cpi_cols:
        missing = missing | ((F.col("_cpi_rows") == 1) & F.col(c).isNull())
    reason = F.concat_ws(
        ";",
        F.when(missing, F.lit("missing_cpi")),
        F.when(F.col("_cpi_rows") > 1, F.lit("duplicate_match")),
    )
    classified = joined.select(*FACT_MACRO_QUARTERLY_COLUMNS, reason.alias("reason"))
    return Checked(classified, tuple(FACT_MACRO_QUARTERLY_COLUMNS), (*FACT_MACRO_QUARTERLY_COLUMNS, "reason"))

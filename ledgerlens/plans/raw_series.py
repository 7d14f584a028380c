"""Audits of the raw price indexes, rates and quarterly panel: cells, calendars and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import is_month_start, is_quarter_label, month_index, quarter_index, serial_to_date
from ledgerlens.functions.text import CELL_WHITESPACE, is_number_text, strip_cell
from ledgerlens.operators.audits import calendar_audit, numeric_profile
from ledgerlens.plans import columns as C
from ledgerlens.plans.detail import headers

CALENDAR_COUNTS = ["row_count", "invalid_date_count", "wrong_label_count", "distinct_periods", "duplicate_period_count"]


def numeric_profile_series(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Missing, unparseable, negative and zero cells of every column behind the named one, for each table."""
    out = None
    for name, (raw, last_key) in tables.items():
        values = raw.columns[raw.columns.index(last_key) + 1 :]
        profile = numeric_profile(raw, values).select(F.lit(name).alias("table_name"), "*")
        out = profile if out is None else out.unionByName(profile)
    return out


def _price_calendar(labels: DataFrame, by: list[str], frequency: str) -> DataFrame:
    label_ok = is_month_start if frequency == "month" else is_quarter_label
    audit = calendar_audit(labels.withColumn("label", strip_cell("label")), "label", by=by, frequency=frequency, label_ok=label_ok)
    names = {f"distinct_{frequency}s": "distinct_periods", f"duplicate_{frequency}_count": "duplicate_period_count"}
    return audit.withColumnsRenamed(names)


def calendar_audit_price(cpi_monthly: DataFrame, cpi_quarterly: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Calendar health of the monthly index, the quarterly index and every detail sheet with a header row.

    Months are labelled by their first day, quarters by day 1 of their last
    month. Without any valid date a quarterly source has one gap, as its
    history is missing; a header without rows below counts as such a source.
    """
    monthly = _price_calendar(cpi_monthly.select(F.col("period_raw").alias("label")), [], "month")
    quarterly = _price_calendar(cpi_quarterly.select(F.col("period_raw").alias("label")), [], "quarter")

    sheet = ["workbook", "sheet_name"]
    found = headers(sheet_rows).select(*[F.col(c).alias(f"_{c}") for c in sheet], "header_row")
    same_sheet = F.col("workbook").eqNullSafe(F.col("_workbook")) & F.col("sheet_name").eqNullSafe(F.col("_sheet_name"))
    first_cells = sheet_rows.select(*sheet, "row_number", F.try_element_at("cells", F.lit(1)).alias("label"))
    below = first_cells.join(found, same_sheet).where("row_number > header_row").select(*sheet, "label")
    audited = found.join(_price_calendar(below, sheet, "quarter"), same_sheet, "left")
    detail = audited.withColumns({c: F.coalesce(c, F.lit(0)) for c in CALENDAR_COUNTS}).drop(*sheet)
    detail = detail.withColumnsRenamed({f"_{c}": c for c in sheet})

    def shaped(df: DataFrame, source: str) -> DataFrame:
        gaps = F.col("gap_count") if source == "monthly" else F.coalesce("gap_count", F.lit(1))
        own = [F.col(c) if source == "detail" else F.lit(None).cast("string").alias(c) for c in sheet]
        counts = [F.col(c).cast("bigint").alias(c) for c in CALENDAR_COUNTS]
        return df.select(F.lit(source).alias("source"), *own, *counts, "first_date", "last_date", gaps.cast("bigint").alias("gap_count"))

    return shaped(monthly, "monthly").union(shaped(quarterly, "quarterly")).union(shaped(detail, "detail"))


def _coverage(scope: str, required: DataFrame, raw: DataFrame, period: Column, series: dict[str, str]) -> DataFrame:
    """Per metric of ``series``: how many ``required`` periods (distinct) have rows and numbers in ``raw``."""
    per_period = raw.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("matched"), *[F.count_if(is_number_text(c)).alias(name) for name, c in series.items()]
    )
    matched = required.join(per_period, "period", "left")

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    rows = [
        F.struct(
            F.lit(scope).alias("scope"),
            F.lit(name).alias("metric"),
            F.count(F.lit(1)).alias("required_periods"),
            total("matched").alias("matched_rows"),
            total(name).alias("numeric_rows"),
            F.count_if(F.coalesce(name, F.lit(0)) == 0).alias("unavailable_periods"),
        )
        for name in series
    ]
    return matched.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def price_coverage_bank_periods(bank_monthly: DataFrame, bank_quarterly: DataFrame, cpi_monthly: DataFrame, cpi_quarterly: DataFrame) -> DataFrame:
    """How far the published price indexes cover the months and quarters of the staged bank panels."""

    def periods(df: DataFrame, index) -> DataFrame:
        return df.where("report_date IS NOT NULL").select(index("report_date").alias("period")).distinct()

    months, quarters = periods(bank_monthly, month_index), periods(bank_quarterly, quarter_index)
    quarter_months = quarters.select(F.explode(F.array(*[F.col("period") * 3 + k for k in range(3)])).alias("period"))
    day = serial_to_date("period_raw", strip=CELL_WHITESPACE)
    by_quarter = F.when(is_quarter_label(day), quarter_index(day))
    return (
        _coverage("bank_months", months, cpi_monthly, month_index(day), C.CPI_MONTHLY_SERIES)
        .union(_coverage("quarter_months", quarter_months, cpi_monthly, month_index(day), C.CPI_MONTHLY_SERIES))
        .union(_coverage("bank_quarters", quarters, cpi_quarterly, by_quarter, C.CPI_QUARTERLY_SERIES))
    )

"""Acceptance suites: each check compares an actual with an expected count and passes or fails."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import is_month_end, is_quarter_end, month_index, quarter_index, regime_label
from ledgerlens.functions.text import is_missing, parse_decimal
from ledgerlens.operators.audits import expectation_report, judged, pass_fail
from ledgerlens.operators.combine import union_all
from ledgerlens.operators.reconcile import multiset_reconcile
from ledgerlens.operators.typing import Checked
from ledgerlens.plans import columns as C
from ledgerlens.plans.detail import CONTRIBUTION, DETAIL_LAST_QUARTER, DETAIL_QUARTERS
from ledgerlens.plans.model import calendar_columns

#: First month ends with a published annual and monthly change, and the one quarter without a change.
CPI_YOY_START = _dt.date(2025, 4, 30)
CPI_MOM_START = _dt.date(2024, 5, 31)
CPI_QOQ_NONE = _dt.date(1948, 9, 30)


def _true(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def _any(conditions: list[Column]) -> Column:
    return F.exists(F.array(*[_true(c) for c in conditions]), lambda x: x)


def _counted(df: DataFrame, keys: dict[str, Column], repeats: str, checks: dict[str, Column], **over_keys: Column) -> DataFrame:
    """One row: key groups of several rows as ``repeats``, the rows that meet each check, and aggregates over the keys.

    Rows are counted per key first, so that they are read and shuffled once. Keys have ``_`` before their names.
    """
    per_key = df.groupBy(*[c.alias(f"_{k}") for k, c in keys.items()]).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(_true(c)).alias(n) for n, c in checks.items()]
    )
    totals = [F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in checks]
    return per_key.agg(F.count_if(F.col("_rows") > 1).alias(repeats), *totals, *[c.alias(n) for n, c in over_keys.items()])


def _expected(df: DataFrame, counts: dict[str, Column | int]) -> DataFrame:
    """One row of expected counts: a number, or the rows of ``df`` that meet a condition."""
    return df.agg(*[(F.count_if(_true(c)) if isinstance(c, Column) else F.max(F.lit(c))).alias(n) for n, c in counts.items()]).na.fill(0)


def _index_suite(name: str, staged: DataFrame, raw: DataFrame, series: dict[str, str], filled: dict[str, Column]) -> DataFrame:
    """Checks of one staged index; ``filled`` says for each change column on which dates it must have a value."""
    monthly = name == "monthly"
    period = (month_index if monthly else quarter_index)("report_date")
    period_ok = (is_month_end if monthly else is_quarter_end)("report_date")
    dated = F.col("report_date").isNotNull()
    checks = {
        "missing_dates": ~dated,
        "wrong_period_ends": ~period_ok,
        "missing_index": F.col("cpi_index").isNull(),
        "nonpositive_index": F.col("cpi_index") <= 0,
    }
    expected: dict[str, Column | int] = dict.fromkeys(["duplicate_periods", "missing_periods", *checks], 0)
    for c, due in filled.items():
        cell = parse_decimal(series[c], 18, 6, signs="+-")
        checks |= {f"{c}_null_pattern": dated & (F.col(c).isNotNull() != due), f"{c}_missing": F.col(c).isNull(), f"{c}_negative": F.col(c) < 0, f"{c}_zero": F.col(c) == 0}
        expected |= {f"{c}_null_pattern": 0, f"{c}_missing": is_missing(series[c]), f"{c}_negative": cell < 0, f"{c}_zero": cell == 0}
    gaps = F.coalesce(F.max("_period") - F.min("_period") + 1 - F.count("_period"), F.lit(1))
    # Rows without a date are no period: each is a group of its own.
    keys = {"period": period, "undated": F.when(~dated, F.monotonically_increasing_id())}
    actual = _counted(staged, keys, "duplicate_periods", checks, missing_periods=gaps)
    return expectation_report(actual, _expected(raw, expected), list(expected)).select(F.lit(name).alias("table_name"), "*")


def price_index_acceptance(monthly: DataFrame, quarterly: DataFrame, monthly_raw: DataFrame, quarterly_raw: DataFrame) -> DataFrame:
    """Calendar, index and published changes of both staged price indexes, against rules and the raw cells."""
    day = F.col("report_date")
    by_month = {"cpi_yoy_pct": day >= F.lit(CPI_YOY_START), "cpi_mom_pct": day >= F.lit(CPI_MOM_START)}
    return _index_suite("monthly", monthly, monthly_raw, C.CPI_MONTHLY_SERIES, by_month).union(
        _index_suite("quarterly", quarterly, quarterly_raw, C.CPI_QUARTERLY_SERIES, {"cpi_qoq_pct": day != F.lit(CPI_QOQ_NONE)})
    )


def _capital_suite(layer: str, df: DataFrame) -> DataFrame:
    day, early = F.col("report_date"), F.col("report_date") < F.lit(C.LIQUIDITY_START)
    capital = [*C.BANK_QUARTERLY_AMOUNTS, *[c for c in C.BANK_QUARTERLY_RATIOS if c not in C.BANK_QUARTERLY_NULLABLE]]
    label = regime_label("report_date", C.CAPITAL_FRAMEWORK_CUTOFF, C.CAPITAL_FRAMEWORK_BEFORE, C.CAPITAL_FRAMEWORK_AFTER)
    zero = {
        "missing_key_rows": day.isNull() | F.col("entity_quarter_end").isNull(),
        "missing_capital_rows": _any([F.col(c).isNull() for c in capital]),
        "nonpositive_capital_rows": _any([F.col(c) <= 0 for c in capital]),
        "nonpositive_liquidity_rows": _any([F.col(c) <= 0 for c in C.BANK_QUARTERLY_NULLABLE]),
        "entity_date_mismatch_rows": ~day.eqNullSafe(F.col("entity_quarter_end")),
        "capital_framework_mismatch_rows": ~F.col("capital_framework").eqNullSafe(label),
        "unexpected_liquidity_pattern_rows": day.isNotNull() & _any([F.col(c).isNull() != early for c in ("lcr_ratio", "nsfr_ratio")]),
    }
    gaps = {f"{c.removesuffix('_ratio')}_missing_rows": F.col(c).isNull() for c in C.BANK_QUARTERLY_NULLABLE}
    keys = {"bank": F.col("bank_code"), "day": day}
    actual = _counted(df, keys, "duplicate_keys", zero | gaps)
    expected = dict.fromkeys(["duplicate_keys", *zero], 0) | {"lcr_missing_rows": early, "nsfr_missing_rows": early, "mlh_missing_rows": F.lit(True)}
    return expectation_report(actual, _expected(df, expected), list(expected)).select(F.lit(layer).alias("layer"), "*")


def capital_acceptance(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Keys, required values, value rules and liquidity gaps of the capital data, before and after the fact load."""
    return _capital_suite("stage", staged).union(_capital_suite("fact", fact))


#: Columns of the calendar that are judged together.
CALENDAR_CHECKS = {
    "date_attribute_mismatches": ["calendar_year", "quarter_number", "month_number"],
    "label_mismatches": ["month_name", "year_quarter", "year_month"],
    "sort_key_mismatches": ["year_quarter_sort", "year_month_sort"],
    "period_end_date_mismatches": ["month_end_date", "quarter_end_date"],
    "period_end_flag_mismatches": ["is_month_end", "is_quarter_end"],
}


def date_dimension_audit(calendar: DataFrame, first: _dt.date = C.CALENDAR_FIRST, last: _dt.date = C.CALENDAR_LAST) -> DataFrame:
    """Accept a calendar: its size, bounds and gaps, every derived column, and the number of period ends.

    The expected counts follow from ``first`` and ``last``. A NULL is counted
    as such and is no mismatch, except in the flags.
    """
    days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
    ends = [d for d in days if (d + _dt.timedelta(days=1)).day == 1]
    date = F.col("calendar_date")
    right = calendar_columns(date)

    def differs(c: str) -> Column:
        return ~F.col(c).eqNullSafe(right[c]) if c.startswith("is_") else F.col(c) != right[c]

    checks = {name: _any([differs(c) for c in columns]) for name, columns in CALENDAR_CHECKS.items()}
    checks["null_attribute_rows"] = _any([F.col(c).isNull() for c in ["calendar_date", *right]])
    checks |= {"month_end_rows": F.col("is_month_end"), "quarter_end_rows": F.col("is_quarter_end"), "leap_day_rows": (F.month(date) == 2) & (F.day(date) == 29)}
    per_date = calendar.groupBy(date).agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_true(c)).alias(n) for n, c in checks.items()])
    low, high = F.min(date), F.max(date)
    counts = per_date.agg(
        F.abs(F.coalesce(F.sum("_rows"), F.lit(0)) - len(days)).alias("row_count_difference"),
        F.count_if((F.col("_rows") > 1) & date.isNotNull()).alias("duplicate_date_keys"),
        F.coalesce(F.datediff(high, low) + 1 - F.count(date), F.lit(1)).alias("missing_dates_in_span"),
        ((~low.eqNullSafe(F.lit(first))).cast("int") + (~high.eqNullSafe(F.lit(last))).cast("int")).alias("boundary_mismatches"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in checks],
    )
    expected = dict.fromkeys(counts.columns, 0)
    expected |= {"month_end_rows": len(ends), "quarter_end_rows": sum(d.month % 3 == 0 for d in ends), "leap_day_rows": sum((d.month, d.day) == (2, 29) for d in days)}
    return judged(counts, expected)


DETAIL_FIRST_QUARTER = _dt.date(1948, 9, 30)
INDEX, CHANGE = "Index Numbers", "Percentage Change from Previous Period"
#: Metric, unit and sheet of every kind of detail series.
DETAIL_KINDS = [(INDEX, INDEX, "Data1"), (CHANGE, "Percent", "Data1"), (CHANGE, "Percent", "Data2"), (CONTRIBUTION, "Percent", "Data2")]

#: Quarters whose rows are counted side by side in one group.
QUARTERS_TOGETHER = 40


def price_detail_acceptance(staged: DataFrame, series_register: DataFrame) -> DataFrame:
    """Accept the staged price detail: keys, metadata, kinds of series, calendars and missing values.

    How many values may be missing follows from the register. Rows are reduced
    to one per series and ten years, with a count for each quarter, then to one
    per series, before they are added up. A group per series and quarter would
    be a group per row, and the groups are held in memory.
    """
    kind = F.concat_ws("\n", "metric", "unit", "source_sheet")
    no_kind = ~kind.isin(["\n".join(k) for k in DETAIL_KINDS]) | _any([F.col(c).isNull() for c in ("metric", "unit", "source_sheet")])
    value, metric = F.col("metric_value"), F.col("metric")
    missing = {f"{name}_missing": m for name, m in (("index", INDEX), ("change", CHANGE), ("contribution", CONTRIBUTION))}
    checks = {
        "missing_dates": F.col("report_date").isNull(),
        "missing_metadata_rows": _any([is_missing(c) for c in ("category_name", "metric", "unit")]),
        "invalid_metric_unit_rows": no_kind,
        "nonpositive_index_values": (metric == INDEX) & (value <= 0),
        **{name: (metric == m) & value.isNull() for name, m in missing.items()},
    }
    series = ["workbook", "source_sheet", "series_id"]
    quarter = quarter_index("report_date")
    in_quarter = [f"_quarter_{k}" for k in range(QUARTERS_TOGETHER)]
    per_span = staged.groupBy(*series, F.floor(quarter / QUARTERS_TOGETHER).alias("_span")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("report_date").alias("_first"),
        F.max("report_date").alias("_last"),
        *[F.count_if(quarter % QUARTERS_TOGETHER == k).alias(n) for k, n in enumerate(in_quarter)],
        *[F.count_if(_true(c)).alias(n) for n, c in checks.items()],
    )

    def groups(rows: list[str], least: int) -> Column:
        """How many of the counts are ``least`` or more."""
        return F.sum(F.size(F.filter(F.array(*rows), lambda n: n >= least)))

    per_series = per_span.groupBy(*series).agg(
        groups([*in_quarter, "missing_dates"], 2).alias("duplicate_series_quarters"),
        F.sum("_rows").alias("_rows"),
        groups(in_quarter, 1).alias("_dates"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        *[F.sum(n).alias(n) for n in checks],
    )
    whole = (F.col("_rows") == DETAIL_QUARTERS) & (F.col("_dates") == DETAIL_QUARTERS)
    whole = whole & (F.col("_first") == F.lit(DETAIL_FIRST_QUARTER)) & (F.col("_last") == F.lit(DETAIL_LAST_QUARTER))
    totals = [F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ["duplicate_series_quarters", *checks]]
    actual = per_series.agg(F.count_if(~_true(whole)).alias("series_calendar_mismatches"), *totals)
    gaps = DETAIL_QUARTERS - F.col("expected_numeric_count")
    due = series_register.agg(*[F.coalesce(F.sum(F.when(metric == m, gaps)), F.lit(0)).alias(n) for n, m in missing.items()])
    zeros = [F.lit(0).alias(n) for n in actual.columns if n not in missing]
    return expectation_report(actual, due.select("*", *zeros), actual.columns)


def fact_reconciliation(facts: dict[str, tuple[DataFrame, Checked]]) -> DataFrame:
    """Reconcile facts with the rows they should hold, whole rows and copy by copy.

    ``facts`` maps a name to the expected rows, in the fact's columns, and the
    fact. Expected rows may be absent only if the load rejected their key.
    """
    parts = []
    for name, (expected, fact) in facts.items():
        counts = multiset_reconcile(expected, fact.rows).select(F.lit(name).alias("fact_name"), "*")
        refused = fact.classified.where("reason <> ''")
        if "bank_code" not in expected.columns:
            # Such a fact has one row per date, which stands for all expected rows of the date.
            refused = expected.join(refused.select("report_date").distinct(), "report_date", "left_semi")
        rejected = refused.agg(F.count(F.lit(1)).alias("rejected_rows")).select(F.lit(name).alias("fact_name"), "rejected_rows")
        parts.append(counts.join(rejected, "fact_name"))
    found = union_all(parts).withColumnsRenamed({"a_rows": "expected_rows", "b_rows": "fact_rows", "only_in_a": "only_in_expected", "only_in_b": "only_in_fact"})
    ok = (F.col("only_in_fact") == 0) & (F.col("only_in_expected") == F.col("rejected_rows"))
    return found.withColumn("status", pass_fail(ok))

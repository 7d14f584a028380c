"""Audits and reconciliations over the typed staging tables and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import is_month_end, is_quarter_end
from ledgerlens.functions.text import is_missing, is_number_text, strip_cell
from ledgerlens.operators.audits import counts_long, expectation_report
from ledgerlens.operators.combine import union_all
from ledgerlens.operators.reconcile import keyed_reconcile, multiset_reconcile, set_difference
from ledgerlens.operators.rollup import guarded_quarter_means
from ledgerlens.plans import columns as C
from ledgerlens.plans.model import FACT_BANK_MONTHLY_COLUMNS


def null_pattern_audit_bank_quarterly(staged: DataFrame) -> DataFrame:
    """Rows where a liquidity ratio's NULL state differs from its availability rule."""
    dated = staged.where(F.col("report_date").isNotNull())
    before = F.col("report_date") < F.lit(C.LIQUIDITY_START)
    rules = {"lcr_ratio": before, "nsfr_ratio": before, "mlh_ratio": F.lit(True)}
    parts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("rows_checked"),
            F.count_if(expected).alias("expected_missing"),
            F.count_if(F.col(c).isNull()).alias("actual_missing"),
            F.count_if(F.col(c).isNull() != expected).alias("violations"),
        )
        for c, expected in rules.items()
    ]
    return dated.agg(F.array(*parts).alias("_r")).select(F.inline("_r"))


RATE_RULES = [
    *[f"negative_{c}" for c in C.RATE_SERIES],
    *[f"zero_{c}" for c in C.RATE_SERIES],
    "not_month_end",
]


def value_rule_audit_rates(staged: DataFrame) -> DataFrame:
    """Violations of the rate rules: negative and zero rates, non-month-end dates."""
    aggs = [F.count_if(F.col(c) < 0).alias(f"negative_{c}") for c in C.RATE_SERIES]
    aggs += [F.count_if(F.col(c) == 0).alias(f"zero_{c}") for c in C.RATE_SERIES]
    aggs.append(F.count_if(~F.coalesce(is_month_end("report_date"), F.lit(True))).alias("not_month_end"))
    return counts_long(staged.agg(*aggs), RATE_RULES, "rule_name", "violation_count")


def entity_calendar_audit_bank_monthly(
    staged: DataFrame,
    expected_periods: int = C.BANK_MONTHLY_PERIODS,
    first=C.BANK_MONTHLY_FIRST,
    last=C.BANK_MONTHLY_LAST,
) -> DataFrame:
    """Banks whose monthly history misses the expected row count, period count or endpoints."""
    per_bank = staged.groupBy("bank_code").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("report_date").alias("period_count"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )
    wrong = (
        (F.col("row_count") != expected_periods)
        | (F.col("period_count") != expected_periods)
        | ~F.col("first_date").eqNullSafe(F.lit(first))
        | ~F.col("last_date").eqNullSafe(F.lit(last))
    )
    return per_bank.where(wrong)


def calendar_set_diff_bank_cpi(fact: DataFrame, cpi: DataFrame) -> DataFrame:
    """Month ends present in only one of the bank fact and the monthly price index."""
    return set_difference(fact, cpi, "report_date", "only_bank", "only_cpi")


def multiset_reconcile_staging_fact(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Whole-row multiset comparison of staged monthly rows with the monthly fact."""
    return multiset_reconcile(staged.select(*FACT_BANK_MONTHLY_COLUMNS), fact.select(*FACT_BANK_MONTHLY_COLUMNS))


def keyed_reconcile_cpi_index(cpi_quarterly: DataFrame, cpi_monthly: DataFrame) -> DataFrame:
    """Agreement of the headline index between the quarterly and monthly publications."""
    b = cpi_monthly.where(is_quarter_end("report_date"))
    return keyed_reconcile(cpi_quarterly, b, "report_date", ["cpi_index"]).select(
        "matched_keys", "only_in_a", "only_in_b", F.col("cpi_index_mismatches").alias("index_mismatches")
    )


RATE_EXPECTATIONS = [
    "row_count",
    "distinct_dates",
    *[f"null_{c}" for c in C.RATE_SERIES],
    *[f"zero_{c}" for c in C.RATE_SERIES],
]


def _zero_text(s: str):
    return is_number_text(s, signs="-") & (strip_cell(s).try_cast("double") == 0)


def expectation_report_rates(staged: DataFrame, raw: DataFrame) -> DataFrame:
    """The rate staging suite as PASS/FAIL rows against counts expected from the raw sheet."""
    per_date = staged.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in C.RATE_SERIES],
        *[F.count_if(F.col(c) == 0).alias(f"_zero_{c}") for c in C.RATE_SERIES],
    )
    actual = per_date.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"),
        F.count("report_date").alias("distinct_dates"),
        *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(f"null_{c}") for c in C.RATE_SERIES],
        *[F.coalesce(F.sum(f"_zero_{c}"), F.lit(0)).alias(f"zero_{c}") for c in C.RATE_SERIES],
    )
    expected = raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.lit(1)).alias("distinct_dates"),
        *[F.count_if(is_missing(s)).alias(f"null_{c}") for c, s in C.RATE_SERIES.items()],
        *[F.count_if(_zero_text(s)).alias(f"zero_{c}") for c, s in C.RATE_SERIES.items()],
    )
    return expectation_report(actual, expected, RATE_EXPECTATIONS)


def history_summary(tables: dict[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """Rows, entities, periods and date span of each named table, as one tagged list.

    Each table is first reduced to one row per (entity, date) so the distinct
    counts run over those pairs rather than over rows.
    """
    parts = []
    for name, (df, entity) in tables.items():
        keys = [entity, "report_date"] if entity else ["report_date"]
        pairs = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        entity_count = F.count_distinct(entity) if entity else F.lit(None)
        parts.append(
            pairs.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                entity_count.cast("bigint").alias("entity_count"),
                F.count_distinct("report_date").alias("period_count"),
                F.min("report_date").alias("first_date"),
                F.max("report_date").alias("last_date"),
            )
        )
    return union_all(parts)


def latest_rate_months(staged: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent staged rate months, latest first, NULL dates last."""
    cols = list(C.RATE_SERIES)
    order = [F.desc_nulls_last("report_date"), *[F.asc_nulls_last(c) for c in cols]]
    top = staged.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "report_date", *cols)


def full_outer_align_rates_cpi(rates: DataFrame, cpi: DataFrame) -> DataFrame:
    """Rate and monthly price-index histories on the union of their month ends."""
    r = rates.select(F.col("report_date").alias("_r_date"), "cash_rate_target_pct", F.lit(True).alias("in_rates"))
    c = cpi.select(F.col("report_date").alias("_c_date"), "cpi_index", "cpi_yoy_pct", F.lit(True).alias("in_cpi"))
    joined = r.join(c, r["_r_date"] == c["_c_date"], "full")
    return joined.select(
        F.coalesce("_r_date", "_c_date").alias("report_date"),
        "cash_rate_target_pct",
        "cpi_index",
        "cpi_yoy_pct",
        F.coalesce("in_rates", F.lit(False)).alias("in_rates"),
        F.coalesce("in_cpi", F.lit(False)).alias("in_cpi"),
    )


def quarterly_rate_means(staged: DataFrame) -> DataFrame:
    """Guarded quarterly means of the three rates over the whole rate history."""
    return guarded_quarter_means(staged, C.RATE_QUARTER_MEANS).select(
        "report_date", "rows_in_quarter", *C.RATE_QUARTER_MEANS
    )

"""Fault injection: each audit is seen to fail on damaged inputs as well as pass on sound ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.reconcile import multiset_reconcile
from ledgerlens.operators.typing import Checked
from ledgerlens.plans import acceptance, staged_audits
from ledgerlens.plans.pipeline import BankingModel
from ledgerlens.sources.tables import RawTables


class Damaged(BankingModel):
    """The model with one input replaced, for fault injection."""

    def __init__(self, raw, **replace):
        super().__init__(raw)
        for k, v in replace.items():
            self.__dict__[k] = v


@pytest.fixture(scope="module")
def base(spark):
    import os

    return BankingModel(RawTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))


def statuses(df, key):
    return {r[key]: r.status for r in df.collect()}


def test_duplicate_dimension_row_fails_relationships_and_star_join(base):
    dup = base.dim_bank.unionByName(base.dim_bank.limit(1))
    damaged = Damaged(base.raw, dim_bank=dup)
    assert set(statuses(acceptance.relationship_audit(base), "relationship_name").values()) == {"PASS"}
    rel = statuses(acceptance.relationship_audit(damaged), "relationship_name")
    assert rel["bank_to_bank_monthly"] == "FAIL" and rel["date_to_bank_monthly"] == "PASS"
    inv = statuses(acceptance.table_inventory(damaged), "table_name")
    assert inv["dim_bank"] == "FAIL"
    assert set(statuses(acceptance.star_join_audit(base), "frequency").values()) == {"PASS"}
    assert "FAIL" in statuses(acceptance.star_join_audit(damaged), "frequency").values()


def test_removed_calendar_date_is_unmatched(base):
    last = base.fact_bank_monthly.rows.agg(F.max("report_date")).first()[0]
    cal = base.dim_date.where(F.col("calendar_date") != F.lit(last))
    cov = {r.scope_name: r for r in acceptance.date_key_coverage(Damaged(base.raw, dim_date=cal)).collect()}
    assert cov["bank_monthly"].unmatched_rows > 0 and cov["bank_monthly"].status == "FAIL"
    assert cov["bank_monthly"].required_rows == base.fact_bank_monthly.rows.count()


def test_changed_amount_is_one_difference_each_way(base):
    fact = base.fact_bank_monthly.rows
    first = fact.orderBy("bank_code", "report_date").first()
    changed = fact.withColumn(
        "assets_million",
        F.when(
            (F.col("bank_code") == first.bank_code) & (F.col("report_date") == first.report_date),
            F.col("assets_million") + F.lit(0.0001).cast("decimal(20,4)"),
        ).otherwise(F.col("assets_million")).cast("decimal(20,4)"),
    )
    clean = multiset_reconcile(fact, fact).first()
    r = multiset_reconcile(fact, changed).first()
    assert (clean.only_in_a, clean.only_in_b) == (0, 0)
    assert (r.a_rows, r.b_rows, r.only_in_a, r.only_in_b) == (fact.count(), fact.count(), 1, 1)


def test_moved_null_breaks_the_pattern(spark, base):
    staged = base.stage_bank_quarterly.rows
    moved = staged.withColumn(
        "lcr_ratio", F.when(F.col("report_date") == F.lit(dt.date(2018, 3, 31)), F.lit(None)).otherwise(F.col("lcr_ratio"))
    )
    before = {r.column_name: r.violations for r in staged_audits.null_pattern_audit_bank_quarterly(staged).collect()}
    after = {r.column_name: r.violations for r in staged_audits.null_pattern_audit_bank_quarterly(moved).collect()}
    hit = staged.where((F.col("report_date") == F.lit(dt.date(2018, 3, 31))) & F.col("lcr_ratio").isNotNull()).count()
    assert hit > 0
    assert after["lcr_ratio"] == before["lcr_ratio"] + hit
    assert after["nsfr_ratio"] == before["nsfr_ratio"]


def test_missing_rate_month_flags_its_quarter(base):
    q_end = base.fact_bank_quarterly.rows.agg(F.max("report_date")).first()[0]
    month = dt.date(q_end.year, q_end.month - 1, 1)
    rates = base.stage_rates_monthly.rows.where(F.trunc("report_date", "month") != F.lit(month))
    damaged = Damaged(base.raw)
    classified = rates.withColumn("reason", F.lit(""))
    damaged.__dict__["stage_rates_monthly"] = Checked(classified, tuple(rates.columns), (*rates.columns, "reason"))
    flagged = {r.report_date: r.reason for r in acceptance.rollup_completeness(damaged).collect()}
    assert flagged.get(q_end) == "incomplete_months"
    row = damaged.fact_macro_quarterly.rows.where(F.col("report_date") == F.lit(q_end)).first()
    assert row is not None and row.cash_rate_target_qtr_mean_pct is None

"""Staging, constraints and macro alignment on small made-up rows, odd rows included."""

import datetime as dt
from decimal import Decimal

from ledgerlens.plans import columns as C
from ledgerlens.plans import model, staging

MADIS_COLS = ["period", "abn", "institution_name", *C.BANK_MONTHLY_AMOUNTS.values()]
REGISTER = "bank_code string, bank_abn string, bank_name string, sector string"


def madis(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in MADIS_COLS))


def amounts(v="1"):
    return [v] * len(C.BANK_MONTHLY_AMOUNTS)


def register(spark):
    # Made-up banks for the test.
    return spark.createDataFrame(
        [("AAA", "11111111111", "Alpha Bank", "Major bank"), ("BBB", "22222222222", "Beta Bank", "Mutual ADI")], REGISTER
    )


def test_stage_bank_monthly_matches_types_and_quarantines(spark):
    rows = [
        ("46234", " 11111111111\u3000", "ALPHA", *amounts("10.123456")),  # padded key, rounded amount
        ("46234", "11111111111", "ALPHA", *amounts("10.123456")),  # exact repeat of the same key
        ("", "22222222222\t", "Beta", *amounts("0")),  # blank period gives NULL date
        ("46234", "22 222 222 222", "Beta", *amounts("5")),  # inner spaces: no match
        ("46234", "22222222222", "Beta", "1,234.5", *amounts("5")[1:]),  # unparseable amount
        ("45000.5", "22222222222", "Beta", *amounts("5")),  # fractional serial
        ("46234", "33333333333", "Gamma", *amounts("5")),  # unregistered
    ]
    checked = staging.stage_bank_monthly(madis(spark, rows), register(spark))
    staged = checked.rows.collect()
    quarantined = checked.quarantine.collect()
    assert len(staged) == 3
    assert len(quarantined) == 2
    assert {q.reason for q in quarantined} == {"invalid total_residents_assets", "invalid period"}
    alpha = [r for r in staged if r.bank_code == "AAA"]
    assert alpha[0].assets_million == Decimal("10.1235") and alpha[0].report_date == dt.date(2026, 7, 31)
    assert [r.report_date for r in staged if r.bank_code == "BBB"] == [None]


def test_fact_rejects_duplicates_nulls_and_wrong_period_ends(spark):
    staged = staging.stage_bank_monthly(
        madis(
            spark,
            [
                ("46234", "11111111111", "A", *amounts("1")),
                ("46234", "11111111111", "A2", *amounts("2")),  # conflicting resubmission
                ("46203", "11111111111", "A", *amounts("1")),  # 2026-06-30
                ("46204", "22222222222", "B", *amounts("1")),  # 2026-07-01 is not a month end
                ("", "22222222222", "B", *amounts("1")),  # NULL date
                ("46234", "22222222222", "B", "", *amounts("1")[1:]),  # NULL amount
            ],
        ),
        register(spark),
    ).rows
    fact = model.fact_bank_monthly(staged)
    kept = fact.rows.collect()
    rejected = {(r.bank_code, r.report_date, r.reason) for r in fact.quarantine.collect()}
    assert [(r.bank_code, r.report_date) for r in kept] == [("AAA", dt.date(2026, 6, 30))]
    assert ("AAA", dt.date(2026, 7, 31), "duplicate_key") in rejected
    assert ("BBB", dt.date(2026, 7, 1), "not_month_end") in rejected
    assert ("BBB", None, "null_value") in rejected
    assert ("BBB", dt.date(2026, 7, 31), "null_value") in rejected
    assert fact.rows.count() + fact.quarantine.count() == staged.count()


def rates(spark, rows):
    return spark.createDataFrame(rows, "report_date date, cash_rate_target_pct decimal(18,6), interbank_cash_rate_pct decimal(18,6), bank_bill_3m_pct decimal(18,6)")


def test_guarded_quarter_means_need_three_month_ends(spark):
    d = Decimal
    r = rates(
        spark,
        [
            (dt.date(2025, 1, 31), d("4"), d("4"), d("4")),
            (dt.date(2025, 2, 28), d("4"), d("4.1"), None),
            (dt.date(2025, 3, 31), d("4.5"), d("4"), d("4")),
            (dt.date(2025, 4, 30), d("4"), d("4"), d("4")),  # Q2 holds only two months
            (dt.date(2025, 5, 31), d("4"), d("4"), d("4")),
        ],
    )
    bank_q = spark.createDataFrame([(dt.date(2025, 3, 31),), (dt.date(2025, 6, 30),)], "report_date date")
    cpi = spark.createDataFrame(
        [(dt.date(2025, 3, 31), d("100"), d("0.5")), (dt.date(2025, 6, 30), d("101"), d("1"))],
        "report_date date, cpi_index decimal(18,6), cpi_qoq_pct decimal(18,6)",
    )
    out = {r.report_date: r for r in model.fact_macro_quarterly(bank_q, r, cpi).rows.collect()}
    q1 = out[dt.date(2025, 3, 31)]
    assert q1.cash_rate_target_qtr_mean_pct == Decimal("4.166667")
    assert q1.interbank_cash_rate_qtr_mean_pct == Decimal("4.033333")
    assert q1.bank_bill_3m_qtr_mean_pct is None
    q2 = out[dt.date(2025, 6, 30)]
    assert q2.cash_rate_target_qtr_mean_pct is None and q2.cpi_index == Decimal("101.000000")


def test_macro_monthly_rejects_missing_and_duplicate_matches(spark):
    d = Decimal
    spine = spark.createDataFrame(
        [(dt.date(2025, 1, 31),), (dt.date(2025, 2, 28),), (dt.date(2025, 3, 31),)], "report_date date"
    )
    r = rates(
        spark,
        [
            (dt.date(2025, 1, 31), d("4"), d("4"), d("4")),
            (dt.date(2025, 2, 28), d("4"), None, d("4")),
            (dt.date(2025, 3, 31), d("4"), d("4"), d("4")),
        ],
    )
    cpi = spark.createDataFrame(
        [(dt.date(2025, 3, 31), d("1"), None, None), (dt.date(2025, 3, 31), d("2"), None, None)],
        "report_date date, cpi_index decimal(18,6), cpi_yoy_pct decimal(18,6), cpi_mom_pct decimal(18,6)",
    )
    built = model.fact_macro_monthly(spine, r, cpi)
    assert [x.report_date for x in built.rows.collect()] == [dt.date(2025, 1, 31)]
    reasons = {x.report_date: x.reason for x in built.quarantine.collect()}
    assert reasons == {dt.date(2025, 2, 28): "missing_rate", dt.date(2025, 3, 31): "duplicate_match"}


def test_calendar_counts(spark):
    cal = model.dim_date(spark)
    stats = cal.selectExpr(
        "count(*) n",
        "count_if(is_month_end) m",
        "count_if(is_quarter_end) q",
        "count_if(month_number = 2 AND dayofmonth(calendar_date) = 29) leap",
    ).first()
    assert (stats.n, stats.m, stats.q, stats.leap) == (5113, 168, 56, 3)
    row = cal.where("calendar_date = DATE'2026-03-31'").first()
    assert (row.year_quarter, row.year_quarter_sort, row.year_month, row.year_month_sort, row.month_name) == (
        "2026 Q1",
        20261,
        "2026-03",
        202603,
        "March",
    )

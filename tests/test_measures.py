"""Measures and report datasets against published values and blank cases."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.plans import analysis, reports

FACT_SCHEMA = (
    "bank_code string, report_date date, assets_million decimal(20,4), loans_million decimal(20,4), "
    "deposits_million decimal(20,4), business_loans_million decimal(20,4), owner_occupied_loans_million decimal(20,4), "
    "investment_loans_million decimal(20,4), household_deposits_million decimal(20,4)"
)
# Published asset totals (billions) of four banks a year apart.
ASSETS = {
    "ANZ": ("754.3989", "780.9121"),
    "CBA": ("1152.4323", "1252.4489"),
    "NAB": ("982.7403", "983.8390"),
    "WBC": ("1086.9387", "1192.1537"),
}


def fact_rows():
    rows = []
    for bank, (before, after) in ASSETS.items():
        for d, v in [(dt.date(2025, 7, 31), before), (dt.date(2026, 7, 31), after)]:
            a = Decimal(v) * 1000
            rows.append((bank, d, a, a / 2, a / 3, Decimal("1"), Decimal("2"), Decimal("3"), Decimal("4")))
    return rows


@pytest.fixture()
def fact(spark):
    return spark.createDataFrame(fact_rows(), FACT_SCHEMA)


def cards(df):
    return {r.measure: r for r in df.where("view = 'card'").collect()}


def test_total_assets_and_growth_match_published(fact):
    c = cards(reports.overview_report(fact))
    assert c["total_assets"].value == pytest.approx(4209.3537, abs=1e-9)
    assert round(c["total_assets_yoy"].value * 100, 2) == 5.86
    banks = {r.bank_code: r.value for r in reports.overview_report(fact).where("view = 'bank' AND measure = 'total_assets_yoy'").collect()}
    assert {b: round(v * 100, 2) for b, v in banks.items()} == {"ANZ": 3.51, "CBA": 8.68, "NAB": 0.11, "WBC": 9.68}


def test_month_selection_growth_reads_prior_outside_selection(fact):
    c = cards(reports.overview_report(fact, month=dt.date(2026, 7, 31), banks=["ANZ"]))
    assert c["total_assets"].value == pytest.approx(780.9121, abs=1e-9)
    assert c["total_assets_yoy"].value == pytest.approx((780.9121 - 754.3989) / 754.3989, abs=1e-12)
    first = cards(reports.overview_report(fact, month=dt.date(2025, 7, 31)))
    assert first["total_assets_yoy"].value is None


def test_empty_selection_gives_one_null_card_per_measure(fact):
    c = cards(reports.overview_report(fact, month=dt.date(2026, 2, 28)))
    assert set(c) == {"total_assets", "total_loans", "total_deposits", "loan_to_deposit_ratio", "total_assets_yoy"}
    assert all(r.value is None and r.report_date is None for r in c.values())


def test_leap_year_prior_and_uneven_endpoints(spark):
    d = Decimal
    rows = [
        ("A", dt.date(2020, 2, 29), d("3071.4576"), d(1), d(1), d(0), d(0), d(0), d(0)),
        ("A", dt.date(2021, 2, 28), d("3286.0326"), d(1), d(0), d(0), d(0), d(0), d(0)),
        ("B", dt.date(2021, 1, 31), d("10"), d(1), d(1), d(0), d(0), d(0), d(0)),
    ]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    hist = {(r.bank_code, r.report_date): r for r in analysis.total_assets_yoy_history(fact).collect()}
    a = hist[("A", dt.date(2021, 2, 28))]
    assert a.prior_date == dt.date(2020, 2, 29)
    assert a.total_assets_yoy == pytest.approx((3286.0326 - 3071.4576) / 3071.4576, abs=1e-12)
    assert hist[("B", dt.date(2021, 1, 31))].total_assets_yoy is None
    ldr = {r.bank_code: r for r in analysis.loan_to_deposit_ratio_by_bank(fact).collect()}
    assert ldr["B"].report_date == dt.date(2021, 1, 31)
    assert ldr[None].report_date == dt.date(2021, 2, 28)
    assert ldr[None].loan_to_deposit_ratio is None  # zero deposits at the endpoint


def test_shares_and_concentration(fact):
    share = {r.bank_code: r.share for r in analysis.entity_share(fact).where("report_date = DATE'2026-07-31'").collect()}
    assert {b: round(v * 100, 2) for b, v in share.items()} == {"ANZ": 18.55, "CBA": 29.75, "NAB": 23.37, "WBC": 28.32}
    assert sum(share.values()) == pytest.approx(1.0)
    top = {r.report_date: r for r in analysis.top_n_concentration(fact, n=2).collect()}
    assert top[dt.date(2026, 7, 31)].top_n_assets_billion == pytest.approx(1252.4489 + 1192.1537, abs=1e-9)
    assert top[dt.date(2026, 7, 31)].bank_count == 4


def quarterly(spark, rows):
    return spark.createDataFrame(
        rows,
        "bank_code string, report_date date, cet1_ratio decimal(18,6), lcr_ratio decimal(18,6), nsfr_ratio decimal(18,6)",
    )


def test_leaders_keep_ties_and_single_bank_rule(spark):
    d = Decimal
    q = dt.date(2026, 3, 31)
    fact = quarterly(
        spark,
        [("ANZ", q, d("0.124"), d("1.3"), None), ("CBA", q, d("0.116"), d("1.4"), None),
         ("NAB", q, d("0.116"), d("1.2"), None), ("WBC", q, d("0.124"), d("1.25"), None)],
    )
    leaders = {(r.measure, r.position, r.bank_code) for r in analysis.measure_leaders(fact).collect()}
    assert {b for m, p, b in leaders if m == "cet1_ratio" and p == "highest"} == {"ANZ", "WBC"}
    assert not any(m == "nsfr_ratio" for m, _, _ in leaders)
    ranges = {r.measure: r.range_pp for r in analysis.cross_entity_range(fact).collect()}
    assert round(ranges["cet1_ratio"], 6) == 0.8
    register = spark.createDataFrame([(b, "x", "x", "s") for b in ["ANZ", "CBA", "NAB", "WBC"]], "bank_code string, bank_abn string, bank_name string, sector string")
    single = {r.bank_code: r for r in analysis.single_bank_ratios(fact, register).collect()}
    assert single["ANZ"].cet1_ratio == pytest.approx(0.124)
    assert single[None].cet1_ratio is None and single[None].report_date is None


def test_macro_card_does_not_fall_back_to_earlier_month(spark):
    d = Decimal
    macro = spark.createDataFrame(
        [(dt.date(2025, 3, 31), d("4.35"), d("4.3"), d("4.4"), None, None, None),
         (dt.date(2025, 4, 30), d("4.35"), d("4.3"), d("4.4"), d("100"), d("2.4"), None)],
        "report_date date, cash_rate_target_pct decimal(18,6), interbank_cash_rate_pct decimal(18,6), "
        "bank_bill_3m_pct decimal(18,6), cpi_index decimal(18,6), cpi_yoy_pct decimal(18,6), cpi_mom_pct decimal(18,6)",
    )
    march = cards(reports.macro_report(macro, month=dt.date(2025, 3, 31)))
    assert march["cpi_yoy"].value is None and march["cash_rate_target"].value == pytest.approx(0.0435)
    april = cards(reports.macro_report(macro))
    assert april["cpi_yoy"].value == pytest.approx(0.024)
    hist = reports.macro_report(macro).where("view = 'history' AND measure = 'cpi_yoy'").count()
    assert hist == 1


def test_display_text(spark):
    rows = spark.createDataFrame(
        [("card", None, None, "total_assets", 4209.3537), ("card", None, None, "total_assets_yoy", 0.0586),
         ("card", None, None, "loan_to_deposit_ratio", 0.00125), ("card", None, None, "total_loans", -1234.5),
         ("card", None, None, "total_deposits", None)],
        "view string, bank_code string, report_date date, measure string, value double",
    )
    got = {r.measure: r.display for r in reports.display_format(rows).collect()}
    assert got == {"total_assets": "4,209.35", "total_assets_yoy": "5.86%", "loan_to_deposit_ratio": "0.13%",
                   "total_loans": "-1,234.50", "total_deposits": None}


def test_measure_check_statuses(spark, fact):
    exp = spark.createDataFrame(
        [("a", "total_assets", None, None, 4209.3537), ("b", "total_assets", ["ANZ"], dt.date(2026, 7, 31), 780.9121),
         ("c", "total_assets_yoy", ["ANZ"], dt.date(2025, 7, 31), None), ("d", "total_assets", ["NOBODY"], None, None),
         ("e", "total_assets", None, None, 4209.3538), ("f", "loan_to_deposit_ratio", ["ANZ", "WBC"], None, 1.5)],
        "check_id string, measure string, banks array<string>, month date, expected_value double",
    )
    got = {r.check_id: r.status for r in reports.measure_check(fact, exp).collect()}
    assert got == {"a": "PASS", "b": "PASS", "c": "PASS", "d": "PASS", "e": "FAIL", "f": "PASS"}

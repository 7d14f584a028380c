"""Calendars, coverage and acceptance suites on small made-up rows, each with one damaged input."""

import datetime as dt
from decimal import Decimal

from ledgerlens.plans import columns as C
from ledgerlens.plans.analysis import balance_change
from ledgerlens.plans.raw_series import calendar_audit_price, numeric_profile_series, price_coverage_bank_periods
from ledgerlens.plans.staging import stage_cpi_monthly, stage_cpi_quarterly
from ledgerlens.plans.suites import capital_acceptance, price_index_acceptance


def serial(year: int, month: int, day: int = 1) -> str:
    return str((dt.date(year, month, day) - dt.date(1899, 12, 30)).days)


def test_price_calendars_reject_labels_of_the_other_kind(spark):
    monthly = spark.createDataFrame([(serial(2024, 4),), (serial(2024, 6, 30),), (f" {serial(2024, 6)} ",), (None,), ("x",)], "period_raw string")
    quarterly = spark.createDataFrame([], "period_raw string")
    rows = [("w", "a", 1, ["note"]), ("w", "a", 2, ["Series ID", "s"]), ("w", "a", 3, [serial(2024, 3)]), ("w", "a", 4, [serial(2024, 7)]), ("w", "a", 5, [])]
    rows += [("w", "empty", 1, ["Series ID"]), ("w", "other", 1, ["note"]), (None, "a", 1, ["Series ID"]), (None, "a", 2, [serial(2024, 3)])]
    sheets = spark.createDataFrame(rows, "workbook string, sheet_name string, row_number int, cells array<string>")
    got = {(r.source, r.workbook, r.sheet_name): tuple(r)[3:] for r in calendar_audit_price(monthly, quarterly, sheets).collect()}
    april, june_end, march, july = dt.date(2024, 4, 1), dt.date(2024, 6, 30), dt.date(2024, 3, 1), dt.date(2024, 7, 1)
    assert got == {
        ("monthly", None, None): (5, 2, 1, 2, 1, april, june_end, 1),
        ("quarterly", None, None): (0, 0, 0, 0, 0, None, None, 1),
        ("detail", "w", "a"): (3, 1, 1, 2, 0, march, july, 1),
        ("detail", "w", "empty"): (0, 0, 0, 0, 0, None, None, 1),
        ("detail", None, "a"): (1, 0, 0, 1, 0, march, march, 0),
    }


def test_profiles_cover_every_column_behind_the_key(spark):
    raw = spark.createDataFrame([("1", "-1", " "), ("2", "0.0", "1e3"), ("2", "+3", None)], "period_raw string, a string, b string")
    got = {tuple(r) for r in numeric_profile_series({"t": (raw, "period_raw"), "none": (raw.limit(0), "period_raw")}).collect()}
    assert got == {("t", "a", 3, 0, 0, 1, 1), ("t", "b", 3, 2, 1, 0, 0), ("none", "a", 0, 0, 0, 0, 0), ("none", "b", 0, 0, 0, 0, 0)}


def index_tables(spark, months, quarters):
    return (
        spark.createDataFrame(months, ", ".join(f"{c} string" for c in ["period_raw", *C.CPI_MONTHLY_SERIES.values()])),
        spark.createDataFrame(quarters, ", ".join(f"{c} string" for c in ["period_raw", *C.CPI_QUARTERLY_SERIES.values()])),
    )


def failed(monthly, quarterly):
    report = price_index_acceptance(stage_cpi_monthly(monthly).rows, stage_cpi_quarterly(quarterly).rows, monthly, quarterly).collect()
    assert len(report) == 24
    return {(r.table_name, r.check_name): (r.actual_count, r.expected_count) for r in report if r.status == "FAIL"}


def test_price_index_suite_fails_for_the_damaged_rule_only(spark):
    months = [(serial(2024, 4), "100", None, None), (serial(2024, 5), "101", None, "1"), (serial(2024, 6), "101", None, "0")]
    quarters = [(serial(1948, 9), "3.7", None), (serial(1948, 12), "3.8", "2.7")]
    assert failed(*index_tables(spark, months, quarters)) == {}
    assert failed(*index_tables(spark, months + months[:1], quarters)) == {("monthly", "duplicate_periods"): (1, 0)}
    assert failed(*index_tables(spark, months[::2], quarters)) == {("monthly", "missing_periods"): (1, 0)}
    unreadable = [*months, (serial(2024, 7), "n.a.", None, "-1")]
    assert failed(*index_tables(spark, unreadable, quarters)) == {("monthly", "cpi_mom_pct_negative"): (0, 1), ("monthly", "cpi_yoy_pct_missing"): (3, 4)}
    assert failed(*index_tables(spark, months, [])) == {("quarterly", "missing_periods"): (1, 0)}


def test_coverage_counts_periods_without_numbers(spark):
    monthly, quarterly = index_tables(spark, [(serial(2024, 4), "1", "-", None), (serial(2024, 4), "2", None, "1")], [(serial(2024, 4), "1", "1")])
    panel = spark.createDataFrame([(dt.date(2024, 4, 30),), (dt.date(2024, 5, 31),), (None,)], "report_date date")
    quarter = spark.createDataFrame([(dt.date(2024, 6, 30),)], "report_date date")
    got = {tuple(r) for r in price_coverage_bank_periods(panel, quarter, monthly, quarterly).collect()}
    months = {("cpi_index", 2), ("cpi_yoy_pct", 0), ("cpi_mom_pct", 1)}
    expected = {(scope, m, n, 2, k, n - (k > 0)) for scope, n in (("bank_months", 2), ("quarter_months", 3)) for m, k in months}
    assert got == expected | {("bank_quarters", m, 1, 0, 0, 1) for m in C.CPI_QUARTERLY_SERIES}


def test_capital_suite_finds_each_damaged_value(spark):
    def row(bank, year, **changed):
        day = dt.date(year, 3, 31)
        values = dict(bank_code=bank, report_date=day, entity_quarter_end=day, capital_framework=C.CAPITAL_FRAMEWORK_BEFORE)
        values |= {c: Decimal(1) for c in [*C.BANK_QUARTERLY_AMOUNTS, *C.BANK_QUARTERLY_RATIOS]} | {"mlh_ratio": None}
        return values | ({"lcr_ratio": None, "nsfr_ratio": None} if year < 2018 else {}) | changed

    types = {"bank_code": "string", "report_date": "date", "entity_quarter_end": "date", "capital_framework": "string"}
    schema = ", ".join(f"{c} {types.get(c, 'decimal(18,6)')}" for c in row("a", 2020))
    good = [row("a", 2017), row("a", 2020), row("b", 2020)]

    def failures(rows):
        df = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
        report = capital_acceptance(df, spark.createDataFrame([tuple(r.values()) for r in good], schema)).collect()
        assert len(report) == 22 and all(r.status == "PASS" for r in report if r.layer == "fact")
        return {r.check_name for r in report if r.status == "FAIL"}

    assert failures(good) == failures([]) == set()
    assert failures([*good, good[0]]) == {"duplicate_keys"}
    assert failures([*good, row("c", 2020, rwa_million=Decimal(0))]) == {"nonpositive_capital_rows"}
    assert failures([*good, row("c", 2020, entity_quarter_end=None)]) == {"missing_key_rows", "entity_date_mismatch_rows"}
    assert failures([*good, row("c", 2023)]) == {"capital_framework_mismatch_rows"}
    assert failures([*good, row("c", 2020, lcr_ratio=None)]) == {"lcr_missing_rows", "unexpected_liquidity_pattern_rows"}


def test_changes_need_the_exact_earlier_month(spark):
    ends = [("a", dt.date(2024, 1, 31), 1000), ("a", dt.date(2024, 2, 29), 1500), ("a", dt.date(2025, 2, 28), 3000), ("b", dt.date(2024, 1, 31), 500)]
    fact = spark.createDataFrame([(b, d, *[Decimal(v)] * len(C.BANK_MONTHLY_AMOUNTS)) for b, d, v in ends], ["bank_code", "report_date", *C.BANK_MONTHLY_AMOUNTS])
    got = {(r.bank_code, r.report_date): tuple(r)[3:] for r in balance_change(fact).where("measure = 'total_assets'").collect()}
    assert got["a", dt.date(2024, 2, 29)] == (1.5, 0.5, 50.0, None, None)
    assert got["a", dt.date(2025, 2, 28)] == (3.0, None, None, 1.5, 100.0)
    assert got[None, dt.date(2024, 2, 29)] == (1.5, 0.0, 0.0, None, None)
    assert len(got) == 7

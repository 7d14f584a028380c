"""Single rules on small made-up rows: constraints, storage races, sheets without references, selections and display."""

import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dates import is_month_end
from ledgerlens.operators.constraints import accepted_rows, enforce_constraints
from ledgerlens.plans import columns as C
from ledgerlens.plans.reports import format_display, selection_cards
from ledgerlens.plans.staged_audits import expectation_report_rates
from ledgerlens.plans.staging import stage_rates_monthly
from ledgerlens.sources import store
from ledgerlens.sources.workbook import parse_sheet


def test_accepted_rows_equal_those_that_pass_all_constraints(spark):
    end, middle = dt.date(2024, 1, 31), dt.date(2024, 1, 15)
    rows = [("a", end, 1), ("b", end, 1), ("b", end, 2), ("c", end, 3), ("c", end, 3), ("d", end, None), ("e", middle, 1), (None, end, 1), ("f", None, 1)]
    rows += [("g", end, None), ("g", end, 5), ("h", end, -1)]
    df = spark.createDataFrame(rows, "k string, d date, v int")
    rules = dict(key=["k", "d"], required=["k", "d", "v"], checks={"not_month_end": is_month_end("d")})
    checked = enforce_constraints(df, **rules)
    passed = {tuple(r) for r in checked.classified.where("reason = ''").select("k", "d", "v").collect()}
    assert passed == {("a", end, 1), ("h", end, -1)}
    assert {tuple(r) for r in accepted_rows(df, **rules).collect()} == passed == {tuple(r) for r in checked.rows.collect()}
    assert len(passed) + checked.quarantine.count() == len(rows)


def test_second_writer_fails_and_leaves_the_first_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "table_exists", lambda spark, path: False)
    assert store.store_table(spark, spark.range(5), f"{scratch}/t") == 5
    with pytest.raises(store.TargetExistsError):
        store.store_table(spark, spark.range(9), f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 5


def test_rows_and_cells_without_references_keep_their_places():
    xml = b"<d><row><c><v>1</v></c><c/><c><v>3</v></c></row><row r='4'><c r='B4'><v>5</v></c><c><v>6</v></c></row><row><c><is><t>x</t><rPh><t>hint</t></rPh></is></c></row></d>"
    xml = xml.replace(b"<c><is>", b"<c t='inlineStr'><is>")
    assert list(parse_sheet(io.BytesIO(xml), [])) == [(1, {1: "1", 3: "3"}), (4, {2: "5", 3: "6"}), (5, {1: "x"})]


def test_a_missing_bank_code_selects_nothing(spark):
    day, one = dt.date(2024, 1, 31), Decimal(1000)
    fact = spark.createDataFrame([(b, day, *[one] * len(C.BANK_MONTHLY_AMOUNTS)) for b in "ab"], ["bank_code", "report_date", *C.BANK_MONTHLY_AMOUNTS])
    wanted = spark.createDataFrame([("all", None, None), ("null", [None], None), ("a and null", ["a", None], None)], "check_id string, banks array<string>, month date")
    got = {r.check_id: r.total_assets for r in selection_cards(fact, wanted).collect()}
    assert got.get("null") is None and got["all"] == 2 * got["a and null"] > 0


def test_an_empty_rate_table_meets_its_expectations(spark):
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in ["period_raw", *C.RATE_SERIES.values()]))
    report = expectation_report_rates(stage_rates_monthly(raw).rows, raw).collect()
    assert report and {r.status for r in report} == {"PASS"}


def test_percentages_have_no_thousands_separator(spark):
    shown = spark.createDataFrame([("r", 12.3456), ("r", -0.5), ("m", 1234.5), ("r", None)], "m string, v double").select(format_display(F.col("m"), F.col("v"), ["m"], ["r"]))
    assert [r[0] for r in shown.collect()] == ["1234.56%", "-50.00%", "1,234.50", None]

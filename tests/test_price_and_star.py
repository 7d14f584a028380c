"""Price-detail audits, fact and leaders, calendar and fact checks, and star selections on small made-up rows."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.constraints import enforce_constraints
from ledgerlens.operators.ranking import top_values_per_group
from ledgerlens.plans import detail, model, publication, register_refresh
from ledgerlens.plans.source_checks import capital_cards
from ledgerlens.plans.star import FACTS, selected_facts, selection_coverage
from ledgerlens.plans.suites import date_dimension_audit, fact_reconciliation, price_detail_acceptance
from ledgerlens.sources.store import quarantine_path, store_together, table_exists

QUARTERS = [(1948 + (m := 8 + 3 * k) // 12, m % 12 + 1) for k in range(312)]
SERIALS = [str((dt.date(y, m, 1) - dt.date(1899, 12, 30)).days) for y, m in QUARTERS]
ENDS = [dt.date(y + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for y, m in QUARTERS]


def price_tables(spark, change=None, register=None, repeat=False, start=0):
    """One sheet with an index and a change series over all quarters; ``change`` maps (row, column) to another cell."""
    head = [[None, "Index Numbers ;  Food ;  X ;", "Percentage Change from Previous Period ;  Food ;  X ;"], ["Unit", "Index Numbers", "Percent"], ["Series ID", "i", "c"]]
    data = [[s, None if k < start else "2.5", None if k < start else "1"] for k, s in enumerate(SERIALS)]
    for (row, column), value in (change or {}).items():
        data[row][column] = value
    rows = [("w", "Data1", k + 1, cells) for k, cells in enumerate(head + data)]
    rows += rows[-1:] * repeat
    kinds = {"i": "Index Numbers", "c": "Percentage Change from Previous Period"}
    entries = register or {"i": {}, "c": {}}
    listed = [
        ("w", "Data1", s, e.get("category", "Food"), e.get("metric", kinds.get(s, "Index Numbers")), "Index Numbers" if s == "i" else "Percent", e.get("start", ENDS[start]), e.get("count", 312 - start))
        for s, e in entries.items()
    ]
    return (
        spark.createDataFrame(rows, "workbook string, sheet_name string, row_number int, cells array<string>"),
        spark.createDataFrame(listed, "workbook string, source_sheet string, series_id string, category_name string, metric string, unit string, expected_start date, expected_numeric_count int"),
    )


@pytest.mark.parametrize(
    "damage, found",
    [
        ({}, {}),
        ({"start": 5}, {}),
        ({"register": {"i": {}, "c": {}, "gone": {}}}, {"missing_series": 1}),
        ({"register": {"i": {}}}, {"unexpected_series": 1}),
        ({"register": {"i": {"category": "Fuel"}, "c": {}}}, {"misclassified": 1}),
        ({"repeat": True}, {"wrong_row_count": 2, "wrong_numeric_count": 2}),
        ({"register": {"i": {"count": 7}, "c": {}}}, {"wrong_numeric_count": 1}),
        ({"change": {(0, 1): " "}}, {"wrong_numeric_count": 1, "wrong_first_date": 1, "misplaced_nulls": 1}),
        ({"change": {(311, 2): None}}, {"wrong_numeric_count": 1, "wrong_last_date": 1, "misplaced_nulls": 1}),
        # Other text is no number, but the cell isn't blank.
        ({"change": {(9, 1): "n.p."}}, {"wrong_numeric_count": 1}),
        ({"start": 5, "change": {(1, 1): "n.p."}}, {"misplaced_nulls": 1}),
        ({"change": {(9, 1): "0"}}, {"index_not_positive": 1}),
        ({"change": {(9, 2): "-100.5"}}, {"change_out_of_range": 1}),
    ],
)
def test_each_fault_of_a_series_raises_its_issues(spark, damage, found):
    issues = {r.issue_name: r.issue_count for r in detail.series_register_audit(*price_tables(spark, **damage)).collect()}
    assert list(issues) == detail.SERIES_REGISTER_ISSUES
    assert {k: n for k, n in issues.items() if n} == found


def test_price_detail_suite_and_fact(spark, scratch):
    sheets, register = price_tables(spark)
    staged = detail.stage_price_detail(sheets, register).rows

    def failed(rows):
        report = price_detail_acceptance(rows, register).collect()
        assert len(report) == 9
        return {r.check_name: (r.actual_count, r.expected_count) for r in report if r.status == "FAIL"}

    assert failed(staged) == {}
    one = staged.where("series_id = 'i'").limit(1)
    assert failed(staged.union(one)) == {"duplicate_series_quarters": (1, 0), "series_calendar_mismatches": (1, 0)}
    assert failed(staged.withColumn("unit", F.when(F.col("series_id") == "i", " ").otherwise(F.col("unit")))) == {"missing_metadata_rows": (312, 0), "invalid_metric_unit_rows": (312, 0)}
    assert failed(staged.withColumn("metric_value", F.lit(None).cast("decimal(18,6)"))) == {"index_missing": (312, 0), "change_missing": (312, 0)}

    odd = staged.union(one).union(staged.limit(1).withColumn("report_date", F.lit(None).cast("date"))).union(staged.limit(1).withColumns({"metric": F.lit(None).cast("string"), "series_id": F.lit("z")}))
    fact = detail.fact_price_detail(odd)
    reasons = sorted(r.reason for r in fact.quarantine.collect())
    assert reasons == ["duplicate_key", "duplicate_key", "null_key", "unregistered_series"]
    assert fact.rows.count() + 4 == odd.count()

    path = f"{scratch}/star"
    broken = fact.rows.withColumn("series_id", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        store_together(spark, {"dim_series": detail.dim_series(register), "fact": broken}, path)
    assert not table_exists(spark, path)
    store_together(spark, {"dim_series": detail.dim_series(register), "fact": fact.rows}, path, {"fact": fact.quarantine})
    assert spark.read.parquet(f"{path}/fact").count() == 623 and spark.read.parquet(quarantine_path(f"{path}/fact")).count() == 4


def test_price_detail_suite_groups_many_quarters_at_once(spark):
    sheets, register = price_tables(spark)
    staged = detail.stage_price_detail(sheets, register).rows
    one = staged.where("series_id = 'i'").limit(1)
    undated = one.withColumn("report_date", F.lit(None).cast("date"))
    report = price_detail_acceptance(staged.unionAll(undated).unionAll(undated).unionAll(one), register)
    # Rows without a date are one group; the same place in another ten years is another quarter.
    found = {r.check_name: r.actual_count for r in report.collect() if r.status == "FAIL"}
    assert found == {"duplicate_series_quarters": 2, "missing_dates": 2, "series_calendar_mismatches": 1}
    # A group per date would be one per row.
    assert not re.search(r"keys=\[[^\]]*report_date", report._jdf.queryExecution().executedPlan().toString())


def test_cells_meet_the_register_unsorted(spark):
    plan = detail.series_register_audit(*price_tables(spark))._jdf.queryExecution().executedPlan().toString()
    # Both joins of single cells, with the date ranges and with the metrics, hash the series.
    assert plan.count("ShuffledHashJoin") == 2


def test_sheet_layout_is_counted_inside_the_header_row(spark):
    index_and_change = ["Series ID", *["s"] * 131, None, "s", "s"]
    rows = [("w", "Data1", 2, index_and_change)] * 2 + [("w", "Data2", 1, ["Series ID", *["s"] * 15]), ("w", "Other", 1, ["Series ID", "s", None]), ("w", "Notes", 1, ["text", "s"])]
    layout = detail.sheet_layout_audit(spark.createDataFrame(rows, "workbook string, sheet_name string, row_number int, cells array<string>"))
    assert sorted(map(tuple, layout.collect())) == [("w", "Data1", 135, "Series ID", 131, 2, 0), ("w", "Data2", 16, "Series ID", 0, 14, 1), ("w", "Other", 3, "Series ID", 0, 1, 0)]
    # A row per header cell would carry the whole header each time.
    assert "Generate" not in layout._jdf.queryExecution().executedPlan().toString()


def test_tied_values_share_a_rank_and_stay(spark):
    # Most rows of group 0 are tied, also at the limit; group 2 holds a NULL only.
    rows = [(k % 2, k % 7, k) for k in range(140)] + [(0, 3, k) for k in range(500)] + [(2, None, 1)]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    for n in (1, 11, 300, 10_000):
        want = sorted((g, v, i, r) for g, v, i in rows if v is not None and (r := 1 + sum(h == g and w is not None and w > v for h, w, _ in rows)) <= n)
        for buckets in (1, 64):
            found = top_values_per_group(df, ["g"], "v", n, buckets=buckets)
            assert sorted((r.g, r.v, r.id, r["rank"]) for r in found.collect()) == want


def test_leaders_among_contributions(spark):
    head = [[None, "Contribution to Total CPI ; Food ; X ;", "Contribution to Total CPI ; Fuel ; Y ;", "Index Numbers ; Food ; X ;"], ["Series ID", "a", "b", "i"]]
    data = [[SERIALS[0], "-1", "-1.0", "9"], [SERIALS[1], "0.1", "n.p.", "9"], [SERIALS[1], "0.1", "n.p.", "9"], ["x", "5", "5", "5"], [SERIALS[2], "0.2", "0.3", None]]
    numbers = [1, 2, 3, 4, 4, 5, 6]
    sheets = spark.createDataFrame([("w", "Data2", n, c) for n, c in zip(numbers, head + data)], "workbook string, sheet_name string, row_number int, cells array<string>")
    found = sorted((r.report_date, r["rank"], r.series_id, r.region, float(r.contribution)) for r in detail.price_contribution_leaders(sheets, n=1).collect())
    assert found == [(ENDS[0], 1, "a", "X", -1.0), (ENDS[0], 1, "b", "Y", -1.0), (ENDS[1], 1, "a", "X", 0.1), (ENDS[2], 1, "b", "Y", 0.3)]


def test_calendar_audit_names_the_damage(spark):
    days = model.dim_date(spark)

    def failed(calendar):
        report = date_dimension_audit(calendar).collect()
        assert len(report) == 13
        return {r.check_name: r.actual_count for r in report if r.status == "FAIL"}

    day = F.col("calendar_date") == "2020-02-29"
    assert failed(days) == {}
    assert failed(days.where(~day)) == {"row_count_difference": 1, "missing_dates_in_span": 1, "month_end_rows": 167, "leap_day_rows": 2}
    assert failed(days.union(days.where("calendar_date = '2020-02-03'"))) == {"row_count_difference": 1, "duplicate_date_keys": 1}
    assert failed(days.withColumn("month_name", F.when(day, "Feb").otherwise(F.col("month_name")))) == {"label_mismatches": 1}
    assert failed(days.withColumn("is_month_end", F.when(~day, F.col("is_month_end")))) == {"period_end_flag_mismatches": 1, "null_attribute_rows": 1, "month_end_rows": 167}
    assert failed(days.limit(0))["boundary_mismatches"] == 2
    dated = spark.createDataFrame([(dt.date(2012, 1, 31),), (dt.date(2020, 1, 31),), (None,)], "report_date date")
    assert [tuple(r) for r in model.dates_without_calendar(days, {"t": dated}).collect()] == [("t", dt.date(2012, 1, 31))]


def test_reconciliation_finds_one_changed_value(spark):
    rows = spark.createDataFrame([("a", ENDS[0], 1), ("a", ENDS[1], None), ("b", ENDS[0], 2), ("b", ENDS[0], 2)], "bank_code string, report_date date, v int")
    fact = enforce_constraints(rows, ["bank_code", "report_date"], ["bank_code", "report_date"])
    changed = rows.withColumn("v", F.when(F.col("v") == 1, 7).otherwise(F.col("v")))
    found = {r.fact_name: tuple(r)[1:] for r in fact_reconciliation({"same": (rows, fact), "changed": (changed, fact)}).collect()}
    assert found == {"same": (4, 2, 2, 0, 2, "PASS"), "changed": (4, 2, 3, 1, 2, "FAIL")}


def test_ratios_show_for_exactly_one_bank(spark):
    schema = "bank_code string, report_date date, cet1_capital_million decimal(20,4), rwa_million decimal(20,4), cet1_ratio decimal(18,6), lcr_ratio decimal(18,6), nsfr_ratio decimal(18,6)"
    half = Decimal("0.5")
    fact = spark.createDataFrame([("a", ENDS[0], Decimal(9), Decimal(9), half, half, half), ("a", ENDS[1], Decimal(1000), Decimal(2000), half, None, half), ("b", ENDS[1], Decimal(1000), Decimal(2000), half, half, half)], schema)
    # "c" never reports, but belongs to the selection.
    members = spark.createDataFrame([("one", "a"), ("one", "a"), ("equal", "a"), ("equal", "b"), ("silent", "a"), ("silent", "c"), ("none", "c")], "selection string, bank_code string")
    found = {r.selection: tuple(r)[1:] for r in capital_cards(fact, members).collect()}
    assert found == {"one": (ENDS[1], 1.0, 2.0, 0.5, None, 0.5), "equal": (ENDS[1], 2.0, 4.0, None, None, None), "silent": (ENDS[1], 1.0, 2.0, None, None, None), "none": (None,) * 6}


def test_one_selection_filters_every_fact_and_prunes_folders(spark, scratch):
    dates = [dt.date(2024, 3, 31), dt.date(2024, 6, 30), dt.date(2025, 3, 31)]
    bank = spark.createDataFrame([(b, d, 1) for b in "ab" for d in dates], "bank_code string, report_date date, v int")
    macro = spark.createDataFrame([(d, 1) for d in dates], "report_date date, v int")
    facts = dict(zip(FACTS, (bank, bank, macro, macro)))
    banks = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y")], "bank_code string, sector string")
    path = f"{scratch}/star"
    store_together(spark, {"dim_date": model.dim_date(spark), "dim_bank": banks, **facts}, path, partition_by=dict.fromkeys(FACTS, ["report_date"]))
    found = selected_facts(spark, path, F.col("calendar_year") == 2024, F.col("sector") == "x")
    assert {tuple(r) for r in selection_coverage(found).collect()} == {(f, d, 1) for f in FACTS for d in dates[:2]}
    for fact in found.values():
        assert "dynamicpruning" in fact._jdf.queryExecution().executedPlan().toString()
    assert selection_coverage(selected_facts(spark, path)).agg(F.sum("row_count")).head()[0] == 18


def test_register_is_refreshed_from_the_sheets(spark):
    # Made-up sheet: a series that starts late, one without numbers, and a row that arrives twice.
    sheets, _ = price_tables(spark, {(0, 1): None, (1, 1): "n.p.", **{(k, 2): None for k in range(312)}}, repeat=True)
    proposed = register_refresh.proposed_register(sheets)
    entries = {r.series_id: (r.category_name, r.metric, r.unit, r.expected_start, r.expected_numeric_count) for r in proposed.collect()}
    assert entries == {"i": ("Food", "Index Numbers", "Index Numbers", ENDS[2], 310), "c": ("Food", "Percentage Change from Previous Period", "Percent", None, 0)}
    _, register = price_tables(spark, register={"i": {"category": "Fuel", "start": ENDS[2], "count": 310}, "gone": {"start": None, "count": 7}})
    got = {tuple(r)[2:] for r in register_refresh.register_changes(register, proposed).collect()}
    assert got == {
        ("i", "category_name", "corrected", "Fuel", "Food"),
        ("gone", "category_name", "retired", "Food", None),
        ("gone", "metric", "retired", "Index Numbers", None),
        ("gone", "unit", "retired", "Percent", None),
        ("gone", "expected_numeric_count", "retired", "7", None),
        ("c", "category_name", "added", None, "Food"),
        ("c", "metric", "added", None, "Percentage Change from Previous Period"),
        ("c", "unit", "added", None, "Percent"),
        ("c", "expected_numeric_count", "added", None, "0"),
    }
    assert register_refresh.register_changes(proposed, proposed).count() == 0


def test_lost_rows_and_values_fail_the_publication(spark):
    model_table = spark.createDataFrame([("a", 0), ("", None), (None, 2)], "name string, n int")
    types = {"t": {"name": "text", "n": "whole number"}}

    def statuses(stored, table=model_table):
        return {r.column_name: r.status for r in publication.compare_published({"t": table}, {"t": stored}, types).collect()}

    assert statuses(model_table) == {"name": "PASS", "n": "PASS"}
    assert statuses(model_table.fillna(0)) == {"name": "PASS", "n": "FAIL"}
    assert statuses(model_table.limit(2)) == {"name": "FAIL", "n": "FAIL"}
    assert statuses(model_table.limit(0), model_table.limit(0)) == {"name": "FAIL", "n": "FAIL"}

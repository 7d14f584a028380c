"""Releases of a table, sheet ranges as tables, and workbook ranges, on small made-up data with faults."""

import datetime as dt
import os
import tracemalloc
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.reconcile import cell_changes
from ledgerlens.plans import columns as C
from ledgerlens.plans.releases import KEY, adopt_panel_release, release_issues
from ledgerlens.sources.releases import ReleaseRejectedError, current_release, read_release
from ledgerlens.sources.sheet_tables import load_sheet_tables, read_sheet_table
from ledgerlens.sources.workbook import CellRange, compare_with_workbooks, parse_workbook

from tests.test_workbook import write_book

END = [dt.date(2025, 11, 30), dt.date(2025, 12, 31), dt.date(2026, 1, 31)]
AMOUNTS = list(C.BANK_MONTHLY_AMOUNTS)


def panel(spark, cells):
    """A monthly fact of banks by dates, each row with one number in all amounts."""
    schema = ", ".join(["bank_code string", "report_date date", *[f"{a} decimal(20,4)" for a in AMOUNTS]])
    return spark.createDataFrame([(b, d, *[None if v is None else Decimal(v)] * len(AMOUNTS)) for (b, d), v in cells.items()], schema)


def test_changes_turn_the_old_release_into_the_new_one(spark, scratch):
    old = {("a", END[0]): 1, ("a", END[1]): 2, ("b", END[0]): 5}
    new = {("a", END[1]): 3, ("a", END[2]): 4, ("b", END[0]): 5}
    path = os.path.join(scratch, "fact")
    assert {r.change_type for r in adopt_panel_release(spark, panel(spark, old), path).collect()} == {"added"}
    changes = adopt_panel_release(spark, panel(spark, new), path)
    found = {(r.bank_code, r.report_date): (r.change_type, r.old_value, r.new_value) for r in changes.where("column_name = 'loans_million'").collect()}
    assert found == {("a", END[0]): ("withdrawn", 1, None), ("a", END[1]): ("revised", 2, 3), ("a", END[2]): ("added", None, 4)}
    assert changes.count() == 3 * len(AMOUNTS)
    assert current_release(spark, path) == 2 and read_release(spark, path, 1).count() == 3
    back = cell_changes(read_release(spark, path), read_release(spark, path, 1), KEY, AMOUNTS)
    assert {r.change_type for r in back.where(F.col("report_date") == END[0]).collect()} == {"added"}
    assert cell_changes(read_release(spark, path), read_release(spark, path), KEY, AMOUNTS).count() == 0


def test_a_faulty_or_stopped_release_leaves_the_earlier_one(spark, scratch):
    path = os.path.join(scratch, "fact")
    good = panel(spark, {("a", END[0]): 1, ("b", END[1]): 2})
    adopt_panel_release(spark, good, path)
    for faulty, issue in (
        (good.where("bank_code = 'b'"), "lost_banks"),
        (good.where("bank_code = 'a'"), "earlier_last_date"),
        (good.union(good), "repeated_keys"),
        (panel(spark, {("a", END[0]): 1, ("b", END[1]): None}), "missing_values"),
        (panel(spark, {("a", dt.date(2025, 11, 29)): 1, ("b", END[1]): 2}), "dates_not_month_ends"),
        (good.limit(0), "no_rows"),
    ):
        with pytest.raises(ReleaseRejectedError) as error:
            adopt_panel_release(spark, faulty, path)
        assert issue in error.value.issues
    with pytest.raises(Exception, match="stopped"):
        adopt_panel_release(spark, good.withColumn("bank_code", F.raise_error(F.lit("stopped")).cast("string")), path)
    assert current_release(spark, path) == 1 and read_release(spark, path).count() == 2
    assert release_issues(None, good) == []


def test_sheets_become_tables_of_their_own_shape(spark, scratch):
    head = ["Series ID", "A b", None, "C.d"]
    rows = [("w 1/ü", "S", 1, ["note"]), ("w 1/ü", "S", 2, head), ("w 1/ü", "S", 2, head), ("w 1/ü", "S", 3, ["1", "2", "lost", "", "far"]), ("w 1/ü", "S", 4, ["x"]), ("w 1/ü", "S", 4, ["x"]), ("w 1/ü", "S", 5, []), ("w 1/ü", "S", 9, ["below"])]
    rows += [("v", "S", 2, ["p", "q", "Q"]), ("v", "S", 3, ["1", "2", "3"]), ("v", "T", 3, ["no header"]), ("v", "S ", 2, ["other name"]), ("u", "S", 2, ["only"])]
    sheets = spark.createDataFrame(rows, "workbook string, sheet_name string, row_number int, cells array<string>")

    def load():
        found = load_sheet_tables(sheets, {"S": "A2:D5", "T": "A2:D5"}, f"file://{scratch}", {"Series ID": "period_raw"}).collect()
        return {(r.workbook, r.sheet_name): tuple(r)[2:] for r in found}

    want = {("w 1/ü", "S"): (["period_raw", "A b", "C.d"], 4, 5), ("v", "S"): (None,) * 3, ("v", "T"): (None,) * 3, ("u", "S"): (["only"], 0, 0)}
    assert load() == want
    table = read_sheet_table(spark, f"file://{scratch}", "w 1/ü", "S")
    assert [tuple(r) for r in table.collect()] == [("1", "2", ""), ("x", None, None), ("x", None, None), (None, None, None)]
    stored = sorted(os.listdir(scratch))
    assert load() == want and sorted(os.listdir(scratch)) == stored


def test_ranges_are_compared_cell_for_cell(spark, scratch):
    write_book(os.path.join(scratch, "a.xlsx"), {"S": '<row r="2"><c r="A2"><v>1</v></c><c r="C2"><v>9</v></c></row><row r="4"><c r="B4"><v>2</v></c></row>'})
    right = [("a.xlsx", "S", 1, ["outside"]), ("a.xlsx", "S", 2, ["1", "", "other"]), ("a.xlsx", "S", 3, []), ("a.xlsx", "S", 4, [None, "2"]), ("a.xlsx", "S", 5, None)]

    def check(rows):
        stored = spark.createDataFrame(rows, "workbook string, sheet_name string, row_number int, cells array<string>")
        return [tuple(r)[2:] for r in compare_with_workbooks(stored, scratch, {"S": "A2:B5"}).collect()]

    assert check(right) == [(4, 4, 0, 0, "PASS")]
    assert check([*right, right[1]]) == [(4, 5, 0, 1, "FAIL")]
    assert check([*right[:1], ("a.xlsx", "S", 2, ["1 "]), *right[2:]]) == [(4, 4, 1, 1, "FAIL")]


def test_a_cell_in_the_last_row_needs_no_memory(scratch):
    path = os.path.join(scratch, "far.xlsx")
    write_book(path, {"S": '<row r="1"><c r="A1"><v>1</v></c></row><row r="1048576"><c r="XFD1048576"><v>2</v></c></row>'})
    with open(path, "rb") as f:
        content = f.read()
    tracemalloc.start()
    top = [r[4] for r in parse_workbook("far", path, content, {"S": CellRange.parse("A1:B3")})]
    whole = parse_workbook("far", path, content)
    first = [next(whole)[3:] for _ in range(1000)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert top == [["1", None], [None, None], [None, None]]
    assert first[0][0] == 1 and len(first[0][1]) == 16384 and first[0][1][0] == "1"
    assert peak < 200e6

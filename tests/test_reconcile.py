"""Reconciliation operators against brute force and Spark's own set operations."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.operators.reconcile import keyed_reconcile, multiset_reconcile, set_difference

ROW = st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None]))


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, max_size=12), st.lists(ROW, max_size=12))
def test_multiset_reconcile_equals_two_except_all(spark, a_rows, b_rows):
    schema = "k string, v int"
    a = spark.createDataFrame(a_rows, schema)
    b = spark.createDataFrame(b_rows, schema)
    r = multiset_reconcile(a, b).first()
    assert (r.a_rows, r.b_rows) == (len(a_rows), len(b_rows))
    assert r.only_in_a == a.exceptAll(b).count()
    assert r.only_in_b == b.exceptAll(a).count()
    assert r.a_rows - r.only_in_a == r.b_rows - r.only_in_b


def test_small_change_shows_on_both_sides(spark):
    a = spark.createDataFrame([("x", "1.0000"), ("y", "2.0000")], "k string, v string").selectExpr("k", "CAST(v AS DECIMAL(20,4)) v")
    b = spark.createDataFrame([("x", "1.0001"), ("y", "2.0000")], "k string, v string").selectExpr("k", "CAST(v AS DECIMAL(20,4)) v")
    r = multiset_reconcile(a, b).first()
    assert (r.only_in_a, r.only_in_b) == (1, 1)


def test_keyed_reconcile_null_safe_values_and_null_keys(spark):
    schema = "k date, v int"
    d1, d2, d3 = dt.date(2025, 3, 31), dt.date(2025, 6, 30), dt.date(2025, 9, 30)
    a = spark.createDataFrame([(d1, 1), (d2, None), (None, 5), (d3, 3), (d3, 3)], schema)
    b = spark.createDataFrame([(d1, 1), (d2, 2), (None, 5)], schema)
    r = keyed_reconcile(a, b, "k", ["v"]).first()
    assert (r.matched_keys, r.only_in_a, r.only_in_b, r.v_mismatches) == (2, 1, 0, 1)


def test_set_difference(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (None,)], "d int")
    b = spark.createDataFrame([(2,), (3,)], "d int")
    got = {(r.d, r.side) for r in set_difference(a, b, "d", "left", "right").collect()}
    assert got == {(1, "left"), (3, "right")}

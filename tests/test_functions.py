"""Cell, serial-date and period rules on small rows built here, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.dates import (
    MIN_SERIAL,
    is_month_end,
    is_quarter_end,
    month_end,
    months_before,
    quarter_end,
    serial_to_date,
)
from ledgerlens.functions.text import LINE_WHITESPACE, is_missing, is_number_text, parse_decimal, strip_cell


def one_col(spark, values, name="t"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_serial_dates_published_values(spark):
    df = one_col(spark, ["25384", "46234", "46265"])
    got = [r[0] for r in df.select(serial_to_date("t")).collect()]
    assert got == [dt.date(1969, 6, 30), dt.date(2026, 7, 31), dt.date(2026, 8, 31)]


def test_serial_modes_on_odd_text(spark):
    texts = ["45382\n", " 45382", "45000.5", "4.5e4", "9999999", "-5", "", None, "2958465", "0045382"]
    df = one_col(spark, texts)
    rows = df.select(
        "t",
        serial_to_date("t", strip=LINE_WHITESPACE, signed=True, min_serial=MIN_SERIAL).alias("lenient"),
        serial_to_date("t").alias("bounded"),
    ).collect()
    got = {r.t: (r.lenient, r.bounded) for r in rows}
    assert got["45382\n"] == (dt.date(2024, 3, 31), None)
    assert got[" 45382"] == (dt.date(2024, 3, 31), None)
    assert got["45000.5"] == (None, None)
    assert got["4.5e4"] == (None, None)
    assert got["9999999"] == (None, None)
    assert got["-5"] == (dt.date(1899, 12, 25), None)
    assert got["2958465"] == (dt.date(9999, 12, 31), dt.date(9999, 12, 31))
    assert got["0045382"][1] == dt.date(2024, 3, 31)
    assert got[None] == (None, None)


def test_decimal_rounding_half_away_from_zero(spark):
    df = one_col(spark, ["1.3180000000000001", "4.3499999999999996", "0.00005", "-0.00005", "  88.25  ", "1,234.5", "1e3", "12_000", "-", "n.a."])
    rows = df.select("t", parse_decimal("t", 18, 6).alias("d6"), parse_decimal("t", 20, 4).alias("d4")).collect()
    got = {r.t: (r.d6, r.d4) for r in rows}
    assert got["1.3180000000000001"][0] == Decimal("1.318000")
    assert got["4.3499999999999996"][0] == Decimal("4.350000")
    assert got["0.00005"][1] == Decimal("0.0001")
    assert got["-0.00005"][1] == Decimal("-0.0001")
    assert got["  88.25  "][1] == Decimal("88.2500")
    for bad in ["1,234.5", "1e3", "12_000", "-", "n.a."]:
        assert got[bad] == (None, None)


def test_missing_versus_unparseable(spark):
    # No-break space, ideographic space, tab and line feed count as white space.
    df = one_col(spark, [None, "", "\u00a0\u3000\t\n ", "0", "x", "+5"])
    rows = df.select("t", is_missing("t").alias("m"), is_number_text("t").alias("n"), is_number_text("t", "-").alias("n_minus")).collect()
    assert [(r.m, r.n, r.n_minus) for r in rows] == [
        (True, False, False),
        (True, False, False),
        (True, False, False),
        (False, True, True),
        (False, False, False),
        (False, True, False),
    ]


def test_strip_keeps_inner_spaces(spark):
    df = one_col(spark, ["\u3000 44 010 000043\u00a0\t"])
    assert df.select(strip_cell("t")).first()[0] == "44 010 000043"


def test_period_ends_and_labels(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 6, 1),), (dt.date(2021, 2, 28),), (dt.date(2024, 2, 29),), (dt.date(2025, 3, 31),)], "d date"
    )
    rows = df.select(
        quarter_end("d").alias("q"),
        month_end("d").alias("m"),
        months_before("d", 12).alias("p"),
        is_month_end("d").alias("me"),
        is_quarter_end("d").alias("qe"),
    ).collect()
    assert rows[0].q == dt.date(2026, 6, 30)
    assert rows[1].p == dt.date(2020, 2, 29)
    assert rows[2].p == dt.date(2023, 2, 28)
    assert [r.me for r in rows] == [False, True, True, True]
    assert [r.qe for r in rows] == [False, False, False, True]
    assert df.select(is_month_end(F.lit(None).cast("date"))).first()[0] is None

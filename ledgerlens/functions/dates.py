"""Spreadsheet day serials and period conventions.

A spreadsheet day serial counts days after 1899-12-30. Period labels follow
one of four conventions: month end, month start, quarter end, and day 1 of a
quarter's last month. These helpers convert labels to period ends and test
them, always with plain date arithmetic so that Catalyst keeps them inside
generated code.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import _col

# Day zero of spreadsheet serials.
EPOCH = _dt.date(1899, 12, 30)
# Serial of 9999-12-31, the largest date a spreadsheet stores.
MAX_SERIAL = 2958465
# Serial of 0001-01-01, the smallest date Spark stores.
MIN_SERIAL = (_dt.date(1, 1, 1) - EPOCH).days

_DIGITS = r"\A[0-9]+\z"
_SIGNED_DIGITS = r"\A-?[0-9]+\z"


def serial_number(
    text: Column | str,
    *,
    strip: str | None = None,
    signed: bool = False,
    min_serial: int = 0,
    max_serial: int = MAX_SERIAL,
) -> Column:
    """The whole number a serial text denotes, or NULL when the rule rejects it.

    ``strip`` is the set of surrounding characters removed first (``None``
    keeps the text exactly as written). Only ASCII digits, optionally after a
    minus when ``signed``, are accepted; fractions, exponents and any other
    text give NULL, as do numbers outside ``[min_serial, max_serial]``.
    """
    t = _col(text)
    if strip:
        t = F.btrim(t, F.lit(strip))
    n = t.try_cast("decimal(38,0)")
    ok = t.rlike(_SIGNED_DIGITS if signed else _DIGITS) & n.between(min_serial, max_serial)
    return F.when(ok, n.cast("int"))


def serial_to_date(
    text: Column | str,
    *,
    strip: str | None = None,
    signed: bool = False,
    min_serial: int = 0,
    max_serial: int = MAX_SERIAL,
) -> Column:
    """1899-12-30 plus the serial, or NULL when :func:`serial_number` rejects it."""
    n = serial_number(text, strip=strip, signed=signed, min_serial=min_serial, max_serial=max_serial)
    return F.date_add(F.lit(EPOCH), n)


def is_month_end(d: Column | str) -> Column:
    """True on the last day of a month; NULL for a NULL date."""
    d = _col(d)
    return d == F.last_day(d)


def is_quarter_end(d: Column | str) -> Column:
    """True on 31 March, 30 June, 30 September and 31 December."""
    d = _col(d)
    return (d == F.last_day(d)) & (F.month(d) % 3 == 0)


def is_month_start(d: Column | str) -> Column:
    """True on day 1 of a month; NULL for a NULL date."""
    return F.day(_col(d)) == 1


def is_quarter_label(d: Column | str) -> Column:
    """True on day 1 of a quarter's last month: 1 March, 1 June, 1 September and 1 December."""
    d = _col(d)
    return (F.day(d) == 1) & (F.month(d) % 3 == 0)


def month_end(d: Column | str) -> Column:
    """Last day of the date's month."""
    return F.last_day(_col(d))


def quarter_end(d: Column | str) -> Column:
    """Last day of the date's calendar quarter."""
    return F.last_day(F.add_months(F.trunc(_col(d), "quarter"), 2))


def month_index(d: Column | str) -> Column:
    """Months since year 0; differences count calendar months exactly."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def quarter_index(d: Column | str) -> Column:
    """Quarters since year 0; differences count calendar quarters exactly."""
    d = _col(d)
    return F.year(d) * 4 + F.quarter(d) - 1


def months_before(d: Column | str, months: int) -> Column:
    """Month end ``months`` months before the date's month (2021-02-28 gives 2020-02-29)."""
    return F.last_day(F.add_months(_col(d), -months))


def regime_label(d: Column | str, cutoff: _dt.date, before: str, after: str) -> Column:
    """``before`` for dates before ``cutoff``, otherwise ``after``; a NULL date takes ``after``."""
    return F.when(_col(d) < F.lit(cutoff), F.lit(before)).otherwise(F.lit(after))

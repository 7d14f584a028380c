"""Rules for raw text cells.

Raw sheets arrive as nullable text. A cell is *missing* when it is NULL or
empty after removing surrounding white space; otherwise it either *parses* as
plain decimal notation or is a *cast failure*. Missing, zero, negative and
unparseable stay four distinct states: nothing here fills or guesses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Surrounding white space removed from raw cells: space, tab, line feed,
# carriage return, no-break space (U+00A0) and ideographic space (U+3000).
CELL_WHITESPACE = " \t\n\r\u00a0\u3000"

# The narrower ASCII set (space, tab, line feed, carriage return) used by the
# lenient serial-date rule.
LINE_WHITESPACE = " \t\n\r"

# Plain decimal notation: optional minus, digits, optionally a point and digits.
_MINUS_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
# The same with either sign allowed, as the audits accept it.
_SIGNED_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cell(c: Column | str, chars: str = CELL_WHITESPACE) -> Column:
    """Remove surrounding white space; inner characters are kept."""
    return F.btrim(_col(c), F.lit(chars))


def is_missing(c: Column | str, chars: str = CELL_WHITESPACE) -> Column:
    """True when the cell is NULL or empty after stripping; never NULL."""
    c = _col(c)
    return c.isNull() | (strip_cell(c, chars) == F.lit(""))


def is_number_text(c: Column | str, signs: str = "+-") -> Column:
    """True when the stripped text is plain decimal notation.

    ``signs`` is ``"+-"`` to accept either sign (the audit rule) or ``"-"``
    to accept only a minus (the staging rule). NULL cells give False.
    """
    pattern = _SIGNED_DECIMAL if "+" in signs else _MINUS_DECIMAL
    return F.coalesce(strip_cell(c).rlike(pattern), F.lit(False))


def parse_stripped_decimal(stripped: Column, precision: int, scale: int, signs: str = "-") -> Column:
    """:func:`parse_decimal` for text already stripped of surrounding white space."""
    pattern = _SIGNED_DECIMAL if "+" in signs else _MINUS_DECIMAL
    ok = F.coalesce(stripped.rlike(pattern), F.lit(False))
    return F.when(ok, stripped.try_cast(DecimalType(precision, scale)))


def parse_decimal(c: Column | str, precision: int, scale: int, signs: str = "-") -> Column:
    """Stripped plain decimal text cast to ``decimal(precision, scale)``.

    Spark rounds half away from zero when it narrows the scale, so
    ``'4.3499999999999996'`` becomes ``4.350000``. Text that is not plain
    decimal notation, or that overflows the type, gives NULL; callers tell
    that apart from a missing cell with :func:`is_missing`.
    """
    stripped = strip_cell(c)
    return F.when(is_number_text(c, signs), stripped.try_cast(DecimalType(precision, scale)))

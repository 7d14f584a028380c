"""Column-level rules shared by all tables."""

from ledgerlens.functions.text import (
    CELL_WHITESPACE,
    LINE_WHITESPACE,
    is_missing,
    is_number_text,
    parse_decimal,
    strip_cell,
)
from ledgerlens.functions.dates import (
    EPOCH,
    MAX_SERIAL,
    is_month_end,
    is_quarter_end,
    month_index,
    quarter_end,
    quarter_index,
    regime_label,
    serial_to_date,
)

__all__ = [
    "CELL_WHITESPACE",
    "LINE_WHITESPACE",
    "EPOCH",
    "MAX_SERIAL",
    "is_missing",
    "is_month_end",
    "is_number_text",
    "is_quarter_end",
    "month_index",
    "parse_decimal",
    "quarter_end",
    "quarter_index",
    "regime_label",
    "serial_to_date",
    "strip_cell",
]

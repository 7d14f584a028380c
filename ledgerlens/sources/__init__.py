"""Reading inputs and storing tables."""

from ledgerlens.sources.tables import RawTables, read_table
from ledgerlens.sources.store import (
    TargetExistsError,
    quarantine_path,
    read_stored,
    run_location,
    store_table,
    table_exists,
    work_root,
)

__all__ = [
    "RawTables",
    "TargetExistsError",
    "quarantine_path",
    "read_stored",
    "read_table",
    "run_location",
    "store_table",
    "table_exists",
    "work_root",
]

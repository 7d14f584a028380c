"""A series register proposed from the newest detail sheets, and what it changes in the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import quarter_end, serial_to_date
from ledgerlens.functions.text import parse_decimal, strip_cell
from ledgerlens.operators.reconcile import cell_changes
from ledgerlens.plans.detail import detail_cells, detail_series_catalog

KEY = ["workbook", "source_sheet", "series_id"]
FIELDS = ["category_name", "metric", "unit", "expected_start", "expected_numeric_count"]


def proposed_register(sheet_rows: DataFrame) -> DataFrame:
    """A register entry for every series of the sheets: its labels, first quarter with a number, and how many have one.

    A quarter counts once, however often its row arrives. A series without
    numbers has no start and a count of zero. If a sheet names a series twice,
    the entry takes the labels that come first in the alphabet.
    """
    key = ["workbook", "sheet_name", "series_id"]
    quarter = F.when(parse_decimal("raw_value", 18, 6).isNotNull(), quarter_end(serial_to_date(strip_cell("period_raw"))))
    found = detail_cells(sheet_rows).select(*key, quarter.alias("quarter")).groupBy(*key)
    observed = found.agg(F.min("quarter").alias("expected_start"), F.count_distinct("quarter").cast("int").alias("expected_numeric_count"))
    labels = detail_series_catalog(sheet_rows).groupBy(*key).agg(F.min(F.struct("category_name", "metric", "unit")).alias("labels"))
    out = labels.join(observed, key, "left").select(*key, "labels.*", "expected_start", F.coalesce("expected_numeric_count", F.lit(0)).alias("expected_numeric_count"))
    return out.withColumnRenamed("sheet_name", "source_sheet")


def register_changes(register: DataFrame, proposed: DataFrame) -> DataFrame:
    """Every field that ``proposed`` changes, as text: entries ``added``, ``retired`` or ``corrected``."""
    old, new = (df.select(*KEY, *[F.col(c).cast("string").alias(c) for c in FIELDS]) for df in (register, proposed))
    changes = cell_changes(old, new, KEY, FIELDS).withColumnRenamed("column_name", "field_name")
    kind = F.when(F.col("change_type") == "withdrawn", "retired").when(F.col("change_type") == "revised", "corrected")
    return changes.withColumn("change_type", F.coalesce(kind, F.col("change_type")))

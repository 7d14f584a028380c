"""Typed report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def typed_export(df: DataFrame, floating: list[str] | None = None) -> DataFrame:
    """Report columns: dates stay dates, decimals become the nearest double, NULLs survive.

    ``floating`` names the columns to convert; by default every decimal
    column. Nothing is rescaled, rounded, filled or dropped.
    """
    if floating is None:
        floating = [f.name for f in df.schema.fields if isinstance(f.dataType, DecimalType)]
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name) if f.name in floating else F.col(f.name)
            for f in df.schema.fields
        ]
    )

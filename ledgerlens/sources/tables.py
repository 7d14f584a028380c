"""Stored input tables.

Every raw sheet is stored as one Parquet table per name under a folder. The
reader only names the table; column pruning and filters reach the Parquet
scan through Catalyst because nothing here materialises data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLE_NAMES = (
    "madis_raw",
    "adi_quarterly_raw",
    "bank_register",
    "rate_monthly_raw",
    "cpi_monthly_raw",
    "cpi_quarterly_raw",
    "sheet_rows",
    "series_register",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of the banking model, read lazily from one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def madis_raw(self) -> DataFrame:
        return self.table("madis_raw")

    def adi_quarterly_raw(self) -> DataFrame:
        return self.table("adi_quarterly_raw")

    def bank_register(self) -> DataFrame:
        return self.table("bank_register")

    def rate_monthly_raw(self) -> DataFrame:
        return self.table("rate_monthly_raw")

    def cpi_monthly_raw(self) -> DataFrame:
        return self.table("cpi_monthly_raw")

    def cpi_quarterly_raw(self) -> DataFrame:
        return self.table("cpi_quarterly_raw")

    def sheet_rows(self) -> DataFrame:
        return self.table("sheet_rows")

    def series_register(self) -> DataFrame:
        return self.table("series_register")

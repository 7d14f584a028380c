"""Observations against the date ranges in which their series should have them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def within_ranges(observations: DataFrame, ranges: DataFrame, keys: list[str], date: str, first: str, last: str, flag: str) -> DataFrame:
    """Add ``flag``: whether an observation's date lies in a range of its series, both ends included.

    ``ranges`` may hold several ranges for a series. They are brought together
    first, so no observation is repeated and the join is on ``keys`` alone. It
    hashes the ranges, one row per series, so the observations pass unsorted.
    The flag is NULL for a series without ranges and for a NULL date.
    """
    each = ranges.groupBy(*keys).agg(F.collect_set(F.struct(F.col(first).alias("first"), F.col(last).alias("last"))).alias("_ranges"))
    inside = F.exists("_ranges", lambda r: F.col(date).between(r["first"], r["last"]))
    return observations.join(each.hint("shuffle_hash"), keys, "left").withColumn(flag, inside).drop("_ranges")

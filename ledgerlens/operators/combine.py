"""Combining small results without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(values: dict[str, DataFrame], cast: str = "bigint") -> DataFrame:
    """One row whose columns are the single values of single-column, single-row DataFrames.

    The inputs are stacked with a union and pivoted by one global aggregate,
    so no join (and no cross join) is needed to put them side by side.
    """
    parts = [df.select(F.lit(name).alias("_k"), F.col(df.columns[0]).cast(cast).alias("_v")) for name, df in values.items()]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.max(F.when(F.col("_k") == n, F.col("_v"))).alias(n) for n in values])


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

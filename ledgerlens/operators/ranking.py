"""Ranking within groups without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int, spread: Column, buckets: int = 64
) -> DataFrame:
    """The first ``n`` rows of each group under ``order``, in two rounds.

    Round one ranks within (group, bucket of ``spread``) and keeps each
    bucket's first ``n``; round two ranks those survivors within the group.
    A group of any size is thus ranked by many tasks, and the second round
    sees at most ``buckets * n`` rows per group. Ties are broken by
    ``order`` as given; callers that only sum the values are unaffected.
    """
    bucket = F.pmod(F.hash(spread), F.lit(buckets))
    local = Window.partitionBy(*group, bucket).orderBy(*order)
    survivors = df.withColumn("_bucket", bucket).withColumn("_rank", F.row_number().over(local)).where(F.col("_rank") <= n)
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn("_rank", F.row_number().over(final)).where(F.col("_rank") <= n).drop("_bucket", "_rank")


def top_values_per_group(df: DataFrame, group: list[str], value: str, n: int, rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    """The rows of each group with fewer than ``n`` rows of a larger ``value``; ties share a rank and all stay.

    Rows are first counted by value, so that a group of any size, or a tie of
    any length, is ranked by its distinct values. Those are ranked in two
    rounds, as in :func:`top_n_per_group`, and joined back. NULL values and
    groups take no part.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_rows"))
    bucket = F.pmod(F.hash(value), F.lit(buckets))

    def larger(*by) -> Column:
        """Rows of the window with a larger value."""
        return F.sum("_rows").over(Window.partitionBy(*by).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_rows")

    survivors = counts.withColumn("_bucket", bucket).withColumn("_larger", larger(*group, "_bucket")).where(F.col("_larger") < n)
    ranked = survivors.withColumn(rank_col, (larger(*group) + 1).cast("int")).where(F.col(rank_col) <= n)
    return df.join(ranked.select(*group, value, rank_col), [*group, value])

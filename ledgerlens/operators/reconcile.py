"""Comparing two tables: as sets of periods, as row multisets and by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_difference(a: DataFrame, b: DataFrame, col: str, only_a: str, only_b: str, side_col: str = "side") -> DataFrame:
    """Distinct non-NULL values of ``col`` present on exactly one side, tagged with that side.

    One full join of the two distinct sets, instead of two set differences.
    """
    left = a.select(F.col(col)).where(F.col(col).isNotNull()).distinct().withColumn("_a", F.lit(True))
    right = b.select(F.col(col)).where(F.col(col).isNotNull()).distinct().withColumn("_b", F.lit(True))
    joined = left.join(right, col, "full")
    return joined.where(F.col("_a").isNull() | F.col("_b").isNull()).select(
        col, F.when(F.col("_a"), F.lit(only_a)).otherwise(F.lit(only_b)).alias(side_col)
    )


def multiset_reconcile(a: DataFrame, b: DataFrame) -> DataFrame:
    """Whole-row multiset comparison: ``a_rows, b_rows, only_in_a, only_in_b``.

    Rows compare on every column, NULL equal to NULL, values exact. Both
    sides are tagged and stacked, grouped once by all columns (map-side
    partial counts absorb repeats), and the surplus copies of each distinct
    row are summed. This equals two ``EXCEPT ALL`` counts with one shuffle.
    """
    cols = a.columns
    stacked = a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    per_row = stacked.groupBy(*cols).agg(F.sum("_a").alias("_na"), F.sum("_b").alias("_nb"))
    return per_row.agg(
        F.coalesce(F.sum("_na"), F.lit(0)).cast("bigint").alias("a_rows"),
        F.coalesce(F.sum("_nb"), F.lit(0)).cast("bigint").alias("b_rows"),
        F.coalesce(F.sum(F.greatest(F.col("_na") - F.col("_nb"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_a"),
        F.coalesce(F.sum(F.greatest(F.col("_nb") - F.col("_na"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_b"),
    )


def keyed_reconcile(a: DataFrame, b: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Key presence on each side and value mismatches among keys on both.

    A NULL key never matches. Repeated keys count once; a key's values
    mismatch unless both sides hold the same least and greatest value and
    agree on whether a NULL is among them (so single values compare
    NULL-safely). Output: ``matched_keys, only_in_a, only_in_b`` and
    ``<value>_mismatches`` per value column.
    """

    def per_key(df: DataFrame, tag: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(
                F.lit(True).alias(f"_{tag}"),
                *[F.min(v).alias(f"_{tag}_min_{v}") for v in values],
                *[F.max(v).alias(f"_{tag}_max_{v}") for v in values],
                *[(F.count_if(F.col(v).isNull()) > 0).alias(f"_{tag}_null_{v}") for v in values],
            )
        )

    joined = per_key(a, "a").join(per_key(b, "b"), key, "full")
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    mismatch = {}
    for v in values:
        same = (
            F.col(f"_a_min_{v}").eqNullSafe(F.col(f"_b_min_{v}"))
            & F.col(f"_a_max_{v}").eqNullSafe(F.col(f"_b_max_{v}"))
            & (F.col(f"_a_null_{v}") == F.col(f"_b_null_{v}"))
        )
        mismatch[v] = both & ~same
    return joined.agg(
        F.count_if(both).alias("matched_keys"),
        F.count_if(F.col("_b").isNull()).alias("only_in_a"),
        F.count_if(F.col("_a").isNull()).alias("only_in_b"),
        *[F.count_if(m).alias(f"{v}_mismatches") for v, m in mismatch.items()],
    )


def cell_changes(old: DataFrame, new: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """One row for every cell that differs between two versions of a table with unique keys.

    ``key``, ``column_name``, ``change_type``, ``old_value`` and ``new_value``. A
    key of one side only is ``added`` or ``withdrawn``, with NULL on the other
    side; cells of a key on both sides are ``revised``.
    """
    sides = [df.select(*key, F.struct(*columns).alias(side)) for df, side in ((old, "_old"), (new, "_new"))]
    kind = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "withdrawn").otherwise("revised")
    cells = [F.struct(F.lit(c).alias("column_name"), kind.alias("change_type"), F.col(f"_old.{c}").alias("old_value"), F.col(f"_new.{c}").alias("new_value")) for c in columns]
    found = sides[0].join(sides[1], key, "full").select(*key, F.inline(F.array(*cells)))
    return found.where(~F.col("old_value").eqNullSafe(F.col("new_value")))

"""Key, required-value and CHECK constraints enforced on a load.

Spark's Parquet tables do not enforce primary keys, NOT NULL or CHECK, so a
load validates its rows itself. Offending rows are withheld with every
reason that applies; the rest are loaded. A key held by more than one row
rejects all of those rows: nothing is de-duplicated or summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.typing import Checked


def enforce_constraints(
    df: DataFrame,
    key: list[str],
    required: list[str],
    checks: dict[str, Column] | None = None,
) -> Checked:
    """Split ``df`` into rows satisfying all constraints and rejected rows with a reason.

    Reasons, in order: ``null_value`` (a required column is NULL), each name
    of ``checks`` whose condition is false (a NULL condition passes, as a SQL
    CHECK does), and ``duplicate_key`` (the non-NULL key occurs in more than
    one row). Key counts are aggregated map-side before the shuffle, so a hot
    key costs one partial count per task rather than a skewed group.
    """
    checks = checks or {}
    not_null_key = F.lit(True)
    for k in key:
        not_null_key = not_null_key & F.col(k).isNotNull()
    duplicated = (
        df.where(not_null_key)
        .groupBy(*key)
        .count()
        .where(F.col("count") > 1)
        .select(*key, F.lit(True).alias("_duplicate_key"))
    )
    joined = df.join(duplicated, key, "left")
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    reasons = [F.when(any_null, F.lit("null_value"))]
    reasons += [F.when(cond == F.lit(False), F.lit(name)) for name, cond in checks.items()]
    reasons.append(F.when(F.col("_duplicate_key"), F.lit("duplicate_key")))
    classified = joined.select(*df.columns, F.concat_ws(";", *reasons).alias("reason"))
    return Checked(classified, tuple(df.columns), (*df.columns, "reason"), accepted_rows(df, key, required, checks))


def accepted_rows(df: DataFrame, key: list[str], required: list[str], checks: dict[str, Column] | None = None) -> DataFrame:
    """The rows that :func:`enforce_constraints` accepts when all of ``key`` is required, in one aggregate.

    A key of one row has that row's values as its minima, so no join back to
    the rows is needed. A hot key is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in key]
    single = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), *[F.min(c).alias(c) for c in others]).where("_rows = 1")
    passed = single.dropna(subset=list(dict.fromkeys([*key, *required])))
    for condition in (checks or {}).values():
        passed = passed.where(F.coalesce(condition, F.lit(True)))
    return passed.select(*df.columns)

"""Controlled refresh of the monthly bank fact: changes are listed and checked before a new release is adopted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import is_month_end
from ledgerlens.operators.reconcile import cell_changes
from ledgerlens.plans import columns as C
from ledgerlens.sources.releases import adopt_release, current_release, read_release

KEY = ["bank_code", "report_date"]


def release_issues(old: DataFrame | None, new: DataFrame) -> list[str]:
    """What speaks against a new release: lost coverage, missing values, or keys and dates that the fact can't have."""
    values = [*KEY, *C.BANK_MONTHLY_AMOUNTS]
    per_key = new.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.greatest(*[F.col(c).isNull() for c in values])).alias("nulls"))
    found = per_key.agg(
        F.max("report_date").alias("last"),
        F.coalesce(F.sum("nulls") > 0, F.lit(False)).alias("missing_values"),
        (F.count_if(F.col("rows") > 1) > 0).alias("repeated_keys"),
        (F.count_if(~is_month_end("report_date")) > 0).alias("dates_not_month_ends"),
    ).head()
    issues = [name for name in ("missing_values", "repeated_keys", "dates_not_month_ends") if found[name]]
    if found["last"] is None:
        return [*issues, "no_rows"]
    if old is not None:
        last = old.agg(F.max("report_date")).head()[0]
        if last is not None and found["last"] < last:
            issues.append("earlier_last_date")
        if old.select("bank_code").distinct().join(new.select("bank_code").distinct(), "bank_code", "left_anti").head():
            issues.append("lost_banks")
    return issues


def adopt_panel_release(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Adopt ``fact`` as the current release of the table at ``path``, and list every value that it changed.

    Raises ``ReleaseRejectedError`` and keeps the earlier release if
    :func:`release_issues` finds any.
    """
    before = current_release(spark, path)
    number = adopt_release(spark, fact, path, release_issues)
    new = read_release(spark, path, number)
    old = read_release(spark, path, before) if before else new.limit(0)
    return cell_changes(old, new, KEY, list(C.BANK_MONTHLY_AMOUNTS))

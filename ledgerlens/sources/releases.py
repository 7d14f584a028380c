"""Successive releases of one table.

A release is stored as a whole beside the earlier ones, in a folder named by
its number. It becomes the current one by the rename that puts it there, so a
stopped run changes nothing, and of two runs at once only one succeeds.
Readers of an earlier release keep it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.store import store_table, stored_names


class ReleaseRejectedError(RuntimeError):
    """Raised when a new release fails its checks; ``issues`` says which."""

    def __init__(self, issues: list[str]):
        super().__init__(", ".join(issues))
        self.issues = issues


def _release_path(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/{number:08d}"


def current_release(spark: SparkSession, path: str) -> int:
    """Number of the current release of the table at ``path``, 0 if there is none."""
    return max((int(n) for n in stored_names(spark, path) if n.isdigit()), default=0)


def read_release(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """The current release, or an earlier one by its number."""
    return spark.read.parquet(_release_path(path, number or current_release(spark, path)))


def adopt_release(
    spark: SparkSession, df: DataFrame, path: str, issues: Callable[[DataFrame | None, DataFrame], list[str]] = lambda old, new: []
) -> int:
    """Make ``df`` the current release and return its number.

    ``issues`` gets the current release (None for the first) and the new one
    as stored. If it names any, :class:`ReleaseRejectedError` is raised and the
    current release stays.
    """
    number = current_release(spark, path)
    old = read_release(spark, path, number) if number else None

    def accept(new: DataFrame) -> None:
        if found := issues(old, new):
            raise ReleaseRejectedError(found)

    store_table(spark, df, _release_path(path, number + 1), accept=accept)
    return number + 1

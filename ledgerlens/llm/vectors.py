"""Embedding columns as whole numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite, F.lit(False))


def whole_numbers(vector: str, scale: int, plus: int = 0) -> Column:
    """``floor(scale * x) + plus`` of every entry, taken as a double. Products beyond 2**61 count as that."""
    most = F.lit(float(1 << 61))

    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.least(F.lit(float(scale)) * x.cast("double"), most), -most)) + F.lit(plus).cast("long")

    return F.transform(vector, whole)

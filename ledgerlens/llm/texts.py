"""Texts as byte arrays: slices of an Arrow column, word spans and their hashes.

The functions work on the UTF-8 bytes of many texts at once, so that no
Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.store import work_root

SLICE_BYTES = 1 << 18
_C = ctypes.CDLL(None)
_BASE = 0x9E3779B97F4A7C15
#: Upper-case ASCII letters to lower case; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Slice(NamedTuple):
    """Consecutive texts of a column: their bytes end to end, and each text's limits in them."""

    first: int
    data: np.ndarray
    limits: np.ndarray


def give_back_memory() -> None:
    """Return freed memory to the system. Spark keeps Python workers that wait for their next task, several for each core."""
    pa.default_memory_pool().release_unused()
    if hasattr(_C, "malloc_trim"):
        _C.malloc_trim(0)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """Split a text column into runs of about ``most`` bytes; a longer text is a run of its own. NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else []
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(limits, limits[i] + most, "right")) - 1)
        yield Slice(i, data[limits[i] : limits[j]], limits[i : j + 1] - limits[i])
        i = j
    give_back_memory()


def word_spans(part: Slice, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every longest run of bytes for which the 256-entry table ``is_word`` is true, inside one text."""
    inside = np.zeros(len(part.data) + 2, bool)
    inside[1:-1] = is_word[part.data]
    edge = np.zeros(len(part.data) + 1, bool)
    edge[part.limits] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return starts, ends


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(n + 1, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


class SpanHashes:
    """64-bit hashes of any spans of a byte array, from one pass over the bytes.

    A hash depends only on the span's bytes. Two different words share one
    with a probability of about 1 in 2**60.
    """

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(1 << max(18, len(data).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(30))


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder, and go on from there."""
    work_root(df.sparkSession)
    return df.checkpoint()


def picked_texts(df: DataFrame, column: str, most: int) -> DataFrame:
    """Up to ``most`` different values of a text column, whole: those with the lowest hashes. Only hashes are sorted."""
    hashed = df.where(F.col(column).isNotNull()).select(F.xxhash64(column).alias("_hash"), column)
    highest = hashed.select("_hash").distinct().orderBy("_hash").limit(most).agg(F.max("_hash")).head()[0]
    return hashed.where(F.col("_hash") <= F.lit(highest)).dropDuplicates(["_hash"]).select(column)


def limit_batches(spark: SparkSession, most: int = 2 << 20) -> None:
    """Have this session hand rows to Python ``most`` bytes at a time, as ten thousand texts may be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(most))

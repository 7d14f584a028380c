"""Exact top-k inner products with a bit-sliced index.

Components are rounded down to whole numbers. The index keeps, for a block of
rows, one bitmap per component and binary digit. A query multiplies and adds
these bitmaps with bitwise operations only, which gives the digits of all
scores of the block. The best rows are then read off from the highest digit
downwards, and ties at the boundary are settled by id. Each block's index is
built once and stored; only these bitmaps travel to the queries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import limit_batches, settle


class BitSlices:
    """The index of one block of ``count`` rows: each component's lowest number, and the digits of what lies above it."""

    def __init__(self, count: int, low: np.ndarray, digits: np.ndarray):
        self.count, self.low = count, low
        words = -(-count // 64)
        self.width = len(digits) // max(1, len(low) * words)
        self.digits = digits.reshape(len(low), self.width, words)
        self.all = np.packbits(np.arange(words * 64) < count, bitorder="little").view(np.uint64)

    @classmethod
    def of(cls, rows: np.ndarray) -> BitSlices:
        """Index ``rows`` of whole numbers, one line per row."""
        low = rows.min(axis=0)
        above = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), np.uint64)
        above[: len(rows)] = rows - low
        digits = [(above >> np.uint64(k) & np.uint64(1)).astype(np.uint8) for k in range(int(above.max(initial=0)).bit_length())]
        bitmaps = [np.packbits(d, axis=0, bitorder="little").T.copy().view(np.uint64) for d in digits]
        return cls(len(rows), low, np.stack(bitmaps, 1).ravel() if bitmaps else np.zeros(0, np.uint64))

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Digits of all rows' scores, lowest first, less ``least(query)``.

        A negative factor takes the complement of a component, so that only
        positive numbers are added.
        """
        at: dict[int, list[np.ndarray]] = defaultdict(list)
        size, factors = np.abs(query), np.flatnonzero(query)
        source = np.where((query < 0)[:, None, None], ~self.digits, self.digits)
        for bit in range(int(size.max(initial=0)).bit_length()):
            used = factors[size[factors] >> bit & 1 == 1]
            for k in range(self.width):
                at[bit + k].append(source[used, k])
        out, place = [], 0
        while place <= max(at, default=-1):
            rows = np.concatenate(at.pop(place)) if place in at else np.zeros((0, len(self.all)), np.uint64)
            while len(rows) > 1:
                # Three digits of one place make a digit of it and one of the next.
                third = max(1, len(rows) // 3)
                a, b = rows[:third], rows[third : 2 * third]
                either = a ^ b
                if len(rows) > 2:
                    c = rows[2 * third : 3 * third]
                    at[place + 1].append(a & b | either & c)
                    rows = np.concatenate([either ^ c, rows[3 * third :]])
                else:
                    at[place + 1].append(a & b)
                    rows = either
            out.append(rows[0] if len(rows) else np.zeros_like(self.all))
            place += 1
        return out

    def least(self, query: np.ndarray) -> int:
        """What ``scores`` leaves out, the same for all rows."""
        return int(self.low @ query) + int(query[query < 0].sum()) * ((1 << self.width) - 1)

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows with the ``k`` highest scores, ties to the first ones, and these scores."""
        digits = self.scores(query)
        sure, open_ = np.zeros_like(self.all), self.all
        for digit in reversed(digits if self.count > k else []):
            ones = open_ & digit
            if int(np.bitwise_count(sure | ones).sum()) > k:
                open_ = ones
            else:
                sure, open_ = sure | ones, open_ & ~digit
        certain = self._rows(sure)
        rows = np.concatenate([certain, self._rows(open_)[: k - len(certain)]])
        values = np.full(len(rows), self.least(query), np.int64)
        for place, digit in enumerate(digits):
            values += (digit[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << place
        return rows, values

    def _rows(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows ``dims``, ``block``, ``rows``: about ``size`` vectors each, dealt by the hash of their id."""
    count = F.greatest(F.ceil(F.col("n") / size), F.lit(1))
    sizes = vectors.groupBy("dims").agg(F.count("*").alias("n"))
    # One row for each length of vectors: L lengths need at least L * L / 2 numbers, so they are few in any table.
    dealt = vectors.join(F.broadcast(sizes), "dims").withColumn("block", F.pmod(F.xxhash64("vec_id", "numbers"), count))
    return dealt.groupBy("dims", "block").agg(F.sort_array(F.collect_list(F.struct("vec_id", "numbers"))).alias("rows"))


def nearest_by_product(vectors: DataFrame, is_query, k: int = 20, scale: int = 64, rows: int = 16384, queries: int = 2048) -> DataFrame:
    """For each vector for which ``is_query`` holds, the ``k`` others with the highest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Components count as ``floor(scale * x)``. Vectors that are NULL, or hold a
    NULL, an infinity or no number, take no part. Vectors of different length
    aren't compared. A query's own row is left out; rows that repeat a query's
    id are its own too. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, ties to the smaller ``vec_id``. Blocks of queries meet blocks of
    rows, never single ones. Scores must fit a long.
    """
    limit_batches(vectors.sparkSession)
    numbers = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    usable = settle(usable.select("vec_id", numbers.alias("numbers"), F.size("embedding").alias("dims"), is_query.alias("is_query")))
    index = settle(_blocks(usable, rows).mapInArrow(_index, "dims int, block long, ids array<long>, low array<long>, digits binary"))
    asked = settle(_blocks(usable.where("is_query"), queries)).withColumnRenamed("block", "group")

    # Every block meets every group of queries of its length.
    blocks, groups = (df.groupBy("dims").agg(F.max(n).alias("last")) for df, n in ((index, "block"), (asked, "group")))
    up_to_last = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last")))
    keys, tasks = ["dims", "block", "group"], int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = index.join(F.broadcast(groups), "dims").withColumn("group", up_to_last).drop("last")
    right = asked.join(F.broadcast(blocks), "dims").withColumn("block", up_to_last).drop("last")
    # A stated number of tasks stays: the pairs are small, but take long.
    pairs = left.repartition(tasks, *keys).join(right.repartition(tasks, *keys), keys).select("ids", "low", "digits", "rows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, low, digits, asking in zip(*batch.columns):
                ids = own.values.to_numpy()
                sliced = BitSlices(len(ids), low.values.to_numpy(), np.frombuffer(digits.as_buffer(), np.uint64))
                found = []
                for query_id, query in zip(*_table(asking)):
                    # The query's own rows may be among the best; k more make up for them.
                    spare = k + int(np.searchsorted(ids, query_id, "right") - np.searchsorted(ids, query_id))
                    best, scores = sliced.best(query, spare)
                    other = ids[best] != query_id
                    found.append((np.full(int(other.sum()), query_id), ids[best[other]], scores[other]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stored index of each block."""
    for batch in batches:
        for dims, block, rows in zip(*batch.columns):
            ids, table = _table(rows)
            sliced = BitSlices.of(table)
            columns = [pa.array([dims.as_py()], pa.int32()), pa.array([block.as_py()])]
            columns += [pa.array([x], pa.list_(pa.int64())) for x in (ids, sliced.low)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([sliced.digits.tobytes()])], ["dims", "block", "ids", "low", "digits"])


def _table(rows: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and numbers of a block."""
    ids, numbers = rows.values.flatten()
    return ids.to_numpy(), numbers.flatten().to_numpy().reshape(len(ids), -1)

"""Best-fit packing of tokenised documents into sequences of a fixed length.

The plan needs only how many pieces there are of each length, so its size
depends on the capacity and not on the corpus:

1. Large lengths are sorted and cut into groups of equal cardinality; each is
   rounded up to the longest of its group (linear grouping).
2. With so few sizes, column generation finds how often to use each
   combination of sizes that fits a sequence.
3. Actual pieces take the places of the rounded ones, longest first.
4. What is left, and all small pieces, go where they fit best.

The plan says where the k-th piece of a length goes. Spark numbers the pieces
of each length and looks the place up.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import limit_batches, settle
from ledgerlens.llm.tokens import token_ids, token_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Run(NamedTuple):
    """Pieces ``rank`` to ``rank + count - 1`` of one length, one to a sequence from ``sequence`` on, all at ``offset``."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of sizes that fit, and how often each is used so that demand is met by the fewest sequences.

    Column generation for the linear relaxation: price the sizes by the
    current basis, fill a sequence with the most valuable combination, and
    swap it in until none is worth more than one sequence.
    """
    basis = np.diag(capacity // sizes).astype(float)
    room = np.arange(capacity + 1)
    rest = np.where(room >= sizes[:, None], room - sizes[:, None], capacity + 1)
    for _ in range(rounds):
        price = np.linalg.solve(basis.T, np.ones(len(sizes)))
        # value[r] is the best for room r with one piece more in each turn; the last entry stands for no room.
        value, choices = np.append(np.zeros(capacity + 1), -np.inf), []
        while len(choices) < capacity // sizes.min():
            gain = value[rest] + price[:, None]
            choice, best = gain.argmax(axis=0), gain.max(axis=0)
            choices.append(np.where(best > value[:-1] + 1e-12, choice, -1))
            value[:-1] = np.maximum(value[:-1], best)
        if value[capacity] <= 1 + 1e-7:
            break
        column, left = np.zeros(len(sizes)), capacity
        for choice in reversed(choices):
            if choice[left] >= 0:
                column[choice[left]] += 1
                left -= sizes[choice[left]]
        used, step = np.linalg.solve(basis, demand), np.linalg.solve(basis, column)
        ratio = np.where(step > 1e-9, np.maximum(used, 0) / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    return basis.astype(int), np.maximum(np.linalg.solve(basis, demand), 0)


class Packer:
    """Builds the runs of a plan. ``open`` holds, by room left, the ranges of equal sequences still open."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.placed = defaultdict(int)
        self.sequences = 0
        self.runs: list[Run] = []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def place(self, length: int, count: int, sequence: int, room: int) -> None:
        self.runs.append(Run(length, self.placed[length], count, sequence, self.capacity - room))
        self.placed[length] += count
        self.left[length] -= count

    def substitute(self, groups: list[list[int]], patterns: np.ndarray, times: np.ndarray) -> None:
        """Use each combination ``times`` times, with the longest pieces that its groups still have.

        Those are shorter than the rounded sizes. The last place therefore
        takes the longest piece of any group that fits the room left.
        """
        every = [x for g in groups for x in g]
        for pattern, n in zip(patterns.T, times):
            slots = [g for g, many in enumerate(pattern) for _ in range(many)]
            while n > 0 and slots:
                lengths, need = [], {}
                for k, g in enumerate(slots):
                    last, room = k == len(slots) - 1, self.capacity - sum(lengths)
                    length = next((x for x in (every if last else groups[g]) if x <= room and self.left[x] > need.get(x, 0)), None)
                    if length is not None:
                        lengths.append(length)
                        need[length] = need.get(length, 0) + 1
                if not lengths:
                    break
                many = min([n, *(self.left[x] // k for x, k in need.items())])
                room = self.capacity
                for length in lengths:
                    self.place(length, many, self.sequences, room)
                    room -= length
                self.open[room].append((self.sequences, many))
                self.sequences += many
                n -= many

    def best_fit(self, length: int) -> None:
        """Put all pieces left of a length into the fullest sequences with room for them, then into new ones."""
        while count := self.left[length]:
            room = min((r for r, ranges in self.open.items() if r >= length and ranges), default=self.capacity)
            each = room // length
            if self.open[room]:
                first, n = self.open[room].pop()
            else:
                first, n = self.sequences, -(-count // each)
                self.sequences += n
            full = min(n, count // each)
            rest = count - full * each if full < n else 0
            for start, many, copies in ((first, full, each), (first + full, 1, rest)):
                if many and copies:
                    for k in range(copies):
                        self.place(length, many, start, room - k * length)
                    self.open[room - copies * length].append((start, many))
            done = full + bool(rest)
            if n > done:
                self.open[room].append((first + done, n - done))


def packing_plan(
    counts: dict[int, int], capacity: int, sizes: int = 64, small: tuple[float, ...] = (0.125, 0.3)
) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length up to ``capacity``, in as few sequences as it can.

    ``sizes`` is the number of groups of large lengths. Lengths up to a share
    ``small`` of the capacity are left to best fit; each share is tried, and
    the plan with the fewest sequences is taken. Length zero takes no room.
    """
    return min((_plan(counts, capacity, sizes, share) for share in small), key=lambda p: p.sequences).runs


def _plan(counts: dict[int, int], capacity: int, sizes: int, small: float) -> Packer:
    packer = Packer({k: n for k, n in counts.items() if k > 0}, capacity)
    if packer.left.get(capacity):
        packer.best_fit(capacity)
    large = np.array(sorted((k for k, n in packer.left.items() if n and k > small * capacity), reverse=True))
    if len(large):
        before = np.cumsum([0, *(packer.left[int(k)] for k in large)])
        group = (before[:-1] * sizes) // before[-1]
        groups = [large[group == g].tolist() for g in np.unique(group)]
        demand = np.array([sum(packer.left[k] for k in g) for g in groups], float)
        patterns, times = combinations(np.array([g[0] for g in groups]), demand, capacity)
        packer.substitute(groups, patterns, np.floor(times + 1e-6).astype(int))
    for length in sorted(packer.left, reverse=True):
        packer.best_fit(length)
    return packer


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token pieces of every row of ``docs``: ids and an end mark, cut only if longer than ``capacity``.

    All pieces but a document's first are full. NULL text is empty and gives the end mark alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, table = np.array([end_id], "<u4").tobytes(), token_table(tokenizer)
        for batch in batches:
            doc_ids = batch.column(0)
            for first, ids, limits in token_ids(batch.column(1), table):
                raw, rows = ids.astype("<u4").tobytes(), []
                for i, (a, b) in enumerate(zip(limits[:-1].tolist(), limits[1:].tolist())):
                    own = raw[4 * a : 4 * b] + end
                    at, stop = 0, (b - a) % capacity + 1
                    for piece in range((b - a) // capacity + 1):
                        rows.append((first + i, piece, at, stop - at, zlib.crc32(own[4 * at : 4 * stop])))
                        at, stop = stop, stop + capacity
                row, *others = np.array(rows, np.int64).T
                columns = [doc_ids.take(pa.array(row)), pa.array(others[0].astype(np.int32)), *map(pa.array, others[1:])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    limit_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``; nothing is dropped.

    The pieces of one length are numbered in parallel: hashed into buckets,
    numbered there, and shifted by the sizes of the buckets before.
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = pieces.columns
    pieces = settle(pieces.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")))
    sizes = pieces.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = np.array(sorted(packing_plan(counts, capacity)), np.int64).reshape(-1, 5)
    starts = runs[:, 0] << 40 | runs[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (length, rank))
        run = runs[np.searchsorted(starts, length << 40 | rank, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])], ["sequence_id", "offset"])

    inside = Window.partitionBy("length", "_bucket").orderBy(*columns)
    ranked = pieces.withColumn("_row", F.row_number().over(inside) - 1).join(shifts, ["length", "_bucket"])
    placed = ranked.withColumn("_place", place(F.col("length"), F.col("_shift") + F.col("_row")))
    return placed.select(*columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack the tokens of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity``.

    One row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. The
    places in a sequence have no gaps. Repeated rows are packed each; an
    empty table gives an empty one; other columns are ignored.
    """
    return pack_pieces(document_pieces(docs, tokenizer, capacity, end_id), capacity)

"""Mixing the sources of a corpus to target weights.

Each source's documents are laid end to end and cut into blocks of a fixed
number of words. How often the mix takes blocks of a source follows from its
target. These draws are dealt to output shards by a multinomial draw, so every
shard holds the sources in about the target proportions. The draws of a source
go through its blocks in a pseudorandom order, all blocks once before any is
taken again. Draws and blocks then meet in a join by the block's number; no
text moves before that.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import settle

WORD = r"[^ \x09-\x0D]+"


class Mix(NamedTuple):
    """``documents``: one row each, with its ``source``'s ``source_size`` and ``target``. ``pieces``: what the mix takes, in order."""

    documents: DataFrame
    pieces: DataFrame


def target_sizes(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float) -> dict[str | None, float]:
    """What the mix should take of each source: ``share`` times all sizes, dealt by weight.

    Sources take the ``weights`` in turn, in the order of their code points,
    None last. None gets more than ``most`` times its size; what others can't
    take is dealt again by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, total = share * sum(sizes.values()), sum(weight.values())
    targets = {}
    # Sources reach their limit in this order as the share per weight grows.
    for source in sorted(order, key=lambda s: most * sizes[s] / weight[s]):
        targets[source] = min(most * sizes[source], left * weight[source] / total)
        left, total = left - targets[source], total - weight[source]
    return targets


def shuffled(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where pseudorandom orders of ``size`` things, one for each ``key``, put the thing at ``index``.

    A Feistel network permutes the numbers below a power of four; what lands
    beyond ``size`` is sent through again until it doesn't.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    half += (np.uint64(1) << (half * np.uint64(2))) < size.astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, open_ = index.astype(np.uint64), np.arange(len(index))
    while len(open_):
        h, m, k = half[open_], mask[open_], key[open_]
        left, right = out[open_] >> h, out[open_] & m
        for turn in range(1, 5):
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & m)
        out[open_] = left << h | right
        open_ = open_[out[open_] >= size[open_].astype(np.uint64)]
    return out.astype(np.int64)


def _seed(*of) -> int:
    return int.from_bytes(hashlib.sha256(repr(of).encode()).digest()[:8], "big")


def _laid_out(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` and ``first``, the words of the source before the document.

    Documents are numbered in buckets, and the buckets' sizes added up, so no
    task sees a whole source.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select("doc_id", F.col("source").cast("string"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.xxhash64(text).alias("_text"))
    sized = settle(sized.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "_text"), F.lit(buckets))))
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sized.groupBy("source", "_bucket").agg(F.sum("size").alias("_n"))
    shifts = shifts.select(F.col("source").alias("_source"), F.col("_bucket").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy("source", "_bucket").orderBy("doc_id", "_text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sized.withColumn("_end", F.sum("size").over(inside)).join(shifts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_of")))
    return placed.select("doc_id", "source", "size", (F.col("_shift") + F.col("_end") - F.col("size")).alias("first"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block: int = 64,
    shard_blocks: int = 1 << 14,
    seed: int = 0,
) -> Mix:
    """Mix ``docs`` (``doc_id``, ``source``, ``text``) by source; see :func:`target_sizes` for the first parameters.

    Sizes are words between ASCII white space. The mix takes whole blocks of
    ``block`` words, so a source misses its target by about one block at most,
    and no document is taken more than ``most`` times, rounded up. ``pieces``
    has one row for each run of words of one document: ``shard``, ``source``,
    ``draw`` (which of the source's draws took it), ``doc_id``, ``row`` (words
    of the source before the document, which tells rows with the same id
    apart), ``start`` (the first word, from 0) and ``length``. NULL texts have no
    words; NULL is a source like others; repeated rows count each. The same
    documents and seed give the same mix. One line for each source is held on
    Spark's driver.
    """
    spark = docs.sparkSession
    laid = settle(_laid_out(docs))
    sizes = {r["source"]: r["n"] for r in laid.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = target_sizes(sizes, weights, share, most)
    rows = []
    for number, (source, size) in enumerate(sorted(sizes.items(), key=lambda x: (x[0] is None, x[0] or ""))):
        blocks = -(-size // block)
        rows.append((number, source, size, float(targets[source]), blocks, round(targets[source] * blocks / size) if size else 0, _seed(seed, source) >> 1))
    sources = spark.createDataFrame(rows, "number int, _source string, source_size long, target double, blocks long, draws long, key long")
    shards = max(1, -(-sum(r[5] for r in rows) // shard_blocks))

    @F.arrow_udf("array<long>")
    def dealt(draws: pa.Array, key: pa.Array) -> pa.Array:
        even = np.full(shards, 1 / shards)
        return pa.array([np.random.default_rng(k).multinomial(n, even) for n, k in zip(draws.to_pylist(), key.to_pylist())], pa.list_(pa.int64()))

    @F.arrow_udf("long")
    def chosen(draw: pa.Array, blocks: pa.Array, key: pa.Array) -> pa.Array:
        draw, blocks, key = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (draw, blocks, key))
        return pa.array(shuffled(draw % blocks, blocks, (key + draw // blocks).astype(np.uint64)))

    counts = sources.where("draws > 0").select("number", "blocks", "key", F.posexplode(dealt("draws", "key")).alias("shard", "count"))
    before = F.sum("count").over(Window.partitionBy("number").orderBy("shard")) - F.col("count")
    # A few runs become very many draws, so they are spread by a fixed number of tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = counts.withColumn("first_draw", before).where("count > 0").repartition(tasks, "number", "shard")
    draws = runs.select("number", "blocks", "key", "shard", F.explode(F.sequence("first_draw", F.col("first_draw") + F.col("count") - 1)).alias("draw"))
    draws = draws.select("number", "shard", "draw", chosen("draw", "blocks", "key").alias("block"))

    documents = laid.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source")))
    cut = documents.where("size > 0").select(
        "number", "source", "doc_id", F.col("first").alias("row"), "size",
        F.explode(F.sequence(F.floor(F.col("first") / block), F.floor((F.col("first") + F.col("size") - 1) / block))).alias("block"),
    )
    start = F.greatest(F.col("block") * block - F.col("row"), F.lit(0))
    end = F.least((F.col("block") + 1) * block - F.col("row"), F.col("size"))
    parts = cut.select("number", "block", "source", "doc_id", "row", start.alias("start"), (end - start).alias("length"))
    # Spark can't tell how many draws there will be, and would broadcast them.
    pieces = draws.hint("merge").join(parts, ["number", "block"]).select("shard", "source", "draw", "doc_id", "row", "start", "length")
    return Mix(documents.select("doc_id", "source", "size", F.col("first").alias("row"), "source_size", "target"), pieces)


def words_taken(mix: Mix) -> DataFrame:
    """The mix's documents with ``taken``, the number of words that the mix takes of each, repeats counted."""
    taken = mix.pieces.groupBy("source", "row").agg(F.sum("length").alias("taken"))
    own = taken.select(F.col("source").alias("_source"), F.col("row").alias("_row"), "taken")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("row") == F.col("_row")) & (F.col("size") > 0)
    found = mix.documents.join(own, same, "left")
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))

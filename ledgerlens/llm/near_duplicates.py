"""Near duplicates by SimHash fingerprints, matched through the perfect Golay code.

A 64-bit fingerprint is cut into three segments. If two fingerprints differ in
at most two bits, then in some cyclic order one segment is equal and the next
one differs in at most one bit. A key is the equal segment with the Golay
codeword near the next one. One side of the join has the codeword within
distance three, which always exists and is unique. The other side also has
those at distance four, of which there are five or none; a bit of difference
between the sides then never loses the common codeword.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.texts import LOWER, give_back_memory, limit_batches, settle

SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))
_GENERATOR = 0b101011100011


def bit_majority(hashes: np.ndarray) -> int:
    """The bits that are set in more than half of 64-bit hashes."""
    block, lanes = 255, np.uint64(0x0101010101010101)
    padded = np.zeros(-(-len(hashes) // block) * block, np.uint64)
    padded[: len(hashes)] = hashes
    bits = [((padded >> np.uint64(k)) & lanes).reshape(-1, block).sum(axis=1).view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64) for k in range(8)]
    return sum(1 << (8 * byte + k) for k in range(8) for byte in range(8) if 2 * bits[k][byte] > len(hashes))


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of a text's word shingles. Words stand between ASCII white space, ASCII letters in lower case."""
    words = (text or "").encode().translate(LOWER.tobytes()).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    return bit_majority(hashes)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``text_hash`` of every row."""

    @F.arrow_udf(T.LongType())
    def of(texts: pa.Array) -> pa.Array:
        prints = np.array([simhash(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64)
        give_back_memory()
        return pa.array(prints)

    limit_batches(docs.sparkSession)
    text = F.col("text").cast("string")
    return docs.select("doc_id", of(text).alias("fingerprint"), F.xxhash64(text).alias("text_hash"))


@lru_cache(maxsize=1)
def _code() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits of each 12-bit index; for each syndrome the error within three bits, and the six within four (repeated if one)."""
    rest = np.arange(1 << 23, step=1 << 11)
    for bit in reversed(range(11, 23)):
        rest = np.where(rest >> bit & 1, rest ^ (_GENERATOR << (bit - 11)), rest)
    nearest, near, filled = np.zeros(2048, np.int64), np.zeros((2048, 6), np.int64), np.zeros(2048, int)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
        for syndrome, error in zip((rest[errors >> 11] ^ (errors & 2047)).tolist(), errors.tolist()):
            if weight < 4:
                nearest[syndrome], near[syndrome] = error, error
            else:
                filled[syndrome] += 1
                near[syndrome, filled[syndrome]] = error
    return rest, nearest, near


def match_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints for the two sides of the join: three, and eighteen with repeats."""
    rest, nearest, near = _code()
    prints = prints.view(np.uint64)
    parts = [(prints >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    one, many = [], []
    for k, equal in enumerate(parts):
        other = parts[(k + 1) % 3]
        syndrome = rest[other >> 11] ^ (other & 2047)
        key = k << 34 | equal << 12
        one.append(key | (other ^ nearest[syndrome]) >> 11)
        many.append(key[:, None] | (other[:, None] ^ near[syndrome]) >> 11)
    return np.stack(one, 1), np.concatenate(many, 1)


@F.arrow_udf(T.StructType([T.StructField(x, T.ArrayType(T.LongType())) for x in ("one", "many")]))
def _keys(prints: pa.Array) -> pa.Array:
    one, many = match_keys(prints.to_numpy(zero_copy_only=False).astype(np.int64))

    def lists(rows: list[np.ndarray]) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))

    return pa.StructArray.from_arrays([lists(list(one)), lists([np.unique(x) for x in many])], ["one", "many"])


def close_pairs(prints: DataFrame, crowded: int = 256) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints two or fewer bits apart; ``prints`` has distinct ones.

    Under a key with over ``crowded`` fingerprints, members aren't compared
    with each other. Each goes to itself and to its 64 neighbours with one bit
    changed instead. Two values meet at one of those exactly if they differ in
    at most two bits, and never more than 65 meet, who get edges to the first.
    """
    keyed = settle(prints.select("fingerprint", _keys("fingerprint").alias("k")))
    one = keyed.select(F.explode("k.one").alias("key"), F.col("fingerprint").alias("a"))
    many = keyed.select(F.explode("k.many").alias("key"), F.col("fingerprint").alias("b"))
    full = settle(one.groupBy("key").count().where(F.col("count") > crowded).select("key"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)
    pairs = one.join(full, "key", "left_anti").join(many, "key").where(near).select("a", "b")
    members = one.join(full, "key", "left_semi").select("a").union(many.join(full, "key", "left_semi").select("b")).distinct()
    flips = [0, *(1 << k for k in range(63)), -(1 << 63)]
    places = members.select("a", F.explode(F.array(*[F.col("a").bitwiseXOR(F.lit(x).cast("long")) for x in flips])).alias("place"))
    met = places.groupBy("place").agg(F.collect_set("a").alias("met")).where(F.size("met") > 1)
    return pairs.union(met.select(F.explode("met").alias("a"), F.array_min("met").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """Each ``node`` of the edges ``a``, ``b`` and the smallest node it is connected with, ``root``.

    Alternates two steps until nothing changes: nodes link their larger
    neighbours, then their smaller ones, to the smallest they know. The number
    of rounds grows with the logarithm of the longest chain.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    state = None
    while True:
        edges = settle(edges.distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)


def _rooted(marked: DataFrame) -> DataFrame:
    """Per ``fingerprint`` the ``root`` of its group, its smallest ``doc_id`` as ``first``, and its first row as ``pick``."""
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    prints = settle(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.min(row).alias("pick")))
    roots = components(close_pairs(prints.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    return settle(prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row of ``docs``.

    Rows whose fingerprints differ in at most two bits are linked, and so are
    rows linked over others; ``component_id`` is the smallest ``doc_id`` among
    them. Texts without words, NULL too, have fingerprint zero and are linked
    like any others. Repeated rows stay repeated. Other columns are ignored.
    """
    marked = settle(fingerprints(docs, shingle))
    rooted = _rooted(marked)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row of each near-duplicate group, with all columns of ``docs``: the one with the smallest ``doc_id``.

    A NULL id comes last. Different texts that share an id, or have none, are
    documents of their own; of rows equal in id and text one stays.
    """
    picks = _rooted(fingerprints(docs, shingle)).groupBy("root").agg(F.min("pick").alias("pick"))
    keep = picks.select(F.col("pick.doc_id").alias("_kept"), F.col("pick.text_hash").alias("_kept_text"))
    hashed = docs.withColumn("_text_hash", F.xxhash64(F.col("text").cast("string")))
    same = F.col("doc_id").eqNullSafe(F.col("_kept")) & (F.col("_text_hash") == F.col("_kept_text"))
    return hashed.join(keep, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")

"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers see the whole text. Where both have a token that starts with a
space at the same byte, the tokens before end together. These anchors split a
text into short windows, mostly words. A window's alignment depends only on
its token ids, so each worker keeps those it has seen, found by the ids.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm.texts import Slice, SpanHashes, limit_batches, settle, slices
from ledgerlens.llm.tokens import HashIndex, Lists, token_table
from ledgerlens.sources.store import run_location

_MOST_WINDOWS = 350_000
#: Pairs of ids that are sent to every executor at most (about 50 MB); more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


class Vocabulary(NamedTuple):
    """The bytes of all tokens end to end, where each starts, how many it has, and whether the first is a space."""

    data: np.ndarray
    first: np.ndarray
    width: np.ndarray
    spaced: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        width = np.array([len(t) for t in tokens], np.int64)
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(width) - width, width, np.array([t[:1] == b" " for t in tokens]))

    def text(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of tokens, end to end."""
        width = self.width[ids]
        ends = np.cumsum(width)
        return self.data[np.arange(width.sum()) + np.repeat(self.first[ids] - ends + width, width)]


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones themselves, the others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The tokens of a byte-level ``.json`` of tokenizers, or of a ``.model`` of sentencepiece."""
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
        return Vocabulary.of([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces])
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    byte = _byte_characters()
    tokens = {i: bytes(byte[c] for c in t) for t, i in content["model"]["vocab"].items() if all(c in byte for c in t)}
    tokens |= {t["id"]: t["content"].encode() for t in content["added_tokens"]}
    return Vocabulary.of([tokens.get(i, b"") for i in range(max(tokens) + 1)])


class Windows(NamedTuple):
    """Alignments of windows, end to end, each with the number that every window has.

    ``links`` are pairs of overlapping tokens as ``a << 32 | b``; ``text``
    lists the ids of each group between shared ends as ``a1,a2|b1;``.
    """

    links: np.ndarray
    n_links: np.ndarray
    text: np.ndarray
    n_text: np.ndarray
    n_groups: np.ndarray


@lru_cache(maxsize=1)
def _numerals(count: int) -> Vocabulary:
    return Vocabulary.of([b"%d," % i for i in range(count)])


def align_windows(a: np.ndarray, a_width: np.ndarray, a_count: np.ndarray, b: np.ndarray, b_width: np.ndarray, b_count: np.ndarray) -> Windows:
    """Align windows given by their ids end to end, the ids' numbers of bytes, and each window's number of ids."""
    a_end, b_end = np.cumsum(a_width), np.cumsum(b_width)
    window_end = a_end[np.cumsum(a_count) - 1]

    def per_window(ends: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(ends, window_end, "right"), prepend=0)

    ends = np.union1d(a_end, b_end)
    links = a[np.searchsorted(a_end, ends)].astype(np.int64) << 32 | b[np.searchsorted(b_end, ends)]
    shared = np.intersect1d(a_end, b_end, assume_unique=True)
    # A group's ids of the first side stand before those of the second.
    a_until, b_until = (np.append(0, np.searchsorted(x, shared, "right")) for x in (a_end, b_end))
    a_group, b_group = np.searchsorted(shared, a_end), np.searchsorted(shared, b_end)
    a_place, b_place = np.arange(len(a)) + b_until[a_group], np.arange(len(b)) + a_until[b_group + 1]
    ids, mark = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[a_place], ids[b_place] = a, b
    mark[a_place[a_until[1:] - 1]], mark[b_place[b_until[1:] - 1]] = ord("|"), ord(";")
    numerals = _numerals(1 << int(ids.max()).bit_length())
    text, text_end = numerals.text(ids), np.cumsum(numerals.width[ids])
    text[text_end - 1] = mark
    return Windows(links, per_window(ends), text, np.diff(text_end[np.cumsum(a_count + b_count) - 1], prepend=0), per_window(shared))


class Aligner:
    """Aligns texts, and keeps the alignments of windows by the hash of their ids."""

    def __init__(self, a: str, b: str):
        self._tables, self._words = (token_table(a), token_table(b)), (vocabulary(a), vocabulary(b))
        self._clear()

    def _clear(self) -> None:
        self._index, self._links, self._groups, self._n_groups = HashIndex(), Lists(np.int64), Lists(np.uint8), Lists(np.int32)

    def _tokens(self, part: Slice) -> tuple[np.ndarray, Slice, list[np.ndarray], list[np.ndarray]]:
        """Which texts both tokenizers give back, these texts, and the ids and limits in them by tokenizer."""
        kept = np.diff(part.limits) > 0
        while True:
            own = np.repeat(kept, np.diff(part.limits))
            texts = Slice(0, part.data[own], np.append(0, np.cumsum(np.diff(part.limits)[kept])))
            found = [table.encode(texts) for table in self._tables]
            bad = np.zeros(len(texts.limits) - 1, bool)
            for words, (ids, limits) in zip(self._words, found):
                ends = np.append(0, np.cumsum(words.width[ids]))[limits]
                bad |= np.diff(ends) != np.diff(texts.limits)
            if not bad.any():
                for words, (ids, _) in zip(self._words, found):
                    wrong = np.flatnonzero(words.text(ids) != texts.data)
                    bad[np.searchsorted(texts.limits, wrong, "right") - 1] = True
            if not bad.any():
                return kept, texts, [x[0] for x in found], [x[1] for x in found]
            kept[np.flatnonzero(kept)[bad]] = False

    def align(self, part: Slice) -> Iterator[tuple]:
        """For each text of a slice the values of ``ALIGNED``."""
        kept, texts, (a, b), (a_limits, b_limits) = self._tokens(part)
        found = iter(self._aligned(texts, a, b, a_limits, b_limits) if kept.any() else ())
        for has_tokens in kept:
            yield next(found) if has_tokens else (0, 0, 0, 0, "", [], [])

    def _aligned(self, texts: Slice, a: np.ndarray, b: np.ndarray, a_limits: np.ndarray, b_limits: np.ndarray) -> Iterator[tuple]:
        widths = [words.width[ids] for words, ids in zip(self._words, (a, b))]
        starts = [np.cumsum(w) - w for w in widths]
        anchor = np.zeros((2, len(texts.data) + 1), bool)
        for k, ids in enumerate((a, b)):
            anchor[k][starts[k][self._words[k].spaced[ids]]] = True
        anchor = anchor[0] & anchor[1]
        anchor[texts.limits] = True
        at = np.flatnonzero(anchor)
        a_cut, b_cut = (np.append(np.searchsorted(s, at[:-1]), len(s)) for s in starts)
        if self._n_groups.size > _MOST_WINDOWS:
            self._clear()
        h = _hashes(a, a_cut) * np.uint64(0x9E3779B97F4A7C15) ^ _hashes(b, b_cut)
        window = self._index.find(h)
        if len(missing := np.flatnonzero(window < 0)):
            new, first, back = np.unique(h[missing], return_index=True, return_inverse=True)
            window[missing] = self._add(new, missing[first], (a, b), widths, (a_cut, b_cut))[back]
        text_window = np.searchsorted(at, texts.limits)
        links, link_limits = self._links.of(window)
        groups, group_limits = self._groups.of(window)
        n_groups = np.append(0, np.cumsum(self._n_groups.of(window)[0]))
        for i, (s, e) in enumerate(zip(text_window[:-1].tolist(), text_window[1:].tolist())):
            own = links[link_limits[s] : link_limits[e]]
            pairs, times = np.unique(own, return_counts=True)
            # The last group has no separator behind it.
            digest = hashlib.sha256(groups[group_limits[s] : group_limits[e] - 1]).hexdigest()
            n = [int(x[i + 1] - x[i]) for x in (a_limits, b_limits)]
            yield *n, int(n_groups[e] - n_groups[s]), len(own), digest, pairs, times

    def _add(self, h: np.ndarray, rows: np.ndarray, ids: tuple, widths: list, cuts: tuple) -> np.ndarray:
        sides = []
        for own, width, cut in zip(ids, widths, cuts):
            count = np.diff(cut)[rows]
            at = np.arange(count.sum()) + np.repeat(cut[rows] - np.cumsum(count) + count, count)
            sides += [own[at], width[at], count]
        found = align_windows(*sides)
        self._links.add(found.n_links, found.links)
        self._groups.add(found.n_text, found.text)
        new = self._n_groups.add(np.ones(len(rows), np.int64), found.n_groups)
        self._index.add(h, new)
        return new


def _hashes(ids: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return SpanHashes(ids).of(cuts[:-1], cuts[1:])


@lru_cache(maxsize=1)
def _aligner(a: str, b: str) -> Aligner:
    return Aligner(a, b)


def align_documents(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Store and return the alignment of every row of ``docs`` (``doc_id``, ``text``) under tokenizers ``a`` and ``b``.

    ``a`` is the file of a byte-level tokenizer, which sees the text behind a
    space; ``b`` is a sentencepiece model, which adds that space itself.
    ``pairs`` holds each pair of overlapping tokens once, as ``a << 32 | b``,
    and ``times`` how often they overlap. Texts that are NULL or empty, or that
    a tokenizer doesn't give back byte for byte, have no tokens. ``row`` tells
    rows with the same ``doc_id`` apart.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, names = _aligner(a, b), [x.split()[0] for x in ALIGNED.split(", ")]
        kinds = [*[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]
        for batch in batches:
            for part in slices(batch.column(1)):
                columns = zip(*aligner.align(part))
                own = batch.column(0).slice(part.first, len(part.limits) - 1)
                yield pa.RecordBatch.from_arrays([own, *map(pa.array, columns, kinds)], ["doc_id", *names])

    limit_batches(docs.sparkSession)
    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), F.col("text").cast("string")))
    found = docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(align, f"doc_id long, {ALIGNED}")
    path = f"{run_location(docs.sparkSession, 'alignment')}/documents"
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often tokens overlap in all documents: ``pair``, ``count``, and whether no other pair of its B id has more (``best``)."""
    each = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("x"))
    counts = each.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("count"))
    b_id = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    highest = counts.groupBy(b_id.alias("b_id")).agg(F.max("count").alias("highest"))
    return counts.join(highest, b_id == F.col("b_id")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def align_tokenizers(docs: DataFrame, a: str, b: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How well the tokens of two tokenizers fit together in each row of ``docs``; see :func:`align_documents`.

    ``n_a`` and ``n_b`` tokens, ``n_groups`` between shared ends, ``n_links``
    (pairs of overlapping tokens), ``n_best`` (links that are their B token's
    most frequent in all documents, ties included), ``count_sum`` (the links'
    counts in all documents) and ``groups_sha256`` of the groups' ids.
    """
    aligned = align_documents(docs, a, b)
    counts = settle(pair_counts(aligned))
    if counts.count() <= broadcast_pairs:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", F.col("x.pairs").alias("pair"), "x.times")
    found = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return aligned.join(found, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256")

"""Removal of benchmark passages from documents, found with an FM-index per shard of documents.

A window is a run of consecutive words of a benchmark item. Documents are
indexed in shards of a quarter megabyte: the words that the benchmark also has
become numbers, and stretches too short for any window are left out, as no
window can occur there. All windows are searched backwards at once through
the ranks of a wavelet matrix; sampled suffix positions tell where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlens.llm.texts import LOWER, Slice, SpanHashes, limit_batches, slices, word_spans

#: Digits, letters and every byte of a character outside ASCII; upper case is lowered first.
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True

HITS = T.StructType(
    [T.StructField(x, T.LongType()) for x in ("n_words", "n_hit")]
    + [T.StructField("items", T.ArrayType(T.LongType()))]
    + [T.StructField(x, T.ArrayType(T.IntegerType())) for x in ("starts", "ends")]
)


def words_of(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words of a slice, ASCII letters in lower case."""
    low = part._replace(data=LOWER[part.data])
    starts, ends = word_spans(low, WORD)
    return starts, ends, SpanHashes(low.data).of(starts, ends)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of the suffixes of ``text``, by sorting on ever longer beginnings."""
    order = np.argsort(text, kind="stable")
    rank = np.empty(len(text), np.int64)
    rank[order] = np.cumsum(np.append(0, np.diff(text[order]) != 0))
    step = 1
    while rank.max(initial=0) < len(text) - 1:
        key = (rank << 32) + np.append(rank[step:] + 1, np.zeros(min(step, len(text)), np.int64))
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.append(0, np.diff(key[order]) != 0))
        step *= 2
    return order


class FMIndex:
    """Search for sequences in ``text``, an array of numbers from 1 on."""

    SAMPLE = 8

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0).astype(np.int64)
        suffixes = suffix_array(text)
        last = text[suffixes - 1]
        self.size = len(text)
        self.before = np.searchsorted(text[suffixes], np.arange(text.max() + 2))
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(~ones)), int((~ones).sum())))
            last = np.concatenate([last[~ones], last[ones]])
        sampled = suffixes % self.SAMPLE == 0
        self.sampled, self.nth, self.positions = sampled, np.cumsum(sampled) - 1, suffixes[sampled]
        self.last = text[suffixes - 1]

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands before suffixes above each row."""
        low = np.zeros_like(row)
        for bit, zeros, n in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            low = np.where(one, n + low - zeros[low], zeros[low])
            row = np.where(one, n + row - zeros[row], zeros[row])
        return row - low

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the rows of ``patterns``: the row's number and the place in the text."""
        which = np.flatnonzero((patterns < len(self.before) - 1).all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size)
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[which, column]
            low = self.before[symbol] + self._rank(symbol, low)
            high = self.before[symbol] + self._rank(symbol, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        many = high - low
        rows = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
        return np.repeat(which, many), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        places, steps, open_ = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            done = self.sampled[rows]
            places[open_[done]] = self.positions[self.nth[rows[done]]] + steps
            open_, rows = open_[~done], rows[~done]
            symbol = self.last[rows]
            rows = self.before[symbol] + self._rank(symbol, rows)
            steps += 1
        return places


class Windows:
    """The distinct windows of benchmark items, and the items that have each."""

    def __init__(self, items: list[tuple[int, str]], size: int):
        texts = pa.array([text for _, text in items], pa.string())
        by_length: dict[int, dict[bytes, set[int]]] = {}
        for part in slices(texts):
            starts, _, h = words_of(part)
            limits = np.searchsorted(starts, part.limits)
            for i, (a, b) in enumerate(zip(limits[:-1].tolist(), limits[1:].tolist())):
                length = min(size, b - a)
                for k in range(a, b - length + 1 if length else a):
                    by_length.setdefault(length, {}).setdefault(h[k : k + length].tobytes(), set()).add(items[part.first + i][0])
        hashed = {n: np.frombuffer(b"".join(found), np.uint64).reshape(-1, n) for n, found in by_length.items()}
        self.words = np.unique(np.concatenate([x.ravel() for x in hashed.values()])) if hashed else np.zeros(0, np.uint64)
        self.patterns = {n: np.searchsorted(self.words, x) + 2 for n, x in hashed.items()}
        self.items = {n: [sorted(x - {None}) for x in found.values()] for n, found in by_length.items()}

    def scan(self, part: Slice) -> Iterator[tuple[int, int, list[int], list[int], list[int]]]:
        """For each text of a slice: words, words hit, items found, and starts and ends of the hit stretches in bytes."""
        starts, ends, h = words_of(part)
        limits = np.searchsorted(starts, part.limits)
        hit, found = np.zeros(len(starts), bool), {}
        if len(self.words) and len(starts):
            at = np.minimum(np.searchsorted(self.words, h), len(self.words) - 1)
            known = np.concatenate([[False], self.words[at] == h, [False]])
            edge = np.zeros(len(starts) + 1, bool)
            edge[limits] = True
            first = np.flatnonzero(known[1:] & (edge | ~known[:-1]))
            stop = np.flatnonzero(known[:-1] & (edge | ~known[1:]))
            long_enough = stop - first >= min(self.patterns)
            first, many = first[long_enough], (stop - first)[long_enough]
            if len(first):
                # Each stretch and a separator (1) behind it; place[i] is the word that number i stands for.
                inside = np.cumsum(many + 1) - many - 1
                place = np.arange(int((many + 1).sum())) + np.repeat(first - inside, many + 1)
                text = at[np.minimum(place, len(at) - 1)] + 2
                text[inside + many] = 1
                index = FMIndex(text)
                for length, patterns in self.patterns.items():
                    which, where = index.search(patterns)
                    words = place[where]
                    hit[(words[:, None] + np.arange(length)).ravel()] = True
                    docs = np.searchsorted(limits, words, "right") - 1
                    for doc, k in np.unique(np.stack([docs, which], 1), axis=0).tolist() if len(docs) else ():
                        found.setdefault(doc, set()).update(self.items[length][k])
        total = np.append(0, np.cumsum(hit))
        for i, (a, b) in enumerate(zip(limits[:-1].tolist(), limits[1:].tolist())):
            n = int(total[b] - total[a])
            spans = [], []
            if n:
                own = np.concatenate([[False], hit[a:b], [False]])
                change = np.flatnonzero(own[1:] != own[:-1])
                offset = int(part.limits[i])
                spans = (starts[a + change[::2]] - offset).tolist(), (ends[a + change[1::2] - 1] - offset).tolist()
            yield b - a, n, sorted(found.get(i, ())), *spans


def benchmark_hits(benchmark: DataFrame, size: int = 10, most_chars: int = 2 << 20) -> list:
    """Functions from a text column to its hits, one for each ``most_chars`` characters of ``benchmark`` (``item_id``, ``text``).

    The benchmark's windows go to every executor and take about a hundred
    bytes for each character, hence the limit for one function; a longer benchmark gives more functions, whose hits are merged.
    """
    limit_batches(benchmark.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    groups = max(1, -(-(items.agg(F.sum(F.length("text"))).head()[0] or 0) // most_chars))

    def searcher(group: int):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group)
        windows = Windows([tuple(r) for r in own.collect()], size)

        @F.arrow_udf(HITS)
        def hits(texts: pa.Array) -> pa.Array:
            rows = [x for part in slices(texts) for x in windows.scan(part)]
            return pa.array([dict(zip(("n_words", "n_hit", "items", "starts", "ends"), x)) for x in rows], to_arrow_type(HITS))

        return hits

    return [searcher(g) for g in range(groups)]


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    out = []
    for text, first, stop in zip(texts, starts.to_pylist(), ends.to_pylist()):
        text = text.as_py()
        if first:
            raw = text.encode()
            text = b"".join(raw[a:b] for a, b in zip([0, *stop], [*first, len(raw)])).decode()
        out.append(text)
    return pa.array(out, pa.string())


def remove_spans(text: Column, hits: Column) -> Column:
    """The text without its hit stretches; other texts stay as they are."""
    return F.when(F.size(hits["starts"]) > 0, _without(text, hits["starts"], hits["ends"])).otherwise(text)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """All rows and columns of ``docs``, and a last column ``hits`` of the benchmark windows in ``text``.

    Words are runs of digits, letters and characters outside ASCII, ASCII
    letters in lower case. An item shorter than ``size`` words is one window.
    ``hits`` has the numbers of words and of words in windows, the ids of the
    items found, and the merged stretches as byte positions. NULL text has no
    words. Items with the same id count once; those without an id mark words
    but aren't listed.
    """
    first, *more = benchmark_hits(benchmark, size)
    out = docs.withColumn("hits", first(F.col("text").cast("string")))
    for search in more:
        out = out.withColumn("hits", _merged(F.col("hits"), search(F.col("text").cast("string")), F.col("text").cast("string")))
    return out


@F.arrow_udf(HITS)
def _merged(one: pa.Array, two: pa.Array, texts: pa.Array) -> pa.Array:
    """Hits of two searches in the same text."""
    out = []
    for part in slices(texts):
        starts, _, _ = words_of(part)
        limits = np.searchsorted(starts, part.limits)
        for i in range(len(limits) - 1):
            pair = one[part.first + i].as_py(), two[part.first + i].as_py()
            own, spans = starts[limits[i] : limits[i + 1]] - part.limits[i], []
            for a, b in sorted((a, b) for x in pair for a, b in zip(x["starts"], x["ends"])):
                follows = spans and np.searchsorted(own, a) <= np.searchsorted(own, spans[-1][1])
                spans[-1:] = [(spans[-1][0], max(b, spans[-1][1]))] if follows else [*spans[-1:], (a, b)]
            n_hit = sum(int(np.searchsorted(own, b) - np.searchsorted(own, a)) for a, b in spans)
            items = sorted({k for x in pair for k in x["items"]})
            out.append(dict(n_words=pair[0]["n_words"], n_hit=n_hit, items=items, starts=[a for a, _ in spans], ends=[b for _, b in spans]))
    return pa.array(out, to_arrow_type(HITS))

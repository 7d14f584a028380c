"""Language identification with interpolated Kneser-Ney character models.

The model of a language predicts each letter from up to three letters before
it in the same word. All languages share sorted arrays of n-gram codes, with a
column of log probabilities each. A text's language is the one with the lowest
cross-entropy per letter. A text whose entropy is far above what is usual for
that language is rejected.

A model that is small enough goes to every executor. The n-grams of a larger
one stay in a stored table. Texts are then scored in blocks, each with a model
of just the n-grams that it asks the table for. Both ways give the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlens.llm.texts import limit_batches, settle, slices

UNKNOWN = "und"
ORDER = 4
RESULT = T.StructType(
    [
        T.StructField("language", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("entropy", T.DoubleType()),
        T.StructField("rejected", T.BooleanType()),
    ]
)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point a 16-bit code of its lower-case letter, or 0 if it isn't a letter."""
    codes = np.zeros(0x110000, np.uint16)
    for c in range(0x110000):
        if (ch := chr(c)).isalpha():
            codes[c] = ord(ch.lower()[0]) & 0xFFFF or 1
    return codes


def ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first one's row, a 64-bit code of every letter and the three before it, and each text's limits.

    Letters before the word's start are 0. A code has 16 bits a letter, the last letter lowest.
    """
    for part in slices(texts):
        points = np.frombuffer(part.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        begins = np.append(0, np.cumsum((part.data & 0xC0) != 0x80))
        limits = begins[part.limits]
        letters = np.zeros(len(points) + 3, np.uint64)
        letters[3:] = _letters()[points]
        code, unbroken = letters[3:].copy(), letters[3:] > 0
        first = np.zeros(len(points) + 1, bool)
        first[limits] = True
        for back in (1, 2, 3):
            # A text's first letters have none before them.
            starts = first[:-1] if back == 1 else starts | np.append(np.zeros(back - 1, bool), first[: len(points) - back + 1])[: len(points)]
            before = letters[3 - back : len(letters) - back]
            unbroken = unbroken & (before > 0) & ~starts
            code |= np.where(unbroken, before, 0).astype(np.uint64) << np.uint64(16 * back)
        kept = letters[3:] > 0
        yield part.first, code[kept], np.append(0, np.cumsum(kept))[limits]


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``lang``, ``code`` and ``n`` over all rows of ``docs`` (``lang``, ``text``). Tasks add up their own before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def total(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            codes, n = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(codes, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(codes[order]) > 0))
            return codes[order][first], np.add.reduceat(n[order], first)

        def flush(lang: str) -> pa.RecordBatch:
            codes, n = total(held.pop(lang))
            return pa.RecordBatch.from_pydict({"lang": [lang] * len(codes), "code": codes.view(np.int64), "n": n})

        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                for _, codes, _ in ngrams(batch.column(1).filter(pa.compute.equal(batch.column(0), lang))):
                    if len(codes):
                        held.setdefault(lang, []).append(np.unique(codes, return_counts=True))
                if len(held.get(lang, ())) >= 64:
                    held[lang] = [total(held[lang])]
                    if len(held[lang][0][0]) > 1 << 20:
                        yield flush(lang)
        for lang in list(held):
            yield flush(lang)

    found = docs.select("lang", F.col("text").cast("string")).where("lang IS NOT NULL AND text IS NOT NULL")
    return found.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


class Order(NamedTuple):
    """Sorted n-grams of one length in one language with their counts, and their contexts.

    A context has the sum and the number of its n-grams. ``discount`` is what
    each count gives to the order below.
    """

    codes: np.ndarray
    n: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    discount: float


def _discount(ones: int, twos: int) -> float:
    return min(0.9, max(0.1, ones / max(1, ones + 2 * twos)))


def _orders(codes: np.ndarray, n: np.ndarray) -> list[Order]:
    """Orders 1 to ``ORDER`` of one language. Lower ones count the different letters that an n-gram follows."""
    counts = [(codes, n)]
    for k in reversed(range(1, ORDER)):
        shorter, at = np.unique(counts[0][0] & np.uint64((1 << 16 * k) - 1), return_inverse=True)
        counts.insert(0, (shorter, np.bincount(at)))
    out = []
    for codes, n in counts:
        contexts, at = np.unique(codes >> np.uint64(16), return_inverse=True)
        out.append(Order(codes, n, contexts, np.bincount(at, n), np.bincount(at), _discount((n == 1).sum(), (n == 2).sum())))
    return out


def _probabilities(orders: list[Order], width: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Interpolated Kneser-Ney estimates for one language.

    Each order has its codes, their probabilities, its contexts and the share
    that a context leaves to the order below.
    """
    below, out = None, []
    for codes, n, contexts, total, kinds, discount in orders:
        at = np.searchsorted(contexts, codes >> np.uint64(16))
        left = discount * kinds / total
        if below is None:
            lower = 1 / width
        else:
            shorter = codes & np.uint64((1 << 16 * len(out)) - 1)
            lower = below[1][np.searchsorted(below[0], shorter)]
        below = codes, (n - discount) / total[at] + left[at] * lower
        out.append((*below, contexts, left))
    return out


class LanguageModel:
    """Character models of several languages over shared sorted code arrays."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        width = len(np.unique(np.concatenate([c & np.uint64(0xFFFF) for c, _ in counts.values()]))) + 1 if counts else 1
        self._fill({x: _orders(*counts[x]) for x in sorted(counts)}, width)

    @classmethod
    def of_orders(cls, orders: dict[str, list[Order]], width: int, limits: np.ndarray) -> LanguageModel:
        """A model of some n-grams out of a larger one. With each must come its endings and all their contexts."""
        model = cls.__new__(cls)
        model._fill(orders, width)
        model.limits = limits
        return model

    def _fill(self, orders: dict[str, list[Order]], width: int) -> None:
        self.languages = list(orders)
        self.limits = np.full(len(self.languages), np.inf)
        self.floor = np.float32(np.log(1 / width))
        single = [_probabilities(x, width) for x in orders.values()]
        self.orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for k in range(ORDER if single else 0):
            contexts = np.unique(np.concatenate([s[k][2] for s in single]))
            left = np.zeros((len(contexts), len(single)), np.float32)
            codes = np.unique(np.concatenate([s[k][0] for s in single]))
            for i, s in enumerate(single):
                left[np.searchsorted(contexts, s[k][2]), i] = np.log(s[k][3])
            self.orders.append((np.zeros(0, np.uint64), np.zeros((0, len(single)), np.float32), contexts, left))
            known = self._log(codes, k + 1)
            for i, s in enumerate(single):
                known[np.searchsorted(codes, s[k][0]), i] = np.log(s[k][1])
            self.orders[k] = codes, known, contexts, left

    def _log(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each code's last letter in each language; what an order lacks comes from the one below."""
        if not order:
            return np.full((len(codes), len(self.languages)), self.floor)
        known, logs, contexts, left = self.orders[order - 1]
        at = np.minimum(np.searchsorted(known, codes), max(0, len(known) - 1))
        missing = np.flatnonzero(known[at] != codes) if len(known) else np.arange(len(codes))
        out = logs[at] if len(known) else np.empty((len(codes), len(self.languages)), np.float32)
        if len(missing):
            rest = codes[missing]
            out[missing] = self._log(rest & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            if not len(contexts):
                return out
            at = np.minimum(np.searchsorted(contexts, rest >> np.uint64(16)), len(contexts) - 1)
            seen = contexts[at] == rest >> np.uint64(16)
            out[missing[seen]] += left[at[seen]]
        return out

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter of each text in each language, and its number of letters."""
        out, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for first, codes, limits in ngrams(texts):
            n = np.diff(limits)
            rows = np.flatnonzero(n)
            letters[first : first + len(n)] = n
            if len(rows):
                out[first + rows] = -np.add.reduceat(self._log(codes), limits[rows], axis=0, dtype=np.float64) / n[rows, None]
        return out, letters

    def identify(self, texts: pa.Array) -> pa.Array:
        """The best language of each text, its share among all, its entropy, and whether the text is rejected."""
        if not self.languages:
            return pa.array([dict(language=UNKNOWN, score=0.0, entropy=None, rejected=True)] * len(texts), to_arrow_type(RESULT))
        entropy, letters = self.entropies(texts)
        best = entropy.argmin(axis=1)
        least = entropy.min(axis=1)
        share = 1 / np.exp((least[:, None] - entropy) * letters[:, None]).sum(axis=1)
        none = letters == 0
        names = pa.array(np.array([*self.languages, UNKNOWN], object)[np.where(none, len(self.languages), best)], pa.string())
        columns = [names, pa.array(np.where(none, 0, share)), pa.array(least, mask=none), pa.array(none | (least > self.limits[best]))]
        return pa.StructArray.from_arrays(columns, RESULT.names)


def _asked(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """What a model needs to know for these n-grams: each order's endings (1 to ``ORDER``) and their contexts (negative)."""
    for k in range(1, ORDER + 1):
        shorter = np.unique(codes & np.uint64((1 << 16 * k) - 1 & 0xFFFFFFFFFFFFFFFF))
        yield k, shorter
        yield -k, np.unique(shorter >> np.uint64(16))


class StoredLanguageModel:
    """The same model with its n-grams in a table, for any number of them.

    The table has a row for each language, order and n-gram with its count
    ``n``. Contexts have negative orders, and the number of their n-grams in
    ``kinds``.
    """

    def __init__(self, counts: DataFrame):
        """``counts`` has ``lang``, ``code`` and ``n``, as from ``count_ngrams``."""
        tables, grams = [], counts
        for k in reversed(range(1, ORDER + 1)):
            if k < ORDER:
                shorter = F.col("code").bitwiseAND(F.lit((1 << 16 * k) - 1).cast("long"))
                grams = grams.groupBy("lang", shorter.alias("code")).agg(F.count("*").alias("n"))
            contexts = grams.groupBy("lang", F.shiftrightunsigned("code", 16).alias("code")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
            tables.append(grams.select("lang", F.lit(k).alias("order"), "code", "n", F.lit(0).cast("long").alias("kinds")))
            tables.append(contexts.select("lang", F.lit(-k).alias("order"), "code", "n", "kinds"))
        self.table = settle(reduce(DataFrame.union, tables))
        seen = self.table.where("order > 0").groupBy("lang", "order").agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).collect()
        self.discounts = {(lang, order): _discount(ones, twos) for lang, order, ones, twos in seen}
        self.languages = sorted({lang for lang, _ in self.discounts})
        self.limits = np.full(len(self.languages), np.inf)
        self.width = self.table.where("order = 1").select("code").distinct().count() + 1

    def identify(self, docs: DataFrame) -> DataFrame:
        """``doc`` and ``found`` as from ``identified``. A block is what Python gets at a time."""
        languages, discounts, width, limits = self.languages, self.discounts, self.width, self.limits

        def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for i, batch in enumerate(batches):
                block = TaskContext.get().partitionId() << 32 | i
                yield pa.RecordBatch.from_arrays([pa.array([block] * len(batch), pa.int64()), batch.column(0)], ["block", "doc"])

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.column(0).unique():
                    texts = batch.column(1).filter(pa.compute.equal(batch.column(0), block))
                    codes = np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.unique(c) for _, c, _ in ngrams(texts))]))
                    for order, own in _asked(codes):
                        columns = pa.array([block.as_py()] * len(own), pa.int64()), pa.array([order] * len(own), pa.int32()), own.view(np.int64)
                        yield pa.RecordBatch.from_pydict(dict(zip(("block", "order", "code"), columns)))

        def answer(texts: pa.Table, known: pa.Table) -> pa.Table:
            lang, order, n, kinds = (known[x].to_numpy() for x in ("lang", "order", "n", "kinds"))
            codes = known["code"].to_numpy().view(np.uint64)

            def part(x: int, k: int) -> np.ndarray:
                own = np.flatnonzero((lang == x) & (order == k))
                return own[np.argsort(codes[own])]

            orders: dict[str, list[Order]] = {}
            for x, name in enumerate(languages):
                pairs = [(part(x, k), part(x, -k), discounts[name, k]) for k in range(1, ORDER + 1)]
                orders[name] = [Order(codes[a], n[a], codes[b], n[b], kinds[b], d) for a, b, d in pairs]
            doc = texts["doc"].combine_chunks()
            found = LanguageModel.of_orders(orders, width, limits).identify(pa.compute.struct_field(doc, "text").cast(pa.string()))
            return pa.table({"doc": doc, "found": found})

        rows = docs.select(F.struct("*").alias("doc"))
        # Stored, so that a block has the same texts when it asks and when it is answered.
        blocks = settle(rows.mapInArrow(number, T.StructType([T.StructField("block", T.LongType()), *rows.schema])))
        asked = blocks.select("block", F.col("doc.text").cast("string").alias("text")).mapInArrow(ask, "block long, order int, code long").distinct()
        place = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
        known = asked.join(self.table, ["order", "code"]).select("block", place.alias("lang"), "order", "code", "n", "kinds")
        result = T.StructType([*rows.schema, T.StructField("found", RESULT)])
        return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(answer, result)


def train_language_model(docs: DataFrame, usual: float = 0.999, slack: float = 1.25, most: int = 4 << 20, rejecting: bool = True) -> LanguageModel | StoredLanguageModel:
    """Learn from the rows of ``docs`` that have ``lang`` and ``text``.

    All their n-grams count. Up to ``most`` different ones, over all languages,
    make a model that goes to every executor; more stay in a stored table. As
    that model has a number for every n-gram in every language, fewer n-grams
    fit from the seventeenth language on. A
    language's limit for rejection is the entropy that a share ``usual`` of all
    texts found to be in it stay under, times ``slack``. Without ``rejecting``
    there are no limits, which saves reading the texts once more.
    """
    limit_batches(docs.sparkSession)
    stored = settle(count_ngrams(docs))
    rows, languages = stored.agg(F.count("*"), F.count_distinct("lang")).head()
    model = StoredLanguageModel(stored) if rows * max(16, languages) > 16 * most else _collected(stored)
    if rejecting and model.languages:
        found = identified(docs.where("lang IS NOT NULL").select("text"), model).where("found.entropy IS NOT NULL")
        for lang, entropy in found.groupBy("found.language").agg(F.percentile_approx("found.entropy", usual, 100_000)).collect():
            model.limits[model.languages.index(lang)] = entropy * slack
    return model


def _collected(stored: DataFrame) -> LanguageModel:
    rows = stored.toArrow()
    langs = rows["lang"].combine_chunks().dictionary_encode()
    codes, n, at = rows["code"].to_numpy().view(np.uint64), rows["n"].to_numpy(), langs.indices.to_numpy()
    counts = {}
    for k, lang in enumerate(langs.dictionary.to_pylist()):
        own = np.flatnonzero(at == k)
        own = own[np.argsort(codes[own])]
        counts[lang] = codes[own], n[own]
    return LanguageModel(counts)


def identified(docs: DataFrame, model: LanguageModel | StoredLanguageModel) -> DataFrame:
    """Each row of ``docs`` as ``doc``, and what ``identify`` finds for its ``text`` as ``found``."""
    if isinstance(model, StoredLanguageModel):
        return model.identify(docs)
    return docs.select(F.struct("*").alias("doc"), identify(model)("text").alias("found"))


def identify(model: LanguageModel):
    """A function from a text column to ``language``, ``score`` (0 to 1), ``entropy`` and ``rejected``.

    NULL texts and texts without letters are ``und`` with score 0, and rejected.
    """

    @F.arrow_udf(RESULT)
    def found(texts: pa.Array) -> pa.Array:
        return model.identify(texts)

    return found

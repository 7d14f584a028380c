"""A convolutional text classifier for toxicity.

Every word has two hashed embeddings, one for the whole word and one for its
beginning, so that inflected forms share what is learnt. Filters over one, two
and three words slide over the text; the strongest response of each goes into
a logistic output. The threshold is calibrated for each language, which is
guessed from the words themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.decontamination import words_of
from ledgerlens.llm.texts import LOWER, Slice, SpanHashes, limit_batches, settle, slices

BUCKET_BITS = 22
BEGINNING = 5
WIDTHS = (1, 2, 3)
SIZE = 8
FILTERS = 8
#: The score at and above which a text counts as toxic, in every language.
THRESHOLD = 0.7
#: Outputs are counted in so many steps for each unit, up to the farthest from zero.
STEPS, FARTHEST = 32, 30


def word_buckets(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of every word and of its first bytes, and each text's limits in words."""
    starts, ends, words = words_of(part)
    begins = SpanHashes(LOWER[part.data]).of(starts, np.minimum(ends, starts + BEGINNING))
    shift = np.uint64(64 - BUCKET_BITS)
    return np.stack([words >> shift, (begins ^ np.uint64(1 << 63)) >> shift], 1).astype(np.int32), np.searchsorted(starts, part.limits)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityModel:
    """Trained on texts with labels 0 or 1; ``langs`` only group the thresholds."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, langs: list[str | None], rounds: int = 5, seed: int = 7):
        self.random = np.random.default_rng(seed)
        parts = [word_buckets(part) for part in slices(texts)]
        buckets = np.concatenate([np.zeros((0, 2), np.int32), *(b for b, _ in parts)])
        sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(limits) for _, limits in parts)])
        del parts
        limits = np.append(0, np.cumsum(sizes))
        doc = np.repeat(np.arange(len(sizes)), sizes)

        # One row for each bucket that three texts have; row 0 stands for all others and stays zero.
        pairs = np.unique(np.concatenate([buckets[:, k].astype(np.int64) << 32 | doc for k in (0, 1)]))
        self.buckets, first, texts_with = np.unique(pairs >> 32, return_index=True, return_counts=True)
        toxic = np.add.reduceat(labels[pairs & 0xFFFFFFFF], first) if len(first) else np.zeros(0)
        del pairs
        often = texts_with >= 3
        self.buckets, toxic, texts_with = self.buckets[often], toxic[often], texts_with[often]
        self._index = None
        positive, negative = max(1, labels.sum()), max(1, len(labels) - labels.sum())
        odds = np.log((toxic + 0.5) / positive) - np.log((texts_with - toxic + 0.5) / negative)

        self.words = self.random.normal(0, 0.05, (len(self.buckets) + 1, SIZE)).astype(np.float32)
        self.words[1:, 0] = np.clip(odds, -1, 4) / 4
        self.words[0] = 0
        self.filters = [self.random.normal(0, 0.2, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in self.filters:
            f[::SIZE, : FILTERS // 2] += 1
        self.bias = np.full(len(WIDTHS) * FILTERS, -0.3, np.float32)
        self.output = np.full(len(WIDTHS) * FILTERS, 0.2, np.float32)
        self.offset = np.array([-1.0], np.float32)

        rows = self._rows(buckets)
        self.languages = sorted({x for x in langs if x is not None})
        known = np.array([self.languages.index(x) if x is not None else -1 for x in langs], int)
        seen = np.full((len(self.words), len(self.languages)), 0.5)
        counted = known[doc] >= 0
        np.add.at(seen, (rows[counted, 0], known[doc[counted]]), 1)
        self.by_language = np.log(seen / seen.sum(axis=0)).astype(np.float32) if len(seen) else seen
        self.by_language[0] = 0

        self.shift = np.zeros(max(1, len(self.languages)))
        self.trained = bool(0 < labels.sum() < len(labels))
        if self.trained:
            self._train(rows, limits, labels, np.arange(len(labels)), rounds)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_index": None}

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        if self._index is None:
            self._index = np.zeros(1 << BUCKET_BITS, np.int32)
            self._index[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return self._index[buckets]

    def _windows(self, rows: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word vectors with two zero rows behind each text, and the texts' first and last rows."""
        behind = max(WIDTHS) - 1
        n = np.diff(limits)
        own = np.stack([limits[:-1], limits[1:]], 1) + behind * np.arange(len(n))[:, None]
        vectors = np.zeros((limits[-1] + behind * len(n) + 1, SIZE), np.float32)
        vectors[np.arange(limits[-1]) + np.repeat(own[:, 0] - limits[:-1], n)] = self.words[rows[:, 0]] + self.words[rows[:, 1]]
        return vectors, own

    def _respond(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Responses of the filters of one width at every row."""
        out = np.zeros((len(vectors), FILTERS), np.float32)
        for back in range(WIDTHS[k]):
            out[: len(vectors) - back] += vectors[back:] @ self.filters[k][back * SIZE : (back + 1) * SIZE]
        return out

    def _logits(self, rows: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Output before the logistic function, and the guessed language, of every text."""
        vectors, own = self._windows(rows, limits)
        empty = np.diff(limits) == 0
        pooled = np.concatenate([np.maximum.reduceat(self._respond(vectors, k), own.ravel())[::2] for k in range(len(WIDTHS))], axis=1)
        pooled = np.where(empty[:, None], 0, np.maximum(pooled + self.bias, 0))
        guess = np.zeros(len(empty), int)
        if len(self.languages) > 1 and limits[-1]:
            full = np.flatnonzero(~empty)
            guess[full] = np.add.reduceat(self.by_language[rows[:, 0]], limits[full], axis=0).argmax(axis=1)
        return pooled @ self.output + self.offset, guess

    def _train(self, rows: np.ndarray, limits: np.ndarray, labels: np.ndarray, chosen: np.ndarray, rounds: int) -> None:
        """Adam on the logistic loss. A filter's gradient reaches only the words of its strongest response."""
        weights = [self.words, *self.filters, self.bias, self.output, self.offset]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        weight = np.where(labels == 1, len(labels) / (2 * labels.sum()), len(labels) / (2 * (len(labels) - labels.sum())))
        chosen, step = chosen[np.diff(limits)[chosen] > 0], 0
        for _ in range(rounds):
            for batch in np.array_split(self.random.permutation(chosen), max(1, len(chosen) // 128)):
                n = (limits[1:] - limits[:-1])[batch]
                at = np.append(0, np.cumsum(n))
                own_rows = rows[np.arange(at[-1]) + np.repeat(limits[batch] - at[:-1], n)]
                vectors, own = self._windows(own_rows, at)
                padded = np.zeros((len(vectors), 2), np.int32)
                padded[np.arange(at[-1]) + np.repeat(own[:, 0] - at[:-1], n)] = own_rows
                best, pooled = [], []
                for k in range(len(WIDTHS)):
                    z = self._respond(vectors, k)
                    best.append(np.stack([a + z[a:b].argmax(axis=0) for a, b in own]))
                    pooled.append(np.take_along_axis(z, best[-1], axis=0))
                active = np.concatenate(pooled, axis=1) + self.bias
                hidden = np.maximum(active, 0)
                error = ((_sigmoid(hidden @ self.output + self.offset) - labels[batch]) * weight[batch] / len(batch)).astype(np.float32)
                back = error[:, None] * self.output * (active > 0)
                grads = [np.zeros_like(w) for w in weights]
                grads[-3], grads[-2], grads[-1] = back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)
                for k, width in enumerate(WIDTHS):
                    own_back = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(width):
                        part = slice(j * SIZE, (j + 1) * SIZE)
                        grads[1 + k][part] = np.einsum("df,dfs->sf", own_back, vectors[best[k] + j])
                        to_words = own_back[:, :, None] * self.filters[k][part].T
                        for column in (0, 1):
                            np.add.at(grads[0], padded[best[k] + j, column], to_words)
                grads[0][0] = 0
                step += 1
                for w, g, (m, v) in zip(weights, grads, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def outputs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Output before the logistic function, and the guessed language, of each text. NULL is an empty text."""
        logits, guess = [np.zeros(0)], [np.zeros(0, int)]
        for part in slices(texts):
            buckets, limits = word_buckets(part)
            for out, found in zip((logits, guess), self._logits(self._rows(buckets), limits)):
                out.append(found)
        return np.concatenate(logits), np.concatenate(guess)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Toxicity of each text, 0 to 1; a language's threshold lies at ``THRESHOLD``."""
        logits, guess = self.outputs(texts)
        return _sigmoid(logits - self.shift[guess] + np.log(THRESHOLD / (1 - THRESHOLD)))

    def set_thresholds(self, counts: np.ndarray, shared: float = 1) -> None:
        """Choose each language's cut from ``counts`` of texts by label, guessed language and step of their output.

        All languages together count as ``shared`` more texts of each label,
        which also gives a cut to languages that lack a label.
        """
        every = counts.sum(axis=1)
        every = every / every.sum(axis=1, keepdims=True)
        for k in range(len(self.shift)):
            self.shift[k] = _threshold(counts[:, k] + shared * every)


def _threshold(counts: np.ndarray) -> float:
    """The cut with the best mean of both classes' accuracies; the middle one of those."""
    clean, toxic = np.cumsum(counts / counts.sum(axis=1, keepdims=True), axis=1)
    best = np.flatnonzero(clean - toxic >= (clean - toxic).max() - 1e-9)
    return (best[len(best) // 2] + 1) / STEPS - FARTHEST


def train_toxicity_model(docs: DataFrame, labels: DataFrame, most: int = 6000) -> ToxicityModel:
    """Learn from documents with a label 0 or 1 in ``toxic``.

    The weights are fitted to up to ``most`` of them, at most half of them
    toxic. They are picked by the hash of ``doc_id``, their texts taken whole.
    A fifth of the ids is never picked. The thresholds come from all labelled
    documents that the weights weren't fitted to. Labels that are NULL don't
    count; a repeated ``doc_id`` may be used twice.
    """
    limit_batches(docs.sparkSession)
    labels = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    known = labels.join(docs.select("doc_id").distinct(), "doc_id").where(F.xxhash64("doc_id") % 5 != 0)
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id")).limit(most // 2) for k in (0, 1)]
    # The picked ids are few, whatever the corpus; only their texts are gathered.
    picked = settle(picked[0].union(picked[1]))
    rows = docs.select("doc_id", "text", "lang").join(F.broadcast(picked), "doc_id").orderBy(F.xxhash64("doc_id"), "text").toArrow()
    texts = rows["text"].cast(pa.large_string()).combine_chunks()
    model = ToxicityModel(texts, rows["toxic"].to_numpy().astype(int), rows["lang"].to_pylist())
    if not model.trained:
        return model

    @F.arrow_udf("struct<guess: int, step: int>")
    def place(texts: pa.Array) -> pa.Array:
        logits, guess = model.outputs(texts)
        steps = np.clip((logits + FARTHEST) * STEPS, 0, 2 * FARTHEST * STEPS - 1)
        return pa.StructArray.from_arrays([pa.array(guess, pa.int32()), pa.array(steps.astype(np.int32))], ["guess", "step"])

    # Texts become two numbers before they meet their labels.
    placed = docs.select("doc_id", place("text").alias("p")).join(labels, "doc_id")
    fitted = picked.select("doc_id").distinct().withColumn("fitted", F.lit(1))
    found = placed.join(F.broadcast(fitted), "doc_id", "left").groupBy(F.coalesce("fitted", F.lit(0)), "toxic", "p.guess", "p.step").count()
    counts = np.zeros((2, 2, len(model.shift), 2 * FARTHEST * STEPS))
    for *at, n in found.collect():
        counts[tuple(at)] = n
    # Without both labels among the others, the fitted documents count too.
    model.set_thresholds(counts[0] if counts[0].sum(axis=(1, 2)).all() else counts.sum(axis=0))
    return model


def score_toxicity(model: ToxicityModel):
    """A function from a text column to its score."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score

"""Whitening of embedding vectors by shifted Cholesky QR.

The components of a covariance lose half their digits when it is decomposed
itself. Here the centred rows ``A`` are written as ``Q R`` instead, with ``Q``
orthogonal, and the small matrix ``R`` is decomposed. Spark only ever adds up
Gram matrices, whose size depends on the length of a vector:

1. A first pass gives the Gram matrix of ``A``. Its diagonal is raised a
   little (the shift), so that a Cholesky factor exists for any rows.
2. Each further pass takes the rows through triangular solves with the factors
   found so far, and factors their Gram matrix again, until it is a
   projection. ``R`` is the product of the factors.
3. The singular vectors of ``R`` are the components, its singular values their
   deviations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import settle
from ledgerlens.llm.vectors import is_usable, whole_numbers

_EPS = np.finfo(float).eps
_LOW = (1 << 32) - 1
WHITENED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass
class Whitening:
    """The vectors of one length: how many, their mean as ``whole + part / count``, and what was found of them."""

    count: int
    whole: np.ndarray
    part: np.ndarray
    factors: list[np.ndarray] = field(default_factory=list)
    components: np.ndarray | None = None
    explained: np.ndarray | None = None
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.whole) - self.part / self.count

    def orthogonal(self, rows: np.ndarray) -> np.ndarray:
        """Centred rows taken through the triangular factors found so far."""
        out = self.centred(rows).T
        for factor in self.factors:
            out = np.linalg.solve(factor.T, out)
        return out.T

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components

    def deviation(self, rows: np.ndarray) -> pa.Array:
        """Sum of ``(count * x - total) ** 2``, exact; NULL if it is too large for a long."""
        size = ((self.centred(rows) * self.count) ** 2).sum(axis=1)
        # Whole numbers wrap around, so the sum is right whenever it fits.
        off = np.int64(self.count) * (rows - self.whole) - self.part
        return pa.array((off * off).sum(axis=1), mask=size > 9.2e18)


def _tables(vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of vector in a column: the length, its rows, and their numbers."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts, values = np.cumsum(sizes) - sizes, vectors.flatten().to_numpy()
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield size, rows, values[starts[rows][:, None] + np.arange(size)]


def _added(rows: DataFrame, of: Callable[[int, np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """The sum over all rows of the flat arrays that ``of(length, numbers)`` gives, for each length of vector.

    Tasks add up their own rows first and send one number for each cell.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, numbers in _tables(batch.column(0)):
                sums[size] = sums.get(size, 0) + of(size, numbers)
        for size, total in sums.items():
            columns = [np.full(len(total), size), np.arange(len(total)), total]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["size", "cell", "value"])

    parts = rows.select("numbers").mapInArrow(partial, f"size long, cell long, value {kind}")
    found: dict[int, list] = defaultdict(list)
    for size, _, value in sorted(parts.groupBy("size", "cell").agg(F.sum("value")).collect()):
        found[size].append(value)
    return {size: np.array(values) for size, values in found.items()}


def _count_and_sums(size: int, numbers: np.ndarray) -> np.ndarray:
    """The number of rows, and the sums of the lower and the higher halves of their numbers, which can't overflow."""
    return np.concatenate([[len(numbers)], (numbers & _LOW).sum(axis=0), (numbers >> 32).sum(axis=0)])


def _grams(rows: DataFrame, of: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """``B.T @ B`` of all rows ``B`` that ``of`` gives, for each length of vector. Only one triangle is sent."""

    def upper(size: int, numbers: np.ndarray) -> np.ndarray:
        rows = of(size, numbers)
        return (rows.T @ rows)[np.triu_indices(rows.shape[1])]

    out = {}
    for size, cells in _added(rows, upper, "double").items():
        width = int((2 * len(cells)) ** 0.5)
        gram = np.zeros((width, width))
        gram[np.triu_indices(width)] = cells
        out[size] = gram + np.triu(gram, 1).T
    return out


def _factor(gram: np.ndarray, count: int, first: bool) -> np.ndarray:
    """Upper Cholesky factor of a Gram matrix, with a shift in the first pass and wherever there is none without."""
    size = len(gram)
    if not first:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    shift = 11 * (count * size + size * (size + 1)) if first else 4 * size
    return np.linalg.cholesky(gram + shift * _EPS * (np.linalg.norm(gram, 2) or 1.0) * np.eye(size)).T


def fit_whitening(rows: DataFrame, components: int, passes: int = 8) -> dict[int, Whitening]:
    """The whitening of ``rows`` (``numbers``) for each length of vector.

    Directions in which the vectors don't differ are no components.
    """
    models = {}
    for size, (count, *sums) in _added(rows, _count_and_sums, "long").items():
        totals = [int(low) + (int(high) << 32) for low, high in zip(sums[:size], sums[size:])]
        whole, part = np.array([divmod(total, int(count)) for total in totals], np.int64).T
        models[size] = Whitening(int(count), whole, part)
    for k in range(passes):
        grams = _grams(rows, lambda size, numbers: models[size].orthogonal(numbers))
        if k and all(np.abs(g @ g - g).max() < 1e-12 for g in grams.values()):
            break
        for size, gram in grams.items():
            models[size].factors.append(_factor(gram, models[size].count, first=k == 0))
    for size, model in models.items():
        product = np.eye(size)
        for factor in model.factors:
            product = factor @ product
        _, values, axes = np.linalg.svd(product)
        kept = min(components, round(np.trace(grams[size])))
        axes, spread = axes[:kept], values[:kept] / np.sqrt(model.count)
        axes *= np.sign(axes[np.arange(kept), np.abs(axes).argmax(axis=1)])[:, None]
        model.components, model.explained = axes.T / spread, values[:kept] ** 2 / (values**2).sum()
    for size, gram in _grams(rows, lambda size, numbers: models[size].whitened(numbers)).items():
        # The centred rows have the mean zero, so this is their covariance.
        models[size].identity_error = float(np.abs(gram / models[size].count - np.eye(len(gram))).max(initial=0))
    return models


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, plus: int = 100_000) -> DataFrame:
    """Whitened coordinates of ``vectors`` (``vec_id``, ``embedding``), one row per vector and component.

    Entries count as ``floor(scale * x) + plus``. Vectors that are NULL or
    empty, or hold a NULL, an infinity or no number, are left out; repeated
    rows count each, other columns are ignored. Vectors of different length
    are whitened apart. Components are numbered from 1 by falling variance;
    there are fewer than ``components`` if the vectors don't differ in so many
    directions. ``n`` is the number of vectors, ``deviation`` the sum of
    ``(n * x - total) ** 2``, ``explained`` the component's share of the
    variance, and ``identity_error`` the largest entry of the whitened
    vectors' covariance less the identity.
    """
    usable = vectors.where(is_usable("embedding") & (F.size("embedding") > 0))
    rows = settle(usable.select("vec_id", whole_numbers("embedding", scale, plus).alias("numbers")))
    models = fit_whitening(rows, components)

    @F.arrow_udf(f"array<struct<{WHITENED.replace(' ', ': ')}>>".replace(",: ", ", "))
    def coordinates(numbers: pa.Array) -> pa.Array:
        parts, order = [], []
        for size, at, table in _tables(numbers):
            m = models[size]
            kept = len(m.explained)
            own = [np.tile(np.arange(1, kept + 1, dtype=np.int32), len(at)), np.full(len(at) * kept, m.count)]
            deviation = m.deviation(table).take(pa.array(np.repeat(np.arange(len(at)), kept)))
            rest = [m.whitened(table).ravel(), np.tile(m.explained, len(at)), np.full(len(at) * kept, m.identity_error)]
            cells = pa.StructArray.from_arrays([*map(pa.array, own), deviation, *map(pa.array, rest)], [x.split()[0] for x in WHITENED.split(", ")])
            parts.append(pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * kept, pa.int32()), cells))
            order.append(at)
        return pa.concat_arrays(parts).take(pa.array(np.argsort(np.concatenate(order)))) if parts else pa.array([], numbers.type)

    return rows.select("vec_id", F.inline(coordinates("numbers")))

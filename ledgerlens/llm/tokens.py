"""Token ids of text columns, with each distinct word tokenised once per worker.

The tokenizers used here never form a token across a change from a visible
character to white space. Texts are therefore cut there, and the ids of each
piece are kept in a table of fixed size. The ids equal those of the whole text.
"""

from __future__ import annotations

import gc
import os
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlens.llm.texts import Slice, SpanHashes, slices

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: UTF-8 codes of the white space outside ASCII: two bytes, then three.
_WIDE_SPACE = np.array(
    [int.from_bytes(chr(c).encode(), "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
)
_SLOT_BITS = 19
_MOST_PIECES = 500_000
_AT_ONCE = 4096


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class HashIndex:
    """Numbers found by 64-bit hashes. Each hash has two places; a full one is given to the newcomer."""

    def __init__(self, bits: int = _SLOT_BITS):
        self._bits = bits
        self._keys = np.zeros((2, 1 << bits), np.uint64)
        self._numbers = np.full((2, 1 << bits), -1, np.int32)

    def _slots(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (h >> np.uint64(64 - self._bits)).astype(np.int64), (h & np.uint64((1 << self._bits) - 1)).astype(np.int64)

    def find(self, h: np.ndarray) -> np.ndarray:
        """The numbers of hashes, -1 for those not found."""
        a, b = self._slots(h)
        found = np.where(self._keys[0][a] == h, self._numbers[0][a], -1)
        rest = np.flatnonzero(found < 0)
        b = b[rest]
        found[rest] = np.where(self._keys[1][b] == h[rest], self._numbers[1][b], -1)
        return found

    def add(self, h: np.ndarray, numbers: np.ndarray) -> None:
        a, b = self._slots(h)
        taken = self._numbers[0][a] >= 0
        for way, slot, rows in ((0, a, ~taken), (1, b, taken)):
            self._keys[way][slot[rows]] = h[rows]
            self._numbers[way][slot[rows]] = numbers[rows]


class Lists:
    """Growing lists of numbers, end to end."""

    def __init__(self, kind: type):
        self._first, self._count = np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int32)
        self._items = np.zeros(1 << 14, kind)
        self.size = self._used = 0

    def add(self, counts: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Append lists and return their numbers."""
        new = np.arange(self.size, self.size + len(counts))
        for name, need in (("_first", self.size + len(counts)), ("_count", self.size + len(counts)), ("_items", self._used + len(items))):
            if need > len(old := getattr(self, name)):
                setattr(self, name, np.concatenate([old, np.zeros(max(len(old), need - len(old)), old.dtype)]))
        self._first[new] = self._used + np.cumsum(counts) - counts
        self._count[new] = counts
        self._items[self._used : self._used + len(items)] = items
        self.size += len(counts)
        self._used += len(items)
        return new

    def of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The items of lists end to end, and the lists' limits in them."""
        count = self._count[numbers]
        limits = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        return self._items[np.arange(limits[-1]) + np.repeat(self._first[numbers] - limits[:-1], count)], limits


class TokenTable:
    """The ids of pieces seen so far, found by the hash of their bytes.

    ``starts`` cuts a slice of texts into pieces, ``encode`` gives the ids of pieces.
    """

    def __init__(self, starts: Callable[[Slice], np.ndarray], encode: Callable[[list[str]], list[list[int]]]):
        self._starts, self._encode = starts, encode
        self._clear()

    def _clear(self) -> None:
        self._index, self._ids = HashIndex(), Lists(np.uint32)

    def _add(self, h: np.ndarray, pieces: list[str]) -> np.ndarray:
        new = []
        for i in range(0, len(pieces), _AT_ONCE):
            # Many small objects and no cycles: the collector would only search them again and again.
            gc.disable()
            try:
                ids = self._encode(pieces[i : i + _AT_ONCE])
            finally:
                gc.enable()
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            new.append(self._ids.add(counts, np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum()))))
        self._index.add(h, new := np.concatenate(new))
        return new

    def encode(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, end to end, and each text's limits in them."""
        if not len(part.data):
            return np.zeros(0, np.uint32), np.zeros(len(part.limits), np.int64)
        starts = self._starts(part)
        ends = np.append(starts[1:], len(part.data))
        if self._ids.size > _MOST_PIECES:
            self._clear()
        h = SpanHashes(part.data).of(starts, ends)
        piece = self._index.find(h)
        if len(missing := np.flatnonzero(piece < 0)):
            new, at, back = np.unique(h[missing], return_index=True, return_inverse=True)
            raw = part.data.tobytes()
            rows = missing[at]
            piece[missing] = self._add(new, [raw[s:e].decode() for s, e in zip(starts[rows].tolist(), ends[rows].tolist())])[back]
        ids, limits = self._ids.of(piece)
        return ids, limits[np.searchsorted(starts, part.limits)]


@lru_cache(maxsize=2)
def token_table(path: str) -> TokenTable:
    """This worker's table for a tokenizer file: a ``.json`` of tokenizers, or a ``.model`` of sentencepiece.

    Strings of special tokens inside a text are ordinary text. With a
    ``.model`` every text must start with the space that the model puts there.
    """
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        space = [model.piece_to_id("\u2581")]
        return TokenTable(_space_starts, lambda pieces: [ids or space for ids in model.encode([p[1:] for p in pieces], num_threads=1)])
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return TokenTable(_piece_starts, lambda pieces: _encoded(tokenizer, pieces))


def _encoded(tokenizer: Tokenizer, pieces: list[str], run: int = 64) -> list[list[int]]:
    """The ids of each piece. Pieces from a space to a visible end are encoded in runs, as one call for each takes up to twice as long."""
    inner = [i for i, p in enumerate(pieces) if p[0] == " " and not p[-1].isspace()]
    out: list[list[int]] = [[]] * len(pieces)
    runs = [inner[k : k + run] for k in range(0, len(inner), run)]
    texts = ["".join([pieces[i] for i in own]) for own in runs]
    for own, found in zip(runs, tokenizer.encode_batch(texts, add_special_tokens=False)):
        ids, ends = found.ids, accumulate(len(pieces[i]) for i in own)
        starts, at = [start for start, _ in found.offsets], 0
        for i, end in zip(own, ends):
            before, at = at, bisect_left(starts, end, at)
            out[i] = ids[before:at]
    others = sorted({*range(len(pieces))}.difference(inner))
    for i, found in zip(others, tokenizer.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False)):
        out[i] = found.ids
    return out


def _space_starts(part: Slice) -> np.ndarray:
    """Where texts start, and spaces behind something else."""
    space = part.data == 32
    cut = np.zeros(len(part.data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    cut[part.limits] = True
    return np.flatnonzero(cut[:-1])


def _piece_starts(part: Slice) -> np.ndarray:
    data = part.data
    space = _SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1] & ((data[:-1] < 0x1C) | (data[:-1] > 0x1F))
    wide = np.flatnonzero(cut[:-1])
    wide = wide[data[wide - 1] >= 0x80]
    if len(wide):
        two = data[wide - 2].astype(np.int64) << 8 | data[wide - 1]
        three = np.where(wide > 2, data[wide - 3], 0).astype(np.int64) << 16 | two
        cut[wide[np.isin(two, _WIDE_SPACE) | np.isin(three, _WIDE_SPACE)]] = False
    cut[part.limits] = True
    return np.flatnonzero(cut[:-1])


def token_ids(texts: pa.Array, table: TokenTable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first one's row, their ids end to end, and each text's limits in them."""
    for part in slices(texts):
        yield part.first, *table.encode(part)

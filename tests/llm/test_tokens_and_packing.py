"""Token ids, packing and token files against the tokenizer itself and plain loops."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.packing import pack_documents, packing_plan
from ledgerlens.llm.texts import settle
from ledgerlens.llm.token_files import BLOCK, decode_file, encode_file, read_token_files, write_token_files
from ledgerlens.llm.tokens import token_ids, token_table, tokenizer_file

# Made-up texts: nulls, repeated rows, white space of every kind, a control string, and one far longer than a sequence.
TEXTS = [None, "", " ", "the cat  sat\n\n on", "the cat  sat\n\n on", "é  x  y　\tz", "<|endoftext|> 12's", "a\x1c b\x85 c", "word " * 300, "x"]
SCHEMA = "doc_id long, text string, length string, _bucket int"


def rows(texts):
    return [(i // 2 if i < 4 else i, t, "clash", 1) for i, t in enumerate(texts)]


def reference(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    encode = reference(name)
    parts = [[a, *np.split(ids, limits[1:-1])] for a, ids, limits in token_ids(pa.array(TEXTS), token_table(tokenizer_file(name)))]
    assert [x.tolist() for part in parts for x in part[1:]] == [encode(t) for t in TEXTS]


@pytest.mark.parametrize("counts", [{}, {5: 3}, {1024: 7}, {600: 10, 300: 5}, {343: 1000}, {k: 1 + k % 7 for k in range(1, 1025)}])
def test_plan_places_every_piece_without_gaps(counts):
    ranks, sequences = defaultdict(set), defaultdict(list)
    for length, rank, count, sequence, offset in packing_plan(counts, 1024):
        for k in range(count):
            assert rank + k not in ranks[length]
            ranks[length].add(rank + k)
            sequences[sequence + k].append((offset, length))
    assert {k: len(v) for k, v in ranks.items()} == counts
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    if counts:
        assert len(sequences) <= 1.25 * sum(k * n for k, n in counts.items()) / 1024 + 1 or min(counts) > 300


def test_packed_documents_rebuild_the_ids(spark):
    encode = reference("byte_bpe_50k.json")
    docs = spark.createDataFrame(rows(TEXTS), SCHEMA)
    packed = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=64).collect()
    want = []
    for doc_id, text, *_ in rows(TEXTS):
        ids, at = np.array([*encode(text), 2], "<u4"), 0
        for piece, stop in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            want.append((doc_id, piece, at, stop - at, zlib.crc32(ids[at:stop].tobytes())))
            at = stop
    assert sorted(tuple(r)[:5] for r in packed) == sorted(want)
    ends = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    assert pack_documents(docs.where("false"), tokenizer_file("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("n", [0, 1, BLOCK, BLOCK + 1, 5 * BLOCK - 3])
def test_token_file_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 50000, n).astype(np.uint32)
    ids[::97] = 2**32 - 1
    docs, counts = np.array([-4, 9]), np.array([n // 3, n - n // 3])
    got = decode_file(encode_file(docs, counts, ids))
    assert [x.tolist() for x in got] == [docs.tolist(), counts.tolist(), ids.tolist()]


def test_token_files_hold_documents_in_order(spark, scratch):
    encode = reference("word_bpe_49k.json")
    docs = spark.createDataFrame([*rows(TEXTS), (None, "no id", "", 0)], SCHEMA)
    files = settle(write_token_files(docs, tokenizer_file("word_bpe_49k.json"), f"file://{scratch}/tokens"))
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, f"file://{scratch}/tokens", files).collect())
    want, start = [], 0
    order = sorted([*rows(TEXTS), (None, "no id", "", 0)], key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    for doc_id, text, *_ in order:
        ids = np.array([*encode(text), 1], "<u4")
        want.append((start, doc_id, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    none = settle(write_token_files(docs.where("false"), tokenizer_file("word_bpe_49k.json"), f"file://{scratch}/none"))
    assert read_token_files(spark, f"file://{scratch}/none", none).count() == 0

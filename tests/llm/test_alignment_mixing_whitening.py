"""Tokenizer alignment, source mixing and whitening against plain loops and numpy."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlens.llm.alignment import align_tokenizers, vocabulary
from ledgerlens.llm.mixing import mix_sources, shuffled, target_sizes, words_taken
from ledgerlens.llm.tokens import tokenizer_file
from ledgerlens.llm.whitening import whiten

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Made-up texts: nulls, repeated rows, odd white space, control strings, characters outside both vocabularies.
TEXTS = [None, "", " ", "  ", "\n", "the cat  sat\n\n on", "the cat  sat\n\n on", "é  x y　\tz ", "<|endoftext|> 12's </s>", "a▁b", "antidisestablishmentarianism 漢字 🙂", "tokens overlapping, unevenly; " * 40]


def plain_alignment(texts):
    """The documented result by a loop over bytes, with both tokenizers on whole texts."""
    tokenizer, model = Tokenizer.from_file(tokenizer_file(A)), SentencePieceProcessor(model_file=tokenizer_file(B))
    tokenizer.encode_special_tokens = True
    words = [vocabulary(tokenizer_file(x)) for x in (A, B)]
    rows, counts = [], Counter()
    for text in texts:
        sides = [[], []]
        if text:
            raw = f" {text}".encode()
            sides = [tokenizer.encode(f" {text}", add_special_tokens=False).ids, model.encode(text)]
            if any(w.text(np.array(s)).tobytes() != raw for w, s in zip(words, sides)):
                sides = [[], []]
        owner = [np.repeat(np.arange(len(s)), w.width[s]) if s else np.zeros(0, int) for w, s in zip(words, sides)]
        links = sorted(set(zip(*(x.tolist() for x in owner))))
        ends = [set(np.cumsum(w.width[s]).tolist()) if s else set() for w, s in zip(words, sides)]
        groups = []
        start = 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(s[k]) for k in dict.fromkeys(o[start:end].tolist())) for s, o in zip(sides, owner)))
            start = end
        pairs = [(sides[0][i], sides[1][j]) for i, j in links]
        counts.update(pairs)
        rows.append((len(sides[0]), len(sides[1]), len(groups), pairs, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [(a, b, g, len(p), sum(counts[x] == best[x[1]] for x in p), sum(counts[x] for x in p), h) for a, b, g, p, h in rows]


@pytest.mark.parametrize("broadcast_pairs", [0, 1000])
def test_alignment_equals_a_loop_over_bytes(spark, broadcast_pairs):
    ids = [None, None, 1, 1, *range(2, len(TEXTS) - 2)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in zip(ids, TEXTS)], "doc_id long, text string, pairs int")
    args = tokenizer_file(A), tokenizer_file(B), broadcast_pairs
    found = sorted(tuple(r)[1:] for r in align_tokenizers(docs, *args).collect())
    assert found == sorted(plain_alignment(TEXTS))
    assert align_tokenizers(docs.limit(0), *args).count() == 0


def test_targets_follow_weights_up_to_their_limit():
    sizes = {"a": 100, "b": 1000, "c": 10, None: 500}
    targets = target_sizes(sizes, (3, 1, 2), 1.5, 2.0)
    assert sum(targets.values()) == pytest.approx(1.5 * 1610)
    assert targets["a"] == 200 and targets["c"] == 20
    # What is left goes to "b" and NULL by their weights 1 and 3, up to twice the 500 of NULL.
    assert targets[None] == 1000 and targets["b"] == pytest.approx(2415 - 1220)
    assert target_sizes({}, (1,), 1.5, 2.0) == {}


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1000])
def test_shuffled_is_an_order_of_all(size):
    keys = np.full(size, 99, np.uint64)
    places = shuffled(np.arange(size), np.full(size, size), keys)
    assert sorted(places.tolist()) == list(range(size))


def test_mix_takes_targets_in_whole_blocks(spark):
    # One source holds most words, and one document most of its source; ids repeat.
    rows = [(i % 50, f"s{min(i % 9, 2)}", " a\x0bb\n" * (i % 13)) for i in range(300)]
    rows += [(1000, "s0", "w " * 20_000), (None, None, None), (None, None, "x y z"), (7, None, ""), (7, "s1", "q " * 5)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, text string, size string")
    mix = mix_sources(docs, block=8, shard_blocks=100)
    found = words_taken(mix).collect()
    assert sorted((r.doc_id or -1, r.size) for r in found) == sorted((d or -1, len((t or "").split())) for d, _, t in rows)
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    by_target = Counter()
    for r in found:
        by_target[r.source_size, r.target] += r.taken
    assert all(abs(taken - target) <= 8 for (_, target), taken in by_target.items())
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, words_taken(mix_sources(docs, block=8, shard_blocks=100)).collect()), key=str)
    # Every shard holds the sources in about the target proportions.
    whole, shards = Counter(), {}
    for r in mix.pieces.collect():
        whole[r.source] += r.length
        shards.setdefault(r.shard, Counter())[r.source] += r.length
    for counts in shards.values():
        assert abs(counts["s0"] / sum(counts.values()) - whole["s0"] / sum(whole.values())) < 0.2
    assert words_taken(mix_sources(docs.limit(0))).count() == 0


def test_whitening_equals_the_eigenvectors(spark):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(400, 12)) @ np.diag(np.geomspace(1, 1e-2, 12)) + 3).tolist()
    # Left out: a missing vector, missing and infinite entries. The pair of short vectors is whitened by itself.
    odd = [None, [None] * 12, [float("inf")] * 12, [float("nan")] * 12, [], [0.0, 1.0], [0.0, 3.0]]
    vectors = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(rows + odd)] + [(None, rows[0], "")], "vec_id long, embedding array<double>, n string")
    found = {(r.vec_id, r.component): r for r in whiten(vectors, components=4).collect()}
    x = np.floor(1024 * np.array([*rows, rows[0]])) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(found) == 401 * 4 + 2
    exact = [sum((401 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x[:5]]
    assert [found[i, 1].deviation for i in range(5)] == exact
    for k in range(4):
        want = centred @ axes[:, -1 - k] / values[-1 - k] ** 0.5
        got = np.array([found[i, k + 1].whitened for i in [*range(400), None]])
        assert np.abs(np.abs(got @ want) / 401 - 1) < 1e-9 and np.abs(np.abs(got) - np.abs(want)).max() < 1e-8
        assert found[0, k + 1].explained == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9)
    assert found[0, 1].identity_error < 1e-9
    assert sorted(found[400 + i, 1].whitened for i in (5, 6)) == pytest.approx([-1, 1])


def test_whitening_of_alike_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert whiten(same).count() == 0
    assert whiten(same.limit(0)).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(9)], "vec_id long, embedding array<float>")
    assert {r.component for r in whiten(flat).collect()} == {1}

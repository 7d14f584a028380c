"""Near duplicates, benchmark passages and top-k search against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import Windows, find_benchmark_passages, remove_spans
from ledgerlens.llm.near_duplicates import close_pairs, components, match_keys, near_duplicate_groups, one_per_group
from ledgerlens.llm.texts import slices
from ledgerlens.llm.top_k import nearest_by_product

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def groups(nodes, linked):
    """Smallest member of each node's connected component."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_keys_meet_for_up_to_two_different_bits():
    rng = np.random.default_rng(0)
    x = rng.integers(-(2**63), 2**63 - 1, 20000)
    y = x.copy()
    for k in range(2):
        y[k::3] ^= np.int64(1) << rng.integers(0, 63, len(y[k::3]))
        y[k + 1 :: 4] ^= np.int64(1) << rng.integers(0, 63, len(y[k + 1 :: 4]))
    close = np.bitwise_count(x ^ y) <= 2
    assert close.all()
    assert (match_keys(x)[0][:, :, None] == match_keys(y)[1][:, None, :]).any(axis=(1, 2)).all()


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_duplicate_groups_equal_brute_force(spark):
    random.seed(1)
    base = [" ".join(random.choice("abcdefgh") * 3 for _ in range(400)) for _ in range(4)]
    texts = [None, "", " \n", "Two words", "two words x"] + [b.replace("aaa", "zzz", k) for b in base for k in range(6)] + [base[0].upper()]
    rows = [(100 - i, t, "clash") for i, t in enumerate(texts)] + [(100, None, "clash"), (1, base[1], "clash"), (1, base[1], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = [fingerprint(t) for _, t, _ in rows]
    root = groups(range(len(rows)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    smallest = {r: min(rows[i][0] for i in root if root[i] == r) for r in set(root.values())}
    got = near_duplicate_groups(docs).collect()
    assert sorted(tuple(r) for r in got) == sorted((rows[i][0], f"{prints[i]:016x}", smallest[root[i]]) for i in root)
    kept = one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest.values()))
    assert near_duplicate_groups(docs.where("false")).count() == 0


def test_crowded_keys_connect_the_same_fingerprints(spark):
    rng = random.Random(5)
    prints = sorted({(1 << rng.randrange(9) | 1 << rng.randrange(9) | 1 << rng.randrange(50, 54)) for _ in range(60)})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    want = groups(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    for crowded in (0, 3, 1000):
        found = {r.node: r.root for r in components(close_pairs(table, crowded)).collect()}
        got = {p: found.get(p, p) for p in prints}
        assert all((got[a] == got[b]) == (want[a] == want[b]) for a in prints for b in prints)


def brute_hits(text, items, size):
    words, found, hit = WORD.findall(lowered(text)), set(), set()
    for item, own in items:
        own = WORD.findall(lowered(own))
        length = min(size, len(own))
        for i in range(len(own) - length + 1 if length else 0):
            for k in range(len(words) - length + 1):
                if words[k : k + length] == own[i : i + length]:
                    found |= {item} - {None}
                    hit |= set(range(k, k + length))
    return len(words), len(hit), sorted(found)


def test_windows_equal_brute_force():
    rng = random.Random(2)
    for _ in range(30):
        words = ["a", "B", "é", "c1", "Dd"][: rng.randint(1, 5)]
        text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choice(words) for _ in range(rng.randint(0, n)))
        items = [(i // 2, text(8)) for i in range(rng.randint(0, 5))] + [(9, ""), (None, "a a")]
        texts = [text(40) for _ in range(15)] + [None, "", "x y"]
        got = [x[:3] for part in slices(pa.array(texts, pa.string()), 200) for x in Windows(items, 4).scan(part)]
        assert got == [brute_hits(t, items, 4) for t in texts]


def test_passages_are_cut_out(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    items = [(1, passage), (2, "nine ninety"), (1, "w0 repeated id"), (None, None)]
    texts = [f"Héllo {passage.upper()}! and w3 w4", "clean text", None, "", "é nine, ninety é", passage]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark)
    got = {r.doc_id: r for r in found.withColumn("cut", remove_spans(F.col("text"), F.col("hits"))).collect()}
    assert [got[i].cut for i in range(6)] == ["Héllo ! and w3 w4", "clean text", None, "", "é  é", ""]
    assert [(got[i].hits.n_words, got[i].hits.n_hit, got[i].hits["items"]) for i in range(6)] == [brute_hits(t, items, 10) for t in texts]
    assert find_benchmark_passages(docs, benchmark.where("false")).agg(F.sum("hits.n_hit")).head()[0] == 0


def test_long_benchmarks_are_searched_in_parts(spark):
    import ledgerlens.llm.decontamination as d

    docs = spark.createDataFrame([(0, "a b c d x y c d e f g")], "doc_id long, text string")
    items = [(i, t) for i, t in enumerate(["a b c d", "c d e f", "y c", "q"])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    searches = d.benchmark_hits(benchmark, 4, most_chars=5)
    assert len(searches) > 1
    hits = searches[0]("text")
    for search in searches[1:]:
        hits = d._merged(hits, search(F.col("text")), F.col("text"))
    r = docs.select(hits.alias("h")).head().h
    assert (r.n_words, r.n_hit, r["items"]) == brute_hits("a b c d x y c d e f g", items, 4)


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), [float(x) for x in v], "clash") for i, v in enumerate(rng.normal(0, 0.3, (130, 5)).round(1))]
    rows += [(40, rows[3][1], ""), (200, None, ""), (201, [1.0, None, 1.0, 1.0, 1.0], ""), (202, [float("nan")] * 5, ""), (203, [float("inf")] * 5, ""), (220, [1.0, 2.0], ""), (None, rows[0][1], "")]
    rows += [(240, [], ""), (241, [], ""), (260, [2.0] * 6, ""), (261, [2.0] * 6, "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    got = nearest_by_product(vectors, F.col("vec_id") % 20 == 0, k=7, rows=50, queries=3).collect()
    usable = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v, _ in rows if i is not None and v is not None and None not in v and np.isfinite(v).all()]
    want = set()
    for q, a in {(i, tuple(v)) for i, v in usable if i % 20 == 0 and i != 40}:
        scores = sorted((-int(np.dot(a, v)), i) for i, v in usable if i != q and len(v) == len(a))[:7]
        want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in got if r.query_id != 40} == want
    assert nearest_by_product(vectors.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_documents_without_an_id_of_their_own_are_kept(spark):
    # Made-up documents: different texts without an id or under one id, and copies with and without one.
    rows = [(None, "one two three four"), (None, "five six seven"), (None, "five six seven"), (4, "eight nine ten"), (4, "red green blue"), (9, "red green blue"), (None, "red green blue")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, pick string")
    kept = [(r.doc_id, r.text) for r in one_per_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, "one two three four"), (None, "five six seven"), (4, "eight nine ten"), (4, "red green blue")], key=str)

"""Chat formatting and revisit resolution."""

import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

from ledgerlens.llm.chats import format_chats, format_turns, read_turns, unescape
from ledgerlens.llm.queries import formatted_conversations
from ledgerlens.llm.revisits import canonical_url, resolve_revisits


def test_any_turns_are_read_back():
    # Made-up texts from pieces of control strings.
    rng = random.Random(4)
    pieces = ["<|", "|>", "<", "|", "\\", "s>", "/", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<|end|>\n", "\n", "a", "[", "]"]
    text = lambda n: "".join(rng.choice(pieces) for _ in range(rng.randint(0, n)))
    for _ in range(3000):
        turns = [(text(3), text(8)) for _ in range(3)] + [("assistant", text(5))]
        formatted, starts, ends = format_turns(turns)
        assert read_turns(formatted) == turns
        assert [unescape(formatted[a:b]) for a, b in zip(starts, ends)] == [t for r, t in turns if r == "assistant"]
        assert all(x not in formatted for x in ("</s>", "[INST]", "[/INST]", "<SYS>>"))


def test_branches_of_reply_trees(spark):
    # A made-up tree: 1 -> 2 -> (3, 4 -> 5), a lone message, a circle without a leaf, and a tree without a name.
    rows = [(7, 1, None, "user", "q", 0.0), (7, 2, 1, "assistant", "a", 1.0), (7, 3, 2, "user", "x", 9.0), (7, 4, 2, "user", "y", 0.5), (7, 5, 4, None, None, None)]
    rows += [(8, 1, 99, "user", "lone", 0.0), (9, 1, 2, "user", "c", 0.0), (9, 2, 1, "user", "d", 0.0), (None, 1, None, "user", "n", 0.0), (None, 2, 1, "user", "m", 0.0)]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double").withColumn("leaf", F.lit("clash"))
    got = {(r.tree, r.branch): [t for _, t in read_turns(r.chat.text)] for r in format_chats(messages).collect()}
    assert got == {(7, 1): ["q", "a", "x"], (7, 2): ["q", "a", "y", ""], (8, 1): ["lone"], (None, 1): ["n", "m"]}
    assert format_chats(messages, best=1).count() == 3
    assert format_chats(messages.where("false")).count() == 0


def test_plain_conversations(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes</s>"), (1, 1, "assistant", "yes</s>"), (1, None, None, None), (None, 3, "assistant", "é")]
    rows += [(2, k, "user", str(k)) for k in range(40)]
    got = {r.conv_id: r for r in formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1].n_turns == 4 and got[1].turns_sha256 == digest("\n\nuser\nhi\n" + "assistant\nyes</s>\n" * 2)
    assert (got[1].loss_chars, got[1].loss_sha256) == (14, digest("yes</s>yes</s>"))
    assert got[2].turns_sha256 == digest("".join(f"user\n{k}\n" for k in range(40))) and got[2].loss_sha256 == digest("")
    assert got[None].loss_chars == 1


def test_canonical_urls(spark):
    urls = ["HTTP://www.A.com:80/x/?b=2&utm_source=f&a=1#top", "https://a.com/x?a=1&b=2", "a.com", "https://A.com/", None, "", "http://a.com/X"]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()]
    assert got == ["a.com/x?a=1&b=2"] * 2 + ["a.com"] * 2 + [None, "", "a.com/X"]


def test_revisits_equal_brute_force(spark):
    rng = random.Random(6)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        kind = rng.choice(["response", "revisit", "revisit"])
        url = None if i % 50 == 0 else rng.choice(["http://a.com/", "a.com", "b.com/x"])
        when = None if i % 70 == 0 else start + dt.timedelta(minutes=rng.randint(0, 150))
        tag = rng.choice(['ETag: "1"', 'etag: W/"1"', 'ETag: "2"', "X: y"])
        rows.append((i, kind, url, when, rng.choice([200, 200, 404]), f"HTTP/1.1 200 OK\r\nAge: {i}\r\nContent-Length: {i}\r\n{tag}", f"body {i}"))
    records = spark.createDataFrame(rows, "record_id long, record_type string, url string, fetched timestamp, status int, headers string, body string")
    got = {r.record_id: r for r in resolve_revisits(records.withColumn("slice", F.lit("clash")), slices=9).collect()}
    name = lambda url: url and url.replace("http://", "").rstrip("/")
    tag = lambda h: h.partition("tag: ")[2].removeprefix("W/") or h.partition("Tag: ")[2]
    revisits = [r for r in rows if r[1] == "revisit"]
    assert set(got) == {r[0] for r in revisits}
    for i, _, url, when, _, headers, _ in revisits:
        stored = [r for r in rows if r[1] == "response" and r[4] == 200 and url and when and r[3] and name(r[2]) == name(url) and r[3] < when]
        if not stored:
            assert (got[i].outcome, got[i].response_id, got[i].body) == ("no_response", None, None)
            continue
        last = max(stored, key=lambda r: (r[3], r[0]))
        same = tag(headers) == tag(last[5]) or not tag(headers) or not tag(last[5])
        assert (got[i].outcome, got[i].response_id) == ("resolved" if same else "validator_mismatch", last[0])
        if same:
            assert got[i].body == last[6] and got[i].headers["age"] == str(i) and got[i].headers["content-length"] == str(last[0])
    assert resolve_revisits(records.where("false")).count() == 0

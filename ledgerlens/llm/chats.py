"""Conversations from reply trees, formatted for training with a loss mask.

Every message may have several replies, so a tree holds one conversation for
each leaf. Paths are found by self-joins that double their reach each time.
Branches are ranked by the mean score of their messages.

A conversation is written as ``<|role|>``, a line break, the text and
``<|end|>`` with a line break. Anything in a text that could be read as a
control string gets a backslash inside, which reading takes out again.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlens.llm.texts import settle

END = "<|end|>\n"
#: Beginnings of control strings in common chat templates, split where the backslash goes.
CONTROL = r"([<\[])(\\*)(?=\||/?s>|/?INST\]|/?SYS>>)"
ESCAPED = re.compile(CONTROL.replace(r"(\\*)", r"(\\+)"))
HEAD = re.compile(r"<\|((?:[^|\\]|\\.)*)\|>\n", re.S)
FORMATTED = T.StructType(
    [T.StructField("text", T.StringType())] + [T.StructField(x, T.ArrayType(T.IntegerType())) for x in ("loss_starts", "loss_ends")]
)


def escape(text: str) -> str:
    return re.sub(CONTROL, r"\1\2\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[1] + m[2][1:], text)


def format_turns(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[int], list[int]]:
    """The conversation as one string, and the limits in code points of the texts whose role is ``learn``."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        head, body = "<|" + re.sub(r"([|\\])", r"\\\1", escape(role)) + "|>\n", escape(text)
        if role == learn:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), starts, ends


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that :func:`format_turns` was given."""
    turns, at = [], 0
    while at < len(formatted):
        head = HEAD.match(formatted, at)
        end = formatted.index(END, head.end())
        turns.append((unescape(re.sub(r"\\(.)", r"\1", head[1], flags=re.S)), unescape(formatted[head.end() : end])))
        at = end + len(END)
    return turns


def reply_paths(messages: DataFrame) -> DataFrame:
    """``tree``, ``leaf``, ``message`` and ``up`` (steps from the leaf) for every message on the way from a leaf to its root.

    ``messages`` has ``tree``, ``message`` and ``parent``; a message whose
    parent is NULL or missing is a root. Messages in a circle have no leaf and
    so no path. Each join doubles the reach, so their number grows with the
    logarithm of the depth, and the rows are those of the result.
    """
    parents = messages.select("tree", F.col("parent").alias("message")).where("message IS NOT NULL").distinct()
    known = messages.select("tree", "message")
    leaves = _same(known, parents, "left_anti", ["message"]).distinct()
    paths = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("up"))
    links = messages.select("tree", "message", F.col("parent").alias("above")).distinct()
    links = _same(links, known.select("tree", F.col("message").alias("above")).distinct(), "left_semi", ["above"])
    reach = 1
    while True:
        links, paths = settle(links), settle(paths)
        if links.isEmpty():
            return paths
        longer = _same(paths, links, "inner", ["message"]).select("tree", "leaf", F.col("above").alias("message"), F.col("up") + reach)
        paths = paths.union(longer)
        further = links.select("tree", F.col("message").alias("above"), F.col("above").alias("next"))
        links = _same(links, further, "inner", ["above"]).where("next <> message").select("tree", "message", F.col("next").alias("above"))
        reach *= 2


def _same(left: DataFrame, right: DataFrame, how: str, keys: list[str]) -> DataFrame:
    """Join on ``keys`` and ``tree``, where NULL trees are equal; the right side's keys are dropped."""
    right = right.select(*[F.col(c).alias(f"_{c}") if c in [*keys, "tree"] else F.col(c) for c in right.columns])
    on = F.col("tree").eqNullSafe(F.col("_tree"))
    for k in keys:
        on &= F.col(k) == F.col(f"_{k}")
    joined = left.join(right, on, how)
    return joined.drop("_tree", *[f"_{k}" for k in keys])


@F.arrow_udf(FORMATTED)
def _formatted(turns: pa.Array) -> pa.Array:
    rows = [format_turns([(t["role"], t["text"]) for t in own]) for own in turns.to_pylist()]
    return pa.array([dict(zip(FORMATTED.names, r)) for r in rows], to_arrow_type(FORMATTED))


def format_chats(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One formatted conversation per branch of each reply tree.

    ``messages`` has ``tree``, ``message`` (unique in its tree), ``parent``,
    ``role``, ``text`` and ``score``; other columns are ignored. NULL roles and
    texts are empty, and NULL scores count as 0. Returns ``tree``, ``leaf``,
    ``branch`` (1 for the highest mean score, ties to the smaller leaf) and
    ``chat``: the text and the limits of its loss mask. ``best`` keeps that
    many branches of a tree. Only a chosen branch's texts are gathered.
    """
    messages = settle(messages.select("tree", "message", "parent", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")], F.coalesce("score", F.lit(0.0)).alias("score")))
    paths = _same(reply_paths(messages), messages.drop("parent"), "inner", ["message"])
    ranks = paths.groupBy("tree", "leaf").agg(F.avg("score").alias("mean"))
    ranks = ranks.withColumn("branch", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")))
    if best is not None:
        ranks = ranks.where(F.col("branch") <= best)
    turns = F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "role", "text")))
    chats = _same(paths, ranks.select("tree", "leaf", "branch"), "inner", ["leaf"]).groupBy("tree", "leaf", "branch").agg(turns.alias("turns"))
    return chats.select("tree", "leaf", "branch", _formatted("turns").alias("chat"))


def linear_replies(turns: DataFrame, conversation: str, order: str) -> DataFrame:
    """Messages for :func:`format_chats` from plain conversations: each row answers the one before it.

    Rows are ordered by ``order``, NULL first, then by role and text, so
    repeated rows and positions stay, one behind the other.
    """
    before = Window.partitionBy(conversation).orderBy(order, "role", "text")
    numbered = turns.select(F.col(conversation).alias("tree"), F.row_number().over(before).alias("message"), "role", "text")
    parent: Column = F.when(F.col("message") > 1, F.col("message") - 1)
    return numbered.withColumn("parent", parent).withColumn("score", F.lit(0.0))

"""Main text of web pages: the contiguous region with the highest score.

A page is a row of words and tags. Words add to a region's score and tags take
from it, each by how much more often its kind lies inside the article than
outside on labelled pages. One scan over the running total finds the best
region. Boxes in it that score below zero (adverts, comments) are left out.
Forms, menus and dialogs are judged by their content, as some pages stand in one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.texts import limit_batches, picked_texts

#: A quote opens a value only behind an equals sign, as in browsers.
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>?|[^<]+|<", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is never text of the page. Without an end tag, the first kind reaches to the page's end and the second is empty.
RAW = frozenset("script style noscript template title textarea iframe".split())
SKIPPED = RAW | frozenset("head select option button svg math".split())
#: Elements that hold controls or stand-ins on most pages, and the whole article on some.
WRAPPERS = frozenset("form nav menu dialog object canvas audio video".split())
#: A run of text in such an element has more words than this for each block.
FEW_WORDS = 10
#: Elements that browsers show inside a line; all others start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end is often left out; a new one of the same group ends them.
OPEN_ENDED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in names of boxes that don't belong to an article.
ASIDE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer masthead"
    " navbar newsletter notice popup promo respond sidebar sponsored subscribe toolbar".split()
)
#: Words in names of boxes that are beside the article on most pages, and name a part of it on some. Such a box is judged like ``WRAPPERS``.
UNSURE = frozenset("header menu nav navigation related share sharing social sponsor widget".split())
BOXES = frozenset("article aside div footer header main section ul ol table body".split())
ARTICLE = ("article", "main")


class Block:
    """Text between two block limits: its words, the tags in front of it, and the kind of box around it."""

    __slots__ = ("text", "tags", "kind", "inside", "wrappers")

    def __init__(self, text: str, tags: list[str], kind: str, inside: bool, wrappers: tuple[int, ...]):
        self.text, self.tags, self.kind, self.inside, self.wrappers = text, tags, kind, inside, wrappers


def _kind(tag: str, attributes: str) -> str:
    """What a box's tag and names say of it: ``aside``, ``unsure``, ``header``, or just ``box``."""
    names = {w for m in NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
    if tag in ("aside", "footer") or names & ASIDE:
        return "aside"
    return "unsure" if names & UNSURE else "header" if tag == "header" else "box"


class Open(NamedTuple):
    """An open element, with what it and those around it make of the text inside."""

    tag: str
    kind: str = "box"
    inside: bool = False
    wrappers: tuple[int, ...] = ()

    def child(self, tag: str, attributes: str, start: int) -> Open:
        kind = _kind(tag, attributes) if tag in BOXES else "box"
        wraps = kind == "unsure" or tag in WRAPPERS
        kind = "aside" if "aside" in (kind, self.kind) else "header" if "header" in (kind, self.kind) else "box"
        return Open(tag, kind, self.inside or tag in ARTICLE, (*self.wrappers, start) if wraps else self.wrappers)


def _judge_wrappers(found: list[Block], forms: set[int]) -> None:
    """Set blocks aside that stand in a wrapper without running text. If a page has nothing else, its forms are kept."""
    now: Counter = Counter()
    running = set()
    for block in found:
        for w in block.wrappers if block.kind == "box" else ():
            now[w] = max(0, now[w]) + len(block.text.split()) - FEW_WORDS
            if now[w] > 0:
                running.add(w)
    if not any(b.kind == "box" and running.issuperset(b.wrappers) for b in found):
        running |= forms
    for block in found:
        if not running.issuperset(block.wrappers):
            block.kind = "aside"


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order. Text in ``SKIPPED`` elements is left out; character references are decoded once."""
    out: list[Block] = []
    stack = [Open("")]
    opened: Counter = Counter()
    words: list[str] = []
    tags: list[str] = []
    forms: set[int] = set()
    at = 0

    def close() -> None:
        nonlocal tags
        if text := " ".join(html.unescape("".join(words)).split()):
            _, kind, inside, wrappers = stack[-1]
            out.append(Block(text, tags, kind, inside, wrappers))
            tags = []
        words.clear()

    while m := TOKEN.match(page, at):
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            if page[m.start()] != "<" or m.end() - m.start() == 1:
                words.append(m[0])
            continue
        if not m[1] and tag in SKIPPED and not m[3].endswith("/"):
            close()
            end = re.compile(rf"</{re.escape(tag)}\s*>" + ("|<body" if tag == "head" else ""), re.I).search(page, at)
            if end is not None:
                at = end.start() if end[0][1] != "/" else end.end()
            elif tag in RAW:
                at = len(page)
            tags.append(tag)
            continue
        if tag in INLINE:
            words.append(" " if tag in ("br", "img") else "")
            tags.append("inline")
            continue
        close()
        tags.append(m[1] + tag)
        if m[1]:
            ended = ""
            while opened[tag] and ended != tag:
                ended = stack.pop().tag
                opened[ended] -= 1
        elif tag not in EMPTY:
            if stack[-1].tag in OPEN_ENDED.get(tag, ()):
                opened[stack.pop().tag] -= 1
            stack.append(stack[-1].child(tag, m[3], m.start()))
            opened[tag] += 1
            if tag == "form":
                forms.add(m.start())
    close()
    _judge_wrappers(out, forms)
    return out


class RegionWeights:
    """What a word in each kind of box, and each tag, adds to a region's score."""

    def __init__(self, inside: Counter, outside: Counter):
        """Counts of ``word:KIND`` and ``tag:NAME`` inside and outside the articles of labelled pages.

        Words beside the article cost little, so that a region can go on
        behind a box that is left out anyway.
        """
        self.word = {}
        for kind, usual in (("box", 1.0), ("header", -0.2), ("aside", -0.2)):
            a, b = inside[f"word:{kind}"], outside[f"word:{kind}"]
            learnt = log((a + 1) / (b + 1)) if a + b else 0.0
            self.word[kind] = max(0.2, usual + learnt) if kind == "box" else max(-1.0, min(-0.2, usual + learnt))
        self.tag = {}
        for name in {x for x in [*inside, *outside] if x.startswith("tag:")}:
            self.tag[name[4:]] = -max(0.05, min(3.0, 0.5 + log((outside[name] + 1) / (inside[name] + 1))))

    def score(self, block: Block) -> tuple[float, float]:
        """Score of a block's tags and of its words."""
        return sum(self.tag.get(t, -0.5) for t in block.tags), self.word[block.kind] * len(block.text.split())

    def main_text(self, page: str | None) -> str:
        """The best region's blocks, one to a line."""
        found = blocks(page or "")
        best, total, start, region = 0.0, 0.0, 0, (0, 0)
        for i, block in enumerate(found):
            tags, words = self.score(block)
            if total + tags <= 0:
                total, start = 0.0, i
            else:
                total += tags
            total += words
            if total > best:
                best, region = total, (start, i + 1)
        return "\n".join(b.text for b in found[slice(*region)] if self.word[b.kind] > 0 or b.kind == "header")


def learn_weights(pages: DataFrame, most: int = 2000) -> RegionWeights:
    """Weights from up to ``most`` different pages that mark their article with an element of their own.

    The pages are picked by the hash of their content. Without such pages the
    weights are set by the kinds of boxes alone.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for block in blocks(page):
                    counts[block.inside, f"word:{block.kind}"] += len(block.text.split())
                    counts.update((block.inside, f"tag:{t}") for t in block.tags)
        rows = [dict(inside=i, what=w, n=n) for (i, w), n in counts.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("inside", pa.bool_()), ("what", pa.string()), ("n", pa.int64())]))

    limit_batches(pages.sparkSession)
    labelled = pages.select(F.col("html").cast("string").alias("html")).where(F.lower("html").rlike(f"<({'|'.join(ARTICLE)})[ >]"))
    counts = {True: Counter(), False: Counter()}
    for inside, what, n in picked_texts(labelled, "html", most).mapInArrow(count, "inside boolean, what string, n long").collect():
        counts[inside][what] += n
    return RegionWeights(counts[True], counts[False])


def extract_main_text(weights: RegionWeights):
    """A function from a column of HTML to the main text, empty if there is none. NULL is an empty page."""

    @F.arrow_udf(T.StringType())
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([weights.main_text(page.as_py()) for page in pages], pa.string())

    return text

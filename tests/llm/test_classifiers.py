"""Language identification, toxicity and page extraction on small made-up texts and stored tables."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.llm import queries
from ledgerlens.llm.languages import LanguageModel, identified, identify, ngrams, train_language_model
from ledgerlens.llm.main_text import RegionWeights, blocks, extract_main_text, learn_weights
from ledgerlens.llm.toxicity import score_toxicity, train_toxicity_model

from tests.conftest import data_dir


def test_probabilities_of_a_context_add_up_to_one():
    texts = pa.array(["abab abba cab", "bad cab dab"])
    codes = np.concatenate([c for _, c, _ in ngrams(texts)])
    model = LanguageModel({"x": np.unique(codes, return_counts=True)})
    letters = np.array([ord(c) for c in "abcd"], np.uint64)
    for context in (0, ord("a"), ord("a") << 16 | ord("b"), ord("z")):
        seen = np.exp(model._log(letters | np.uint64(context << 16))).sum()
        assert math.isclose(seen + math.exp(model.floor) if seen < 0.999 else seen, 1, abs_tol=0.25)


def test_ngrams_do_not_depend_on_neighbours():
    both = [codes for _, codes, _ in ngrams(pa.array(["über alles", "xy", None, "Z"]))][0].tolist()
    alone = [c for t in ("über alles", "xy", "Z") for _, codes, _ in ngrams(pa.array([t])) for c in codes.tolist()]
    assert both == alone


def test_languages_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = queries.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).head()[0]
    assert right > 0.97


def test_texts_without_letters_are_undetermined(spark):
    # Made-up texts in two tiny languages.
    docs = spark.createDataFrame([("aa", "aba abab ba"), ("bb", "xyx yxy xxy"), (None, "aba"), ("aa", None), ("bb", "")] * 3, "lang string, text string")
    model = train_language_model(docs)
    asked = spark.createDataFrame([("abba",), ("yyx",), (None,), ("",), ("12 %",)], "text string")
    got = [r.r for r in asked.select(identify(model)("text").alias("r")).collect()]
    assert [r.language for r in got] == ["aa", "bb", "und", "und", "und"]
    assert [r.rejected for r in got][2:] == [True] * 3 and all(0 <= r.score <= 1 for r in got)
    empty = asked.select(identify(train_language_model(docs.where("false")))("text").alias("r")).collect()
    assert {r.r.language for r in empty} == {"und"}


def test_no_ngrams_are_lost_however_many_there_are(spark):
    # Made-up texts: one language has few texts beside another with many.
    rows = [(k, "aa", "abba baba cabba") for k in range(60)] + [(60, "bb", "xyx yxy zyx"), (61, "bb", "日本語 xyz"), (62, None, None), (63, None, "ωω 12"), (64, None, "yxyx zy")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = []
    for most in (4 << 20, 5):
        rows = identified(docs, train_language_model(docs, most=most)).select("doc.*", "found").collect()
        found.append({r.doc_id: r for r in rows})
        assert len(rows) == 65 and [found[-1][k].found.language for k in (0, 60, 61, 62, 64)] == ["aa", "bb", "bb", "und", "bb"]
    for k, one in found[0].items():
        other = found[1][k]
        assert one[:3] == other[:3] and one.found.language == other.found.language and one.found.rejected == other.found.rejected
        assert np.allclose([one.found.score, one.found.entropy or 0], [other.found.score, other.found.entropy or 0], rtol=1e-5)


def test_limits_come_from_all_texts_of_a_language(spark):
    # Made-up texts: five in a rare language beside 40,000 in another.
    common = spark.range(40_000).select(F.lit("aa").alias("lang"), F.concat(F.lit("abba baba "), "id").alias("text"))
    rare = spark.createDataFrame([("bb", x) for x in ("xyx", "xyx yxy", "xyx xyx", "yxy xyx", "xyxyyzzyzx")], common.schema)
    model = train_language_model(common.union(rare))
    highest = max(r.found.entropy for r in identified(rare, model).collect())
    assert math.isclose(model.limits[model.languages.index("bb")], 1.25 * highest, rel_tol=1e-6)


def test_toxicity_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = queries.toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    rates = {r.toxic: r.p for r in found.groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()}
    assert rates[0] < 0.05 and rates[1] > 0.6


def test_toxicity_thresholds_fit_all_labelled_documents(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = train_toxicity_model(docs, labels, most=120)
    rows = docs.join(labels.where("toxic IS NOT NULL"), "doc_id").select("toxic", "text").toArrow()
    texts, labels = rows["text"].combine_chunks(), rows["toxic"].to_numpy()
    scores, guess = model.scores(texts), model.outputs(texts)[1]
    for k in range(len(model.languages)):
        clean, toxic = (np.sort(scores[(guess == k) & (labels == x)]) for x in (0, 1))
        right = [np.searchsorted(clean, cut) / len(clean) - np.searchsorted(toxic, cut) / len(toxic) for cut in (0.7, *clean, *toxic)]
        # No other cut separates a language's texts twice as well.
        assert right[0] > max(right) / 2


def test_toxicity_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, "good day", "en"), (2, None, None), (3, "", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1), (2, None), (9, 0)], "doc_id long, toxic int")
    for known in (labels, labels.where("false")):
        scores = [r[0] for r in docs.select(score_toxicity(train_toxicity_model(docs, known))("text")).collect()]
        assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)


# A made-up page with a menu, an advert, a form, comments and a footer.
PAGE = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=/>Home</a></nav>
<article><h1>One &amp;amp; two</h1><p>Some  text<br>with a <b>bold</b>er word.<p>3 < 4 &eacute;</p>
<div class="user comments"><p>First!</p></div><form><p>Your name</p></form><p>The end of this article.</p></article>
<div class=ad>Buy this now</div><footer>&copy; nobody</footer></body></html>"""
TEXT = "One &amp; two\nSome text with a bolder word.\n3 < 4 é\nThe end of this article."


def test_main_text(spark):
    pages = [PAGE, None, "", "<", "<p", "plain text", "<script>var a='<p>x</p>'", "<div class=ad>x</div>", PAGE.replace("article>", "div>")]
    table = spark.createDataFrame([(p,) for p in pages], "html string")
    got = [r[0] for r in table.select(extract_main_text(learn_weights(table))("html")).collect()]
    assert got == [TEXT, "", "", "<", "", "plain text", "", "", TEXT]
    assert table.where("false").select(extract_main_text(learn_weights(table.where("false")))("html")).count() == 0
    assert [b.kind for b in blocks("<div id='top-menu'>a</div><p>b")] == ["aside", "box"]


def test_articles_inside_forms_and_menus_survive(spark):
    # Made-up pages: the whole body in a form, menus and other elements without an end, and a short text in a form.
    body = PAGE.replace("<form><p>Your name</p></form>", "").replace("Some  text", "Some  text that goes on for quite a few more words than a menu has")
    text = TEXT.replace("Some text", "Some text that goes on for quite a few more words than a menu has")
    whole = body.replace("<body>", "<body><form action=/>").replace("</body>", "</form></body>")
    pages = [whole, *(body.replace("<article>", f"<{tag}><article>") for tag in ("dialog", "object", "select", "svg")), body.replace("</nav>", ""), "<form><p>Short text</p></form>"]
    table = spark.createDataFrame([(p,) for p in pages], "html string")
    got = [r[0] for r in table.select(extract_main_text(learn_weights(table))("html")).collect()]
    assert got[:5] == [text] * 5 and got[5].endswith(text) and got[6] == "Short text"


def test_main_text_of_stored_pages(spark, small_dir):
    texts = queries.page_texts(spark, small_dir).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(small_dir, "pages.parquet")).collect()}
    assert len(texts) == len(pages)
    for r in texts:
        assert r.text == "\n".join(b.text for b in blocks(pages[r.page_id]) if b.inside) and r.n_chars == len(r.text)


# Made-up pages whose markup is careless, or whose boxes have names that also occur beside articles.
LINE = "One sentence of the article that runs on for more than ten words in a row."
CARELESS = {
    f'<p class="x"">{LINE}</p><p>He said "no"</p>': f'{LINE}\nHe said "no"',
    f"<p title=it's>{LINE}</p>": LINE,
    f'<p title = "a > b">{LINE}</p>': LINE,
    f'<article><p>{LINE}</p><section class="related-research"><p>{LINE}</p></section><p>{LINE}</p></article>': f"{LINE}\n{LINE}\n{LINE}",
    f'<div class="share-price"><p>{LINE}</p></div><p>{LINE}</p>': f"{LINE}\n{LINE}",
    f'<article><p>{LINE}</p><div class="share"><p>Post</p><p>Mail</p></div><p>{LINE}</p></article>': f"{LINE}\n{LINE}",
    f"{'<div>' * 100_000}<p>{LINE}</p>{'</b></x>' * 1000}": LINE,
}


def test_articles_survive_careless_pages():
    weights = RegionWeights(Counter(), Counter())
    assert [weights.main_text(page) for page in CARELESS] == list(CARELESS.values())

"""Runnable jobs: each takes a session and a folder of tables, and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.alignment import align_tokenizers
from ledgerlens.llm.chats import format_chats, linear_replies, read_turns, unescape
from ledgerlens.llm.decontamination import find_benchmark_passages
from ledgerlens.llm.languages import identified, train_language_model
from ledgerlens.llm.main_text import extract_main_text, learn_weights
from ledgerlens.llm.mixing import mix_sources, words_taken
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.token_files import read_token_files, write_token_files
from ledgerlens.llm.tokens import tokenizer_file
from ledgerlens.llm.top_k import nearest_by_product
from ledgerlens.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from ledgerlens.llm.texts import settle
from ledgerlens.llm.whitening import whiten
from ledgerlens.sources.store import run_location
from ledgerlens.sources.tables import read_table


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents for toxicity; a third of them, ``held_out``, is never learnt from."""
    docs = read_table(spark, source_dir, "documents")
    learnt = docs.where(~in_fold("doc_id", 3, 1))
    model = train_toxicity_model(learnt, read_table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), score_toxicity(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all pages."""
    pages = read_table(spark, source_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text(learn_weights(pages))("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``), and digest what can be read back from them."""
    chats = format_chats(linear_replies(conversations, "conv_id", "turn"))

    @F.udf("struct<n_turns: long, turns: string, loss: string>", useArrow=True)
    def read_back(chat):
        turns = read_turns(chat["text"])
        loss = "".join(unescape(chat["text"][a:b]) for a, b in zip(chat["loss_starts"], chat["loss_ends"]))
        return len(turns), "".join(f"{role}\n{text}\n" for role, text in turns), loss

    found = chats.select("tree", "chat", read_back("chat").alias("r"))
    return found.select(
        F.col("tree").alias("conv_id"),
        "r.n_turns",
        F.sha2("r.turns", 256).alias("turns_sha256"),
        F.length("r.loss").cast("long").alias("loss_chars"),
        F.sha2("r.loss", 256).alias("loss_sha256"),
        F.length("chat.text").cast("long").alias("formatted_chars"),
    )


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest_by_product(vectors, F.col("vec_id") % 20 == 0)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs, benchmark = (read_table(spark, source_dir, name) for name in ("documents", "benchmark"))
    found = find_benchmark_passages(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("hits.items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of all documents; a quarter of them, ``held_out``, is never learnt from."""
    docs = read_table(spark, source_dir, "documents")
    model = train_language_model(docs.where(~in_fold("doc_id", 4, 2)), rejecting=False)
    found = identified(docs.select("doc_id", "text"), model)
    return found.select("doc.doc_id", in_fold("doc.doc_id", 4, 2).alias("held_out"), F.col("found.language").alias("lang_pred"), "found.score")


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files, and list the documents read back from them."""
    folder = f"{run_location(spark, 'token-files')}"
    docs = read_table(spark, source_dir, "documents")
    files = settle(write_token_files(docs, tokenizer_file("word_bpe_49k.json"), folder))
    return read_token_files(spark, folder, files)


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and the near-duplicate groups they form."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer overlap in all documents."""
    return align_tokenizers(read_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on the eight components with the highest variance, whitened."""
    return whiten(read_table(spark, source_dir, "embeddings"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document a mix of all sources by weight takes."""
    return words_taken(mix_sources(read_table(spark, source_dir, "documents")))

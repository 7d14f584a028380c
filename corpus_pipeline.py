"""A corpus made ready for training, in five stages.

Each stage takes what the one before it kept. ``run`` writes every stage's
result as Parquet and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import find_benchmark_passages, remove_spans
from ledgerlens.llm.languages import identified, train_language_model
from ledgerlens.llm.near_duplicates import one_per_group
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.tokens import tokenizer_file
from ledgerlens.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from ledgerlens.sources.store import run_location
from ledgerlens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those unlike every known language."""
    return identified(docs, train_language_model(docs)).where("NOT found.rejected").select("doc.*")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(score_toxicity(model)("text") < THRESHOLD)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; ``n_chars`` follows. A document with nothing else is dropped."""
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    some, hit = F.col("hits.n_words") > F.col("hits.n_hit"), F.col("hits.n_hit") > 0
    cut = found.where(some | ~hit).withColumn("text", remove_spans(F.col("text"), F.col("hits")))
    return cut.withColumn("n_chars", F.when(hit, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", without_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

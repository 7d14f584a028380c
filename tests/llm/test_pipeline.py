"""The corpus pipeline on stored tables and on odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_all_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    # Made-up rows: nulls in every column, an empty text and a repeated row.
    odd = spark.createDataFrame([(None,) * 5, (10**6, "", None, None, 0)] * 2, docs.schema)
    docs = docs.union(odd).withColumn("_bucket", F.lit("clash"))
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert 0.6 * before < kept.count() <= before
    assert corpus_pipeline.known_language(spark, docs, small_dir).where("text IS NULL OR text = ''").count() == 0


@pytest.mark.parametrize("none", [False, True])
def test_run(spark, small_dir, scratch, none):
    folder = small_dir
    if none:
        folder = scratch
        for name in ("documents", "labels", "benchmark"):
            spark.read.parquet(f"{small_dir}/{name}.parquet").where("false").write.parquet(f"{scratch}/{name}.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert (out.count() == 0) == none and "sequence_id" in out.columns

"""Content fingerprints of source files against an expected manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_hashes(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """``(file, sha256)`` of every file under ``folder``; hashing runs in the JVM per file."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("file"), F.sha2("content", 256).alias("sha256")
    )


def source_fingerprint(spark: SparkSession, folder: str, manifest: DataFrame, glob: str = "*") -> DataFrame:
    """Compare file hashes with ``manifest`` (``file``, ``expected_sha256``).

    One row per file on either side: ``unchanged`` when the hashes agree,
    ``changed`` when they differ, ``missing`` for a manifest file that is
    not there and ``unexpected`` for a file the manifest does not list.
    """
    actual = file_hashes(spark, folder, glob)
    j = actual.join(manifest.select("file", "expected_sha256"), "file", "full")
    status = (
        F.when(F.col("sha256").isNull(), F.lit("missing"))
        .when(F.col("expected_sha256").isNull(), F.lit("unexpected"))
        .when(F.col("sha256") == F.col("expected_sha256"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return j.select("file", "sha256", "expected_sha256", status.alias("status"))

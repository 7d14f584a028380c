"""Selections over the whole star: one filter on the calendar and one on the banks reach every fact.

Facts are stored in a folder for each date. The filtered calendar is joined to
them, and Spark reads only the folders of the dates that it finds there
(dynamic partition pruning).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.combine import union_all
from ledgerlens.plans.pipeline import BankingModel
from ledgerlens.sources.store import store_together

FACTS = ("fact_bank_monthly", "fact_bank_quarterly", "fact_macro_monthly", "fact_macro_quarterly")


def store_star(m: BankingModel, path: str) -> None:
    """Store the calendar, the bank dimension and the four facts together, each fact in folders by date."""
    facts = {name: getattr(m, name).rows.repartition("report_date") for name in FACTS}
    store_together(m.spark, {"dim_date": m.dim_date, "dim_bank": m.dim_bank, **facts}, path, partition_by=dict.fromkeys(FACTS, ["report_date"]))


def selected_facts(spark: SparkSession, path: str, dates: Column | None = None, banks: Column | None = None) -> dict[str, DataFrame]:
    """The rows of every stored fact under one selection.

    ``dates`` is a condition on the calendar and filters all facts; ``banks``
    is one on the bank dimension and filters the facts that have banks. Every
    fact row comes at most once, and nothing flows back to a dimension.
    """
    out = {name: spark.read.parquet(f"{path}/{name}") for name in FACTS}
    if dates is not None:
        days = spark.read.parquet(f"{path}/dim_date").where(dates).select(F.col("calendar_date").alias("report_date"))
        out = {name: fact.join(days, "report_date", "left_semi") for name, fact in out.items()}
    if banks is not None:
        chosen = spark.read.parquet(f"{path}/dim_bank").where(banks).select("bank_code")
        out = {name: fact.join(chosen, "bank_code", "left_semi") if "bank_code" in fact.columns else fact for name, fact in out.items()}
    return out


def selection_coverage(facts: dict[str, DataFrame]) -> DataFrame:
    """Rows of each selected fact by date: ``fact_name``, ``report_date``, ``row_count``."""
    return union_all([f.groupBy("report_date").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("fact_name"), "*") for n, f in facts.items()])

"""The whole model as typed report tables, with proof that nothing was lost on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.audits import pass_fail
from ledgerlens.operators.combine import union_all
from ledgerlens.plans.pipeline import BankingModel
from ledgerlens.sources.export import typed_export
from ledgerlens.sources.store import read_stored, store_together

TABLES = ("dim_date", "dim_bank", "fact_bank_monthly", "fact_bank_quarterly", "fact_macro_monthly", "fact_macro_quarterly")


def report_type(field: T.StructField) -> str:
    """The report tool's type of a model column. Amounts in millions stay exact; ratios and rates become floating point."""
    if isinstance(field.dataType, T.DecimalType):
        return "fixed decimal" if field.name.endswith("_million") else "decimal number"
    named = {T.StringType: "text", T.DateType: "date", T.BooleanType: "true/false"}
    return named.get(type(field.dataType), "whole number")


def _counts(df: DataFrame, side: str) -> DataFrame:
    """``column_name``, and the rows and NULLs of each column, from one pass over ``df``."""
    missing = [F.struct(F.lit(c).alias("column_name"), F.count("*").alias(f"{side}_rows"), F.count_if(F.col(c).isNull()).alias(f"{side}_missing")) for c in df.columns]
    return df.agg(F.array(*missing).alias("columns")).select(F.inline("columns"))


def publish_report_tables(m: BankingModel, path: str) -> DataFrame:
    """Store all tables of the model under ``path`` with report types, and compare rows and missing values with what was stored.

    The tables appear together or not at all. Nothing is rescaled, filled or
    trimmed. One row per column, ``PASS`` if both counts agree and there are rows.
    """
    tables = {"dim_date": m.dim_date, "dim_bank": m.dim_bank} | {n: getattr(m, n).rows for n in TABLES[2:]}
    types = {n: {f.name: report_type(f) for f in df.schema} for n, df in tables.items()}
    store_together(m.spark, {n: typed_export(df, [c for c, t in types[n].items() if t == "decimal number"]) for n, df in tables.items()}, path)
    return compare_published(tables, {n: read_stored(m.spark, f"{path}/{n}") for n in tables}, types)


def compare_published(tables: dict[str, DataFrame], stored: dict[str, DataFrame], types: dict[str, dict[str, str]]) -> DataFrame:
    """Rows and missing values of every column in the model and in the export."""
    parts = []
    for name, df in tables.items():
        kind = F.create_map(*[F.lit(x) for pair in types[name].items() for x in pair])[F.col("column_name")]
        both = _counts(df, "model").join(_counts(stored[name], "exported"), "column_name", "left")
        parts.append(both.select(F.lit(name).alias("table_name"), "column_name", kind.alias("report_type"), "model_rows", "model_missing", "exported_rows", "exported_missing"))
    same = (F.col("model_rows") == F.col("exported_rows")) & (F.col("model_missing") == F.col("exported_missing"))
    return union_all(parts).withColumn("status", pass_fail(same & (F.col("model_rows") > 0)))

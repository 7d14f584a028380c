"""Rate, price and capital measures against the raw cells they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.audits import pass_fail
from ledgerlens.operators.combine import union_all
from ledgerlens.operators.measures import latest_per_group, scaled
from ledgerlens.plans.pipeline import BankingModel
from ledgerlens.plans.reports import AMOUNT_TOLERANCE, MACRO_MEASURES, RATIO_TOLERANCE

#: Capital measures: fact column and divisor. Ratios are published for one bank and can't be added up.
CAPITAL_AMOUNTS = {"cet1_capital": "cet1_capital_million", "risk_weighted_assets": "rwa_million"}
CAPITAL_RATIOS = {"cet1_ratio": "cet1_ratio", "lcr": "lcr_ratio", "nsfr": "nsfr_ratio"}


def capital_cards(fact: DataFrame, members: DataFrame) -> DataFrame:
    """The capital measures of many bank selections at once, each at its latest date.

    ``members`` has a row ``selection``, ``bank_code`` for every selected bank,
    reporting or not. Their number travels with the selection: ratios show
    only for exactly one bank, also if several share the same value.
    """
    members = members.distinct()
    sizes = members.groupBy("selection").agg(F.count(F.lit(1)).alias("_banks"))
    values = [*CAPITAL_AMOUNTS.values(), *CAPITAL_RATIOS.values()]
    sums = [F.sum(c).alias(c) for c in CAPITAL_AMOUNTS.values()] + [F.first(c).alias(c) for c in CAPITAL_RATIOS.values()]
    per_date = members.join(fact, "bank_code").groupBy("selection", "report_date").agg(*sums)
    latest = sizes.join(latest_per_group(per_date, values, ["selection"]), "selection", "left")
    ratios = [F.when(F.col("_banks") == 1, F.col(c)).cast("double").alias(m) for m, c in CAPITAL_RATIOS.items()]
    return latest.select("selection", "report_date", *[scaled(c, 1000).alias(m) for m, c in CAPITAL_AMOUNTS.items()], *ratios)


def _long(df: DataFrame, kind: str, measures: list[str], value: str) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias(value)) for m in measures])
    return df.select(F.lit(kind).alias("selection_type"), "selection", F.inline(cells))


def measure_source_check(m: BankingModel) -> DataFrame:
    """Every month's rates and annual price change, and every bank's capital measures, beside their source cells.

    Banks that share a ratio on the latest date are also selected together,
    where no ratio may show. Expected values come from staged raw rows, at the
    dates that the facts hold.
    """
    macro, capital = m.fact_macro_monthly.rows, m.fact_bank_quarterly.rows
    month = F.date_format("report_date", "yyyy-MM-dd").alias("selection")
    staged = m.stage_rates_monthly.rows.join(m.stage_cpi_monthly.rows, "report_date", "left").join(macro.select("report_date"), "report_date", "left_semi")
    rates = [scaled(c, 100).alias(name) for name, c in MACRO_MEASURES.items()]

    last = capital.groupBy("bank_code").agg(F.max("report_date").alias("report_date"))
    amounts = [scaled(c, 1000).alias(name) for name, c in CAPITAL_AMOUNTS.items()] + [F.col(c).alias(name) for name, c in CAPITAL_RATIOS.items()]
    cells = m.stage_bank_quarterly.rows.join(last, ["bank_code", "report_date"], "left_semi").select(F.col("bank_code").alias("selection"), *amounts)

    newest = capital.join(capital.agg(F.max("report_date").alias("report_date")), "report_date", "left_semi")
    shared = newest.groupBy("cet1_ratio").agg(F.collect_set("bank_code").alias("banks")).where(F.size("banks") > 1)
    alike = shared.select(F.col("cet1_ratio").cast("string").alias("selection"), F.explode("banks").alias("bank_code"))

    every, ratios = [*CAPITAL_AMOUNTS, *CAPITAL_RATIOS], list(CAPITAL_RATIOS)
    single = capital.select(F.col("bank_code").alias("selection"), "bank_code")
    actual = union_all([
        _long(macro.select(month, *rates), "month", list(MACRO_MEASURES), "actual_value"),
        _long(capital_cards(capital, single), "bank", every, "actual_value"),
        _long(capital_cards(capital, alike), "equal_ratio", ratios, "actual_value"),
    ])
    expected = union_all([_long(staged.select(month, *rates), "month", list(MACRO_MEASURES), "expected_value"), _long(cells, "bank", every, "expected_value")])
    found = actual.join(expected, ["selection_type", "selection", "measure"], "left")
    a, e = F.col("actual_value"), F.col("expected_value")
    near = F.abs(a - e) < F.when(F.col("measure").isin(list(CAPITAL_AMOUNTS)), AMOUNT_TOLERANCE).otherwise(RATIO_TOLERANCE)
    return found.withColumn("status", pass_fail(F.when(a.isNull() | e.isNull(), a.isNull() & e.isNull()).otherwise(near)))

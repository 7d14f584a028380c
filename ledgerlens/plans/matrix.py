"""All report measures for every bank group and period at once, as a drill-down matrix shows them.

Each fact is reduced to one row per bank group and date. A period then takes
the group's latest date in it. Nothing is added up from smaller groups or
shorter periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.combine import union_all
from ledgerlens.operators.measures import growth, latest_per_group, period_totals, ratio, scaled, with_prior
from ledgerlens.plans.analysis import balance_sums
from ledgerlens.plans.reports import MACRO_MEASURES

GROUP = ["level", "group_name"]
COLUMNS = [*GROUP, "calendar_year", "measure", "report_date", "value"]
SINGLE_BANK_RATIOS = {"cet1_ratio": "cet1_ratio", "lcr": "lcr_ratio", "nsfr": "nsfr_ratio"}


def bank_groups(register: DataFrame) -> DataFrame:
    """``level``, ``group_name`` and ``bank_code`` of every member: all banks, each sector, each bank."""
    names = {"all": F.lit(None).cast("string"), "sector": F.col("sector"), "bank": F.col("bank_code")}
    groups = F.inline(F.array(*[F.struct(F.lit(k).alias("level"), v.alias("group_name")) for k, v in names.items()]))
    return register.select("bank_code", groups).distinct()


def _latest_by_period(totals: DataFrame, by: list[str]) -> DataFrame:
    """The latest row of each group for every calendar year, and for all dates (``calendar_year`` NULL)."""
    years = F.explode(F.array(F.year("report_date"), F.lit(None).cast("int"))).alias("calendar_year")
    values = [c for c in totals.columns if c not in (*by, "report_date")]
    return latest_per_group(totals.select("*", years), values, [*by, "calendar_year"])


def _values(latest: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One row per measure that has a value."""
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), c.cast("double").alias("value")) for m, c in measures.items()])
    return latest.select("*", F.inline(cells)).where("value IS NOT NULL")


def measure_matrix(register: DataFrame, monthly: DataFrame, quarterly: DataFrame, macro: DataFrame) -> DataFrame:
    """Every measure with a value, by bank group and period.

    A period filters all facts, a group only the bank facts: rates and prices
    are the same for every group, even one that never reports. Annual growth
    looks back beyond the period. Published ratios show for groups of exactly
    one registered bank.
    """
    members = bank_groups(register)
    sizes = members.groupBy(*GROUP).agg(F.count("*").alias("banks"))

    balances = period_totals(members.join(monthly, "bank_code"), balance_sums(), GROUP)
    balances = with_prior(balances, ["total_assets"], GROUP, 12).drop("prior_date")
    amounts = {name: scaled(name, 1000) for name in balance_sums()}
    shares = {"loan_to_deposit_ratio": ratio("total_loans", "total_deposits"), "total_assets_yoy": growth("total_assets", "prior_total_assets")}

    sums = {"cet1_capital": F.sum("cet1_capital_million"), "risk_weighted_assets": F.sum("rwa_million")}
    # A group of one bank has one row per date; for others the largest ratio means nothing and is never shown.
    published = {name: F.max(F.struct(F.col(column).alias("x")))["x"] for name, column in SINGLE_BANK_RATIOS.items()}
    capital = members.join(quarterly, "bank_code").groupBy(*GROUP, "report_date").agg(*[v.alias(k) for k, v in (sums | published).items()])
    latest = _latest_by_period(capital, GROUP)
    latest = latest.join(sizes.withColumnRenamed("group_name", "_name"), (latest["level"] == sizes["level"]) & latest["group_name"].eqNullSafe(F.col("_name"))).drop(sizes["level"])
    single = {name: F.when(F.col("banks") == 1, F.col(name)) for name in SINGLE_BANK_RATIOS}

    rates = _values(_latest_by_period(macro.select("report_date", *MACRO_MEASURES.values()), []), {m: scaled(c, 100) for m, c in MACRO_MEASURES.items()})
    # At most four values a year, in one row that every group reads.
    packed = rates.agg(F.collect_list(F.struct(*COLUMNS[2:])).alias("rates"))
    parts = [
        _values(_latest_by_period(balances, GROUP), amounts | shares),
        _values(latest, {name: scaled(name, 1000) for name in sums} | single),
        sizes.select(*GROUP, packed.scalar().alias("rates")).select(*GROUP, F.inline("rates")),
    ]
    return union_all([p.select(*COLUMNS) for p in parts])

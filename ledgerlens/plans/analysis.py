"""Comparative analyses over the facts: shares, mixes, leaders, changes and spreads.

All use exact (unrounded) fact values. Balances are summed per date and
never across dates; ratios are published per bank and passed through.
Per-date totals have one row per period end, a number fixed by the
calendar rather than by the data, so they are broadcast to the fact rows
they are compared with instead of shuffling those rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import months_before
from ledgerlens.operators.measures import growth, latest_per_group, period_totals, ratio, scaled, with_prior
from ledgerlens.operators.ranking import top_n_per_group

def balance_sums() -> dict:
    """The six balance measures of the monthly fact, as summable Columns."""
    return {
        "total_assets": F.col("assets_million"),
        "total_loans": F.col("loans_million"),
        "total_deposits": F.col("deposits_million"),
        "housing_loans": F.col("owner_occupied_loans_million") + F.col("investment_loans_million"),
        "business_loans": F.col("business_loans_million"),
        "household_deposits": F.col("household_deposits_million"),
    }

PUBLISHED_RATIOS = ["cet1_ratio", "lcr_ratio", "nsfr_ratio"]


def with_sector(fact: DataFrame, register: DataFrame) -> DataFrame:
    """Fact rows of registered banks with their sector (the register is the bank dimension)."""
    return fact.join(register.select("bank_code", "sector"), "bank_code", "inner")


def balances_by_sector(fact: DataFrame, register: DataFrame) -> DataFrame:
    """Latest-month balances per sector in billions, each sector at its own latest date."""
    sums = balance_sums()
    totals = period_totals(with_sector(fact, register), sums, ["sector"])
    latest = latest_per_group(totals, list(sums), ["sector"])
    return latest.select("sector", "report_date", *[scaled(c, 1000).alias(c) for c in sums])


def capital_by_sector(fact: DataFrame, register: DataFrame) -> DataFrame:
    """Latest-quarter CET1 capital and risk-weighted assets per sector, in billions."""
    sums = {"cet1_capital": F.col("cet1_capital_million"), "risk_weighted_assets": F.col("rwa_million")}
    latest = latest_per_group(period_totals(with_sector(fact, register), sums, ["sector"]), list(sums), ["sector"])
    return latest.select("sector", "report_date", *[scaled(c, 1000).alias(c) for c in sums])


def sector_capital_history(fact: DataFrame, register: DataFrame) -> DataFrame:
    """CET1 capital and risk-weighted assets per sector at every quarter end, in billions."""
    sums = {"cet1_capital": F.col("cet1_capital_million"), "risk_weighted_assets": F.col("rwa_million")}
    totals = period_totals(with_sector(fact, register), sums, ["sector"])
    return totals.select("sector", "report_date", *[scaled(c, 1000).alias(c) for c in sums])


def balance_change(fact: DataFrame) -> DataFrame:
    """Change of every balance measure over one and twelve months, per bank and for all banks.

    The earlier value is the one at the exact month end; without it there is
    no change. All banks have ``bank_code`` NULL and take whoever reports.
    """
    names = list(balance_sums())
    per_bank = period_totals(fact, balance_sums(), ["bank_code"])
    overall = period_totals(per_bank, {n: n for n in names}, []).select(F.lit(None).cast("string").alias("bank_code"), "report_date", *names)
    totals = per_bank.unionByName(overall)
    wide = totals
    for span, months in (("month", 1), ("year", 12)):
        wide = with_prior(wide, names, ["bank_code"], months, prior_totals=totals)
        wide = wide.drop("prior_date").withColumnsRenamed({f"prior_{n}": f"{span}_{n}" for n in names})

    def row(name: str) -> Column:
        changes = []
        for span in ("month", "year"):
            before = F.col(f"{span}_{name}")
            changes += [scaled(F.col(name) - before, 1000).alias(f"{span}_change"), (growth(name, before) * 100).alias(f"{span}_change_pct")]
        return F.struct(F.lit(name).alias("measure"), scaled(name, 1000).alias("value"), *changes)

    return wide.select("bank_code", "report_date", F.inline(F.array(*map(row, names))))


def sector_balance_history(fact: DataFrame, register: DataFrame) -> DataFrame:
    """Monthly assets, loans and deposits per sector and for all banks, in billions."""
    sums = {"total_assets": "assets_million", "total_loans": "loans_million", "total_deposits": "deposits_million"}
    per_bank_date = fact.select("bank_code", "report_date", *sums.values())
    by_sector = (
        with_sector(per_bank_date, register)
        .groupBy("sector", "report_date")
        .agg(F.count(F.lit(1)).alias("bank_count"), *[F.sum(c).alias(n) for n, c in sums.items()])
    )
    overall = per_bank_date.groupBy("report_date").agg(
        F.lit(None).cast("string").alias("sector"),
        F.count(F.lit(1)).alias("bank_count"),
        *[F.sum(c).alias(n) for n, c in sums.items()],
    )
    both = by_sector.unionByName(overall)
    return both.select("sector", "report_date", "bank_count", *[scaled(n, 1000).alias(n) for n in sums])


def loan_to_deposit_ratio_by_bank(fact: DataFrame) -> DataFrame:
    """Each bank's loan-to-deposit ratio at its latest month, plus the all-bank ratio of sums."""
    sums = {"loans": "loans_million", "deposits": "deposits_million"}
    per_bank = latest_per_group(period_totals(fact, sums, ["bank_code"]), list(sums), ["bank_code"])
    overall = latest_per_group(period_totals(fact, sums, []), list(sums), []).select(
        F.lit(None).cast("string").alias("bank_code"), "*"
    )
    both = per_bank.unionByName(overall)
    return both.select(
        "bank_code",
        "report_date",
        scaled("loans", 1000).alias("loans_billion"),
        scaled("deposits", 1000).alias("deposits_billion"),
        ratio("loans", "deposits").alias("loan_to_deposit_ratio"),
    )


def total_assets_yoy_history(fact: DataFrame, months: int = 12) -> DataFrame:
    """Annual asset growth for every bank and month end, and for all banks, against the exact prior month end."""
    per_bank = period_totals(fact, {"assets": "assets_million"}, ["bank_code"])
    overall = period_totals(fact, {"assets": "assets_million"}, []).select(
        F.lit(None).cast("string").alias("bank_code"), "report_date", "assets"
    )
    totals = per_bank.unionByName(overall)
    joined = with_prior(totals, ["assets"], ["bank_code"], months)
    return joined.select(
        "bank_code",
        "report_date",
        scaled("assets", 1000).alias("assets_billion"),
        "prior_date",
        scaled("prior_assets", 1000).alias("prior_assets_billion"),
        growth("assets", "prior_assets").alias("total_assets_yoy"),
    )


def single_bank_ratios(fact: DataFrame, register: DataFrame) -> DataFrame:
    """Published ratios at each bank's latest quarter, shown only for a one-bank selection.

    The all-banks row holds values only when the register has exactly one
    bank: the rule counts selected dimension members, not banks sharing a
    value.
    """
    latest = latest_per_group(fact, PUBLISHED_RATIOS, ["bank_code"])
    per_bank = register.select("bank_code").join(latest, "bank_code", "left").select(
        "bank_code",
        "report_date",
        F.col("cet1_ratio").cast("double").alias("cet1_ratio"),
        F.col("lcr_ratio").cast("double").alias("lcr"),
        F.col("nsfr_ratio").cast("double").alias("nsfr"),
    )
    one = F.count(F.lit(1)) == 1
    overall = per_bank.agg(
        F.lit(None).cast("string").alias("bank_code"),
        *[F.when(one, F.first(c)).alias(c) for c in ["report_date", "cet1_ratio", "lcr", "nsfr"]],
    )
    return per_bank.unionByName(overall)


def fact_rows_for_selection(
    fact: DataFrame,
    register: DataFrame,
    sector: str = "Major bank",
    first: _dt.date = _dt.date(2025, 1, 1),
    last: _dt.date = _dt.date(2025, 12, 31),
) -> DataFrame:
    """Fact rows selected through the bank dimension's sector and a calendar range.

    The filtered dimension reaches the fact through a semi join, so a
    repeated dimension row never repeats a fact row, and nothing flows back
    to the dimension.
    """
    banks = register.where(F.col("sector") == F.lit(sector)).select("bank_code")
    dated = fact.where(F.col("report_date").between(F.lit(first), F.lit(last)))
    return dated.join(banks, "bank_code", "left_semi")


def _date_totals(fact: DataFrame, sums: dict) -> DataFrame:
    return F.broadcast(fact.groupBy("report_date").agg(*[F.sum(c).alias(n) for n, c in sums.items()]))


def entity_share(fact: DataFrame) -> DataFrame:
    """Each bank's share of all banks' assets at every month end."""
    totals = _date_totals(fact, {"_total": "assets_million"})
    return fact.join(totals, "report_date").select(
        "bank_code",
        "report_date",
        scaled("assets_million", 1000).alias("assets_billion"),
        ratio("assets_million", "_total").alias("share"),
    )


def component_mix(fact: DataFrame) -> DataFrame:
    """All-bank loans per month end split into housing and business shares, covered and remainder."""
    sums = {
        "L": F.col("loans_million"),
        "H": F.col("owner_occupied_loans_million") + F.col("investment_loans_million"),
        "B": F.col("business_loans_million"),
    }
    per_date = fact.groupBy("report_date").agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    covered = ratio(F.col("H") + F.col("B"), "L")
    return per_date.select(
        "report_date",
        scaled("L", 1000).alias("loans_billion"),
        ratio("H", "L").alias("housing_share"),
        ratio("B", "L").alias("business_share"),
        covered.alias("covered_share"),
        (F.lit(1.0) - covered).alias("remainder_share"),
    )


def _ratios_long(fact: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in PUBLISHED_RATIOS])
    return fact.select("bank_code", "report_date", F.inline(pairs)).where(F.col("value").isNotNull())


def measure_leaders(fact: DataFrame) -> DataFrame:
    """Highest and lowest bank for each published ratio at every quarter end, ties kept."""
    long = _ratios_long(fact)
    extremes = F.broadcast(
        long.groupBy("report_date", "measure").agg(F.max("value").alias("_hi"), F.min("value").alias("_lo"))
    )
    j = long.join(extremes, ["report_date", "measure"])
    pairs = F.array(
        F.struct(F.lit("highest").alias("position"), (F.col("value") == F.col("_hi")).alias("_hit")),
        F.struct(F.lit("lowest").alias("position"), (F.col("value") == F.col("_lo")).alias("_hit")),
    )
    return (
        j.select("report_date", "measure", "bank_code", "value", F.inline(pairs))
        .where("_hit")
        .select("report_date", "measure", "position", "bank_code", "value")
    )


def cross_entity_range(fact: DataFrame) -> DataFrame:
    """Highest minus lowest bank value of each published ratio per quarter end, in points."""
    long = _ratios_long(fact)
    return long.groupBy("report_date", "measure").agg(
        F.count(F.lit(1)).alias("bank_count"),
        ((F.max("value") - F.min("value")) * 100).cast("double").alias("range_pp"),
    )


def top_n_concentration(fact: DataFrame, n: int = 4) -> DataFrame:
    """Combined asset share of the ``n`` largest banks at each month end."""
    per_date = fact.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("bank_count"), F.sum("assets_million").alias("_total")
    )
    top = top_n_per_group(
        fact.select("report_date", "bank_code", "assets_million"),
        ["report_date"],
        [F.desc("assets_million"), F.asc("bank_code")],
        n,
        spread=F.col("bank_code"),
    )
    top_sum = top.groupBy("report_date").agg(F.sum("assets_million").alias("_top"))
    j = per_date.join(top_sum, "report_date", "left")
    return j.select(
        "report_date",
        "bank_count",
        scaled("_top", 1000).alias("top_n_assets_billion"),
        ratio("_top", "_total").alias("top_n_share"),
    )


def period_change(fact: DataFrame, months_back: int = 12) -> DataFrame:
    """Change of each bank's CET1 ratio against the exact same quarter end a year earlier, in points."""
    cur = fact.select("bank_code", "report_date", "cet1_ratio").withColumn(
        "prior_date", months_before("report_date", months_back)
    )
    prior = fact.select(
        "bank_code", F.col("report_date").alias("prior_date"), F.col("cet1_ratio").alias("prior_cet1_ratio")
    )
    j = cur.join(prior, ["bank_code", "prior_date"], "left")
    return j.select(
        "bank_code",
        "report_date",
        "cet1_ratio",
        "prior_date",
        "prior_cet1_ratio",
        ((F.col("cet1_ratio") - F.col("prior_cet1_ratio")) * 100).cast("double").alias("change_pp"),
    )


def measure_spread(macro: DataFrame) -> DataFrame:
    """Interbank and bill rate spreads over the policy target in the same month, in basis points."""
    return macro.select(
        "report_date",
        ((F.col("interbank_cash_rate_pct") - F.col("cash_rate_target_pct")) * 100).cast("double").alias("interbank_spread_bp"),
        ((F.col("bank_bill_3m_pct") - F.col("cash_rate_target_pct")) * 100).cast("double").alias("bill_spread_bp"),
    )


def raw_to_fact_lineage(register: DataFrame, staged_classified: DataFrame, fact_classified: DataFrame) -> DataFrame:
    """Each registered bank's monthly rows from raw through staging and quarantine to the fact."""
    staged = staged_classified.groupBy("bank_code").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("reason") == "").alias("staged_rows"),
        F.count_if(F.col("reason") != "").alias("staging_quarantined"),
    )
    facts = fact_classified.groupBy("bank_code").agg(
        F.count_if(F.col("reason") == "").alias("fact_rows"),
        F.count_if(F.col("reason") != "").alias("fact_rejected"),
    )
    j = register.select("bank_code").join(staged, "bank_code", "left").join(facts, "bank_code", "left")
    counts = ["raw_rows", "staged_rows", "staging_quarantined", "fact_rows", "fact_rejected"]
    return j.select("bank_code", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])

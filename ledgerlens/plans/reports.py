"""Datasets behind the four report pages.

Each page is one long table ``(view, bank_code, report_date, measure,
value)``. *Cards* and *bank* views obey both the bank and the period
selection; *histories* obey the bank selection and ignore the period. Every
view of a page is regrouped from one bank-by-date aggregate of the fact, so
the fact is scanned and shuffled once per page.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.measures import growth, latest_per_group, period_totals, ratio, scaled, select_rows, with_prior
from ledgerlens.sources.store import work_root

REPORT_COLUMNS = ["view", "bank_code", "report_date", "measure", "value"]


def long_measures(df: DataFrame, view: str, measures: dict[str, Column], drop_null: bool = False) -> DataFrame:
    """One row per input row and measure: ``(view, bank_code, report_date, measure, value)``."""
    bank = F.col("bank_code") if "bank_code" in df.columns else F.lit(None).cast("string")
    pairs = F.array(*[F.struct(F.lit(n).alias("measure"), c.cast("double").alias("value")) for n, c in measures.items()])
    out = df.select(
        F.lit(view).alias("view"), bank.alias("bank_code"), F.col("report_date"), F.inline(pairs)
    )
    return out.where(F.col("value").isNotNull()) if drop_null else out


def _month_filter(df: DataFrame, month: _dt.date | None, date_col: str = "report_date") -> DataFrame:
    return df if month is None else df.where(F.col(date_col) == F.lit(month))


def bank_month_totals(fact: DataFrame, sums: dict[str, Column | str], banks: list[str] | None) -> DataFrame:
    """The page's one aggregate: sums per selected bank and date."""
    return period_totals(select_rows(fact, banks), sums, ["bank_code"])


def overview_report(fact: DataFrame, month: _dt.date | None = None, banks: list[str] | None = None) -> DataFrame:
    """Asset, loan and deposit cards, assets and annual growth by bank, and monthly histories."""
    sums = {"assets": "assets_million", "loans": "loans_million", "deposits": "deposits_million"}
    per_bank = bank_month_totals(fact, sums, banks)
    per_date = per_bank.groupBy("report_date").agg(*[F.sum(k).alias(k) for k in sums])

    card = latest_per_group(_month_filter(per_date, month), list(sums), [])
    card = with_prior(card, ["assets"], [], 12, prior_totals=per_date)
    cards = long_measures(
        card,
        "card",
        {
            "total_assets": scaled("assets", 1000),
            "total_loans": scaled("loans", 1000),
            "total_deposits": scaled("deposits", 1000),
            "loan_to_deposit_ratio": ratio("loans", "deposits"),
            "total_assets_yoy": growth("assets", "prior_assets"),
        },
    )

    bank = latest_per_group(_month_filter(per_bank, month), ["assets"], ["bank_code"])
    bank = with_prior(bank, ["assets"], ["bank_code"], 12, prior_totals=per_bank)
    by_bank = long_measures(
        bank, "bank", {"total_assets": scaled("assets", 1000), "total_assets_yoy": growth("assets", "prior_assets")}
    )

    history = long_measures(
        per_date,
        "history",
        {
            "total_assets": scaled("assets", 1000),
            "total_loans": scaled("loans", 1000),
            "total_deposits": scaled("deposits", 1000),
        },
    )
    return cards.unionByName(by_bank).unionByName(history)


def loans_deposits_report(fact: DataFrame, month: _dt.date | None = None, banks: list[str] | None = None) -> DataFrame:
    """Housing loans, business loans and household deposits as cards, by bank and as histories."""
    sums = {
        "housing": F.col("owner_occupied_loans_million") + F.col("investment_loans_million"),
        "business": F.col("business_loans_million"),
        "household": F.col("household_deposits_million"),
    }
    measures = {
        "housing_loans": scaled("housing", 1000),
        "business_loans": scaled("business", 1000),
        "household_deposits": scaled("household", 1000),
    }
    per_bank = bank_month_totals(fact, sums, banks)
    per_date = per_bank.groupBy("report_date").agg(*[F.sum(k).alias(k) for k in sums])
    cards = long_measures(latest_per_group(_month_filter(per_date, month), list(sums), []), "card", measures)
    by_bank = long_measures(
        latest_per_group(_month_filter(per_bank, month), list(sums), ["bank_code"]), "bank", measures
    )
    history = long_measures(per_date, "history", measures)
    return cards.unionByName(by_bank).unionByName(history)


MACRO_MEASURES = {
    "cash_rate_target": "cash_rate_target_pct",
    "interbank_cash_rate": "interbank_cash_rate_pct",
    "bank_bill_3m": "bank_bill_3m_pct",
    "cpi_yoy": "cpi_yoy_pct",
}


def macro_report(macro_fact: DataFrame, month: _dt.date | None = None) -> DataFrame:
    """Rates and annual price change as cards at the latest selected month, and monthly histories.

    A card reads the latest fact date of the selection; a NULL there stays
    NULL rather than falling back to an earlier month. Histories omit NULL
    points, so the price history covers available months only. Any bank
    selection is irrelevant: the macro fact has no bank key.
    """
    cols = list(MACRO_MEASURES.values())
    card = latest_per_group(_month_filter(macro_fact, month), cols, [])
    per_cent = {m: scaled(c, 100) for m, c in MACRO_MEASURES.items()}
    cards = long_measures(card, "card", per_cent)
    history = long_measures(macro_fact, "history", per_cent, drop_null=True)
    return cards.unionByName(history)


def capital_liquidity_report(
    fact: DataFrame, quarter: _dt.date | None = None, banks: list[str] | None = None
) -> DataFrame:
    """Capital and risk-weighted asset cards; capital, liquidity and funding ratios by bank and quarter.

    Ratios are published per bank and passed through unscaled; NULL points
    are omitted, never replaced by earlier ones.
    """
    selected = select_rows(fact, banks)
    sums = {"cet1": "cet1_capital_million", "rwa": "rwa_million"}
    per_date = period_totals(_month_filter(selected, quarter), sums, [])
    cards = long_measures(
        latest_per_group(per_date, list(sums), []),
        "card",
        {"cet1_capital": scaled("cet1", 1000), "risk_weighted_assets": scaled("rwa", 1000)},
    )
    ratios = {"cet1_ratio": F.col("cet1_ratio"), "lcr": F.col("lcr_ratio"), "nsfr": F.col("nsfr_ratio")}
    latest = latest_per_group(
        _month_filter(selected, quarter), ["cet1_ratio", "lcr_ratio", "nsfr_ratio"], ["bank_code"]
    )
    by_bank = long_measures(latest, "bank", ratios, drop_null=True)
    history = long_measures(selected, "history", ratios, drop_null=True)
    return cards.unionByName(by_bank).unionByName(history)


def format_display(measure: Column, value: Column, amounts: list[str], percents: list[str]) -> Column:
    """Two-decimal display text: grouped numbers for amounts, ungrouped per cent for ratios and growth.

    Values are rounded half away from zero before formatting, so 0.125 %
    shows as ``0.13%``; NULL gives NULL.
    """
    amount_text = F.format_number(F.round(value, 2), 2)
    percent_text = F.concat(F.call_function("format_number", F.round(value * 100, 2), F.lit("0.00")), F.lit("%"))
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(measure.isin(amounts), amount_text)
        .when(measure.isin(percents), percent_text)
    )


def display_format(overview: DataFrame) -> DataFrame:
    """The overview cards with display text."""
    cards = overview.where(F.col("view") == "card")
    return cards.select(
        "measure",
        "value",
        format_display(
            F.col("measure"),
            F.col("value"),
            ["total_assets", "total_loans", "total_deposits"],
            ["loan_to_deposit_ratio", "total_assets_yoy"],
        ).alias("display"),
    )


CARD_MEASURES = {
    "total_assets": "amount",
    "total_loans": "amount",
    "total_deposits": "amount",
    "loan_to_deposit_ratio": "ratio",
    "total_assets_yoy": "ratio",
    "housing_loans": "amount",
    "business_loans": "amount",
    "household_deposits": "amount",
}
# Absolute tolerances of a measure check: amounts, and ratios or growth rates.
AMOUNT_TOLERANCE = 1e-8
RATIO_TOLERANCE = 1e-10


def selection_cards(fact: DataFrame, selections: DataFrame) -> DataFrame:
    """The monthly card measures under many selections at once.

    ``selections`` has ``check_id``, ``banks`` (array of bank codes, NULL for
    all banks; a NULL among the codes selects nothing) and ``month`` (a month end, NULL for all months). The fact is
    reduced to one row per bank and date, plus one all-bank row per date
    tagged with a NULL selector; each selection is exploded to its selectors
    and joined to those rows on the selector (a NULL-safe equi-join), so no
    selection is evaluated by its own scan and no pairs are enumerated.
    """
    sums = {
        "assets": F.col("assets_million"),
        "loans": F.col("loans_million"),
        "deposits": F.col("deposits_million"),
        "housing": F.col("owner_occupied_loans_million") + F.col("investment_loans_million"),
        "business": F.col("business_loans_million"),
        "household": F.col("household_deposits_million"),
    }
    per_bank = period_totals(fact, sums, ["bank_code"])
    per_date = per_bank.groupBy("report_date").agg(*[F.sum(k).alias(k) for k in sums])
    tagged = per_bank.withColumnRenamed("bank_code", "_sel").unionByName(
        per_date.withColumn("_sel", F.lit(None).cast("string"))
    )
    chosen = selections.where(F.col("banks").isNull()).select(
        "check_id", "month", F.lit(None).cast("string").alias("_sel")
    ).unionByName(
        selections.where(F.col("banks").isNotNull()).select(
            "check_id", "month", F.explode(F.array_compact(F.array_distinct("banks"))).alias("_sel")
        )
    )
    joined = chosen.join(tagged, chosen["_sel"].eqNullSafe(tagged["_sel"]), "inner")
    per_check = joined.groupBy("check_id", "month", "report_date").agg(*[F.sum(k).alias(k) for k in sums])
    current = per_check.where(F.col("month").isNull() | (F.col("report_date") == F.col("month")))
    card = latest_per_group(current, list(sums), ["check_id"])
    card = with_prior(card, ["assets"], ["check_id"], 12, prior_totals=per_check.drop("month"))
    return card.select(
        "check_id",
        "report_date",
        scaled("assets", 1000).alias("total_assets"),
        scaled("loans", 1000).alias("total_loans"),
        scaled("deposits", 1000).alias("total_deposits"),
        ratio("loans", "deposits").alias("loan_to_deposit_ratio"),
        growth("assets", "prior_assets").alias("total_assets_yoy"),
        scaled("housing", 1000).alias("housing_loans"),
        scaled("business", 1000).alias("business_loans"),
        scaled("household", 1000).alias("household_deposits"),
    )


def selection_key(banks: Column, month: Column) -> Column:
    """A text key naming one selection: the distinct sorted bank codes (or all) and the month."""
    return F.to_json(F.struct(F.array_sort(F.array_distinct(banks)).alias("banks"), month.alias("month")))


def measure_check(fact: DataFrame, expectations: DataFrame) -> DataFrame:
    """PASS or FAIL per expectation ``(check_id, measure, banks, month, expected_value)``.

    PASS when both values are NULL, or both are present and differ by less
    than the measure's tolerance (1e-8 for amounts, 1e-10 for ratios and
    growth). An expected NULL passes only on a NULL actual. Cards are
    computed once per distinct selection, however many checks share it.
    """
    # Expectations are read twice, and may come from a long plan.
    work_root(expectations.sparkSession)
    keyed = expectations.withColumn("_sel", selection_key(F.col("banks"), F.col("month"))).checkpoint()
    selections = keyed.select(F.col("_sel").alias("check_id"), "banks", "month").dropDuplicates(["check_id"])
    cards = selection_cards(fact, selections).withColumnRenamed("check_id", "_sel")
    actual = F.lit(None).cast("double")
    for m in CARD_MEASURES:
        actual = F.when(F.col("measure") == m, F.col(f"_c.{m}")).otherwise(actual)
    tolerance = F.when(
        F.col("measure").isin([m for m, k in CARD_MEASURES.items() if k == "ratio"]), F.lit(RATIO_TOLERANCE)
    ).otherwise(F.lit(AMOUNT_TOLERANCE))
    packed = cards.select("_sel", F.struct(*[c for c in cards.columns if c != "_sel"]).alias("_c"))
    j = keyed.join(packed, "_sel", "left").select(
        "check_id", "measure", actual.alias("actual_value"), F.col("expected_value").cast("double"), tolerance.alias("_tol")
    )
    ok = (F.col("actual_value").isNull() & F.col("expected_value").isNull()) | (
        F.abs(F.col("actual_value") - F.col("expected_value")) < F.col("_tol")
    )
    return j.select(
        "check_id",
        "measure",
        "actual_value",
        "expected_value",
        F.when(F.coalesce(ok, F.lit(False)), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )

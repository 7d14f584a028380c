"""What moved the balances, and where banks stand among their peers.

Growth is split into the banks that caused it, balances are set beside the
policy rate, and published ratios are summarised over the banks of a
sector. Differences are exact before they become floating point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import months_before
from ledgerlens.operators.measures import period_totals, ratio, scaled, with_prior
from ledgerlens.plans.columns import BANK_QUARTERLY_RATIOS


def growth_contributions(fact: DataFrame, months: int = 12) -> DataFrame:
    """Each bank's part in the growth of total assets over ``months``, in percentage points of that growth.

    Dates without a counterpart exactly ``months`` earlier, or with a total
    of zero there, have no rows. A bank with a row at only one of both dates
    counts as zero at the other, and ``presence`` says so. The contributions
    of a date add up to the growth of all banks.
    """
    rows = fact.select("bank_code", "report_date", "assets_million")
    totals = period_totals(rows, {"total": "assets_million"}, [])
    # One row per date, a number fixed by the calendar.
    dates = with_prior(totals, ["total"], [], months).where("prior_total <> 0").select("report_date", "prior_total")
    now = rows.select("bank_code", "report_date", F.col("assets_million").alias("now"), F.lit(None).cast("decimal(20,4)").alias("before"))
    before = rows.select("bank_code", months_before("report_date", -months), F.lit(None).cast("decimal(20,4)"), "assets_million")
    banks = now.union(before).groupBy("bank_code", "report_date").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    change = F.coalesce("now", F.lit(0)) - F.coalesce("before", F.lit(0))
    return banks.join(F.broadcast(dates), "report_date").select(
        "report_date",
        "bank_code",
        F.when(F.col("before").isNull(), "only_now").when(F.col("now").isNull(), "only_before").otherwise("both").alias("presence"),
        scaled(change, 1000).alias("change_billion"),
        (ratio(change, F.col("prior_total")) * 100).alias("contribution_points"),
    )


def rate_phase_balances(macro: DataFrame, fact: DataFrame) -> DataFrame:
    """Loans and deposits at the end of each stretch of months with one target rate, and their change over it.

    A month that ``macro`` lacks ends a stretch. Changes run from the month
    end before the stretch, and are NULL where nothing is known of it.
    """
    # The macro fact has one row per month, so one task orders them all however many banks report.
    by_date = Window.orderBy("report_date")
    follows = F.lag("report_date").over(by_date) == months_before("report_date", 1)
    dated = macro.select("report_date", "cash_rate_target_pct", F.when(follows, F.lag("cash_rate_target_pct").over(by_date)).alias("rate_before"))
    starts = F.when(F.col("rate_before") == F.col("cash_rate_target_pct"), 0).otherwise(1)
    phases = dated.withColumn("phase", F.sum(starts).over(by_date)).groupBy("phase").agg(
        F.min("report_date").alias("first_month"),
        F.max("report_date").alias("last_month"),
        F.count("*").cast("int").alias("month_count"),
        F.min("cash_rate_target_pct").alias("cash_rate_target_pct"),
        F.min_by("rate_before", "report_date").alias("rate_before"),
    )
    totals = period_totals(fact, {"loans": "loans_million", "deposits": "deposits_million"}, [])
    earlier = totals.select(F.col("report_date").alias("before"), F.col("loans").alias("loans_before"), F.col("deposits").alias("deposits_before"))
    joined = phases.withColumn("before", months_before("first_month", 1)).join(earlier, "before", "left")
    joined = joined.join(totals.withColumnRenamed("report_date", "last_month"), "last_month", "left")
    return joined.select(
        "first_month",
        "last_month",
        "month_count",
        "cash_rate_target_pct",
        ((F.col("cash_rate_target_pct") - F.col("rate_before")) * 100).cast("double").alias("rate_change_bp"),
        scaled("loans", 1000).alias("loans_billion"),
        scaled(F.col("loans") - F.col("loans_before"), 1000).alias("loans_change_billion"),
        scaled("deposits", 1000).alias("deposits_billion"),
        scaled(F.col("deposits") - F.col("deposits_before"), 1000).alias("deposits_change_billion"),
    )


def ratio_distribution(fact: DataFrame, register: DataFrame) -> DataFrame:
    """Quartiles of every published ratio over the banks of each sector, and over all banks (``sector`` NULL), per quarter.

    Every bank with a value counts once, whatever its size. Quartiles are
    exact and interpolated linearly. A group holds at most one value per bank.
    """
    values = F.inline(F.array(*[F.struct(F.lit(r).alias("measure"), F.col(r).cast("double").alias("value")) for r in BANK_QUARTERLY_RATIOS]))
    long = fact.select("bank_code", "report_date", values).where("value IS NOT NULL")
    sectors = long.join(register.select("bank_code", "sector").distinct(), "bank_code").drop("bank_code")
    both = sectors.unionByName(long.select("report_date", "measure", "value", F.lit(None).cast("string").alias("sector")))
    quartiles = F.percentile("value", F.array(*map(F.lit, (0.0, 0.25, 0.5, 0.75, 1.0)))).alias("q")
    names = ["minimum", "lower_quartile", "median", "upper_quartile", "maximum"]
    found = both.groupBy("report_date", "sector", "measure").agg(F.count("*").alias("bank_count"), quartiles)
    return found.select("report_date", "sector", "measure", "bank_count", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def missing_month_causes(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Why a bank has no row in the monthly fact, for each month between its first and last filing.

    ``staged`` holds every raw row of a registered bank as typed: its
    ``report_date``, ``institution_name``, amounts, and a ``reason`` that is
    empty if the row was readable. Only months that any bank has in ``fact``
    count. Causes are ``not_filed``, ``wrong_date_label`` (not a month end),
    ``unreadable_amount``, ``missing_amount``, and for several rows of one
    month ``several_institutions``, ``conflicting_values`` or
    ``identical_rows``.
    """
    amounts = F.struct(*[c for c in fact.columns if c.endswith("_million")])
    readable, month = F.col("reason") == "", F.last_day("report_date")
    usable = readable & (F.col("report_date") == month)
    name = F.when(usable, F.col("institution_name"))
    filings = staged.where("report_date IS NOT NULL").groupBy("bank_code", month.alias("month")).agg(
        F.count("*").alias("filing_count"),
        F.count_distinct("institution_name").alias("institution_count"),
        F.count_if(readable).alias("readable"),
        F.count_if(usable).alias("usable"),
        (F.min(name) != F.max(name)).alias("names_differ"),
        (~F.min(F.when(usable, amounts)).eqNullSafe(F.max(F.when(usable, amounts)))).alias("amounts_differ"),
    )
    months = F.sequence(F.trunc(F.min("month"), "month"), F.trunc(F.max("month"), "month"), F.expr("INTERVAL 1 MONTH"))
    ends = F.transform(months, lambda first: F.last_day(first))
    span = filings.groupBy("bank_code").agg(ends.alias("months")).select("bank_code", F.explode("months").alias("month"))
    keys = fact.select("bank_code", F.col("report_date").alias("month"))
    missing = span.join(keys.select("month").distinct(), "month", "left_semi").join(keys, ["bank_code", "month"], "left_anti")
    several = F.when(F.col("names_differ"), "several_institutions").when(F.col("amounts_differ"), "conflicting_values").otherwise("identical_rows")
    cause = (
        F.when(F.col("filing_count").isNull(), "not_filed")
        .when(F.col("usable") > 1, several)
        .when(F.col("usable") == 1, "missing_amount")
        .when(F.col("readable") > 0, "wrong_date_label")
        .otherwise("unreadable_amount")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("filing_count", "institution_count")]
    return missing.join(filings, ["bank_code", "month"], "left").select("bank_code", F.col("month").alias("report_date"), cause.alias("cause"), *counts)

"""Acceptance checks of the star schema: grain, joins, calendar coverage and inventory.

Every check first reduces each table to one row per key with its row count,
then joins those reductions. Row growth from a join is the sum of products
of key counts, so no check materialises a joined fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import is_month_end, is_quarter_end
from ledgerlens.functions.text import strip_cell
from ledgerlens.operators.audits import pass_fail
from ledgerlens.operators.combine import one_row, union_all
from ledgerlens.operators.rollup import guarded_quarter_means
from ledgerlens.plans import columns as C
from ledgerlens.plans.pipeline import BankingModel


def key_counts(df: DataFrame, keys: list[str], name: str = "_n") -> DataFrame:
    """One row per key value (NULL included) with its row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _any_null(keys: list[str]) -> Column:
    out = F.lit(False)
    for k in keys:
        out = out | F.col(k).isNull()
    return out


def grain_audit(model: BankingModel) -> DataFrame:
    """Rows, periods, duplicate key groups and invalid keys of each staged input, with status."""
    inputs = {
        "stage_bank_monthly": (model.stage_bank_monthly.rows, ["bank_code", "report_date"], is_month_end),
        "stage_bank_quarterly": (model.stage_bank_quarterly.rows, ["bank_code", "report_date"], is_quarter_end),
        "stage_rates_monthly": (model.stage_rates_monthly.rows, ["report_date"], is_month_end),
        "stage_cpi_monthly": (model.stage_cpi_monthly.rows, ["report_date"], is_month_end),
        "stage_cpi_quarterly": (model.stage_cpi_quarterly.rows, ["report_date"], is_quarter_end),
    }
    parts = []
    for name, (df, keys, period_end) in inputs.items():
        groups = key_counts(df, keys)
        invalid = _any_null(keys) | ~F.coalesce(period_end("report_date"), F.lit(False))
        parts.append(
            groups.agg(
                F.lit(name).alias("input_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count_distinct("report_date").alias("period_count"),
                F.count_if(~_any_null(keys) & (F.col("_n") > 1)).alias("duplicate_key_groups"),
                F.coalesce(F.sum(F.when(invalid, F.col("_n"))), F.lit(0)).cast("bigint").alias("invalid_key_rows"),
            )
        )
    out = union_all(parts)
    ok = (F.col("row_count") > 0) & (F.col("duplicate_key_groups") == 0) & (F.col("invalid_key_rows") == 0)
    return out.withColumn("status", pass_fail(ok))


def _lookup_stats(fact_keys: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str, value: str) -> DataFrame:
    """Row growth, duplicate keys, unmatched and NULL-value rows of fact rows left-joined to a lookup."""
    per_key = lookup.groupBy(F.col(lookup_key).alias(fact_key)).agg(
        F.count(F.lit(1)).alias("_l"), F.count_if(F.col(value).isNull()).alias("_lnull")
    )
    joined = fact_keys.join(per_key, fact_key, "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum(F.col("_n") * F.coalesce("_l", F.lit(1))), F.lit(0)).cast("bigint").alias("rows_after"),
        F.count_if(F.col("_l") > 1).alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(F.col("_l").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.coalesce(F.sum(F.col("_n") * F.col("_lnull")), F.lit(0)).cast("bigint").alias("null_value_rows"),
    )


def join_cardinality_audit(model: BankingModel) -> DataFrame:
    """Trial left joins of the monthly bank fact to its lookups."""
    fact_keys = key_counts(model.fact_bank_monthly.rows, ["report_date"])
    lookups = {
        "rates": (model.stage_rates_monthly.rows, "report_date", "cash_rate_target_pct"),
        "cpi": (model.stage_cpi_monthly.rows, "report_date", "cpi_index"),
        "calendar": (model.dim_date, "calendar_date", "month_end_date"),
    }
    parts = [
        _lookup_stats(fact_keys, df, "report_date", key, value).select(F.lit(name).alias("lookup_name"), "*")
        for name, (df, key, value) in lookups.items()
    ]
    return union_all(parts)


def rollup_completeness(model: BankingModel) -> DataFrame:
    """Bank quarters whose quarterly rate means are absent or incomplete, with the first reason."""
    required = model.fact_bank_quarterly.rows.select("report_date").distinct()
    macro = model.fact_macro_quarterly.rows.select(
        "report_date", F.lit(True).alias("_present"), *C.RATE_QUARTER_MEANS
    )
    guard = guarded_quarter_means(model.stage_rates_monthly.rows, C.RATE_QUARTER_MEANS).select(
        "report_date", "complete_months"
    )
    joined = required.join(macro, "report_date", "left").join(guard, "report_date", "left")
    any_null = F.lit(False)
    for c in C.RATE_QUARTER_MEANS:
        any_null = any_null | F.col(c).isNull()
    reason = (
        F.when(F.col("_present").isNull(), F.lit("absent"))
        .when(~F.coalesce("complete_months", F.lit(False)), F.lit("incomplete_months"))
        .when(any_null, F.lit("null_mean"))
    )
    return joined.select("report_date", reason.alias("reason")).where(F.col("reason").isNotNull())


def date_key_coverage(model: BankingModel) -> DataFrame:
    """Calendar coverage of every fact date and of every month of every macro quarter."""
    calendar = model.dim_date.select(
        F.col("calendar_date").alias("report_date"), "is_month_end", "is_quarter_end"
    )
    macro_q = model.fact_macro_quarterly.rows
    offsets = macro_q.select("report_date", F.explode(F.array(F.lit(0), F.lit(-1), F.lit(-2))).alias("_k"))
    quarter_months = offsets.select(F.last_day(F.add_months("report_date", F.col("_k"))).alias("report_date"))
    scopes = {
        "bank_monthly": (model.fact_bank_monthly.rows, "is_month_end"),
        "bank_quarterly": (model.fact_bank_quarterly.rows, "is_quarter_end"),
        "macro_monthly": (model.fact_macro_monthly.rows, "is_month_end"),
        "macro_quarterly": (macro_q, "is_quarter_end"),
        "quarter_months": (quarter_months, "is_month_end"),
    }
    parts = []
    for name, (df, flag) in scopes.items():
        per_date = key_counts(df, ["report_date"])
        per_cal = calendar.groupBy("report_date").agg(F.count(F.lit(1)).alias("_c"), F.min(flag).alias("_flag"))
        j = per_date.join(per_cal, "report_date", "left")
        parts.append(
            j.agg(
                F.lit(name).alias("scope_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("required_rows"),
                F.coalesce(F.sum(F.when(F.col("_c").isNotNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("matched_rows"),
                F.coalesce(F.sum(F.when(F.col("_c").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
                F.coalesce(F.sum(F.when(F.col("_flag") == F.lit(False), F.col("_n"))), F.lit(0))
                .cast("bigint")
                .alias("wrong_period_flags"),
            )
        )
    out = union_all(parts)
    ok = (F.col("required_rows") > 0) & (F.col("unmatched_rows") == 0) & (F.col("wrong_period_flags") == 0)
    return out.withColumn("status", pass_fail(ok))


def dimension_audit(register: DataFrame, staged: DataFrame) -> DataFrame:
    """Duplicate codes, size difference, blank attributes and disagreeing copied attributes."""
    dup = key_counts(register, ["bank_code"]).agg(F.count_if(F.col("_n") > 1).alias("v"))
    reg_rows = register.agg(F.count(F.lit(1)).alias("v"))
    staged_codes = staged.select("bank_code").distinct().agg(F.count("bank_code").alias("v"))
    blank = F.lit(False)
    for c in ["bank_code", "bank_abn", "bank_name"]:
        blank = blank | F.col(c).isNull() | (strip_cell(c) == "")
    blanks = register.agg(F.count_if(blank).alias("v"))
    copies = key_counts(staged, ["bank_code", "bank_abn", "bank_name"])
    reg = register.select("bank_code", F.col("bank_abn").alias("_r_abn"), F.col("bank_name").alias("_r_name"))
    paired = copies.join(reg, "bank_code", "inner").withColumn(
        "_bad", ~F.col("bank_abn").eqNullSafe(F.col("_r_abn")) | ~F.col("bank_name").eqNullSafe(F.col("_r_name"))
    )
    per_copy = paired.groupBy("bank_code", "bank_abn", "bank_name").agg(F.max("_bad").alias("_bad"), F.first("_n").alias("_n"))
    mismatches = per_copy.agg(F.coalesce(F.sum(F.when(F.col("_bad"), F.col("_n"))), F.lit(0)).alias("v"))
    counts = one_row(
        {"duplicate_keys": dup, "register_rows": reg_rows, "staged_codes": staged_codes, "blank_attributes": blanks, "attribute_mismatches": mismatches}
    )
    return counts.select(
        "duplicate_keys",
        F.abs(F.col("register_rows") - F.col("staged_codes")).cast("bigint").alias("size_difference"),
        "blank_attributes",
        "attribute_mismatches",
    )


def _model_tables(model: BankingModel) -> dict[str, tuple[DataFrame, list[str]]]:
    return {
        "dim_date": (model.dim_date, ["calendar_date"]),
        "dim_bank": (model.dim_bank, ["bank_code"]),
        "fact_bank_monthly": (model.fact_bank_monthly.rows, ["bank_code", "report_date"]),
        "fact_bank_quarterly": (model.fact_bank_quarterly.rows, ["bank_code", "report_date"]),
        "fact_macro_monthly": (model.fact_macro_monthly.rows, ["report_date"]),
        "fact_macro_quarterly": (model.fact_macro_quarterly.rows, ["report_date"]),
    }


def table_inventory(model: BankingModel) -> DataFrame:
    """Row counts, distinct keys and NULL-key rows of the star schema's tables, with status."""
    parts = []
    for name, (df, keys) in _model_tables(model).items():
        groups = key_counts(df, keys)
        null_key = _any_null(keys)
        counted = ~null_key if len(keys) == 1 else F.lit(True)
        parts.append(
            groups.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count_if(counted).alias("unique_keys"),
                F.coalesce(F.sum(F.when(null_key, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
            )
        )
    out = union_all(parts)
    ok = (F.col("row_count") > 0) & (F.col("row_count") == F.col("unique_keys")) & (F.col("null_key_rows") == 0)
    return out.withColumn("status", pass_fail(ok))


def relationship_audit(model: BankingModel) -> DataFrame:
    """The six dimension-to-fact relationships: row growth, orphans and bad parent keys."""
    calendar = model.dim_date.select(F.col("calendar_date").alias("_key"))
    banks = model.dim_bank.select(F.col("bank_code").alias("_key"))
    rels = {
        "bank_to_bank_monthly": (banks, model.fact_bank_monthly.rows, "bank_code"),
        "bank_to_bank_quarterly": (banks, model.fact_bank_quarterly.rows, "bank_code"),
        "date_to_bank_monthly": (calendar, model.fact_bank_monthly.rows, "report_date"),
        "date_to_bank_quarterly": (calendar, model.fact_bank_quarterly.rows, "report_date"),
        "date_to_macro_monthly": (calendar, model.fact_macro_monthly.rows, "report_date"),
        "date_to_macro_quarterly": (calendar, model.fact_macro_quarterly.rows, "report_date"),
    }
    parts = []
    for name, (parent, fact, key) in rels.items():
        parent_keys = key_counts(parent, ["_key"], "_p")
        fact_keys = key_counts(fact.select(F.col(key).alias("_key")), ["_key"], "_n")
        # Parent keys without facts stay, so that one pass counts both sides.
        joined = fact_keys.join(parent_keys, "_key", "full")
        counts = joined.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("fact_rows"),
            F.coalesce(F.sum(F.col("_n") * F.coalesce("_p", F.lit(1))), F.lit(0)).cast("bigint").alias("joined_rows"),
            F.coalesce(F.sum(F.when(F.col("_p").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
            F.count_if(F.col("_p").isNotNull() & (F.col("_key").isNull() | (F.col("_p") > 1))).alias("bad_parent_keys"),
        )
        parts.append(counts.select(F.lit(name).alias("relationship_name"), "*"))
    out = union_all(parts)
    ok = (
        (F.col("joined_rows") == F.col("fact_rows"))
        & (F.col("unmatched_rows") == 0)
        & (F.col("bad_parent_keys") == 0)
    )
    return out.withColumn("status", pass_fail(ok))


def star_join_audit(model: BankingModel) -> DataFrame:
    """Each bank fact joined to bank, calendar and macro tables at once: lost or repeated rows."""
    banks = key_counts(model.dim_bank, ["bank_code"], "_b")
    calendar = key_counts(model.dim_date.select(F.col("calendar_date").alias("report_date")), ["report_date"], "_c")
    freqs = {
        "monthly": (model.fact_bank_monthly.rows, model.fact_macro_monthly.rows),
        "quarterly": (model.fact_bank_quarterly.rows, model.fact_macro_quarterly.rows),
    }
    parts = []
    for name, (fact, macro) in freqs.items():
        macro_keys = key_counts(macro, ["report_date"], "_m")
        fact_keys = key_counts(fact, ["bank_code", "report_date"], "_n")
        j = fact_keys.join(banks, "bank_code", "left").join(calendar, "report_date", "left").join(macro_keys, "report_date", "left")
        joined = F.col("_n") * F.coalesce("_b", F.lit(1)) * F.coalesce("_c", F.lit(1)) * F.coalesce("_m", F.lit(1))
        missing = F.col("_b").isNull() | F.col("_c").isNull() | F.col("_m").isNull()
        parts.append(
            j.agg(
                F.lit(name).alias("frequency"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("bank_rows"),
                F.coalesce(F.sum(joined), F.lit(0)).cast("bigint").alias("joined_rows"),
                F.coalesce(F.sum(F.when(missing, joined)), F.lit(0)).cast("bigint").alias("unmatched_rows"),
                F.count_if(joined > 1).alias("duplicate_joined_keys"),
            )
        )
    out = union_all(parts)
    ok = (
        (F.col("joined_rows") == F.col("bank_rows"))
        & (F.col("unmatched_rows") == 0)
        & (F.col("duplicate_joined_keys") == 0)
    )
    return out.withColumn("status", pass_fail(ok))


def model_acceptance(model: BankingModel) -> DataFrame:
    """Inventory, relationship and star-join checks as one PASS/FAIL list."""
    inv = table_inventory(model).select(
        F.lit("table_inventory").alias("check_group"), F.col("table_name").alias("check_name"), "status"
    )
    rel = relationship_audit(model).select(
        F.lit("relationship_audit").alias("check_group"), F.col("relationship_name").alias("check_name"), "status"
    )
    star = star_join_audit(model).select(
        F.lit("star_join_audit").alias("check_group"), F.col("frequency").alias("check_name"), "status"
    )
    return union_all([inv, rel, star])

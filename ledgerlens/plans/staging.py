"""Typed staging tables of the banking model.

Each function turns one raw sheet into a typed table plus a quarantine of
rows whose dates or numbers are not readable. Nothing is filled, carried
forward or de-duplicated: repeated raw rows stay repeated, and NULL, zero
and negative values keep their meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_end, quarter_end, regime_label
from ledgerlens.functions.text import strip_cell
from ledgerlens.operators.typing import Checked, decimal_field, serial_field, type_fields
from ledgerlens.plans import columns as C


def match_registered(raw: DataFrame, register: DataFrame) -> DataFrame:
    """Raw rows whose stripped ``abn`` equals a registered ``bank_abn``, with the bank columns.

    Inner spaces stay, so ``'44 010 000043'`` does not match. Every matching
    raw row is kept, including repeats and several institutions filing under
    one number. The register is a dimension; Spark broadcasts it when its
    size allows and shuffles both sides otherwise.
    """
    banks = register.select("bank_code", "bank_abn", "bank_name")
    keyed = raw.withColumn("_abn_key", strip_cell("abn"))
    return keyed.join(banks, keyed["_abn_key"] == banks["bank_abn"], "inner").drop("_abn_key")


def stage_bank_monthly(madis_raw: DataFrame, register: DataFrame) -> Checked:
    """Monthly balances of registered banks: codes, period date and seven amounts."""
    fields = [serial_field("report_date", "period")] + [
        decimal_field(name, raw, 20, 4) for name, raw in C.BANK_MONTHLY_AMOUNTS.items()
    ]
    matched = match_registered(madis_raw, register)
    return type_fields(matched, fields, keep=["bank_code", "bank_abn", "bank_name"], carry=["abn", "institution_name"])


def stage_bank_quarterly(adi_raw: DataFrame, register: DataFrame) -> Checked:
    """Quarterly capital and liquidity of registered banks, with the framework label."""
    fields = (
        [serial_field("report_date", "period"), serial_field("entity_quarter_end", "entity_quarter_end")]
        + [decimal_field(name, raw, 20, 4) for name, raw in C.BANK_QUARTERLY_AMOUNTS.items()]
        + [decimal_field(name, raw, 18, 6) for name, raw in C.BANK_QUARTERLY_RATIOS.items()]
    )
    matched = match_registered(adi_raw, register)
    checked = type_fields(
        matched, fields, keep=["bank_code", "bank_abn", "bank_name"], carry=["abn", "institution_name"]
    )
    label = regime_label(
        "report_date", C.CAPITAL_FRAMEWORK_CUTOFF, C.CAPITAL_FRAMEWORK_BEFORE, C.CAPITAL_FRAMEWORK_AFTER
    )
    return checked.with_rows(*checked.row_cols, label.alias("capital_framework"))


def stage_rates_monthly(rate_raw: DataFrame) -> Checked:
    """The full monthly rate history: month-end date and three rates in per cent."""
    fields = [serial_field("report_date", "period_raw", required=True)] + [
        decimal_field(name, series, 18, 6) for name, series in C.RATE_SERIES.items()
    ]
    return type_fields(rate_raw, fields)


def stage_cpi_monthly(cpi_raw: DataFrame) -> Checked:
    """Monthly price index with month-start labels moved to month ends."""
    fields = [serial_field("report_date", "period_raw", required=True, then=month_end)] + [
        decimal_field(name, series, 18, 6) for name, series in C.CPI_MONTHLY_SERIES.items()
    ]
    return type_fields(cpi_raw, fields)


def stage_cpi_quarterly(cpi_raw: DataFrame) -> Checked:
    """Quarterly price index with labels moved to the end of their calendar quarter."""
    fields = [serial_field("report_date", "period_raw", required=True, then=quarter_end)] + [
        decimal_field(name, series, 18, 6) for name, series in C.CPI_QUARTERLY_SERIES.items()
    ]
    return type_fields(cpi_raw, fields)

"""Audits of the monthly panel on small made-up tables whose faults are counted by hand."""

import datetime as dt
from types import SimpleNamespace

from ledgerlens.plans import acceptance, analysis, model, staging
from ledgerlens.plans.columns import BANK_MONTHLY_AMOUNTS

JAN, FEB, MAR, APR = (dt.date(2024, m, d) for m, d in ((1, 31), (2, 29), (3, 31), (4, 30)))
PANEL = ", ".join(f"{c} string" for c in ["period", "abn", "institution_name", *BANK_MONTHLY_AMOUNTS.values()])
REGISTER = "bank_code string, bank_abn string, bank_name string, sector string"


def serial(day: dt.date) -> str:
    return str((day - dt.date(1899, 12, 30)).days)


def filing(abn, period, name="N", *amounts):
    """A raw row; amounts that aren't given are 1."""
    return (period, abn, name, *amounts, *["1"] * (7 - len(amounts)))


def panel(spark):
    return spark.createDataFrame(
        [
            filing("1", serial(JAN)),
            filing(" 1 ", serial(JAN), "M"),
            filing("1", serial(FEB), "N", "n/a", None, " "),
            filing("1", serial(FEB.replace(day=3)), "N"),
            filing("1", "soon", "N", "-2.5", "1e3"),
            filing("2", serial(JAN), "O", None),
            filing("2", serial(FEB), "O", "0"),
            filing("9 9", serial(MAR), "P"),
        ],
        PANEL,
    )


def register(spark):
    return spark.createDataFrame([("A", "1", "a", "s"), ("B", "2", "b", "s"), ("C", "3", "c", "s")], REGISTER)


def test_every_raw_row_is_traced(spark):
    staged = staging.stage_bank_monthly(panel(spark), register(spark))
    fact = model.fact_bank_monthly(staged.rows)
    got = {r.bank_code: tuple(r)[1:] for r in analysis.raw_to_fact_lineage(register(spark), staged.classified, fact.classified).collect()}
    # Raw, staged, quarantined, in the fact, rejected. Bank A: two rows for January, and one dated 3 February.
    assert got == {"A": (5, 3, 2, 0, 3), "B": (2, 2, 0, 1, 1), "C": (0, 0, 0, 0, 0)}


def test_trial_joins_tell_missing_rows_from_missing_values(spark):
    def table(rows, schema):
        return SimpleNamespace(rows=spark.createDataFrame(rows, schema))

    tables = SimpleNamespace(
        fact_bank_monthly=table([("A", JAN), ("B", JAN), ("A", FEB), ("A", MAR)], "bank_code string, report_date date"),
        stage_rates_monthly=table([(JAN, 1.0), (JAN, None), (FEB, None), (APR, 1.0), (APR, 1.0)], "report_date date, cash_rate_target_pct double"),
        stage_cpi_monthly=table([], "report_date date, cpi_index double"),
        dim_date=spark.createDataFrame([(d, d) for d in (JAN, FEB, MAR)], "calendar_date date, month_end_date date"),
    )
    got = {r.lookup_name: tuple(r)[1:] for r in acceptance.join_cardinality_audit(tables).collect()}
    # Rows before and after, repeated keys in use, rows without a match, matches without a value.
    assert got == {"rates": (4, 6, 1, 1, 3), "cpi": (4, 4, 0, 4, 0), "calendar": (4, 4, 0, 0, 0)}

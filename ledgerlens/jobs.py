"""Runnable jobs: each takes a session and the folder of raw tables.

These are the entry points a scheduler or notebook calls. Every job reads
the raw tables from ``source_dir``, builds its result with the operators of
this package and returns a DataFrame. Jobs that store tables write them to a
fresh run folder under the session's shared checkpoint folder and return
the stored table read back, which cuts lineage for whatever follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.typing import Checked
from ledgerlens.plans import acceptance, analysis, detail, drivers, matrix, model, publication, raw_audits, raw_series, rebuild, register_refresh, reports, staged_audits, source_checks, star, suites
from ledgerlens.sources import export
from ledgerlens.plans.pipeline import BankingModel
from ledgerlens.sources.sheet_tables import load_sheet_tables as load_ranges
from ledgerlens.sources.store import read_stored, run_location, store_table, store_together
from ledgerlens.sources.tables import RawTables


def _model(spark: SparkSession, source_dir: str) -> BankingModel:
    return BankingModel(RawTables(spark, source_dir))


def _store_checked(spark: SparkSession, name: str, checked: Checked) -> DataFrame:
    path = f"{run_location(spark, name)}/{name}"
    store_table(spark, checked.rows, path, quarantine=checked.quarantine)
    return read_stored(spark, path)


# Staging -------------------------------------------------------------------


def stage_bank_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the typed monthly bank panel (quarantine kept beside it)."""
    return _store_checked(spark, "stage_bank_monthly", _model(spark, source_dir).stage_bank_monthly)


def stage_bank_quarterly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the typed quarterly capital panel."""
    return _store_checked(spark, "stage_bank_quarterly", _model(spark, source_dir).stage_bank_quarterly)


def stage_rates_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the typed monthly rate history."""
    return _store_checked(spark, "stage_rates_monthly", _model(spark, source_dir).stage_rates_monthly)


def stage_cpi_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the typed monthly price index."""
    return _store_checked(spark, "stage_cpi_monthly", _model(spark, source_dir).stage_cpi_monthly)


def stage_cpi_quarterly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the typed quarterly price index."""
    return _store_checked(spark, "stage_cpi_quarterly", _model(spark, source_dir).stage_cpi_quarterly)


# Facts ---------------------------------------------------------------------


def build_fact_bank_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the constrained monthly bank fact."""
    return _store_checked(spark, "fact_bank_monthly", _model(spark, source_dir).fact_bank_monthly)


def build_fact_bank_quarterly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the constrained quarterly capital fact."""
    return _store_checked(spark, "fact_bank_quarterly", _model(spark, source_dir).fact_bank_quarterly)


def build_fact_macro_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the monthly macro fact aligned to the bank fact's month ends."""
    return _store_checked(spark, "fact_macro_monthly", _model(spark, source_dir).fact_macro_monthly)


def build_fact_macro_quarterly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the quarterly macro fact with guarded rate means."""
    return _store_checked(spark, "fact_macro_quarterly", _model(spark, source_dir).fact_macro_quarterly)


# Reports -------------------------------------------------------------------


def overview_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overview page dataset with the default selection (all banks, all months)."""
    return reports.overview_report(_model(spark, source_dir).fact_bank_monthly.rows)


def loans_deposits_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans and deposits page dataset with the default selection."""
    return reports.loans_deposits_report(_model(spark, source_dir).fact_bank_monthly.rows)


def macro_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Macro page dataset with the default selection."""
    return reports.macro_report(_model(spark, source_dir).fact_macro_monthly.rows)


def capital_liquidity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capital and liquidity page dataset with the default selection."""
    return reports.capital_liquidity_report(_model(spark, source_dir).fact_bank_quarterly.rows)


def display_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overview cards with two-decimal display text."""
    return reports.display_format(overview_report(spark, source_dir))


# Detail workbooks ------------------------------------------------------------


def detail_sheet_unpivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every detail sheet as long text cells."""
    return detail.detail_sheet_unpivot(RawTables(spark, source_dir).sheet_rows())


def stage_price_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the long typed price-detail table."""
    raw = RawTables(spark, source_dir)
    return _store_checked(spark, "stage_price_detail", detail.stage_price_detail(raw.sheet_rows(), raw.series_register()))


def numeric_profile_price_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value-cell profile of the detail sheets by sheet and metric family."""
    return detail.numeric_profile_price_detail(RawTables(spark, source_dir).sheet_rows())


def series_coverage_price_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric coverage and gaps per detail series."""
    return detail.series_coverage_price_detail(RawTables(spark, source_dir).sheet_rows())


def sheet_layout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header layout of each detail sheet."""
    return detail.sheet_layout_audit(RawTables(spark, source_dir).sheet_rows())


def detail_series_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series catalog from the detail sheets' metadata rows."""
    return detail.detail_series_catalog(RawTables(spark, source_dir).sheet_rows())


def series_register_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issue counts from comparing the detail sheets with the series register."""
    raw = RawTables(spark, source_dir)
    return detail.series_register_audit(raw.sheet_rows(), raw.series_register())


# Raw panel audits ------------------------------------------------------------


def numeric_profile_bank_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount-column profile of the raw monthly panel."""
    return raw_audits.numeric_profile_bank_monthly(RawTables(spark, source_dir).madis_raw())


def calendar_audit_bank_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly calendar audit per institution."""
    raw = RawTables(spark, source_dir)
    return raw_audits.calendar_audit_bank_monthly(raw.madis_raw(), raw.bank_register())


def calendar_audit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar audit of the rate history."""
    return raw_audits.calendar_audit_rates(RawTables(spark, source_dir).rate_monthly_raw())


def dual_date_audit_bank_quarterly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date issue counts of the raw quarterly panel."""
    return raw_audits.dual_date_audit_bank_quarterly(RawTables(spark, source_dir).adi_quarterly_raw())


def missing_value_audit_bank_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing cells per modelled column of the raw monthly panel."""
    return raw_audits.missing_value_audit_bank_monthly(RawTables(spark, source_dir).madis_raw())


def duplicate_keys_bank_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated (institution, month) keys of the raw monthly panel."""
    return raw_audits.duplicate_keys_bank_monthly(RawTables(spark, source_dir).madis_raw())


def top_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most repeated keys of the raw monthly panel."""
    return raw_audits.top_duplicate_keys(RawTables(spark, source_dir).madis_raw())


def entity_match_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw monthly rows and months matched by each registered bank."""
    raw = RawTables(spark, source_dir)
    return raw_audits.entity_match_coverage(raw.bank_register(), raw.madis_raw())


def unmapped_institutions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw monthly rows of unregistered business numbers."""
    raw = RawTables(spark, source_dir)
    return raw_audits.unmapped_institutions(raw.madis_raw(), raw.bank_register())


def distinct_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct counts of raw monthly identifiers."""
    return raw_audits.distinct_key_counts(RawTables(spark, source_dir).madis_raw())


def serial_date_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw period text under the three serial-date rules."""
    return raw_audits.serial_date_modes(RawTables(spark, source_dir).madis_raw())


def institution_quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One data-quality line per reporting institution."""
    raw = RawTables(spark, source_dir)
    return raw_audits.institution_quality_scorecard(raw.madis_raw(), raw.bank_register())


def required_period_coverage_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage of the modelled rates over the months of the reported capital quarters."""
    raw = RawTables(spark, source_dir)
    return raw_audits.required_period_coverage_rates(raw.adi_quarterly_raw(), raw.rate_monthly_raw())


def numeric_profile_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every value column of the quarterly panel, the rates and the price indexes."""
    raw = RawTables(spark, source_dir)
    last_keys = {"adi_quarterly_raw": "entity_quarter_end", "rate_monthly_raw": "period_raw", "cpi_monthly_raw": "period_raw", "cpi_quarterly_raw": "period_raw"}
    return raw_series.numeric_profile_series({name: (raw.table(name), key) for name, key in last_keys.items()})


def calendar_audit_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the calendars of the monthly and quarterly price index and of every detail sheet."""
    raw = RawTables(spark, source_dir)
    return raw_series.calendar_audit_price(raw.cpi_monthly_raw(), raw.cpi_quarterly_raw(), raw.sheet_rows())


def price_coverage_bank_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the bank panels' months and quarters for which the price index has numbers."""
    m = _model(spark, source_dir)
    return raw_series.price_coverage_bank_periods(
        m.stage_bank_monthly.rows, m.stage_bank_quarterly.rows, m.raw.cpi_monthly_raw(), m.raw.cpi_quarterly_raw()
    )


# Staged audits and reconciliations ---------------------------------------------


def null_pattern_audit_bank_quarterly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Liquidity ratios missing where their availability rule does not say so, and the reverse."""
    return staged_audits.null_pattern_audit_bank_quarterly(_model(spark, source_dir).stage_bank_quarterly.rows)


def value_rule_audit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sign, zero and month-end rule violations of the staged rates."""
    return staged_audits.value_rule_audit_rates(_model(spark, source_dir).stage_rates_monthly.rows)


def entity_calendar_audit_bank_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged banks whose monthly history misses the expected calendar."""
    return staged_audits.entity_calendar_audit_bank_monthly(_model(spark, source_dir).stage_bank_monthly.rows)


def calendar_set_diff_bank_cpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month ends in only one of the bank fact and the monthly price index."""
    m = _model(spark, source_dir)
    return staged_audits.calendar_set_diff_bank_cpi(m.fact_bank_monthly.rows, m.stage_cpi_monthly.rows)


def multiset_reconcile_staging_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-row reconciliation of the monthly staging rows with the monthly fact."""
    m = _model(spark, source_dir)
    return staged_audits.multiset_reconcile_staging_fact(m.stage_bank_monthly.rows, m.fact_bank_monthly.rows)


def keyed_reconcile_cpi_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline index agreement between the quarterly and monthly publications."""
    m = _model(spark, source_dir)
    return staged_audits.keyed_reconcile_cpi_index(m.stage_cpi_quarterly.rows, m.stage_cpi_monthly.rows)


def expectation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rate staging suite as PASS/FAIL rows."""
    m = _model(spark, source_dir)
    return staged_audits.expectation_report_rates(m.stage_rates_monthly.rows, m.raw.rate_monthly_raw())


def history_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, entities, periods and span of every staged table."""
    m = _model(spark, source_dir)
    return staged_audits.history_summary(
        {
            "stage_bank_monthly": (m.stage_bank_monthly.rows, "bank_code"),
            "stage_bank_quarterly": (m.stage_bank_quarterly.rows, "bank_code"),
            "stage_price_detail": (detail.stage_price_detail(m.raw.sheet_rows(), m.raw.series_register()).rows, "series_id"),
            "stage_rates_monthly": (m.stage_rates_monthly.rows, None),
            "stage_cpi_monthly": (m.stage_cpi_monthly.rows, None),
            "stage_cpi_quarterly": (m.stage_cpi_quarterly.rows, None),
        }
    )


def latest_rate_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most recent staged rate months."""
    return staged_audits.latest_rate_months(_model(spark, source_dir).stage_rates_monthly.rows)


def full_outer_align_rates_cpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rates and monthly price index on the union of their month ends."""
    m = _model(spark, source_dir)
    return staged_audits.full_outer_align_rates_cpi(m.stage_rates_monthly.rows, m.stage_cpi_monthly.rows)


def quarterly_rate_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Guarded quarterly means of the rates over the whole history."""
    return staged_audits.quarterly_rate_means(_model(spark, source_dir).stage_rates_monthly.rows)


# Acceptance --------------------------------------------------------------------


def grain_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grain checks of the staged inputs before the facts are built."""
    return acceptance.grain_audit(_model(spark, source_dir))


def join_cardinality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trial joins of the monthly bank fact to its lookups."""
    return acceptance.join_cardinality_audit(_model(spark, source_dir))


def rollup_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bank quarters whose quarterly rate means are absent or incomplete."""
    return acceptance.rollup_completeness(_model(spark, source_dir))


def date_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar coverage of every fact date."""
    return acceptance.date_key_coverage(_model(spark, source_dir))


def dimension_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bank dimension against staging."""
    m = _model(spark, source_dir)
    return acceptance.dimension_audit(m.dim_bank, m.stage_bank_monthly.rows)


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and key inventory of the star schema."""
    return acceptance.table_inventory(_model(spark, source_dir))


def relationship_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six dimension-to-fact relationships."""
    return acceptance.relationship_audit(_model(spark, source_dir))


def star_join_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bank fact joined to all its dimensions and macro fact at once."""
    return acceptance.star_join_audit(_model(spark, source_dir))


def model_acceptance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory, relationship and star-join checks as one PASS/FAIL list."""
    return acceptance.model_acceptance(_model(spark, source_dir))


def price_index_acceptance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accept the staged monthly and quarterly price index."""
    m = _model(spark, source_dir)
    return suites.price_index_acceptance(
        m.stage_cpi_monthly.rows, m.stage_cpi_quarterly.rows, m.raw.cpi_monthly_raw(), m.raw.cpi_quarterly_raw()
    )


def capital_acceptance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accept the quarterly capital data, staged and as a fact."""
    m = _model(spark, source_dir)
    return suites.capital_acceptance(m.stage_bank_quarterly.rows, m.fact_bank_quarterly.rows)


# Analyses ----------------------------------------------------------------------


def balances_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-month balances per bank sector."""
    m = _model(spark, source_dir)
    return analysis.balances_by_sector(m.fact_bank_monthly.rows, m.dim_bank)


def capital_by_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-quarter capital and risk-weighted assets per bank sector."""
    m = _model(spark, source_dir)
    return analysis.capital_by_sector(m.fact_bank_quarterly.rows, m.dim_bank)


def sector_capital_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly capital and risk-weighted assets per sector."""
    m = _model(spark, source_dir)
    return analysis.sector_capital_history(m.fact_bank_quarterly.rows, m.dim_bank)


def balance_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly and annual change of every balance measure, per bank and for all banks."""
    return analysis.balance_change(_model(spark, source_dir).fact_bank_monthly.rows)


def sector_balance_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly balance history per sector and for all banks."""
    m = _model(spark, source_dir)
    return analysis.sector_balance_history(m.fact_bank_monthly.rows, m.dim_bank)


def loan_to_deposit_ratio_by_bank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-month loan-to-deposit ratio per bank and for all banks."""
    return analysis.loan_to_deposit_ratio_by_bank(_model(spark, source_dir).fact_bank_monthly.rows)


def total_assets_yoy_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual asset growth for every bank and month end, and for all banks."""
    return analysis.total_assets_yoy_history(_model(spark, source_dir).fact_bank_monthly.rows)


def single_bank_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published capital, liquidity and funding ratios for one-bank selections."""
    m = _model(spark, source_dir)
    return analysis.single_bank_ratios(m.fact_bank_quarterly.rows, m.dim_bank)


def fact_rows_for_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly fact rows of major banks during 2025, selected through the dimensions."""
    m = _model(spark, source_dir)
    return analysis.fact_rows_for_selection(m.fact_bank_monthly.rows, m.dim_bank)


def entity_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bank's share of total assets at every month end."""
    return analysis.entity_share(_model(spark, source_dir).fact_bank_monthly.rows)


def component_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-bank loan mix per month end."""
    return analysis.component_mix(_model(spark, source_dir).fact_bank_monthly.rows)


def measure_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest and lowest bank per published ratio and quarter end."""
    return analysis.measure_leaders(_model(spark, source_dir).fact_bank_quarterly.rows)


def cross_entity_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread between highest and lowest bank per published ratio and quarter end."""
    return analysis.cross_entity_range(_model(spark, source_dir).fact_bank_quarterly.rows)


def top_n_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combined asset share of the four largest banks per month end."""
    return analysis.top_n_concentration(_model(spark, source_dir).fact_bank_monthly.rows)


def period_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-on-year change of each bank's CET1 ratio in percentage points."""
    return analysis.period_change(_model(spark, source_dir).fact_bank_quarterly.rows)


def measure_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interbank and bill rate spreads over the policy target in basis points."""
    return analysis.measure_spread(_model(spark, source_dir).fact_macro_monthly.rows)


def raw_to_fact_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every registered bank's monthly rows traced from raw to fact."""
    m = _model(spark, source_dir)
    return analysis.raw_to_fact_lineage(m.dim_bank, m.stage_bank_monthly.classified, m.fact_bank_monthly.classified)


# Storage jobs ------------------------------------------------------------------


def raw_layer_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every raw table once in a fresh raw layer and report each table's status."""
    return rebuild.raw_layer_load(spark, RawTables(spark, source_dir), run_location(spark, "raw_layer"))


def rebuild_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the whole model in a fresh location and report each step's status."""
    return rebuild.rebuild_model(spark, source_dir, run_location(spark, "model"))


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the calendar of the model's span; staged bank dates that it lacks are stored beside it."""
    m, path = _model(spark, source_dir), f"{run_location(spark, 'dim_date')}/dim_date"
    lacking = model.dates_without_calendar(m.dim_date, {n: getattr(m, n).rows for n in ("stage_bank_monthly", "stage_bank_quarterly")})
    store_table(spark, m.dim_date, path, quarantine=lacking)
    return read_stored(spark, path)


def typed_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the monthly macro fact once as floating-point report columns and return it."""
    path = f"{run_location(spark, 'typed_export')}/fact_macro_monthly"
    store_table(spark, export.typed_export(_model(spark, source_dir).fact_macro_monthly.rows), path)
    return read_stored(spark, path)


#: The detail sheets' series and quarters: the row of series IDs, and all rows below it.
DETAIL_RANGES = {"Data1": "A10:IQ322", "Data2": "A10:EQ322"}


def load_sheet_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every detail sheet as a text table with its own series IDs as columns, and describe the tables."""
    rows, folder = RawTables(spark, source_dir).sheet_rows(), run_location(spark, "sheet_tables")
    return load_ranges(rows, DETAIL_RANGES, folder, {detail.HEADER_LABEL: "period_raw"})


def build_fact_price_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the price-detail fact with its series dimension, both or neither, and return the fact."""
    raw, path = RawTables(spark, source_dir), f"{run_location(spark, 'price_detail')}/star"
    fact = detail.fact_price_detail(detail.stage_price_detail(raw.sheet_rows(), raw.series_register()).rows)
    tables = {"dim_series": detail.dim_series(raw.series_register()), "fact_price_detail": fact.rows}
    store_together(spark, tables, path, quarantines={"fact_price_detail": fact.quarantine})
    return read_stored(spark, f"{path}/fact_price_detail")


def price_contribution_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten series that contributed most to the total index, per workbook and quarter."""
    return detail.price_contribution_leaders(RawTables(spark, source_dir).sheet_rows())


def price_detail_acceptance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accept the staged price detail."""
    raw = RawTables(spark, source_dir)
    return suites.price_detail_acceptance(detail.stage_price_detail(raw.sheet_rows(), raw.series_register()).rows, raw.series_register())


def date_dimension_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accept the model's calendar."""
    return suites.date_dimension_audit(_model(spark, source_dir).dim_date)


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the quarterly bank fact and both macro facts with the staged rows they come from."""
    m = _model(spark, source_dir)
    months, quarters = (f.rows.select("report_date").distinct() for f in (m.fact_bank_monthly, m.fact_bank_quarterly))
    monthly = months.join(m.stage_rates_monthly.rows, "report_date", "left").join(m.stage_cpi_monthly.rows, "report_date", "left")
    means = staged_audits.quarterly_rate_means(m.stage_rates_monthly.rows)
    quarterly = quarters.join(means, "report_date", "left").join(m.stage_cpi_quarterly.rows, "report_date", "left")
    expected = {"fact_bank_quarterly": m.stage_bank_quarterly.rows, "fact_macro_monthly": monthly, "fact_macro_quarterly": quarterly}
    return suites.fact_reconciliation({n: (df.select(*getattr(m, n).row_cols), getattr(m, n)) for n, df in expected.items()})


def measure_source_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the rate, price and capital measures against their source cells."""
    return source_checks.measure_source_check(_model(spark, source_dir))


def star_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows of every fact one selection reaches: the quarter ends since 2024 of domestic banks."""
    path = f"{run_location(spark, 'star')}/star"
    star.store_star(_model(spark, source_dir), path)
    dates = F.col("is_quarter_end") & (F.col("calendar_year") >= 2024)
    return star.selection_coverage(star.selected_facts(spark, path, dates, F.col("sector").isin("Major bank", "Other domestic bank")))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five rows of the raw monthly panel, exactly as stored."""
    names = {"period": "period_raw", "abn": "abn_raw", "institution_name": "institution_name"}
    names |= {"total_residents_loans_and_finance_leases": "loans_raw", "total_residents_deposits": "deposits_raw"}
    return RawTables(spark, source_dir).madis_raw().select(*[F.col(c).alias(n) for c, n in names.items()]).limit(5)


def growth_contributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bank's part in the annual growth of total assets."""
    return drivers.growth_contributions(_model(spark, source_dir).fact_bank_monthly.rows)


def rate_phase_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans and deposits over each stretch of unchanged target rate."""
    m = _model(spark, source_dir)
    return drivers.rate_phase_balances(m.fact_macro_monthly.rows, m.fact_bank_monthly.rows)


def ratio_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles of the published ratios per sector and quarter."""
    m = _model(spark, source_dir)
    return drivers.ratio_distribution(m.fact_bank_quarterly.rows, m.dim_bank)


def missing_month_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why registered banks lack months in the monthly fact."""
    m = _model(spark, source_dir)
    staged = m.stage_bank_monthly.classified.withColumnRenamed("_raw_institution_name", "institution_name")
    return drivers.missing_month_causes(staged, m.fact_bank_monthly.rows)


def measure_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """All report measures for all banks, each sector and each bank, over all dates and by calendar year."""
    m = _model(spark, source_dir)
    return matrix.measure_matrix(m.dim_bank, m.fact_bank_monthly.rows, m.fact_bank_quarterly.rows, m.fact_macro_monthly.rows)


def publish_report_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the whole model with report types and confirm its row counts and missing values."""
    return publication.publish_report_tables(_model(spark, source_dir), f"{run_location(spark, 'report_tables')}/model")


def series_register_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the register that the detail sheets propose, and list what it changes in the current one."""
    raw, path = RawTables(spark, source_dir), f"{run_location(spark, 'register')}/series_register"
    store_table(spark, register_refresh.proposed_register(raw.sheet_rows()), path)
    return register_refresh.register_changes(raw.series_register(), read_stored(spark, path))

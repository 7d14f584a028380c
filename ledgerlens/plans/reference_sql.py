r"""Reference SQL of the banking model's queries, for DuckDB.

Each constant states in plain SQL what one query returns, over the raw
tables registered as views under their names. The tests run a query's
Spark job and its SQL on the same tables and compare the results, so the
SQL is written independently of the Spark operators: it re-derives
staging, facts and measures from the raw tables every time.

The fragments below spell out the shared cell rules once: white space
stripped from raw text, plain decimal text, and day serials.
"""

from __future__ import annotations

# Surrounding white space of raw cells: space, tab, line feed, carriage
# return, no-break space and ideographic space.
WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(160) || chr(12288))"
# Space, tab, line feed and carriage return only.
LINE_WS = "(' ' || chr(9) || chr(10) || chr(13))"
EPOCH = "DATE '1899-12-30'"
MAX_SERIAL = 2958465


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def missing(x: str) -> str:
    return f"({x} IS NULL OR {strip(x)} = '')"


def number_text(x: str, signed: bool = False) -> str:
    sign = "[+-]?" if signed else "-?"
    return f"coalesce(regexp_full_match({strip(x)}, '{sign}[0-9]+(\\.[0-9]+)?'), false)"


def dec(x: str, p: int, s: int) -> str:
    return f"(CASE WHEN {number_text(x)} THEN TRY_CAST({strip(x)} AS DECIMAL({p},{s})) END)"


def num(x: str) -> str:
    return f"(CASE WHEN {number_text(x, True)} THEN TRY_CAST({strip(x)} AS DOUBLE) END)"


def serial(x: str, trimmed: bool = False) -> str:
    t = strip(x) if trimmed else x
    return (
        f"(CASE WHEN coalesce(regexp_full_match({t}, '[0-9]+'), false) "
        f"AND TRY_CAST({t} AS DECIMAL(38,0)) <= {MAX_SERIAL} "
        f"THEN {EPOCH} + CAST(TRY_CAST({t} AS DECIMAL(38,0)) AS INTEGER) END)"
    )


def month_end(d: str) -> str:
    return f"last_day({d})"


def quarter_end(d: str) -> str:
    return f"last_day(CAST(date_trunc('quarter', {d}) AS DATE) + INTERVAL 2 MONTH)"


def is_month_end(d: str) -> str:
    return f"({d} = last_day({d}))"


def is_quarter_end(d: str) -> str:
    return f"({d} = last_day({d}) AND month({d}) % 3 = 0)"


def month_idx(d: str) -> str:
    return f"(year({d}) * 12 + month({d}) - 1)"


def quarter_idx(d: str) -> str:
    return f"(year({d}) * 4 + quarter({d}) - 1)"


def months_before(d: str, n: int = 12) -> str:
    return f"last_day({d} - INTERVAL {n} MONTH)"


def dbl(x: str) -> str:
    return f"CAST({x} AS DOUBLE)"


def ratio(a: str, b: str) -> str:
    return f"({dbl(a)} / NULLIF({dbl(b)}, 0))"


def bn(x: str) -> str:
    return f"({dbl(x)} / 1000)"


# Column maps (raw -> staged), the same as the model's.
BANK_MONTHLY = {
    "assets_million": "total_residents_assets",
    "loans_million": "total_residents_loans_and_finance_leases",
    "deposits_million": "total_residents_deposits",
    "business_loans_million": "loans_to_non_financial_businesses",
    "owner_occupied_loans_million": "loans_to_households_housing_owner_occupied",
    "investment_loans_million": "loans_to_households_housing_investment",
    "household_deposits_million": "deposits_by_households",
}
BANK_Q_AMOUNTS = {
    "cet1_capital_million": "total_common_equity_tier1_capital",
    "tier1_capital_million": "total_tier1_capital",
    "total_capital_million": "total_capital_base",
    "rwa_million": "total_risk_weighted_assets",
}
BANK_Q_RATIOS = {
    "cet1_ratio": "common_equity_tier1_capital_ratio",
    "tier1_ratio": "tier1_capital_ratio",
    "total_capital_ratio": "total_capital_ratio",
    "lcr_ratio": "mean_liquidity_coverage_ratio",
    "nsfr_ratio": "net_stable_funding_ratio",
    "mlh_ratio": "average_minimum_liquidity_holdings_ratio",
}
RATES = {"cash_rate_target_pct": "RTCRT", "interbank_cash_rate_pct": "RTCRI", "bank_bill_3m_pct": "RTB90"}
CPI_M = {"cpi_index": "X100001A", "cpi_yoy_pct": "X100002C", "cpi_mom_pct": "X100003F"}
CPI_Q = {"cpi_index": "X200001K", "cpi_qoq_pct": "X200005V"}
MEANS = {
    "cash_rate_target_qtr_mean_pct": "cash_rate_target_pct",
    "interbank_cash_rate_qtr_mean_pct": "interbank_cash_rate_pct",
    "bank_bill_3m_qtr_mean_pct": "bank_bill_3m_pct",
}


def _bad(cells: dict[str, tuple[str, str]]) -> str:
    """OR of 'present but unparseable' over typed cells name -> (raw column, typed expression)."""
    return " OR ".join(f"(NOT {missing(raw)} AND {expr} IS NULL)" for raw, expr in cells.values())


def _staged(source: str, typed: dict[str, str], raw_of: dict[str, str], keep: str = "", required_date: str | None = None) -> str:
    sel = ", ".join(f"{expr} AS {name}" for name, expr in typed.items())
    bad = _bad({n: (raw_of[n], typed[n]) for n in typed if n in raw_of})
    if required_date:
        bad += f" OR {typed[required_date]} IS NULL"
    return f"SELECT {keep}{sel}, ({bad}) AS _bad FROM {source}"


MATCHED_MADIS = (
    f"(SELECT r.*, b.bank_code, b.bank_abn, b.bank_name FROM madis_raw r "
    f"JOIN bank_register b ON {strip('r.abn')} = b.bank_abn)"
)
MATCHED_ADI = (
    f"(SELECT r.*, b.bank_code, b.bank_abn, b.bank_name FROM adi_quarterly_raw r "
    f"JOIN bank_register b ON {strip('r.abn')} = b.bank_abn)"
)

_bm_typed = {"report_date": serial("period", True), **{k: dec(v, 20, 4) for k, v in BANK_MONTHLY.items()}}
_bm_raw = {"report_date": "period", **BANK_MONTHLY}
STAGE_BANK_MONTHLY_CLASSIFIED = _staged(MATCHED_MADIS, _bm_typed, _bm_raw, keep="bank_code, bank_abn, bank_name, ")
STAGE_BANK_MONTHLY = (
    "SELECT bank_code, bank_abn, bank_name, report_date, "
    + ", ".join(BANK_MONTHLY)
    + f" FROM ({STAGE_BANK_MONTHLY_CLASSIFIED}) WHERE NOT _bad"
)

_bq_typed = {
    "report_date": serial("period", True),
    "entity_quarter_end": serial("entity_quarter_end", True),
    **{k: dec(v, 20, 4) for k, v in BANK_Q_AMOUNTS.items()},
    **{k: dec(v, 18, 6) for k, v in BANK_Q_RATIOS.items()},
}
_bq_raw = {"report_date": "period", "entity_quarter_end": "entity_quarter_end", **BANK_Q_AMOUNTS, **BANK_Q_RATIOS}
STAGE_BANK_QUARTERLY = (
    "SELECT bank_code, bank_abn, bank_name, report_date, entity_quarter_end, "
    + ", ".join([*BANK_Q_AMOUNTS, *BANK_Q_RATIOS])
    + ", CASE WHEN report_date < DATE '2023-01-01' THEN 'Basel III (2013-2022)' "
    "ELSE 'ADI capital framework (2023+)' END AS capital_framework"
    + f" FROM ({_staged(MATCHED_ADI, _bq_typed, _bq_raw, keep='bank_code, bank_abn, bank_name, ')}) WHERE NOT _bad"
)


def _simple_stage(table: str, series: dict[str, str], date_expr: str) -> str:
    typed = {"report_date": date_expr, **{k: dec(v, 18, 6) for k, v in series.items()}}
    raw_of = dict(series)
    inner = _staged(table, typed, raw_of, required_date="report_date")
    return f"SELECT report_date, {', '.join(series)} FROM ({inner}) WHERE NOT _bad"


STAGE_RATES_MONTHLY = _simple_stage("rate_monthly_raw", RATES, serial("period_raw", True))
STAGE_CPI_MONTHLY = _simple_stage("cpi_monthly_raw", CPI_M, month_end(serial("period_raw", True)))
STAGE_CPI_QUARTERLY = _simple_stage("cpi_quarterly_raw", CPI_Q, quarter_end(serial("period_raw", True)))

# Detail sheets: header rows, long cells with their 1-based position.
HEADERS = (
    "SELECT workbook, sheet_name, min(row_number) AS header_row, "
    "arg_min(cells, row_number) AS header_cells FROM sheet_rows "
    "WHERE cells[1] = 'Series ID' GROUP BY workbook, sheet_name"
)
DETAIL_CELLS = (
    "SELECT s.workbook, s.sheet_name, s.row_number, s.cells[1] AS period_raw, "
    "h.header_cells[p] AS series_id, s.cells[p] AS raw_value, p AS position "
    f"FROM sheet_rows s JOIN ({HEADERS}) h ON s.workbook = h.workbook AND s.sheet_name = h.sheet_name "
    "CROSS JOIN LATERAL (SELECT unnest(generate_series(2, len(h.header_cells))) AS p) g "
    "WHERE s.row_number > h.header_row AND h.header_cells[p] IS NOT NULL"
)
DETAIL_SHEET_UNPIVOT = (
    "SELECT workbook, sheet_name, CAST(row_number AS INTEGER) AS row_number, period_raw, series_id, raw_value "
    f"FROM ({DETAIL_CELLS})"
)
STAGE_PRICE_DETAIL = (
    "SELECT workbook, source_sheet, series_id, report_date, category_name, metric, unit, metric_value FROM ("
    f"SELECT c.workbook, c.sheet_name AS source_sheet, c.series_id, {quarter_end(serial('c.period_raw', True))} AS report_date, "
    f"r.category_name, r.metric, r.unit, {dec('c.raw_value', 18, 6)} AS metric_value, "
    f"({missing('c.period_raw')} OR {serial('c.period_raw', True)} IS NOT NULL) AS _period_ok, "
    f"({missing('c.raw_value')} OR {dec('c.raw_value', 18, 6)} IS NOT NULL) AS _value_ok "
    f"FROM ({DETAIL_CELLS}) c LEFT JOIN series_register r "
    "ON c.workbook = r.workbook AND c.sheet_name = r.source_sheet AND c.series_id = r.series_id"
    ") WHERE _period_ok AND _value_ok"
)


def _dup_rejected(staged: str, required: list[str], period_ok: str, cols: list[str]) -> str:
    req = " OR ".join(f"s.{c} IS NULL" for c in required)
    return (
        f"WITH s AS ({staged}), k AS (SELECT bank_code, report_date FROM s "
        "WHERE bank_code IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1) "
        f"SELECT {', '.join('s.' + c for c in cols)} FROM s LEFT JOIN k "
        "ON s.bank_code = k.bank_code AND s.report_date = k.report_date "
        f"WHERE NOT ({req}) AND coalesce({period_ok}, true) AND k.bank_code IS NULL"
    )


FACT_BANK_MONTHLY_COLS = ["bank_code", "report_date", *BANK_MONTHLY]
FACT_BANK_MONTHLY = _dup_rejected(
    STAGE_BANK_MONTHLY, FACT_BANK_MONTHLY_COLS, is_month_end("s.report_date"), FACT_BANK_MONTHLY_COLS
)
FACT_BANK_QUARTERLY_COLS = [
    "bank_code",
    "report_date",
    "entity_quarter_end",
    *BANK_Q_AMOUNTS,
    *BANK_Q_RATIOS,
    "capital_framework",
]
FACT_BANK_QUARTERLY = _dup_rejected(
    STAGE_BANK_QUARTERLY,
    [c for c in FACT_BANK_QUARTERLY_COLS if c not in ("lcr_ratio", "nsfr_ratio", "mlh_ratio")],
    is_quarter_end("s.report_date"),
    FACT_BANK_QUARTERLY_COLS,
)

FACT_MACRO_MONTHLY = (
    f"WITH spine AS (SELECT DISTINCT report_date FROM ({FACT_BANK_MONTHLY})), "
    f"r AS (SELECT report_date, count(*) AS n, {', '.join(f'any_value({c}) AS {c}' for c in RATES)} "
    f"FROM ({STAGE_RATES_MONTHLY}) GROUP BY report_date), "
    f"c AS (SELECT report_date, count(*) AS n, {', '.join(f'any_value({c}) AS {c}' for c in CPI_M)} "
    f"FROM ({STAGE_CPI_MONTHLY}) GROUP BY report_date) "
    f"SELECT s.report_date, {', '.join('r.' + c for c in RATES)}, {', '.join('c.' + c for c in CPI_M)} "
    "FROM spine s LEFT JOIN r ON s.report_date = r.report_date LEFT JOIN c ON s.report_date = c.report_date "
    f"WHERE r.n = 1 AND {' AND '.join(f'r.{c} IS NOT NULL' for c in RATES)} AND coalesce(c.n, 1) = 1"
)

QUARTER_MEANS = (
    f"SELECT {quarter_end('report_date')} AS report_date, count(*) AS rows_in_quarter, "
    f"(count(*) = 3 AND count(DISTINCT {month_idx('report_date')}) = 3 "
    f"AND count(*) FILTER (WHERE {is_month_end('report_date')}) = 3) AS complete_months, "
    + ", ".join(f"count({src}) AS _n_{out}, avg({src}) AS _a_{out}" for out, src in MEANS.items())
    + f" FROM ({STAGE_RATES_MONTHLY}) WHERE report_date IS NOT NULL GROUP BY 1"
)
QUARTERLY_RATE_MEANS = (
    "SELECT report_date, CAST(rows_in_quarter AS BIGINT) AS rows_in_quarter, "
    + ", ".join(
        f"CASE WHEN complete_months AND _n_{out} = 3 THEN CAST(_a_{out} AS DECIMAL(18,6)) END AS {out}" for out in MEANS
    )
    + f" FROM ({QUARTER_MEANS})"
)
FACT_MACRO_QUARTERLY = (
    f"WITH spine AS (SELECT DISTINCT report_date FROM ({FACT_BANK_QUARTERLY})), "
    f"m AS ({QUARTERLY_RATE_MEANS}), "
    f"c AS (SELECT report_date, count(*) AS n, any_value(cpi_index) AS cpi_index, any_value(cpi_qoq_pct) AS cpi_qoq_pct "
    f"FROM ({STAGE_CPI_QUARTERLY}) GROUP BY report_date) "
    f"SELECT s.report_date, {', '.join('m.' + c for c in MEANS)}, c.cpi_index, c.cpi_qoq_pct "
    "FROM spine s LEFT JOIN m ON s.report_date = m.report_date LEFT JOIN c ON s.report_date = c.report_date "
    "WHERE c.n = 1 AND c.cpi_index IS NOT NULL AND c.cpi_qoq_pct IS NOT NULL"
)

DIM_DATE = (
    "SELECT CAST(d AS DATE) AS calendar_date, CAST(year(d) AS SMALLINT) AS calendar_year, "
    "CAST(quarter(d) AS TINYINT) AS quarter_number, CAST(month(d) AS TINYINT) AS month_number, "
    "strftime(d, '%B') AS month_name, concat(year(d), ' Q', quarter(d)) AS year_quarter, "
    "CAST(year(d) * 10 + quarter(d) AS INTEGER) AS year_quarter_sort, strftime(d, '%Y-%m') AS year_month, "
    "CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month_sort, last_day(d) AS month_end_date, "
    f"{quarter_end('CAST(d AS DATE)')} AS quarter_end_date, {is_month_end('CAST(d AS DATE)')} AS is_month_end, "
    f"{is_quarter_end('CAST(d AS DATE)')} AS is_quarter_end "
    "FROM (SELECT unnest(generate_series(DATE '2013-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS d)"
)

TYPED_EXPORT = (
    "SELECT report_date, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in [*RATES, *CPI_M])
    + f" FROM ({FACT_MACRO_MONTHLY})"
)


# Reports -------------------------------------------------------------------

def _long(source: str, view: str, bank: str, measures: dict[str, str], drop_null: bool = False) -> str:
    parts = [
        f"SELECT '{view}' AS view, {bank} AS bank_code, report_date, '{m}' AS measure, CAST({expr} AS DOUBLE) AS value FROM {source}"
        for m, expr in measures.items()
    ]
    body = " UNION ALL ".join(parts)
    return f"SELECT * FROM ({body}) WHERE value IS NOT NULL" if drop_null else body


OVERVIEW_REPORT = (
    f"WITH f AS ({FACT_BANK_MONTHLY}), "
    "pb AS (SELECT bank_code, report_date, sum(assets_million) a, sum(loans_million) l, sum(deposits_million) d "
    "FROM f GROUP BY ALL), "
    "pd AS (SELECT report_date, sum(a) a, sum(l) l, sum(d) d FROM pb GROUP BY ALL), "
    "card AS (SELECT e.report_date, pd.a, pd.l, pd.d, p.a AS pa FROM (SELECT max(report_date) AS report_date FROM pd) e "
    f"LEFT JOIN pd ON pd.report_date = e.report_date LEFT JOIN pd p ON p.report_date = {months_before('e.report_date')}), "
    "be AS (SELECT bank_code, max(report_date) AS report_date FROM pb GROUP BY ALL), "
    "bank AS (SELECT be.bank_code, be.report_date, x.a, p.a AS pa FROM be JOIN pb x ON x.bank_code = be.bank_code "
    f"AND x.report_date = be.report_date LEFT JOIN pb p ON p.bank_code = be.bank_code AND p.report_date = {months_before('be.report_date')}) "
    + _long("card", "card", "CAST(NULL AS VARCHAR)", {
        "total_assets": bn("a"), "total_loans": bn("l"), "total_deposits": bn("d"),
        "loan_to_deposit_ratio": ratio("l", "d"), "total_assets_yoy": ratio("a - pa", "pa")})
    + " UNION ALL "
    + _long("bank", "bank", "bank_code", {"total_assets": bn("a"), "total_assets_yoy": ratio("a - pa", "pa")})
    + " UNION ALL "
    + _long("pd", "history", "CAST(NULL AS VARCHAR)", {"total_assets": bn("a"), "total_loans": bn("l"), "total_deposits": bn("d")})
)

_LD = {"housing_loans": "h", "business_loans": "b", "household_deposits": "hd"}
LOANS_DEPOSITS_REPORT = (
    f"WITH f AS ({FACT_BANK_MONTHLY}), "
    "pb AS (SELECT bank_code, report_date, sum(owner_occupied_loans_million + investment_loans_million) h, "
    "sum(business_loans_million) b, sum(household_deposits_million) hd FROM f GROUP BY ALL), "
    "pd AS (SELECT report_date, sum(h) h, sum(b) b, sum(hd) hd FROM pb GROUP BY ALL), "
    "card AS (SELECT e.report_date, pd.h, pd.b, pd.hd FROM (SELECT max(report_date) AS report_date FROM pd) e "
    "LEFT JOIN pd ON pd.report_date = e.report_date), "
    "bank AS (SELECT pb.* FROM pb JOIN (SELECT bank_code, max(report_date) AS e FROM pb GROUP BY ALL) be "
    "ON pb.bank_code = be.bank_code AND pb.report_date = be.e) "
    + _long("card", "card", "CAST(NULL AS VARCHAR)", {k: bn(v) for k, v in _LD.items()})
    + " UNION ALL "
    + _long("bank", "bank", "bank_code", {k: bn(v) for k, v in _LD.items()})
    + " UNION ALL "
    + _long("pd", "history", "CAST(NULL AS VARCHAR)", {k: bn(v) for k, v in _LD.items()})
)

_MACRO = {
    "cash_rate_target": "cash_rate_target_pct",
    "interbank_cash_rate": "interbank_cash_rate_pct",
    "bank_bill_3m": "bank_bill_3m_pct",
    "cpi_yoy": "cpi_yoy_pct",
}
MACRO_REPORT = (
    f"WITH f AS ({FACT_MACRO_MONTHLY}), "
    "card AS (SELECT e.report_date, " + ", ".join(f"f.{c}" for c in _MACRO.values())
    + " FROM (SELECT max(report_date) AS report_date FROM f) e LEFT JOIN f ON f.report_date = e.report_date) "
    + _long("card", "card", "CAST(NULL AS VARCHAR)", {m: f"{dbl(c)} / 100" for m, c in _MACRO.items()})
    + " UNION ALL "
    + _long("f", "history", "CAST(NULL AS VARCHAR)", {m: f"{dbl(c)} / 100" for m, c in _MACRO.items()}, drop_null=True)
)

_CAP = {"cet1_ratio": "cet1_ratio", "lcr": "lcr_ratio", "nsfr": "nsfr_ratio"}
CAPITAL_LIQUIDITY_REPORT = (
    f"WITH f AS ({FACT_BANK_QUARTERLY}), "
    "pd AS (SELECT report_date, sum(cet1_capital_million) c, sum(rwa_million) r FROM f GROUP BY ALL), "
    "card AS (SELECT e.report_date, pd.c, pd.r FROM (SELECT max(report_date) AS report_date FROM pd) e "
    "LEFT JOIN pd ON pd.report_date = e.report_date), "
    "bank AS (SELECT f.* FROM f JOIN (SELECT bank_code, max(report_date) AS e FROM f GROUP BY ALL) be "
    "ON f.bank_code = be.bank_code AND f.report_date = be.e) "
    + _long("card", "card", "CAST(NULL AS VARCHAR)", {"cet1_capital": bn("c"), "risk_weighted_assets": bn("r")})
    + " UNION ALL "
    + _long("bank", "bank", "bank_code", _CAP, drop_null=True)
    + " UNION ALL "
    + _long("f", "history", "bank_code", _CAP, drop_null=True)
)


# Raw panel audits ------------------------------------------------------------

MADIS_AMOUNTS = [
    "total_residents_assets", "total_residents_loans_and_finance_leases", "total_residents_deposits",
    "loans_to_non_financial_businesses", "loans_to_households_housing_owner_occupied",
    "loans_to_households_housing_investment", "deposits_by_households", "loans_to_households_credit_cards",
    "loans_to_households_other_personal", "loans_to_financial_institutions", "loans_to_general_government",
    "loans_to_community_service_organisations", "deposits_by_non_financial_businesses",
    "deposits_by_financial_institutions", "deposits_by_general_government",
    "deposits_by_community_service_organisations", "cash_and_liquid_assets", "trading_securities",
    "investment_securities", "acceptances", "intra_group_assets", "intra_group_liabilities",
    "negotiable_certificates_of_deposit", "total_short_term_borrowings", "total_long_term_borrowings",
    "other_assets", "total_residents_liabilities",
]


def _profile(c: str) -> str:
    return (
        f"SELECT '{c}' AS metric, count(*) AS rows_checked, count(*) FILTER (WHERE {missing(c)}) AS missing_count, "
        f"count(*) FILTER (WHERE NOT {missing(c)} AND NOT {number_text(c, True)}) AS cast_fail_count, "
        f"count(*) FILTER (WHERE {num(c)} < 0) AS negative_count, count(*) FILTER (WHERE {num(c)} = 0) AS zero_count "
        "FROM madis_raw"
    )


NUMERIC_PROFILE_BANK_MONTHLY = " UNION ALL ".join(_profile(c) for c in MADIS_AMOUNTS)


def _calendar(source: str, key: str, text: str, freq_idx, endpoints: bool) -> str:
    d = serial(text)
    per = (
        f"SELECT {key} AS k, {freq_idx(d)} AS per, count(*) AS n, count(*) FILTER (WHERE {d} IS NULL) AS inv, "
        f"count(*) FILTER (WHERE {d} IS NOT NULL AND NOT {is_month_end(d)}) AS wrong, count({d}) AS valid, "
        f"min({d}) AS first_d, max({d}) AS last_d FROM {source} GROUP BY ALL"
    )
    end = (
        ", (first_date <> DATE '2013-07-31' OR last_date <> DATE '2026-07-31') AS endpoint_mismatch" if endpoints else ""
    )
    return (
        f"SELECT *, CAST({month_idx('last_date')} - {month_idx('first_date')} + 1 - distinct_months AS BIGINT) AS gap_count{end} FROM ("
        "SELECT k, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(coalesce(sum(inv), 0) AS BIGINT) AS invalid_date_count, "
        "CAST(coalesce(sum(wrong), 0) AS BIGINT) AS wrong_label_count, count(per) AS distinct_months, "
        "count(*) FILTER (WHERE valid > 1) AS duplicate_month_count, min(first_d) AS first_date, max(last_d) AS last_date "
        f"FROM ({per}) GROUP BY k)"
    )


CALENDAR_AUDIT_BANK_MONTHLY = (
    f"WITH a AS ({_calendar('madis_raw', strip('abn'), 'period', month_idx, True)}) "
    "SELECT k AS abn, row_count, invalid_date_count, wrong_label_count, distinct_months, duplicate_month_count, "
    "first_date, last_date, gap_count, endpoint_mismatch FROM a UNION ALL "
    "SELECT bank_abn, 0, 0, 0, 0, 0, NULL, NULL, NULL, NULL FROM bank_register WHERE bank_abn NOT IN (SELECT k FROM a)"
)
CALENDAR_AUDIT_RATES = (
    "SELECT row_count, invalid_date_count, wrong_label_count, distinct_months, duplicate_month_count, first_date, "
    f"last_date, gap_count FROM ({_calendar('rate_monthly_raw', '1', 'period_raw', month_idx, False)})"
)

_p, _e = serial("period"), serial("entity_quarter_end")
DUAL_DATE_AUDIT_BANK_QUARTERLY = (
    f"WITH g AS (SELECT {strip('abn')} AS k, {_p} AS p, count(*) AS n FROM adi_quarterly_raw GROUP BY ALL) "
    f"SELECT count(*) FILTER (WHERE {_p} IS NULL) AS invalid_period, "
    f"count(*) FILTER (WHERE NOT {is_quarter_end(_p)}) AS period_not_quarter_end, "
    f"count(*) FILTER (WHERE {_e} IS NULL) AS invalid_entity_date, "
    f"count(*) FILTER (WHERE NOT {is_quarter_end(_e)}) AS entity_date_not_quarter_end, "
    f"count(*) FILTER (WHERE {_p} IS DISTINCT FROM {_e}) AS dates_unequal, "
    "(SELECT count(*) FROM g WHERE p IS NOT NULL AND n > 1) AS duplicate_keys FROM adi_quarterly_raw"
)

_CHECKED = ["period", "abn", "institution_name", *BANK_MONTHLY.values()]
MISSING_VALUE_AUDIT_BANK_MONTHLY = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {missing(c)}) AS missing_count FROM madis_raw" for c in _CHECKED]
    + [
        "SELECT 'any_column', count(*) FILTER (WHERE "
        + " OR ".join(missing(c) for c in _CHECKED)
        + ") FROM madis_raw"
    ]
)

DUPLICATE_KEYS_BANK_MONTHLY = (
    f"SELECT {strip('abn')} AS abn, {serial('period')} AS report_date, count(*) AS duplicate_count "
    "FROM madis_raw GROUP BY ALL HAVING count(*) > 1"
)
TOP_DUPLICATE_KEYS = (
    "SELECT CAST(row_number() OVER (ORDER BY duplicate_count DESC, abn ASC, report_date ASC NULLS LAST) AS INTEGER) "
    f"AS position, abn, report_date, duplicate_count FROM ({DUPLICATE_KEYS_BANK_MONTHLY}) "
    "ORDER BY duplicate_count DESC, abn ASC, report_date ASC NULLS LAST LIMIT 20"
)
ENTITY_MATCH_COVERAGE = (
    f"SELECT b.bank_code, count(r.abn) AS matched_rows, count(DISTINCT {serial('r.period')}) AS period_count, "
    f"min({serial('r.period')}) AS first_date, max({serial('r.period')}) AS last_date "
    f"FROM bank_register b LEFT JOIN madis_raw r ON {strip('r.abn')} = b.bank_abn GROUP BY b.bank_code"
)
UNMAPPED_INSTITUTIONS = (
    f"SELECT {strip('abn')} AS abn, count(*) AS row_count, count(DISTINCT institution_name) AS name_count "
    f"FROM madis_raw WHERE {strip('abn')} IS NULL OR {strip('abn')} NOT IN (SELECT bank_abn FROM bank_register) GROUP BY ALL"
)
DISTINCT_KEY_COUNTS = (
    f"SELECT count(*) AS row_count, count(DISTINCT {strip('abn')}) AS distinct_abn, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {strip('abn')}, period FROM madis_raw)) AS distinct_abn_period, "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM madis_raw)) AS distinct_rows FROM madis_raw"
)
_ln = (
    f"(CASE WHEN coalesce(regexp_full_match(trim(period_text, {LINE_WS}), '-?[0-9]+'), false) "
    f"AND TRY_CAST(trim(period_text, {LINE_WS}) AS DECIMAL(38,0)) BETWEEN -693593 AND {MAX_SERIAL} "
    f"THEN {EPOCH} + CAST(TRY_CAST(trim(period_text, {LINE_WS}) AS DECIMAL(38,0)) AS INTEGER) END)"
)
SERIAL_DATE_MODES = (
    f"SELECT period_text, row_count, {_ln} AS lenient_date, "
    "coalesce(regexp_full_match(period_text, '[0-9]+'), false) AS digits_only, "
    f"{serial('period_text')} AS bounded_date FROM (SELECT period AS period_text, count(*) AS row_count FROM madis_raw GROUP BY ALL)"
)
_d = serial("period")
_miss7 = " + ".join(f"CAST({missing(c)} AS INTEGER)" for c in BANK_MONTHLY.values())
_fail7 = " + ".join(f"CAST(NOT {missing(c)} AND NOT {number_text(c, True)} AS INTEGER)" for c in BANK_MONTHLY.values())
INSTITUTION_QUALITY_SCORECARD = (
    f"WITH r AS (SELECT {strip('abn')} AS k, {_d} AS d, institution_name, ({_miss7}) AS mc, ({_fail7}) AS fc FROM madis_raw), "
    f"m AS (SELECT k, {month_idx('d')} AS mi, count(*) AS n FROM r WHERE d IS NOT NULL GROUP BY ALL) "
    "SELECT k AS abn, count(*) AS row_count, "
    f"count(*) FILTER (WHERE d IS NULL OR NOT {is_month_end('d')}) AS invalid_date_rows, "
    "CAST(sum(mc) AS BIGINT) AS missing_cells, CAST(sum(fc) AS BIGINT) AS cast_fail_cells, "
    "coalesce((SELECT count(*) FROM m WHERE m.k = r.k AND m.n > 1), 0) AS duplicate_months, "
    "count(DISTINCT institution_name) AS name_count, "
    "k IN (SELECT bank_abn FROM bank_register) AS mapped FROM r GROUP BY k"
)

_q = serial("period")


def _coverage(s: str) -> str:
    numeric = number_text(f"r.{s}")
    return (
        f"SELECT '{s}' AS series_id, (SELECT count(*) FROM m) AS required_cells, "
        f"count(r.me) AS matched_rows, count(*) FILTER (WHERE {numeric}) AS numeric_rows, "
        f"(SELECT count(*) FROM m WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.me = m.me AND {number_text('r.' + s)})) "
        f"AS unavailable_cells, count(*) FILTER (WHERE {numeric} AND TRY_CAST({strip('r.' + s)} AS DOUBLE) = 0) AS zero_count "
        f"FROM m JOIN r ON r.me = m.me"
    )


REQUIRED_PERIOD_COVERAGE_RATES = (
    f"WITH q AS (SELECT DISTINCT {_q} AS q FROM adi_quarterly_raw WHERE {_q} IS NOT NULL AND {is_quarter_end(_q)}), "
    "m AS (SELECT DISTINCT last_day(q - to_months(k)) AS me FROM q, (SELECT unnest([0, 1, 2]) AS k)), "
    f"r AS (SELECT {serial('period_raw')} AS me, * FROM rate_monthly_raw "
    f"WHERE {serial('period_raw')} IS NOT NULL AND {is_month_end(serial('period_raw'))}) "
    + " UNION ALL ".join(_coverage(s) for s in ("RTCRT", "RTCRI", "RTB90"))
)


# Staged audits and reconciliations ---------------------------------------------

NULL_PATTERN_AUDIT_BANK_QUARTERLY = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows_checked, count(*) FILTER (WHERE {rule}) AS expected_missing, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS actual_missing, "
    f"count(*) FILTER (WHERE ({c} IS NULL) <> ({rule})) AS violations "
    f"FROM ({STAGE_BANK_QUARTERLY}) WHERE report_date IS NOT NULL"
    for c, rule in [
        ("lcr_ratio", "report_date < DATE '2018-01-01'"),
        ("nsfr_ratio", "report_date < DATE '2018-01-01'"),
        ("mlh_ratio", "true"),
    ]
)
VALUE_RULE_AUDIT_RATES = " UNION ALL ".join(
    [f"SELECT 'negative_{c}' AS rule_name, count(*) FILTER (WHERE {c} < 0) AS violation_count FROM ({STAGE_RATES_MONTHLY})" for c in RATES]
    + [f"SELECT 'zero_{c}', count(*) FILTER (WHERE {c} = 0) FROM ({STAGE_RATES_MONTHLY})" for c in RATES]
    + [f"SELECT 'not_month_end', count(*) FILTER (WHERE NOT {is_month_end('report_date')}) FROM ({STAGE_RATES_MONTHLY})"]
)
ENTITY_CALENDAR_AUDIT_BANK_MONTHLY = (
    "SELECT * FROM (SELECT bank_code, count(*) AS row_count, count(DISTINCT report_date) AS period_count, "
    f"min(report_date) AS first_date, max(report_date) AS last_date FROM ({STAGE_BANK_MONTHLY}) GROUP BY bank_code) "
    "WHERE row_count <> 157 OR period_count <> 157 OR first_date IS DISTINCT FROM DATE '2013-07-31' "
    "OR last_date IS DISTINCT FROM DATE '2026-07-31'"
)
CALENDAR_SET_DIFF_BANK_CPI = (
    f"WITH a AS (SELECT DISTINCT report_date FROM ({FACT_BANK_MONTHLY}) WHERE report_date IS NOT NULL), "
    f"b AS (SELECT DISTINCT report_date FROM ({STAGE_CPI_MONTHLY}) WHERE report_date IS NOT NULL) "
    "SELECT report_date, 'only_bank' AS side FROM a WHERE report_date NOT IN (SELECT report_date FROM b) "
    "UNION ALL SELECT report_date, 'only_cpi' FROM b WHERE report_date NOT IN (SELECT report_date FROM a)"
)
MULTISET_RECONCILE_STAGING_FACT = (
    f"WITH a AS (SELECT {', '.join(FACT_BANK_MONTHLY_COLS)} FROM ({STAGE_BANK_MONTHLY})), b AS ({FACT_BANK_MONTHLY}) "
    "SELECT (SELECT count(*) FROM a) AS a_rows, (SELECT count(*) FROM b) AS b_rows, "
    "(SELECT count(*) FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)) AS only_in_a, "
    "(SELECT count(*) FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)) AS only_in_b"
)
KEYED_RECONCILE_CPI_INDEX = (
    f"WITH a AS (SELECT report_date, min(cpi_index) lo, max(cpi_index) hi, bool_or(cpi_index IS NULL) nl "
    f"FROM ({STAGE_CPI_QUARTERLY}) WHERE report_date IS NOT NULL GROUP BY ALL), "
    f"b AS (SELECT report_date, min(cpi_index) lo, max(cpi_index) hi, bool_or(cpi_index IS NULL) nl "
    f"FROM ({STAGE_CPI_MONTHLY}) WHERE report_date IS NOT NULL AND {is_quarter_end('report_date')} GROUP BY ALL), "
    "j AS (SELECT a.report_date AS ka, b.report_date AS kb, (a.lo IS NOT DISTINCT FROM b.lo AND a.hi IS NOT DISTINCT FROM b.hi "
    "AND a.nl = b.nl) AS same FROM a FULL JOIN b ON a.report_date = b.report_date) "
    "SELECT count(*) FILTER (WHERE ka IS NOT NULL AND kb IS NOT NULL) AS matched_keys, "
    "count(*) FILTER (WHERE kb IS NULL) AS only_in_a, count(*) FILTER (WHERE ka IS NULL) AS only_in_b, "
    "count(*) FILTER (WHERE ka IS NOT NULL AND kb IS NOT NULL AND NOT same) AS index_mismatches FROM j"
)


def _zero_raw(s: str) -> str:
    return f"({number_text(s)} AND TRY_CAST({strip(s)} AS DOUBLE) = 0)"


EXPECTATION_REPORT = (
    f"WITH st AS ({STAGE_RATES_MONTHLY}), pairs AS ("
    "SELECT 'row_count' AS check_name, (SELECT count(*) FROM st) AS actual_count, (SELECT count(*) FROM rate_monthly_raw) AS expected_count "
    "UNION ALL SELECT 'distinct_dates', (SELECT count(DISTINCT report_date) FROM st), (SELECT count(*) FROM rate_monthly_raw) "
    + " ".join(
        f"UNION ALL SELECT 'null_{c}', (SELECT count(*) FILTER (WHERE {c} IS NULL) FROM st), "
        f"(SELECT count(*) FILTER (WHERE {missing(r)}) FROM rate_monthly_raw) "
        f"UNION ALL SELECT 'zero_{c}', (SELECT count(*) FILTER (WHERE {c} = 0) FROM st), "
        f"(SELECT count(*) FILTER (WHERE {_zero_raw(r)}) FROM rate_monthly_raw)"
        for c, r in RATES.items()
    )
    + ") SELECT check_name, CAST(actual_count AS BIGINT) AS actual_count, CAST(expected_count AS BIGINT) AS expected_count, "
    "CASE WHEN actual_count = expected_count THEN 'PASS' ELSE 'FAIL' END AS status FROM pairs"
)


def _summary(name: str, src: str, entity: str | None) -> str:
    ent = f"count(DISTINCT {entity})" if entity else "NULL"
    return (
        f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST({ent} AS BIGINT) AS entity_count, "
        f"count(DISTINCT report_date) AS period_count, min(report_date) AS first_date, max(report_date) AS last_date FROM ({src})"
    )


HISTORY_SUMMARY = " UNION ALL ".join(
    [
        _summary("stage_bank_monthly", STAGE_BANK_MONTHLY, "bank_code"),
        _summary("stage_bank_quarterly", STAGE_BANK_QUARTERLY, "bank_code"),
        _summary("stage_price_detail", STAGE_PRICE_DETAIL, "series_id"),
        _summary("stage_rates_monthly", STAGE_RATES_MONTHLY, None),
        _summary("stage_cpi_monthly", STAGE_CPI_MONTHLY, None),
        _summary("stage_cpi_quarterly", STAGE_CPI_QUARTERLY, None),
    ]
)
LATEST_RATE_MONTHS = (
    "SELECT CAST(row_number() OVER (ORDER BY report_date DESC NULLS LAST, cash_rate_target_pct, interbank_cash_rate_pct, "
    f"bank_bill_3m_pct) AS INTEGER) AS position, * FROM ({STAGE_RATES_MONTHLY}) "
    "ORDER BY report_date DESC NULLS LAST, cash_rate_target_pct, interbank_cash_rate_pct, bank_bill_3m_pct LIMIT 5"
)
FULL_OUTER_ALIGN_RATES_CPI = (
    "SELECT coalesce(r.report_date, c.report_date) AS report_date, r.cash_rate_target_pct, c.cpi_index, c.cpi_yoy_pct, "
    "r.present IS NOT NULL AS in_rates, c.present IS NOT NULL AS in_cpi "
    f"FROM (SELECT *, true AS present FROM ({STAGE_RATES_MONTHLY})) r "
    f"FULL JOIN (SELECT *, true AS present FROM ({STAGE_CPI_MONTHLY})) c ON r.report_date = c.report_date"
)

# Acceptance ----------------------------------------------------------------------


def _grain(name: str, src: str, keys: list[str], period_ok: str) -> str:
    null_key = " OR ".join(f"{k} IS NULL" for k in keys)
    k = ", ".join(keys)
    return (
        f"SELECT '{name}' AS input_name, count(*) AS row_count, count(DISTINCT report_date) AS period_count, "
        f"(SELECT count(*) FROM (SELECT {k} FROM ({src}) WHERE NOT ({null_key}) GROUP BY ALL HAVING count(*) > 1)) AS duplicate_key_groups, "
        f"count(*) FILTER (WHERE {null_key} OR NOT coalesce({period_ok}, false)) AS invalid_key_rows FROM ({src})"
    )


GRAIN_AUDIT = (
    "SELECT *, CASE WHEN row_count > 0 AND duplicate_key_groups = 0 AND invalid_key_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM ("
    + " UNION ALL ".join(
        [
            _grain("stage_bank_monthly", STAGE_BANK_MONTHLY, ["bank_code", "report_date"], is_month_end("report_date")),
            _grain("stage_bank_quarterly", STAGE_BANK_QUARTERLY, ["bank_code", "report_date"], is_quarter_end("report_date")),
            _grain("stage_rates_monthly", STAGE_RATES_MONTHLY, ["report_date"], is_month_end("report_date")),
            _grain("stage_cpi_monthly", STAGE_CPI_MONTHLY, ["report_date"], is_month_end("report_date")),
            _grain("stage_cpi_quarterly", STAGE_CPI_QUARTERLY, ["report_date"], is_quarter_end("report_date")),
        ]
    )
    + ")"
)


def _lookup(name: str, src: str, key: str, value: str) -> str:
    return (
        f"SELECT '{name}' AS lookup_name, (SELECT count(*) FROM f) AS rows_before, "
        f"(SELECT count(*) FROM f LEFT JOIN ({src}) l ON f.report_date = l.{key}) AS rows_after, "
        f"(SELECT count(*) FROM (SELECT {key} FROM ({src}) WHERE {key} IN (SELECT report_date FROM f) GROUP BY ALL HAVING count(*) > 1)) AS duplicated_keys, "
        f"(SELECT count(*) FROM f WHERE report_date NOT IN (SELECT {key} FROM ({src}) WHERE {key} IS NOT NULL)) AS unmatched_rows, "
        f"(SELECT count(*) FROM f JOIN ({src}) l ON f.report_date = l.{key} WHERE l.{value} IS NULL) AS null_value_rows"
    )


JOIN_CARDINALITY_AUDIT = f"WITH f AS ({FACT_BANK_MONTHLY}) " + " UNION ALL ".join(
    [
        _lookup("rates", STAGE_RATES_MONTHLY, "report_date", "cash_rate_target_pct"),
        _lookup("cpi", STAGE_CPI_MONTHLY, "report_date", "cpi_index"),
        _lookup("calendar", DIM_DATE, "calendar_date", "month_end_date"),
    ]
)
ROLLUP_COMPLETENESS = (
    f"WITH req AS (SELECT DISTINCT report_date FROM ({FACT_BANK_QUARTERLY})), mq AS ({FACT_MACRO_QUARTERLY}), "
    f"g AS ({QUARTER_MEANS}) "
    "SELECT * FROM (SELECT req.report_date, CASE WHEN mq.report_date IS NULL THEN 'absent' "
    "WHEN NOT coalesce(g.complete_months, false) THEN 'incomplete_months' "
    + "WHEN " + " OR ".join(f"mq.{c} IS NULL" for c in MEANS) + " THEN 'null_mean' END AS reason "
    "FROM req LEFT JOIN mq ON req.report_date = mq.report_date LEFT JOIN g ON req.report_date = g.report_date) "
    "WHERE reason IS NOT NULL"
)


def _scope(name: str, src: str, flag: str) -> str:
    return (
        f"SELECT '{name}' AS scope_name, count(*) AS required_rows, count(c.calendar_date) AS matched_rows, "
        f"count(*) FILTER (WHERE c.calendar_date IS NULL) AS unmatched_rows, "
        f"count(*) FILTER (WHERE c.{flag} = false) AS wrong_period_flags "
        f"FROM ({src}) s LEFT JOIN cal c ON s.report_date = c.calendar_date"
    )


DATE_KEY_COVERAGE = (
    f"WITH cal AS ({DIM_DATE}), mq AS ({FACT_MACRO_QUARTERLY}) "
    "SELECT *, CASE WHEN required_rows > 0 AND unmatched_rows = 0 AND wrong_period_flags = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM ("
    + " UNION ALL ".join(
        [
            _scope("bank_monthly", FACT_BANK_MONTHLY, "is_month_end"),
            _scope("bank_quarterly", FACT_BANK_QUARTERLY, "is_quarter_end"),
            _scope("macro_monthly", FACT_MACRO_MONTHLY, "is_month_end"),
            _scope("macro_quarterly", "SELECT * FROM mq", "is_quarter_end"),
            _scope(
                "quarter_months",
                "SELECT last_day(report_date - to_months(k)) AS report_date FROM mq, (SELECT unnest([0, 1, 2]) AS k)",
                "is_month_end",
            ),
        ]
    )
    + ")"
)
DIMENSION_AUDIT = (
    f"WITH st AS ({STAGE_BANK_MONTHLY}) SELECT "
    "(SELECT count(*) FROM (SELECT bank_code FROM bank_register GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys, "
    "CAST(abs((SELECT count(*) FROM bank_register) - (SELECT count(DISTINCT bank_code) FROM st)) AS BIGINT) AS size_difference, "
    "(SELECT count(*) FROM bank_register WHERE "
    + " OR ".join(missing(c) for c in ["bank_code", "bank_abn", "bank_name"])
    + ") AS blank_attributes, "
    "(SELECT count(*) FROM st WHERE EXISTS (SELECT 1 FROM bank_register b WHERE b.bank_code = st.bank_code "
    "AND (b.bank_abn IS DISTINCT FROM st.bank_abn OR b.bank_name IS DISTINCT FROM st.bank_name))) AS attribute_mismatches"
)


def _inventory(name: str, src: str, keys: list[str]) -> str:
    null_key = " OR ".join(f"{k} IS NULL" for k in keys)
    uniq = (
        f"count(DISTINCT {keys[0]})"
        if len(keys) == 1
        else f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM ({src})))"
    )
    return (
        f"SELECT '{name}' AS table_name, count(*) AS row_count, {uniq} AS unique_keys, "
        f"count(*) FILTER (WHERE {null_key}) AS null_key_rows FROM ({src})"
    )


_MODEL_TABLES = [
    ("dim_date", DIM_DATE, ["calendar_date"]),
    ("dim_bank", "SELECT * FROM bank_register", ["bank_code"]),
    ("fact_bank_monthly", FACT_BANK_MONTHLY, ["bank_code", "report_date"]),
    ("fact_bank_quarterly", FACT_BANK_QUARTERLY, ["bank_code", "report_date"]),
    ("fact_macro_monthly", FACT_MACRO_MONTHLY, ["report_date"]),
    ("fact_macro_quarterly", FACT_MACRO_QUARTERLY, ["report_date"]),
]
TABLE_INVENTORY = (
    "SELECT *, CASE WHEN row_count > 0 AND row_count = unique_keys AND null_key_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM ("
    + " UNION ALL ".join(_inventory(*t) for t in _MODEL_TABLES)
    + ")"
)


def _relationship(name: str, parent: str, pkey: str, fact: str, fkey: str) -> str:
    return (
        f"SELECT '{name}' AS relationship_name, (SELECT count(*) FROM ({fact})) AS fact_rows, "
        f"(SELECT count(*) FROM ({fact}) f LEFT JOIN ({parent}) p ON f.{fkey} = p.{pkey}) AS joined_rows, "
        f"(SELECT count(*) FROM ({fact}) f WHERE NOT EXISTS (SELECT 1 FROM ({parent}) p WHERE p.{pkey} = f.{fkey})) AS unmatched_rows, "
        f"(SELECT count(*) FROM (SELECT {pkey} FROM ({parent}) GROUP BY ALL HAVING {pkey} IS NULL OR count(*) > 1)) AS bad_parent_keys"
    )


RELATIONSHIP_AUDIT = (
    "SELECT *, CASE WHEN joined_rows = fact_rows AND unmatched_rows = 0 AND bad_parent_keys = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM ("
    + " UNION ALL ".join(
        [
            _relationship("bank_to_bank_monthly", "SELECT * FROM bank_register", "bank_code", FACT_BANK_MONTHLY, "bank_code"),
            _relationship("bank_to_bank_quarterly", "SELECT * FROM bank_register", "bank_code", FACT_BANK_QUARTERLY, "bank_code"),
            _relationship("date_to_bank_monthly", DIM_DATE, "calendar_date", FACT_BANK_MONTHLY, "report_date"),
            _relationship("date_to_bank_quarterly", DIM_DATE, "calendar_date", FACT_BANK_QUARTERLY, "report_date"),
            _relationship("date_to_macro_monthly", DIM_DATE, "calendar_date", FACT_MACRO_MONTHLY, "report_date"),
            _relationship("date_to_macro_quarterly", DIM_DATE, "calendar_date", FACT_MACRO_QUARTERLY, "report_date"),
        ]
    )
    + ")"
)


def _star(name: str, fact: str, macro: str) -> str:
    return (
        f"SELECT '{name}' AS frequency, (SELECT count(*) FROM ({fact})) AS bank_rows, count(*) AS joined_rows, "
        "count(*) FILTER (WHERE b.bank_code IS NULL OR c.calendar_date IS NULL OR m.report_date IS NULL) AS unmatched_rows, "
        "(SELECT count(*) FROM (SELECT bank_code, report_date FROM j2 GROUP BY ALL HAVING count(*) > 1)) AS duplicate_joined_keys "
        f"FROM ({fact}) f LEFT JOIN bank_register b ON f.bank_code = b.bank_code "
        "LEFT JOIN cal c ON f.report_date = c.calendar_date "
        f"LEFT JOIN ({macro}) m ON f.report_date = m.report_date"
    )


def _star_keys(fact: str, macro: str) -> str:
    return (
        f"SELECT f.bank_code, f.report_date FROM ({fact}) f LEFT JOIN bank_register b ON f.bank_code = b.bank_code "
        f"LEFT JOIN cal c ON f.report_date = c.calendar_date LEFT JOIN ({macro}) m ON f.report_date = m.report_date"
    )


STAR_JOIN_AUDIT = (
    "SELECT *, CASE WHEN joined_rows = bank_rows AND unmatched_rows = 0 AND duplicate_joined_keys = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM ("
    f"SELECT * FROM (WITH cal AS ({DIM_DATE}), j2 AS ({_star_keys(FACT_BANK_MONTHLY, FACT_MACRO_MONTHLY)}) "
    f"{_star('monthly', FACT_BANK_MONTHLY, FACT_MACRO_MONTHLY)}) UNION ALL "
    f"SELECT * FROM (WITH cal AS ({DIM_DATE}), j2 AS ({_star_keys(FACT_BANK_QUARTERLY, FACT_MACRO_QUARTERLY)}) "
    f"{_star('quarterly', FACT_BANK_QUARTERLY, FACT_MACRO_QUARTERLY)}))"
)
MODEL_ACCEPTANCE = (
    f"SELECT 'table_inventory' AS check_group, table_name AS check_name, status FROM ({TABLE_INVENTORY}) UNION ALL "
    f"SELECT 'relationship_audit', relationship_name, status FROM ({RELATIONSHIP_AUDIT}) UNION ALL "
    f"SELECT 'star_join_audit', frequency, status FROM ({STAR_JOIN_AUDIT})"
)


# Analyses ----------------------------------------------------------------------

_SIX = {
    "total_assets": "assets_million",
    "total_loans": "loans_million",
    "total_deposits": "deposits_million",
    "housing_loans": "owner_occupied_loans_million + investment_loans_million",
    "business_loans": "business_loans_million",
    "household_deposits": "household_deposits_million",
}
BALANCES_BY_SECTOR = (
    f"WITH f AS (SELECT x.*, b.sector FROM ({FACT_BANK_MONTHLY}) x JOIN bank_register b ON x.bank_code = b.bank_code), "
    "e AS (SELECT sector, max(report_date) AS report_date FROM f GROUP BY ALL) "
    "SELECT e.sector, e.report_date, "
    + ", ".join(f"{dbl(f'sum({c})')} / 1000 AS {n}" for n, c in _SIX.items())
    + " FROM e JOIN f ON f.sector = e.sector AND f.report_date = e.report_date GROUP BY e.sector, e.report_date"
)
CAPITAL_BY_SECTOR = (
    f"WITH f AS (SELECT x.*, b.sector FROM ({FACT_BANK_QUARTERLY}) x JOIN bank_register b ON x.bank_code = b.bank_code), "
    "e AS (SELECT sector, max(report_date) AS report_date FROM f GROUP BY ALL) "
    "SELECT e.sector, e.report_date, CAST(sum(cet1_capital_million) AS DOUBLE) / 1000 AS cet1_capital, "
    "CAST(sum(rwa_million) AS DOUBLE) / 1000 AS risk_weighted_assets "
    "FROM e JOIN f ON f.sector = e.sector AND f.report_date = e.report_date GROUP BY e.sector, e.report_date"
)
SECTOR_CAPITAL_HISTORY = (
    f"SELECT b.sector, f.report_date, {bn('sum(cet1_capital_million)')} AS cet1_capital, {bn('sum(rwa_million)')} AS risk_weighted_assets "
    f"FROM ({FACT_BANK_QUARTERLY}) f JOIN bank_register b ON f.bank_code = b.bank_code GROUP BY b.sector, f.report_date"
)
BALANCE_CHANGE = (
    f"WITH f AS ({FACT_BANK_MONTHLY}), t AS ("
    + " UNION ALL ".join(
        f"SELECT {bank} AS bank_code, report_date, '{n}' AS measure, sum({c}) AS v FROM f GROUP BY ALL" for n, c in _SIX.items() for bank in ("bank_code", "NULL")
    )
    + f") SELECT t.bank_code, t.report_date, t.measure, {bn('t.v')} AS value, "
    f"{bn('t.v - m.v')} AS month_change, {ratio('t.v - m.v', 'm.v')} * 100 AS month_change_pct, "
    f"{bn('t.v - y.v')} AS year_change, {ratio('t.v - y.v', 'y.v')} * 100 AS year_change_pct FROM t "
    + " ".join(
        f"LEFT JOIN t {x} ON {x}.measure = t.measure AND {x}.bank_code IS NOT DISTINCT FROM t.bank_code AND {x}.report_date = {months_before('t.report_date', n)}"
        for x, n in (("m", 1), ("y", 12))
    )
)
SECTOR_BALANCE_HISTORY = (
    f"WITH f AS ({FACT_BANK_MONTHLY}) "
    "SELECT b.sector, f.report_date, count(*) AS bank_count, "
    "CAST(sum(assets_million) AS DOUBLE) / 1000 AS total_assets, CAST(sum(loans_million) AS DOUBLE) / 1000 AS total_loans, "
    "CAST(sum(deposits_million) AS DOUBLE) / 1000 AS total_deposits FROM f JOIN bank_register b ON f.bank_code = b.bank_code "
    "GROUP BY b.sector, f.report_date UNION ALL "
    "SELECT NULL, report_date, count(*), CAST(sum(assets_million) AS DOUBLE) / 1000, CAST(sum(loans_million) AS DOUBLE) / 1000, "
    "CAST(sum(deposits_million) AS DOUBLE) / 1000 FROM f GROUP BY report_date"
)
LOAN_TO_DEPOSIT_RATIO_BY_BANK = (
    f"WITH f AS ({FACT_BANK_MONTHLY}), "
    "pb AS (SELECT bank_code, report_date, sum(loans_million) l, sum(deposits_million) d FROM f GROUP BY ALL), "
    "pd AS (SELECT report_date, sum(l) l, sum(d) d FROM pb GROUP BY ALL), "
    "rows AS (SELECT pb.* FROM pb JOIN (SELECT bank_code, max(report_date) e FROM pb GROUP BY ALL) x "
    "ON pb.bank_code = x.bank_code AND pb.report_date = x.e UNION ALL "
    "SELECT NULL, pd.* FROM pd WHERE report_date = (SELECT max(report_date) FROM pd)) "
    f"SELECT bank_code, report_date, {bn('l')} AS loans_billion, {bn('d')} AS deposits_billion, "
    f"{ratio('l', 'd')} AS loan_to_deposit_ratio FROM rows"
)
TOTAL_ASSETS_YOY_HISTORY = (
    f"WITH f AS ({FACT_BANK_MONTHLY}), "
    "t AS (SELECT bank_code, report_date, sum(assets_million) a FROM f GROUP BY ALL "
    "UNION ALL SELECT NULL, report_date, sum(assets_million) FROM f GROUP BY report_date) "
    f"SELECT c.bank_code, c.report_date, {bn('c.a')} AS assets_billion, {months_before('c.report_date')} AS prior_date, "
    f"{bn('p.a')} AS prior_assets_billion, {ratio('c.a - p.a', 'p.a')} AS total_assets_yoy "
    f"FROM t c LEFT JOIN t p ON c.bank_code IS NOT DISTINCT FROM p.bank_code AND p.report_date = {months_before('c.report_date')}"
)
SINGLE_BANK_RATIOS = (
    f"WITH f AS ({FACT_BANK_QUARTERLY}), "
    "l AS (SELECT f.bank_code, f.report_date, CAST(cet1_ratio AS DOUBLE) AS cet1_ratio, CAST(lcr_ratio AS DOUBLE) AS lcr, "
    "CAST(nsfr_ratio AS DOUBLE) AS nsfr FROM f JOIN (SELECT bank_code, max(report_date) e FROM f GROUP BY ALL) x "
    "ON f.bank_code = x.bank_code AND f.report_date = x.e), "
    "pb AS (SELECT b.bank_code, l.report_date, l.cet1_ratio, l.lcr, l.nsfr FROM bank_register b LEFT JOIN l ON b.bank_code = l.bank_code) "
    "SELECT * FROM pb UNION ALL SELECT NULL, "
    + ", ".join(f"CASE WHEN count(*) = 1 THEN any_value({c}) END" for c in ["report_date", "cet1_ratio", "lcr", "nsfr"])
    + " FROM pb"
)
FACT_ROWS_FOR_SELECTION = (
    f"SELECT * FROM ({FACT_BANK_MONTHLY}) f WHERE report_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' "
    "AND bank_code IN (SELECT bank_code FROM bank_register WHERE sector = 'Major bank')"
)
ENTITY_SHARE = (
    f"WITH f AS ({FACT_BANK_MONTHLY}) SELECT bank_code, report_date, {bn('assets_million')} AS assets_billion, "
    f"{dbl('assets_million')} / NULLIF({dbl('sum(assets_million) OVER (PARTITION BY report_date)')}, 0) AS share FROM f"
)
COMPONENT_MIX = (
    f"SELECT report_date, {bn('L')} AS loans_billion, {ratio('H', 'L')} AS housing_share, {ratio('B', 'L')} AS business_share, "
    f"{ratio('H + B', 'L')} AS covered_share, 1 - {ratio('H + B', 'L')} AS remainder_share FROM ("
    "SELECT report_date, sum(loans_million) L, sum(owner_occupied_loans_million + investment_loans_million) H, "
    f"sum(business_loans_million) B FROM ({FACT_BANK_MONTHLY}) GROUP BY report_date)"
)
_RATIO_LONG = (
    f"WITH f AS ({FACT_BANK_QUARTERLY}), lg AS ("
    + " UNION ALL ".join(
        f"SELECT bank_code, report_date, '{m}' AS measure, {m} AS value FROM f WHERE {m} IS NOT NULL"
        for m in ["cet1_ratio", "lcr_ratio", "nsfr_ratio"]
    )
    + ") "
)
MEASURE_LEADERS = (
    _RATIO_LONG
    + ", ex AS (SELECT report_date, measure, max(value) hi, min(value) lo FROM lg GROUP BY ALL) "
    "SELECT lg.report_date, lg.measure, 'highest' AS position, lg.bank_code, lg.value FROM lg JOIN ex "
    "ON lg.report_date = ex.report_date AND lg.measure = ex.measure WHERE lg.value = ex.hi UNION ALL "
    "SELECT lg.report_date, lg.measure, 'lowest', lg.bank_code, lg.value FROM lg JOIN ex "
    "ON lg.report_date = ex.report_date AND lg.measure = ex.measure WHERE lg.value = ex.lo"
)
CROSS_ENTITY_RANGE = (
    _RATIO_LONG
    + "SELECT report_date, measure, count(*) AS bank_count, CAST((max(value) - min(value)) * 100 AS DOUBLE) AS range_pp "
    "FROM lg GROUP BY ALL"
)
TOP_N_CONCENTRATION = (
    f"WITH f AS ({FACT_BANK_MONTHLY}), r AS (SELECT report_date, assets_million, "
    "row_number() OVER (PARTITION BY report_date ORDER BY assets_million DESC, bank_code) AS rk FROM f) "
    f"SELECT report_date, count(*) AS bank_count, {bn('sum(assets_million) FILTER (WHERE rk <= 4)')} AS top_n_assets_billion, "
    f"{ratio('sum(assets_million) FILTER (WHERE rk <= 4)', 'sum(assets_million)')} AS top_n_share FROM r GROUP BY report_date"
)
PERIOD_CHANGE = (
    f"WITH f AS ({FACT_BANK_QUARTERLY}) SELECT c.bank_code, c.report_date, c.cet1_ratio, {months_before('c.report_date')} AS prior_date, "
    "p.cet1_ratio AS prior_cet1_ratio, CAST((c.cet1_ratio - p.cet1_ratio) * 100 AS DOUBLE) AS change_pp "
    f"FROM f c LEFT JOIN f p ON c.bank_code = p.bank_code AND p.report_date = {months_before('c.report_date')}"
)
MEASURE_SPREAD = (
    "SELECT report_date, CAST((interbank_cash_rate_pct - cash_rate_target_pct) * 100 AS DOUBLE) AS interbank_spread_bp, "
    f"CAST((bank_bill_3m_pct - cash_rate_target_pct) * 100 AS DOUBLE) AS bill_spread_bp FROM ({FACT_MACRO_MONTHLY})"
)
RAW_TO_FACT_LINEAGE = (
    f"WITH sc AS ({STAGE_BANK_MONTHLY_CLASSIFIED}), st AS ({STAGE_BANK_MONTHLY}), fa AS ({FACT_BANK_MONTHLY}) "
    "SELECT b.bank_code, "
    "(SELECT count(*) FROM sc WHERE sc.bank_code = b.bank_code) AS raw_rows, "
    "(SELECT count(*) FROM st WHERE st.bank_code = b.bank_code) AS staged_rows, "
    "(SELECT count(*) FROM sc WHERE sc.bank_code = b.bank_code AND sc._bad) AS staging_quarantined, "
    "(SELECT count(*) FROM fa WHERE fa.bank_code = b.bank_code) AS fact_rows, "
    "(SELECT count(*) FROM st WHERE st.bank_code = b.bank_code) - (SELECT count(*) FROM fa WHERE fa.bank_code = b.bank_code) AS fact_rejected "
    "FROM bank_register b"
)

# Detail sheets ---------------------------------------------------------------------


def _family(sheet: str, pos: str) -> str:
    return (
        f"CASE WHEN {sheet} = 'Data1' AND {pos} <= 133 THEN 'index' WHEN {sheet} = 'Data1' THEN 'change' "
        f"WHEN {sheet} = 'Data2' AND {pos} <= 15 THEN 'change' WHEN {sheet} = 'Data2' THEN 'contribution' ELSE 'change' END"
    )


NUMERIC_PROFILE_PRICE_DETAIL = (
    f"SELECT sheet_name AS source_sheet, {_family('sheet_name', 'position')} AS family, count(DISTINCT series_id) AS series_count, "
    f"count(*) AS rows_checked, count(*) FILTER (WHERE {missing('raw_value')}) AS missing_count, "
    f"count(*) FILTER (WHERE NOT {missing('raw_value')} AND NOT {number_text('raw_value', True)}) AS cast_fail_count, "
    f"count(*) FILTER (WHERE {num('raw_value')} < 0) AS negative_count, count(*) FILTER (WHERE {num('raw_value')} = 0) AS zero_count "
    f"FROM ({DETAIL_CELLS}) GROUP BY ALL"
)
HEADER_SERIES = (
    "SELECT workbook, sheet_name, p AS position, header_cells[p] AS series_id FROM "
    f"({HEADERS}) h CROSS JOIN LATERAL (SELECT unnest(generate_series(2, len(h.header_cells))) AS p) g "
    "WHERE header_cells[p] IS NOT NULL"
)
_qe = quarter_end(serial("period_raw"))
SERIES_COVERAGE_PRICE_DETAIL = (
    f"WITH c AS (SELECT workbook, sheet_name, series_id, CASE WHEN {number_text('raw_value', True)} THEN {_qe} END AS q "
    f"FROM ({DETAIL_CELLS})), a AS (SELECT workbook, sheet_name, series_id, count(DISTINCT q) AS valid_periods, "
    "min(q) AS first_date, max(q) AS last_date FROM c GROUP BY ALL) "
    "SELECT s.workbook, s.sheet_name, s.series_id, coalesce(a.valid_periods, 0) AS valid_periods, a.first_date, a.last_date, "
    f"CAST({quarter_idx('a.last_date')} - {quarter_idx('a.first_date')} + 1 - a.valid_periods AS BIGINT) AS gap_count "
    f"FROM (SELECT DISTINCT workbook, sheet_name, series_id FROM ({HEADER_SERIES})) s "
    "LEFT JOIN a ON s.workbook = a.workbook AND s.sheet_name = a.sheet_name AND s.series_id = a.series_id"
)
SHEET_LAYOUT_AUDIT = (
    "SELECT workbook, sheet_name, CAST(len(header_cells) AS INTEGER) AS column_count, header_cells[1] AS first_header, "
    + ", ".join(
        f"CAST((SELECT count(*) FROM (SELECT unnest(generate_series(2, len(header_cells))) AS p) g "
        f"WHERE header_cells[p] IS NOT NULL AND {_family('sheet_name', 'p')} = '{fam}') AS INTEGER) AS {fam}_columns"
        for fam in ("index", "change", "contribution")
    )
    + f" FROM ({HEADERS})"
)


DETAIL_SERIES_CATALOG = (
    f"WITH h AS ({HEADERS}), d AS (SELECT workbook, sheet_name, any_value(cells) AS dc FROM sheet_rows WHERE row_number = 1 GROUP BY ALL), "
    "u AS (SELECT workbook, sheet_name, arg_min(cells, row_number) AS uc FROM sheet_rows WHERE cells[1] = 'Unit' GROUP BY ALL) "
    "SELECT h.workbook, h.sheet_name, h.header_cells[p] AS series_id, "
    + ", ".join(
        f"{strip(f'string_split(d.dc[p], chr(59))[{i}]')} AS {name}" for i, name in [(1, "metric"), (2, "category_name"), (3, "region")]
    )
    + ", u.uc[p] AS unit FROM h LEFT JOIN d ON h.workbook = d.workbook AND h.sheet_name = d.sheet_name "
    "LEFT JOIN u ON h.workbook = u.workbook AND h.sheet_name = u.sheet_name "
    "CROSS JOIN LATERAL (SELECT unnest(generate_series(2, len(h.header_cells))) AS p) g WHERE h.header_cells[p] IS NOT NULL"
)


# Storage -----------------------------------------------------------------------

RAW_TABLES = [
    "madis_raw",
    "adi_quarterly_raw",
    "bank_register",
    "rate_monthly_raw",
    "cpi_monthly_raw",
    "cpi_quarterly_raw",
    "sheet_rows",
    "series_register",
]
RAW_LAYER_LOAD = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, 'written' AS status FROM {t}" for t in RAW_TABLES
)
_STEPS = [
    ("stage_bank_monthly", STAGE_BANK_MONTHLY),
    ("stage_bank_quarterly", STAGE_BANK_QUARTERLY),
    ("stage_rates_monthly", STAGE_RATES_MONTHLY),
    ("stage_cpi_monthly", STAGE_CPI_MONTHLY),
    ("stage_cpi_quarterly", STAGE_CPI_QUARTERLY),
    ("stage_price_detail", STAGE_PRICE_DETAIL),
    ("build_dim_date", DIM_DATE),
    ("build_fact_bank_monthly", FACT_BANK_MONTHLY),
    ("build_fact_bank_quarterly", FACT_BANK_QUARTERLY),
    ("build_fact_macro_monthly", FACT_MACRO_MONTHLY),
    ("build_fact_macro_quarterly", FACT_MACRO_QUARTERLY),
]
REBUILD_MODEL = (
    "SELECT 'raw_layer_load' AS step_name, CAST(1 AS INTEGER) AS step_order, 'stored' AS status, "
    f"CAST(({' + '.join(f'(SELECT count(*) FROM {t})' for t in RAW_TABLES)}) AS BIGINT) AS row_count "
    + " ".join(
        f"UNION ALL SELECT '{name}', CAST({i} AS INTEGER), 'stored', (SELECT count(*) FROM ({sql}))"
        for i, (name, sql) in enumerate(_STEPS, start=2)
    )
)

REFERENCE_SQL: dict[str, str] = {
    "stage_bank_monthly": STAGE_BANK_MONTHLY,
    "stage_bank_quarterly": STAGE_BANK_QUARTERLY,
    "stage_rates_monthly": STAGE_RATES_MONTHLY,
    "stage_cpi_monthly": STAGE_CPI_MONTHLY,
    "stage_cpi_quarterly": STAGE_CPI_QUARTERLY,
    "detail_sheet_unpivot": DETAIL_SHEET_UNPIVOT,
    "stage_price_detail": STAGE_PRICE_DETAIL,
    "build_fact_bank_monthly": FACT_BANK_MONTHLY,
    "build_fact_bank_quarterly": FACT_BANK_QUARTERLY,
    "build_fact_macro_monthly": FACT_MACRO_MONTHLY,
    "build_fact_macro_quarterly": FACT_MACRO_QUARTERLY,
    "quarterly_rate_means": QUARTERLY_RATE_MEANS,
    "build_dim_date": DIM_DATE,
    "typed_export": TYPED_EXPORT,
    "overview_report": OVERVIEW_REPORT,
    "loans_deposits_report": LOANS_DEPOSITS_REPORT,
    "macro_report": MACRO_REPORT,
    "capital_liquidity_report": CAPITAL_LIQUIDITY_REPORT,
    "numeric_profile_bank_monthly": NUMERIC_PROFILE_BANK_MONTHLY,
    "calendar_audit_bank_monthly": CALENDAR_AUDIT_BANK_MONTHLY,
    "calendar_audit_rates": CALENDAR_AUDIT_RATES,
    "dual_date_audit_bank_quarterly": DUAL_DATE_AUDIT_BANK_QUARTERLY,
    "missing_value_audit_bank_monthly": MISSING_VALUE_AUDIT_BANK_MONTHLY,
    "duplicate_keys_bank_monthly": DUPLICATE_KEYS_BANK_MONTHLY,
    "top_duplicate_keys": TOP_DUPLICATE_KEYS,
    "entity_match_coverage": ENTITY_MATCH_COVERAGE,
    "unmapped_institutions": UNMAPPED_INSTITUTIONS,
    "distinct_key_counts": DISTINCT_KEY_COUNTS,
    "serial_date_modes": SERIAL_DATE_MODES,
    "institution_quality_scorecard": INSTITUTION_QUALITY_SCORECARD,
    "required_period_coverage_rates": REQUIRED_PERIOD_COVERAGE_RATES,
    "null_pattern_audit_bank_quarterly": NULL_PATTERN_AUDIT_BANK_QUARTERLY,
    "value_rule_audit_rates": VALUE_RULE_AUDIT_RATES,
    "entity_calendar_audit_bank_monthly": ENTITY_CALENDAR_AUDIT_BANK_MONTHLY,
    "calendar_set_diff_bank_cpi": CALENDAR_SET_DIFF_BANK_CPI,
    "multiset_reconcile_staging_fact": MULTISET_RECONCILE_STAGING_FACT,
    "keyed_reconcile_cpi_index": KEYED_RECONCILE_CPI_INDEX,
    "expectation_report": EXPECTATION_REPORT,
    "history_summary": HISTORY_SUMMARY,
    "latest_rate_months": LATEST_RATE_MONTHS,
    "full_outer_align_rates_cpi": FULL_OUTER_ALIGN_RATES_CPI,
    "grain_audit": GRAIN_AUDIT,
    "join_cardinality_audit": JOIN_CARDINALITY_AUDIT,
    "rollup_completeness": ROLLUP_COMPLETENESS,
    "date_key_coverage": DATE_KEY_COVERAGE,
    "dimension_audit": DIMENSION_AUDIT,
    "table_inventory": TABLE_INVENTORY,
    "relationship_audit": RELATIONSHIP_AUDIT,
    "star_join_audit": STAR_JOIN_AUDIT,
    "model_acceptance": MODEL_ACCEPTANCE,
    "balances_by_sector": BALANCES_BY_SECTOR,
    "capital_by_sector": CAPITAL_BY_SECTOR,
    "sector_capital_history": SECTOR_CAPITAL_HISTORY,
    "balance_change": BALANCE_CHANGE,
    "sector_balance_history": SECTOR_BALANCE_HISTORY,
    "loan_to_deposit_ratio_by_bank": LOAN_TO_DEPOSIT_RATIO_BY_BANK,
    "total_assets_yoy_history": TOTAL_ASSETS_YOY_HISTORY,
    "single_bank_ratios": SINGLE_BANK_RATIOS,
    "fact_rows_for_selection": FACT_ROWS_FOR_SELECTION,
    "entity_share": ENTITY_SHARE,
    "component_mix": COMPONENT_MIX,
    "measure_leaders": MEASURE_LEADERS,
    "cross_entity_range": CROSS_ENTITY_RANGE,
    "top_n_concentration": TOP_N_CONCENTRATION,
    "period_change": PERIOD_CHANGE,
    "measure_spread": MEASURE_SPREAD,
    "raw_to_fact_lineage": RAW_TO_FACT_LINEAGE,
    "numeric_profile_price_detail": NUMERIC_PROFILE_PRICE_DETAIL,
    "series_coverage_price_detail": SERIES_COVERAGE_PRICE_DETAIL,
    "sheet_layout_audit": SHEET_LAYOUT_AUDIT,
    "detail_series_catalog": DETAIL_SERIES_CATALOG,
    "raw_layer_load": RAW_LAYER_LOAD,
    "rebuild_model": REBUILD_MODEL,
}

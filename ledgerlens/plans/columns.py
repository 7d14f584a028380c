"""Column maps of the banking model: which raw column feeds which typed column."""

from __future__ import annotations

import datetime as _dt

# Monthly balance panel: staged amount column -> raw sheet column.
BANK_MONTHLY_AMOUNTS = {
    "assets_million": "total_residents_assets",
    "loans_million": "total_residents_loans_and_finance_leases",
    "deposits_million": "total_residents_deposits",
    "business_loans_million": "loans_to_non_financial_businesses",
    "owner_occupied_loans_million": "loans_to_households_housing_owner_occupied",
    "investment_loans_million": "loans_to_households_housing_investment",
    "household_deposits_million": "deposits_by_households",
}

# Quarterly capital panel: staged amount column -> raw sheet column.
BANK_QUARTERLY_AMOUNTS = {
    "cet1_capital_million": "total_common_equity_tier1_capital",
    "tier1_capital_million": "total_tier1_capital",
    "total_capital_million": "total_capital_base",
    "rwa_million": "total_risk_weighted_assets",
}

# Quarterly capital panel: staged ratio column -> raw sheet column.
BANK_QUARTERLY_RATIOS = {
    "cet1_ratio": "common_equity_tier1_capital_ratio",
    "tier1_ratio": "tier1_capital_ratio",
    "total_capital_ratio": "total_capital_ratio",
    "lcr_ratio": "mean_liquidity_coverage_ratio",
    "nsfr_ratio": "net_stable_funding_ratio",
    "mlh_ratio": "average_minimum_liquidity_holdings_ratio",
}

# Ratios that may be NULL in the quarterly fact.
BANK_QUARTERLY_NULLABLE = ("lcr_ratio", "nsfr_ratio", "mlh_ratio")

# Capital-framework labels and the date the later framework starts.
CAPITAL_FRAMEWORK_CUTOFF = _dt.date(2023, 1, 1)
CAPITAL_FRAMEWORK_BEFORE = "Basel III (2013-2022)"
CAPITAL_FRAMEWORK_AFTER = "ADI capital framework (2023+)"

# Monthly rates: staged column -> series ID in the rate sheet.
RATE_SERIES = {
    "cash_rate_target_pct": "RTCRT",
    "interbank_cash_rate_pct": "RTCRI",
    "bank_bill_3m_pct": "RTB90",
}

# Monthly price index: staged column -> series ID.
CPI_MONTHLY_SERIES = {
    "cpi_index": "X100001A",
    "cpi_yoy_pct": "X100002C",
    "cpi_mom_pct": "X100003F",
}

# Quarterly price index: staged column -> series ID.
CPI_QUARTERLY_SERIES = {
    "cpi_index": "X200001K",
    "cpi_qoq_pct": "X200005V",
}

# Quarterly rate means in the quarterly macro fact: mean column -> monthly rate column.
RATE_QUARTER_MEANS = {
    "cash_rate_target_qtr_mean_pct": "cash_rate_target_pct",
    "interbank_cash_rate_qtr_mean_pct": "interbank_cash_rate_pct",
    "bank_bill_3m_qtr_mean_pct": "bank_bill_3m_pct",
}

# Expected span of every bank's monthly history.
BANK_MONTHLY_FIRST = _dt.date(2013, 7, 31)
BANK_MONTHLY_LAST = _dt.date(2026, 7, 31)
BANK_MONTHLY_PERIODS = 157

# Liquidity ratios are reported from this date on.
LIQUIDITY_START = _dt.date(2018, 1, 1)

# Calendar span of the date dimension.
CALENDAR_FIRST = _dt.date(2013, 1, 1)
CALENDAR_LAST = _dt.date(2026, 12, 31)

"""Growth, rate phases, peers, missing months and the measure matrix against plain loops over made-up tables."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from ledgerlens.plans import drivers, matrix, model, staging
from ledgerlens.plans.columns import BANK_MONTHLY_AMOUNTS, BANK_QUARTERLY_RATIOS

AMOUNTS = list(BANK_MONTHLY_AMOUNTS)
MONTHLY = "bank_code string, report_date date, " + ", ".join(f"{c} decimal(20,4)" for c in AMOUNTS)
MACRO = "report_date date, cash_rate_target_pct decimal(18,6), interbank_cash_rate_pct decimal(18,6), bank_bill_3m_pct decimal(18,6), cpi_yoy_pct decimal(18,6)"
QUARTERLY = "bank_code string, report_date date, cet1_capital_million decimal(20,4), rwa_million decimal(20,4), " + ", ".join(f"{c} decimal(18,6)" for c in BANK_QUARTERLY_RATIOS)


def ends(first_year: int, months: int) -> list[dt.date]:
    """Consecutive month ends."""
    firsts = [dt.date(first_year + m // 12, m % 12 + 1, 1) for m in range(1, months + 1)]
    return [d - dt.timedelta(days=1) for d in firsts]


def earlier(d: dt.date, months: int) -> dt.date:
    m = d.year * 12 + d.month - months
    return dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1)


@pytest.fixture(scope="module")
def monthly():
    """Four banks over 40 months around a leap day, about a third of the rows missing, and one month without any."""
    rng = random.Random(5)
    dates = [d for d in ends(2019, 40) if d != dt.date(2020, 8, 31)]
    return [(b, d, *[Decimal(rng.randint(-5, 90000)) / 100 for _ in AMOUNTS]) for b in "ABCD" for d in dates if rng.random() < 0.7]


def test_contributions_add_up_to_growth(spark, monthly):
    got = {(r.report_date, r.bank_code): r for r in drivers.growth_contributions(spark.createDataFrame(monthly, MONTHLY)).collect()}
    assets = {(r[1], r[0]): r[2] for r in monthly}
    total = defaultdict(Decimal)
    for (d, _), v in assets.items():
        total[d] += v
    want = {}
    for d in total:
        p = earlier(d, 12)
        if total.get(p):
            for b in "ABCD":
                now, before = assets.get((d, b)), assets.get((p, b))
                if now is not None or before is not None:
                    want[d, b] = ("only_now" if before is None else "only_before" if now is None else "both", (now or 0) - (before or 0), p)
    assert got.keys() == want.keys() and {"only_now", "only_before", "both"} == {w[0] for w in want.values()}
    for key, (presence, change, p) in want.items():
        assert got[key].presence == presence
        assert got[key].change_billion == pytest.approx(float(change) / 1000)
        assert got[key].contribution_points == pytest.approx(float(change / total[p]) * 100)
    for d in {d for d, _ in want}:
        points = sum(r.contribution_points for (day, _), r in got.items() if day == d)
        assert points == pytest.approx(float((total[d] - total[earlier(d, 12)]) / total[earlier(d, 12)]) * 100)


def test_phases_end_at_changes_and_gaps(spark, monthly):
    dates = [d for d in ends(2019, 40) if d not in (dt.date(2019, 6, 30), dt.date(2021, 1, 31))]
    rate = {d: Decimal(i // 7 % 3) / 4 for i, d in enumerate(dates)}
    macro = spark.createDataFrame([(d, r, r, r, None) for d, r in rate.items()], MACRO)
    got = sorted(drivers.rate_phase_balances(macro, spark.createDataFrame(monthly, MONTHLY)).collect())
    phases = []
    for d in dates:
        if phases and phases[-1][-1] == earlier(d, 1) and rate[phases[-1][-1]] == rate[d]:
            phases[-1].append(d)
        else:
            phases.append([d])
    assert [(r.first_month, r.last_month, r.month_count) for r in got] == [(p[0], p[-1], len(p)) for p in phases]
    loans = defaultdict(Decimal)
    for r in monthly:
        loans[r[1]] += r[2 + AMOUNTS.index("loans_million")]
    for r, p in zip(got, phases):
        before = earlier(p[0], 1)
        assert r.rate_change_bp == (float(rate[p[0]] - rate[before]) * 100 if before in rate else None)
        assert r.loans_billion == (pytest.approx(float(loans[p[-1]]) / 1000) if p[-1] in loans else None)
        known = before in loans and p[-1] in loans
        assert r.loans_change_billion == (pytest.approx(float(loans[p[-1]] - loans[before]) / 1000) if known else None)


def test_quartiles_equal_linear_interpolation(spark):
    rng, q = random.Random(2), dt.date(2024, 3, 31)
    sector = {f"B{i}": "one" if i == 0 else "even" if i % 2 else "odd" for i in range(12)}
    ratios = {b: [rng.choice([None, 0, -0.1, 0.2, 0.2, 0.7]) for _ in BANK_QUARTERLY_RATIOS] for b in sector}
    fact = spark.createDataFrame([(b, q, None, None, *[None if x is None else Decimal(str(x)) for x in v]) for b, v in ratios.items()], QUARTERLY)
    register = spark.createDataFrame(list(sector.items()), "bank_code string, sector string")
    got = {(r.sector, r.measure): r[3:] for r in drivers.ratio_distribution(fact, register).collect()}
    want = {}
    for group in (None, "one", "even", "odd"):
        for i, measure in enumerate(BANK_QUARTERLY_RATIOS):
            values = [v[i] for b, v in ratios.items() if group in (None, sector[b]) and v[i] is not None]
            if values:
                want[group, measure] = (len(values), *np.percentile(values, [0, 25, 50, 75, 100]))
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_every_missing_month_has_its_cause(spark):
    # Made-up filings of one bank, a second one that reports every month, and days as the sheets number them.
    def filing(abn, day, name="N", amount="1", last="1"):
        number = day if isinstance(day, str) else str((day - dt.date(1899, 12, 30)).days)
        return (number, abn, name, *[amount] * 6, last)

    dates = ends(2023, 11)
    rows = [filing("2", d) for d in dates if d != dates[8]]
    rows += [filing("1", dates[0]), filing("1", dates[10]), filing("1", "no date")]
    rows += [filing("1", dates[1], n) for n in ("N", "M", "M")]
    rows += [filing("1", dates[2], last=x) for x in ("1", None)]
    rows += [filing("1", dates[3])] * 2
    rows += [filing("1", dates[4], last=" ")]
    rows += [filing("1", dates[5].replace(day=3))]
    rows += [filing("1", dates[6], amount="n/a"), filing("1", dates[6], "M", amount="n/a")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["period", "abn", "institution_name", *BANK_MONTHLY_AMOUNTS.values()]))
    register = spark.createDataFrame([("A", "1", "a", "s"), ("B", "2", "b", "s"), ("C", "3", "never files", "s")], "bank_code string, bank_abn string, bank_name string, sector string")
    staged = staging.stage_bank_monthly(raw, register)
    typed = staged.classified.withColumnRenamed("_raw_institution_name", "institution_name")
    got = sorted(tuple(r) for r in drivers.missing_month_causes(typed, model.fact_bank_monthly(staged.rows).rows).collect())
    assert got == [
        ("A", dates[1], "several_institutions", 3, 2),
        ("A", dates[2], "conflicting_values", 2, 1),
        ("A", dates[3], "identical_rows", 2, 1),
        ("A", dates[4], "missing_amount", 1, 1),
        ("A", dates[5], "wrong_date_label", 1, 1),
        ("A", dates[6], "unreadable_amount", 2, 2),
        ("A", dates[7], "not_filed", 0, 0),
        ("A", dates[9], "not_filed", 0, 0),
    ]


def test_matrix_evaluates_every_group_and_period_anew(spark, monthly):
    sector = {"A": "x", "B": "x", "C": "y", "D": "z", "E": "z", "F": "quiet"}
    register = spark.createDataFrame(list(sector.items()), "bank_code string, sector string")
    quarters = [(b, d, Decimal(i), Decimal(2 * i), *[None if i % 5 == 0 else Decimal(i) / 100] * 6) for i, (b, d, *_) in enumerate(monthly) if d.month % 3 == 0]
    macro = [(d, Decimal(i), Decimal(1), Decimal(2), Decimal(3) if d.year < 2022 else None) for i, d in enumerate(ends(2019, 40))]
    frames = (spark.createDataFrame(rows, schema) for rows, schema in ((monthly, MONTHLY), (quarters, QUARTERLY), (macro, MACRO)))
    rows = matrix.measure_matrix(register, *frames).collect()
    got = {tuple(r)[:4]: (r.report_date, r.value) for r in rows}
    assert len(got) == len(rows)

    groups = {("all", None): set(sector)} | {("bank", b): {b} for b in sector}
    groups |= {("sector", s): {b for b in sector if sector[b] == s} for s in sector.values()}
    want = {}
    for key, banks in groups.items():
        own, capital = [r for r in monthly if r[0] in banks], [r for r in quarters if r[0] in banks]
        for year in (None, 2019, 2020, 2021, 2022):
            def last(dates):
                return max((d for d in dates if year in (None, d.year)), default=None)

            d = last(r[1] for r in own)
            if d:
                assets, before = ([r[2] for r in own if r[1] == x] for x in (d, earlier(d, 12)))
                want[*key, year, "total_assets"] = d, float(sum(assets)) / 1000
                if sum(before):
                    want[*key, year, "total_assets_yoy"] = d, float((sum(assets) - sum(before)) / sum(before))
            q = last(r[1] for r in capital)
            if q:
                want[*key, year, "risk_weighted_assets"] = q, float(sum(r[3] for r in capital if r[1] == q)) / 1000
                lcr = [r[7] for r in capital if r[1] == q]
                if len(banks) == 1 and lcr[0] is not None:
                    want[*key, year, "lcr"] = q, float(lcr[0])
            m = last(r[0] for r in macro)
            want[*key, year, "cash_rate_target"] = m, float(next(r[1] for r in macro if r[0] == m)) / 100
            if m.year < 2022:
                want[*key, year, "cpi_yoy"] = m, 0.03
    checked = {k: v for k, v in got.items() if k[3] in {w[3] for w in want}}
    assert checked.keys() == want.keys()
    assert all(checked[k][0] == want[k][0] and checked[k][1] == pytest.approx(want[k][1]) for k in want)
    assert len({k[3] for k in got}) == 17

"""Company questions against plain Python over the staged rows."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tickvault.plans import company_jobs as J
from tickvault.plans.analytics_jobs import trailing_twelve_month_income
from tickvault.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def wh(spark, folder):
    return Warehouse(spark, folder)


@pytest.fixture(scope="module")
def market(wh):
    return {(r.id, r.date_key): r for r in wh.market_latest().collect()}


def newest(rows, key, order=lambda r: (r.ingestion_ts, r.raw_id, r.pos)):
    best = {}
    for r in sorted(rows, key=order):
        best[key(r)] = r
    return best


def day(date_key):
    return dt.datetime.strptime(str(date_key), "%Y%m%d")


def rounded(x, places):
    return x.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def test_income_known_by_day(spark, folder, wh, market):
    loads = defaultdict(list)
    for r in wh.fact("fact_income_statement", lineage=True).collect():
        if r.year is not None and r.quarter is not None:
            loads[r.id].append(r)
    got = J.income_known_by_day(spark, folder).collect()
    assert {(r.id, r.date_key) for r in got} == set(market) and len(got) == len(market)
    assert any(r.year is None for r in got) and any(r.year for r in got)
    for r in got:
        known = [s for s in loads[r.id] if s.ingestion_ts < day(r.date_key)]
        best = max(known, key=lambda s: (s.year, s.quarter, s.ingestion_ts, s.raw_id, s.pos), default=None)
        want = (best.year, best.quarter, best.ingestion_ts, best.revenue, best.net_income, best.eps) if best else (None,) * 6
        assert tuple(r)[2:] == (market[r.id, r.date_key].stock_price, *want)


def test_a_load_at_midnight_is_not_known_that_day(spark):
    """The versions are made up for the test."""
    days = spark.createDataFrame([(1, 20240105), (1, 20240106), (2, 20240105)], "id int, date_key int")
    versions = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 5), 7, "a"), (1, dt.datetime(2024, 1, 4), 3, "b"), (1, dt.datetime(2024, 1, 5, 9), 5, None)],
        "id int, ingestion_ts timestamp_ntz, n int, v string",
    )
    got = {tuple(r) for r in J.known_before(days, versions, ["n"], ["n", "v"]).collect()}
    assert got == {(1, 20240105, 3, "b"), (1, 20240106, 7, "a"), (2, 20240105, None, None)}


def test_listing_periods(spark, folder, wh):
    rows = wh.ids().attach(wh.staged("company_profile", lineage=True)).collect()
    loads = newest(rows, lambda r: (r.id, r.ingestion_ts))
    want, last = {}, {}
    for (company, when), r in sorted(loads.items(), key=lambda x: x[0]):
        state = tuple(r[c] for c in J.LISTING_ATTRIBUTES)
        previous = last.get(company)
        if previous and want[company, previous][1] == state:
            want[company, previous][3] += 1
        else:
            if previous:
                want[company, previous][2] = when
            want[company, when] = [r.symbol, state, None, 1]
            last[company] = when
    got = J.company_listing_history(spark, folder).collect()
    assert {(r.id, r.valid_from): [r.symbol, tuple(r[c] for c in J.LISTING_ATTRIBUTES), r.valid_to, r.loads] for r in got} == want
    assert len(got) == len(want) and sum(r.loads for r in got) == len(loads)


def test_periods_start_anew_when_a_value_comes_back(spark):
    """The loads are made up for the test."""
    loads = spark.createDataFrame([(1, t, v) for t, v in enumerate([None, None, "a", "a", None, "b"])], "id int, t int, v string")
    got = {(r.v, r.valid_from, r.valid_to, r.loads) for r in J.periods(loads, "id", "t", ["v"]).collect()}
    assert got == {(None, 0, 2, 2), ("a", 2, 4, 2), (None, 4, 5, 1), ("b", 5, None, 1)}


def test_competing_loads(spark, folder, wh, market):
    symbols = {r.company_id: r.symbol for r in wh.ids().df.collect()}
    feeds = {}
    for prefix, feed in (("quote", "stock_quotes"), ("change", "price_changes"), ("float", "shares_float")):
        feeds[prefix] = defaultdict(list)
        for r in wh.staged(feed, lineage=True).select("symbol", "date_key", "ingestion_ts", "raw_id").collect():
            feeds[prefix][r.symbol, r.date_key].append((r.ingestion_ts, r.raw_id))
    got = J.market_snapshot_history(spark, folder).collect()
    assert {(r.id, r.date_key) for r in got} == set(market) and len(got) == len(market)
    for r in got:
        want = []
        for rows in feeds.values():
            found = rows[symbols[r.id], r.date_key]
            want += [len(found), len({t for t, _ in found}), *max(found)]
        assert tuple(r)[2:] == tuple(want)


def prices_by_company(market):
    prices = defaultdict(list)
    for (company, date_key), r in sorted(market.items()):
        if r.stock_price is not None and r.stock_price > 0:
            prices[company].append((date_key, r.stock_price))
    return prices


def test_price_reaction(spark, folder, wh, market):
    reports = newest((r for r in wh.fact("fact_earnings", lineage=True).collect() if r.eps_actual is not None), lambda r: (r.id, r.date_key))
    prices, want = prices_by_company(market), set()
    for (company, date_key), r in reports.items():
        before = [p for p in prices[company] if p[0] < date_key]
        after = [p for p in prices[company] if p[0] > date_key]
        if before and after:
            move = rounded((after[0][1] - before[-1][1]) * 100 / before[-1][1], 4)
            want.add((company, date_key, r.eps_surprise, *before[-1], *after[0], move))
    got = J.earnings_price_reaction(spark, folder).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)


def test_yearly_return(spark, folder, wh, market):
    splits = newest((r for r in wh.fact("fact_splits", lineage=True).collect() if r.ratio and r.ratio > 0), lambda r: (r.id, r.date_key))
    dividends = newest((r for r in wh.fact("fact_dividends", lineage=True).collect() if r.dividend is not None), lambda r: (r.id, r.date_key))
    changes = defaultdict(list)
    for (company, date_key), r in splits.items():
        changes[company].append((date_key, 0, float(r.ratio)))
    for (company, date_key), r in dividends.items():
        changes[company].append((date_key, 1, float(r.dividend)))
    want = {}
    for company, rows in prices_by_company(market).items():
        for year in {d // 10000 for d, _ in rows}:
            mine, earlier = [p for p in rows if p[0] // 10000 == year], [p for p in rows if p[0] // 10000 < year]
            start, end = (earlier or mine[:1])[-1], mine[-1]
            if end[0] > start[0]:
                shares, cash = 1.0, 0.0
                for date_key, kind, value in sorted(changes[company]):
                    if start[0] < date_key <= end[0]:
                        shares, cash = (shares * value, cash) if kind == 0 else (shares, cash + shares * value)
                want[company, year] = (start[0], end[0], shares, cash, ((shares * float(end[1]) + cash) / float(start[1]) - 1) * 100)
    got = {(r.id, r.year): tuple(r)[2:] for r in J.shareholder_return_yearly(spark, folder).collect()}
    assert got.keys() == want.keys() and any(w[3] for w in want.values())
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_fact_sheet_reads_stored_marts_alone(spark, folder, wh, market, tmp_dir):
    got = J.company_fact_sheet(spark, folder, root=tmp_dir).collect()
    again = J.company_fact_sheet(spark, "/no/such/folder", root=tmp_dir)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))
    dividends = newest((r for r in wh.fact("fact_dividends", lineage=True).collect() if r.dividend is not None), lambda r: (r.id, r.date_key))
    ttm = newest(trailing_twelve_month_income(spark, folder).collect(), lambda r: r.id, lambda r: (r.year, r.quarter))
    sheets = [r for r in wh.fact("fact_balance_sheet", lineage=True).collect() if r.year is not None and r.quarter is not None]
    debt = newest(sheets, lambda r: r.id, lambda r: (r.year, r.quarter, r.ingestion_ts, r.raw_id, r.pos))
    companies = {r.id: r for r in wh.dim_company_latest().collect()}
    assert {r.id for r in got} == set(companies) and len(got) == len(companies)
    for r in got:
        price = max((p for (company, _), p in market.items() if company == r.id), key=lambda p: p.date_key, default=None)
        t = ttm.get(r.id)
        assert (r.symbol, r.company_name, r.sector) == tuple(companies[r.id][c] for c in ("symbol", "company_name", "sector"))
        assert (r.price_date_key, r.stock_price, r.market_cap) == ((price.date_key, price.stock_price, price.market_cap) if price else (None,) * 3)
        assert (r.ttm_revenue, r.ttm_net_income, r.ttm_eps) == ((t.ttm_revenue, t.ttm_net_income, t.ttm_eps) if t else (None,) * 3)
        assert r.debt_to_equity_ratio == (debt[r.id].debt_to_equity_ratio if r.id in debt else None)
        if price is None:
            assert r.dividends_12m is None and r.dividend_yield_pct is None
            continue
        paid = sum((d.dividend for (company, k), d in dividends.items() if company == r.id and 0 <= (day(price.date_key) - day(k)).days < 365), Decimal(0))
        assert r.dividends_12m == paid
        assert r.dividend_yield_pct == (rounded(paid * 100 / price.stock_price, 2) if price.stock_price else None)
        assert r.pe == (rounded(price.stock_price / t.ttm_eps, 2) if t and t.ttm_eps and t.ttm_eps > 0 and price.stock_price is not None else None)

"""Analytic queries at sf0.01 against brute-force pandas recomputations from the staged rows."""

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from tickvault.operators.staging import stage
from tickvault.plans import analytics_jobs as A
from tickvault.plans import mart_jobs as MJ
from tickvault.sources.raw import read_raw

ORDER = ["ingestion_ts", "raw_id", "pos"]


def dec(x, places):
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def isnull(v):
    return v is None or (not isinstance(v, (str, Decimal)) and pd.isna(v))


@pytest.fixture(scope="module")
def ctx(spark, sf001):
    staged = {f: stage(read_raw(spark, sf001, f), f, lineage=True).toPandas()
              for f in ("company_profile", "stock_quotes", "price_changes", "shares_float", "income_stmt",
                        "earnings_reports", "stock_splits")}
    symbols = sorted({s for s in staged["company_profile"].symbol if s is not None}, key=lambda s: s.encode())
    ids = {s: i + 1 for i, s in enumerate(symbols)}
    return staged, ids


def latest(df, keys):
    return df.sort_values(ORDER).groupby(keys, dropna=False).tail(1)


def market(ctx):
    staged, ids = ctx
    q = latest(staged["stock_quotes"], ["symbol", "date_key"])
    c = latest(staged["price_changes"], ["symbol", "date_key"])
    f = latest(staged["shares_float"], ["symbol", "date_key"])
    m = q.merge(c, on=["symbol", "date_key"], suffixes=("", "_c")).merge(f, on=["symbol", "date_key"], suffixes=("", "_f"))
    m = m[m.symbol.isin(ids)].copy()
    m["id"] = m.symbol.map(ids)
    return m


def test_market_upsert_equals_single_latest_run(spark, sf001, ctx):
    got = {(r.id, r.date_key): r for r in MJ.fact_market_quotes_upsert(spark, sf001).collect()}
    m = market(ctx)
    assert set(got) == set(zip(m.id, m.date_key))
    for r in m.itertuples():
        g = got[(r.id, r.date_key)]
        assert (g.stock_price, g.trading_volume, g.float_shares, g.change_pct_on_1d) == (
            r.stock_price, None if isnull(r.trading_volume) else int(r.trading_volume),
            None if isnull(r.float_shares) else int(r.float_shares), r.change_pct_on_1d)


def test_daily_returns(spark, sf001, ctx):
    got = {(r.id, r.date_key): r for r in A.daily_price_returns(spark, sf001).collect()}
    m = market(ctx).sort_values(["id", "date_key"])
    prev = {}
    for r in m.itertuples():
        p = prev.get(r.id, None)
        g = got[(r.id, r.date_key)]
        assert g.prev_price == p
        if p is None or isnull(r.stock_price) or p == 0:
            assert g.ret_pct is None
        else:
            assert g.ret_pct == dec((r.stock_price - p) * 100 / p, 6)
        prev[r.id] = r.stock_price if not isnull(r.stock_price) else None


def income_latest(ctx):
    staged, ids = ctx
    inc = staged["income_stmt"]
    inc = inc[inc.symbol.isin(ids) & inc.year.notna() & inc.quarter.notna()].copy()
    inc["id"] = inc.symbol.map(ids)
    return latest(inc, ["id", "year", "quarter"])


def test_trailing_twelve_months(spark, sf001, ctx):
    got = {(r.id, r.year, r.quarter): r for r in A.trailing_twelve_month_income(spark, sf001).collect()}
    inc = income_latest(ctx)
    by = {(r.id, int(r.year) * 4 + int(r.quarter)): r for r in inc.itertuples()}
    expected = {}
    for (i, f), r in by.items():
        window = [by.get((i, f - k)) for k in range(4)]
        if all(w is not None for w in window):
            rev = None if any(isnull(w.revenue) for w in window) else sum(int(w.revenue) for w in window)
            eps = None if any(isnull(w.eps) for w in window) else sum(w.eps for w in window)
            expected[(i, int(r.year), int(r.quarter))] = (rev, eps)
    assert {k: (g.ttm_revenue, g.ttm_eps) for k, g in got.items()} == expected


def test_earnings_surprise_top(spark, sf001, ctx):
    staged, ids = ctx
    e = staged["earnings_reports"]
    e = e[e.symbol.isin(ids) & e.eps_actual.notna() & e.eps_estimated.notna()].copy()
    e = e[e.eps_estimated != 0]
    e["id"] = e.symbol.map(ids)
    e = latest(e, ["id", "date_key"])
    e["pct"] = [dec((a - b) * 100 / abs(b), 2) for a, b in zip(e.eps_actual, e.eps_estimated)]
    e["year"] = e.date_key // 10000
    e["quarter"] = (e.date_key // 100 % 100 - 1) // 3 + 1
    expected = []
    for (y, q), g in e.groupby(["year", "quarter"]):
        rows = sorted(g.itertuples(), key=lambda r: (-r.pct, r.id, r.date_key))[:10]
        expected += [(int(y), int(q), k + 1, int(r.id), int(r.date_key), r.pct) for k, r in enumerate(rows)]
    got = sorted((r.year, r.quarter, r.rank, r.id, r.date_key, r.surprise_pct)
                 for r in A.earnings_surprise_top(spark, sf001).collect())
    assert got == sorted(expected)


def test_split_adjusted_quotes(spark, sf001, ctx):
    staged, ids = ctx
    s = staged["stock_splits"]
    s = s[s.symbol.isin(ids)].copy()
    s["id"] = s.symbol.map(ids)
    s["ratio"] = [None if d == 0 else dec(Decimal(int(n)) / Decimal(int(d)), 3) for n, d in zip(s.numerator, s.denominator)]
    s = latest(s[[r is not None and r > 0 for r in s.ratio]], ["id", "date_key"])
    m = market(ctx)
    got = {(r.id, r.date_key): r for r in A.split_adjusted_quotes(spark, sf001).collect()}
    for r in m.itertuples():
        factor = Decimal(1)
        for sp in s[(s.id == r.id) & (s.date_key > r.date_key)].itertuples():
            factor *= sp.ratio
        g = got[(r.id, r.date_key)]
        assert g.factor == factor
        if not isnull(r.stock_price):
            assert g.adjusted_price == dec(r.stock_price / factor, 4)


def test_price_to_earnings_as_of(spark, sf001, ctx):
    ttm = {(r.id, r.date_key): r.ttm_eps for r in A.trailing_twelve_month_income(spark, sf001).collect()
           if r.date_key is not None}
    got = {(r.id, r.date_key): r for r in A.price_to_earnings_daily(spark, sf001).collect()}
    m = market(ctx)
    count = 0
    for r in m.itertuples():
        cands = [d for (i, d) in ttm if i == r.id and d <= r.date_key]
        if not cands:
            assert (r.id, r.date_key) not in got
            continue
        count += 1
        g = got[(r.id, r.date_key)]
        assert g.ttm_date_key == max(cands)
        eps = ttm[(r.id, max(cands))]
        if eps is not None and eps > 0 and not isnull(r.stock_price):
            assert g.pe == dec(r.stock_price / eps, 2)
        else:
            assert g.pe is None
    assert count == len(got)

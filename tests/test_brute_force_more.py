"""More queries at sf0.01 against brute-force pandas recomputations from the staged rows."""

import math
from decimal import Decimal

import pandas as pd
import pytest

from tickvault.operators.staging import stage
from tickvault.plans import analytics_jobs as A
from tickvault.plans import mart_jobs as MJ
from tickvault.plans import staging_jobs as S
from tickvault.sources.raw import RAW_FEEDS, read_raw

from tests.test_brute_force import ORDER, isnull, latest, market

NON_PROFILE = [f for f in RAW_FEEDS if f != "company_profile"]


@pytest.fixture(scope="module")
def ctx(spark, sf001):
    staged = {f: stage(read_raw(spark, sf001, f), f, lineage=True).toPandas() for f in RAW_FEEDS}
    symbols = sorted({s for s in staged["company_profile"].symbol if s is not None}, key=lambda s: s.encode())
    ids = {s: i + 1 for i, s in enumerate(symbols)}
    return staged, ids


def latest_profile(ctx):
    staged, ids = ctx
    p = staged["company_profile"].copy()
    p["id"] = p.symbol.map(ids)
    return latest(p, ["id"]).set_index("id")


def test_feed_coverage_and_unmapped(spark, sf001, ctx):
    staged, ids = ctx
    cov = {(r.company_id, r.feed): (r.records, r.first_date_key, r.last_date_key)
           for r in S.feed_symbol_coverage(spark, sf001).collect()}
    unm = {(r.feed, r.symbol): (r.records, r.first_date_key, r.last_date_key)
           for r in S.unmapped_feed_symbols(spark, sf001).collect()}
    exp_cov, exp_unm = {}, {}
    for feed in NON_PROFILE:
        df = staged[feed]
        for sym, g in df[df.symbol.notna()].groupby("symbol"):
            dk = g.date_key.dropna()
            val = (len(g), None if dk.empty else int(dk.min()), None if dk.empty else int(dk.max()))
            (exp_cov if sym in ids else exp_unm)[(ids[sym], feed) if sym in ids else (feed, sym)] = val
        for sym, i in ids.items():
            exp_cov.setdefault((i, feed), (0, None, None))
    assert cov == exp_cov
    assert unm == exp_unm


def test_snapshot_join_losses(spark, sf001, ctx):
    staged, ids = ctx
    got = {r.date_key: tuple(r)[1:] for r in A.snapshot_join_losses(spark, sf001).collect()}
    frames = {f: staged[f][staged[f].symbol.isin(ids)] for f in ("stock_quotes", "price_changes", "shares_float")}
    pairs = {f: set(zip(d.symbol, d.date_key)) for f, d in frames.items()}
    days = set().union(*[set(d.date_key) for d in frames.values()])
    for day in days:
        qp = {p for p in pairs["stock_quotes"] if p[1] == day}
        matched = {p for p in qp if p in pairs["price_changes"] and p in pairs["shares_float"]}
        counts = tuple(int((frames[f].date_key == day).sum()) for f in ("stock_quotes", "price_changes", "shares_float"))
        assert got[int(day)] == counts + (len(qp), len(matched), len(qp) - len(matched))
    assert len(got) == len(days)


def test_annual_dividends(spark, sf001, ctx):
    staged, ids = ctx
    d = staged["company_dividends"]
    d = d[d.symbol.isin(ids) & d.dividend.notna()].copy()
    d["id"] = d.symbol.map(ids)
    d = latest(d, ["id", "date_key"])
    exp = {}
    for (i, y), g in d.groupby([d.id, d.date_key // 10000]):
        exp[(int(i), int(y))] = (len(g), sum(g.dividend, Decimal(0)), int(g.date_key.min()), int(g.date_key.max()))
    got = {(r.id, r.year): (r.payments, r.total_dividend, r.first_date_key, r.last_date_key)
           for r in A.annual_dividends(spark, sf001).collect()}
    assert got == exp


def test_statement_restatements(spark, sf001, ctx):
    staged, _ = ctx
    inc = staged["income_stmt"]
    inc = inc[inc.symbol.notna() & inc.year.notna() & inc.quarter.notna()].sort_values(ORDER)
    exp = {}
    for (s, y, q), g in inc.groupby(["symbol", "year", "quarter"]):
        for item in ("revenue", "net_income", "eps"):
            vals = [(Decimal(str(v)) if not isinstance(v, Decimal) else v, ts) for v, ts in zip(g[item], g.ingestion_ts)
                    if not isnull(v)]
            distinct = {v for v, _ in vals}
            if len(distinct) >= 2:
                exp[(s, int(y), int(q), item)] = (len(distinct), vals[0][0], vals[-1][0])
    got = {(r.symbol, r.year, r.quarter, r.item): (r.versions, r.first_value, r.last_value)
           for r in A.statement_restatements(spark, sf001).collect()}
    assert got == exp


def test_extreme_moves_and_turnover(spark, sf001, ctx):
    returns = pd.DataFrame([r.asDict() for r in A.daily_price_returns(spark, sf001).collect()])
    r = returns[returns.ret_pct.notna()].copy()
    r["x"] = r.ret_pct.astype(float)
    exp = set()
    for i, g in r.groupby("id"):
        sd = g.x.std(ddof=0)
        if len(g) >= 20 and sd > 0:
            z = (g.x - g.x.mean()) / sd
            exp |= {(int(i), int(d)) for d, zz in zip(g.date_key, z) if abs(zz) > 4}
    got = {(x.id, x.date_key) for x in A.extreme_daily_moves(spark, sf001).collect()}
    assert got == exp
    m = market(ctx)
    m = m[m.float_shares.notna() & (m.float_shares > 0) & m.trading_volume.notna()]
    turn = {(x.id, x.month): (x.days, x.avg_turnover_pct) for x in A.float_turnover(spark, sf001).collect()}
    for (i, mo), g in m.groupby([m.id, m.date_key // 100]):
        days, pct = turn[(int(i), int(mo))]
        assert days == len(g)
        assert math.isclose(pct, 100 * (g.trading_volume.astype(float) / g.float_shares.astype(float)).mean(),
                            rel_tol=1e-9)


def test_sector_rollup(spark, sf001, ctx):
    m = market(ctx)
    prof = latest_profile(ctx)
    m = m[m.id.isin(prof.index)].copy()
    m["sector"] = m.id.map(prof.sector)
    m["industry"] = m.id.map(prof.industry)
    got = {(r.date_key, r.level, r.sector, r.industry): (r.companies, r.market_cap)
           for r in A.sector_market_cap_rollup(spark, sf001).collect()}

    def cap(g):
        v = g.market_cap.dropna()
        return None if v.empty else int(v.astype("int64").sum())

    exp = {}
    for keys, level in ((["date_key", "sector", "industry"], "industry"), (["date_key", "sector"], "sector"),
                        (["date_key"], "total")):
        for k, g in m.groupby(keys, dropna=False):
            k = k if isinstance(k, tuple) else (k,)
            k = tuple(None if isnull(x) else x for x in k) + (None,) * (3 - len(k))
            exp[(int(k[0]), level, k[1], k[2])] = (g.id.nunique(), cap(g))
    assert got == exp


def test_issuer_groups_match_union_find(spark, sf001, ctx):
    staged, _ = ctx
    p = staged["company_profile"]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in p.itertuples():
        for kind in ("cik", "isin", "cusip"):
            v = getattr(r, kind)
            if not isnull(v):
                parent[find(r.symbol)] = find(f"{kind}:{v}")
        find(r.symbol)
    syms = set(p.symbol)
    comp = {}
    for s in syms:
        comp.setdefault(find(s), set()).add(s)
    exp = {s: (min(g, key=lambda x: x.encode()), len(g)) for g in comp.values() for s in g}
    got = {r.symbol: (r.group_id, r.group_size) for r in A.issuer_identity_groups(spark, sf001).collect()}
    assert got == exp


def test_upcoming_earnings(spark, sf001, ctx):
    import datetime as dt

    staged, ids = ctx
    e = staged["earnings_reports"]
    e = e[(pd.to_datetime(e.date) > pd.Timestamp("2024-12-31")) & (e.ingestion_ts < dt.datetime(2025, 1, 1))]
    e = latest(e[e.symbol.isin(ids)], ["symbol", "date_key"])
    exp = {(ids[r.symbol], int(r.date_key)): (r.eps_estimated, r.last_updated) for r in e.itertuples()}
    got = {(r.id, r.date_key): (r.eps_estimated, r.last_updated) for r in A.upcoming_earnings(spark, sf001).collect()}
    assert got == exp


def test_two_run_append_misses_only_late_runs(spark, sf001):
    out = MJ.fact_append_incremental(spark, sf001)
    full = MJ.fact_earnings(spark, sf001)
    raw = read_raw(spark, sf001, "earnings_reports").collect()
    ids = sorted(r.id for r in raw)
    median = ids[(len(ids) - 1) // 2]
    mark = max(r.ingestion_ts for r in raw if r.id <= median)
    kept = {r.ingestion_ts for r in raw if r.id <= median or r.ingestion_ts > mark}
    assert out.count() == full.where(full.ingestion_ts.isin(list(kept))).count()


@pytest.mark.parametrize("name,feed", [("fact_dividends", "company_dividends"), ("fact_earnings", "earnings_reports")])
def test_latest_only_load_over_two_runs(spark, sf001, tmp_dir, name, feed):
    import datetime as dt

    from pyspark.sql import functions as F

    from tickvault.operators.latest import latest_per_key
    from tickvault.plans.warehouse import Warehouse

    wh = Warehouse(spark, sf001, root=tmp_dir)
    raw = wh.raw(feed)
    MJ.load_fact_latest(wh, name, raw.where(F.col("ingestion_ts") < F.lit(dt.datetime(2023, 1, 1))))
    from tests.helpers import rows_of

    out = rows_of(MJ.load_fact_latest(wh, name, raw).drop("created_at"))
    again = rows_of(MJ.load_fact_latest(wh, name, raw).drop("created_at"))
    keys = list(MJ.LATEST_KEYS[name])
    expected = latest_per_key(wh.fact(name, lineage=True), keys).select(*MJ.FACT_COLUMNS[name])
    assert out == rows_of(expected.drop("created_at")) == again

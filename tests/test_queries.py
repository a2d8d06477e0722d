"""Queries over the sf0.01 tables: reference SQL in DuckDB and brute-force recomputations."""

import glob
import os
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from tickvault.plans import analytics_jobs as A
from tickvault.plans import staging_jobs as S
from tickvault.operators.staging import stage
from tickvault.sources.raw import read_raw

from tests.helpers import rows_of


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def test_company_quarterly_margins_brute_force(spark, sf001):
    got = {(r.id, r.year, r.quarter): r for r in A.company_quarterly_margins(spark, sf001).collect()}
    inc = stage(read_raw(spark, sf001, "income_stmt"), "income_stmt", lineage=True).toPandas()
    prof = stage(read_raw(spark, sf001, "company_profile"), "company_profile", lineage=True).toPandas()
    symbols = sorted({s for s in prof.symbol if s is not None}, key=lambda s: s.encode())
    ids = {s: i + 1 for i, s in enumerate(symbols)}
    prof = prof[prof.symbol.isin(ids)].sort_values(["ingestion_ts", "raw_id", "pos"])
    names = {ids[r.symbol]: r.company_name for r in prof.itertuples()}
    inc = inc[inc.symbol.isin(ids) & inc.year.notna() & inc.quarter.notna()]
    latest = {}
    for r in inc.sort_values(["ingestion_ts", "raw_id", "pos"]).itertuples():
        latest[(ids[r.symbol], int(r.year), int(r.quarter))] = r
    assert set(got) == set(latest)

    def margin(n, d):
        if pd_isna(n) or pd_isna(d) or d == 0:
            return None
        return (Decimal(int(n)) / Decimal(int(d))).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)

    for key, r in latest.items():
        g = got[key]
        assert g.company_name == names[key[0]]
        assert g.gross_margin == margin(r.gross_profit, r.revenue)
        assert g.net_margin == margin(r.net_income, r.revenue)
        assert g.operating_margin == margin(r.ebit, r.revenue)


def pd_isna(v):
    import pandas as pd

    return v is None or (not isinstance(v, str) and pd.isna(v))


def test_coverage_gaps_and_ttm_are_consistent(spark, sf001):
    ttm = A.trailing_twelve_month_income(spark, sf001).collect()
    keys = {(r.id, r.year, r.quarter) for r in ttm}
    assert len(keys) == len(ttm)
    gaps = rows_of(A.statement_coverage_gaps(spark, sf001))
    for r in ttm:
        f = r.year * 4 + r.quarter
        assert all(not (g[0] == r.id and f - 3 <= g[1] * 4 + g[2] <= f) for g in gaps)


def test_warehouse_rerun_appends_nothing(spark, data_root, tmp_dir):
    from tickvault.plans.pipelines import refresh_warehouse
    from tickvault.operators.quality import FACT_TABLES

    sf = os.path.join(data_root, "sf0.001")
    first = sorted(tuple(r) for r in refresh_warehouse(spark, sf, root=tmp_dir).collect())
    counts = {t: spark.read.parquet(f"{tmp_dir}/marts/{t}").count() for t in FACT_TABLES}
    second = sorted(tuple(r) for r in refresh_warehouse(spark, sf, root=tmp_dir).collect())
    assert first == second and len(first) == 58
    assert counts == {t: spark.read.parquet(f"{tmp_dir}/marts/{t}").count() for t in FACT_TABLES}


def test_run_duplicate_records_brute_force(spark, sf001):
    import json
    from collections import Counter

    got = {(r.feed, r.ingestion_ts): (r.records, r.distinct_records, r.duplicate_records)
           for r in S.run_duplicate_records(spark, sf001).collect()}
    raw = read_raw(spark, sf001, "company_dividends").collect()
    runs = {}
    for r in raw:
        runs.setdefault(r.ingestion_ts, Counter()).update(
            json.dumps(e, sort_keys=True) for e in json.loads(r.json_list))
    for ts, c in runs.items():
        total, distinct = sum(c.values()), len(c)
        assert got[("company_dividends", ts)] == (total, distinct, total - distinct)

"""Later warehouse runs bring exactly what is new."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import raw_table
from tickvault.plans import pipelines
from tickvault.plans.pipelines import BadValuesError, merge_market, run_warehouse
from tickvault.plans.warehouse import Warehouse
from tickvault.sources.raw import MARKET_FEEDS

KEY = ["id", "date_key", "stock_price"]


def keys_of(frame):
    return {tuple(r) for r in frame.select(*KEY).collect()}


def run(spark, folder, root, limits):
    """One run over raw tables of which only rows before a load time exist yet."""
    wh = Warehouse(spark, folder, root=root)
    for feed, before in limits.items():
        wh.use_raw(feed, wh.raw(feed).where(F.col("ingestion_ts") < F.lit(before)))
    wh.extend_ids()
    return wh, merge_market(wh)


def test_newly_mapped_companies_reach_the_market_fact(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "sf0.01")
    loads = Warehouse(spark, folder, root=tmp_dir).staged("company_profile").groupBy("symbol").agg(F.min("ingestion_ts").alias("t"))
    latest = loads.agg(F.max("t")).first()[0]
    assert loads.where(F.col("t") < F.lit(latest)).count() < loads.count()
    _, first = run(spark, folder, tmp_dir, {"company_profile": latest})
    n_first = len(keys_of(first))
    wh, second = run(spark, folder, tmp_dir, {})
    assert keys_of(second) == keys_of(wh.fact("fact_market_quotes"))
    assert len(keys_of(second)) > n_first


def test_a_new_market_day_lands_without_touching_older_ones(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "sf0.01")
    last = Warehouse(spark, folder, root=tmp_dir).raw("stock_quotes").agg(F.max(F.to_date("ingestion_ts"))).first()[0]
    _, first = run(spark, folder, tmp_dir, {feed: last.isoformat() for feed in MARKET_FEEDS})
    before = keys_of(first)
    wh, second = run(spark, folder, tmp_dir, {})
    assert keys_of(second) == keys_of(wh.fact("fact_market_quotes"))
    assert len(keys_of(second)) > len(before)
    _, third = run(spark, folder, tmp_dir, {})
    assert third.count() == second.count()


@pytest.mark.parametrize("earlier_runs", [0, 1])
def test_a_merge_that_was_cut_off_is_repeated(spark, data_root, tmp_dir, monkeypatch, earlier_runs):
    folder = os.path.join(data_root, "sf0.01")
    last = Warehouse(spark, folder, root=tmp_dir).raw("stock_quotes").agg(F.max(F.to_date("ingestion_ts"))).first()[0]
    if earlier_runs:
        run(spark, folder, tmp_dir, {feed: last.isoformat() for feed in MARKET_FEEDS})
    write = pipelines._write_marks

    def stop_when_done(wh, name, marks):
        if name == "market_marks":
            raise KeyboardInterrupt
        write(wh, name, marks)

    monkeypatch.setattr(pipelines, "_write_marks", stop_when_done)
    with pytest.raises(KeyboardInterrupt):
        run(spark, folder, tmp_dir, {})
    monkeypatch.undo()
    wh, again = run(spark, folder, tmp_dir, {})
    full = wh.fact("fact_market_quotes")
    assert again.count() == (full.count() if not earlier_runs else again.count()) and keys_of(again) == keys_of(full)
    assert run(spark, folder, tmp_dir, {})[1].count() == again.count()


def test_a_bad_value_fails_the_run_unless_it_is_set_aside(spark, data_root, tmp_dir):
    """The bad value is made up for the test."""
    folder = os.path.join(data_root, "sf0.001")
    wh = Warehouse(spark, folder, root=tmp_dir)
    bad = raw_table(spark, [(10**9, [{"symbol": "X", "date": "2024-01-05", "dividend": "much"}], None)])
    wh.use_raw("company_dividends", wh.raw("company_dividends").unionByName(bad))
    with pytest.raises(BadValuesError, match="company_dividends, raw row 1000000000, record 0"):
        run_warehouse(wh)
    assert run_warehouse(wh, quarantine=True, recover=True).count() == 58

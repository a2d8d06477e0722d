"""Completing facts and setting bad records aside, on made-up raw rows and on the small tables."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import raw_table
from tickvault.operators.quarantine import bad_rows, good_rows, store_sorted_out, value_counts
from tickvault.operators.specs import SPECS
from tickvault.operators.staging import stage
from tickvault.operators.storage import append_missing
from tickvault.plans.mart_jobs import FACT_FEEDS
from tickvault.plans.quarantine_jobs import quarantine_feeds, stage_with_quarantine
from tickvault.plans.recovery_jobs import complete_fact, recover_missed_fact_rows
from tickvault.plans.warehouse import Warehouse
from tickvault.sources.raw import RAW_FEEDS

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def bag(frame, *without):
    return Counter(tuple(r) for r in frame.drop(*without).collect())


def test_missing_rows_are_appended_as_often_as_they_are_missing(spark, tmp_dir):
    frame = lambda rows, step: spark.createDataFrame(rows, "k int, v string").withColumn("step", F.lit(step))
    path = f"{tmp_dir}/t"
    frame([(1, "a"), (2, None), (9, "old")], 1).write.parquet(path)
    full = frame([(1, "a"), (1, "a"), (1, "a"), (2, None), (None, None)], 2)
    for _ in range(2):
        append_missing(spark, full, path, {"step": F.lit(2)})
        assert bag(spark.read.parquet(path)) == {(1, "a", 1): 1, (2, None, 1): 1, (9, "old", 1): 1, (1, "a", 2): 2, (None, None, 2): 1}


def test_recovered_facts_equal_a_full_build(spark, data_root, tmp_dir):
    folder = f"{data_root}/sf0.01"
    report = recover_missed_fact_rows(spark, folder, root=tmp_dir).collect()
    wh = Warehouse(spark, folder, root=tmp_dir)
    assert len({(r.table_name, r.ingestion_ts) for r in report}) == len(report)
    for name in FACT_FEEDS:
        stored = spark.read.parquet(wh.path("marts", name))
        assert bag(stored, "created_at") == bag(wh.fact(name), "created_at")
        mine = [r for r in report if r.table_name == name]
        per_load = Counter(r.ingestion_ts for r in stored.collect())
        assert {r.ingestion_ts: r.run1_rows + r.run2_rows + r.recovered_rows for r in mine} == per_load
        assert complete_fact(wh, name).count() == stored.count()
    assert sum(r.recovered_rows for r in report) > 0 and sum(r.run2_rows for r in report) > 0
    newest_first_run = {n: max(r.ingestion_ts for r in report if r.table_name == n and r.run1_rows) for n in FACT_FEEDS}
    assert all(not r.run2_rows or r.ingestion_ts > newest_first_run[r.table_name] for r in report)


def test_records_with_bad_values_are_set_aside_whole(spark, tmp_dir):
    """The bad values are made up for the test."""
    rows = [
        (1, [{"symbol": "A", "price": "1.5", "fullTimeEmployees": " 4.0 "}, 5, {"symbol": "B", "price": "cheap", "fullTimeEmployees": "4.5"}], T1),
        (2, [{"symbol": "C", "price": 2, "isFund": "perhaps", "companyName": ""}, {"price": "x"}, {"symbol": "D", "marketCap": "2e0", "fullTimeEmployees": "  "}], T2),
    ]
    spec, path = SPECS["company_profile"], f"{tmp_dir}/records"
    store_sorted_out(spark, raw_table(spark, rows[:1]), spec, path)
    for _ in range(2):  # the second call finds nothing new
        table = store_sorted_out(spark, raw_table(spark, rows), spec, path)
    assert table.count() == 6
    assert {(r.raw_id, r.pos, tuple(r.bad_columns)) for r in bad_rows(table, "company_profile").collect()} == {
        (1, 2, ("stock_price", "full_time_employees")), (2, 0, ("is_fund",)), (2, 1, ("stock_price",)),
    }
    good = good_rows(table, spec).drop("raw_id", "pos")
    fine = raw_table(spark, [(1, [rows[0][1][0]], T1), (2, [rows[1][1][2]], T2)])
    assert good.schema == stage(fine, spec).schema and bag(good) == bag(stage(fine, spec))
    counts = {r.column_name: (r.filled, r.bad_values, r.first_bad_id) for r in value_counts(table, "company_profile").collect()}
    assert counts["symbol"] == (4, 0, None) and counts["stock_price"] == (4, 2, 1) and counts["is_fund"] == (1, 1, 2)
    assert counts["full_time_employees"] == (2, 1, 1) and counts["company_name"] == (0, 0, None) and counts["market_cap"] == (1, 0, None)


def test_views_equal_plain_staging_when_nothing_is_bad(spark, data_root, tmp_dir):
    folder = f"{data_root}/sf0.001"
    report = stage_with_quarantine(spark, folder, root=tmp_dir).collect()
    plain = Warehouse(spark, folder)
    assert {r.feed for r in report} == set(RAW_FEEDS) and sum(r.bad_values for r in report) == 0
    assert not any(r.column_name in ("date_key", "quarter", "source", "ingestion_ts") for r in report)
    for feed in RAW_FEEDS:
        assert bag(spark.table(SPECS[feed].view)) == bag(plain.staged(feed))
    filled = {(r.feed, r.column_name): r.filled for r in report}
    quotes = plain.raw("stock_quotes").select(F.explode(F.from_json("json_list", "array<map<string,string>>")).alias("m"))
    assert filled["stock_quotes", "stock_price"] == quotes.where("m['price'] <> ''").count()


def test_marts_use_the_good_records(spark, tmp_dir, data_root):
    """The bad price is made up for the test."""
    wh = Warehouse(spark, f"{data_root}/sf0.001", root=tmp_dir)
    bad = raw_table(spark, [(10**6, [{"symbol": "NEW", "date": "2024-01-05", "dividend": "much"}, {"symbol": "NEW", "date": "2024-01-06", "dividend": 1}], T2)])
    wh.use_raw("company_dividends", wh.raw("company_dividends").unionByName(bad))
    before = wh.raw("company_dividends").count()
    quarantine_feeds(wh)
    assert before and wh.staged("company_dividends").where("symbol = 'NEW'").count() == 1
    assert spark.read.parquet(wh.path("staging", "quarantine")).select("feed", "bad_columns").collect() == [("company_dividends", ["dividend"])]

"""Stored marts behind questions, contracts over data, live fetching and latest-only loads.

All records and responses here are made up for the tests.
"""

import datetime as dt
import json
import os
import re
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import raw_table, rows_of
from tickvault.operators.staging import misfit_counts, stage
from tickvault.plans import analytics_jobs as A
from tickvault.plans import mart_jobs as MJ
from tickvault.plans import staging_jobs as S
from tickvault.plans.warehouse import Warehouse
from tickvault.sources.raw import RAW_FEEDS, read_raw

TS = dt.datetime(2024, 3, 1)


def keys_read(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return set(re.findall(r'\$\["(\w+)"\]', plan))


def test_questions_extract_only_their_keys(spark, sf001):
    margins = keys_read(A.company_quarterly_margins(spark, sf001))
    assert {"revenue", "grossProfit", "companyName"} <= margins and len(margins) <= 14
    returns = keys_read(A.daily_price_returns(spark, sf001))
    assert "price" in returns and len(returns) <= 8


def test_second_question_reads_stored_marts(spark, data_root, tmp_dir):
    folder = os.path.join(data_root, "sf0.001")
    fresh = rows_of(A.company_quarterly_margins(spark, folder))
    first = A.company_quarterly_margins(spark, folder, root=tmp_dir)
    again = A.revenue_growth_yoy(spark, folder, root=tmp_dir)
    assert rows_of(first) == fresh
    assert not keys_read(again) and "json_list" not in again._jdf.queryExecution().optimizedPlan().toString()
    assert rows_of(again) == rows_of(A.revenue_growth_yoy(spark, folder))


def test_misfits_are_counted_and_lenient_staging_keeps_the_row(spark):
    raw = raw_table(spark, [(1, [
        {"symbol": "A", "date": "2024-01-02", "numerator": "4.0", "denominator": 1},
        {"symbol": "B", "date": "2024-01-02", "numerator": 1.5, "denominator": 1},
        {"symbol": "C", "date": "2024-01-03", "numerator": 3, "denominator": "many"},
    ], TS)])
    found = {r.column_name: (r.misfits, r.example) for r in misfit_counts(raw, "stock_splits").collect()}
    assert found["numerator"] == (1, "1.5") and found["denominator"] == (1, "many") and found["date"] == (0, None)
    rows = {r.symbol: (r.numerator, r.denominator) for r in stage(raw, "stock_splits", lenient=True).collect()}
    assert rows == {"A": (4, 1), "B": (None, 1), "C": (3, None)}
    with pytest.raises(Exception):
        stage(raw, "stock_splits").collect()


def test_contract_check_reports_a_wrong_type_and_a_bad_value(spark, data_root, tmp_dir):
    for feed in RAW_FEEDS:
        rows = read_raw(spark, os.path.join(data_root, "odd"), feed).limit(3)
        if feed == "shares_float":
            rows = rows.withColumn("source", F.lit(7))
        if feed == "company_dividends":
            rows = raw_table(spark, [(1, [{"symbol": "A", "date": "2024-01-02", "dividend": "soon"}], TS)])
        rows.write.parquet(f"{tmp_dir}/{feed}.parquet")
    view = "stg_stock_splits"
    report = S.staging_contract_check(spark, tmp_dir, {view: "symbol string, date date, date_key bigint, numerator int, "
                                                             "denominator int, source string, ingestion_ts timestamp_ntz"})
    bad = {(r.table_name, r.column_name): r.status for r in report.where("status <> 'ok'").collect()}
    assert bad == {("shares_float", "source"): "type", (view, "date_key"): "type",
                   ("stg_company_dividends", "dividend"): "values"}


class CountingTransport:
    """Answers every call with one record and leaves a file for it."""

    def __init__(self, folder):
        self.folder = folder

    def get(self, url):
        open(os.path.join(self.folder, uuid.uuid4().hex), "w").close()
        return 200, json.dumps([{"symbol": "A", "date": "2024-01-02"}]), None


@pytest.mark.parametrize("name", ["fact_dividends", "fact_earnings", "fact_splits", "fact_balance_sheet", "fact_cash_flow"])
def test_latest_loads_keep_one_row_per_key(spark, sf001, tmp_dir, name):
    wh = Warehouse(spark, sf001, root=tmp_dir)
    raw = wh.raw(MJ.FACT_FEEDS[name])
    MJ.load_fact_latest(wh, name, raw.where(F.col("ingestion_ts") < "2023-01-01"))
    out = MJ.load_fact_latest(wh, name)
    keys = list(MJ.LATEST_KEYS[name])
    newest = wh.fact(name)
    if name in MJ.STATEMENT_FACTS:
        newest = newest.where("year IS NOT NULL AND quarter IS NOT NULL")
    newest = newest.groupBy(*keys).agg(F.max("ingestion_ts").alias("ingestion_ts"))
    assert out.count() > 0
    assert rows_of(out.select(*keys, "ingestion_ts")) == rows_of(newest)


def test_event_feeds_from_written_records(spark):
    dividend = {"symbol": "A", "date": "2024-01-05", "declarationDate": "2024-01-01", "recordDate": "2024-01-06",
                "paymentDate": "2024-02-01", "dividend": 0.25, "adjDividend": "0.125", "yield": 1.5, "frequency": "Quarterly"}
    row = stage(raw_table(spark, [(1, [dividend], TS)]), "company_dividends").first()
    assert (row.date_key, row.declaration_date, row.record_date, row.payment_date) == (
        20240105, dt.date(2024, 1, 1), dt.date(2024, 1, 6), dt.date(2024, 2, 1))
    assert (row.dividend, row.adj_dividend, row["yield"], row.frequency) == (
        Decimal("0.25"), Decimal("0.125"), Decimal("1.5"), "Quarterly")
    report = {"symbol": "A", "date": "2024-01-05", "epsActual": 1.5, "epsEstimated": 1.25, "revenueActual": 100,
              "revenueEstimated": 90, "lastUpdated": "2024-01-07"}
    row = stage(raw_table(spark, [(1, [report], TS)]), "earnings_reports").first()
    assert (row.eps_actual, row.eps_estimated, row.revenue_actual, row.revenue_estimated, row.last_updated) == (
        Decimal("1.5"), Decimal("1.25"), 100, 90, dt.date(2024, 1, 7))
    shares = {"symbol": "A", "date": "2024-01-05 10:00:00", "freeFloat": 50.5, "floatShares": 10, "outstandingShares": 20}
    row = stage(raw_table(spark, [(1, [shares], TS)]), "shares_float").first()
    assert (row.date_key, row.free_float_pct, row.float_shares, row.outstanding_shares) == (20240105, Decimal("50.5"), 10, 20)


def test_freshness_limit_is_eighteen_hours(spark, tmp_dir):
    for feed in RAW_FEEDS:
        raw_table(spark, [(1, [], TS)]).write.parquet(f"{tmp_dir}/{feed}.parquet")

    def grade(after):
        return {r.feed: r.status for r in S.source_freshness(spark, tmp_dir, as_of=TS + after).collect()}["stock_quotes"]

    assert grade(dt.timedelta(hours=18)) == "pass"
    assert grade(dt.timedelta(hours=18, seconds=1)) == "warn"
    assert grade(dt.timedelta(hours=24, seconds=1)) == "error"

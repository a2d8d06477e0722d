"""Record explode, typed projection and staging filters on small made-up raw rows."""

import datetime as dt
from decimal import Decimal

import pytest

from tickvault.operators.specs import SPECS
from tickvault.operators.staging import ContractError, enforce_contract, stage
from tickvault.sources.raw import explode_records

from tests.helpers import raw_table

TS = dt.datetime(2024, 6, 3, 11, 0)


def test_explode_empty_scalars_and_nulls(spark):
    raw = raw_table(spark, [(1, "[]", TS), (2, '[{"symbol": "AAA"}, 5, null]', TS)])
    rows = explode_records(raw).collect()
    assert [(r.raw_id, r.pos) for r in rows] == [(2, 0), (2, 1), (2, 2)]


@pytest.mark.parametrize("text", ['{"a": 1}', "null", "5"])
def test_explode_rejects_non_arrays(spark, text):
    raw = raw_table(spark, [(1, text, TS)])
    with pytest.raises(Exception):
        explode_records(raw).collect()


def test_quote_staging_odd_records(spark):
    # made-up quote records: blank, missing and wrong-case keys, quoted and exponent numbers, a repeated key
    recs = [
        {"symbol": "AAA", "price": "12.345", "volume": 2.5, "marketCap": "1.2e3", "timestamp": 1700006399.9},
        {"Symbol": "BBB", "price": 1, "timestamp": 1700006400},
        {"symbol": "", "price": 1, "timestamp": 1700006400},
        {"symbol": "CCC", "price": 1, "timestamp": ""},
        5,
    ]
    text = '[{"symbol": "DDD", "price": 1, "price": 2.5, "timestamp": "1700006400"}, ' + \
        ", ".join(__import__("json").dumps(r) for r in recs) + "]"
    df = stage(raw_table(spark, [(7, text, TS)]), "stock_quotes")
    rows = {r.symbol: r for r in df.collect()}
    assert set(rows) == {"AAA", "DDD"}
    assert rows["DDD"].stock_price == Decimal("2.50")
    assert rows["AAA"].stock_price == Decimal("12.35")
    assert rows["AAA"].trading_volume == 3
    assert rows["AAA"].market_cap == 1200
    assert rows["AAA"].date_key == 20231114
    assert rows["DDD"].date_key == 20231115
    assert rows["AAA"].source == "test-feed" and rows["AAA"].ingestion_ts == TS


def test_profile_employees_and_flags(spark):
    recs = [
        {"symbol": "AAA", "fullTimeEmployees": " 120 ", "isEtf": "true", "isFund": False, "currency": "ABCDEFG"},
        {"symbol": "BBB", "fullTimeEmployees": "  ", "isEtf": True},
    ]
    rows = {r.symbol: r for r in stage(raw_table(spark, [(1, recs, TS)]), "company_profile").collect()}
    assert rows["AAA"].full_time_employees == 120
    assert rows["BBB"].full_time_employees is None
    assert rows["AAA"].is_etf is True and rows["AAA"].is_fund is False
    assert rows["AAA"].reported_currency == "ABCDE"


def test_statement_filter_keeps_dated_or_quartered_rows(spark):
    recs = [
        {"date": "2024-03-31"},
        {"period": "Q1", "symbol": "AAA"},
        {"period": "Q1"},
        {"symbol": "AAA"},
        {"period": "FY", "symbol": "AAA", "date": "", "revenue": "10"},
    ]
    rows = stage(raw_table(spark, [(1, recs, TS)]), "income_stmt").collect()
    assert len(rows) == 2
    assert {(r.symbol, r.quarter, r.date_key) for r in rows} == {(None, None, 20240331), ("AAA", 1, None)}


def test_price_change_date_comes_from_load_time(spark):
    rows = stage(raw_table(spark, [(1, [{"symbol": "AAA", "1D": "1.5"}], TS)]), "price_changes").collect()
    assert rows[0].date_key == 20240603 and rows[0].change_pct_on_1d == Decimal("1.500000")


def test_split_fraction_fails(spark):
    raw = raw_table(spark, [(1, [{"symbol": "AAA", "date": "2024-01-02", "numerator": 1.5, "denominator": 1}], TS)])
    with pytest.raises(Exception):
        stage(raw, "stock_splits").collect()


def test_contracts_hold_and_catch_drift(spark):
    raw = raw_table(spark, [(1, "[]", TS)])
    for feed, spec in SPECS.items():
        df = stage(raw, spec)
        enforce_contract(df, spec)
        assert df.columns == spec.columns
    df = stage(raw, "stock_splits").withColumnRenamed("numerator", "num")
    with pytest.raises(ContractError):
        enforce_contract(df, "stock_splits")
    df = stage(raw, "stock_splits").withColumn("numerator", __import__("pyspark.sql.functions", fromlist=["col"]).col("numerator").cast("bigint"))
    with pytest.raises(ContractError):
        enforce_contract(df, "stock_splits")


def test_all_feeds_stage_on_odd_tables(spark, data_root):
    from tickvault.sources.raw import read_raw

    odd = f"{data_root}/odd"
    for feed, spec in SPECS.items():
        df = enforce_contract(stage(read_raw(spark, odd, feed), spec), spec)
        assert df.count() >= 0

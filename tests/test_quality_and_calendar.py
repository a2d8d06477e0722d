"""The 58 warehouse tests catch planted faults; the calendar's edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickvault.operators import quality as Q
from tickvault.sources.calendar import build_calendar, calendar_seed_roundtrip, stage_calendar


def test_suite_has_58_tests_by_kind():
    kinds = {}
    for t in Q.WAREHOUSE_TESTS:
        kinds[t.kind] = kinds.get(t.kind, 0) + 1
    assert kinds == {"not_null": 29, "unique": 2, "unique_combination": 7, "accepted_values": 6, "relationships": 14}
    assert len({t.name for t in Q.WAREHOUSE_TESTS}) == 58


def test_checks_find_planted_faults(spark):
    df = spark.createDataFrame(
        [(1, 1, 2024), (1, 1, 2024), (2, None, 2024), (3, 5, None)], "id int, quarter int, year int"
    )
    assert Q.check_not_null(df, "quarter").count() == 1
    assert Q.check_unique(df, "id").count() == 1
    assert Q.check_unique_combination(df, ["id", "quarter"]).count() == 1
    bad = Q.check_accepted_values(df, "quarter", (1, 2, 3, 4)).collect()
    assert [(r.quarter, r.n_records) for r in bad] == [(5, 1)]
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    assert [r.id for r in Q.check_relationships(df, "id", parent, "id").collect()] == [3]
    pk = Q.check_primary_key(df, ["id", "year"]).first()
    assert (pk.row_count, pk.null_keys, pk.duplicate_keys, pk.duplicate_rows) == (4, 1, 1, 2)


def test_calendar_2024(spark, tmp_dir):
    cal = stage_calendar(calendar_seed_roundtrip(build_calendar(spark, "2024-01-01", "2024-12-31"), f"{tmp_dir}/seed"))
    rows = {r.date_key: r for r in cal.collect()}
    assert len(rows) == 366
    assert rows[20240229].day_of_week == 4 and not rows[20240229].is_weekend
    assert rows[20240106].day_of_week == 6 and rows[20240106].is_weekend
    assert rows[20241231].quarter == 4 and rows[20240401].quarter == 2
    assert cal.columns == ["date_key", "date", "month", "year", "quarter", "day_of_week", "is_weekend"]


def test_calendar_rejects_reversed_span(spark):
    with pytest.raises(ValueError):
        build_calendar(spark, dt.date(2024, 2, 1), dt.date(2024, 1, 1))

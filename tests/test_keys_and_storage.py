"""Company ids, load-time appends, merges and schema guards, over several runs."""

import datetime as dt
import random
import string

import pytest
from pyspark.sql import functions as F

from tickvault.operators.keys import MapRebuildRefused, dense_ids, write_extended_map, write_new_map
from tickvault.operators.storage import (
    MergeConflictError,
    SchemaDriftError,
    append_incremental,
    merge_upsert,
)


def profile(spark, symbols):
    return spark.createDataFrame([(s,) for s in symbols], "symbol string")


def test_dense_ids_match_sorted_order(spark):
    rng = random.Random(3)
    symbols = {"".join(rng.choice(string.ascii_letters + " ._-") for _ in range(rng.randint(1, 6))) for _ in range(500)}
    df = dense_ids(profile(spark, sorted(symbols, reverse=True)), partitions=7)
    got = {r.symbol: r.company_id for r in df.collect()}
    expected = {s: i + 1 for i, s in enumerate(sorted(symbols, key=lambda s: s.encode("utf-8")))}
    assert got == expected


def test_stable_ids_over_two_loads(spark, tmp_dir):
    path = f"{tmp_dir}/map"
    write_new_map(spark, profile(spark, ["BBB", "DDD"]), path)
    extended = write_extended_map(spark, profile(spark, ["AAA", "BBB", "CCC", None]), path)
    assert {r.symbol: r.company_id for r in extended.collect()} == {"BBB": 1, "DDD": 2, "AAA": 3, "CCC": 4}
    again = write_extended_map(spark, profile(spark, ["AAA", "CCC"]), path)
    assert again.count() == 4
    with pytest.raises(MapRebuildRefused):
        write_new_map(spark, profile(spark, ["ZZZ"]), path)


def test_empty_map_counts_as_first_run(spark, tmp_dir):
    path = f"{tmp_dir}/map"
    spark.createDataFrame([], "company_id int, symbol string, created_at timestamp").write.parquet(path)
    out = write_extended_map(spark, profile(spark, ["b", "a"]), path)
    assert {r.symbol: r.company_id for r in out.collect()} == {"a": 1, "b": 2}


def batches(spark, rows):
    return spark.createDataFrame(rows, "id int, v string, ingestion_ts timestamp_ntz")


T1, T2, T3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))


def test_append_above_mark_and_rerun(spark, tmp_dir):
    path = f"{tmp_dir}/fact"
    append_incremental(spark, batches(spark, [(1, "a", T1), (2, "b", T2)]), path)
    append_incremental(spark, batches(spark, [(1, "a", T1), (2, "b", T2), (3, "c", T2), (4, "d", T3)]), path)
    got = sorted((r.id, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (2, "b"), (4, "d")]
    append_incremental(spark, batches(spark, [(4, "d", T3)]), path)
    assert spark.read.parquet(path).count() == 3


def test_append_into_empty_target_loads_all(spark, tmp_dir):
    path = f"{tmp_dir}/fact"
    batches(spark, []).write.parquet(path)
    append_incremental(spark, batches(spark, [(1, "a", T1)]), path)
    assert spark.read.parquet(path).count() == 1


def test_schema_drift_is_refused(spark, tmp_dir):
    path = f"{tmp_dir}/fact"
    append_incremental(spark, batches(spark, [(1, "a", T1)]), path)
    for drifted in (
        batches(spark, [(2, "b", T2)]).withColumn("extra", F.lit(1)),
        batches(spark, [(2, "b", T2)]).drop("v"),
        batches(spark, [(2, "b", T2)]).withColumn("id", F.col("id").cast("bigint")),
    ):
        with pytest.raises(SchemaDriftError):
            append_incremental(spark, drifted, path)
    assert spark.read.parquet(path).count() == 1


def quotes(spark, rows):
    from decimal import Decimal

    rows = [(i, d, None if p is None else Decimal(p), v) for i, d, p, v in rows]
    return spark.createDataFrame(rows, "id int, date_key int, stock_price decimal(20,2), volume bigint")


def test_merge_updates_inserts_and_keeps(spark, tmp_dir):
    path = f"{tmp_dir}/q"
    keys = ["id", "date_key", "stock_price"]
    merge_upsert(spark, quotes(spark, [(1, 20240101, 10, 100), (1, 20240102, None, 5), (2, 20240103, 7, 1)]), path,
                 keys, "date_key")
    merge_upsert(spark, quotes(spark, [(1, 20240101, 10, 200), (1, 20240101, 11, 300), (1, 20240102, None, 6)]), path,
                 keys, "date_key")
    got = sorted((r.id, r.date_key, None if r.stock_price is None else float(r.stock_price), r.volume)
                 for r in spark.read.parquet(path).collect())
    assert got == [
        (1, 20240101, 10.0, 200),
        (1, 20240101, 11.0, 300),
        (1, 20240102, None, 5),
        (1, 20240102, None, 6),
        (2, 20240103, 7.0, 1),
    ]


def test_merge_conflict_leaves_target_unchanged(spark, tmp_dir):
    path = f"{tmp_dir}/q"
    keys = ["id", "date_key", "stock_price"]
    merge_upsert(spark, quotes(spark, [(1, 20240101, 10, 100)]), path, keys, "date_key")
    with pytest.raises(MergeConflictError):
        merge_upsert(spark, quotes(spark, [(1, 20240101, 10, 1), (1, 20240101, 10, 2)]), path, keys, "date_key")
    assert [r.volume for r in spark.read.parquet(path).collect()] == [100]

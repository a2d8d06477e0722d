"""Streams over raw folders that grow in two steps end equal to the batch builds, and restart safely."""

import os

import pytest
from pyspark.sql import functions as F

from tickvault.operators import marts as M
from tickvault.operators.staging import stage
from tickvault.plans.warehouse import Warehouse
from tickvault.sources.raw import read_raw
from tickvault.streaming import streams as S

from tests.helpers import rows_of


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def split_raw(spark, src_dir, feed, out_dir):
    """Write the lower and upper half (by id) of a raw table as two separate files; return the folder."""
    raw = read_raw(spark, src_dir, feed)
    ids = sorted(r.id for r in raw.select("id").collect())
    mid = ids[len(ids) // 2]
    folder = os.path.join(out_dir, feed)
    halves = [raw.where(F.col("id") < mid), raw.where(F.col("id") >= mid)]
    return folder, halves


def land_half(half, folder, i):
    half.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder + "_parts", f"part{i}"))
    os.makedirs(folder, exist_ok=True)
    src = os.path.join(folder + "_parts", f"part{i}")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(folder, f"{i}-{name}"))


def without(df, *cols):
    return df.drop(*cols)


def test_stream_append_fact_restarts_without_loss_or_repeats(spark, sf0001, tmp_dir):
    wh = Warehouse(spark, sf0001, root=tmp_dir)
    ids = wh.ids()
    folder, halves = split_raw(spark, sf0001, "earnings_reports", tmp_dir)
    target, ckpt = os.path.join(tmp_dir, "fact"), os.path.join(tmp_dir, "ckpt")
    land_half(halves[0], folder, 0)
    S.stream_append_fact(S.raw_stream(spark, folder), ids, target, ckpt)
    first = spark.read.parquet(target).count()
    land_half(halves[1], folder, 1)
    S.stream_append_fact(S.raw_stream(spark, folder), ids, target, ckpt)
    S.stream_append_fact(S.raw_stream(spark, folder), ids, target, ckpt)
    batch = M.fact_earnings(stage(read_raw(spark, sf0001, "earnings_reports"), "earnings_reports"), ids)
    streamed = spark.read.parquet(target)
    assert 0 < first <= streamed.count()
    assert rows_of(without(streamed, "created_at")) == rows_of(without(batch, "created_at"))


def test_stream_quote_dedup_equals_batch(spark, sf0001, tmp_dir):
    folder, halves = split_raw(spark, sf0001, "stock_quotes", tmp_dir)
    target, volume, ckpt = (os.path.join(tmp_dir, n) for n in ("dedup", "volume", "ckpt"))
    for i, half in enumerate(halves):
        land_half(half, folder, i)
        S.stream_quote_dedup(S.raw_stream(spark, folder), target, ckpt, volume_target=volume)
    batch_first = S.first_quotes(S.quote_instants(read_raw(spark, sf0001, "stock_quotes")))
    assert rows_of(S.read_dedup(spark, target)) == rows_of(batch_first.select(*S.DEDUP_COLUMNS))
    batch_volume = S.daily_exchange_volume(batch_first).select(*S.VOLUME_COLUMNS)
    assert rows_of(S.read_volume(spark, volume)) == rows_of(batch_volume)
    copies = {(r.symbol, r.quote_ts): r.copies for r in S.read_dedup(spark, target).collect()}
    assert sum(copies.values()) == S.quote_instants(read_raw(spark, sf0001, "stock_quotes")).count()

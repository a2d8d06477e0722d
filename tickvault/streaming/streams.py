"""Structured Streaming jobs over the raw envelope tables.

Raw tables are folders of Parquet files that grow as batches land, so each
job reads them with the file stream source and processes whatever is
available (``trigger(availableNow=True)``), keeping its progress in a
checkpoint folder on shared storage.  Restarting from the same checkpoint
neither loses nor repeats rows.

* :func:`stream_append_fact` appends earnings facts through the file sink,
  whose commit log makes each batch land exactly once.
* :func:`stream_quote_dedup` keeps the first record of every quote instant
  with a stateful aggregation (state in the checkpoint) and merges the
  updated keys into a table.
* :func:`stream_exchange_daily_volume` adds, per batch, the daily volume of
  the days whose deduplicated quotes changed.
* :func:`stream_market_upsert` folds three raw streams into the latest-only
  market snapshot, recomputing only the company-days each batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions import casting as C
from tickvault.operators import marts as M
from tickvault.operators.keys import IdMap
from tickvault.operators.staging import stage
from tickvault.operators.storage import merge_upsert, read_table
from tickvault.sources.raw import RAW_SCHEMA

DEDUP_COLUMNS = ["symbol", "quote_ts", "date_key", "stock_price", "trading_volume", "ingestion_ts", "copies"]
VOLUME_COLUMNS = ["exchange_code", "window_start", "quotes", "symbols", "volume"]
DEDUP_SCHEMA = ("symbol string, quote_ts timestamp_ntz, date_key int, stock_price decimal(20,2), "
                "trading_volume bigint, ingestion_ts timestamp_ntz, copies bigint")
VOLUME_SCHEMA = "exchange_code string, window_start timestamp_ntz, quotes bigint, symbols bigint, volume bigint"


def raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw envelope table read as a stream of new files.

    The path is matched as a glob prefix, so a table stored as one Parquet
    file and a table stored as a folder of files both stream.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path.rstrip("/") + "*")


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_append_fact(raw: DataFrame, ids: IdMap, target: str, checkpoint: str, run_ts=None) -> None:
    """Append the earnings facts of every new raw row to ``target`` exactly once (file sink)."""
    facts = M.fact_earnings(stage(raw, "earnings_reports"), ids, run_ts)
    query = (
        facts.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)


def quote_instants(raw: DataFrame) -> DataFrame:
    """Staged quotes with their exact quote time stamp and lineage; NULL symbol or time dropped."""
    staged = stage(raw, "stock_quotes", lineage=True,
                   extra={"quote_ts": lambda elem: C.epoch_to_timestamp(C.blank_to_null(C.json_text(elem, "timestamp")))})
    return staged.where(F.col("symbol").isNotNull() & F.col("quote_ts").isNotNull())


def first_quotes(instants: DataFrame) -> DataFrame:
    """One row per (symbol, quote_ts): the values of its first record and the number of copies."""
    first = F.min_by(
        F.struct("date_key", "stock_price", "trading_volume", "ingestion_ts", "exchange_code"),
        F.struct("raw_id", "pos"),
    )
    return instants.groupBy("symbol", "quote_ts").agg(first.alias("_v"), F.count(F.lit(1)).alias("copies")).select(
        "symbol", "quote_ts", "_v.date_key", "_v.stock_price", "_v.trading_volume", "_v.ingestion_ts",
        "_v.exchange_code", "copies",
    )


def daily_exchange_volume(dedup: DataFrame) -> DataFrame:
    """Per exchange and UTC day of the quote: quotes, distinct symbols and summed volume."""
    day = F.date_trunc("day", F.col("quote_ts")).cast("timestamp_ntz")
    return dedup.groupBy("exchange_code", day.alias("window_start")).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.countDistinct("symbol").alias("symbols"),
        F.sum("trading_volume").alias("volume"),
    ).withColumn("date_key", C.date_key(F.to_date("window_start")))


def stream_quote_dedup(raw: DataFrame, target: str, checkpoint: str, volume_target: str | None = None) -> None:
    """Deduplicate a raw quote stream into ``target``; optionally keep daily exchange volume too.

    The aggregation's state (first record and copy count per key) lives in
    the checkpoint; every batch emits the keys it changed (update mode),
    which are merged into the table by key, so replaying a batch is
    harmless.  With ``volume_target``, the days a batch touched are
    re-aggregated from the deduplicated table and merged in as well.
    """
    updates = first_quotes(quote_instants(raw))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            merge_upsert(spark, batch, target, keys=["symbol", "quote_ts", "date_key"], partition_col="date_key",
                         sort_by=["symbol", "quote_ts"])
            if volume_target is None:
                return
            days = [r["date_key"] for r in batch.select("date_key").distinct().collect()]
            dedup = spark.read.parquet(target).where(F.col("date_key").isin(days))
            merge_upsert(spark, daily_exchange_volume(dedup), volume_target,
                         keys=["exchange_code", "window_start", "date_key"], partition_col="date_key",
                         null_safe=True, sort_by=["exchange_code"])
        finally:
            batch.unpersist()

    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)


def read_dedup(spark: SparkSession, target: str) -> DataFrame:
    """The deduplicated quotes (empty when the stream has produced none)."""
    df = read_table(spark, target)
    if df is None:
        return spark.createDataFrame([], DEDUP_SCHEMA)
    return df.withColumn("date_key", F.col("date_key").cast("int")).select(*DEDUP_COLUMNS)


def read_volume(spark: SparkSession, target: str) -> DataFrame:
    """The daily exchange volume (empty when the stream has produced none)."""
    df = read_table(spark, target)
    if df is None:
        return spark.createDataFrame([], VOLUME_SCHEMA)
    return df.select(*VOLUME_COLUMNS)


def stream_market_upsert(streams: dict, state, checkpoint: str) -> None:
    """Keep the market snapshot current from three raw streams (``{feed: stream}``).

    The streams are unioned with a feed tag into one query, so batches are
    applied one at a time; each batch folds its rows into ``state`` (a
    :class:`~tickvault.plans.market_refresh.MarketState`), which recomputes
    and merges only the company-days they touch.  No stream-stream join
    state is held: the join runs over the per-feed latest tables.
    """
    tagged = None
    for feed, df in streams.items():
        part = df.withColumn("_feed", F.lit(feed))
        tagged = part if tagged is None else tagged.unionByName(part)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            feeds = [r["_feed"] for r in batch.select("_feed").distinct().collect()]
            new_raw = {f: batch.where(F.col("_feed") == f).drop("_feed") for f in feeds}
            state.apply(new_raw)
        finally:
            batch.unpersist()

    query = (
        tagged.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)

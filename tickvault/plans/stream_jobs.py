"""Streaming jobs over a folder of raw tables, each draining what is available.

The raw tables are read as file streams; checkpoints and outputs live in a
fresh warehouse folder on shared storage.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tickvault.operators.marts import FACT_EARNINGS_COLUMNS
from tickvault.plans.market_refresh import MarketState
from tickvault.plans.warehouse import Warehouse
from tickvault.sources.raw import MARKET_FEEDS, raw_path
from tickvault.streaming import streams as S


def stream_append_fact(spark, raw_dir):
    """Append earnings facts as raw earnings batches arrive; restart-safe via the checkpoint."""
    wh = Warehouse(spark, raw_dir)
    target = wh.path("marts", "fact_earnings_stream")
    S.stream_append_fact(S.raw_stream(spark, raw_path(raw_dir, "earnings_reports")), wh.ids(), target,
                         wh.path("checkpoints", "fact_earnings_stream"), wh.run_ts)
    return spark.read.parquet(target).select(*FACT_EARNINGS_COLUMNS)


def stream_quote_dedup(spark, raw_dir):
    """Each company's quote instant kept once from the quote stream, with its number of copies."""
    wh = Warehouse(spark, raw_dir)
    target = wh.path("marts", "quote_dedup")
    S.stream_quote_dedup(S.raw_stream(spark, raw_path(raw_dir, "stock_quotes")), target,
                         wh.path("checkpoints", "quote_dedup"))
    return S.read_dedup(spark, target)


def stream_exchange_daily_volume(spark, raw_dir):
    """Running daily volume and quote counts per exchange from the deduplicated quote stream."""
    wh = Warehouse(spark, raw_dir)
    target, volume = wh.path("marts", "quote_dedup"), wh.path("marts", "exchange_daily_volume")
    S.stream_quote_dedup(S.raw_stream(spark, raw_path(raw_dir, "stock_quotes")), target,
                         wh.path("checkpoints", "quote_dedup"), volume_target=volume)
    return S.read_volume(spark, volume)


def stream_market_upsert(spark, raw_dir):
    """The latest-only market snapshot kept current from three raw streams, merging touched days."""
    wh = Warehouse(spark, raw_dir)
    state = MarketState(wh, target=wh.path("marts", "fact_market_quotes_stream"))
    streams = {feed: S.raw_stream(spark, raw_path(raw_dir, feed)) for feed in MARKET_FEEDS}
    S.stream_market_upsert(streams, state, wh.path("checkpoints", "fact_market_quotes_stream"))
    return state.snapshot()

"""The ten raw envelope tables and the record explode that every staging view starts from.

A raw row holds one API response (or a chunk of one) as a JSON array in
``json_list``, plus a constant ``source`` label and the run's ``ingestion_ts``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw tables in a fixed order, with the API endpoint that fills each one.
RAW_FEEDS = (
    "company_profile",
    "stock_quotes",
    "price_changes",
    "shares_float",
    "income_stmt",
    "balance_sheet_stmt",
    "cash_flow_stmt",
    "company_dividends",
    "earnings_reports",
    "stock_splits",
)

MARKET_FEEDS = ("stock_quotes", "price_changes", "shares_float")

RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("json_list", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("ingestion_ts", T.TimestampNTZType(), True),
    ]
)


def raw_path(base_dir: str, feed: str) -> str:
    """Location of a raw table below a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{feed}.parquet"


def read_raw(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """Scan one raw table with its fixed envelope schema (no inference)."""
    if feed not in RAW_FEEDS:
        raise ValueError(f"unknown raw feed {feed!r}")
    return spark.read.schema(RAW_SCHEMA).parquet(raw_path(base_dir, feed))


def as_array(variant_col: str = "_doc"):
    """A parsed document as ``array<variant>``; anything but a JSON array fails the job.

    Objects and scalars fail inside the cast; a top-level JSON ``null`` would
    cast to NULL silently, so it is turned into an explicit error.
    """
    doc = F.col(variant_col)
    return F.when(
        F.is_variant_null(doc),
        F.raise_error(F.lit("json_list is JSON null, not an array")),
    ).otherwise(doc.cast("array<variant>"))


def with_parsed(raw: DataFrame, keep=()) -> DataFrame:
    """Parse ``json_list`` once into a variant column ``_doc``.

    The parse sits in its own projection, referenced twice downstream; the
    optimizer does not inline an expensive expression into two places, so
    each document is parsed exactly once.
    """
    return raw.select(*keep, F.parse_json(F.col("json_list")).alias("_doc"))


def explode_records(raw: DataFrame) -> DataFrame:
    """One row per array element: ``raw_id, pos, elem, source, ingestion_ts``.

    ``[]`` gives no rows; scalar and null elements are kept (their fields read
    as NULL).  ``raw_id`` and the 0-based ``pos`` identify the record, which
    the latest-load rules use to order loads that share a time stamp.
    """
    parsed = with_parsed(raw, keep=(F.col("id").alias("raw_id"), F.col("source"), F.col("ingestion_ts")))
    return parsed.select("raw_id", "source", "ingestion_ts", F.posexplode(as_array()).alias("pos", "elem"))


def explode_all_feeds(raws: dict) -> DataFrame:
    """All raw tables flattened into ``feed, raw_id, pos, element, source, ingestion_ts``.

    ``element`` is the record re-serialised as JSON; on a repeated key the
    last occurrence wins.
    """
    parts = [
        explode_records(raws[feed]).select(
            F.lit(feed).alias("feed"),
            "raw_id",
            F.col("pos").cast("int").alias("pos"),
            F.to_json("elem").alias("element"),
            "source",
            "ingestion_ts",
        )
        for feed in RAW_FEEDS
        if feed in raws
    ]
    return reduce(DataFrame.unionByName, parts)


def with_array_length(raw: DataFrame, keep: list) -> DataFrame:
    """The ``keep`` columns plus ``records``, the length of the JSON array (scalars included)."""
    return with_parsed(raw, keep=keep).select(*keep, F.size(as_array()).alias("records"))

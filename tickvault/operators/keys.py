"""Company ids: a persistent, append-only map from symbol to a dense integer id.

Ids follow the symbols' UTF-8 byte order (Spark's binary string order).  The
first build numbers all symbols 1..n; later extensions give symbols not yet
in the map ``max(id) + 1, + 2, ...`` and never touch existing rows.

Numbering is distributed: symbols are range-partitioned and sorted, the
layout is pinned with a reliable checkpoint (so a lost executor recomputes
the same partitions), each row gets its index inside its partition, and a
per-partition offset table (one row per partition) is broadcast back.  No
step gathers the symbols into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.functions.casting import build_time
from tickvault.operators.storage import read_table, table_is_empty
from tickvault.session import checkpoint_root

MAP_COLUMNS = ("company_id", "symbol", "created_at")



class MapRebuildRefused(RuntimeError):
    """A full rebuild was asked for over an existing, non-empty id map."""


def distinct_symbols(staged_profile: DataFrame) -> DataFrame:
    """The company universe: distinct non-null symbols, compared exactly."""
    return staged_profile.select("symbol").where(F.col("symbol").isNotNull()).distinct()


def dense_ids(symbols: DataFrame, start: int = 0, partitions: int | None = None) -> DataFrame:
    """Number distinct ``symbol`` values start+1, start+2, ... in byte order."""
    numbered = rank_distinct(symbols, "symbol", start=start, partitions=partitions)
    return numbered.select(F.col("_rank").cast("int").alias("company_id"), "symbol")


def rank_distinct(values: DataFrame, column: str, start: int = 0, partitions: int | None = None) -> DataFrame:
    """Number distinct values of ``column`` start+1, start+2, ... in ascending order, as ``_rank``.

    Values are range-partitioned and sorted, the layout is pinned with a
    reliable checkpoint, and each partition adds the row counts of the
    partitions before it (a table with one row per partition, broadcast).
    """
    spark = values.sparkSession
    checkpoint_root(spark)
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ordered = values.select(column).repartitionByRange(n, column).sortWithinPartitions(column)
    pinned = ordered.checkpoint(eager=True)
    indexed = pinned.select(
        column,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return indexed.join(F.broadcast(offsets), "_part").select(
        (F.lit(start) + F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).alias("_rank"),
        column,
    )


def build_id_map(staged_profile: DataFrame, run_ts=None) -> DataFrame:
    """First build of the map over every staged symbol."""
    return dense_ids(distinct_symbols(staged_profile)).withColumn("created_at", build_time(run_ts))


def extend_id_map(staged_profile: DataFrame, existing: DataFrame | None, run_ts=None) -> DataFrame:
    """Rows to append for symbols not yet mapped; empty or missing map counts as max 0."""
    symbols = distinct_symbols(staged_profile)
    if table_is_empty(existing):
        start = 0
        new = symbols
    else:
        start = existing.agg(F.max("company_id")).first()[0] or 0
        new = unmapped_symbols(symbols, existing)
    return dense_ids(new, start=start).withColumn("created_at", build_time(run_ts))


def unmapped_symbols(symbols: DataFrame, id_map: DataFrame) -> DataFrame:
    """Symbols with no id yet."""
    return symbols.join(id_map.select("symbol"), "symbol", "left_anti")


def write_new_map(spark: SparkSession, staged_profile: DataFrame, path: str, run_ts=None) -> DataFrame:
    """Write the first build of the map; refuse to rebuild over a non-empty map."""
    existing = read_table(spark, path)
    if not table_is_empty(existing):
        raise MapRebuildRefused(f"id map at {path} exists and is not empty; extend it instead")
    build_id_map(staged_profile, run_ts).select(*MAP_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_extended_map(spark: SparkSession, staged_profile: DataFrame, path: str, run_ts=None) -> DataFrame:
    """Append ids for new symbols to the map at ``path`` (a first run when missing or empty)."""
    existing = read_table(spark, path)
    new_rows = extend_id_map(staged_profile, existing, run_ts).select(*MAP_COLUMNS)
    mode = "overwrite" if table_is_empty(existing) else "append"
    new_rows.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


class IdMap:
    """A stored id map."""

    def __init__(self, df: DataFrame):
        self.df = df

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``id`` (the company id) by exact symbol; unknown or NULL symbols drop out."""
        ids = self.df.select("company_id", "symbol")
        return df.join(ids, "symbol", "inner").withColumnRenamed("company_id", "id")

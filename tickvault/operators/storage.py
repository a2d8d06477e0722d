"""Table writes on plain Parquet: replace, incremental append, merge and layout.

Targets are folders of Parquet files.  ``append_incremental`` reproduces a
load-time watermark (only rows strictly newer than the target's newest
``ingestion_ts`` are appended; an empty or missing target is a first run).
``merge_upsert`` gives MERGE semantics without a table format: it rewrites
only the partitions the source touches, carrying over the target rows there
that the source does not match.  ``guard_schema`` refuses an incremental
write whose schema differs from the stored one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.storage_levels import MEMORY_AND_DISK


class SchemaDriftError(ValueError):
    """The new build's columns or types differ from the stored target's."""


class MergeConflictError(ValueError):
    """Two source rows match one target row of a merge."""


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_partitions(spark: SparkSession, path: str, column: str, values) -> DataFrame | None:
    """Only the given partitions of a table partitioned by ``column`` (None when none exists).

    The partition folders are addressed by one glob, so only they are
    listed: a daily job touching two days of a table with years of day
    folders lists two folders, not all of them.
    """
    values = sorted({str(v) for v in values if v is not None})
    if not values:
        return None
    pattern = f"{path.rstrip('/')}/{column}={{{','.join(values)}}}"
    try:
        return spark.read.option("basePath", path).parquet(pattern)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def table_is_empty(df: DataFrame | None) -> bool:
    return df is None or df.isEmpty()


def replace_table(df: DataFrame, path: str, partition_by=None, sort_by=None) -> None:
    """Rebuild a table in full."""
    writer_df = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str, sort_by) -> None:
    """Write whole partitions of a table anew; those that ``df`` has no rows for stay."""
    distributed = distribute_for_write(df, partition_col, list(sort_by))
    distributed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)


def high_water_mark(df: DataFrame | None, column: str = "ingestion_ts"):
    """Largest value of ``column``; None for a missing or empty table."""
    if df is None:
        return None
    return df.agg(F.max(column).alias("m")).first()["m"]


def _comparable(schema: T.StructType, skip=()) -> list:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields if f.name not in skip]


def guard_schema(df: DataFrame, target: DataFrame | None, skip=()) -> None:
    """Raise SchemaDriftError when ``df`` and the stored target differ in columns or types."""
    if target is None:
        return
    new, old = _comparable(df.schema, skip), _comparable(target.schema, skip)
    if sorted(new) != sorted(old):
        added = sorted(set(new) - set(old))
        dropped = sorted(set(old) - set(new))
        raise SchemaDriftError(f"schema differs from target: new {added}, missing {dropped}")


def lay_out(df: DataFrame, cluster_by) -> DataFrame:
    """Range-cluster and sort rows so Parquet min/max statistics prune lookups.

    Rows are range-partitioned on the lookup columns (AQE merges small
    ranges) and sorted inside each file, so a lookup by company id touches
    only the files whose id range covers it.
    """
    cluster_by = list(cluster_by)
    return df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)


def append_incremental(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    ts_col: str = "ingestion_ts",
    cluster_by=None,
    partition_by=None,
) -> dict:
    """Append rows newer than the target's load-time mark.

    A missing or empty target is a first run and loads everything.  Nothing
    is deduplicated.  The filter is a literal bound on ``ts_col``, which
    Catalyst pushes through joins and the record explode into the raw scan.
    """
    target = read_table(spark, path)
    if target is not None:
        guard_schema(df, target, skip=tuple(partition_by or ()))
    mark = None if table_is_empty(target) else high_water_mark(target, ts_col)
    out = df if mark is None else df.filter(F.col(ts_col) > F.lit(mark))
    # Range clustering samples its input first: keep the rows so that they are parsed once.
    rows = out.persist(MEMORY_AND_DISK) if cluster_by else out
    writer = (lay_out(rows, cluster_by) if cluster_by else rows).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(path)
    finally:
        if cluster_by:
            rows.unpersist()
    return {"mark": mark, "first_run": mark is None}


def append_missing(spark: SparkSession, df: DataFrame, path: str, stamps: dict, cluster_by=None) -> None:
    """Append the rows of a full build that the target lacks, as often as they are missing.

    Unlike a load-time mark this also finds rows that landed late or that an
    earlier run could not map.  Repeated rows are counted, so a row that the
    build has three times and the target once is appended twice, and a second
    call appends nothing.  ``stamps`` maps columns that differ between builds
    (a build time) to their value in new rows; they are not compared.
    """
    target = read_table(spark, path)
    if target is None:
        missing = df
    else:
        guard_schema(df, target)
        compared = [c for c in df.columns if c not in stamps]
        missing = df.select(*compared).exceptAll(target.select(*compared)).withColumns(stamps).select(*df.columns)
    rows = missing.persist(MEMORY_AND_DISK)
    try:
        if target is None or not rows.isEmpty():
            (lay_out(rows, cluster_by) if cluster_by else rows).write.mode("append").parquet(path)
    finally:
        rows.unpersist()


def _key_match(left: DataFrame, right: DataFrame, keys, null_safe: bool):
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k]) if null_safe else (left[k] == right[k])
        cond = term if cond is None else cond & term
    return cond


def _repeats_a_target_key(source: DataFrame, target: DataFrame, keys, null_safe: bool) -> bool:
    """Whether a key that the target holds occurs more than once in the source."""
    src = source if null_safe else source.dropna(subset=keys)
    repeated = src.groupBy(*keys).count().filter("count > 1").drop("count").alias("r")
    target = target.alias("t")
    return repeated.join(target, _key_match(repeated, target, keys, null_safe), "left_semi").limit(1).count() > 0


def merge_upsert(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys,
    partition_col: str,
    null_safe: bool = False,
    sort_by=None,
    files_per_partition: int = 1,
    unique_source: bool = False,
) -> dict:
    """MERGE ``source`` into the Parquet table at ``path`` on ``keys``.

    Matched target rows take the source row's values, unmatched source rows
    are inserted, and target rows the source does not match stay.  With
    ``null_safe=False`` a NULL key never matches (SQL equality).  Only the
    ``partition_col`` partitions that the source touches are rewritten, by
    dynamic partition overwrite: new files are written aside and swapped in
    at job commit, so the old files stay readable until every task is done
    and a failed job leaves the target as it was.  ``partition_col`` must be
    part of the key so rows never move between partitions.  When one target
    row matches two source rows the merge fails before anything is written;
    a source reduced to one row per key can skip that check with ``unique_source``.

    Rows are hash-distributed over an explicit number of writer tasks, so
    many small partitions are written in parallel; ``files_per_partition``
    spreads each partition over that many tasks (and files) for partitions
    too large for one writer.
    """
    keys = list(keys)
    if partition_col not in keys:
        raise ValueError("the partition column must be part of the merge key")
    cols = source.columns
    writer_sort = list(sort_by or keys)
    kept_source = source.select(*cols).persist(MEMORY_AND_DISK)
    source = kept_source
    touched = [r[0] for r in source.select(partition_col).distinct().collect()]
    t = read_partitions(spark, path, partition_col, touched)
    if t is None:
        merged = source
        stats = {"inserted_only": True}
    else:
        t = t.withColumn(partition_col, F.col(partition_col).cast(source.schema[partition_col].dataType)).select(*cols)
        if not unique_source and _repeats_a_target_key(source, t, keys, null_safe):
            kept_source.unpersist()
            raise MergeConflictError("a target row matches more than one source row")
        # One full outer join: matched target rows take the source values,
        # unmatched rows of either side pass through unchanged.
        tp = t.select(*[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_t_hit"))
        sp = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_s_hit"))
        cond = None
        for k in keys:
            term = tp[f"_t_{k}"].eqNullSafe(sp[f"_s_{k}"]) if null_safe else (tp[f"_t_{k}"] == sp[f"_s_{k}"])
            cond = term if cond is None else cond & term
        joined = tp.join(sp, cond, "full_outer")
        merged = joined.select(*[
            F.when(F.col("_s_hit").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in cols
        ])
        stats = {"inserted_only": False}
    distributed = distribute_for_write(merged, partition_col, writer_sort, files_per_partition)
    try:
        (distributed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(path))
    finally:
        kept_source.unpersist()
    return stats


def writer_tasks(spark: SparkSession) -> int:
    """Number of writer tasks for a partitioned write: the shuffle width or the cluster's cores."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def distribute_for_write(df: DataFrame, partition_col: str, sort_cols, files_per_partition: int = 1) -> DataFrame:
    """Send each table partition to ``files_per_partition`` writer tasks, sorted inside each file.

    The task count is explicit, so adaptive execution keeps the writes
    parallel instead of merging many small partitions into one writer.
    """
    spark = df.sparkSession
    keys = [F.col(partition_col)]
    if files_per_partition > 1:
        keys.append(F.pmod(F.hash(*[F.col(c) for c in sort_cols]), F.lit(files_per_partition)))
    return df.repartition(writer_tasks(spark), *keys).sortWithinPartitions(partition_col, *sort_cols)



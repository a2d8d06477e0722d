"""Staging that sets bad records aside instead of failing.

Every raw row is parsed once.  A record with a value that does not fit its
column's type is kept apart whole, with the names of the columns at fault and
its JSON text; all others are stored typed.  A ``json_list`` that is not an array
still fails the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions import casting as C
from tickvault.operators.specs import SPECS, FeedSpec
from tickvault.operators.staging import LINEAGE, UNCHECKED_KINDS, field_text, kept_rows, typed_text
from tickvault.operators.storage import high_water_mark, read_table
from tickvault.sources.raw import explode_records

DERIVED_COLUMNS = ("date_key", "quarter")  # computed from a key that has a column of its own, or from the load time


def sort_out_records(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed records with lineage, ``bad_columns``, ``record`` (JSON of bad ones) and ``quarantined``."""
    elem = F.col("elem")
    own = [f for f in spec.fields if f.kind != "load_date_key"]
    texts = explode_records(raw).select("*", *[field_text(f, elem).alias(f"text_{f.name}") for f in own])
    load_day = [C.date_key(F.to_date("ingestion_ts")).alias(f.name) for f in spec.fields if f.kind == "load_date_key"]
    typed = texts.select("*", *[typed_text(f, F.col(f"text_{f.name}"), lenient=True).alias(f.name) for f in own], *load_day)
    misfit = [
        F.when(F.col(f"text_{f.name}").isNotNull() & F.col(f.name).isNull(), F.lit(f.name)) for f in own if f.kind not in UNCHECKED_KINDS
    ]
    sorted_out = typed.withColumn("bad_columns", F.array_compact(F.array(*misfit)) if misfit else F.array().cast("array<string>"))
    bad = F.size("bad_columns") > 0
    return sorted_out.select(*spec.columns, *LINEAGE, "bad_columns", F.when(bad, F.to_json(elem)).alias("record"), bad.alias("quarantined"))


def store_sorted_out(spark: SparkSession, raw: DataFrame, spec: FeedSpec, path: str) -> DataFrame:
    """Parse the raw rows that the table at ``path`` lacks, append their records and return the table.

    Raw ids rise with the landing order, so rows above the highest stored id are the new ones.  Good and bad records lie in
    partitions of their own.
    """
    mark = high_water_mark(read_table(spark, path), "raw_id")
    new = sort_out_records(raw if mark is None else raw.where(F.col("id") > F.lit(mark)), spec)
    new.write.mode("append").partitionBy("quarantined").parquet(path)
    return spark.read.schema(new.schema).parquet(path)


def good_rows(sorted_out: DataFrame, spec: FeedSpec) -> DataFrame:
    """The feed's staging view, lineage included, without its quarantined records."""
    return kept_rows(sorted_out.where(~F.col("quarantined")).select(*spec.columns, *LINEAGE), spec)


def bad_rows(sorted_out: DataFrame, feed: str) -> DataFrame:
    """The quarantined records: ``feed, raw_id, pos, bad_columns, record, ingestion_ts``."""
    return sorted_out.where("quarantined").select(F.lit(feed).alias("feed"), *LINEAGE, "bad_columns", "record", "ingestion_ts")


def value_counts(sorted_out: DataFrame, feed: str) -> DataFrame:
    """Per column that takes a JSON key: ``feed, column_name, filled, bad_values, first_bad_id``, in one aggregation."""
    columns = [f.name for f in SPECS[feed].fields if f.name not in DERIVED_COLUMNS]
    is_bad = {c: F.array_contains("bad_columns", c) for c in columns}
    counts = sorted_out.agg(*[
        F.struct(
            F.lit(c).alias("column_name"), F.count_if(F.col(c).isNotNull() | is_bad[c]).alias("filled"), F.count_if(is_bad[c]).alias("bad_values"),
            F.min(F.when(is_bad[c], F.col("raw_id"))).alias("first_bad_id"),
        ).alias(c)
        for c in columns
    ])
    return counts.select(F.inline(F.array(*columns))).select(F.lit(feed).alias("feed"), "*")


def union_all(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)

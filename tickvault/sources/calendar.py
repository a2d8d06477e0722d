"""The day calendar: generated with Spark, passed through a CSV seed, typed back.

``build_calendar`` yields one row per day between two dates, both included.
``calendar_seed_roundtrip`` writes it as CSV with a header row (the seed file
a warehouse keeps next to its models) and reads it back with an explicit
schema; ``stage_calendar`` renames the seed's ``fiscal_quarter`` to ``quarter``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.functions.casting import date_key

DEFAULT_START = _dt.date(2013, 1, 1)
DEFAULT_END = _dt.date(2025, 12, 31)

SEED_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("fiscal_quarter", T.IntegerType(), True),
        T.StructField("day_of_week", T.IntegerType(), True),
        T.StructField("is_weekend", T.BooleanType(), True),
    ]
)


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def build_calendar(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; ``end < start`` is an error.

    Columns follow the seed: ``date_key, date, month, year, fiscal_quarter``
    (the calendar quarter), ``day_of_week`` (Monday 1 to Sunday 7) and
    ``is_weekend``.
    """
    start, end = _as_date(start), _as_date(end)
    if end < start:
        raise ValueError(f"calendar end {end} is before its start {start}")
    days = (end - start).days + 1
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, days).select(day.alias("date"))
    dow = (F.weekday("date") + 1).cast("int")
    return base.select(
        date_key(F.col("date")).alias("date_key"),
        "date",
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        F.quarter("date").alias("fiscal_quarter"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
    )


def calendar_seed_roundtrip(calendar: DataFrame, path: str) -> DataFrame:
    """Write the calendar as a CSV seed with a header row and read it back typed."""
    calendar.select(*SEED_SCHEMA.fieldNames()).write.mode("overwrite").option("header", True).csv(path)
    spark = calendar.sparkSession
    return spark.read.schema(SEED_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(path)


def stage_calendar(seed: DataFrame) -> DataFrame:
    """Type the seed and rename ``fiscal_quarter`` to ``quarter``."""
    return seed.select(
        F.col("date_key").cast("int"),
        F.col("date").cast("date"),
        F.col("month").cast("int"),
        F.col("year").cast("int"),
        F.col("fiscal_quarter").cast("int").alias("quarter"),
        F.col("day_of_week").cast("int"),
        F.col("is_weekend").cast("boolean"),
    )

"""Consecutive numbers for the rows of a table in a given order, without a window over all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.common import stored

_ROW_BITS = 33  # of monotonically_increasing_id(): the place of a row in its partition


def numbered(spark: SparkSession, frame: DataFrame, order: list[str], name: str = "number") -> DataFrame:
    """The rows with a column ``name``: 0, 1, 2, ... in ascending ``order`` (nulls first, strings by bytes).

    Rows are sorted in ranges and stored; a table with one row for each range, broadcast, says how many rows lie
    before it.  Rows that tie get different numbers.
    """
    ordered = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(spark, ordered.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_place", _ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    offsets = ranges.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (
        placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .select(*frame.columns, name)
    )

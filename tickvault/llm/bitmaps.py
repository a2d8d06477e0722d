"""Bitmaps of fixed size that tell tasks which hashes matter, whatever the input's size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def bitmap_of(spark: SparkSession, marks: DataFrame, bits: int):
    """A broadcast bitmap of ``mark``, by its last ``bits`` bits; its size doesn't depend on the input."""
    place = F.col("mark").bitwiseAND(F.lit((1 << bits) - 1))
    rows = marks.groupBy(F.shiftright(place, 15).alias("page")).agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("bits"))
    out = np.zeros(max(1, (1 << bits) // 32768) * 4096, np.uint8)
    # A few pages at a time, so that the driver holds the bitmap once and not every copy that a collect makes.
    for r in rows.coalesce(8).toLocalIterator():
        out[r["page"] * 4096 : (r["page"] + 1) * 4096] = np.frombuffer(r["bits"], np.uint8)
    return spark.sparkContext.broadcast(out)


def marked(bitmap: np.ndarray, marks: np.ndarray, bits: int) -> np.ndarray:
    """Which marks may be in a bitmap: all that are, and some by chance."""
    place = marks & np.uint64((1 << bits) - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

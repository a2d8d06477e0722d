"""Latest-load reduction: one row per key, the record of the most recent load.

A record's load order is (``ingestion_ts``, ``raw_id``, ``pos``): the newest
run wins, then the later-landed raw row, then the later array position.  The
reduction is a ``groupBy`` with ``max_by`` over a packed struct, so Spark
combines map-side before the shuffle: a key holding a third of all rows
reaches the reducer as one partial row per map task, not as a third of the
data in one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_ORDER = ("ingestion_ts", "raw_id", "pos")


def latest_per_key(df: DataFrame, keys, order=LOAD_ORDER, earliest: bool = False, columns=None) -> DataFrame:
    """Keep, per ``keys``, the row that is last (or first) in ``order``; columns keep their order.

    ``columns`` names the values to return beside the keys (all by default).
    The packed struct hides unused columns from the optimizer, so naming the
    few that are needed is what keeps the others from being read.
    """
    keys = list(keys)
    values = [c for c in (df.columns if columns is None else columns) if c not in keys]
    out = df.columns if columns is None else keys + values
    ordering = F.struct(*[F.col(c) for c in order])
    pick = F.min_by if earliest else F.max_by
    packed = F.struct(*[F.col(c) for c in values]) if values else F.struct(F.lit(True))
    reduced = df.groupBy(*keys).agg(pick(packed, ordering).alias("_row"))
    return reduced.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in out])

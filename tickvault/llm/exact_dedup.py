"""Exact duplicates through an extendible-hash index on shared files, in DataFrame operations alone.

The index holds one entry per distinct text: its 64-bit key, how many rows
carry the text and which one stays.  Equal texts are recognised by comparing
their bytes (they are grouping keys), and copies are combined before the
shuffle, so a group of copies of any size costs one row per task.

A directory of key prefixes maps every key to a bucket.  A bucket with more
than ``capacity`` entries is split on the next bit of the key; where a split
needs more bits than the directory has, the directory doubles.  Buckets are
contiguous ranges of keys: each owner task writes one range, sorted by key, and
chains entries whose keys collide.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickvault.llm.common import id_and_text, stored

BUCKET_CAPACITY = 100_000
MOST_BITS = 62


def text_key() -> F.Column:
    return F.xxhash64("text")


def _slot(bits: int) -> F.Column:
    """The leading ``bits`` of a key as a number."""
    return F.shiftrightunsigned("key", 64 - bits)


def build_directory(entries: DataFrame, capacity: int = BUCKET_CAPACITY) -> tuple[DataFrame, int]:
    """The directory for some index entries, and its depth in bits.

    One row per slot (``slot``: the leading bits of a key) with ``bucket``, the first slot that shares the bucket.
    The directory starts with a few bits more than even filling needs and doubles while a bucket stays overfull;
    keys that agree in 62 bits stay together.
    """
    depth = min(MOST_BITS, max(1, ceil(log2(max(1, entries.count()) / capacity + 1)) + 3))
    while True:
        cells = entries.groupBy(_slot(depth).alias("slot")).agg(F.count("*").alias("n"))
        if depth == MOST_BITS or cells.where(F.col("n") > capacity).isEmpty():
            break
        depth += 1
    # A slot's bucket is the shortest prefix of the slot that holds no more than the capacity.
    prefixes = cells.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits")).withColumn(
        "prefix", F.expr(f"shiftright(slot, {depth} - bits)")
    )
    filled = prefixes.groupBy("bits", "prefix").agg(F.sum("n").alias("n"))
    fits = filled.where((F.col("n") <= capacity) | (F.col("bits") == depth)).select("bits", "prefix")
    directory = (
        prefixes.drop("n").join(fits, ["bits", "prefix"]).groupBy("slot").agg(F.min("bits").alias("bits"))
        .select("slot", F.expr(f"shiftleft(shiftright(slot, {depth} - bits), {depth} - bits)").alias("bucket"))
    )
    return directory, depth


def build_index(spark: SparkSession, docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Write the index of the distinct texts in ``docs`` (``id``, ``text``) and return it.

    Columns: ``bucket``, ``key``, ``link`` (place in the chain of colliding keys, from 1), ``text_sha256``,
    ``keep_id`` (largest id with the text) and ``group_size``.
    """
    entries = stored(
        spark,
        docs.groupBy(text_key().alias("key"), "text")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
        "text-entries",
    )
    directory, depth = build_directory(entries, capacity)
    owned = entries.withColumn("slot", _slot(depth)).join(directory, "slot").repartitionByRange("bucket", "key")
    chain = W.partitionBy("bucket", "key").orderBy("text_sha256")
    index = owned.select(
        "bucket", "key", F.row_number().over(chain).alias("link"), "text_sha256", "keep_id", "group_size"
    )
    return stored(spark, index, "text-index")


def find_copies(
    spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = BUCKET_CAPACITY,
) -> DataFrame:
    """For every row, the row that stays of those with the same text.

    Returns ``id, keep_id, group_size, kept, text_sha256``.  Texts are equal if their bytes are; a null text counts as
    empty.  The largest id stays.  A row without an id stays only if no copy has one; rows that repeat an id and its
    text are all marked alike.  No rows give no rows.
    """
    texts = id_and_text(docs, id_col, text_col)
    index = build_index(spark, texts, capacity)
    keyed = texts.select("id", text_key().alias("key"), F.sha2("text", 256).alias("text_sha256"))
    return keyed.join(index, ["key", "text_sha256"]).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_copies(spark, docs).withColumnRenamed("id", "doc_id")


#: The same result in plain SQL.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

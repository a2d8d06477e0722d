"""Shards of near equal size from fixed virtual slots, in DataFrame operations alone.

Every record belongs for good to one of a few thousand virtual slots, by a hash
of its id.  Bytes are summed for each slot, and a small stored table says which
shard holds which slot.  That table is all that a rebalancing edits: it gives up
slots of shards that hold more than their share, deals them to the lightest
shards, and stores the outcome as a new version beside the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.common import id_and_text, stored
from tickvault.llm.numbering import numbered
from tickvault.operators.storage import read_table
from tickvault.session import scratch_dir

SLOTS = 4096
SHARDS = 24
RECORD_BYTES = 8  # what a record takes besides its text


def virtual_slot(id_col: str, text_col: str, slots: int = SLOTS) -> F.Column:
    """The slot of a record; the text decides only where the id is null."""
    return F.pmod(F.xxhash64(id_col, F.when(F.col(id_col).isNull(), F.coalesce(text_col, F.lit("")))), F.lit(slots)).cast("int")


def measure_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``id, size, text_crc32, virtual_slot`` of records with ``id`` and ``text``."""
    return docs.select(
        "id", (F.octet_length("text") + F.lit(RECORD_BYTES)).cast("bigint").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), virtual_slot("id", "text", slots).alias("virtual_slot"),
    )


def deal_slots(records: DataFrame, shards: int, slots: int = SLOTS, current: DataFrame | None = None) -> DataFrame:
    """A slot map ``virtual_slot, shard, bytes`` for records with ``virtual_slot`` and ``size``.

    Slots stay where ``current`` has them, the largest first, as long as their shard holds no more than its share.
    The others go to the lightest shard in turn, the largest first.  All steps work on one row for each slot.
    """
    spark = records.sparkSession
    sums = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    every = spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    loads = every.join(sums, "virtual_slot", "left").fillna(0, ["bytes"])
    before = every.withColumn("shard", F.lit(None).cast("int")) if current is None else current.select("virtual_slot", "shard")
    loads = loads.join(F.broadcast(before), "virtual_slot", "left")
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    share = F.ceil(F.sum("bytes").over(Window.partitionBy()) / F.lit(shards))
    held = loads.withColumn("share", share).withColumn("held", F.sum("bytes").over(largest_first)).withColumn(
        "stays", F.expr(f"shard IS NOT NULL AND shard < {shards} AND held <= share")
    )
    dealt = held.agg(
        F.expr("collect_list(struct(shard, virtual_slot, bytes)) FILTER (WHERE stays)").alias("stay"),
        F.expr("array_sort(collect_list(struct(-bytes AS less, virtual_slot)) FILTER (WHERE NOT stays))").alias("free"),
    ).withColumn(
        "loads",
        F.expr(f"""transform(sequence(0, {shards - 1}), s ->
            aggregate(filter(stay, x -> x.shard = s), 0L, (total, x) -> total + x.bytes))"""),
    ).withColumn(
        "chosen",
        F.expr("""aggregate(free, named_struct('loads', loads, 'chosen', cast(array() AS array<int>)), (done, x) ->
            named_struct(
                'loads', transform(done.loads, (v, k) ->
                    if(k + 1 = array_position(done.loads, array_min(done.loads)), v - x.less, v)),
                'chosen', concat(done.chosen, array(cast(array_position(done.loads, array_min(done.loads)) - 1 AS int)))
            ), done -> done.chosen)"""),
    )
    return dealt.select(F.inline(F.expr("""concat(
        transform(stay, x -> named_struct('virtual_slot', x.virtual_slot, 'shard', x.shard, 'bytes', x.bytes)),
        transform(free, (x, k) -> named_struct('virtual_slot', x.virtual_slot, 'shard', chosen[k], 'bytes', -x.less)))""")))


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame | None:
    """The newest slot map stored at ``path``, or an earlier version; None where there is none."""
    versions = read_table(spark, path)
    if versions is None:
        return None
    version = version or versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version)


def rebalance(spark: SparkSession, records: DataFrame, path: str, shards: int, slots: int = SLOTS) -> DataFrame:
    """Edit the slot map at ``path`` for the records' present sizes, store it as the next version and return it.

    The first call deals all slots.  Earlier versions stay readable; one whose writing was cut off is written anew.
    """
    current = read_map(spark, path)
    version = 1 if current is None else current.first()["version"] + 1
    deal_slots(records, shards, slots, current).coalesce(1).write.mode("overwrite").parquet(f"{path}/version={version}")
    return read_map(spark, path, version)


def place_records(
    spark: SparkSession, docs: DataFrame, path: str, shards: int = SHARDS, *, id_col: str = "doc_id",
    text_col: str = "text", slots: int = SLOTS,
) -> DataFrame:
    """Rebalance the map at ``path`` and give every record its shard and its place there.

    Returns ``id, size, text_crc32, virtual_slot, shard, place``; places run from 0 without gaps in each shard.  A null
    text takes no bytes.  Records that repeat an id share a slot, so a shard can't be smaller than the largest such group.
    No rows give no rows.
    """
    records = stored(spark, measure_records(id_and_text(docs, id_col, text_col), slots), "record-sizes")
    slot_map = F.broadcast(rebalance(spark, records, path, shards, slots).select("virtual_slot", "shard"))
    placed = numbered(spark, records.join(slot_map, "virtual_slot"), ["shard", "virtual_slot", "id"])
    first = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "id", "size", "text_crc32", "virtual_slot", "shard", (F.col("number") - F.col("first")).alias("place")
    )


def write_shards(docs: DataFrame, slot_map: DataFrame, path: str, *, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write whole records below one folder ``shard=N`` for each shard; a large shard gets several files."""
    slots = slot_map.count()
    keyed = docs.withColumn("virtual_slot", virtual_slot(id_col, text_col, slots))
    sharded = keyed.join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot")
    sharded.repartitionByRange("shard", "virtual_slot").select("shard", *docs.columns).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of near equal bytes: ``doc_id, size, text_crc32, law, shard, slot, grown_shard, virtual_slot``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    placed = place_records(spark, docs, scratch_dir(spark, "slot-map"))
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )

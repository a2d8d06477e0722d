"""How much the corpus operators move between tasks and leave on disk.  All texts are made up."""

import os

from pyspark.sql import functions as F

from tickvault.llm import substring_dedup
from tickvault.llm.bitmaps import bitmap_of
from tickvault.llm.common import map_arrow, stored


def shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [d.getPath() for d in blocks.localDirs()]
    return {name for d in folders for _, _, names in os.walk(d) for name in names if name.startswith("shuffle_")}


def test_a_stored_frame_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    found = stored(spark, spark.range(5000).groupBy((F.col("id") % 700).alias("k")).count(), "test")
    assert found.count() == 700 and found.agg(F.sum("count")).first()[0] == 5000
    rest = {name.split("_")[1] for name in shuffle_files(spark) - before}
    assert len(rest) <= 2  # of the two counts above


def test_only_anchors_that_texts_share_are_moved_with_their_places(spark):
    own = [" ".join(f"w{k}x{n}" for n in range(200)) for k in range(20)]
    passage = " ".join(f"common{n}" for n in range(60))
    docs = spark.createDataFrame([(k, f"{t} {passage}" if k < 2 else t) for k, t in enumerate(own)], "id long, text string")
    counted = map_arrow(docs, substring_dedup._distinct_anchors, [], "anchor bigint").groupBy("anchor").count().where("count > 1")
    shared = bitmap_of(spark, counted.select(F.col("anchor").alias("mark")), substring_dedup.SHARED_BITS)
    moved = map_arrow(docs, substring_dedup._shared_anchors(shared), ["id"], "anchor bigint, at int").collect()
    assert {r["id"] for r in moved} == {0, 1} and all(r["at"] >= 200 for r in moved)
    found = substring_dedup.find_repeats(spark, docs, id_col="id").collect()
    assert [(r["id"], sorted(r["repeated"])) for r in found] == [(1, list(range(200, 211)))]

"""Near-duplicate texts by a grouped prefix join on word shingles.

Two texts are linked if the Jaccard similarity of their shingle sets reaches a
threshold.  The join never compares all texts:

* Texts with the same set form one class and go on as one.
* Shingles have one global order, rare ones first.  Two linked sets must share a
  shingle among the first ``(1 - threshold) * size + 1`` of each, its prefix.
* Classes of equal size and prefix form one group.  Groups that share a prefix
  shingle are compared by size and by the place of the shingle first.
* Only then are groups expanded to their members and the sets compared.

The order puts shingles with a small hash (a fixed ``share`` of all) before the
others and sorts those by the number of texts that have them, so only this
share is counted.  A shingle that no other set has cannot link anything: it
takes a place in the prefix but is not stored.

Copies of one text can be many.  So the groups of a shingle are first compared
with one hub, the group whose sets have the fewest rare shingles.  What that
links is one component; further pairs are formed only between components, and
only those are compared in full whose sketches, a few hundred bytes for each
set, leave room for the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.bitmaps import bitmap_of, marked
from tickvault.llm.common import id_and_text, lists, map_arrow, stored
from tickvault.llm.text_words import combine, mix, slices, window_hashes, words
from tickvault.operators.components import smallest_reachable

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
SHARED_BITS = 28  # a bitmap of 32 MB
#: Classes with a common prefix shingle that are compared pair by pair, by their sketches; more are told apart by their differences.
SMALL_GROUP = 1000
_SKETCH_LONGS = 32


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text and the number of them.

    A text with fewer words than a shingle has one, all of its words; one without words has none.
    """
    w = words(column, lower=True)
    runs, sets = window_hashes(w.hashes, size), []
    for a, b in zip(w.first[:-1], w.first[1:]):
        if b - a >= size:
            s = np.sort(runs[a : b - size + 1])
            sets.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        else:
            sets.append(window_hashes(w.hashes[a:b], b - a) if b > a else runs[:0])
    count = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else runs[:0]), count


def _set_key(hashes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """One hash for each set, whatever its size."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
    end = np.cumsum(count)
    return combine(total[end] - total[end - count], count.astype(np.uint64)).view(np.int64)


def _prefix_size(count: np.ndarray, percent: int) -> np.ndarray:
    return count - -(-count * percent // 100) + 1


def _summaries(size: int, limit: np.uint64):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, count = shingle_sets(part.column("text"), size)
                small = np.concatenate([[0], np.cumsum(hashes < limit)])
                end = np.cumsum(count)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"), pa.array(_set_key(hashes, count)), pa.array(count),
                        pa.array(small[end] - small[end - count]),
                    ],
                    ["id", "key", "size", "n_counted"],
                )

    return run


def _prefix_candidates(size: int, percent: int, limit: np.uint64, shared=None):
    """The counted shingles of each set and, if they are too few for its prefix, the next ones by hash.

    With a bitmap of ``shared`` shingles, nearly all that no other set has are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, count = shingle_sets(part.column("text"), size)
                place = np.arange(len(hashes)) - np.repeat(np.cumsum(count) - count, count)
                take = (hashes < limit) | (place < np.repeat(_prefix_size(count, percent), count))
                if shared is not None:
                    take &= marked(shared.value, hashes, SHARED_BITS)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(_set_key(hashes, count), count)[take]), pa.array(hashes[take].view(np.int64)),
                    ],
                    ["key", "shingle"],
                )

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, count = shingle_sets(part.column("text"), size)
                owner = np.repeat(np.arange(len(count)), count)
                yield pa.RecordBatch.from_arrays(
                    [part.column("class"), lists(hashes.view(np.int64), owner, len(count))], ["class", "shingles"]
                )

    return run


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set, the parity of its number of shingles at every remainder: two sketches differ in no more bits than their sets do."""
    bits = 64 * _SKETCH_LONGS
    for batch in batches:
        shingles = batch.column("shingles")
        owner = np.repeat(np.arange(len(batch)), np.diff(shingles.offsets.to_numpy()))
        place, count = np.unique(owner * bits + (shingles.flatten().to_numpy(zero_copy_only=False) & (bits - 1)), return_counts=True)
        odd = np.zeros(len(batch) * bits, bool)
        odd[place[count % 2 == 1]] = True
        sketch = pa.array(np.packbits(odd).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("class"), lists(sketch, np.repeat(np.arange(len(batch)), _SKETCH_LONGS), len(batch))], ["class", "sketch"]
        )


def _cut_prefixes(percent: int):
    """Order the shared shingles of each class and keep those whose place lies in its prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, size, counted = batch.column("kept"), *(batch.column(c).to_numpy() for c in ("size", "n_counted"))
            owner = np.repeat(np.arange(len(batch)), np.diff(kept.offsets.to_numpy()))
            rest, n, shingle = (x.to_numpy(zero_copy_only=False) for x in kept.flatten().flatten())
            order = np.lexsort((shingle.view(np.uint64), n, rest, owner))
            owner, rest, shingle = owner[order], rest[order], shingle[order]
            # Shingles that no other set has come first among the counted ones and are not in the list.
            alone = counted - np.bincount(owner, ~rest, minlength=len(batch)).astype(np.int64)
            place = alone[owner] + np.arange(len(owner)) - np.searchsorted(owner, np.arange(len(batch)))[owner]
            inside = place < _prefix_size(size, percent)[owner]
            prefix = pa.StructArray.from_arrays([pa.array(shingle[inside]), pa.array(place[inside])], ["shingle", "place"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("class"), batch.column("size"), lists(prefix, owner[inside], len(batch))],
                ["class", "size", "prefix"],
            )

    return run


def _prefixes(shared: DataFrame, percent: int) -> DataFrame:
    """The part of each class's prefix that other classes share: ``class, size, prefix`` (shingle and its place).

    ``shared`` has ``class, size, n_counted`` and ``kept``: shared shingles with the number of texts that have them, and
    whether they come after the counted ones.
    """
    columns = ["class", "size"]
    found = map_arrow(
        shared.select(*columns, "n_counted", "kept"), _cut_prefixes(percent), columns,
        "prefix array<struct<shingle:bigint,place:bigint>>",
    )
    return found.where("size(prefix) > 0")


def _candidate_prefixes(spark: SparkSession, classes: DataFrame, texts: DataFrame, size: int, percent: int, limit: int) -> DataFrame:
    """Prefixes of the classes in the order that counts a share of all shingles."""

    def candidates(shared=None) -> DataFrame:
        return map_arrow(texts, _prefix_candidates(size, percent, np.uint64(limit), shared), [], "key bigint, shingle bigint")

    shared = stored(
        spark,
        candidates().groupBy("shingle").agg(F.min("key").alias("a"), F.max("key").alias("b"), F.count("*").alias("n"))
        .where("a < b").select("shingle", "n"),
        "shared-shingles",
    )
    bitmap = bitmap_of(spark, shared.select(F.col("shingle").alias("mark")), SHARED_BITS)
    counted = f"shingle >= 0 AND shingle < {limit}"  # hashes are unsigned
    entry = F.expr(f"struct(NOT ({counted}) AS rest, IF({counted}, n, 0L) AS n, shingle)")
    kept = candidates(bitmap).join(shared, "shingle").groupBy("key").agg(F.collect_set(entry).alias("kept"))
    found = stored(spark, _prefixes(classes.join(kept, "key"), percent), "shingle-prefixes")
    bitmap.destroy()  # nothing reads it any more, and the driver would keep it
    return found


def _full_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Prefixes of some sets in the order that counts all of their shingles."""
    shingles = sets.select("class", F.size("shingles").cast("long").alias("size"), F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    entry = F.struct(F.lit(False).alias("rest"), "n", "shingle")
    kept = shingles.join(shared, "shingle").groupBy("class", "size").agg(F.collect_list(entry).alias("kept"))
    return _prefixes(kept.withColumn("n_counted", F.col("size")), percent)


def _may_link(percent: int) -> F.Column:
    """Whether sizes and the places of a common shingle leave room for the threshold (``a``: one side, ``b``: other)."""
    return F.expr(
        f"100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size) AND "
        f"{100 + percent} * (a.place + b.place) <= {100 - percent} * (a.size + b.size)"
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes (``a``, ``b``) whose sets reach the threshold."""
    left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", F.size("left").alias("x"), F.size("right").alias("y"), F.size(F.array_intersect("left", "right")).alias("both"))
        .where(f"100 * both >= {percent} * (x + y - both)").select("a", "b")
    )


def _links_to_hubs(spark: SparkSession, prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between each group and the hub of every prefix shingle it has, and within groups to their first member."""
    groups = prefixes.groupBy("size", "prefix").agg(F.min("class").alias("group"))
    members = prefixes.join(groups, ["size", "prefix"]).select("class", "group")
    entries = groups.select("group", "size", F.explode("prefix").alias("p")).select(
        F.col("p.shingle").alias("shingle"), F.struct("group", "size", F.col("p.place").alias("place")).alias("a")
    )
    hubs = entries.groupBy("shingle").agg(F.min(F.struct("a.place", "a.group", "a.size")).alias("b"))
    to_hub = (
        entries.join(hubs, "shingle").where((F.col("a.group") != F.col("b.group")) & _may_link(percent))
        .select(F.col("a.group").alias("group"), F.col("b.group").alias("b")).distinct()
    )
    pairs = members.join(to_hub, "group").select(F.col("class").alias("a"), "b").union(
        members.where("class <> group").select("class", "group")
    )
    return stored(spark, _verified(pairs, sets, percent), "links-to-hubs")


def _open_entries(prefixes: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Prefix shingles through which a class may still link to another component.

    Returns ``shingle`` and ``a`` (class, component, size, place).  An entry stays only if its place and the smallest
    place in another component leave room for the threshold, so a shingle whose classes are all linked drops out whole.
    """
    entries = (
        prefixes.join(components.withColumnRenamed("node", "class"), "class", "left")
        .select("class", "size", F.coalesce("component", "class").alias("component"), F.explode("prefix").alias("p"))
        .select("p.shingle", "p.place", "size", "class", "component")
    )
    best = entries.groupBy("shingle", "component").agg(F.min(F.struct("place", "component")).alias("best"))
    first = best.groupBy("shingle").agg(F.min("best").alias("first"))
    second = (
        best.join(first, "shingle").where("component <> first.component")
        .groupBy("shingle").agg(F.first("first").alias("first"), F.min("best").alias("second"))
    )
    return (
        entries.join(second, "shingle").withColumn("other", F.expr("IF(component = first.component, second, first)"))
        .where(f"{percent} * (place + other.place) <= {100 - percent} * size")
        .select("shingle", F.struct("class", "component", "size", "place").alias("a"))
    )


def _pairs_by_sketch(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs still to be compared among the classes that share a prefix shingle but no component: all whose sketches leave room."""
    sketches = map_arrow(sets, _sketches, ["class"], "sketch array<bigint>")
    left = entries.select("shingle", "a.*").join(sketches, "class").select(
        "shingle", F.struct("class", "component", "size", "place", "sketch").alias("a")
    )
    apart = " + ".join(f"bit_count(a.sketch[{k}] ^ b.sketch[{k}])" for k in range(_SKETCH_LONGS))
    return (
        left.join(left.withColumnRenamed("a", "b"), "shingle")
        .where((F.col("a.component") < F.col("b.component")) & _may_link(percent))
        .where(f"{100 + percent} * ({apart}) <= {100 - percent} * (a.size + b.size)")
        .select(F.col("a.class").alias("a"), F.col("b.class").alias("b")).distinct()
    )


def _pairs_by_difference(spark: SparkSession, entries: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Certain links and pairs still to be compared among the classes that share a prefix shingle but no component.

    Edited copies of one text have nearly all shingles in common, so a common shingle says little about them.  Each set
    is therefore described by its difference from the usual set, the shingles that most classes of the group have.  Two
    sets differ as much as their differences do.  So small differences link for certain, all of them to the smallest one,
    and other classes link only if their differences have enough in common; pairs are formed by its rarest parts.
    """
    near, far = 100 - percent, 100 + percent
    members = entries.select("shingle", "a.class", "a.component").join(sets, "class")
    count = members.groupBy("shingle").agg(F.count("*").alias("n"))
    usual = (
        members.select("shingle", F.explode("shingles").alias("part")).groupBy("shingle", "part").agg(F.count("*").alias("having"))
        .join(count, "shingle").where("2 * having > n").groupBy("shingle").agg(F.collect_list("part").alias("usual"))
    )
    # Sets link if far * (size of what the differences don't share) <= near * (sum of the set sizes); ``excess`` is a set's part in that.
    described = stored(
        spark,
        members.join(usual, "shingle", "left").withColumn("usual", F.coalesce("usual", F.expr("CAST(array() AS array<bigint>)")))
        .select("shingle", "class", "component", F.size("shingles").alias("size"),
                F.concat(F.array_except("shingles", "usual"), F.array_except("usual", "shingles")).alias("parts"))
        .withColumn("excess", F.expr(f"{far}L * size(parts) - {near}L * size")),
        "set-differences",
    )
    least = described.groupBy("shingle").agg(F.min(F.struct("excess", "class")).alias("least"))
    certain = described.join(least, "shingle").where("class <> least.class AND excess + least.excess <= 0").select(
        F.col("class").alias("a"), F.col("least.class").alias("b")
    )
    parts = described.select("shingle", "class", "component", "excess", F.explode("parts").alias("part"))
    shared = parts.groupBy("shingle", "part").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")
    ).where("low < high").select("shingle", "part", "n")
    common = f"greatest(1L, CAST(ceil((excess + least.excess) / {2 * far}) AS bigint))"  # what a link needs at least
    rarest = (
        parts.join(shared, ["shingle", "part"]).groupBy("shingle", "class", "component", "excess")
        .agg(F.sort_array(F.collect_list(F.struct("n", "part"))).alias("parts")).join(least, "shingle")
        .withColumn("wanted", F.expr(f"size(parts) - {common} + 1")).where("wanted > 0")
        .select("shingle", "class", "component", "excess", F.size("parts").alias("size"),
                F.posexplode(F.expr("slice(parts, 1, CAST(wanted AS int))")["part"]).alias("place", "part"))
        .select("shingle", "part", F.struct("class", "component", "excess", (F.col("size") - F.col("place")).alias("left")).alias("a"))
    )
    # Of the parts that two differences share, the first leaves room for all others behind it.
    room = F.expr(f"{2 * far}L * least(a.left, b.left) >= a.excess + b.excess")
    pairs = (
        rarest.join(rarest.withColumnRenamed("a", "b"), ["shingle", "part"])
        .where((F.col("a.component") < F.col("b.component")) & room)
        .select(F.col("a.class").alias("a"), F.col("b.class").alias("b")).distinct()
    )
    return certain, pairs


def group_near_duplicates(
    spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT,
) -> DataFrame:
    """Every row's number of distinct shingles and component: ``id, n_shingles, component``.

    Texts link if the Jaccard similarity of their shingle sets is ``percent`` hundredths or more; ``component`` is the
    smallest id reachable by links, its own included.  Words are runs without white space, ASCII letters in lower case;
    a text with fewer words than a shingle has one shingle, all of its words.  A null or empty text has none and links
    with nothing, nor does a row without an id.  Rows that repeat an id are one node.
    """
    texts = id_and_text(docs, id_col, text_col)
    # The share of shingles that is counted: twice the largest share that a prefix can take.
    limit = int(min(0.49, 2 * (100 - percent) / 100) * 2**64)
    summaries = stored(
        spark,
        map_arrow(texts, _summaries(shingle_words, np.uint64(limit)), ["id"], "key bigint, size bigint, n_counted bigint"),
        "shingle-summaries",
    )
    classes = summaries.where("size > 0 AND id IS NOT NULL").groupBy("key").agg(
        F.min("id").alias("class"), F.first("size").alias("size"), F.first("n_counted").alias("n_counted")
    )
    with_id = texts.where("id IS NOT NULL")
    prefixes = _candidate_prefixes(spark, classes, with_id, shingle_words, percent, limit)
    sets = stored(
        spark,
        map_arrow(
            texts.join(prefixes.select("class"), F.col("id") == F.col("class")).select("class", "text"),
            _full_sets(shingle_words), ["class"], "shingles array<bigint>",
        ),
        "shingle-sets",
    )
    components = smallest_reachable(_links_to_hubs(spark, prefixes, sets, percent))

    # What may still link to another component is ordered anew by all of its shingles, which tells texts apart that
    # differ from a common source in many small ways.
    left = _open_entries(prefixes, components, percent).select("a.class").distinct()
    left_sets = stored(spark, sets.join(left, "class"), "open-sets")
    prefixes = stored(spark, _full_prefixes(left_sets, percent), "open-prefixes")
    # Each component goes on as a star around its smallest class, which takes fewer rounds than its links did.
    components = smallest_reachable(components.union(_links_to_hubs(spark, prefixes, left_sets, percent)).toDF("a", "b"))
    left = stored(spark, _open_entries(prefixes, components, percent), "open-entries")
    groups = left.groupBy("shingle").agg(F.count("*").alias("n"))
    small, large = (left.join(groups.where(f"n {sign} {SMALL_GROUP}"), "shingle").drop("n") for sign in ("<=", ">"))
    certain, pairs = _pairs_by_difference(spark, large, left_sets, percent)
    pairs = pairs.union(_pairs_by_sketch(small, left_sets, percent)).distinct()
    between = stored(spark, _verified(pairs, left_sets, percent), "links-between")
    components = smallest_reachable(components.union(certain).union(between).toDF("a", "b"))

    class_of = classes.select("key", "class").join(components.withColumnRenamed("node", "class"), "class", "left").select(
        "key", F.coalesce("component", "class").alias("component")
    )
    return summaries.join(class_of, "key", "left").select(
        "id", F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull() & (F.col("size") > 0), F.col("component")).otherwise(F.col("id")).alias("component"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: nine tenths of their three-word shingles in common, directly or through others.

    One row per document: ``doc_id, n_shingles, component_id`` (the smallest doc_id of its component).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = group_near_duplicates(spark, docs, shingle_words=3, percent=90)
    return found.withColumnsRenamed({"id": "doc_id", "component": "component_id"})

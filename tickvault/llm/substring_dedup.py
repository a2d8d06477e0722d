"""Removal of passages that repeat across documents, found through difference-cover anchors.

A repeated passage has at least ``WINDOW_WORDS`` words.  Comparing all windows of
a corpus would move every word of it, so runs of ``ANCHOR_WORDS`` words are hashed
only at word positions whose remainder modulo ``PERIOD`` lies in ``COVER``.  The
cover is a difference cover: for any two positions there is a shift below the
period that takes both into it.  Hence two equal windows always share an
anchor at the same place in both.

Anchors are counted first; only those that several texts have, by a bitmap, are
moved with their places.  Only texts that hold a shared anchor go on, and only
their windows around such anchors are compared word for word (by hash); each is
looked up in the document with the smallest id that has it.  Later copies of a whole text are
settled beforehand, since their first copy holds all their windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.bitmaps import bitmap_of, marked
from tickvault.llm.common import id_and_text, map_arrow, stored
from tickvault.llm.text_words import Words, slices, window_hashes, window_starts, words

WINDOW_WORDS = 50
PERIOD = 31
#: A perfect difference set: every remainder modulo 31 is the difference of two of these.
COVER = (1, 5, 11, 24, 25, 27)
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1
#: Bits of an anchor's hash.  Two anchors that collide only add windows to compare.
ANCHOR_BITS = 40
SHARED_BITS = 28  # a bitmap of 32 MB

_IS_COVER = np.isin(np.arange(PERIOD), COVER)


def _place(w: Words, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text of each word position, and the position within it."""
    text = np.searchsorted(w.first, position, side="right") - 1
    return text, position - w.first[text]


def _anchors_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and hash of every anchor."""
    w = words(column)
    inside = np.arange(len(w.hashes)) - np.repeat(w.first[:-1], np.diff(w.first))
    position = np.flatnonzero(window_starts(w.first, ANCHOR_WORDS, len(w.hashes)) & _IS_COVER[inside % PERIOD])
    hashes = window_hashes(w.hashes, ANCHOR_WORDS)[position] & np.uint64((1 << ANCHOR_BITS) - 1)
    return _place(w, position)[0], inside[position], hashes


def _distinct_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's anchors, every one once."""
    for batch in batches:
        for part in slices(batch, "text"):
            text, _, hashes = _anchors_of(part.column("text"))
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64))], ["anchor"])


def _shared_anchors(shared):
    """Anchors in a bitmap of those that several texts have, with their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, inside, hashes = _anchors_of(part.column("text"))
                take = marked(shared.value, hashes, SHARED_BITS)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(text[take])), pa.array(hashes[take].view(np.int64)),
                        pa.array(inside[take].astype(np.int32)),
                    ],
                    ["id", "anchor", "at"],
                )

    return run


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that contain a shared anchor."""
    for batch in batches:
        for part in slices(batch, "text"):
            w = words(part.column("text"))
            anchors = part.column("anchors")
            owner = np.repeat(np.arange(len(part)), np.diff(anchors.offsets.to_numpy()))
            at = w.first[owner] + anchors.flatten().to_numpy(zero_copy_only=False)
            near = np.zeros(len(w.hashes) + 1, np.int64)
            np.add.at(near, np.maximum(at - (WINDOW_WORDS - ANCHOR_WORDS), w.first[owner]), 1)
            np.add.at(near, at + 1, -1)
            position = np.flatnonzero((np.cumsum(near)[:-1] > 0) & window_starts(w.first, WINDOW_WORDS, len(w.hashes)))
            text, inside = _place(w, position)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(pa.array(text)),
                    pa.array(window_hashes(w.hashes, WINDOW_WORDS)[position].view(np.int64)),
                    pa.array(inside.astype(np.int32)),
                ],
                ["id", "window", "at"],
            )


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the words that windows starting at ``repeated`` cover, or all words of a later copy."""
    for batch in batches:
        for part in slices(batch, "text"):
            w = words(part.column("text"))
            repeated = part.column("repeated")
            owner = np.repeat(np.arange(len(part)), np.diff(repeated.offsets.to_numpy()))
            at = w.first[owner] + repeated.flatten().to_numpy(zero_copy_only=False)
            edge = np.zeros(len(w.hashes) + 1, np.int64)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + WINDOW_WORDS, -1)
            gone = np.cumsum(edge)[:-1] > 0
            n = np.diff(w.first)
            copy = part.column("is_copy").to_numpy(zero_copy_only=False) & (n >= WINDOW_WORDS)
            gone |= np.repeat(copy, n)
            data, kept = w.data.tobytes(), []
            for k in range(len(part)):
                here = slice(w.first[k], w.first[k + 1])
                stay = ~gone[here]
                if stay.all():
                    text = b" ".join(data[w.start[here][0] : w.end[here][-1]].split()) if n[k] else b""
                else:
                    text = b" ".join(data[a:b] for a, b in zip(w.start[here][stay], w.end[here][stay]))
                kept.append(text.decode("utf-8"))
            removed = np.concatenate([[0], np.cumsum(gone)])[w.first]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n), pa.array(np.diff(removed)), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept_text"],
            )


def _later_copies(texts: DataFrame) -> DataFrame:
    """Ids of texts that equal the text of a smaller id, by two 64-bit hashes."""
    keyed = texts.select("id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    first = keyed.groupBy("a", "b").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(first, ["a", "b"]).where("id > first_id").select("id")


def find_repeats(spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with words that repeat an earlier document.

    Returns ``id, text, is_copy`` (the whole text occurs under a smaller id) and ``repeated``, the word positions at
    which windows start that also start in a document with a smaller id.  Texts without such windows are absent.
    """
    texts = id_and_text(docs, id_col, text_col).where("id IS NOT NULL")
    shared = stored(
        spark,
        map_arrow(texts, _distinct_anchors, [], "anchor bigint").groupBy("anchor").agg(F.count("*").alias("n"))
        .where("n > 1").select("anchor"),
        "shared-anchors",
    )
    bitmap = bitmap_of(spark, shared.select(F.col("anchor").alias("mark")), SHARED_BITS)
    anchors = map_arrow(texts, _shared_anchors(bitmap), ["id"], "anchor bigint, at int")
    places = anchors.join(shared, "anchor").groupBy("id").agg(F.collect_list("at").alias("anchors"))
    copies = _later_copies(texts).distinct().withColumn("is_copy", F.lit(True))
    candidates = stored(
        spark,
        texts.join(places.join(copies, "id", "left"), "id")
        .select("id", "text", "anchors", F.coalesce("is_copy", F.lit(False)).alias("is_copy")),
        "repeat-candidates",
    )
    bitmap.destroy()  # nothing reads it any more, and the driver would keep it
    windows = map_arrow(
        candidates.where("NOT is_copy").select("id", "text", "anchors"), _windows, ["id"], "window bigint, at int"
    )
    earliest = windows.groupBy("window").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    repeated = (
        windows.join(earliest, "window").where("id > a").groupBy("id").agg(F.collect_set("at").alias("repeated"))
    )
    nothing = F.expr("CAST(array() AS array<int>)")
    return (
        candidates.select("id", "text", "is_copy").join(repeated, "id", "left")
        .where("is_copy OR repeated IS NOT NULL").withColumn("repeated", F.coalesce("repeated", nothing))
    )


def keep_words(texts: DataFrame) -> DataFrame:
    """What is left of texts (``id, text, is_copy, repeated``): ``id, n_words, n_removed, kept_text``.

    Kept words are joined by one blank; a copy keeps its words only if it has fewer than a window.
    """
    return map_arrow(texts, _keep_words, ["id"], "n_words bigint, n_removed bigint, kept_text string")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier document has.

    Returns ``doc_id, n_words, n_removed, kept_sha256`` (of the kept words, joined by one blank).  A null or empty text
    has no words; a text of fewer than 50 words loses none; a document without an id keeps all its words.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    digest = F.sha2("kept_text", 256)
    whole = id_and_text(docs, "doc_id", "text").select(
        "id", "text", F.lit(False).alias("is_copy"), F.expr("CAST(array() AS array<int>)").alias("repeated")
    )
    whole = keep_words(whole).select("id", "n_words", digest.alias("whole_sha256"))
    cut = keep_words(find_repeats(spark, docs)).select("id", "n_removed", digest.alias("cut_sha256"))
    return whole.join(cut, "id", "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"),
    )

"""Language-model scores from log-frequency Bloom filters of word pairs.

The model counts every pair of neighbouring words over the whole corpus; a word's
own count is that of the pairs it begins.  Counts are gathered as packed arrays:
each task counts its own texts first, so a frequent pair costs few entries.

Pairs are dealt into groups by hash, and the workers make one Bloom filter of each
group.  A filter stores a pair once for every level up to the logarithm of its
count; a reader probes level after level until one is missing.  Filters are
broadcast in blocks of at most ``BLOCK_BYTES``, one block per pass over the texts,
so a larger corpus means more passes and not a larger broadcast.

A pair's count is smoothed by its second word's own frequency.  Words that make up
``WORD_SHARE`` of all tokens or more (at most 4,194,304) are broadcast with their
counts; rarer words are scored by a join with the full word counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import id_and_text, lists, map_arrow, stored
from tickvault.llm.text_words import mix, slices, words

WORD_SHARE = 2.0**-22
#: Text that one group of packed counts covers, about.
BYTES_PER_GROUP = 12_000_000
#: Filters that are broadcast at a time.
BLOCK_BYTES = 96 << 20
#: Tokens that a task counts before it passes the counts on.
TOKENS_PER_COUNT = 2_000_000
#: Ratio of neighbouring count levels, and filter bits and probes per stored level.
LEVEL_RATIO, BITS_PER_ENTRY, PROBES = 1.3, 16, 6
#: How many tokens the single-word frequencies weigh in a pair's probability.
PRIOR_TOKENS = 100.0
END = np.uint64(0x5851F42D4C957F2D)


def token_stream(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each closed by the end token, and where each text begins."""
    w = words(column, lower=True)
    out = np.full(len(w.hashes) + len(w.first) - 1, END, np.uint64)
    out[np.arange(len(w.hashes)) + w.text_of_word()] = w.hashes
    return out, w.first + np.arange(len(w.first))


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A pair of token hashes as one hash."""
    return mix(left) + right


def group_of(keys: np.ndarray, groups: int) -> np.ndarray:
    """The group that holds each pair."""
    return (mix(keys) % np.uint64(groups)).astype(np.int64)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys, and where each distinct one begins in it."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def _local_counts(groups: int):
    """Packed counts of one task's pairs.  An end token counts as followed by itself."""

    def packed(left: np.ndarray, right: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys = pair_key(left, right)
        order, first = _runs(keys)
        counts = np.diff(np.append(first, len(keys)))
        keys, left = keys[order[first]], left[order[first]]
        group = group_of(keys, groups)
        order = np.argsort(group, kind="stable")
        columns, fence = [x[order] for x in (keys, left, counts)], np.searchsorted(group[order], np.arange(groups + 1))
        for k in np.flatnonzero(np.diff(fence)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([k], pa.int32()), *(pa.array([x[fence[k] : fence[k + 1]].tobytes()], pa.binary()) for x in columns)],
                ["part", "keys", "lefts", "counts"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, first = token_stream(part.column("text"))
                right = np.append(tokens[1:], END)
                right[first[1:] - 1] = END  # no pair across texts
                waiting.append((tokens, right))
                size += len(tokens)
                if size > TOKENS_PER_COUNT:
                    yield from packed(*map(np.concatenate, zip(*waiting)))
                    waiting, size = [], 0
        if waiting:
            yield from packed(*map(np.concatenate, zip(*waiting)))

    return run


def level_of(counts: np.ndarray) -> np.ndarray:
    """The highest level that a count reaches; a count of one has level 1."""
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_RATIO) + 1e-9).astype(np.int64)


def count_of(level: np.ndarray) -> np.ndarray:
    """The count that a level stands for, 0 for none."""
    return np.where(level > 0, LEVEL_RATIO ** (level - 1.0), 0.0)


def _places(keys: np.ndarray, level: int, bits: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
    """Where a filter of so many bits marks keys that reach a level."""
    a = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    step = (a >> np.uint64(32)) | np.uint64(1)
    for k in range(PROBES):
        yield ((a + np.uint64(k) * step) % bits).astype(np.int64)


def count_filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """A Bloom filter that holds each key once per level of its count."""
    level = level_of(counts)
    bits = max(1024, int(level.sum()) * BITS_PER_ENTRY)
    cells = np.zeros(bits, bool)
    for k in range(1, int(level.max(initial=0)) + 1):
        keys, level = keys[level >= k], level[level >= k]
        for place in _places(keys, k, np.uint64(bits)):
            cells[place] = True
    return np.packbits(cells, bitorder="little").tobytes()


class PairFilters:
    """The filters of the groups from ``first`` on; a group without pairs has an empty one."""

    def __init__(self, groups: int, first: int, filters: list[bytes]):
        self.groups, self.first = groups, first
        self.size = np.array([len(x) for x in filters], np.int64)
        self.cells = np.frombuffer(b"".join(filters), np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each pair belongs to one of these groups."""
        group = group_of(keys, self.groups) - self.first
        return (group >= 0) & (group < len(self.size))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Probe level after level until one is missing."""
        group = group_of(keys, self.groups) - self.first
        start, bits = (np.cumsum(self.size) - self.size)[group], (8 * self.size[group]).astype(np.uint64)
        out, alive, level = np.zeros(len(keys), np.int64), np.flatnonzero(bits), 1
        while len(alive):
            inside = np.ones(len(alive), bool)
            for bit in _places(keys[alive], level, bits[alive]):
                inside &= (self.cells[start[alive] + (bit >> 3)] >> (bit & 7).astype(np.uint8)) & 1 > 0
            alive = alive[inside]
            out[alive] = level
            level += 1
        return out


def _merge_counts(table: pa.Table) -> pa.Table:
    """One group's filter, and of each word the pairs in the group that it begins: their count, exact and as held."""
    keys, left, counts = (
        np.frombuffer(b"".join(x.as_py() for x in table.column(name)), kind)
        for name, kind in (("keys", np.uint64), ("lefts", np.uint64), ("counts", np.int64))
    )
    order, first = _runs(keys)
    keys, left, counts = keys[order[first]], left[order[first]], np.add.reduceat(counts[order], first)
    follows = left != END
    cells = count_filter(keys[follows], counts[follows])
    held = np.where(follows, count_of(level_of(counts)), 0.0)
    order, first = _runs(left)
    return pa.table({
        "part": pa.array(np.full(len(first), table.column("part")[0].as_py(), np.int32)),
        "cells": pa.array([cells] + [None] * (len(first) - 1), pa.binary()),
        "key": left[order[first]].view(np.int64), "n": np.add.reduceat(counts[order], first),
        "held": np.add.reduceat(held[order], first),
    })


def count_pairs(texts: DataFrame, groups: int) -> DataFrame:
    """Count all pairs: ``part`` (the group) ``, cells`` (its filter, in one row) ``, key`` (a word) ``, n, held``."""
    packed = map_arrow(texts.select("text"), _local_counts(groups), [], "part int, keys binary, lefts binary, counts binary")
    return packed.groupBy("part").applyInArrow(_merge_counts, "part int, cells binary, key bigint, n bigint, held double")


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of keys in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


class Words(NamedTuple):
    """The frequent words."""

    hashes: np.ndarray  # sorted
    p: np.ndarray  # their probability
    log_after: np.ndarray  # log10 of what their successors' probabilities are divided by


class Model(NamedTuple):
    """What is known of the training texts."""

    words: Words
    counts: DataFrame  # of all words: key, n, held
    tokens: int
    distinct: int
    pairs: DataFrame
    groups: int

    def blocks(self, block_bytes: int) -> Iterator[PairFilters]:
        """The filters of all groups, some at a time."""
        filters = self.pairs.where("cells IS NOT NULL")
        size = np.zeros(self.groups, np.int64)
        for r in filters.select("part", F.octet_length("cells").alias("size")).collect():
            size[r["part"]] = r["size"]
        first = 0
        while first < self.groups:
            stop = max(first + 1, int(np.searchsorted(np.cumsum(size[first:]), block_bytes, side="right")) + first)
            rows = filters.where(F.col("part").between(first, stop - 1)).select("part", "cells").toArrow().to_pylist()
            cells = {r["part"]: r["cells"] for r in rows}
            yield PairFilters(self.groups, first, [cells.get(k, b"") for k in range(first, stop)])
            first = stop


def fit(spark: SparkSession, texts: DataFrame) -> Model:
    """Count the words and pairs of ``texts`` (``id``, ``text``)."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // BYTES_PER_GROUP
    pairs = stored(spark, count_pairs(texts, groups), "pair-counts")
    counts = stored(spark, pairs.groupBy("key").agg(F.sum("n").alias("n"), F.sum("held").alias("held")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    table = counts.where(F.col("n") >= max(1.0, tokens * WORD_SHARE)).toArrow()
    hashes, n, held = (table.column(c).to_numpy() for c in ("key", "n", "held"))
    hashes = hashes.astype(np.int64, copy=False).view(np.uint64)
    order = np.argsort(hashes)
    p = (n[order].astype(float) + 0.1) / (tokens + 0.1 * (distinct + 1))
    frequent = Words(hashes[order], p, np.log10(1 + held[order].astype(float) / PRIOR_TOKENS))
    return Model(frequent, counts, tokens, distinct, pairs, groups)


def _score(frequent, filters):
    """Score the tokens whose pair with the token before belongs to ``filters``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, pairs = frequent.value, filters.value
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                tokens, first = token_stream(part.column("text"))
                text = np.repeat(np.arange(len(part)), np.diff(first))
                keys = pair_key(np.concatenate([[END], tokens[:-1]]), tokens)
                follows = np.ones(len(tokens), bool)
                follows[first[:-1]] = False  # the first word of a text follows nothing
                here = np.flatnonzero(pairs.holds(keys))
                tokens, text, keys, follows = tokens[here], text[here], keys[here], follows[here]
                distinct, place = np.unique(keys, return_inverse=True)
                level = np.where(follows, pairs.levels(distinct)[place], 0)
                place, known = _find(w.hashes, tokens)
                rare, place = ~known, place[known]
                p = w.p[place]
                total = lambda values: pa.array(np.bincount(text[known], values, minlength=len(part)).astype(float))
                unknown = pa.StructArray.from_arrays(
                    [pa.array(tokens[rare].view(np.int64)), pa.array(level[rare].astype(np.int32))], ["key", "level"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in ("id", "row")), pa.array(np.bincount(text, minlength=len(part))),
                        pa.array(np.bincount(text[known], minlength=len(part))), total(np.log10(p)),
                        total(np.log10(p + count_of(level[known]) / PRIOR_TOKENS) - w.log_after[place]),
                        lists(unknown, text[rare], len(part)),
                    ],
                    ["id", "row", "n_tokens", "n_known", "base", "score", "rare"],
                )

    return run


def score_texts(
    spark: SparkSession, docs: DataFrame, training: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every text with a model of ``training`` (same columns).

    Returns ``id, n_tokens`` (words without white space, ASCII letters in lower case, and one end token) ``, n_known``
    (tokens that occur in training) ``, train_tokens, base_score`` (sum of the tokens' own log10 probabilities) and
    ``score`` (log10 probability of the text).  A null or empty text is its end token alone; repeated rows are scored
    alike; without training texts all tokens are equally likely.
    """
    model = fit(spark, id_and_text(training, id_col, text_col))
    frequent = spark.sparkContext.broadcast(model.words)
    texts = id_and_text(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    passes = []
    for filters in model.blocks(block_bytes):
        if not passes and filters.first + len(filters.size) < model.groups:
            texts = stored(spark, texts, "numbered-texts")  # all passes must see the same row numbers
        shared = spark.sparkContext.broadcast(filters)
        scored = map_arrow(
            texts, _score(frequent, shared), ["id", "row"],
            "n_tokens bigint, n_known bigint, base double, score double, rare array<struct<key:bigint,level:int>>",
        )
        passes.append(stored(spark, scored if not passes else scored.drop("id"), "text-scores"))
        shared.destroy()
    n, held = F.coalesce("n", F.lit(0)), F.coalesce("held", F.lit(0.0))
    p = (n + 0.1) / (model.tokens + 0.1 * (model.distinct + 1))
    count = F.when(F.col("level") > 0, F.pow(F.lit(LEVEL_RATIO), F.col("level") - 1)).otherwise(0.0)
    rare = reduce(DataFrame.unionAll, [x.select("row", F.inline("rare")) for x in passes]).join(model.counts, "key", "left").select(
        "row", F.lit(0).cast("long").alias("n_tokens"), (n > 0).cast("long").alias("n_known"), F.log10(p).alias("base"),
        (F.log10(p + count / PRIOR_TOKENS) - F.log10(1 + held / PRIOR_TOKENS)).alias("score"),
    )
    sums = ["n_tokens", "n_known", "base", "score"]
    rest = reduce(DataFrame.unionAll, [x.select("row", *sums) for x in passes[1:]], rare)
    rest = rest.groupBy("row").agg(*(F.sum(c).alias(f"more_{c}") for c in sums))
    n_tokens, n_known, base, score = (F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in sums)
    return passes[0].join(rest, "row", "left").select(
        "id", n_tokens.alias("n_tokens"), n_known.alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), score.alias("score"),
    )


def is_held_out() -> F.Column:
    """A tenth of the documents, chosen by id, never serves for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a model of those not held out.

    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = score_texts(spark, docs, docs.where(~is_held_out())).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

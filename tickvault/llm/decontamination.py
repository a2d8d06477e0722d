"""Benchmark decontamination with suffix arrays of the training texts.

Every task sorts the word suffixes of its texts into a suffix array and looks
up every suffix of the benchmark items in it by binary search.  A hit is a
verbatim run of at least ``window`` words (a shorter item must occur whole);
neighbouring hits on one diagonal join into the longest match, reported with
its place in the text and in the item.

Only suffixes that begin like a benchmark window and go on with benchmark words
enter the array, since no other suffix can match.  Suffixes are compared on
``window`` words, which is all a hit needs.

The benchmark is read in blocks of at most ``BLOCK_BYTES`` of text, and only one
block is broadcast per pass, so a large benchmark means more passes and not a
larger broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import id_and_text, lists, map_arrow
from tickvault.llm.text_words import Words, slices, words

BLOCK_BYTES = 16 << 20
WINDOW_WORDS = 13

MATCH = "struct<item_id:bigint,doc_word:int,item_word:int,n_words:int>"
SPAN = "struct<start:int,stop:int>"
_CARRIED = ["id", "text", "spans_before", "matches_before"]


class Suffixes(NamedTuple):
    """The benchmark suffixes of one block that hold a whole window."""

    vocabulary: np.ndarray  # sorted word hashes
    shortest: np.ndarray  # by word code: words in the shortest window that begins with it
    low: np.ndarray  # search keys: the window, then the smallest rest
    high: np.ndarray  # the window, then the largest rest
    size: np.ndarray  # words in the window
    item: np.ndarray
    item_word: np.ndarray
    window: int


def _keys(codes: np.ndarray) -> np.ndarray:
    """Rows of word codes as byte strings that sort alike."""
    return np.ascontiguousarray(codes.astype(">u4")).view(f"S{4 * codes.shape[1]}").ravel()


def benchmark_suffixes(item_ids: list[int], texts: list[str | None], window: int = WINDOW_WORDS) -> Suffixes:
    """Prepare the suffixes of some benchmark items for the search."""
    w = words(pa.array(texts, pa.string()), "alnum", lower=True)
    vocabulary, codes = np.unique(w.hashes, return_inverse=True)
    codes = codes.astype(np.int64) + 1
    n = np.diff(w.first)
    size = np.minimum(n, window)
    count = np.where(n > 0, n - size + 1, 0)
    owner = np.repeat(np.arange(len(n)), count)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    size = size[owner]
    inside = np.arange(window) < size[:, None]
    place = np.minimum((w.first[owner] + at)[:, None] + np.arange(window), max(len(codes) - 1, 0))
    rows = codes[place] if len(codes) else np.zeros((0, window), np.int64)
    shortest = np.full(len(vocabulary) + 1, 1 << 30)
    if len(rows):
        np.minimum.at(shortest, rows[:, 0], size)
    return Suffixes(
        vocabulary, shortest, _keys(np.where(inside, rows, 0)), _keys(np.where(inside, rows, 0xFFFFFFFF)),
        size, np.asarray(item_ids, np.int64)[owner], at, window,
    )


def search(w: Words, s: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Look every benchmark suffix up in the suffix array of some texts: (word position, suffix) of each hit."""
    none = np.zeros(0, np.int64)
    if not len(s.vocabulary) or not len(w.hashes):
        return none, none
    code = np.minimum(np.searchsorted(s.vocabulary, w.hashes), len(s.vocabulary) - 1)
    code = np.where(s.vocabulary[code] == w.hashes, code + 1, 0)
    suffix = np.flatnonzero(s.shortest[code] <= s.window)
    stop = np.append(np.flatnonzero(code == 0), len(code))
    known = np.minimum(
        stop[np.searchsorted(stop, suffix)], w.first[np.searchsorted(w.first, suffix, side="right")]
    ) - suffix
    long_enough = known >= s.shortest[code[suffix]]
    suffix, known = suffix[long_enough], known[long_enough]
    if not len(suffix):
        return none, none
    place = suffix[:, None] + np.arange(s.window)
    keys = _keys(np.where(np.arange(s.window) < known[:, None], code[np.minimum(place, len(code) - 1)], 0))
    order = np.argsort(keys, kind="stable")
    keys, suffix = keys[order], suffix[order]
    low, high = np.searchsorted(keys, s.low, side="left"), np.searchsorted(keys, s.high, side="right")
    found = high - low
    query = np.repeat(np.arange(len(found)), found)
    rank = np.arange(len(query)) - np.repeat(np.cumsum(found) - found, found)
    return suffix[low[query] + rank], query


def _longest(position: np.ndarray, query: np.ndarray, w: Words, s: Suffixes) -> tuple[np.ndarray, ...]:
    """Join hits that continue each other: text, item, first word in the text and in the item, words."""
    text = np.searchsorted(w.first, position, side="right") - 1
    item, item_word, size = s.item[query], s.item_word[query], s.size[query]
    order = np.lexsort((position, position - item_word, item, text))
    text, item, position, item_word, size = (x[order] for x in (text, item, position, item_word, size))
    new = np.ones(len(order), bool)
    new[1:] = (
        (text[1:] != text[:-1]) | (item[1:] != item[:-1])
        | (position[1:] != position[:-1] + 1) | (item_word[1:] != item_word[:-1] + 1)
    )
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(order)) - 1 if len(begin) else begin
    return text[begin], item[begin], position[begin] - w.first[text[begin]], item_word[begin], (
        position[last] + size[last] - position[begin]
    )


def _covered(position: np.ndarray, size: np.ndarray, w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Disjoint word ranges that the hits cover: text, first word, word after the last."""
    edge = np.zeros(len(w.hashes) + 1, np.int64)
    np.add.at(edge, position, 1)
    np.add.at(edge, position + size, -1)
    inside = np.cumsum(edge)[:-1] > 0
    step = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
    fence = np.zeros(len(inside) + 1, bool)
    fence[w.first] = True
    both = np.append(inside, False) & np.insert(inside, 0, False) & fence
    start = np.flatnonzero((step == 1) | both)
    stop = np.flatnonzero((step == -1) | both)
    text = np.searchsorted(w.first, start, side="right") - 1
    return text, start - w.first[text], stop - w.first[text]


def _pass(suffixes, last: bool):
    """One pass over the texts with one block of the benchmark; the texts go on only if another pass follows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = suffixes.value
        for batch in batches:
            for part in slices(batch, "text"):
                w = words(part.column("text"), "alnum", lower=True)
                position, query = search(w, s)
                text, start, stop = _covered(position, s.size[query], w)
                spans = pa.StructArray.from_arrays(
                    [pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))], ["start", "stop"]
                )
                owner, item, doc_word, item_word, n = _longest(position, query, w, s)
                matches = pa.StructArray.from_arrays(
                    [pa.array(item), *(pa.array(x.astype(np.int32)) for x in (doc_word, item_word, n))],
                    ["item_id", "doc_word", "item_word", "n_words"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"), pa.nulls(len(part), pa.string()) if last else part.column("text"),
                        part.column("spans_before"), part.column("matches_before"), pa.array(np.diff(w.first)),
                        lists(spans, text, len(part)), lists(matches, owner, len(part)),
                    ],
                    [*_CARRIED, "n_words", "spans", "matches"],
                )

    return run


def _words_in(spans: str) -> F.Column:
    """Words in the union of word ranges."""
    return F.expr(
        f"aggregate(array_sort({spans}), struct(0L AS n, 0 AS upto), "
        "(a, s) -> struct(a.n + greatest(0, s.stop - greatest(s.start, a.upto)) AS n, greatest(a.upto, s.stop) AS upto), "
        "a -> a.n)"
    )


def find_contamination(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Verbatim benchmark passages in every text.

    Returns one row per row of ``docs``: ``id``, ``n_words``, ``n_hit`` (words inside a match) and ``matches``
    (item, place in the text, place in the item, words).  Words are runs of letters and digits, ASCII letters in
    lower case.  A null or empty text has no words; an item without words never matches; repeated rows are each
    judged; an empty benchmark leaves every text clean.
    """
    items = benchmark.select(
        benchmark[item_col].cast("long").alias("item"), benchmark[item_text_col].cast("string").alias("text")
    ).where("item IS NOT NULL AND text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    found = id_and_text(docs, id_col, text_col).select(
        "id", "text", F.expr(f"CAST(array() AS array<{SPAN}>)").alias("spans"),
        F.expr(f"CAST(array() AS array<{MATCH}>)").alias("matches"),
    )
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        suffixes = spark.sparkContext.broadcast(
            benchmark_suffixes([r["item"] for r in rows], [r["text"] for r in rows], window)
        )
        found = map_arrow(
            found.select("id", "text", F.col("spans").alias("spans_before"), F.col("matches").alias("matches_before")),
            _pass(suffixes, block == blocks - 1), _CARRIED,
            f"n_words bigint, spans array<{SPAN}>, matches array<{MATCH}>",
        ).select(
            "id", "text", "n_words", F.concat("spans_before", "spans").alias("spans"),
            F.concat("matches_before", "matches").alias("matches"),
        )
    return found.select("id", "n_words", _words_in("spans").alias("n_hit"), "matches")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark passages of 13 words or whole shorter items, and which are contaminated.

    A document is contaminated if such passages make up a twentieth of its words or more.  One row per document:
    ``doc_id, n_words, n_hit, n_items, items_sha256`` (of the sorted, comma-joined item ids) ``, contaminated,
    longest_match`` (words).
    """
    found = find_contamination(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    items = F.array_sort(F.transform(F.array_distinct(F.col("matches.item_id")), lambda x: x.cast("string")))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
        F.coalesce(F.array_max(F.col("matches.n_words")), F.lit(0)).alias("longest_match"),
    )


def is_contaminated() -> F.Column:
    """Whether matches cover a twentieth of a text's words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))

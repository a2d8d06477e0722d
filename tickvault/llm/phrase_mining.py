"""Collocations: phrases of two to five words that occur far more often than their parts would by chance.

Phrases are counted exactly, in counting quotient filters.  A phrase is a row of
64-bit word ids.  An invertible permutation turns its first id into a hash of
the whole phrase, whose leading bits, the quotient, say where the counter lies;
the remainder keeps all other bits, so nothing is lost and phrases can be read
back.  Tasks build sorted filters for their texts, and filters are merged
quotient by quotient.

A phrase is no more frequent than its words and word pairs.  So texts are read
three times: for words, for pairs of frequent words, and for longer phrases made
of frequent pairs.  What is frequent travels to the tasks as a bitmap of fixed
size; a bit set by chance costs a counter and never changes a count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import sha256
from itertools import count
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.bitmaps import bitmap_of, marked
from tickvault.llm.common import lists, map_arrow, stored
from tickvault.llm.text_words import PIECE_ENDS, combine, mix, slices, words
from tickvault.operators.analytics import top_k_per_group

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
BITMAP_BITS = 27  # a bitmap of 16 MB
SLICE_BYTES = 8 << 20
WORDS_PER_QUOTIENT = 1 << 19
NO_LANGUAGE = "und"


def _ids(part: pa.RecordBatch, seed: int):
    """The words of some texts and their ids; equal words of different languages have different ids."""
    found = words(part.column("text"), "piece", lower=True, seed=seed)
    language = part.column("lang").dictionary_encode()
    codes = np.array([int.from_bytes(sha256(x.encode()).digest()[:8], "little") for x in language.dictionary.to_pylist()], np.uint64)
    text = found.text_of_word()
    return found, text, combine(codes[language.indices.to_numpy()[text]], found.hashes)


def _word_counts(seed: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found, text, ids = _ids(part, seed)
                distinct, place, n = np.unique(ids, return_index=True, return_counts=True)
                start, size = found.start[place], (found.end - found.start)[place]
                offsets = np.concatenate([[0], np.cumsum(size)])
                taken = found.data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
                names = pa.LargeStringArray.from_buffers(len(place), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distinct.view(np.int64)), part.column("lang").take(pa.array(text[place])), names.cast(pa.string()), pa.array(n)],
                    ["id", "lang", "word", "n"],
                )

    return run


def permute(phrases: np.ndarray) -> np.ndarray:
    """Turn the first id of each row into a hash of the row; applied twice, it gives the rows back."""
    rest = reduce(combine, phrases.T[1:], np.zeros(len(phrases), np.uint64))
    out = phrases.copy()
    out[:, 0] ^= mix(rest)
    return out


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in ascending order of their first column, with their summed counts."""
    order = np.argsort(keys[:, 0], kind="stable")
    same = keys[order[1:], 0] == keys[order[:-1], 0]
    if (same & (keys[order[1:]] != keys[order[:-1]]).any(axis=1)).any():  # different phrases share a hash
        order = np.lexsort(keys.T[::-1])
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), (keys[1:] != keys[:-1]).any(axis=1)]))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def pack(keys: np.ndarray, counts: np.ndarray, quotient_bits: int) -> Iterator[tuple[int, bytes, bytes]]:
    """A filter as runs of one quotient each: quotient, remainders, counts."""
    quotient = keys[:, 0] >> np.uint64(64 - quotient_bits)
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), quotient[1:] != quotient[:-1]]))
    low = 8 - quotient_bits // 8
    for a, b in zip(starts, np.append(starts, len(keys))[1:], strict=True):
        first = np.ascontiguousarray(keys[a:b, 0]).view(np.uint8).reshape(-1, 8)[:, :low]
        yield int(quotient[a]), first.tobytes() + keys[a:b, 1:].tobytes(), counts[a:b].astype(np.uint32).tobytes()


def unpack(quotient: int, remainders: bytes, counts: bytes, width: int, quotient_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of one run."""
    n, low = len(counts) // 4, 8 - quotient_bits // 8
    first = np.zeros((n, 8), np.uint8)
    first[:, :low] = np.frombuffer(remainders, np.uint8, n * low).reshape(n, low)
    keys = np.empty((n, width), np.uint64)
    keys[:, 0] = first.view(np.uint64)[:, 0] | np.uint64(quotient << (64 - quotient_bits))
    keys[:, 1:] = np.frombuffer(remainders[n * low :], np.uint64).reshape(n, width - 1)
    return keys, np.frombuffer(counts, np.uint32).astype(np.int64)


def _phrase_counts(seed: int, widths: range, quotient_bits: int, bits: int, frequent_words, frequent_pairs) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found, text, ids = _ids(part, seed)
                piece = np.cumsum(PIECE_ENDS[found.data])[found.start]
                good = marked(frequent_words.value, ids, bits)
                joined = good[1:] & good[:-1] & (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
                if frequent_pairs is not None:
                    at = np.flatnonzero(joined)
                    pairs = permute(np.stack([ids[at], ids[at + 1]], axis=1))
                    joined[at[~marked(frequent_pairs.value, pairs[:, 0], bits)]] = False
                rows = []
                for width in widths:
                    size = max(0, len(ids) - width + 1)
                    at = np.flatnonzero(reduce(np.logical_and, [joined[k : k + size] for k in range(width - 1)])) if size else np.zeros(0, int)
                    keys, n = add_up(permute(np.stack([ids[at + k] for k in range(width)], axis=1)), np.ones(len(at), np.int64))
                    rows += [(width, *run) for run in pack(keys, n, quotient_bits)]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("width", "quotient", "remainders", "counts"), r, strict=True)) for r in rows],
                    pa.schema([("width", pa.int32()), ("quotient", pa.int64()), ("remainders", pa.binary()), ("counts", pa.binary())]),
                )

    return run


def _merge(quotient_bits: int, least: int) -> Callable[[pa.Table], pa.Table]:
    """Merge the runs of one quotient and keep the frequent phrases."""

    def run(table: pa.Table) -> pa.Table:
        width, quotient = table.column("width")[0].as_py(), table.column("quotient")[0].as_py()
        runs = [
            unpack(quotient, r.as_py(), n.as_py(), width, quotient_bits)
            for r, n in zip(table.column("remainders"), table.column("counts"), strict=True)
        ]
        keys, n = add_up(np.concatenate([k for k, _ in runs]), np.concatenate([n for _, n in runs]))
        keys, n = keys[n >= least], n[n >= least]
        ids = permute(keys).view(np.int64)
        return pa.table({
            "ids": lists(ids.ravel(), np.repeat(np.arange(len(n)), width), len(n)), "n": pa.array(n), "mark": pa.array(keys[:, 0].copy().view(np.int64)),
        })

    return run


def count_words(spark: SparkSession, texts: DataFrame, least: int) -> tuple[DataFrame, int]:
    """Counts of all words, ``id, lang, word, n``, and the seed of their ids, by which no frequent id stands for two words."""
    for seed in count():
        found = map_arrow(texts, _word_counts(seed), [], "id bigint, lang string, word string, n bigint")
        counted = stored(spark, found.groupBy("id", "lang", "word").agg(F.sum("n").alias("n")), "phrase-words")
        shared = counted.groupBy("id").agg(F.count("*").alias("words"), F.sum("n").alias("n"))
        if shared.where((F.col("words") > 1) & (F.col("n") >= least)).isEmpty():
            return counted, seed


def count_phrases(spark: SparkSession, texts: DataFrame, counted: DataFrame, seed: int, least: int, bits: int = BITMAP_BITS) -> DataFrame:
    """All phrases of two words and more that occur ``least`` times: ``ids, n``."""
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    quotient_bits = max(8, ceil(log2(1 + total / WORDS_PER_QUOTIENT)))

    def counts(widths: range, frequent_pairs) -> DataFrame:
        function = _phrase_counts(seed, widths, quotient_bits, bits, frequent_words, frequent_pairs)
        runs = map_arrow(texts, function, [], "width int, quotient bigint, remainders binary, counts binary")
        merged = runs.groupBy("width", "quotient").applyInArrow(_merge(quotient_bits, least), "ids array<bigint>, n bigint, mark bigint")
        return stored(spark, merged, "phrase-counts")

    frequent_words = bitmap_of(spark, counted.where(F.col("n") >= least).select(F.col("id").alias("mark")), bits)
    pairs = counts(range(2, 3), None)
    longer = counts(range(3, LONGEST + 1), bitmap_of(spark, pairs, bits))
    return pairs.unionByName(longer).drop("mark")


def mine_phrases(
    spark: SparkSession, docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT, top: int = TOP,
    bits: int = BITMAP_BITS,
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``n`` the number of words.  Of the places to cut a phrase in two, the one counts that
    explains it best: ``l`` and ``r`` are the frequencies of its parts, and ``score`` is 1000 a n / (l r), rounded down.  A phrase that
    never occurs outside a longer one is left to the longer one.  Null texts are empty; a null language is ``und``.
    Repeated rows count each time.  No rows give no rows.
    """
    texts = docs.select(
        F.coalesce(docs[lang_col].cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text")
    )
    counted, seed = count_words(spark, texts, least)
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counted.where(F.col("n") >= least)
    phrases = count_phrases(spark, texts, counted, seed, least, bits)
    parts = phrases.unionByName(frequent.select(F.array("id").alias("ids"), "n"))
    inner = phrases.where(F.size("ids") > 2).select("n", F.explode(F.expr("""
        flatten(transform(sequence(2, size(ids) - 1), w -> transform(sequence(1, size(ids) - w + 1), k -> slice(ids, k, w))))""")).alias("ids"))
    swallowed = inner.groupBy("ids").agg(F.max("n").alias("longer"))
    alone = phrases.join(swallowed, "ids", "left").where("longer IS NULL OR longer < n").select("ids", F.col("n").alias("a"))
    cut = alone.join(frequent.join(totals, "lang").select("id", "lang", "total"), F.col("ids")[0] == F.col("id")).select(
        "ids", "a", "lang", F.col("total").alias("n"), F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("k")
    )
    of = lambda name, side: parts.select(F.col("ids").alias(side), F.col("n").alias(name))
    cuts = (
        cut.withColumn("left", F.expr("slice(ids, 1, k)")).withColumn("right", F.expr("slice(ids, k + 1, size(ids))"))
        .join(of("l", "left"), "left").join(of("r", "right"), "right")
        .withColumn("score", F.expr("(1000 * cast(a AS decimal(19, 0)) * cast(n AS decimal(19, 0))) div (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))"))
    )
    scored = stored(
        spark, cuts.groupBy("lang", "ids", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("best")).select("lang", "ids", "a", "n", "best.*"),
        "phrase-scores",
    )
    # Only phrases that can be among the top, ties included, get their words back.
    last = top_k_per_group(scored.select("lang", "score", "a"), ["lang"], [F.desc("score"), F.desc("a")], top, salt_col=None)
    last = last.groupBy("lang").agg(F.min(F.struct("score", "a")).alias("last"))
    best = scored.join(last, "lang").where(F.struct("score", "a") >= F.col("last"))
    spelled = (
        best.select("*", F.posexplode("ids").alias("at", "id")).join(frequent.select("id", "word"), "id")
        .groupBy("lang", "ids", "a", "l", "r", "n", "score").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("found"))
        .withColumn("phrase", F.expr("array_join(found.word, ' ')"))
    )
    ranked = top_k_per_group(spelled.drop("ids", "found"), ["lang"], [F.desc("score"), F.desc("a"), "phrase"], top, salt_col="phrase")
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2000 phrases of each language in all documents."""
    return mine_phrases(spark, spark.read.parquet(f"{folder}/documents.parquet"))

"""Token ids of a corpus in Parquet files that can be read selectively.

The files hold the documents in ascending id order, one list of ids per row.
Ids are dictionary or delta encoded; small row groups and pages with their
indexes let a reader fetch a range of documents, or the lengths alone, without
touching the rest.

A text is cut at ASCII white space before it goes to the tokenizer, and each
distinct piece is encoded once and remembered.  This gives the ids of the whole
text for tokenizers that drop white space and never join pieces across it.  If
the tokenizer itself parts words from the marks behind them, or ignores case,
so does the cut: then far fewer pieces are distinct.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import id_and_text, lists, made_once, map_arrow
from tickvault.llm.text_words import LOWER, WORD_BYTES, distinct_runs, slices, text_bytes
from tickvault.session import scratch_dir

#: Writer settings for each encoding of the ids.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.writer.version": "PARQUET_1_0"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
#: Distinct pieces that a worker remembers before it starts afresh.
REMEMBERED = 400_000
#: Words that go to the tokenizer as one text.
JOINED = 500
_ALNUM = np.zeros(256, bool)
_ALNUM[list((string.ascii_letters + string.digits).encode())] = True


class WordEncoder:
    """Encodes UTF-8 texts piece by piece and remembers the pieces."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.marks = np.zeros(256, bool)
        self.marks[[ord(c) for c in string.punctuation if self._parts(c)]] = True
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        # Some vocabularies mark the last piece of each word.
        self.suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if self.suffix:
            vocabulary = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[k for t, k in vocabulary.items() if t.endswith(self.suffix)]] = True
        self._forget()

    def _parts(self, mark: str) -> bool:
        """Whether a word always ends before this mark; not so for apostrophes and for marks of added tokens."""
        splitter = self.tokenizer.pre_tokenizer
        if splitter is None or mark == "'" or any(mark in token for token in self.added):
            return False
        return all(splitter.pre_tokenize_str(c + mark + after)[0][1] == (0, 1) for c in "a1é" for after in ("", c, mark))

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.first = np.zeros(1, np.int64)

    def _encode_words(self, words: list[bytes]) -> list[list[int] | None]:
        """Encode words of letters in one text, which is faster, and cut its ids where words end; None if that fails."""
        ids = self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids
        end = (np.flatnonzero(self.ends_word[np.array(ids, np.int64)]) + 1).tolist()
        if len(end) != len(words) or end[-1] != len(ids):
            return [None] * len(words)
        return [ids[a:b] for a, b in zip([0, *end], end)]

    def _learn(self, pieces: list[bytes]) -> None:
        plain = [k for k, p in enumerate(pieces) if self.suffix and p.isalpha()]  # of bytes, so ASCII letters only
        new = [None] * len(pieces)
        for a in range(0, len(plain), JOINED):
            some = plain[a : a + JOINED]
            for k, ids in zip(some, self._encode_words([pieces[k] for k in some])):
                new[k] = ids
        rest = [k for k, ids in enumerate(new) if ids is None]
        texts = [pieces[k].decode("utf-8", "replace") for k in rest]
        for k, e in zip(rest, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            new[k] = e.ids
        sizes = np.fromiter(map(len, new), np.int64, len(new))
        flat = np.fromiter(chain.from_iterable(new), np.int32, int(sizes.sum()))
        self.known.update(zip(pieces, range(len(self.first) - 1, len(self.first) - 1 + len(pieces))))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, flat])

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the number of ids of each text."""
        data, offsets = text_bytes(column)
        if self.ignores_case:
            lower = LOWER[data]
            content = lower.tobytes()
            if not any(token.lower().encode() in content for token in self.added):
                data = lower
        # A piece is a word with the white space before it, or the marks behind a word and what follows them.
        inside = WORD_BYTES["space"][data]
        cut = np.zeros(len(data), bool)
        letter = _ALNUM[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # À to ÿ without the signs × and ÷
        cut[1:] = (inside[:-1] & ~inside[1:]) | (letter[:-1] & self.marks[data[1:]])
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(cut)
        code, pieces = distinct_runs(data, start)
        pieces = [p.strip() for p in pieces]
        if len(self.known) > REMEMBERED:
            self._forget()
        new = set(pieces).difference(self.known)
        if new:
            self._learn(list(new))
        code = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[code]
        count = np.diff(np.searchsorted(start, offsets))
        size = self.first[code + 1] - self.first[code]
        before = np.concatenate([[0], np.cumsum(size)])
        word_end = np.cumsum(count)
        n_ids = before[word_end] - before[word_end - count] + 1
        text = np.repeat(np.arange(len(count)), count)
        out = np.full(int(n_ids.sum()), end_id, np.int32)
        source = np.arange(before[-1]) + np.repeat(self.first[code] - before[:-1], size)
        out[np.arange(before[-1]) + np.repeat(text, size)] = self.ids[source]
        return out, n_ids


def _encode(tokenizer_json, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = made_once(WordEncoder, tokenizer_json.value), 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, n = encoder.encode(part.column("text"), end_id)
                before = start + np.cumsum(n) - n
                start += int(n.sum())
                owner = np.repeat(np.arange(len(n)), n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("part"), pa.array(before), pa.array(n), lists(ids, owner, len(n))],
                    ["id", "part", "start_in_part", "n_tokens", "ids"],
                )

    return run


def write_tokens(
    spark: SparkSession, docs: DataFrame, path: str, tokenizer_json: str, *, end_id: int, id_col: str = "doc_id",
    text_col: str = "text", encoding: str = "dictionary", row_group_bytes: int = ROW_GROUP_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Encode every text and write the ids to ``path`` in ascending id order.

    ``tokenizer_json`` is the content of a tokenizer file.  A null or empty text holds the end id alone; rows without an
    id come first; rows that repeat an id follow each other in the order of their texts; no rows make a table without
    rows.  Columns: ``id, part`` (number of the file in order) ``, start_in_part, n_tokens, ids``.
    """
    content = spark.sparkContext.broadcast(tokenizer_json)
    ordered = (
        id_and_text(docs, id_col, text_col).repartitionByRange("id").sortWithinPartitions("id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    tokens = map_arrow(
        ordered, _encode(content, end_id), ["id", "part"], "start_in_part bigint, n_tokens bigint, ids array<int>"
    )
    options = ENCODINGS[encoding] | {"parquet.block.size": row_group_bytes, "parquet.page.size": page_bytes}
    tokens.write.options(**options).parquet(path)


def read_tokens(spark: SparkSession, path: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """Stored documents with ``start``, the number of ids before each in the whole corpus.

    Only the row groups and pages that hold the ids from ``first_id`` to ``last_id`` are read, and only the columns
    that the caller selects.
    """
    tokens = spark.read.parquet(path)
    # One row per file: where its ids begin.
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.expr("sum(n) OVER (ORDER BY part) - n").alias("offset")
    )
    if first_id is not None:
        tokens = tokens.where(F.col("id") >= first_id)
    if last_id is not None:
        tokens = tokens.where(F.col("id") <= last_id)
    return tokens.join(parts, "part").select(
        "id", (F.col("offset") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values, at = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "start", "n_tokens")), pa.array(sums, pa.int64())],
            ["id", "start", "n_tokens", "ids_crc32"],
        )


def token_file_digest(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files, read them back and describe each document's ids.

    Returns ``doc_id, start`` (ids of all documents before it) ``, n_tokens`` (with the end id 2) ``, ids_crc32`` (of
    the ids as little-endian 32-bit integers).  ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = scratch_dir(spark, "tokens")
    write_tokens(spark, spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_json, end_id=2)
    stored = read_tokens(spark, path)
    return map_arrow(stored, _checksums, ["id", "start", "n_tokens"], "ids_crc32 bigint").withColumnRenamed("id", "doc_id")

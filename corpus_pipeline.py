"""Clean a text corpus and encode it: each stage works on what the stage before it kept.

A stage is a function of ``(spark, docs, folder)``; ``folder`` holds the other tables,
here ``benchmark``.  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import stored
from tickvault.llm.decontamination import find_contamination, is_contaminated
from tickvault.llm.exact_dedup import find_copies
from tickvault.llm.jaccard_join import group_near_duplicates
from tickvault.llm.language_id import UNKNOWN, fit, identify, texts_with_letter
from tickvault.llm.piece_sampling import load_pieces, sample_pieces


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Every row as one column ``row`` beside its text, so that an operator can carry it."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"].alias("text"), docs["doc_id"].alias("key"))


def _by_text(docs: DataFrame) -> DataFrame:
    """Rows with an id of their own for each text, as a document id may stand for several; it sorts like ``doc_id``."""
    return docs.withColumn("text_id", F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text")))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a language: those that are null or have no letter, whether or not any text is labelled."""
    network = fit(docs)
    if network is None:
        return texts_with_letter(_whole_rows(docs), id_col="row").select("id.*")
    found = identify(spark, _whole_rows(docs), network, id_col="row")
    return found.where(F.col("lang_pred") != UNKNOWN).select("id.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each text, the one with the largest id; of repeated rows one stays.

    A null text counts as empty.  A row without an id stays only if no copy of its text has one.
    """
    rows = _by_text(docs)
    copies = find_copies(spark, rows, id_col="text_id").where("NOT kept")
    return rows.join(copies.select(F.col("id").alias("text_id")).distinct(), "text_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles, the one with the smallest id.

    Texts without words and rows without an id link with nothing and stay; rows that repeat an id and its text stay or go together.
    """
    rows = _by_text(docs).withColumn("text_id", F.when(F.col("doc_id").isNotNull(), F.col("text_id")))
    copies = group_near_duplicates(spark, rows, id_col="text_id").where("id <> component")
    return rows.join(copies.select(F.col("id").alias("text_id")).distinct(), "text_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more; null texts stay, repeated rows are judged alike."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = find_contamination(spark, _whole_rows(docs), benchmark, id_col="row")
    return found.where(~is_contaminated()).select("id.*")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled piece ids of every document: ``doc_id, samples``; a null text has one sample without pieces, repeated rows get equal ones."""
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sample_pieces(spark, docs, pieces).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_languages),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("pieces", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; what each returns is written to shared storage first."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs

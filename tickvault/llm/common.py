"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.session import scratch_dir, ship_package


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Two columns ``id`` and ``text`` (null text: empty), whatever else the table holds.

    The id may have any type; a struct of the whole row lets a caller carry its rows through an operator.
    """
    return docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))


def stored(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder that all executors share and read it back.

    Later steps then start from files instead of from work that a lost executor held, so what was shuffled on the way is
    freed as soon as the frame is written and does not wait on the disks for a garbage collection.
    """
    path = scratch_dir(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    _give_back()  # an operator may have prepared a model or a bitmap here
    return spark.read.schema(frame.schema).parquet(path)


def _give_back() -> None:
    """Return memory that is free in this process to the system, which neither Arrow nor the C library does by itself."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def _freeing(function: Callable) -> Callable:
    """The same function for a worker that stays for later tasks: what a task used does not stay with it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            _give_back()

    return run


def map_arrow(
    frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], kept: list[str], added: str
) -> DataFrame:
    """``mapInArrow`` with this package at hand in the Python workers.

    The function returns the columns ``kept`` of the frame and those ``added`` (as in CREATE TABLE), in that order.
    """
    ship_package(frame.sparkSession)
    fields = [T.StructField(name, frame.schema[name].dataType) for name in kept] + T.StructType.fromDDL(added).fields
    return frame.mapInArrow(_freeing(function), T.StructType(fields))


def lists(values: np.ndarray | pa.Array, owner: np.ndarray, count: int) -> pa.ListArray:
    """A list column: ``owner`` (ascending) says which of ``count`` rows each value belongs to."""
    offsets = np.searchsorted(owner, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))


_MADE: dict = {}


def made_once(make: Callable, source):
    """``make(source)``, kept in a Python worker for its next tasks; only the newest object of each kind stays."""
    kept = _MADE.get(make)
    if kept is None or kept[0] is not source:
        kept = _MADE[make] = (source, make(source))
    return kept[1]

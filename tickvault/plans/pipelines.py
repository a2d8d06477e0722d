"""The whole-warehouse build: staging, ids, dimensions, facts, then the 58 tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators.marts import DIM_COMPANY_COLUMNS, fact_market_quotes
from tickvault.operators.storage import read_table, replace_partitions, replace_table
from tickvault.plans.concurrency import run_all
from tickvault.plans.mart_jobs import FACT_LAYOUT, build_dim_date, load_fact, merge_market_fact, read_market_fact
from tickvault.plans.quality_jobs import store_failures
from tickvault.plans.quarantine_jobs import quarantine_feeds
from tickvault.plans.recovery_jobs import complete_fact
from tickvault.plans.warehouse import Warehouse
from tickvault.sources.raw import MARKET_FEEDS


class BadValuesError(ValueError):
    """Staged records hold values that do not fit their columns."""


def market_marks(wh: Warehouse) -> dict:
    """The highest raw id of each market feed and the highest company id (under ``company``)."""
    parts = [wh.raw(feed).agg(F.max("id").alias("mark")).select(F.lit(feed).alias("name"), "mark") for feed in MARKET_FEEDS]
    parts.append(wh.ids().df.agg(F.max("company_id").cast("bigint").alias("mark")).select(F.lit("company").alias("name"), "mark"))
    return {r["name"]: r["mark"] or 0 for r in reduce(DataFrame.unionByName, parts).collect()}


def market_rows_since(wh: Warehouse, marks: dict) -> DataFrame:
    """Market snapshot rows that a merge after ``marks`` has to bring.

    These are the rows of every (symbol, day) that newer raw rows of any market
    feed touch, and all rows of companies mapped since.
    """
    touched = reduce(DataFrame.unionByName, [
        wh.staged(feed, lineage=True).where(F.col("raw_id") > marks[feed]).select("symbol", "date_key") for feed in MARKET_FEEDS
    ]).distinct().withColumn("touched", F.lit(True))
    mapped = wh.ids().df.where(F.col("company_id") > marks["company"]).select("symbol", F.lit(True).alias("mapped"))
    quotes = wh.staged("stock_quotes")
    wanted = (
        quotes.join(touched, ["symbol", "date_key"], "left").join(mapped, "symbol", "left")
        .where("touched OR mapped").select(*quotes.columns)
    )
    return fact_market_quotes(wanted, wh.staged("price_changes"), wh.staged("shares_float"), wh.ids(), wh.run_ts)


def _write_marks(wh: Warehouse, name: str, marks: dict) -> None:
    wh.spark.createDataFrame(list(marks.items()), "name string, mark bigint").write.mode("overwrite").parquet(wh.path("_meta", name))


def _read_marks(wh: Warehouse, name: str) -> dict | None:
    stored = read_table(wh.spark, wh.path("_meta", name))
    return None if stored is None else {r["name"]: r["mark"] for r in stored.collect()}


def merge_market(wh: Warehouse) -> DataFrame:
    """Bring the stored market snapshot up to date: in full on a first run, later by what is new since the last merge.

    A merge notes what it is about to bring before it starts and what it brought when it is done.  Where the two
    differ, a run was cut off in between and may have written some days; all days that it could have touched are
    then written anew from the staged rows, which gives the same result however far it came.
    """
    target = wh.path("marts", "fact_market_quotes")
    current, before, begun = market_marks(wh), _read_marks(wh, "market_marks"), _read_marks(wh, "market_marks_begun")
    whole = before is None or read_table(wh.spark, target) is None
    cut_off = begun is not None and begun != before
    if before == current and not cut_off and not whole:
        return read_market_fact(wh.spark, target)
    _write_marks(wh, "market_marks_begun", current)
    if whole or cut_off:
        build = wh.fact("fact_market_quotes")
        if not whole:
            build = build.join(market_rows_since(wh, before).select("date_key").distinct(), "date_key", "left_semi")
        replace_partitions(build, target, "date_key", ["id"])
        out = read_market_fact(wh.spark, target, like=build)
    else:
        out = merge_market_fact(wh, market_rows_since(wh, before))
    _write_marks(wh, "market_marks", current)
    return out


def run_warehouse(wh: Warehouse, quarantine: bool = False, recover: bool = False):
    """One warehouse refresh into ``wh.root``; returns the test report.

    Order: raw rows that landed since the last run are parsed and stored, and the staging views published
    over them (contracts enforced; a value that does not fit its column fails the run, unless ``quarantine``
    sets such records aside); the id map is
    extended (a first run when absent) and read back before any fact uses
    it; both dimensions are replaced; the six append facts load rows above
    their targets' load-time marks, with ``recover`` also those that earlier runs left out (a changed schema is refused); the market
    snapshot takes the days and companies that are new; finally all tests run and
    store their failing rows.  A second run with no new raw rows appends and
    merges nothing, so its report equals the first.
    """
    quarantine_feeds(wh)
    bad = wh.spark.read.parquet(wh.path("staging", "quarantine")).select("feed", "raw_id", "pos", "bad_columns").head(1)
    if bad and not quarantine:
        raise BadValuesError("{feed}, raw row {raw_id}, record {pos}: bad value in {bad_columns}".format(**bad[0].asDict()))
    wh.extend_ids()

    def dim_company():
        path = wh.path("marts", "dim_company")
        replace_table(wh.dim_company(), path)
        return wh.spark.read.parquet(path).select(*DIM_COMPANY_COLUMNS, "created_at")

    tasks = {
        "dim_date": lambda: build_dim_date(wh),
        "dim_company": dim_company,
        "fact_market_quotes": lambda: merge_market(wh),
    }
    for name in FACT_LAYOUT:
        tasks[name] = lambda name=name: (complete_fact if recover else load_fact)(wh, name)
    tables = run_all(tasks)
    return store_failures(wh, tables)


def refresh_warehouse(spark, raw_dir, root: str | None = None, run_ts=None, quarantine: bool = False, recover: bool = False):
    """Whole-warehouse entry point over the raw tables in ``raw_dir``; returns the 58-test report."""
    return run_warehouse(Warehouse(spark, raw_dir, root=root, run_ts=run_ts), quarantine, recover)

"""Quality jobs: build the warehouse's marts once, then run the 58 tests and reports over them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators import quality as Q
from tickvault.operators.marts import DIM_COMPANY_COLUMNS
from tickvault.operators.storage import replace_table
from tickvault.plans.concurrency import run_all
from tickvault.plans.mart_jobs import FACT_LAYOUT, build_dim_date, load_fact, merge_market_fact
from tickvault.plans.warehouse import Warehouse


def build_marts(wh: Warehouse, check_calendar: bool = False, names=None) -> dict:
    """First builds of dim_date, dim_company and the seven facts, written concurrently.

    The id map is written before any mart reads it.  Returns the stored
    tables read back, keyed by table name.
    """
    wh.ids()

    def dim_company():
        path = wh.path("marts", "dim_company")
        replace_table(wh.dim_company(), path)
        return wh.spark.read.parquet(path).select(*DIM_COMPANY_COLUMNS, "created_at")

    tasks = {
        "dim_date": lambda: build_dim_date(wh, check_coverage=check_calendar),
        "dim_company": dim_company,
        "fact_market_quotes": lambda: merge_market_fact(wh, wh.fact("fact_market_quotes")),
    }
    for name in FACT_LAYOUT:
        tasks[name] = (lambda n: (lambda: load_fact(wh, n)))(name)
    return run_all({name: task for name, task in tasks.items() if names is None or name in names})


def _marts(spark, raw_dir, names) -> dict:
    return build_marts(Warehouse(spark, raw_dir), names=set(names))


def mart_not_null_failures(spark, raw_dir):
    """NULL counts of the 29 columns the warehouse tests as not null."""
    return Q.not_null_counts(_marts(spark, raw_dir, Q.NOT_NULL_COLUMNS))


def mart_key_duplicates(spark, raw_dir):
    """Key values occurring more than once in the dimensions and facts."""
    return Q.key_duplicates(_marts(spark, raw_dir, Q.TABLE_KEYS))


def mart_accepted_value_failures(spark, raw_dir):
    """Values outside the accepted ranges of the calendar and statement columns."""
    return Q.accepted_value_failures(_marts(spark, raw_dir, [table for table, _, _ in Q.ACCEPTED_VALUES]))


def mart_orphan_keys(spark, raw_dir):
    """Fact rows whose company id or date key has no dimension row (14 relationship tests)."""
    related = [t for t in Q.WAREHOUSE_TESTS if t.kind == "relationships"]
    return Q.orphan_keys(_marts(spark, raw_dir, [name for t in related for name in (t.table, t.parent)]))


def primary_key_violations(spark, raw_dir):
    """Per table: could its tested key serve as a primary key (null and duplicated keys)?"""
    return Q.primary_key_report(_marts(spark, raw_dir, Q.TABLE_KEYS))


def test_table_name(test: Q.Test) -> str:
    return re.sub(r"[^a-z0-9]+", "_", test.name.lower()).strip("_")


def store_failures(wh: Warehouse, tables: dict, tests=Q.WAREHOUSE_TESTS) -> DataFrame:
    """Run the tests, overwrite each test's failing rows as its own table, report counts.

    ``tables`` are stored marts: each test scans only the columns it names.
    """
    def run(test):
        path = wh.path("tests", test_table_name(test))
        Q.failing_rows(test, tables).write.mode("overwrite").parquet(path)
        return wh.spark.read.parquet(path).count()

    counts = run_all({t.name: (lambda t=t: run(t)) for t in tests})
    rows = [(t.name, t.table, int(counts[t.name])) for t in tests]
    report = wh.spark.createDataFrame(rows, "test_name string, table_name string, failures bigint")
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def quality_failure_report(spark, raw_dir):
    """Run all 58 warehouse tests, store each test's failing rows, report each test's count."""
    wh = Warehouse(spark, raw_dir)
    return store_failures(wh, build_marts(wh))

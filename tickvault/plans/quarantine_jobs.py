"""Staging every feed although some values are bad."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickvault.operators.quarantine import bad_rows, good_rows, store_sorted_out, union_all, value_counts
from tickvault.operators.specs import SPECS
from tickvault.operators.staging import LINEAGE, enforce_contract, publish_view
from tickvault.plans.concurrency import run_all
from tickvault.plans.warehouse import Warehouse
from tickvault.sources.raw import RAW_FEEDS


def quarantine_feeds(wh: Warehouse) -> dict[str, DataFrame]:
    """Store every feed's records, good and bad apart, below the warehouse and let its marts use the good ones.

    Only raw rows that landed since the last call are parsed.  The records set aside are written to the table
    ``staging/quarantine``, and the staging views are published without them.
    """
    tables = run_all({
        feed: (lambda feed=feed: store_sorted_out(wh.spark, wh.raw(feed), SPECS[feed], wh.path("staging", f"records/{feed}")))
        for feed in RAW_FEEDS
    })
    for feed, table in tables.items():
        rows = good_rows(table, SPECS[feed])
        wh.use_staged(feed, rows)
        publish_view(enforce_contract(rows.drop(*LINEAGE), feed), SPECS[feed].view)
    union_all(bad_rows(table, feed) for feed, table in tables.items()).write.mode("overwrite").parquet(wh.path("staging", "quarantine"))
    return tables


def stage_with_quarantine(spark, raw_dir, root=None):
    """Publish the ten staging views without records that hold a bad value, and count values per feed and column.

    One row per feed and column that takes a JSON key: ``filled`` values, ``bad_values`` among them and ``first_bad_id``, the
    smallest raw row id with one.  Bad records are written whole to the warehouse table ``staging/quarantine``.
    """
    tables = quarantine_feeds(Warehouse(spark, raw_dir, root=root))
    return union_all(value_counts(table, feed) for feed, table in tables.items())

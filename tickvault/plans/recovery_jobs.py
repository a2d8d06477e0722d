"""Completing the append facts: rows that loads above a load-time mark leave out for good.

A batch that lands late carries an older load time than the target's newest row,
and a company that is mapped late had no id when its records were loaded.  Both
kinds of rows lie below the mark, so no later incremental load brings them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions import casting as C
from tickvault.operators import marts as M
from tickvault.operators.keys import IdMap, write_extended_map, write_new_map
from tickvault.operators.staging import stage
from tickvault.operators.storage import append_missing
from tickvault.plans.concurrency import run_all
from tickvault.plans.mart_jobs import FACT_FEEDS, FACT_LAYOUT, load_fact, lower_median_id
from tickvault.plans.warehouse import Warehouse


def complete_fact(wh: Warehouse, name: str, build: DataFrame | None = None, run_ts=None) -> DataFrame:
    """Append the rows that a full build of a fact has and the stored one lacks; stored rows stay as they are."""
    path = wh.path("marts", name)
    build = build if build is not None else wh.fact(name)
    append_missing(wh.spark, build, path, {"created_at": C.build_time(run_ts or wh.run_ts)}, cluster_by=FACT_LAYOUT[name])
    return wh.spark.read.parquet(path)


def recover_missed_fact_rows(spark, raw_dir, mapped_before="2023-01-01 00:00:00", root=None):
    """Load the six append facts in two incremental runs, then append what both left out.

    Run 1 sees the raw rows up to the lower median id and the companies with a profile load before ``mapped_before``;
    run 2 sees everything and appends above the load-time mark.  The recovery then completes each fact.  One row
    per table and load time with the rows that each step appended: ``run1_rows, run2_rows, recovered_rows``.
    """
    wh = Warehouse(spark, raw_dir, root=root)
    times = [wh.run_ts + _dt.timedelta(seconds=k) for k in range(3)]
    profile = wh.staged("company_profile")
    early = write_new_map(spark, profile.where(F.col("ingestion_ts") < F.lit(_dt.datetime.fromisoformat(str(mapped_before)))), wh.id_map_path(), times[0])
    top = early.agg(F.coalesce(F.max("company_id"), F.lit(0))).first()[0]
    ids = IdMap(write_extended_map(spark, profile, wh.id_map_path(), times[1]))

    mapped_early = IdMap(ids.df.where(F.col("company_id") <= top))

    def steps(name):
        raw = wh.raw(FACT_FEEDS[name])
        build = lambda rows, known, when: getattr(M, name)(stage(rows, FACT_FEEDS[name]), known, when)
        load_fact(wh, name, build(raw.where(F.col("id") <= F.lit(lower_median_id(raw))), mapped_early, times[0]))
        load_fact(wh, name, build(raw, ids, times[1]))
        done = complete_fact(wh, name, build(raw, ids, times[2]), times[2])
        in_step = lambda when: F.count_if(F.col("created_at") == C.build_time(when))
        return done.groupBy("ingestion_ts").agg(
            in_step(times[0]).alias("run1_rows"), in_step(times[1]).alias("run2_rows"), in_step(times[2]).alias("recovered_rows")
        ).select(F.lit(name).alias("table_name"), "*")

    reports = run_all({name: (lambda n=name: steps(n)) for name in FACT_LAYOUT}, max_workers=3)
    out, *rest = reports.values()
    for report in rest:
        out = out.unionByName(report)
    return out

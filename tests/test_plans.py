"""Physical-plan checks: pushdown of the load-time mark, column pruning, and no Python in transforms."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tickvault.plans import analytics_jobs as A
from tickvault.plans.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_load_time_mark_reaches_the_raw_scan(spark, sf001):
    wh = Warehouse(spark, sf001)
    mark = dt.datetime(2024, 6, 1)
    plan = plan_text(wh.fact("fact_earnings").where(F.col("ingestion_ts") > F.lit(mark)))
    assert "GreaterThan(ingestion_ts,2024-06-01T00:00)" in plan


def test_raw_scan_reads_only_needed_columns(spark, sf001):
    wh = Warehouse(spark, sf001)
    plan = plan_text(wh.staged("stock_quotes").select("symbol", "stock_price"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<json_list:string>" in scan


@pytest.mark.parametrize("job", [A.company_quarterly_margins, A.daily_price_returns, A.price_to_earnings_daily,
                                 A.earnings_surprise_top, A.sector_market_cap_rollup])
def test_transforms_run_without_python(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)

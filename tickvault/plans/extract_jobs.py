"""The extract entry point: plan, fetch, store and land in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators.storage import read_table
from tickvault.plans.ingest_jobs import DEFAULT_BASE_URL, _replay, land, read_fetch_log, read_watchlist
from tickvault.plans.warehouse import Warehouse
from tickvault.sources import extract as X
from tickvault.sources.fetch import RESPONSE_SCHEMA, RETRY_WAITS, fetch_responses

REQUEST = ["feed", "endpoint", "symbol", "period", "page"]
MOST_ATTEMPTS = 4


def recorded_runs(log: DataFrame) -> DataFrame:
    """The runs in a fetch log, one per feed and day: ``feed, day, run_ts`` (the earliest of that day)."""
    return log.groupBy("feed", F.to_date("run_ts").alias("day")).agg(F.min("run_ts").alias("run_ts"))


def _with_attempts(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Requests with the attempts that a fetch log holds for them in their run."""
    told = log.withColumn("day", F.to_date("run_ts")).groupBy(*REQUEST, "day").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("attempt", "response_id", "status_code", "body", "error"))), 1, MOST_ATTEMPTS).alias("recorded")
    )
    same = [requests[k].eqNullSafe(told[k]) for k in REQUEST] + [F.to_date(requests["run_ts"]) == told["day"]]
    return requests.join(told, same, "left").select(*[requests[c] for c in requests.columns], told["recorded"])


def fetch_all(wh: Warehouse, requests: DataFrame, fetch, base_url: str, page_size: int = X.FLOAT_PAGE_SIZE) -> DataFrame:
    """Fetch the requests and all that follow from full pages; return the stored responses.

    Each round's responses are stored before anything reads them, and a request
    with stored responses is not sent again.  So a run that was cut off goes on
    where it stopped.
    """
    path = wh.path("raw", "responses")

    def missing(requests: DataFrame) -> DataFrame:
        stored = read_table(wh.spark, path)
        if stored is None:
            return requests
        return requests.join(stored, [requests[k].eqNullSafe(stored[k]) for k in X.REQUEST_KEY], "left_anti")

    while True:
        fetch(missing(requests)).write.mode("append").parquet(path)
        stored = wh.spark.read.schema(RESPONSE_SCHEMA).parquet(path)
        requests = X.next_float_pages(stored, base_url, page_size)
        if missing(requests).isEmpty():
            return stored


def extract_and_land(
    spark, raw_dir, transport=None, run_ts=None, include_calendars: bool = True, base_url: str = DEFAULT_BASE_URL,
    concurrency: int | None = None, page_size: int = X.FLOAT_PAGE_SIZE, chunk: int = 1000, waits=RETRY_WAITS,
    root: str | None = None,
):
    """Plan the watch list's calls, fetch them with retries, store every response once and land the records.

    ``transport`` calls the service, for example ``HttpTransport(api_key)``, in one run at ``run_ts`` (now by default).
    Without one the recorded responses of ``fetch_log`` answer, run by run: a request's attempts are answered in their
    order and time out after the last.  Records land in the raw tables below ``root``; a run that landed before adds
    nothing.  One row per run and feed: ``requests, attempts, failed, records``.
    """
    wh = Warehouse(spark, raw_dir, root=root)
    concurrency = concurrency or spark.sparkContext.defaultParallelism
    plan = X.request_plan(read_watchlist(spark, raw_dir), run_ts or wh.run_ts, base_url, include_calendars)
    if transport is not None:
        fetch = lambda requests: fetch_responses(requests, lambda request: transport, partitions=concurrency, waits=waits)
    else:
        log = read_fetch_log(spark, raw_dir)
        plan = plan.drop("run_ts").join(recorded_runs(log).drop("day"), "feed")
        fetch = lambda requests: fetch_responses(_with_attempts(requests, log), _replay, partitions=concurrency, sleep=lambda seconds: None)
    responses = fetch_all(wh, plan.select(*REQUEST, "url", "run_ts"), fetch, base_url, page_size)
    land(wh, responses, chunk)
    return X.request_outcomes(responses, bodies=False).groupBy("run_ts", "feed").agg(
        F.count("*").alias("requests"), F.sum("attempts").cast("bigint").alias("attempts"),
        F.count_if(F.col("outcome") == "failed").alias("failed"), F.sum("records").cast("bigint").alias("records"),
    )

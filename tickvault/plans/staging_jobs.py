"""Jobs over the raw tables and staging views.

Each public function takes ``(spark, raw_dir)`` and returns a DataFrame; the
raw tables are read from ``raw_dir``.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.operators.specs import SPECS
from tickvault.operators.staging import misfit_counts, publish_view, stage
from tickvault.plans.warehouse import Warehouse
from tickvault.sources.raw import RAW_FEEDS, RAW_SCHEMA, explode_all_feeds, raw_path, read_raw, with_array_length
from tickvault.session import configure

NON_PROFILE_FEEDS = tuple(f for f in RAW_FEEDS if f != "company_profile")

# Freshness rules per feed: (warn after hours, error after hours); profiles have none.
FRESHNESS_RULES = {
    "stock_quotes": (18, 24),
    "shares_float": (18, 24),
    "price_changes": (18, 24),
    "income_stmt": (1500, 2100),
    "balance_sheet_stmt": (1500, 2100),
    "cash_flow_stmt": (1500, 2100),
    "company_dividends": (1500, 2100),
    "earnings_reports": (1500, 2100),
    "stock_splits": (1500, 2100),
}


# Reference SQL (DuckDB, raw tables registered as views under their names).
# Each states its query's result by brute force, e.g. lateness by a
# correlated EXISTS instead of the running minimum the Spark plan uses.
RAW_LOAD_RUNS_SQL = """
WITH raw AS (
        SELECT 'company_profile' AS feed, id, ingestion_ts, json_array_length(json_list) AS records FROM company_profile
        UNION ALL SELECT 'stock_quotes' AS feed, id, ingestion_ts, json_array_length(json_list) AS records FROM stock_quotes
        UNION ALL SELECT 'price_changes' AS feed, id, ingestion_ts, json_array_length(json_list) AS records FROM price_changes
        UNION ALL SELECT 'shares_float' AS feed, id, ingestion_ts, json_array_length(json_list) AS records FROM shares_float
        UNION ALL SELECT 'income_stmt' AS feed, id, ingestion_ts, json_array_length(json_list) AS records FROM income_stmt
        UNION ALL SELECT 'balance_sheet_stmt' AS feed, id, ingestion_ts, json_array_length(json_list) AS records FROM balance_sheet_stmt
        UNION ALL SELECT 'cash_flow_stmt' AS feed, id, ingestion_ts, json_array_length(json_list) AS records FROM cash_flow_stmt
        UNION ALL SELECT 'company_dividends' AS feed, id, ingestion_ts, json_array_length(json_list) AS records FROM company_dividends
        UNION ALL SELECT 'earnings_reports' AS feed, id, ingestion_ts, json_array_length(json_list) AS records FROM earnings_reports
        UNION ALL SELECT 'stock_splits' AS feed, id, ingestion_ts, json_array_length(json_list) AS records FROM stock_splits
), runs AS (
    SELECT feed, ingestion_ts, count(*) AS row_count, CAST(sum(records) AS BIGINT) AS records,
           min(id) AS min_id, max(id) AS max_id
    FROM raw GROUP BY feed, ingestion_ts
)
SELECT r.feed, r.ingestion_ts, r.row_count, r.records, r.min_id, r.max_id,
       EXISTS (SELECT 1 FROM raw x
               WHERE x.feed = r.feed AND x.ingestion_ts > r.ingestion_ts AND x.id < r.max_id) AS landed_late
FROM runs r
"""

RAW_HIGH_WATER_MARKS_SQL = """
WITH raw AS (
        SELECT 'company_profile' AS feed, id, ingestion_ts FROM company_profile
        UNION ALL SELECT 'stock_quotes' AS feed, id, ingestion_ts FROM stock_quotes
        UNION ALL SELECT 'price_changes' AS feed, id, ingestion_ts FROM price_changes
        UNION ALL SELECT 'shares_float' AS feed, id, ingestion_ts FROM shares_float
        UNION ALL SELECT 'income_stmt' AS feed, id, ingestion_ts FROM income_stmt
        UNION ALL SELECT 'balance_sheet_stmt' AS feed, id, ingestion_ts FROM balance_sheet_stmt
        UNION ALL SELECT 'cash_flow_stmt' AS feed, id, ingestion_ts FROM cash_flow_stmt
        UNION ALL SELECT 'company_dividends' AS feed, id, ingestion_ts FROM company_dividends
        UNION ALL SELECT 'earnings_reports' AS feed, id, ingestion_ts FROM earnings_reports
        UNION ALL SELECT 'stock_splits' AS feed, id, ingestion_ts FROM stock_splits
), feeds(feed) AS (VALUES ('company_profile'), ('stock_quotes'), ('price_changes'), ('shares_float'), ('income_stmt'), ('balance_sheet_stmt'), ('cash_flow_stmt'), ('company_dividends'), ('earnings_reports'), ('stock_splits'))
SELECT f.feed,
       count(r.id) AS row_count,
       count(DISTINCT r.ingestion_ts) AS runs,
       max(r.ingestion_ts) AS max_ingestion_ts,
       max(r.id) AS max_id,
       (SELECT count(*) FROM raw a
        WHERE a.feed = f.feed
          AND EXISTS (SELECT 1 FROM raw b
                      WHERE b.feed = a.feed AND b.ingestion_ts > a.ingestion_ts AND b.id < a.id)) AS late_rows
FROM feeds f LEFT JOIN raw r ON r.feed = f.feed
GROUP BY f.feed
"""

COMPANY_UNIVERSE_SQL = """
WITH elems AS (
    SELECT p.ingestion_ts, unnest(from_json(p.json_list, '["json"]')) AS elem FROM company_profile p
), staged AS (
    SELECT substr(nullif(json_extract_string(elem, '$.symbol'), ''), 1, 50) AS symbol, ingestion_ts FROM elems
)
SELECT symbol, min(ingestion_ts) AS first_seen, max(ingestion_ts) AS last_seen,
       count(DISTINCT ingestion_ts) AS loads
FROM staged WHERE symbol IS NOT NULL GROUP BY symbol
"""


def staged_feed(spark: SparkSession, raw_dir: str, feed: str) -> DataFrame:
    """Staging view of one feed, contract-checked and published under its view name."""
    wh = Warehouse(spark, raw_dir)
    df = wh.staged(feed)
    publish_view(df, SPECS[feed].view)
    return df


def stage_company_profile(spark, raw_dir):
    """Typed profile rows: identifiers, address, market figures and five flags."""
    return staged_feed(spark, raw_dir, "company_profile")


def stage_stock_quotes(spark, raw_dir):
    """Typed quote rows with their UTC trading date."""
    return staged_feed(spark, raw_dir, "stock_quotes")


def stage_price_changes(spark, raw_dir):
    """Typed price-change rows with eleven return horizons, dated by load day."""
    return staged_feed(spark, raw_dir, "price_changes")


def stage_shares_float(spark, raw_dir):
    """Typed share-float rows dated by their as-of time."""
    return staged_feed(spark, raw_dir, "shares_float")


def stage_company_dividends(spark, raw_dir):
    """Typed dividend rows with four dates, amounts, yield and frequency."""
    return staged_feed(spark, raw_dir, "company_dividends")


def stage_earnings_reports(spark, raw_dir):
    """Typed earnings rows with actual and estimated EPS and revenue."""
    return staged_feed(spark, raw_dir, "earnings_reports")


def stage_stock_splits(spark, raw_dir):
    """Typed split rows with integer numerator and denominator."""
    return staged_feed(spark, raw_dir, "stock_splits")


def stage_income_stmt(spark, raw_dir):
    """Typed income statements: 26 line items and two EPS figures."""
    return staged_feed(spark, raw_dir, "income_stmt")


def stage_balance_sheet_stmt(spark, raw_dir):
    """Typed balance sheets: 51 line items."""
    return staged_feed(spark, raw_dir, "balance_sheet_stmt")


def stage_cash_flow_stmt(spark, raw_dir):
    """Typed cash-flow statements: 39 line items."""
    return staged_feed(spark, raw_dir, "cash_flow_stmt")


def explode_raw_records(spark, raw_dir):
    """All ten raw tables flattened to one row per JSON array element."""
    configure(spark)
    return explode_all_feeds({feed: read_raw(spark, raw_dir, feed) for feed in RAW_FEEDS})


def staging_contract_check(spark, raw_dir, contracts: dict | None = None):
    """Check the raw files' columns, each published view's columns and every value against what is declared.

    One row per table or view and column: declared and actual type and
    position, the number of values that do not fit the declared type with one
    example, and a status of ``ok``, ``missing``, ``extra``, ``type``,
    ``order`` or ``values``.  ``contracts`` maps a view name to its declared
    columns as in CREATE TABLE; views it leaves out keep the contract of their
    feed.
    """
    wh = Warehouse(spark, raw_dir)
    rows, counts = [], []
    for feed in RAW_FEEDS:
        spec = SPECS[feed]
        stored = spark.read.parquet(raw_path(raw_dir, feed)).schema
        rows += _compare_columns(feed, RAW_SCHEMA, stored)
        publish_view(stage(wh.raw(feed), spec), spec.view)
        ddl = (contracts or {}).get(spec.view)
        declared = T.StructType.fromDDL(ddl) if ddl else spec.contract()
        rows += _compare_columns(spec.view, declared, spark.table(spec.view).schema)
        if all(r[-1] == "ok" for r in rows if r[0] == feed):
            counts.append(misfit_counts(wh.raw(feed), spec).select(F.lit(spec.view).alias("table_name"), "*"))
    columns = spark.createDataFrame(
        rows, "table_name string, column_name string, declared_position int, declared_type string, "
              "actual_position int, actual_type string, schema_status string"
    )
    empty = spark.createDataFrame([], "table_name string, column_name string, misfits bigint, example string")
    found = reduce(DataFrame.unionByName, counts, empty)
    status = F.when((F.col("schema_status") == "ok") & (F.col("misfits") > 0), "values").otherwise(F.col("schema_status"))
    return columns.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "declared_position", "declared_type", "actual_position", "actual_type",
        "misfits", "example", status.alias("status"),
    )


def _compare_columns(name: str, declared: T.StructType, actual: T.StructType) -> list:
    """Rows ``(name, column, declared position and type, actual position and type, status)``."""
    want = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(declared.fields)}
    have = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(actual.fields)}
    shared = [c for c in have if c in want]
    in_order = dict(zip(shared, [c for c in want if c in have]))
    rows = []
    for column in [*want, *(c for c in have if c not in want)]:
        (wp, wt), (hp, ht) = want.get(column, (None, None)), have.get(column, (None, None))
        if wt is None or ht is None:
            status = "extra" if wt is None else "missing"
        else:
            status = "type" if wt != ht else "ok" if in_order[column] == column else "order"
        rows.append((name, column, wp, wt, hp, ht, status))
    return rows


def _raw_union(spark, raw_dir, with_records: bool = False) -> DataFrame:
    parts = []
    for feed in RAW_FEEDS:
        raw = read_raw(spark, raw_dir, feed).select(F.lit(feed).alias("feed"), "id", "ingestion_ts", "json_list")
        if with_records:
            parts.append(with_array_length(raw, ["feed", "id", "ingestion_ts"]))
        else:
            parts.append(raw.drop("json_list"))
    return reduce(DataFrame.unionByName, parts)


def _runs(raw: DataFrame) -> DataFrame:
    """Per (feed, ingestion_ts): rows, records, id range, and the smallest id among later runs.

    Runs are few next to rows (one per scheduled load), so the window over
    runs per feed stays small while the row scan is fully parallel.
    """
    aggs = [
        F.count(F.lit(1)).alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    ]
    if "records" in raw.columns:
        aggs.append(F.sum("records").cast("bigint").alias("records"))
    runs = raw.groupBy("feed", "ingestion_ts").agg(*aggs)
    later = Window.partitionBy("feed").orderBy("ingestion_ts").rowsBetween(1, Window.unboundedFollowing)
    return runs.withColumn("later_min_id", F.min("min_id").over(later))


def raw_high_water_marks(spark, raw_dir):
    """Per raw table: rows, runs, newest load time, highest id and rows landed late.

    A row is late when the table holds a row with a later ``ingestion_ts``
    and a smaller id, i.e. when its id exceeds the smallest id of all later
    runs.  Rows are matched to their run's bound by an equi-join on
    ``(feed, ingestion_ts)``.
    """
    configure(spark)
    raw = _raw_union(spark, raw_dir)
    runs = _runs(raw)
    late = (
        raw.join(runs.select("feed", "ingestion_ts", "later_min_id"), ["feed", "ingestion_ts"])
        .where(F.col("id") > F.col("later_min_id"))
        .groupBy("feed")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    stats = runs.groupBy("feed").agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("runs"),
        F.max("ingestion_ts").alias("max_ingestion_ts"),
        F.max("max_id").alias("max_id"),
    )
    feeds = spark.createDataFrame([(f,) for f in RAW_FEEDS], "feed string")
    return feeds.join(stats, "feed", "left").join(late, "feed", "left").select(
        "feed",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        "max_ingestion_ts",
        "max_id",
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
    )


def raw_load_runs(spark, raw_dir):
    """Per raw feed and load time: chunk rows, records, id range and whether the run landed late.

    A run landed late when a row of the same feed with a later
    ``ingestion_ts`` has an id below the run's ``max_id``, i.e. when the
    smallest id among all later runs is below ``max_id``.
    """
    configure(spark)
    runs = _runs(_raw_union(spark, raw_dir, with_records=True))
    return runs.select(
        "feed",
        "ingestion_ts",
        "row_count",
        "records",
        "min_id",
        "max_id",
        F.coalesce(F.col("later_min_id") < F.col("max_id"), F.lit(False)).alias("landed_late"),
    )


def source_freshness(spark, raw_dir, as_of=None):
    """Grade each raw feed's newest load against its warn and error age limits.

    ``as_of`` defaults to the session's current time.  A failing grade is a
    row of the report; it never stops the run.
    """
    configure(spark)
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    parts = [
        read_raw(spark, raw_dir, feed).agg(F.max("ingestion_ts").alias("max_ingestion_ts"))
        .select(F.lit(feed).alias("feed"), "max_ingestion_ts")
        for feed in FRESHNESS_RULES
    ]
    marks = reduce(DataFrame.unionByName, parts)
    rules = spark.createDataFrame(
        [(f, w, e) for f, (w, e) in FRESHNESS_RULES.items()], "feed string, warn_after_hours int, error_after_hours int"
    )
    as_of_lit = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    age = (F.unix_micros(as_of_lit.cast("timestamp")) - F.unix_micros(F.col("max_ingestion_ts").cast("timestamp")))
    age_s = F.floor(age / 1_000_000).cast("bigint")
    joined = rules.join(marks, "feed", "left").withColumn("age_seconds", age_s)
    status = (
        F.when(F.col("max_ingestion_ts").isNull(), "error")
        .when(F.col("age_seconds") > F.col("error_after_hours") * 3600, "error")
        .when(F.col("age_seconds") > F.col("warn_after_hours") * 3600, "warn")
        .otherwise("pass")
    )
    return joined.select("feed", "max_ingestion_ts", "age_seconds", "warn_after_hours", "error_after_hours",
                         status.alias("status"))


def company_universe(spark, raw_dir):
    """Distinct staged profile symbols with first and last load and number of loads."""
    wh = Warehouse(spark, raw_dir)
    return wh.staged("company_profile").groupBy("symbol").agg(
        F.min("ingestion_ts").alias("first_seen"),
        F.max("ingestion_ts").alias("last_seen"),
        F.countDistinct("ingestion_ts").alias("loads"),
    )


def _staged_symbols(wh: Warehouse, feeds) -> DataFrame:
    parts = [wh.staged(feed).select(F.lit(feed).alias("feed"), "symbol", "date_key", "ingestion_ts")
             if feed != "company_profile"
             else wh.staged(feed).select(F.lit(feed).alias("feed"), "symbol", F.lit(None).cast("int").alias("date_key"),
                                         "ingestion_ts")
             for feed in feeds]
    return reduce(DataFrame.unionByName, parts)


def approx_distinct_symbols_by_feed(spark, raw_dir, rsd: float = 0.02):
    """Estimated distinct symbols per raw feed and load month (HyperLogLog++).

    The sketch merges map-side, so the cost stays one partial aggregate per
    task however many symbols or records a month holds.
    """
    wh = Warehouse(spark, raw_dir)
    rows = _staged_symbols(wh, RAW_FEEDS).where(F.col("symbol").isNotNull())
    month = (F.year("ingestion_ts") * 100 + F.month("ingestion_ts")).cast("int")
    return rows.groupBy("feed", month.alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("symbol", rsd).cast("bigint").alias("symbols_est"),
    )


def unmapped_feed_symbols(spark, raw_dir):
    """Per feed, staged symbols with no company id and how many records the facts will drop."""
    wh = Warehouse(spark, raw_dir)
    rows = _staged_symbols(wh, NON_PROFILE_FEEDS).where(F.col("symbol").isNotNull())
    unmapped = rows.join(wh.ids().df.select("symbol"), "symbol", "left_anti")
    return unmapped.groupBy("feed", "symbol").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    )


def feed_symbol_coverage(spark, raw_dir):
    """Per company and non-profile feed: staged records and business-date range, zero rows included."""
    wh = Warehouse(spark, raw_dir)
    rows = _staged_symbols(wh, NON_PROFILE_FEEDS)
    per = rows.groupBy("feed", "symbol").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    )
    # every (company, feed) pair: each map row fanned out over the fixed list of nine feeds
    feed_list = F.array(*[F.lit(f) for f in NON_PROFILE_FEEDS])
    pairs = wh.ids().df.select("company_id", "symbol", F.explode(feed_list).alias("feed"))
    return pairs.join(per, ["feed", "symbol"], "left").select(
        "company_id",
        "symbol",
        "feed",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        "first_date_key",
        "last_date_key",
    )


def run_duplicate_records(spark, raw_dir):
    """Per raw feed and load run: records, distinct records and records repeated within the run.

    Market-wide calendar responses repeat records that per-symbol responses
    of the same run already carry; this sizes those repeats before they reach
    the facts.  Records compare by parsed value: the variant form orders
    object keys, so its JSON text is canonical.  One aggregation per
    (feed, run, record) with map-side combining, then one per run.
    """
    configure(spark)
    records = explode_all_feeds({feed: read_raw(spark, raw_dir, feed) for feed in RAW_FEEDS})
    per_record = records.groupBy("feed", "ingestion_ts", "element").agg(F.count(F.lit(1)).alias("_n"))
    return per_record.groupBy("feed", "ingestion_ts").agg(
        F.sum("_n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_records"),
    )

"""Jobs that build and load the star schema: id map, dimensions and facts.

Each public function takes ``(spark, raw_dir)`` (plus optional parameters),
writes its tables below a fresh warehouse folder on shared storage and
returns the resulting table read back.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.operators import marts as M
from tickvault.operators.keys import IdMap, rank_distinct, write_extended_map, write_new_map
from tickvault.operators.latest import latest_per_key
from tickvault.operators.storage import (
    SchemaDriftError,
    append_incremental,
    guard_schema,
    merge_upsert,
    read_partitions,
    read_table,
    replace_table,
)
from tickvault.plans.concurrency import run_all
from tickvault.plans.warehouse import STATEMENT_FEEDS, Warehouse
from tickvault.sources import calendar as cal

# Lookup layout per fact: the columns files are range-clustered and sorted on.
FACT_LAYOUT = {
    "fact_dividends": ("id", "date_key"),
    "fact_earnings": ("id", "date_key"),
    "fact_splits": ("id", "date_key"),
    "fact_income_statement": ("id", "year", "quarter"),
    "fact_balance_sheet": ("id", "year", "quarter"),
    "fact_cash_flow": ("id", "year", "quarter"),
}
FACT_COLUMNS = {
    "fact_dividends": M.FACT_DIVIDEND_COLUMNS,
    "fact_earnings": M.FACT_EARNINGS_COLUMNS,
    "fact_splits": M.FACT_SPLIT_COLUMNS,
    "fact_income_statement": M.FACT_INCOME_COLUMNS,
    "fact_balance_sheet": M.FACT_BALANCE_COLUMNS,
    "fact_cash_flow": M.FACT_CASH_FLOW_COLUMNS,
    "fact_market_quotes": M.FACT_MARKET_COLUMNS,
}
MARKET_MERGE_KEY = ("id", "date_key", "stock_price")

# Reference SQL (DuckDB): the default-span calendar.
DIM_DATE_BUILD_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
       month(d) AS month, year(d) AS year, quarter(d) AS quarter,
       isodow(d) AS day_of_week, isodow(d) >= 6 AS is_weekend
FROM generate_series(TIMESTAMP '2013-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) AS t(d)
"""
MARKET_LATEST_KEY = ("id", "date_key")


def _ts(value) -> _dt.datetime:
    return value if isinstance(value, _dt.datetime) else _dt.datetime.fromisoformat(str(value))


# -- company ids ----------------------------------------------------------------
def company_id_map_build(spark, raw_dir):
    """Dense company ids 1..n in symbol byte order, written as the persistent map."""
    wh = Warehouse(spark, raw_dir)
    return wh.ids().df


def company_id_map_extend(spark, raw_dir, before="2023-01-01 00:00:00"):
    """Extend a map built from profile loads before ``before`` with every later symbol.

    Existing ids and build times never change; rerunning the extension adds
    nothing.
    """
    wh = Warehouse(spark, raw_dir)
    cut = _ts(before)
    early = wh.staged("company_profile").where(F.col("ingestion_ts") < F.lit(cut))
    path = wh.id_map_path()
    write_new_map(spark, early, path, wh.run_ts)
    later_ts = wh.run_ts + _dt.timedelta(seconds=1)
    return write_extended_map(spark, wh.staged("company_profile"), path, later_ts)


# -- dimensions -----------------------------------------------------------------
def dim_company(spark, raw_dir):
    """Company dimension: every staged profile load with its id; replaced in full."""
    wh = Warehouse(spark, raw_dir)
    path = wh.path("marts", "dim_company")
    replace_table(wh.dim_company(), path)
    return spark.read.parquet(path).select(*M.DIM_COMPANY_COLUMNS, "created_at")


def dim_company_latest(spark, raw_dir):
    """Company dimension with one row per id: its most recent profile load; replaced in full."""
    wh = Warehouse(spark, raw_dir)
    path = wh.path("marts", "dim_company_latest")
    replace_table(wh.dim_company_latest(), path)
    return spark.read.parquet(path).select(*M.DIM_COMPANY_COLUMNS, "created_at")


def build_dim_date(wh: Warehouse, start=None, end=None, check_coverage: bool = True) -> DataFrame:
    """Calendar through the CSV seed into the replaced dim_date table.

    With the default span every staged business date must fall inside the
    calendar; a date outside it fails the job before the table is replaced.
    """
    start, end = cal._as_date(start or cal.DEFAULT_START), cal._as_date(end or cal.DEFAULT_END)
    path = wh.path("marts", "dim_date")
    default = (start, end) == (cal._as_date(cal.DEFAULT_START), cal._as_date(cal.DEFAULT_END))
    if default and check_coverage:
        lo, hi = int(start.strftime("%Y%m%d")), int(end.strftime("%Y%m%d"))
        outside = (
            wh.all_staged_date_keys()
            .where(F.col("date_key").isNotNull() & ~F.col("date_key").between(lo, hi))
            .limit(1)
            .collect()
        )
        if outside:
            row = outside[0]
            raise ValueError(f"{row['feed']} has date_key {row['date_key']} outside the calendar {lo}..{hi}")
    replace_table(M.dim_date(wh.calendar(start, end)), path)
    return wh.spark.read.parquet(path).select(*M.DIM_DATE_COLUMNS)


def dim_date_build(spark, raw_dir, start=None, end=None):
    """Day calendar between two dates as the date dimension (default 2013-01-01 to 2025-12-31)."""
    return build_dim_date(Warehouse(spark, raw_dir), start, end)


# -- facts ----------------------------------------------------------------------
def load_fact(wh: Warehouse, name: str, df: DataFrame | None = None) -> DataFrame:
    """Append a fact build above its target's load-time mark, laid out for lookups."""
    path = wh.path("marts", name)
    build = df if df is not None else wh.fact(name)
    append_incremental(wh.spark, build, path, cluster_by=FACT_LAYOUT[name])
    return wh.spark.read.parquet(path).select(*FACT_COLUMNS[name])


def merge_market_fact(wh: Warehouse, build: DataFrame, keys=MARKET_MERGE_KEY, name="fact_market_quotes"):
    """Merge a market snapshot build into its day-partitioned target."""
    path = wh.path("marts", name)
    merge_upsert(wh.spark, build, path, keys=keys, partition_col="date_key", sort_by=["id"],
                 unique_source=tuple(keys) == MARKET_LATEST_KEY)
    return read_market_fact(wh.spark, path, like=build)


def read_market_fact(spark: SparkSession, path: str, like: DataFrame | None = None, days=None) -> DataFrame:
    """The stored market snapshot; empty (with ``like``'s columns) when no day has been written.

    With ``days``, only the folders of those days are listed and read.
    """
    df = read_table(spark, path) if days is None else read_partitions(spark, path, "date_key", days)
    if df is None and days is not None:
        return read_market_fact(spark, path, like).limit(0)
    if df is None:
        if like is None:
            raise FileNotFoundError(f"no market snapshot at {path}")
        return like.select(*M.FACT_MARKET_COLUMNS).limit(0)
    return df.withColumn("date_key", F.col("date_key").cast("int")).select(*M.FACT_MARKET_COLUMNS)


def fact_dividends(spark, raw_dir):
    """Dividend events fact, appended by load time."""
    return load_fact(Warehouse(spark, raw_dir), "fact_dividends")


def fact_earnings(spark, raw_dir):
    """Earnings fact with EPS and revenue surprises, appended by load time."""
    return load_fact(Warehouse(spark, raw_dir), "fact_earnings")


def fact_splits(spark, raw_dir):
    """Stock split fact with the split ratio, appended by load time."""
    return load_fact(Warehouse(spark, raw_dir), "fact_splits")


def fact_income_statement(spark, raw_dir):
    """Quarterly income statement fact with four margins, appended by load time."""
    return load_fact(Warehouse(spark, raw_dir), "fact_income_statement")


def fact_balance_sheet(spark, raw_dir):
    """Quarterly balance sheet fact with three ratios, appended by load time."""
    return load_fact(Warehouse(spark, raw_dir), "fact_balance_sheet")


def fact_cash_flow(spark, raw_dir):
    """Quarterly cash-flow fact with three cash-quality ratios, appended by load time."""
    return load_fact(Warehouse(spark, raw_dir), "fact_cash_flow")


def fact_market_quotes(spark, raw_dir):
    """Daily market snapshot fact, merged on (id, date_key, stock_price) into an empty target."""
    wh = Warehouse(spark, raw_dir)
    return merge_market_fact(wh, wh.fact("fact_market_quotes"))


def market_latest_build(wh: Warehouse, raws: dict | None = None) -> DataFrame:
    """Latest-only market snapshot over the given raw tables (all rows when None)."""
    from tickvault.operators.staging import stage

    raws = raws or {}

    def staged(feed):
        raw = raws.get(feed, wh.raw(feed))
        return stage(raw, feed, lineage=True)

    return M.fact_market_quotes_latest(
        staged("stock_quotes"), staged("price_changes"), staged("shares_float"), wh.ids(), wh.run_ts
    )


def fact_market_quotes_upsert(spark, raw_dir, before="2024-01-01 00:00:00"):
    """Upsert the latest-only market snapshot over two runs (loads before ``before``, then all).

    The target is partitioned by day; a run rewrites only the days it
    touches and keeps every other target row.  The three feeds are staged
    once and kept (memory, spilling to disk) for both runs.
    """
    from tickvault.operators.staging import stage
    from tickvault.storage_levels import MEMORY_AND_DISK

    wh = Warehouse(spark, raw_dir)
    cut = F.lit(_ts(before))
    feeds = ("stock_quotes", "price_changes", "shares_float")
    staged = {f: stage(wh.raw(f), f, lineage=True).persist(MEMORY_AND_DISK) for f in feeds}
    try:
        early = {f: df.where(F.col("ingestion_ts") < cut) for f, df in staged.items()}
        for inputs in (early, staged):
            build = M.fact_market_quotes_latest(inputs["stock_quotes"], inputs["price_changes"],
                                                inputs["shares_float"], wh.ids(), wh.run_ts)
            out = merge_market_fact(wh, build, keys=MARKET_LATEST_KEY, name="fact_market_quotes_upsert")
    finally:
        for df in staged.values():
            df.unpersist()
    return out


def lower_median_id(raw: DataFrame):
    """The lower middle raw id (exact, computed without gathering ids in one task)."""
    n = raw.count()
    if n == 0:
        return None
    k = (n + 1) // 2
    ranked = rank_distinct(raw.select("id"), "id")
    return ranked.where(F.col("_rank") == k).first()["id"]


def fact_append_incremental(spark, raw_dir):
    """Load the earnings fact in two runs around the load-time mark.

    Run 1 sees raw rows up to the lower median id; run 2 sees all rows and
    appends only those strictly newer than the target's mark, so runs that
    landed late are missed, as the scheduled job misses them.
    """
    wh = Warehouse(spark, raw_dir)
    raw = wh.raw("earnings_reports")
    median = lower_median_id(raw)
    ids = wh.ids()
    from tickvault.operators.staging import stage

    run1 = M.fact_earnings(stage(raw.where(F.col("id") <= F.lit(median)), "earnings_reports"), ids, wh.run_ts)
    load_fact(wh, "fact_earnings", run1)
    run2 = M.fact_earnings(stage(raw, "earnings_reports"), ids, wh.run_ts)
    return load_fact(wh, "fact_earnings", run2)


# Tested key of each append fact: the opt-in latest-only load keeps one row per key.
LATEST_KEYS = {
    "fact_dividends": ("id", "date_key"),
    "fact_splits": ("id", "date_key"),
    "fact_earnings": ("id", "date_key", "last_updated"),
    "fact_income_statement": ("id", "year", "quarter"),
    "fact_balance_sheet": ("id", "year", "quarter"),
    "fact_cash_flow": ("id", "year", "quarter"),
}
STATEMENT_FACTS = tuple(STATEMENT_FEEDS)
FACT_FEEDS = {"fact_dividends": "company_dividends", "fact_earnings": "earnings_reports", "fact_splits": "stock_splits",
              **STATEMENT_FEEDS}


def load_fact_latest(wh: Warehouse, name: str, raw=None, path: str | None = None) -> DataFrame:
    """Opt-in load of an append fact keeping one row per tested key: the newest load replaces the stored row.

    Each build is reduced to its latest load per key (greatest ingestion_ts,
    then raw id, then array position) and upserted on the key, NULLs
    matching NULLs.  Statements are partitioned by fiscal year and
    corporate actions by the year of ``date_key``, both derived from the
    key, so an upsert rewrites only the years it touches.  ``raw`` replaces
    the feed's raw table for this build (e.g. a subset of runs).
    """
    from tickvault.operators.staging import stage

    feed = FACT_FEEDS[name]
    builders = {"fact_dividends": M.fact_dividends, "fact_earnings": M.fact_earnings, "fact_splits": M.fact_splits,
                "fact_income_statement": M.fact_income_statement, "fact_balance_sheet": M.fact_balance_sheet,
                "fact_cash_flow": M.fact_cash_flow}
    staged = stage(raw if raw is not None else wh.raw(feed), feed, lineage=True)
    fact = builders[name](staged, wh.ids(), wh.run_ts, lineage=True)
    keys = list(LATEST_KEYS[name])
    if name in STATEMENT_FACTS:
        fact = fact.where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
        part, extra = "year", []
    else:
        part, extra = "key_year", [(F.col("date_key") / 10000).cast("int").alias("key_year")]
    latest = latest_per_key(fact, keys).select(*FACT_COLUMNS[name], *extra)
    path = path or wh.path("marts", f"{name}_latest")
    merge_upsert(wh.spark, latest, path, keys=keys + ([] if part in keys else [part]), partition_col=part,
                 null_safe=True, sort_by=[k for k in keys if k != part], unique_source=True)
    out = read_table(wh.spark, path)
    if out is None:
        return latest.select(*FACT_COLUMNS[name]).limit(0)
    return out.withColumn(part, F.col(part).cast("int")).select(*FACT_COLUMNS[name])


def income_statement_latest_upsert(spark, raw_dir, before="2023-01-01 00:00:00"):
    """Keep one income statement per (id, year, quarter), the latest load replacing earlier ones.

    Two runs (loads before ``before``, then all loads) upsert into a target
    partitioned by fiscal year; restated figures end with their newest values.
    """
    return _two_latest_loads(Warehouse(spark, raw_dir), "fact_income_statement", before)


def balance_sheet_latest_upsert(spark, raw_dir, before="2023-01-01 00:00:00"):
    """Keep one balance sheet per (id, year, quarter), the latest load replacing earlier ones."""
    return _two_latest_loads(Warehouse(spark, raw_dir), "fact_balance_sheet", before)


def cash_flow_latest_upsert(spark, raw_dir, before="2023-01-01 00:00:00"):
    """Keep one cash-flow statement per (id, year, quarter), the latest load replacing earlier ones."""
    return _two_latest_loads(Warehouse(spark, raw_dir), "fact_cash_flow", before)


def dividends_latest_upsert(spark, raw_dir, before="2023-01-01 00:00:00"):
    """Keep one dividend per (id, date_key), the latest load replacing earlier ones."""
    return _two_latest_loads(Warehouse(spark, raw_dir), "fact_dividends", before)


def earnings_latest_upsert(spark, raw_dir, before="2023-01-01 00:00:00"):
    """Keep one earnings report per (id, date_key, last_updated), the latest load replacing earlier ones."""
    return _two_latest_loads(Warehouse(spark, raw_dir), "fact_earnings", before)


def splits_latest_upsert(spark, raw_dir, before="2023-01-01 00:00:00"):
    """Keep one stock split per (id, date_key), the latest load replacing earlier ones."""
    return _two_latest_loads(Warehouse(spark, raw_dir), "fact_splits", before)


#: The figure that sums up a row of each latest-only fact.
AMOUNTS = {"fact_dividends": "dividend", "fact_splits": "ratio", "fact_earnings": "eps_actual", "fact_balance_sheet": "total_assets",
           "fact_cash_flow": "free_cash_flow"}


def latest_only_facts(spark, raw_dir, before="2023-01-01 00:00:00", root=None):
    """Upsert five facts so that one row per key is left, and list those rows with the number of loads that had the key.

    Two runs (loads before ``before``, then all loads) fill the targets with all columns of the facts.  The list has
    ``table_name``, the key columns a fact has, the kept row's load time, one ``amount`` and ``loads``.
    """
    wh = Warehouse(spark, raw_dir, root=root)
    wh.ids()
    columns = {"id": "int", "date_key": "int", "year": "int", "quarter": "int", "last_updated": "date", "ingestion_ts": "timestamp_ntz"}

    def one(name):
        kept, keys = _two_latest_loads(wh, name, before), list(LATEST_KEYS[name])
        loads = wh.fact(name).select(*keys, "ingestion_ts").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("loads"))
        found = kept.join(loads, [kept[k].eqNullSafe(loads[k]) for k in keys])
        own = lambda c, kind: (kept[c] if c in kept.columns else F.lit(None)).cast(kind).alias(c)
        return found.select(F.lit(name).alias("table_name"), *[own(c, kind) for c, kind in columns.items()],
                            kept[AMOUNTS[name]].cast("decimal(28,8)").alias("amount"), "loads")

    return reduce(DataFrame.unionByName, run_all({name: (lambda name=name: one(name)) for name in AMOUNTS}, max_workers=3).values())


def _two_latest_loads(wh: Warehouse, name: str, before) -> DataFrame:
    """Upsert a fact from the loads before ``before``, then from all loads."""
    raw = wh.raw(FACT_FEEDS[name])
    load_fact_latest(wh, name, raw.where(F.col("ingestion_ts") < F.lit(_ts(before))))
    return load_fact_latest(wh, name, raw)


def fact_table_layout(spark, raw_dir):
    """Write all seven facts in their lookup layout and report each file's key ranges.

    Corporate-action facts are range-clustered and sorted by (id, date_key),
    statements by (id, year, quarter), and the market snapshot is partitioned
    by day and sorted by id.  The report lists, per table and file, its rows
    and the min/max of id and date_key: narrow, disjoint id ranges are what let
    Parquet statistics skip files on a lookup by company.
    """
    wh = Warehouse(spark, raw_dir)
    paths = {}
    for name in FACT_LAYOUT:
        load_fact(wh, name)
        paths[name] = wh.path("marts", name)
    merge_market_fact(wh, wh.fact("fact_market_quotes"))
    paths["fact_market_quotes"] = wh.path("marts", "fact_market_quotes")
    parts = []
    for name, path in paths.items():
        df = spark.read.parquet(path)
        parts.append(
            df.groupBy(F.input_file_name().alias("file")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
                F.min(F.col("date_key").cast("int")).alias("min_date_key"),
                F.max(F.col("date_key").cast("int")).alias("max_date_key"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(FACT_LAYOUT.get(name, ("date_key", "id")))).alias("layout"),
                F.regexp_extract("file", r"([^/]+/)?[^/]+$", 0).alias("file"),
                "rows", "min_id", "max_id", "min_date_key", "max_date_key",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_change_guard(spark, raw_dir, drift=None):
    """Load each append fact, then check a second build against the stored target's schema.

    ``drift`` optionally maps a fact name to a function applied to its second
    build (to model a changed model).  One row per fact: the columns added,
    missing or retyped relative to the stored target, and whether the
    incremental write was refused; an accepted write appends above the mark.
    """
    wh = Warehouse(spark, raw_dir)
    drift = drift or {}
    rows = []
    for name in FACT_LAYOUT:
        load_fact(wh, name)
        path = wh.path("marts", name)
        build = wh.fact(name)
        if name in drift:
            build = drift[name](build)
        target = read_table(spark, path)
        new = {f.name: f.dataType.simpleString() for f in build.schema.fields}
        old = {f.name: f.dataType.simpleString() for f in target.schema.fields}
        added = sorted(set(new) - set(old))
        missing = sorted(set(old) - set(new))
        retyped = sorted(c for c in set(new) & set(old) if new[c] != old[c])
        try:
            guard_schema(build, target)
            append_incremental(spark, build, path, cluster_by=FACT_LAYOUT[name])
            refused, message = False, None
        except SchemaDriftError as exc:
            refused, message = True, str(exc)
        rows.append((name, ",".join(added) or None, ",".join(missing) or None, ",".join(retyped) or None,
                     refused, message))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("added_columns", T.StringType()),
            T.StructField("missing_columns", T.StringType()),
            T.StructField("retyped_columns", T.StringType()),
            T.StructField("refused", T.BooleanType()),
            T.StructField("message", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)

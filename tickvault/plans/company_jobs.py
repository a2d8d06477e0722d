"""Questions about companies over time: what was known when, what changed, what owners earned.

Each function takes ``(spark, raw_dir)``.  Windows run per company over at most
one row for each day or load, after reductions that combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators.analytics import rounded_quotient
from tickvault.operators.latest import latest_per_key
from tickvault.plans.analytics_jobs import TTM_ITEMS, trailing_sums
from tickvault.plans.warehouse import Warehouse


def _day(date_key: str) -> F.Column:
    return F.to_date(F.col(date_key).cast("string"), "yyyyMMdd")


def priced_days(wh: Warehouse) -> DataFrame:
    """Days with a positive price in the latest-only market snapshot: ``id, date_key, stock_price``."""
    return wh.market_latest(["stock_price"]).where("stock_price > 0")


def dividends_once(wh: Warehouse) -> DataFrame:
    """Each company's dividends, one per ex-date, from the latest load that has an amount."""
    return latest_per_key(wh.fact("fact_dividends", lineage=True).where("dividend IS NOT NULL"), ["id", "date_key"], columns=["dividend"])


# -- what was known when ------------------------------------------------------------
def known_before(days: DataFrame, versions: DataFrame, rank: list[str], values: list[str]) -> DataFrame:
    """For every (id, date_key), the best version that was loaded before that day began.

    Two clocks matter: a version counts from its load time (``ingestion_ts``) on, and of those that count the
    greatest in ``rank`` is the best.  Only the best version of each load can ever win, so versions are first reduced to
    one per company and load; a running maximum over loads and days then answers all days in one pass.
    """
    best = F.struct(*rank, *[c for c in values if c not in rank])
    loads = versions.groupBy("id", "ingestion_ts").agg(F.max(best).alias("best"))
    loads = loads.select("id", F.col("ingestion_ts").alias("at"), F.lit(1).alias("side"), "best")
    asked = days.select("id", _day("date_key").cast("timestamp_ntz").alias("at"), F.lit(0).alias("side"), F.struct(*days.columns).alias("day"))
    so_far = Window.partitionBy("id").orderBy("at", "side").rowsBetween(Window.unboundedPreceding, 0)
    both = loads.unionByName(asked, allowMissingColumns=True).withColumn("known", F.max("best").over(so_far))
    return both.where("side = 0").select("day.*", *[F.col(f"known.{c}").alias(c) for c in values])


def income_known_by_day(spark, raw_dir, root=None):
    """The newest income statement known at the start of each company's market days.

    Later filings and restatements never change a day's row, so tests of strategies on past data see no future.
    """
    wh = Warehouse(spark, raw_dir, root)
    loads = wh.fact("fact_income_statement", lineage=True).where("year IS NOT NULL AND quarter IS NOT NULL")
    found = known_before(
        wh.market_latest(["stock_price"]), loads.withColumn("loaded_at", F.col("ingestion_ts")), ["year", "quarter", "ingestion_ts", "raw_id", "pos"],
        ["year", "quarter", "loaded_at", "revenue", "net_income", "eps"],
    )
    return found.select("id", "date_key", "stock_price", "year", "quarter", "loaded_at", "revenue", "net_income", "eps")


# -- what changed -------------------------------------------------------------------
LISTING_ATTRIBUTES = ["company_name", "cik", "isin", "cusip", "exchange_code", "sector", "industry", "is_actively_trading"]


def periods(loads: DataFrame, key: str, time: str, attributes: list[str]) -> DataFrame:
    """Join consecutive loads with equal attributes (nulls equal) into periods without gaps or overlaps.

    ``valid_to`` is where the next period begins, null for the last; an attribute that comes back starts a new period.
    """
    in_order = Window.partitionBy(key).orderBy(time)
    state = F.struct(*attributes)
    changed = F.when(F.lag(F.lit(1)).over(in_order).isNull() | ~F.lag(state).over(in_order).eqNullSafe(state), 1).otherwise(0)
    numbered = loads.withColumn("changed", changed).withColumn("period", F.sum("changed").over(in_order))
    found = numbered.groupBy(key, "period").agg(
        *[F.min_by(c, time).alias(c) for c in loads.columns if c not in (key, time)], F.min(time).alias("valid_from"), F.count("*").alias("loads")
    )
    return found.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("period"))).drop("period")


def company_listing_history(spark, raw_dir):
    """When did a company's name, identifiers, listing or classification change?  One row per period without a change."""
    wh = Warehouse(spark, raw_dir)
    profiles = wh.ids().attach(wh.staged("company_profile", lineage=True))
    loads = latest_per_key(profiles, ["id", "ingestion_ts"], columns=["symbol", *LISTING_ATTRIBUTES])
    return periods(loads, "id", "ingestion_ts", LISTING_ATTRIBUTES).select("id", "symbol", *LISTING_ATTRIBUTES, "valid_from", "valid_to", "loads")


def competing_loads(staged: DataFrame, prefix: str) -> DataFrame:
    """Per symbol and day of a feed: its rows and loads, and the load and raw row whose values the latest-load rule takes."""
    per_load = staged.groupBy("symbol", "date_key", "ingestion_ts").agg(F.count("*").alias("n"), F.max("raw_id").alias("raw_id"))
    won = F.max(F.struct("ingestion_ts", "raw_id"))
    found = per_load.groupBy("symbol", "date_key").agg(F.sum("n").alias("n"), F.count("*").alias("loads"), won.alias("won"))
    return found.select(
        "symbol", "date_key", F.col("n").alias(f"{prefix}_rows"), F.col("loads").alias(f"{prefix}_loads"),
        F.col("won.ingestion_ts").alias(f"{prefix}_won_ts"), F.col("won.raw_id").alias(f"{prefix}_won_raw_id"),
    )


def market_snapshot_history(spark, raw_dir):
    """Per company and day, how many loads of each market feed competed for the snapshot row and which load won."""
    wh = Warehouse(spark, raw_dir)
    feeds = {"quote": "stock_quotes", "change": "price_changes", "float": "shares_float"}
    quote, change, shares = (competing_loads(wh.staged(feed, lineage=True), prefix) for prefix, feed in feeds.items())
    found = wh.ids().attach(quote.join(change, ["symbol", "date_key"]).join(shares, ["symbol", "date_key"]))
    return found.select("id", "date_key", *[f"{prefix}_{c}" for prefix in feeds for c in ("rows", "loads", "won_ts", "won_raw_id")])


# -- what owners earned ----------------------------------------------------------------
def nearest_days(events: DataFrame, prices: DataFrame) -> DataFrame:
    """The priced day before and the one after each event's own day: ``before`` and ``after``, null where there is none."""
    price = prices.select("id", "date_key", F.struct("date_key", "stock_price").alias("price"))
    both = events.select("id", "date_key", F.struct(*events.columns).alias("event")).unionByName(price, allowMissingColumns=True)
    earlier = Window.partitionBy("id").orderBy("date_key").rangeBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("id").orderBy(-F.col("date_key")).rangeBetween(Window.unboundedPreceding, -1)
    near = both.withColumn("before", F.last("price", ignorenulls=True).over(earlier)).withColumn("after", F.last("price", ignorenulls=True).over(later))
    return near.where("event IS NOT NULL").select("event.*", "before", "after")


def earnings_price_reaction(spark, raw_dir, root=None):
    """How each company's share price moved around its earnings reports, next to the surprise in earnings per share.

    The report's own day is left out, since reports come before or after trading.
    """
    wh = Warehouse(spark, raw_dir, root)
    reports = latest_per_key(wh.fact("fact_earnings", lineage=True).where("eps_actual IS NOT NULL"), ["id", "date_key"], columns=["eps_surprise"])
    near = nearest_days(reports, priced_days(wh)).where("before IS NOT NULL AND after IS NOT NULL")
    move = rounded_quotient((F.col("after.stock_price") - F.col("before.stock_price")) * 100, F.col("before.stock_price"), 26, 4)
    return near.select(
        "id", "date_key", "eps_surprise", F.col("before.date_key").alias("before_date_key"), F.col("before.stock_price").alias("before_price"),
        F.col("after.date_key").alias("after_date_key"), F.col("after.stock_price").alias("after_price"), move.alias("move_pct"),
    )


def shareholder_return_yearly(spark, raw_dir, root=None):
    """What a shareholder earned per company and calendar year, counting price change, splits and dividends.

    One share is bought at the last price before the year, or else the first in it.  Splits multiply the shares held and
    dividends pay cash on them, in the order of their dates, up to the year's last price.
    """
    wh = Warehouse(spark, raw_dir, root)
    point = F.struct("date_key", "stock_price")
    years = priced_days(wh).groupBy("id", F.floor(F.col("date_key") / 10000).cast("int").alias("year")).agg(F.min(point).alias("first"), F.max(point).alias("end"))
    before = F.lag("end").over(Window.partitionBy("id").orderBy("year"))
    years = years.withColumn("start", F.coalesce(before, "first")).where("end.date_key > start.date_key")
    splits = latest_per_key(wh.fact("fact_splits", lineage=True).where("ratio > 0"), ["id", "date_key"], columns=["ratio"])
    change = lambda frame, kind, value: frame.select("id", F.struct("date_key", F.lit(kind).alias("kind"), F.col(value).cast("double").alias("value")).alias("change"))
    changes = change(splits, 0, "ratio").unionByName(change(dividends_once(wh), 1, "dividend"))
    # A company has few splits and dividends, so they fit one array.
    held = years.join(changes.groupBy("id").agg(F.sort_array(F.collect_list("change")).alias("changes")), "id", "left").withColumn("held", F.expr("""
        aggregate(
            filter(coalesce(changes, array()), c -> c.date_key > start.date_key AND c.date_key <= end.date_key),
            named_struct('shares', 1D, 'cash', 0D),
            (h, c) -> named_struct('shares', if(c.kind = 0, h.shares * c.value, h.shares), 'cash', if(c.kind = 1, h.cash + h.shares * c.value, h.cash))
        )"""))
    value = F.col("held.shares") * F.col("end.stock_price").cast("double") + F.col("held.cash")
    return held.select(
        "id", "year", F.col("start.date_key").alias("start_date_key"), F.col("end.date_key").alias("end_date_key"), "held.shares", "held.cash",
        ((value / F.col("start.stock_price").cast("double") - 1) * 100).alias("return_pct"),
    )


# -- one line per company --------------------------------------------------------------
def company_fact_sheet(spark, raw_dir, root=None, rebuild: bool = False):
    """One line per company: latest price, valuation, trailing income, leverage and dividend yield.

    The marts it needs are stored below ``root`` by the first question; later ones read only them, until ``rebuild`` asks for
    new ones.
    """
    wh = Warehouse(spark, raw_dir, root)
    source = Warehouse(spark, raw_dir)  # builds what is missing
    kept = lambda name, build: wh.lasting(name, build, rebuild)
    companies = kept("companies", lambda: source.dim_company_latest(["symbol", "company_name", "sector"]))
    market = kept("prices", lambda: source.market_latest(["stock_price", "market_cap"]))
    income = kept("income", lambda: source.latest_statements("fact_income_statement", TTM_ITEMS))
    balance = kept("balance", lambda: source.latest_statements("fact_balance_sheet", ["debt_to_equity_ratio"]))
    dividends = kept("dividends", lambda: dividends_once(source))
    newest = lambda frame, columns, order: latest_per_key(frame, ["id"], order=order, columns=columns)
    price = newest(market, ["date_key", "stock_price", "market_cap"], ["date_key"]).withColumnRenamed("date_key", "price_date_key")
    ttm = newest(trailing_sums(income), ["ttm_revenue", "ttm_net_income", "ttm_eps"], ["year", "quarter"])
    debt = newest(balance, ["debt_to_equity_ratio"], ["year", "quarter"])
    age = F.date_diff(_day("price_date_key"), _day("date_key"))
    paid = dividends.join(price, "id").where(age.between(0, 364)).groupBy("id").agg(F.sum("dividend").alias("paid"))
    sheet = companies.join(price, "id", "left").join(ttm, "id", "left").join(debt, "id", "left").join(paid, "id", "left")
    sheet = sheet.withColumn("dividends_12m", F.when(F.col("price_date_key").isNotNull(), F.coalesce("paid", F.lit(0))).cast("decimal(20,8)"))
    pe = F.when(F.col("ttm_eps") > 0, rounded_quotient(F.col("stock_price"), F.col("ttm_eps"), 24, 2))
    return sheet.select(
        "id", "symbol", "company_name", "sector", "price_date_key", "stock_price", "market_cap", "ttm_revenue", "ttm_net_income", "ttm_eps",
        pe.alias("pe"), "debt_to_equity_ratio", "dividends_12m",
        rounded_quotient(F.col("dividends_12m") * 100, F.col("stock_price"), 24, 2).alias("dividend_yield_pct"),
    )

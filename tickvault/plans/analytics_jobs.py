"""Analytic queries over the marts: margins, trailing sums, growth, returns, ratios.

Each public function takes ``(spark, raw_dir)`` (plus optional parameters)
and returns a DataFrame.  Marts are built in-plan from the raw tables, or, where
a job takes ``root``, kept in that warehouse folder for the next question; the
latest-load reductions make every input one row per business key first, so
per-company windows only ever hold a bounded history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions import casting as C
from tickvault.operators import marts as M
from tickvault.operators.analytics import as_of_lookup, connected_components, rounded_quotient, top_k_per_group
from tickvault.operators.latest import latest_per_key
from tickvault.plans.warehouse import Warehouse


# -- statements -----------------------------------------------------------------
def company_quarterly_margins(spark, raw_dir, root=None):
    """What were each company's quarterly margins?

    The latest income statement per company and fiscal quarter, with the
    company's symbol and name from its most recent profile.
    """
    wh = Warehouse(spark, raw_dir, root)
    margins = ["gross_margin", "operating_margin", "net_margin", "rd_to_revenue_ratio"]
    latest = wh.latest_statements("fact_income_statement", ["revenue", *margins])
    names = wh.dim_company_latest(["symbol", "company_name"])
    return latest.join(names, "id", "inner").select(
        "id", "symbol", "company_name", "year", "quarter", "revenue", *margins
    )


RESTATED_ITEMS = ("revenue", "net_income", "eps")


def statement_restatements(spark, raw_dir):
    """Income statements whose revenue, net income or EPS changed between loads.

    One row per (symbol, year, quarter, item) with two or more distinct
    values, giving the first and last reported values and their load times.
    """
    wh = Warehouse(spark, raw_dir)
    rows = wh.staged("income_stmt", lineage=True).where(
        F.col("symbol").isNotNull() & F.col("year").isNotNull() & F.col("quarter").isNotNull()
    )
    items = F.explode(
        F.array(*[
            F.struct(F.lit(i).alias("item"), F.col(i).cast("decimal(26,6)").alias("value"))
            for i in RESTATED_ITEMS
        ])
    )
    long = rows.select("symbol", "year", "quarter", "ingestion_ts", "raw_id", "pos", items.alias("kv")).select(
        "symbol", "year", "quarter", "ingestion_ts", "raw_id", "pos", "kv.item", "kv.value"
    ).where(F.col("value").isNotNull())
    order = F.struct("ingestion_ts", "raw_id", "pos")
    packed = F.struct("value", "ingestion_ts")
    agg = long.groupBy("symbol", "year", "quarter", "item").agg(
        F.countDistinct("value").alias("versions"),
        F.min_by(packed, order).alias("_first"),
        F.max_by(packed, order).alias("_last"),
    )
    return agg.where(F.col("versions") >= 2).select(
        "symbol", "year", "quarter", "item", "versions",
        F.col("_first.value").alias("first_value"), F.col("_first.ingestion_ts").alias("first_ts"),
        F.col("_last.value").alias("last_value"), F.col("_last.ingestion_ts").alias("last_ts"),
    )


def _fiscal_index(year="year", quarter="quarter"):
    return F.col(year) * 4 + F.col(quarter)


TTM_ITEMS = ["date_key", "revenue", "net_income", "eps"]


def ttm_income(wh: Warehouse) -> DataFrame:
    """Trailing four-quarter sums per company at each fiscal quarter whose window is complete."""
    return trailing_sums(wh.latest_statements("fact_income_statement", TTM_ITEMS))


def trailing_sums(statements: DataFrame) -> DataFrame:
    """The same from statements, one per (id, year, quarter)."""
    latest = statements.withColumn("_f", _fiscal_index())
    w = Window.partitionBy("id").orderBy("_f").rangeBetween(-3, 0)

    def full_sum(c):
        return F.when(F.count(c).over(w) == 4, F.sum(c).over(w))

    return latest.select(
        "id", "year", "quarter", "date_key",
        F.count(F.lit(1)).over(w).alias("_n"),
        full_sum("revenue").cast("bigint").alias("ttm_revenue"),
        full_sum("net_income").cast("bigint").alias("ttm_net_income"),
        full_sum("eps").cast("decimal(16,6)").alias("ttm_eps"),
    ).where(F.col("_n") == 4).drop("_n")


def trailing_twelve_month_income(spark, raw_dir, root=None):
    """Trailing four-quarter revenue, net income and EPS per company at each fiscal quarter."""
    return ttm_income(Warehouse(spark, raw_dir, root))


def revenue_growth_yoy(spark, raw_dir, root=None):
    """Year-over-year revenue growth per company and fiscal quarter."""
    wh = Warehouse(spark, raw_dir, root)
    cur = wh.latest_statements("fact_income_statement", ["revenue"]).where(F.col("revenue").isNotNull()).select(
        "id", "year", "quarter", "revenue"
    )
    prior = cur.select("id", (F.col("year") + 1).alias("year"), "quarter", F.col("revenue").alias("prior_revenue"))
    joined = cur.join(prior, ["id", "year", "quarter"], "inner")
    growth = C.safe_ratio(F.col("revenue") - F.col("prior_revenue"), F.col("prior_revenue"), 18, 4)
    return joined.select("id", "year", "quarter", "revenue", "prior_revenue", growth.alias("growth"))


def dividend_payout_ratio(spark, raw_dir, root=None):
    """Share of net income paid out as dividends per company and fiscal quarter (cash-flow statement)."""
    wh = Warehouse(spark, raw_dir, root)
    latest = wh.latest_statements("fact_cash_flow", ["net_dividends_paid", "net_income"])
    payout = C.safe_ratio(-F.col("net_dividends_paid"), F.col("net_income"), 18, 4)
    return latest.select("id", "year", "quarter", "net_dividends_paid", "net_income", payout.alias("payout"))


def statement_coverage_gaps(spark, raw_dir):
    """Fiscal quarters missing between each company's first and last reported income statement."""
    wh = Warehouse(spark, raw_dir)
    present = (
        wh.fact("fact_income_statement")
        .where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
        .select("id", (F.col("year") * 4 + F.col("quarter") - 1).alias("f"))
        .distinct()
    )
    w = Window.partitionBy("id").orderBy("f")
    gaps = present.withColumn("_prev", F.lag("f").over(w)).where(F.col("f") - F.col("_prev") > 1)
    missing = gaps.select("id", F.explode(F.sequence(F.col("_prev") + 1, F.col("f") - 1)).alias("f"))
    return missing.select(
        "id", F.floor(F.col("f") / 4).cast("int").alias("year"), (F.pmod("f", F.lit(4)) + 1).cast("int").alias("quarter")
    )


# -- corporate actions ------------------------------------------------------------
def earnings_surprise_top(spark, raw_dir, k: int = 10):
    """Top ten relative EPS surprises in each calendar quarter."""
    wh = Warehouse(spark, raw_dir)
    facts = wh.fact("fact_earnings", lineage=True).where(
        F.col("eps_actual").isNotNull() & F.col("eps_estimated").isNotNull() & (F.col("eps_estimated") != 0)
    )
    latest = latest_per_key(facts, ["id", "date_key"])
    pct = rounded_quotient((F.col("eps_actual") - F.col("eps_estimated")) * 100, F.abs(F.col("eps_estimated")), 18, 2)
    scored = latest.select(
        (F.col("date_key") / 10000).cast("int").alias("year"),
        F.quarter(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")).alias("quarter"),
        "id", "date_key", "eps_actual", "eps_estimated", pct.alias("surprise_pct"),
    )
    top = top_k_per_group(scored, ["year", "quarter"], [F.desc("surprise_pct"), F.asc("id"), F.asc("date_key")], k,
                          salt_col="id")
    return top.select("year", "quarter", F.col("rank").cast("int"), "id", "date_key", "eps_actual", "eps_estimated",
                      "surprise_pct")


def annual_dividends(spark, raw_dir):
    """Dividends per share paid by each company in each calendar year, each ex-date counted once."""
    wh = Warehouse(spark, raw_dir)
    facts = wh.fact("fact_dividends", lineage=True).where(F.col("dividend").isNotNull())
    latest = latest_per_key(facts, ["id", "date_key"])
    return latest.groupBy("id", (F.col("date_key") / 10000).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("dividend").cast("decimal(20,8)").alias("total_dividend"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    )


def upcoming_earnings(spark, raw_dir, as_of="2024-12-31"):
    """Earnings reports expected after ``as_of``, as known from loads up to that day."""
    wh = Warehouse(spark, raw_dir)
    day = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of))
    cutoff = _dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time())
    rows = wh.staged("earnings_reports", lineage=True).where(
        (F.col("date") > F.lit(day)) & (F.col("ingestion_ts") < F.lit(cutoff))
    )
    latest = latest_per_key(rows, ["symbol", "date_key"])
    return wh.ids().attach(latest).select("id", "symbol", "date_key", "eps_estimated", "revenue_estimated",
                                          "last_updated")


# -- market -----------------------------------------------------------------------
def split_adjusted(prices: DataFrame, splits_latest: DataFrame) -> DataFrame:
    """Prices divided by the product of all later split ratios of the same company."""
    per_id = splits_latest.where(F.col("ratio") > 0).groupBy("id").agg(
        F.collect_list(F.struct(F.col("date_key").alias("d"), F.col("ratio").alias("r"))).alias("_splits")
    )
    joined = prices.join(per_id, "id", "left")
    later = F.filter(F.coalesce(F.sort_array("_splits"), F.array().cast(per_id.schema["_splits"].dataType)),
                     lambda s: s["d"] > F.col("date_key"))
    # Ratios have three decimal places: products of up to six splits are exact, then one rounding follows.
    factor = F.aggregate(
        later,
        F.lit(1).cast("decimal(31,18)"),
        lambda acc, s: (acc * s["r"]).cast("decimal(31,18)"),
    ).cast("decimal(38,12)")
    out = joined.select("id", "date_key", "stock_price", factor.alias("factor"))
    adjusted = rounded_quotient(F.col("stock_price").cast("decimal(18,2)"), F.col("factor").cast("decimal(25,12)"), 24, 4)
    return out.select("id", "date_key", "stock_price", "factor", adjusted.alias("adjusted_price"))


def split_adjusted_quotes(spark, raw_dir, root=None):
    """Daily prices adjusted for all later stock splits, comparable across splits."""
    wh = Warehouse(spark, raw_dir, root)
    prices = wh.market_latest(["stock_price"])
    splits = latest_per_key(wh.fact("fact_splits", lineage=True).where(F.col("ratio") > 0), ["id", "date_key"])
    return split_adjusted(prices, splits)


RETURN_COLUMNS = ["stock_price", "price_change_pct"]


def price_returns(market: DataFrame) -> DataFrame:
    """Close-to-close daily return per company next to the feed's reported change."""
    w = Window.partitionBy("id").orderBy("date_key")
    prev = F.lag("stock_price").over(w)
    base = market.select("id", "date_key", "stock_price", prev.alias("prev_price"), "price_change_pct")
    ret = rounded_quotient((F.col("stock_price") - F.col("prev_price")) * 100, F.col("prev_price"), 18, 6)
    with_ret = base.withColumn("ret_pct", ret)
    diff = (F.col("ret_pct") - F.col("price_change_pct")).cast("decimal(19,6)")
    return with_ret.select("id", "date_key", "stock_price", "prev_price", "ret_pct", "price_change_pct",
                           diff.alias("diff_pct"))


def daily_price_returns(spark, raw_dir, root=None):
    """Close-to-close daily return per company from the latest-only market snapshot."""
    return price_returns(Warehouse(spark, raw_dir, root).market_latest(RETURN_COLUMNS))


def extreme_moves(returns: DataFrame, sigmas: float = 4.0, min_days: int = 20) -> DataFrame:
    rows = returns.where(F.col("ret_pct").isNotNull()).select("id", "date_key", "ret_pct")
    stats = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.col("ret_pct").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("ret_pct").cast("double")).alias("_sd"),
    ).where((F.col("_n") >= min_days) & (F.col("_sd") > 0))
    z = (F.col("ret_pct").cast("double") - F.col("_mean")) / F.col("_sd")
    return rows.join(stats, "id").select("id", "date_key", "ret_pct", z.alias("z")).where(F.abs("z") > sigmas)


def extreme_daily_moves(spark, raw_dir, root=None):
    """Days whose return is more than four standard deviations from the company's mean daily return."""
    return extreme_moves(price_returns(Warehouse(spark, raw_dir, root).market_latest(RETURN_COLUMNS)))


def sector_market_cap_rollup(spark, raw_dir, root=None):
    """Market capitalisation per day by sector and industry, with sector subtotals and a daily total."""
    wh = Warehouse(spark, raw_dir, root)
    market = wh.market_latest(["market_cap"])
    sectors = wh.dim_company_latest(["sector", "industry"])
    joined = market.join(sectors, "id", "inner")
    agg = joined.rollup("date_key", "sector", "industry").agg(
        F.grouping_id().alias("_g"),
        F.count("id").alias("companies"),
        F.sum("market_cap").alias("market_cap"),
    )
    level = F.when(F.col("_g") == 0, "industry").when(F.col("_g") == 1, "sector").when(F.col("_g") == 3, "total")
    return agg.where(F.col("_g").isin(0, 1, 3)).select(
        "date_key", level.alias("level"), "sector", "industry", "companies", F.col("market_cap").cast("bigint")
    )


def price_to_earnings_daily(spark, raw_dir, root=None):
    """Daily P/E from the snapshot price and the latest trailing four-quarter EPS up to that day."""
    wh = Warehouse(spark, raw_dir, root)
    prices = wh.market_latest(["stock_price"])
    ttm = ttm_income(wh).select("id", F.col("date_key").alias("ttm_date_key"), "ttm_eps", "year", "quarter")
    ttm = ttm.withColumn("date_key", F.col("ttm_date_key"))
    matched = as_of_lookup(prices, ttm, by="id", on="date_key", right_cols=["ttm_date_key", "ttm_eps"],
                           tie_order=["year", "quarter"])
    pe = F.when(F.col("ttm_eps") > 0, rounded_quotient(F.col("stock_price"), F.col("ttm_eps"), 24, 2))
    return matched.where(F.col("ttm_date_key").isNotNull()).select(
        "id", "date_key", "stock_price", "ttm_date_key", "ttm_eps", pe.cast("decimal(24,2)").alias("pe")
    )


def float_turnover(spark, raw_dir, root=None):
    """Average daily share turnover against free float, per company and month."""
    wh = Warehouse(spark, raw_dir, root)
    rows = wh.market_latest(["trading_volume", "float_shares"]).where((F.col("float_shares") > 0) & F.col("trading_volume").isNotNull())
    return rows.groupBy("id", (F.col("date_key") / 100).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        (F.avg(F.col("trading_volume").cast("double") / F.col("float_shares").cast("double")) * 100).alias(
            "avg_turnover_pct"
        ),
    )


def approx_margin_quantiles_by_sector(spark, raw_dir, accuracy: int = 10000, root=None):
    """Approximate quartiles of quarterly net margin per sector and fiscal year (mergeable sketches)."""
    wh = Warehouse(spark, raw_dir, root)
    latest = wh.latest_statements("fact_income_statement", ["net_margin"]).where(F.col("net_margin").isNotNull())
    sectors = wh.dim_company_latest(["sector"])
    joined = latest.join(sectors, "id", "inner")
    agg = joined.groupBy("sector", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("net_margin", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        "sector", "year", "n",
        *[F.col("_q")[i].cast("decimal(8,3)").alias(name) for i, name in enumerate(("p25", "p50", "p75"))],
    )


def snapshot_join_losses(spark, raw_dir):
    """Per business day: quote, price-change and float records and how many quote days found all three feeds."""
    wh = Warehouse(spark, raw_dir)
    mapped = wh.ids().df.select("symbol")

    def pairs(feed, name):
        return (
            wh.staged(feed).select("symbol", "date_key").join(mapped, "symbol", "left_semi")
            .groupBy("symbol", "date_key").agg(F.count(F.lit(1)).alias(name))
        )

    q, c, f = pairs("stock_quotes", "_q"), pairs("price_changes", "_c"), pairs("shares_float", "_f")
    allp = q.join(c, ["symbol", "date_key"], "full").join(f, ["symbol", "date_key"], "full")
    return allp.groupBy("date_key").agg(
        F.coalesce(F.sum("_q"), F.lit(0)).cast("bigint").alias("quotes"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("changes"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("bigint").alias("floats"),
        F.count_if(F.col("_q").isNotNull()).alias("quote_pairs"),
        F.count_if(F.col("_q").isNotNull() & F.col("_c").isNotNull() & F.col("_f").isNotNull()).alias("matched_pairs"),
    ).withColumn("unmatched_pairs", F.col("quote_pairs") - F.col("matched_pairs"))


# -- data sanity ------------------------------------------------------------------
def quote_sanity_violations(spark, raw_dir):
    """Staged quotes whose price ranges contradict each other or whose volume is negative."""
    wh = Warehouse(spark, raw_dir)
    q = wh.staged("stock_quotes")
    rule = (
        F.when(F.col("day_low") > F.col("day_high"), "low_above_high")
        .when((F.col("stock_price") < F.col("day_low")) | (F.col("stock_price") > F.col("day_high")),
              "price_outside_day_range")
        .when(F.col("trading_volume") < 0, "negative_volume")
        .when(F.col("year_low") > F.col("year_high"), "year_low_above_high")
    )
    return q.select("symbol", "date_key", "ingestion_ts", "stock_price", "day_low", "day_high", "trading_volume",
                    rule.alias("rule")).where(F.col("rule").isNotNull())


def balance_sheet_identity_breaks(spark, raw_dir):
    """Balance sheets where assets differ from liabilities plus equity by more than one unit."""
    wh = Warehouse(spark, raw_dir)
    cols = ["total_assets", "total_liabilities", "total_equity", "total_liabilities_and_equity"]
    b = wh.staged("balance_sheet_stmt").where(F.col("symbol").isNotNull())
    for c in cols:
        b = b.where(F.col(c).isNotNull())
    d = {c: F.col(c).cast("decimal(20,0)") for c in cols}
    breaks = (F.abs(d["total_assets"] - d["total_liabilities_and_equity"]) > 1) | (
        F.abs(d["total_liabilities"] + d["total_equity"] - d["total_liabilities_and_equity"]) > 1
    )
    keys = ["symbol", "date_key", "fiscal_period"] + cols
    return b.where(breaks).groupBy(*keys).agg(F.count(F.lit(1)).alias("loads")).select(
        *keys, (F.col("total_assets") - F.col("total_liabilities_and_equity")).cast("bigint").alias("gap"), "loads"
    )


def cash_flow_identity_breaks(spark, raw_dir):
    """Cash-flow statements whose net change in cash differs from the sum of its four parts by over one unit."""
    wh = Warehouse(spark, raw_dir)
    parts = [
        "net_cash_from_operating_activities",
        "net_cash_from_investing_activities",
        "net_cash_from_financing_activities",
        "effect_of_forex_changes_on_cash",
    ]
    cf = wh.staged("cash_flow_stmt").where(F.col("symbol").isNotNull())
    for c in parts + ["net_change_in_cash"]:
        cf = cf.where(F.col(c).isNotNull())
    total = sum((F.col(c).cast("decimal(21,0)") for c in parts[1:]), F.col(parts[0]).cast("decimal(21,0)"))
    cf = cf.select("symbol", "date_key", "fiscal_period", "net_change_in_cash", total.cast("bigint").alias("parts"))
    breaks = F.abs(F.col("net_change_in_cash").cast("decimal(21,0)") - F.col("parts")) > 1
    keys = ["symbol", "date_key", "fiscal_period", "net_change_in_cash", "parts"]
    return cf.where(breaks).groupBy(*keys).agg(F.count(F.lit(1)).alias("loads")).select(
        *keys[:5], (F.col("net_change_in_cash") - F.col("parts")).cast("bigint").alias("gap"), "loads"
    )


def issuer_identity_groups(spark, raw_dir):
    """Symbols that denote one issuer because they share a CIK, ISIN or CUSIP, transitively."""
    wh = Warehouse(spark, raw_dir)
    prof = wh.staged("company_profile").where(F.col("symbol").isNotNull())
    links = prof.select(
        "symbol",
        F.explode(F.array(
            F.when(F.col("cik").isNotNull(), F.concat(F.lit("cik:"), "cik")),
            F.when(F.col("isin").isNotNull(), F.concat(F.lit("isin:"), "isin")),
            F.when(F.col("cusip").isNotNull(), F.concat(F.lit("cusip:"), "cusip")),
            F.concat(F.lit("self:"), "symbol"),
        )).alias("link"),
    ).where(F.col("link").isNotNull())
    labels = connected_components(links.select(F.col("symbol").alias("node"), "link"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("symbol"), F.col("label").alias("group_id"),
                                              "group_size")

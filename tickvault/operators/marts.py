"""Dimensions and facts of the star schema.

Each builder takes staged DataFrames and an :class:`IdMap` and returns the
mart's rows in contract column order.  Facts keep ``ingestion_ts`` for the
load-time watermark; with ``lineage=True`` they also carry ``raw_id`` and
``pos`` so that latest-load reductions can run on the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions import casting as C
from tickvault.operators.keys import IdMap
from tickvault.operators.latest import latest_per_key
from tickvault.operators.specs import CHANGE_HORIZONS
from tickvault.operators.staging import LINEAGE

DIM_COMPANY_COLUMNS = (
    "id symbol company_name cik isin cusip exchange_full_name exchange_code reported_currency "
    "sector industry country_code address_line city state_code postal_code phone_number ceo_name "
    "website_url logo_url full_time_employees is_actively_trading ipo_date is_etf is_adr is_fund"
).split()

DIM_DATE_COLUMNS = ("date_key", "date", "month", "year", "quarter", "day_of_week", "is_weekend")

MARKET_QUOTE_COLUMNS = (
    "stock_price price_change price_change_pct trading_volume day_low day_high year_high "
    "year_low market_cap price_avg_50d price_avg_200d open_price last_close_price"
).split()
MARKET_FLOAT_COLUMNS = ("free_float_pct", "float_shares", "outstanding_shares")
MARKET_CHANGE_COLUMNS = tuple(col for _, col in CHANGE_HORIZONS)
FACT_MARKET_COLUMNS = (
    ["id", "date_key"] + MARKET_QUOTE_COLUMNS + list(MARKET_FLOAT_COLUMNS) + list(MARKET_CHANGE_COLUMNS) + ["created_at"]
)

FACT_DIVIDEND_COLUMNS = (
    "id date_key declaration_date record_date payment_date dividend yield adj_dividend frequency "
    "ingestion_ts created_at"
).split()

FACT_EARNINGS_COLUMNS = (
    "id date_key eps_actual eps_estimated eps_surprise revenue_actual revenue_estimated "
    "revenue_surprise last_updated ingestion_ts created_at"
).split()

FACT_SPLIT_COLUMNS = "id date_key numerator denominator ratio ingestion_ts created_at".split()

STATEMENT_HEAD = ["id", "date_key", "year", "quarter", "reported_currency"]

INCOME_FACT_ITEMS = (
    "revenue cost_of_revenue cost_and_expenses gross_profit rd_expenses selling_marketing_expenses "
    "general_admin_expenses operating_expenses ebitda ebit interest_income interest_expense "
    "total_other_income_expenses_net income_before_tax net_income_continuing_ops "
    "net_income_discontinued_ops net_income net_income_deductions weighted_avg_shares_out "
    "weighted_avg_shares_out_diluted eps eps_diluted"
).split()

BALANCE_FACT_ITEMS = (
    "cash_and_cash_equivalents short_term_investments long_term_investments total_investments "
    "cash_and_short_term_investments net_receivables inventory total_current_assets "
    "property_plant_equipment_net goodwill intangible_assets total_non_current_assets total_assets "
    "account_payables accrued_expenses short_term_debt total_current_liabilities long_term_debt "
    "deferred_revenue_non_current total_non_current_liabilities total_liabilities common_stock "
    "retained_earnings additional_paid_in_capital total_equity total_liabilities_and_equity "
    "total_debt net_debt"
).split()

CASH_FLOW_FACT_ITEMS = (
    "net_income depreciation_and_amortization stock_based_compensation working_capital_changes "
    "net_cash_from_operating_activities investments_in_property_plant_equipment net_acquisitions "
    "purchases_of_investments sales_maturities_of_investments net_cash_from_investing_activities "
    "net_debt_issuance net_stock_issuance net_dividends_paid interest_paid other_financing_activities "
    "net_cash_from_financing_activities effect_of_forex_changes_on_cash net_change_in_cash "
    "cash_at_beginning_of_period cash_at_end_of_period free_cash_flow"
).split()

# Ratio columns: (name, numerator, denominator, precision, scale).
INCOME_RATIOS = (
    ("gross_margin", "gross_profit", "revenue", 8, 3),
    ("operating_margin", "ebit", "revenue", 8, 3),
    ("net_margin", "net_income", "revenue", 8, 3),
    ("rd_to_revenue_ratio", "rd_expenses", "revenue", 8, 3),
)
BALANCE_RATIOS = (
    ("assets_to_liabilities_ratio", "total_assets", "total_liabilities", 6, 2),
    ("debt_to_equity_ratio", "total_debt", "total_equity", 6, 2),
    ("current_asset_ratio", "total_current_assets", "total_assets", 6, 2),
)
CASH_FLOW_RATIOS = (
    ("ratio_fcf_to_net_income", "free_cash_flow", "net_income", 6, 2),
    ("ratio_operating_cf_to_net_income", "net_cash_from_operating_activities", "net_income", 6, 2),
    ("ratio_fcf_to_operating_cf", "free_cash_flow", "net_cash_from_operating_activities", 6, 2),
)

FACT_INCOME_COLUMNS = STATEMENT_HEAD + INCOME_FACT_ITEMS + [r[0] for r in INCOME_RATIOS] + ["ingestion_ts", "created_at"]
FACT_BALANCE_COLUMNS = STATEMENT_HEAD + BALANCE_FACT_ITEMS + [r[0] for r in BALANCE_RATIOS] + ["ingestion_ts", "created_at"]
FACT_CASH_FLOW_COLUMNS = (
    STATEMENT_HEAD + CASH_FLOW_FACT_ITEMS + [r[0] for r in CASH_FLOW_RATIOS] + ["ingestion_ts", "created_at"]
)


def _with_lineage(columns, lineage: bool):
    return list(columns) + (list(LINEAGE) if lineage else [])


def dim_date(calendar: DataFrame) -> DataFrame:
    """The staged calendar as the date dimension."""
    return calendar.select(*DIM_DATE_COLUMNS)


def dim_company(staged_profile: DataFrame, ids: IdMap, run_ts=None) -> DataFrame:
    """One row per staged profile row with its company id and 25 attributes."""
    return ids.attach(staged_profile).select(*DIM_COMPANY_COLUMNS, C.build_time(run_ts).alias("created_at"))


def dim_company_latest(staged_profile_lineage: DataFrame, ids: IdMap, run_ts=None, columns=None) -> DataFrame:
    """One row per company id: the attributes (or those in ``columns``) of its most recent profile load."""
    wanted = columns or DIM_COMPANY_COLUMNS[1:]
    latest = latest_per_key(ids.attach(staged_profile_lineage), ["id"], columns=wanted)
    return latest if columns else latest.withColumn("created_at", C.build_time(run_ts))


def market_snapshot_join(quotes: DataFrame, changes: DataFrame, floats: DataFrame, ids: IdMap,
                         columns=FACT_MARKET_COLUMNS) -> DataFrame:
    """Quotes, price changes and float joined on (symbol, date_key), plus the company id.

    Every matching triple gives a row; a day missing from any feed gives none.
    The id join runs first, so unmapped symbols drop before the other shuffles; both remaining joins hash on the same two keys, so the
    second reuses the first one's partitioning.  Only fact ``columns`` are read.
    """
    q = ids.attach(quotes.select("symbol", "date_key", *[c for c in MARKET_QUOTE_COLUMNS if c in columns]))
    c = changes.select("symbol", "date_key", *[c for c in MARKET_CHANGE_COLUMNS if c in columns])
    f = floats.select("symbol", "date_key", *[c for c in MARKET_FLOAT_COLUMNS if c in columns])
    return q.join(c, ["symbol", "date_key"], "inner").join(f, ["symbol", "date_key"], "inner")


def fact_market_quotes(quotes, changes, floats, ids: IdMap, run_ts=None, columns=FACT_MARKET_COLUMNS) -> DataFrame:
    """Daily market snapshot fact; repeated source rows multiply."""
    joined = market_snapshot_join(quotes, changes, floats, ids, columns)
    return joined.withColumn("created_at", C.build_time(run_ts)).select(*columns)


def latest_market_inputs(quotes, changes, floats, columns=FACT_MARKET_COLUMNS):
    """Each market feed reduced to its latest load per (symbol, date_key), with its share of the fact ``columns``."""
    keys = ["symbol", "date_key"]
    parts = ((quotes, MARKET_QUOTE_COLUMNS), (changes, MARKET_CHANGE_COLUMNS), (floats, MARKET_FLOAT_COLUMNS))
    return tuple(latest_per_key(df, keys, columns=[c for c in own if c in columns]) for df, own in parts)


def fact_market_quotes_latest(quotes_l, changes_l, floats_l, ids: IdMap, run_ts=None,
                              columns=FACT_MARKET_COLUMNS) -> DataFrame:
    """Market snapshot with one row per (id, date_key): the latest load of each feed wins.

    Inputs must carry lineage columns (``raw_id``, ``pos``).
    """
    q, c, f = latest_market_inputs(quotes_l, changes_l, floats_l, columns)
    return fact_market_quotes(q, c, f, ids, run_ts, columns)


def fact_dividends(staged, ids: IdMap, run_ts=None, lineage: bool = False) -> DataFrame:
    """Dividend events with their company id."""
    return ids.attach(staged).withColumn("created_at", C.build_time(run_ts)).select(
        *_with_lineage(FACT_DIVIDEND_COLUMNS, lineage)
    )


def fact_earnings(staged, ids: IdMap, run_ts=None, lineage: bool = False) -> DataFrame:
    """Earnings reports with EPS and revenue surprises."""
    return (
        ids.attach(staged)
        .withColumn("eps_surprise", C.surprise(F.col("eps_actual"), F.col("eps_estimated"), 13, 6))
        .withColumn("revenue_surprise", C.surprise(F.col("revenue_actual"), F.col("revenue_estimated"), 21, 2))
        .withColumn("created_at", C.build_time(run_ts))
        .select(*_with_lineage(FACT_EARNINGS_COLUMNS, lineage))
    )


def fact_splits(staged, ids: IdMap, run_ts=None, lineage: bool = False) -> DataFrame:
    """Stock splits with the split ratio."""
    return (
        ids.attach(staged)
        .withColumn("ratio", C.split_ratio(F.col("numerator"), F.col("denominator")))
        .withColumn("created_at", C.build_time(run_ts))
        .select(*_with_lineage(FACT_SPLIT_COLUMNS, lineage))
    )


def _statement_fact(staged, ids: IdMap, ratios, columns, run_ts, lineage):
    df = ids.attach(staged)
    for name, num, den, p, s in ratios:
        df = df.withColumn(name, C.safe_ratio(F.col(num), F.col(den), p, s))
    return df.withColumn("created_at", C.build_time(run_ts)).select(*_with_lineage(columns, lineage))


def fact_income_statement(staged, ids: IdMap, run_ts=None, lineage: bool = False) -> DataFrame:
    """Quarterly income statements with four margins."""
    return _statement_fact(staged, ids, INCOME_RATIOS, FACT_INCOME_COLUMNS, run_ts, lineage)


def fact_balance_sheet(staged, ids: IdMap, run_ts=None, lineage: bool = False) -> DataFrame:
    """Quarterly balance sheets with three ratios."""
    return _statement_fact(staged, ids, BALANCE_RATIOS, FACT_BALANCE_COLUMNS, run_ts, lineage)


def fact_cash_flow(staged, ids: IdMap, run_ts=None, lineage: bool = False) -> DataFrame:
    """Quarterly cash-flow statements with three cash-quality ratios."""
    return _statement_fact(staged, ids, CASH_FLOW_RATIOS, FACT_CASH_FLOW_COLUMNS, run_ts, lineage)


def latest_statement_rows(fact_lineage: DataFrame, columns=None) -> DataFrame:
    """Statement fact rows with year and quarter, one per (id, year, quarter): the latest load."""
    rows = fact_lineage.where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
    return latest_per_key(rows, ["id", "year", "quarter"], columns=columns)

"""Declarative field specs of the ten feeds.

One spec per feed lists, in output order, the JSON key each staging column
comes from, how it is typed, and which columns a kept row needs.  The same
spec yields both the projection and the declared contract (a ``StructType``),
so the two can never disagree.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    """One staging column.

    kind is one of: ``str`` (arg: width or None), ``dec`` (arg: (precision, scale)),
    ``bigint`` (rounded), ``int`` (strict), ``int_trim`` (strict, blanks trimmed),
    ``bool``, ``date`` (ISO text), ``ts_date`` (date part of time-stamp text),
    ``epoch_date`` / ``epoch_key`` (UTC date / yyyymmdd of epoch seconds),
    ``date_key`` (yyyymmdd of an ISO date), ``ts_date_key`` (yyyymmdd of time-stamp
    text), ``load_date_key`` (yyyymmdd of the envelope's load time) and
    ``quarter`` ('Q1'..'Q4' to 1..4).
    """

    name: str
    key: str | None
    kind: str
    arg: object = None

    def spark_type(self) -> T.DataType:
        if self.kind == "str":
            return T.StringType()
        if self.kind == "dec":
            p, s = self.arg
            return T.DecimalType(p, s)
        if self.kind == "bigint":
            return T.LongType()
        if self.kind in ("int", "int_trim", "quarter", "epoch_key", "date_key", "ts_date_key", "load_date_key"):
            return T.IntegerType()
        if self.kind == "bool":
            return T.BooleanType()
        if self.kind in ("date", "ts_date", "epoch_date"):
            return T.DateType()
        raise ValueError(f"unknown kind {self.kind}")


@dataclass(frozen=True)
class FeedSpec:
    feed: str
    view: str
    fields: tuple
    require: tuple = ()
    statement: bool = False
    extra: dict = field(default_factory=dict)

    def contract(self) -> T.StructType:
        cols = [T.StructField(f.name, f.spark_type(), True) for f in self.fields]
        cols.append(T.StructField("source", T.StringType(), True))
        cols.append(T.StructField("ingestion_ts", T.TimestampNTZType(), True))
        return T.StructType(cols)

    @property
    def columns(self) -> list:
        return [f.name for f in self.fields] + ["source", "ingestion_ts"]


def camel(snake: str) -> str:
    """snake_case column name to the camelCase JSON key."""
    head, *rest = snake.split("_")
    return head + "".join(w[:1].upper() + w[1:] for w in rest)


def _s(name, key, width=None):
    return Field(name, key, "str", width)


def _d(name, key, p, s):
    return Field(name, key, "dec", (p, s))


def _b(name, key):
    return Field(name, key, "bigint")


# ---- company profile ---------------------------------------------------------
PROFILE = FeedSpec(
    feed="company_profile",
    view="stg_company_profile",
    fields=(
        _s("symbol", "symbol", 50),
        _s("company_name", "companyName", 200),
        _d("stock_price", "price", 20, 2),
        _b("market_cap", "marketCap"),
        _d("beta_value", "beta", 10, 6),
        _d("last_dividend", "lastDividend", 10, 6),
        _s("price_range", "range", 50),
        _d("price_change", "change", 10, 6),
        _d("price_change_pct", "changePercentage", 10, 6),
        _b("trading_volume", "volume"),
        _b("avg_trading_volume", "averageVolume"),
        _s("reported_currency", "currency", 5),
        _s("cik", "cik", 50),
        _s("isin", "isin", 50),
        _s("cusip", "cusip", 50),
        _s("exchange_full_name", "exchangeFullName", 200),
        _s("exchange_code", "exchange", 100),
        _s("industry", "industry", 200),
        _s("website_url", "website", 200),
        _s("company_description", "description", None),
        _s("ceo_name", "ceo", 100),
        _s("sector", "sector", 100),
        _s("country_code", "country", 20),
        Field("full_time_employees", "fullTimeEmployees", "int_trim"),
        _s("phone_number", "phone", 50),
        _s("address_line", "address", 200),
        _s("city", "city", 50),
        _s("state_code", "state", 50),
        _s("postal_code", "zip", 20),
        _s("logo_url", "image", 300),
        Field("ipo_date", "ipoDate", "date"),
        Field("has_default_logo", "defaultImage", "bool"),
        Field("is_etf", "isEtf", "bool"),
        Field("is_actively_trading", "isActivelyTrading", "bool"),
        Field("is_adr", "isAdr", "bool"),
        Field("is_fund", "isFund", "bool"),
    ),
    require=("symbol",),
)

# ---- market feeds ------------------------------------------------------------
QUOTES = FeedSpec(
    feed="stock_quotes",
    view="stg_stock_quotes",
    fields=(
        _s("symbol", "symbol", 50),
        _s("company_name", "name", 200),
        Field("date", "timestamp", "epoch_date"),
        Field("date_key", "timestamp", "epoch_key"),
        _d("stock_price", "price", 20, 2),
        _d("price_change_pct", "changePercentage", 10, 6),
        _d("price_change", "change", 10, 6),
        _b("trading_volume", "volume"),
        _d("day_low", "dayLow", 10, 2),
        _d("day_high", "dayHigh", 10, 2),
        _d("year_high", "yearHigh", 10, 2),
        _d("year_low", "yearLow", 10, 2),
        _b("market_cap", "marketCap"),
        _d("price_avg_50d", "priceAvg50", 12, 4),
        _d("price_avg_200d", "priceAvg200", 12, 4),
        _s("exchange_code", "exchange", 100),
        _d("open_price", "open", 12, 4),
        _d("last_close_price", "previousClose", 12, 4),
    ),
    require=("symbol", "date_key"),
)

# Return horizons of the price-change feed: JSON key and column suffix.
CHANGE_HORIZONS = (
    ("1D", "change_pct_on_1d"),
    ("5D", "change_pct_on_5d"),
    ("1M", "change_pct_on_1m"),
    ("3M", "change_pct_on_3m"),
    ("6M", "change_pct_on_6m"),
    ("ytd", "change_pct_ytd"),
    ("1Y", "change_pct_on_1y"),
    ("3Y", "change_pct_on_3y"),
    ("5Y", "change_pct_on_5y"),
    ("10Y", "change_pct_on_10y"),
    ("max", "change_pct_max"),
)

PRICE_CHANGES = FeedSpec(
    feed="price_changes",
    view="stg_price_changes",
    fields=(
        _s("symbol", "symbol", 50),
        Field("date_key", None, "load_date_key"),
        *(_d(col, key, 16, 6) for key, col in CHANGE_HORIZONS),
    ),
    require=("symbol",),
)

SHARES_FLOAT = FeedSpec(
    feed="shares_float",
    view="stg_shares_float",
    fields=(
        _s("symbol", "symbol", 50),
        Field("date", "date", "ts_date"),
        Field("date_key", "date", "ts_date_key"),
        _d("free_float_pct", "freeFloat", 12, 6),
        _b("float_shares", "floatShares"),
        _b("outstanding_shares", "outstandingShares"),
    ),
    require=("symbol", "date_key"),
)

# ---- corporate actions -------------------------------------------------------
DIVIDENDS = FeedSpec(
    feed="company_dividends",
    view="stg_company_dividends",
    fields=(
        _s("symbol", "symbol", 50),
        Field("date", "date", "date"),
        Field("date_key", "date", "date_key"),
        Field("record_date", "recordDate", "date"),
        Field("payment_date", "paymentDate", "date"),
        Field("declaration_date", "declarationDate", "date"),
        _d("adj_dividend", "adjDividend", 10, 8),
        _d("dividend", "dividend", 10, 8),
        _d("yield", "yield", 12, 8),
        _s("frequency", "frequency", 50),
    ),
    require=("symbol", "date_key"),
)

EARNINGS = FeedSpec(
    feed="earnings_reports",
    view="stg_earnings_reports",
    fields=(
        _s("symbol", "symbol", 50),
        Field("date", "date", "date"),
        Field("date_key", "date", "date_key"),
        _d("eps_actual", "epsActual", 12, 6),
        _d("eps_estimated", "epsEstimated", 12, 6),
        _d("revenue_actual", "revenueActual", 20, 2),
        _d("revenue_estimated", "revenueEstimated", 20, 2),
        Field("last_updated", "lastUpdated", "date"),
    ),
    require=("symbol", "date_key"),
)

SPLITS = FeedSpec(
    feed="stock_splits",
    view="stg_stock_splits",
    fields=(
        _s("symbol", "symbol", 50),
        Field("date", "date", "date"),
        Field("date_key", "date", "date_key"),
        Field("numerator", "numerator", "int"),
        Field("denominator", "denominator", "int"),
    ),
    require=("symbol", "date_key"),
)

# ---- financial statements ----------------------------------------------------
STATEMENT_HEADER = (
    _s("symbol", "symbol", 50),
    Field("date", "date", "date"),
    Field("date_key", "date", "date_key"),
    _s("reported_currency", "reportedCurrency", 5),
    _s("cik", "cik", 50),
    Field("filing_date", "filingDate", "date"),
    Field("accepted_date", "acceptedDate", "ts_date"),
    Field("year", "fiscalYear", "int"),
    _s("fiscal_period", "period", 20),
    Field("quarter", "period", "quarter"),
)


def _line_items(columns: str, renamed: dict) -> tuple:
    """Bigint line items; the JSON key is the camelCase column name unless renamed."""
    return tuple(_b(c, renamed.get(c, camel(c))) for c in columns.split())


INCOME_ITEMS = _line_items(
    """revenue cost_of_revenue gross_profit rd_expenses general_admin_expenses
    selling_marketing_expenses sga_expenses other_expenses operating_expenses
    cost_and_expenses net_interest_income interest_income interest_expense
    depreciation_and_amortization ebitda ebit non_operating_income_without_interest
    total_other_income_expenses_net income_before_tax net_income_continuing_ops
    net_income_discontinued_ops other_adjustments_net_income net_income
    net_income_deductions weighted_avg_shares_out weighted_avg_shares_out_diluted""",
    {
        # columns whose JSON key is not simply the camelCase of the column
        "rd_expenses": "researchAndDevelopmentExpenses",
        "general_admin_expenses": "generalAndAdministrativeExpenses",
        "selling_marketing_expenses": "sellingAndMarketingExpenses",
        "sga_expenses": "sellingGeneralAndAdministrativeExpenses",
        "non_operating_income_without_interest": "nonOperatingIncomeExcludingInterest",
        "net_income_continuing_ops": "netIncomeFromContinuingOperations",
        "net_income_discontinued_ops": "netIncomeFromDiscontinuedOperations",
        "other_adjustments_net_income": "otherAdjustmentsToNetIncome",
        "weighted_avg_shares_out": "weightedAverageShsOut",
        "weighted_avg_shares_out_diluted": "weightedAverageShsOutDil",
    },
)

INCOME = FeedSpec(
    feed="income_stmt",
    view="stg_income_stmt",
    fields=STATEMENT_HEADER + INCOME_ITEMS + (_d("eps", "eps", 12, 6), _d("eps_diluted", "epsDiluted", 12, 6)),
    statement=True,
)

BALANCE_ITEMS = _line_items(
    """cash_and_cash_equivalents short_term_investments cash_and_short_term_investments
    net_receivables accounts_receivables other_receivables inventory other_current_assets
    total_current_assets property_plant_equipment_net goodwill intangible_assets
    goodwill_and_intangible_assets long_term_investments tax_assets other_non_current_assets
    total_non_current_assets other_assets total_assets total_payables account_payables
    other_payables accrued_expenses short_term_debt capital_lease_obligations_current
    tax_payables deferred_revenue other_current_liabilities total_current_liabilities
    long_term_debt deferred_revenue_non_current deferred_tax_liabilities_non_current
    other_non_current_liabilities total_non_current_liabilities other_liabilities
    capital_lease_obligations total_liabilities treasury_stock preferred_stock common_stock
    retained_earnings additional_paid_in_capital accumulated_other_comprehensive_income_loss
    other_total_stockholders_equity total_stockholders_equity total_equity
    total_liabilities_and_equity minority_interest total_investments total_debt net_debt""",
    {"total_liabilities_and_equity": "totalLiabilitiesAndTotalEquity"},
)

BALANCE = FeedSpec(
    feed="balance_sheet_stmt",
    view="stg_balance_sheet_stmt",
    fields=STATEMENT_HEADER + BALANCE_ITEMS,
    statement=True,
)

CASH_FLOW_ITEMS = _line_items(
    """net_income depreciation_and_amortization deferred_income_tax stock_based_compensation
    working_capital_changes accounts_receivables inventory accounts_payables
    other_working_capital other_non_cash_items net_cash_from_operating_activities
    investments_in_property_plant_equipment net_acquisitions purchases_of_investments
    sales_maturities_of_investments other_investing_activities net_cash_from_investing_activities
    net_debt_issuance long_term_net_debt_issuance short_term_net_debt_issuance
    net_stock_issuance net_common_stock_issuance common_stock_issuance common_stock_repurchased
    net_preferred_stock_issuance net_dividends_paid common_dividends_paid
    preferred_dividends_paid other_financing_activities net_cash_from_financing_activities
    effect_of_forex_changes_on_cash net_change_in_cash cash_at_end_of_period
    cash_at_beginning_of_period operating_cash_flow capital_expenditure free_cash_flow
    income_taxes_paid interest_paid""",
    {
        # columns whose JSON key is not simply the camelCase of the column
        "working_capital_changes": "changeInWorkingCapital",
        "net_cash_from_operating_activities": "netCashProvidedByOperatingActivities",
        "net_cash_from_investing_activities": "netCashProvidedByInvestingActivities",
        "net_cash_from_financing_activities": "netCashProvidedByFinancingActivities",
        "investments_in_property_plant_equipment": "investmentsInPropertyPlantAndEquipment",
        "net_acquisitions": "acquisitionsNet",
    },
)

CASH_FLOW = FeedSpec(
    feed="cash_flow_stmt",
    view="stg_cash_flow_stmt",
    fields=STATEMENT_HEADER + CASH_FLOW_ITEMS,
    statement=True,
)

SPECS = {
    s.feed: s
    for s in (
        PROFILE,
        QUOTES,
        PRICE_CHANGES,
        SHARES_FLOAT,
        INCOME,
        BALANCE,
        CASH_FLOW,
        DIVIDENDS,
        EARNINGS,
        SPLITS,
    )
}

_SNAKE = re.compile(r"^[a-z0-9_]+$")
assert all(_SNAKE.match(f.name) for s in SPECS.values() for f in s.fields)

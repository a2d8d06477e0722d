"""Every line item of the statements, the fact ratios and the company dimension, from records written out by hand.

All figures are made up for the tests.
"""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.helpers import raw_table
from tickvault.operators.staging import stage
from tickvault.plans.mart_jobs import AMOUNTS, LATEST_KEYS, latest_only_facts
from tickvault.plans.warehouse import Warehouse

TS = dt.datetime(2024, 5, 6, 7)
HEAD = {"date": "2024-03-31", "symbol": "AAA", "reportedCurrency": "USD", "cik": "0001", "filingDate": "2024-05-01",
        "acceptedDate": "2024-05-02 16:30:00", "fiscalYear": "2024", "period": "Q1"}
HEAD_VALUES = ("AAA", dt.date(2024, 3, 31), 20240331, "USD", "0001", dt.date(2024, 5, 1), dt.date(2024, 5, 2), 2024, "Q1", 1)

# JSON keys in the order of the staged columns after the head.
INCOME = """revenue costOfRevenue grossProfit researchAndDevelopmentExpenses generalAndAdministrativeExpenses sellingAndMarketingExpenses
sellingGeneralAndAdministrativeExpenses otherExpenses operatingExpenses costAndExpenses netInterestIncome interestIncome interestExpense
depreciationAndAmortization ebitda ebit nonOperatingIncomeExcludingInterest totalOtherIncomeExpensesNet incomeBeforeTax
netIncomeFromContinuingOperations netIncomeFromDiscontinuedOperations otherAdjustmentsToNetIncome netIncome netIncomeDeductions
weightedAverageShsOut weightedAverageShsOutDil eps epsDiluted""".split()
CASH_FLOW = """netIncome depreciationAndAmortization deferredIncomeTax stockBasedCompensation changeInWorkingCapital accountsReceivables
inventory accountsPayables otherWorkingCapital otherNonCashItems netCashProvidedByOperatingActivities
investmentsInPropertyPlantAndEquipment acquisitionsNet purchasesOfInvestments salesMaturitiesOfInvestments otherInvestingActivities
netCashProvidedByInvestingActivities netDebtIssuance longTermNetDebtIssuance shortTermNetDebtIssuance netStockIssuance
netCommonStockIssuance commonStockIssuance commonStockRepurchased netPreferredStockIssuance netDividendsPaid commonDividendsPaid
preferredDividendsPaid otherFinancingActivities netCashProvidedByFinancingActivities effectOfForexChangesOnCash netChangeInCash
cashAtEndOfPeriod cashAtBeginningOfPeriod operatingCashFlow capitalExpenditure freeCashFlow incomeTaxesPaid interestPaid""".split()
PROFILE = """symbol companyName price marketCap beta lastDividend range change changePercentage volume averageVolume currency cik isin
cusip exchangeFullName exchange industry website description ceo sector country fullTimeEmployees phone address city state zip image
ipoDate defaultImage isEtf isActivelyTrading isAdr isFund""".split()


@pytest.mark.parametrize("feed, keys", [("income_stmt", INCOME), ("cash_flow_stmt", CASH_FLOW)])
def test_each_line_item_comes_from_its_key(spark, feed, keys):
    record = HEAD | {key: 1000 + k for k, key in enumerate(keys)}
    row = stage(raw_table(spark, [(1, [record], TS)]), feed).first()
    assert tuple(row) == (*HEAD_VALUES, *range(1000, 1000 + len(keys)), "test-feed", TS)


def test_each_balance_sheet_item_has_a_key_that_the_feed_sends(spark, data_root):
    """Every item is filled in served records, and the sums that define a balance sheet hold for most of them."""
    rows = Warehouse(spark, f"{data_root}/sf0.01").staged("balance_sheet_stmt").collect()
    items = rows[0].__fields__[len(HEAD_VALUES) : -2]
    assert len(items) == 51 and not [c for c in items if all(r[c] is None for r in rows)]
    sums = {
        "total_assets": ("total_current_assets", "total_non_current_assets"), "total_liabilities": ("total_current_liabilities", "total_non_current_liabilities"),
        "total_liabilities_and_equity": ("total_liabilities", "total_equity"),
    }
    for total, parts in sums.items():
        whole = [r for r in rows if None not in (r[total], *(r[p] for p in parts))]
        assert sum(abs(r[total] - sum(r[p] for p in parts)) <= 2 for r in whole) > 0.9 * len(whole) > 0


def test_each_profile_column_comes_from_its_key(spark):
    record = {key: str(100 + k) for k, key in enumerate(PROFILE)} | {"ipoDate": "2001-02-03"}
    flags = dict(zip(PROFILE[-5:], (True, "false", "true", False, True)))
    row = stage(raw_table(spark, [(1, [record | flags], TS)]), "company_profile").first()
    want = [str(100 + k) for k in range(30)] + [dt.date(2001, 2, 3), True, False, True, False, True]
    assert [str(x).removesuffix(".00").removesuffix(".000000") if k < 30 else x for k, x in enumerate(row[:-2])] == want


@pytest.fixture
def small(spark, tmp_dir, data_root):
    """A warehouse with one company and one record in each feed that a test gives."""
    def make(**records):
        wh = Warehouse(spark, f"{data_root}/sf0.001", root=tmp_dir, run_ts=dt.datetime(2024, 6, 1))
        for feed, record in (records | {"company_profile": {"symbol": "AAA"}}).items():
            wh.use_raw(feed, raw_table(spark, [(1, [record], TS)]))
        return wh
    return make


def test_balance_and_cash_ratios(small):
    wh = small(
        balance_sheet_stmt=HEAD | {"totalAssets": 1000, "totalLiabilities": 300, "totalDebt": 125, "totalEquity": -200, "totalCurrentAssets": 335},
        cash_flow_stmt=HEAD | {"freeCashFlow": 50, "netIncome": 0, "netCashProvidedByOperatingActivities": 160},
    )
    b, c = wh.fact("fact_balance_sheet").first(), wh.fact("fact_cash_flow").first()
    assert (b.assets_to_liabilities_ratio, b.debt_to_equity_ratio, b.current_asset_ratio) == (Decimal("3.33"), Decimal("-0.63"), Decimal("0.34"))
    assert (c.ratio_fcf_to_net_income, c.ratio_operating_cf_to_net_income, c.ratio_fcf_to_operating_cf) == (None, None, Decimal("0.31"))


def test_surprises_and_one_build_time(small):
    wh = small(
        earnings_reports={"symbol": "AAA", "date": "2024-05-03", "epsActual": 1.5, "epsEstimated": "1.75", "revenueActual": 900, "revenueEstimated": None},
        company_dividends={"symbol": "AAA", "date": "2024-05-03", "dividend": "0.24", "frequency": "Quarterly"},
    )
    e, d = wh.fact("fact_earnings").first(), wh.fact("fact_dividends").first()
    assert (e.id, e.date_key, e.eps_surprise, e.revenue_surprise) == (1, 20240503, Decimal("-0.25"), 0)
    assert (d.id, d.date_key, d.dividend, d.frequency, d.declaration_date) == (1, 20240503, Decimal("0.24"), "Quarterly", None)
    assert {r.created_at for r in (e, d, wh.dim_company().first())} == {dt.datetime(2024, 6, 1)}


def test_repeated_market_rows_multiply(spark, small):
    wh = small()
    quote, change, shares = {"symbol": "AAA", "price": 2, "timestamp": 1714979000}, {"symbol": "AAA", "1D": 1}, {"symbol": "AAA", "date": "2024-05-06 01:00:00"}
    for feed, records in (("stock_quotes", [quote] * 2), ("price_changes", [change] * 3), ("shares_float", [shares, shares | {"symbol": "B"}])):
        wh.use_raw(feed, raw_table(spark, [(1, records, TS)]))
    assert wh.fact("fact_market_quotes").count() == 6


def test_latest_only_facts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    wh, want = Warehouse(spark, folder), {}
    for name, amount in AMOUNTS.items():
        best, loads = {}, defaultdict(set)
        for r in sorted(wh.fact(name, lineage=True).collect(), key=lambda r: (r.ingestion_ts, r.raw_id, r.pos)):
            key = tuple(r[k] for k in LATEST_KEYS[name])
            if name in ("fact_balance_sheet", "fact_cash_flow") and None in key[1:]:
                continue
            best[key] = r
            loads[key].add(r.ingestion_ts)
        want |= {(name, *key): (r.date_key, r.ingestion_ts, r[amount], len(loads[key])) for key, r in best.items()}
    got = latest_only_facts(spark, folder).collect()
    found = {(r.table_name, *(r[k] for k in LATEST_KEYS[r.table_name])): (r.date_key, r.ingestion_ts, r.amount, r.loads) for r in got}
    assert found == want and len(got) == len(want) and len(Counter(r.table_name for r in got)) == 5

"""Data-quality checks as DataFrame operators.

A check returns its violations; an empty result passes.  The warehouse's 58
tests are declared once in :data:`WAREHOUSE_TESTS`, and every report (null
counts, duplicates, orphans, the full failure report) is derived from that
list, so the suite and its reports cannot drift apart.

Each check is one aggregation or one anti-join: duplicate detection groups by
the key with map-side partial counts, so a hot key costs one partial row per
task, and relationship checks anti-join against the dimension's key column
only.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Test:
    kind: str  # not_null, unique, unique_combination, accepted_values, relationships
    table: str
    columns: tuple
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.table}:{','.join(self.columns)}"


STATEMENT_FACTS = ("fact_balance_sheet", "fact_cash_flow", "fact_income_statement")
FACT_TABLES = (
    "fact_market_quotes",
    "fact_dividends",
    "fact_splits",
    "fact_earnings",
    "fact_balance_sheet",
    "fact_cash_flow",
    "fact_income_statement",
)

# Keys the warehouse tests for uniqueness, per table.
TABLE_KEYS = {
    "dim_company": ("id",),
    "dim_date": ("date_key",),
    "fact_market_quotes": ("id", "date_key", "stock_price"),
    "fact_dividends": ("id", "date_key"),
    "fact_splits": ("id", "date_key"),
    "fact_earnings": ("id", "date_key", "last_updated"),
    "fact_balance_sheet": ("id", "year", "quarter"),
    "fact_cash_flow": ("id", "year", "quarter"),
    "fact_income_statement": ("id", "year", "quarter"),
}

NOT_NULL_COLUMNS = {
    "dim_date": ("date_key", "date"),
    "dim_company": ("id",),
    "fact_market_quotes": ("id", "date_key", "created_at"),
    "fact_dividends": ("id", "date_key"),
    "fact_splits": ("id", "date_key", "ratio"),
    "fact_earnings": ("id", "date_key", "last_updated"),
    **{t: ("id", "date_key", "year", "quarter", "created_at") for t in STATEMENT_FACTS},
}

ACCEPTED_VALUES = (
    ("dim_date", "month", tuple(range(1, 13))),
    ("dim_date", "quarter", (1, 2, 3, 4)),
    ("dim_date", "day_of_week", tuple(range(1, 8))),
    *((t, "quarter", (1, 2, 3, 4)) for t in STATEMENT_FACTS),
)


def _warehouse_tests() -> tuple:
    tests = []
    for table, cols in NOT_NULL_COLUMNS.items():
        tests += [Test("not_null", table, (c,)) for c in cols]
    tests += [Test("unique", t, TABLE_KEYS[t]) for t in ("dim_company", "dim_date")]
    tests += [Test("unique_combination", t, TABLE_KEYS[t]) for t in FACT_TABLES]
    tests += [Test("accepted_values", t, (c,), values=v) for t, c, v in ACCEPTED_VALUES]
    for t in FACT_TABLES:
        tests.append(Test("relationships", t, ("id",), parent="dim_company", parent_column="id"))
        tests.append(Test("relationships", t, ("date_key",), parent="dim_date", parent_column="date_key"))
    return tuple(tests)


WAREHOUSE_TESTS = _warehouse_tests()
assert len(WAREHOUSE_TESTS) == 58


# -- single checks (each returns its failing rows) ------------------------------------
def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-null values with their counts."""
    return (
        df.where(F.col(column).isNotNull()).groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)
    )


def check_unique_combination(df: DataFrame, columns) -> DataFrame:
    """Repeated composite keys with counts; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Values outside the list, with counts; NULL passes."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_primary_key(df: DataFrame, columns) -> DataFrame:
    """Key statistics in one pass: rows, rows with a NULL key part, repeated keys and their rows."""
    columns = list(columns)
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    per_key = df.groupBy(*columns).agg(
        F.count(F.lit(1)).alias("_n"), F.max(any_null.cast("int")).alias("_null")
    )
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_null") == 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col("_n") > 1).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def failing_rows(test: Test, tables: dict) -> DataFrame:
    """The rows a test returns, following the test's kind."""
    df = tables[test.table]
    if test.kind == "not_null":
        return check_not_null(df, test.columns[0])
    if test.kind == "unique":
        return check_unique(df, test.columns[0])
    if test.kind == "unique_combination":
        return check_unique_combination(df, test.columns)
    if test.kind == "accepted_values":
        return check_accepted_values(df, test.columns[0], test.values)
    if test.kind == "relationships":
        return check_relationships(df, test.columns[0], tables[test.parent], test.parent_column)
    raise ValueError(test.kind)


# -- reports over many tables (one pass per table where possible) ---------------------
def not_null_counts(tables: dict) -> DataFrame:
    """One row per tested (table, column): the number of NULLs, zeros included."""
    parts = []
    for table, cols in NOT_NULL_COLUMNS.items():
        df = tables[table]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols
        ]))
        parts.append(agg.select(F.lit(table).alias("table_name"), stack.alias("s")).select(
            "table_name", "s.column_name", F.col("s.failures").cast("bigint").alias("failures")
        ))
    return reduce(DataFrame.unionByName, parts)


def key_text(columns) -> F.Column:
    """Key values joined by '|' as text; NULL as empty text, decimals with full scale."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def key_duplicates(tables: dict) -> DataFrame:
    """Key values occurring more than once, per table (single keys skip NULLs)."""
    parts = []
    for table, cols in TABLE_KEYS.items():
        df = tables[table]
        if len(cols) == 1:
            dup = check_unique(df, cols[0])
        else:
            dup = check_unique_combination(df, cols)
        parts.append(dup.select(F.lit(table).alias("table_name"), key_text(cols).alias("key_text"),
                                F.col("n_records").alias("occurrences")))
    return reduce(DataFrame.unionByName, parts)


def accepted_value_failures(tables: dict) -> DataFrame:
    parts = [
        check_accepted_values(tables[t], c, v).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value"),
            F.col("n_records").alias("failures"),
        )
        for t, c, v in ACCEPTED_VALUES
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(tables: dict) -> DataFrame:
    parts = []
    for test in WAREHOUSE_TESTS:
        if test.kind != "relationships":
            continue
        col = test.columns[0]
        orphans = check_relationships(tables[test.table].select(col), col, tables[test.parent], test.parent_column)
        parts.append(orphans.groupBy(col).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(test.table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(col).cast("int").alias("value"), "failures",
        ))
    return reduce(DataFrame.unionByName, parts)


def primary_key_report(tables: dict) -> DataFrame:
    parts = [
        check_primary_key(tables[t], cols).select(F.lit(t).alias("table_name"), "*")
        for t, cols in TABLE_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, parts).withColumn(
        "ok", (F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0)
    )

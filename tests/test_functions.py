"""Value cases of the scalar column functions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickvault.functions import casting as C


def value(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_decimal_rounds_half_away_from_zero(spark):
    assert value(spark, C.to_decimal(F.lit("1.005"), 20, 2)) == Decimal("1.01")
    assert value(spark, C.to_decimal(F.lit("-1.005"), 20, 2)) == Decimal("-1.01")


@pytest.mark.parametrize("text", ["100", "n/a"])
def test_decimal_errors_on_overflow_or_junk(spark, text):
    with pytest.raises(Exception):
        value(spark, C.to_decimal(F.lit(text), 10, 8))


@pytest.mark.parametrize(
    "text,expected",
    [("2.5", 3), ("-2.5", -3), ("1200.0", 1200), ("0.4999999", 0), ("9007199254740993", 9007199254740993)],
)
def test_rounded_bigint(spark, text, expected):
    assert value(spark, C.to_rounded_bigint(F.lit(text))) == expected


def test_strict_integer(spark):
    assert value(spark, C.to_integer(F.lit("4"))) == 4
    with pytest.raises(Exception):
        value(spark, C.to_integer(F.lit("1.5")))


def test_blank_and_trim(spark):
    assert value(spark, C.blank_to_null(F.lit(""))) is None
    assert value(spark, C.to_integer(C.blank_to_null(F.lit(" 120 "), trim=True))) == 120
    assert value(spark, C.blank_to_null(F.lit("  "), trim=True)) is None


def test_varchar_cut(spark):
    assert value(spark, C.to_varchar(F.lit("ABCDEFG"), 5)) == "ABCDE"


def test_dates(spark):
    d = C.timestamp_to_date(F.lit("2024-03-05 23:10:00"))
    assert str(value(spark, d)) == "2024-03-05"
    assert value(spark, C.date_key(d)) == 20240305
    assert str(value(spark, C.epoch_to_date(F.lit("1700006399.9")))) == "2023-11-14"
    assert str(value(spark, C.epoch_to_date(F.lit("1700006400")))) == "2023-11-15"


@pytest.mark.parametrize("text,expected", [("Q3", 3), ("FY", None), ("q1", None), ("Q4", 4)])
def test_fiscal_quarter(spark, text, expected):
    assert value(spark, C.fiscal_quarter(F.lit(text))) == expected


@pytest.mark.parametrize(
    "n,d,expected",
    [(201, 200, Decimal("1.01")), (-201, 200, Decimal("-1.01")), (1, 0, None), (49999996, 10000000000, Decimal("0.00"))],
)
def test_safe_ratio(spark, n, d, expected):
    assert value(spark, C.safe_ratio(F.lit(n).cast("bigint"), F.lit(d).cast("bigint"), 6, 2)) == expected


def test_safe_ratio_too_wide_fails(spark):
    with pytest.raises(Exception):
        value(spark, C.safe_ratio(F.lit(10000).cast("bigint"), F.lit(1).cast("bigint"), 6, 2))


@pytest.mark.parametrize("n,d,expected", [(2, 3, Decimal("0.667")), (1, 16, Decimal("0.063")), (1, 0, None)])
def test_split_ratio(spark, n, d, expected):
    assert value(spark, C.split_ratio(F.lit(n), F.lit(d))) == expected


def test_split_ratio_of_1000_fails(spark):
    with pytest.raises(Exception):
        value(spark, C.split_ratio(F.lit(1000), F.lit(1)))


def test_surprise(spark):
    a, e = F.lit(Decimal("1.50")).cast("decimal(12,6)"), F.lit(Decimal("1.25")).cast("decimal(12,6)")
    assert value(spark, C.surprise(a, e, 13, 6)) == Decimal("0.25")
    assert value(spark, C.surprise(F.lit(None).cast("decimal(12,6)"), e, 13, 6)) == Decimal("0")

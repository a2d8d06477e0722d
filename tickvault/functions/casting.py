"""Scalar column functions used by the staging views and the facts.

All functions take and return :class:`pyspark.sql.Column` and compile to
built-in Catalyst expressions, so they stay inside whole-stage code generation.
Malformed or overflowing values raise under ANSI mode; the only tolerated
irregularities are blanks (``""``), JSON nulls and absent keys, which become
NULL.  The casts of field text take ``lenient=True`` to give NULL for such
values instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_text(elem: Column | str, key: str) -> Column:
    """Text of ``key`` in a variant object; NULL for an absent key, JSON null or non-object.

    Keys are matched case-sensitively.  Numbers keep every digit of their
    JSON text (``12345678901234567.5`` stays exact).
    """
    elem = F.col(elem) if isinstance(elem, str) else elem
    quoted = key.replace("\\", "\\\\").replace('"', '\\"')
    return F.variant_get(elem, f'$["{quoted}"]', "string")


def blank_to_null(text: Column, trim: bool = False) -> Column:
    """Empty text becomes NULL; with ``trim`` surrounding blanks are removed first."""
    if trim:
        text = F.trim(text)
    return F.nullif(text, F.lit(""))


def to_varchar(text: Column, width: int | None) -> Column:
    """Cut text to ``width`` characters (no error, as a varchar(n) cast does)."""
    if width is None:
        return text
    return F.substring(text, 1, width)


def cast_text(text: Column, to: str, lenient: bool = False) -> Column:
    """Cast that fails the job on a bad value, or gives NULL for it when ``lenient``."""
    return text.try_cast(to) if lenient else text.cast(to)


def to_decimal(text: Column, precision: int, scale: int, lenient: bool = False) -> Column:
    """Exact decimal, rounded half away from zero to ``scale``; too wide fails the job."""
    return cast_text(text, f"decimal({precision},{scale})", lenient)


def to_rounded_bigint(text: Column, lenient: bool = False) -> Column:
    """Whole number rounded half away from zero (2.5 -> 3, -2.5 -> -3, 1.2e3 -> 1200)."""
    return cast_text(cast_text(text, "decimal(38,0)", lenient), "bigint", lenient)


def to_integer(text: Column, lenient: bool = False) -> Column:
    """Whole number in any notation (``4``, ``4.0``, ``2e0``); a fraction fails the job."""
    exact = text.try_cast("decimal(38,18)")
    whole = exact == F.round(exact, 0)
    return F.when(whole, cast_text(exact, "int", lenient)).otherwise(F.lit(None).cast("int") if lenient else text.cast("int"))


def to_boolean(text: Column, lenient: bool = False) -> Column:
    """JSON booleans or 'true'/'false' text."""
    return cast_text(text, "boolean", lenient)


def to_iso_date(text: Column, lenient: bool = False) -> Column:
    """ISO date text to a date."""
    return cast_text(text, "date", lenient)


def timestamp_to_date(text: Column, lenient: bool = False) -> Column:
    """Date part of 'YYYY-MM-DD HH:MM:SS' text."""
    return cast_text(text, "timestamp_ntz", lenient).cast("date")


def epoch_to_timestamp(text: Column, lenient: bool = False) -> Column:
    """Epoch seconds (fractions allowed) as a UTC time stamp without zone.

    The lenient form takes twelve whole digits, which no time stamp exceeds.
    """
    seconds = text.try_cast("decimal(18,6)") if lenient else text.cast("decimal(20,6)")
    return F.timestamp_seconds(seconds).cast("timestamp_ntz")


def epoch_to_date(text: Column, lenient: bool = False) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.to_date(epoch_to_timestamp(text, lenient))


def fiscal_quarter(period: Column) -> Column:
    """Exactly 'Q1'..'Q4' to 1..4; anything else ('FY', 'q3') is NULL."""
    return (
        F.when(period == "Q1", F.lit(1))
        .when(period == "Q2", F.lit(2))
        .when(period == "Q3", F.lit(3))
        .when(period == "Q4", F.lit(4))
        .otherwise(F.lit(None).cast("int"))
    )


def date_key(day: Column) -> Column:
    """Integer yyyymmdd of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def round_half_away(value: Column, scale: int, precision: int) -> Column:
    """Round an exact decimal half away from zero and pin its type."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def safe_ratio(numerator: Column, denominator: Column, precision: int, scale: int) -> Column:
    """Exact quotient rounded half away from zero; NULL if either side is NULL or the divisor is 0.

    Both sides are widened to decimal(19,0) so the division keeps 19 places
    before the final rounding; a result too wide for the type fails the job.
    """
    n = numerator.cast("decimal(19,0)")
    d = denominator.cast("decimal(19,0)")
    return round_half_away(F.try_divide(n, d), scale, precision)


def split_ratio(numerator: Column, denominator: Column) -> Column:
    """Split ratio numerator / denominator as decimal(6,3)."""
    return safe_ratio(numerator, denominator, 6, 3)


def surprise(actual: Column, estimate: Column, precision: int, scale: int) -> Column:
    """Actual minus estimate, or 0 when either side is NULL."""
    return F.coalesce(actual - estimate, F.lit(0)).cast(f"decimal({precision},{scale})")


def build_time(run_ts: _dt.datetime | None = None) -> Column:
    """One build time stamp for every row of a build (repeatable when ``run_ts`` is given)."""
    ts = run_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp")

"""Column functions: JSON field access, strict casts, dates and exact ratios."""

from tickvault.functions.casting import (
    blank_to_null,
    build_time,
    date_key,
    epoch_to_date,
    epoch_to_timestamp,
    fiscal_quarter,
    json_text,
    round_half_away,
    safe_ratio,
    split_ratio,
    surprise,
    timestamp_to_date,
    to_boolean,
    to_decimal,
    to_integer,
    to_iso_date,
    to_rounded_bigint,
    to_varchar,
)

__all__ = [
    "blank_to_null",
    "build_time",
    "date_key",
    "epoch_to_date",
    "epoch_to_timestamp",
    "fiscal_quarter",
    "json_text",
    "round_half_away",
    "safe_ratio",
    "split_ratio",
    "surprise",
    "timestamp_to_date",
    "to_boolean",
    "to_decimal",
    "to_integer",
    "to_iso_date",
    "to_rounded_bigint",
    "to_varchar",
]

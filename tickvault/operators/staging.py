"""Staging: typed, renamed rows of each raw feed (one row per kept array element).

``stage(raw, spec)`` explodes the envelope, extracts each JSON key of the spec
as text, turns blanks into NULL, casts strictly and filters rows lacking the
required columns.  Staging never deduplicates: refetched records, calendar
repeats and re-landed runs are all kept.

With ``lineage=True`` two extra columns, ``raw_id`` and ``pos``, identify the
record; the latest-load rules need them and the published views drop them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions import casting as C
from tickvault.operators.specs import SPECS, FeedSpec, Field
from tickvault.sources.raw import explode_records

LINEAGE = ("raw_id", "pos")


class ContractError(ValueError):
    """A DataFrame's columns, order or types differ from its declared contract."""


def field_text(f: Field, elem: Column) -> Column:
    """Text of one spec field in the variant record ``elem``; blanks are NULL."""
    return C.blank_to_null(C.json_text(elem, f.key), trim=f.kind == "int_trim")


def field_expr(f: Field, elem: Column, lenient: bool = False) -> Column:
    """Typed column of one spec field, read from the variant record ``elem``.

    A value that does not fit its type fails the job, or is NULL when ``lenient``.
    """
    if f.kind == "load_date_key":
        return C.date_key(F.to_date(F.col("ingestion_ts")))
    return typed_text(f, field_text(f, elem), lenient)


def typed_text(f: Field, text: Column, lenient: bool = False) -> Column:
    """Typed column of one spec field from its text."""
    if f.kind == "str":
        return C.to_varchar(text, f.arg)
    if f.kind == "dec":
        p, s = f.arg
        return C.to_decimal(text, p, s, lenient)
    if f.kind == "bigint":
        return C.to_rounded_bigint(text, lenient)
    if f.kind in ("int", "int_trim"):
        return C.to_integer(text, lenient)
    if f.kind == "bool":
        return C.to_boolean(text, lenient)
    if f.kind == "date":
        return C.to_iso_date(text, lenient)
    if f.kind == "date_key":
        return C.date_key(C.to_iso_date(text, lenient))
    if f.kind == "ts_date":
        return C.timestamp_to_date(text, lenient)
    if f.kind == "ts_date_key":
        return C.date_key(C.timestamp_to_date(text, lenient))
    if f.kind == "epoch_date":
        return C.epoch_to_date(text, lenient)
    if f.kind == "epoch_key":
        return C.date_key(C.epoch_to_date(text, lenient))
    if f.kind == "quarter":
        return C.fiscal_quarter(text)
    raise ValueError(f"unknown field kind {f.kind}")


def typed_projection(records: DataFrame, spec: FeedSpec, lineage: bool = False, extra=None,
                     lenient: bool = False) -> DataFrame:
    """Project exploded records onto the spec's typed columns.

    ``extra`` maps further column names to functions of the variant record.
    """
    elem = F.col("elem")
    cols = [field_expr(f, elem, lenient).alias(f.name) for f in spec.fields]
    cols += [F.col("source"), F.col("ingestion_ts")]
    if lineage:
        cols += [F.col(c) for c in LINEAGE]
    for name, fn in (extra or {}).items():
        cols.append(fn(elem).alias(name))
    return records.select(*cols)


def require_keys(df: DataFrame, columns) -> DataFrame:
    """Keep rows whose listed columns are all non-null."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def statement_filter(df: DataFrame) -> DataFrame:
    """Keep a statement row if it has a date_key, or both a quarter and a symbol."""
    return df.filter(
        F.col("date_key").isNotNull()
        | (F.col("quarter").isNotNull() & F.col("symbol").isNotNull())
    )


def stage(raw: DataFrame, spec: FeedSpec | str, lineage: bool = False, extra=None, lenient: bool = False) -> DataFrame:
    """Staging view of one raw feed; ``lenient`` turns values that do not fit their type into NULL."""
    if isinstance(spec, str):
        spec = SPECS[spec]
    return kept_rows(typed_projection(explode_records(raw), spec, lineage=lineage, extra=extra, lenient=lenient), spec)


def kept_rows(typed: DataFrame, spec: FeedSpec) -> DataFrame:
    """The typed records that a staging view shows: those with its required columns."""
    return statement_filter(typed) if spec.statement else require_keys(typed, spec.require)


# Kinds that take any text, or give NULL for other text by definition.
UNCHECKED_KINDS = ("str", "quarter", "load_date_key")


def misfit_counts(raw: DataFrame, spec: FeedSpec | str) -> DataFrame:
    """Per typed column of a feed, the values that do not fit its type: ``column_name, misfits, example``.

    One aggregation over the exploded records counts all columns; ``example``
    is the smallest of a column's misfits.
    """
    if isinstance(spec, str):
        spec = SPECS[spec]
    elem = F.col("elem")
    checked = [f for f in spec.fields if f.kind not in UNCHECKED_KINDS]
    bad = [
        F.when(field_expr(f, elem, lenient=True).isNull(), field_text(f, elem)).alias(f.name) for f in checked
    ]
    totals = explode_records(raw).select(*bad).agg(
        *[F.struct(F.lit(f.name).alias("column_name"), F.count(f.name).alias("misfits"), F.min(f.name).alias("example"))
          .alias(f.name) for f in checked]
    )
    return totals.select(F.inline(F.array(*[F.col(f.name) for f in checked])))


def enforce_contract(df: DataFrame, spec: FeedSpec | str) -> DataFrame:
    """Check names, order and types against the feed's contract; raise on any mismatch."""
    if isinstance(spec, str):
        spec = SPECS[spec]
    problems = contract_mismatches(df, spec)
    if problems:
        raise ContractError(f"{spec.view}: " + "; ".join(p["detail"] for p in problems))
    return df


def contract_mismatches(df: DataFrame, spec: FeedSpec) -> list:
    """List every difference between ``df.schema`` and the spec's contract."""
    want = spec.contract()
    have = df.schema
    out = []
    want_names = [f.name for f in want.fields]
    have_names = [f.name for f in have.fields]
    for name in want_names:
        if name not in have_names:
            out.append({"column": name, "problem": "missing", "detail": f"missing column {name}"})
    for name in have_names:
        if name not in want_names:
            out.append({"column": name, "problem": "extra", "detail": f"extra column {name}"})
    for w in want.fields:
        if w.name in have_names:
            h = have[w.name]
            if h.dataType != w.dataType:
                out.append(
                    {
                        "column": w.name,
                        "problem": "type",
                        "detail": f"{w.name}: {h.dataType.simpleString()} instead of {w.dataType.simpleString()}",
                    }
                )
    common = [n for n in have_names if n in want_names]
    expected_order = [n for n in want_names if n in have_names]
    if common != expected_order:
        out.append({"column": None, "problem": "order", "detail": "columns out of contract order"})
    return out


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a staging DataFrame queryable by SQL under ``name``."""
    df.createOrReplaceTempView(name)
    return df

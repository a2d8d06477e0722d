import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tickvault.sources.raw import RAW_SCHEMA


def raw_table(spark, rows):
    """A raw envelope table from (id, records, ingestion_ts) tuples; records is a list or JSON text."""
    data = []
    for rid, records, ts in rows:
        text = records if isinstance(records, str) else json.dumps(records)
        data.append((rid, text, "test-feed", ts))
    return spark.createDataFrame(data, RAW_SCHEMA)


def norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def same_rows(a, b):
    return sorted((tuple(norm(x) for x in r) for r in a), key=repr) == sorted(
        (tuple(norm(x) for x in r) for r in b), key=repr
    )


def one(df, col):
    return df.select(col).first()[0]


def lit_col(spark, value, type_):
    return spark.range(1).select(F.lit(value).cast(type_).alias("v"))

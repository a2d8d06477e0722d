"""Request planning, key redaction, attempt outcomes and landing on made-up fetch logs."""

import datetime as dt
import json
from tickvault.sources.fetch import RecordedTransport, fetch_responses

RUN = dt.datetime(2025, 1, 6, 11, 0)
LOG_SCHEMA = (
    "run_ts timestamp_ntz, feed string, endpoint string, symbol string, period string, page int, "
    "url string, attempt int, status_code int, error string, body string"
)


def attempts(spark, rows):
    full = [(RUN, "stock_quotes", "/quote", sym, None, None, "u", att, st, None, body) for sym, att, st, body in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)


def test_fetch_retries_until_an_array(spark):
    plan = spark.createDataFrame(
        [(RUN, "stock_quotes", "/quote", "A", None, None, "https://h/quote?symbol=A&apikey=K1"),
         (RUN, "stock_quotes", "/quote", "B", None, None, "https://h/quote?symbol=B")],
        "run_ts timestamp_ntz, feed string, endpoint string, symbol string, period string, page int, url string",
    )
    script = {"A": [(503, None, "down"), (200, '{"Error": 1}', None), (200, "[1]", None)],
              "B": [(None, None, "timeout")] * 4}
    out = fetch_responses(plan, lambda r: RecordedTransport(script[r["symbol"]]), partitions=2,
                          sleep=lambda s: None).collect()
    by = {}
    for r in out:
        by.setdefault(r.symbol, []).append(r)
    assert [r.status_code for r in sorted(by["A"], key=lambda r: r.attempt)] == [503, 200, 200]
    assert len(by["B"]) == 4
    assert all("K1" not in r.url for r in out)

"""Fetching API responses from Spark tasks.

:func:`fetch_responses` sends each planned request through a transport from
inside ``mapInPandas``, so requests run in parallel across tasks; the number
of partitions caps concurrency (the API's rate limit).  Each request is
retried on failure with growing waits; a 200 whose body is not a JSON array
counts as a failure, and an empty array is a success that is not retried.
Every attempt becomes one output row, with API keys masked in the URL and
the error text.

Transports are small picklable objects with ``get(url) -> (status, body,
error)``.  :class:`HttpTransport` calls the live service and adds the key
itself, so the key never appears in a plan, a log or a stored row.
:class:`RecordedTransport` answers from previously recorded attempts.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import time

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("feed", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("elapsed_ms", T.IntegerType()),
    ]
)

RETRY_WAITS = (2.0, 4.0, 8.0)
TIMEOUT_SECONDS = 10.0
_KEY = re.compile(r"(apikey=)[^&\s\"']*")


def mask_keys(text):
    """Mask API key values in a Python string (None stays None)."""
    return None if text is None else _KEY.sub(r"\1***", text)


def is_json_array(body) -> bool:
    if body is None:
        return False
    try:
        return isinstance(json.loads(body), list)
    except ValueError:
        return False


class HttpTransport:
    """GET over HTTPS with a per-call timeout; the API key is appended here, never planned."""

    def __init__(self, api_key: str | None = None, timeout: float = TIMEOUT_SECONDS):
        self.api_key = api_key
        self.timeout = timeout

    def get(self, url: str):
        import urllib.error
        import urllib.request

        full = url
        if self.api_key:
            full += ("&" if "?" in url else "?") + "apikey=" + self.api_key
        try:
            with urllib.request.urlopen(full, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace"), mask_keys(f"{exc.code} {exc.reason} for url: {full}")
        except Exception as exc:
            return None, None, mask_keys(str(exc))


class RecordedTransport:
    """Replays recorded attempts of one request in order; afterwards every call times out."""

    def __init__(self, recorded: list):
        self.recorded = list(recorded)

    def get(self, url: str):
        if self.recorded:
            status, body, error = self.recorded.pop(0)
            return status, body, error
        return None, None, "no recorded response"


def _fetch_one(request: dict, transport, waits, sleep) -> list:
    rows = []
    for attempt in range(1, len(waits) + 2):
        start = time.monotonic()
        status, body, error = transport.get(request["url"])
        elapsed = int((time.monotonic() - start) * 1000)
        succeeded = status == 200 and is_json_array(body)
        rows.append({
            **{k: request.get(k) for k in ("run_ts", "feed", "endpoint", "symbol", "period", "page")},
            "url": mask_keys(request["url"]),
            "attempt": attempt,
            "status_code": status,
            "error": mask_keys(error),
            "body": body if succeeded else mask_keys(body),  # error texts may repeat the URL
            "fetched_at": _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
            "elapsed_ms": elapsed,
        })
        if succeeded:
            break
        if attempt <= len(waits):
            sleep(waits[attempt - 1])
    return rows


def fetch_responses(plan: DataFrame, transport_for, partitions: int = 1, waits=RETRY_WAITS,
                    sleep=time.sleep) -> DataFrame:
    """Call every planned request from Spark tasks; one row per attempt.

    ``transport_for(request_row) -> transport`` builds the transport for a
    request on the executor.  ``partitions`` caps how many requests run at
    once.  Store the result before reading it twice: a recomputed task
    would repeat its requests.
    """
    from tickvault.session import ship_package

    ship_package(plan.sparkSession)
    cols = [f.name for f in RESPONSE_SCHEMA.fields if f.name in plan.columns] + [
        c for c in plan.columns if c not in RESPONSE_SCHEMA.fieldNames()
    ]

    def run(batches):
        for pdf in batches:
            # One frame per request: a worker never holds the bodies of more than one.
            for request in pdf.to_dict("records"):
                request = {k: (None if isinstance(v, float) and pd.isna(v) else v) for k, v in request.items()}
                out = _fetch_one(request, transport_for(request), waits, sleep)
                frame = pd.DataFrame(out, columns=RESPONSE_SCHEMA.fieldNames())
                for c in ("page", "attempt", "status_code", "elapsed_ms"):
                    frame[c] = frame[c].astype("Int32")
                yield frame

    return plan.select(*cols).repartition(partitions).mapInPandas(run, RESPONSE_SCHEMA)

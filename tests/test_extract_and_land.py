"""The extract entry point against a plain replay of the fetch log, and against a made-up service."""

import datetime as dt
import json
from collections import Counter

from tickvault.plans.extract_jobs import extract_and_land
from tickvault.plans.warehouse import Warehouse
from tickvault.sources.raw import explode_records


def elements(frame):
    return Counter(json.dumps(json.loads(e.toJson()), sort_keys=True) for (e,) in frame.select("elem").collect())


def parsed(status, body):
    try:
        found = json.loads(body) if status == 200 and body is not None else None
    except ValueError:
        return None
    return found if isinstance(found, list) else None


class Service:
    """A made-up service: three pages of share floats, one symbol it always refuses, repeating the key in its answer."""

    def get(self, url):
        if "page=" in url:
            page = int(url.split("page=")[1].split("&")[0])
            return 200, json.dumps([{"symbol": f"S{page}{k}", "date": "2025-01-01 00:00:00"} for k in range(2 if page < 2 else 1)]), None
        if "symbol=BAD" in url:
            return 403, f"no access: {url}&apikey=made-up", None
        return 200, "[]", None


def test_full_pages_lead_to_the_next(spark, data_root, tmp_dir):
    watch = [("ok", True, ["stock_quotes", "shares_float"]), ("bad", None, ["stock_quotes"])]
    folder = f"{tmp_dir}/in"
    spark.createDataFrame(watch, "symbol string, active boolean, feeds array<string>").write.parquet(f"{folder}/watchlist.parquet")
    for feed in ("stock_quotes", "shares_float"):
        Warehouse(spark, f"{data_root}/sf0.001").raw(feed).limit(3).write.parquet(f"{folder}/{feed}.parquet")
    run = dt.datetime(2030, 5, 6, 7)
    got = extract_and_land(spark, folder, transport=Service(), run_ts=run, page_size=2, waits=(0, 0, 0), root=f"{tmp_dir}/out")
    assert {tuple(r) for r in got.collect()} == {(run, "shares_float", 3, 3, 0, 5), (run, "stock_quotes", 2, 5, 1, 0)}
    assert "made-up" not in str(spark.read.parquet(f"{tmp_dir}/out/raw/responses").collect())
    landed = explode_records(spark.read.parquet(Warehouse(spark, folder, root=f"{tmp_dir}/out").landing_path("shares_float")))
    assert landed.count() == 5

"""Distributed operators against brute-force Python versions on small made-up rows."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import functions as F

from tickvault.operators.analytics import as_of_lookup, connected_components, top_k_per_group
from tickvault.operators.latest import latest_per_key
from tickvault.plans.analytics_jobs import split_adjusted


def test_latest_per_key_matches_sort(spark):
    rng = random.Random(1)
    rows = [(rng.randint(1, 5), rng.choice([None, 1, 2]), dt.datetime(2024, 1, rng.randint(1, 3)),
             rng.randint(1, 4), rng.randint(0, 3), rng.random()) for _ in range(400)]
    rows = list({(r[3], r[4]): r for r in rows}.values())
    df = spark.createDataFrame(rows, "k int, k2 int, ingestion_ts timestamp, raw_id int, pos int, v double")
    got = {(r.k, r.k2): r.v for r in latest_per_key(df, ["k", "k2"]).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "k2", "ts", "raw_id", "pos", "v"])
    pdf["k2"] = pdf["k2"].astype("object")
    expected = {}
    for _, r in pdf.sort_values(["ts", "raw_id", "pos"]).iterrows():
        expected[(r.k, None if pd.isna(r.k2) else int(r.k2))] = r.v
    assert got == expected


def test_top_k_matches_sort(spark):
    rng = random.Random(2)
    rows = [(rng.randint(1, 3), i, rng.randint(-5, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, id int, score int")
    got = sorted((r.g, r.rank, r.id) for r in top_k_per_group(df, ["g"], [F.desc("score"), F.asc("id")], 10,
                                                                salt_buckets=4, salt_col="id").collect())
    expected = []
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        expected += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(expected)


def test_as_of_lookup_matches_merge_asof(spark):
    rng = random.Random(4)
    left = [(rng.randint(1, 3), rng.randint(1, 60)) for _ in range(80)]
    left = list(set(left))
    right = [(rng.randint(1, 3), d, float(d)) for d in rng.sample(range(1, 60), 15)]
    l_df = spark.createDataFrame(left, "id int, d int")
    r_df = spark.createDataFrame(right, "id int, d int, val double").withColumn("rd", F.col("d"))
    got = {(r.id, r.d): r.rd for r in as_of_lookup(l_df, r_df, "id", "d", ["rd", "val"]).collect()}
    for (i, d), rd in got.items():
        candidates = [x[1] for x in right if x[0] == i and x[1] <= d]
        assert rd == (max(candidates) if candidates else None)


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(f"s{rng.randint(0, 40)}", f"l{rng.randint(0, 25)}") for _ in range(60)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for n, l in edges:
        parent[find(n)] = find(l)
    groups = {}
    for n, _ in edges:
        groups.setdefault(find(n), set()).add(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "node string, link string")).collect()}
    assert got == expected


def test_split_factor_multiplies_later_splits(spark):
    prices = spark.createDataFrame([(1, 20200101, Decimal("100.00")), (1, 20220101, Decimal("50.00")),
                                    (2, 20200101, None)], "id int, date_key int, stock_price decimal(20,2)")
    splits = spark.createDataFrame([(1, 20210101, Decimal("2.000")), (1, 20230101, Decimal("0.500"))],
                                   "id int, date_key int, ratio decimal(6,3)")
    got = {(r.id, r.date_key): (r.factor, r.adjusted_price) for r in split_adjusted(prices, splits).collect()}
    assert got[(1, 20200101)] == (Decimal("1.000000000000"), Decimal("100.0000"))
    assert got[(1, 20220101)] == (Decimal("0.500000000000"), Decimal("100.0000"))
    assert got[(2, 20200101)] == (Decimal("1.000000000000"), None)


def half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_a_long_chain_is_one_component(spark):
    from tickvault.operators.components import smallest_reachable

    order = list(range(1000))
    random.Random(2).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(5000, 5001), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in smallest_reachable(edges).collect()}
    assert got == {**{k: 0 for k in order}, 5000: 5000, 5001: 5000}

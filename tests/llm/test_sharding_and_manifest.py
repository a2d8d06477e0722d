"""Shards and manifests against plain versions, on small rows that include odd ones.  All texts are made up."""

import hashlib
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tickvault.llm.merkle_manifest import document_proofs, prove_rows
from tickvault.llm.numbering import numbered
from tickvault.llm.sharding import place_records, read_map, rebalance, write_shards
from tickvault.session import scratch_dir

SCHEMA = "doc_id long, text string, id long, shard string, size int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, "é" * (k * k % 97) if k % 11 else None, None, "x", 1) for k in range(1, 700)]
    rows += [(None, None, 1, None, None), (None, "no id", 1, None, None), (5, "again", 2, "x", 2), (5, "again", 2, "x", 2)]
    return spark.createDataFrame(rows, SCHEMA).repartition(6)


def test_rows_are_numbered_in_order(spark):
    keys = [None, "", "b", "a", "é", "b", "Z"]
    frame = spark.createDataFrame([(k, n) for n, k in enumerate(keys)], "key string, row int").repartition(3)
    got = sorted((r.number, r.key) for r in numbered(spark, frame, ["key"]).collect())
    assert got == list(enumerate(sorted(keys, key=lambda k: (k is not None, (k or "").encode()))))


def test_shards_hold_every_record_in_near_equal_size(spark, docs):
    got = place_records(spark, docs, scratch_dir(spark, "map"), 7, slots=128).collect()
    rows = docs.collect()
    assert Counter((r.id, r.size, r.text_crc32) for r in got) == Counter(
        (r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in rows
    )
    places, sizes = defaultdict(list), Counter()
    for r in got:
        places[r.shard].append(r.place)
        sizes[r.shard] += r.size
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and set(places) == set(range(7))
    assert max(sizes.values()) < 1.02 * min(sizes.values())


def test_rebalancing_moves_few_slots_and_keeps_versions(spark, docs):
    records = docs.select(F.pmod(F.hash("doc_id"), F.lit(200)).alias("virtual_slot"), F.lit(10).alias("size"))
    path = scratch_dir(spark, "map")
    shard = lambda m: {r.virtual_slot: r.shard for r in m.collect()}
    first = shard(rebalance(spark, records, path, 9, 200))
    assert len(first) == 200 and shard(rebalance(spark, records, path, 9, 200)).keys() == first.keys()
    grown = rebalance(spark, records, path, 10, 200)
    before, after = shard(read_map(spark, path, 2)), shard(grown)
    moved = [s for s in after if after[s] != before[s]]
    assert 0 < len(moved) < 60 and 9 in after.values() and 9 not in before.values()
    assert shard(read_map(spark, path, 1)) == first
    loads = Counter()
    for r in grown.collect():
        loads[r.shard] += r.bytes
    assert max(loads.values()) - min(loads.values()) <= 80
    fewer = shard(rebalance(spark, records, path, 4, 200))
    assert set(fewer.values()) == set(range(4))


def test_written_shards_hold_whole_records(spark, docs):
    path, out = scratch_dir(spark, "map"), scratch_dir(spark, "shards")
    placed = place_records(spark, docs, path, 3, slots=64)
    write_shards(docs.drop("shard"), read_map(spark, path), out)
    key = lambda r, text: (r[0], zlib.crc32((text or "").encode()), r.shard)
    back = spark.read.parquet(out)
    assert back.count() == docs.count() and set(back.columns) == set(docs.columns)
    assert {key(r, r.text) for r in back.select("doc_id", "text", "shard").collect()} == {
        (r.id, r.text_crc32, r.shard) for r in placed.collect()
    }


def test_no_records_give_no_rows(spark, docs):
    assert place_records(spark, docs.limit(0), scratch_dir(spark, "map"), 3, slots=64).count() == 0


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root and, for every node, its siblings on the way there."""
    proofs, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for first in range(0, len(nodes), 3):
            for k in range(first, min(first + 3, len(nodes))):
                for leaf in members[k]:
                    proofs[leaf] += [nodes[j] for j in range(first, min(first + 3, len(nodes))) if j != k]
        members = [sum(members[k : k + 3], []) for k in range(0, len(nodes), 3)]
        nodes = [sha("".join(nodes[k : k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], proofs


@pytest.mark.parametrize("height", [1, 2, 7])
def test_proofs_equal_those_of_a_plain_tree(spark, height):
    sizes = {None: 1, "": 2, "Z": 3, "a": 40, "é": 4, "b": 1}
    rows = [(s, k if k else None, sha(f"{s}{k}"), sha("other") if k % 5 == 2 else sha(f"{s}{k}"), 9) for s, n in sizes.items() for k in range(n)]
    rows.append(rows[20])
    frame = spark.createDataFrame(rows, "tree string, digest long, leaf string, now string, number int").repartition(4)
    got = prove_rows(spark, frame, group="tree", order="digest", height=height).collect()
    named, proofs = [], []
    for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        mine = sorted((r for r in rows if r[0] == s), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        root, own = plain_tree([r[2] for r in mine])
        named.append((s, root))
        proofs.append([(r, p) for r, p in zip(mine, own)])
    root, upper = plain_tree([r for _, r in named])
    want = Counter((*r, subroot, root, sha("".join(p + up))) for (_, subroot), up, own in zip(named, upper, proofs) for r, p in own)
    assert Counter(tuple(r)[:-1] for r in got) == want
    assert all((r.folded_root == root) == (r.leaf == r.now) for r in got)


def test_proofs_of_one_row_and_of_none(spark):
    frame = spark.createDataFrame([("s", 1, "aa", "aa")], "source string, doc_id long, leaf string, now string")
    only = prove_rows(spark, frame, group="source", order="doc_id").first()
    assert (only.subroot, only.root, only.proof_sha256, only.folded_root) == ("aa", "aa", sha(""), "aa")
    assert prove_rows(spark, frame.limit(0), group="source", order="doc_id").count() == 0


def test_document_proofs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    got = document_proofs(spark, folder).collect()
    assert len(got) == len(docs) and len({r.root for r in got}) == 1
    for r in got:
        d = docs[r.doc_id]
        assert r.leaf == sha("".join(map(part, (d.doc_id, d.source, d.lang, d.n_chars, d.text))))
        changed = zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (d.text or "")
        assert r.verified != changed

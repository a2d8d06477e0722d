"""A Merkle tree over a dataset: one root that names its exact content, and a proof for every row.

Rows form one tree for each group, in key order; the groups' roots form a tree
of their own.  Every three neighbours have a parent, so a few thousand
consecutive nodes, a superblock, reduce to one node without any others.  Trees
are built upwards one superblock height at a time.  Then the nodes that a proof
needs from outside a superblock travel down: nodes and the outer nodes of their
superblock are cogrouped, which finishes the local reduction, joins both parts
of the proofs and checks rows against the root in one step.

Digests are lowercase hex SHA-256 and are joined as text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.common import stored
from tickvault.llm.numbering import numbered
from tickvault.session import ship_package

ARITY = 3
HEIGHT = 7  # of a superblock: 3 ** 7 nodes

_NODES = "tree bigint, at bigint, size bigint, digest string"
_OUTER = "tree bigint, at bigint, digest string, subroot string, root string, left array<string>, right array<string>"
_PROVEN = "number bigint, subroot string, root string, proof_sha256 string, folded_root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(columns: list[str | F.Column]) -> F.Column:
    """Digest of a row: each value as ``bytes:value``, ``-`` if it is null."""
    values = [F.col(c).cast("string") if isinstance(c, str) else c for c in columns]
    part = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*map(part, values)), 256)


def _levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """The levels of a superblock, upwards, in a tree of ``size`` nodes at the lowest."""
    levels = [nodes]
    while size > 1 and len(levels) <= height:
        row = levels[-1]
        levels.append([digest("".join(row[k : k + ARITY])) for k in range(0, len(row), ARITY)])
        size = -(-size // ARITY)
    return levels


def _siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """What stands left and right of the path from a node to the top of its superblock, level by level."""
    left, right = [], []
    for row in levels[:-1]:
        first = at - at % ARITY
        left.append("".join(row[first:at]))
        right.append("".join(row[at + 1 : first + ARITY]))
        at //= ARITY
    return left, right


def _blocks(nodes: pd.DataFrame, height: int) -> Iterator[tuple[int, int, pd.DataFrame, list[list[str]]]]:
    """The superblocks among some nodes: tree, number in the tree, nodes in order, levels."""
    block = nodes["at"] // ARITY**height
    for (tree, number), part in nodes.groupby([nodes["tree"], block]):
        part = part.sort_values("at")
        yield tree, number, part, _levels(part["digest"].tolist(), int(part["size"].iloc[0]), height)


def _reduce(height: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(nodes: pd.DataFrame) -> pd.DataFrame:
        rows = [(t, n, -(-int(p["size"].iloc[0]) // ARITY**height), levels[-1][0]) for t, n, p, levels in _blocks(nodes, height)]
        return pd.DataFrame(rows, columns=["tree", "at", "size", "digest"])

    return run


def _by_block(outer: pd.DataFrame) -> dict:
    return {(r.tree, r.at): r for r in outer.itertuples()}


def _descend(height: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The outer nodes of every node, from those of its superblock."""

    def run(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        above, rows = _by_block(outer), []
        for tree, number, part, levels in _blocks(nodes, height):
            top = above[tree, number]
            for k, (at, own) in enumerate(zip(part["at"], part["digest"], strict=True)):
                left, right = _siblings(levels, k)
                rows.append((tree, at, own, top.subroot, top.root, [*left, *top.left], [*right, *top.right]))
        return pd.DataFrame(rows, columns=["tree", "at", "digest", "subroot", "root", "left", "right"])

    return run


def _prove(height: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Proofs of leaves, and the root that each leaf's ``now`` leads to by its proof."""

    def run(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        above, rows = _by_block(outer), []
        for tree, number, part, levels in _blocks(leaves, height):
            top = above[tree, number]
            for k, (row, node) in enumerate(zip(part["number"], part["now"], strict=True)):
                left, right = _siblings(levels, k)
                left, right = [*left, *top.left], [*right, *top.right]
                proof = digest("".join(a + b for a, b in zip(left, right, strict=True)))
                for a, b in zip(left, right, strict=True):
                    node = digest(a + node + b)
                rows.append((row, top.subroot, top.root, proof, node))
        return pd.DataFrame(rows, columns=["number", "subroot", "root", "proof_sha256", "folded_root"])

    return run


def _grouped(frame: DataFrame, groups: int, height: int = 0):
    """Group nodes by superblock (``height`` 0: superblock rows by their own number), some superblocks together."""
    block = F.floor(F.col("at") / F.lit(ARITY**height))
    return frame.groupBy(F.pmod(F.xxhash64("tree", block.cast("bigint")), F.lit(groups)))


def _climb(spark: SparkSession, nodes: DataFrame, largest: int, groups: int, height: int) -> list[DataFrame]:
    """The nodes at the foot of every superblock height, upwards; the last has one node for each tree."""
    levels = [nodes]
    while len(levels) == 1 or largest > 1:
        up = _grouped(levels[-1].select("tree", "at", "size", "digest"), groups, height).applyInPandas(_reduce(height), _NODES)
        levels.append(stored(spark, up, "tree-nodes"))
        largest = -(-largest // ARITY**height)
    return levels


def prove_rows(
    spark: SparkSession, rows: DataFrame, *, group: str, order: str, leaf: str = "leaf", now: str = "now", height: int = HEIGHT
) -> DataFrame:
    """Build the tree over the digests ``leaf`` and check each row's digest ``now`` against the root.

    Adds ``subroot, root, proof_sha256, folded_root`` to the rows.  ``proof_sha256`` is the digest of all siblings on the way to
    the root.  Groups are ordered by name, null first; rows of a group by ``order``, null first, then by their
    digests.  A lone row is its group's root, a lone group the root of all.  No rows give no rows.
    """
    ship_package(spark)
    own = F.struct(*[rows[c] for c in rows.columns]).alias("row")
    keyed = rows.select(rows[group].alias("tree_name"), rows[order].alias("key"), rows[leaf].alias("digest"), rows[now].alias("now"), own)
    keyed = stored(spark, keyed, "row-digests")  # numbering reads its rows twice
    leaves = stored(spark, numbered(spark, keyed, ["tree_name", "key", "digest"]), "tree-leaves")
    sizes = leaves.groupBy("tree_name").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    trees = stored(spark, numbered(spark, sizes, ["first"], "tree"), "trees")
    largest, count, total = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = 1 + total // ARITY**height
    in_tree = leaves.join(trees, leaves["tree_name"].eqNullSafe(trees["tree_name"])).select(
        "tree", (F.col("number") - F.col("first")).alias("at"), "size", "digest", "now", "number"
    )
    levels = _climb(spark, in_tree, largest, groups, height)
    tops = levels[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("at"), F.lit(count).cast("bigint").alias("size"), "digest")
    upper = _climb(spark, tops, count, groups, height)
    none = F.array().cast("array<string>")
    outer = upper[-1].select("tree", "at", "digest", F.lit("").alias("subroot"), F.col("digest").alias("root"), none.alias("left"), none.alias("right"))
    down = lambda nodes, outer: stored(
        spark,
        _grouped(nodes.select("tree", "at", "size", "digest"), groups, height).cogroup(_grouped(outer, groups)).applyInPandas(_descend(height), _OUTER),
        "outer-nodes",
    )
    for nodes in reversed(upper[:-1]):
        outer = down(nodes, outer)
    outer = outer.select(F.col("at").alias("tree"), F.lit(0).cast("bigint").alias("at"), "digest", F.col("digest").alias("subroot"), "root", "left", "right")
    for nodes in reversed(levels[1:-1]):
        outer = down(nodes, outer)
    proven = _grouped(in_tree, groups, height).cogroup(_grouped(outer, groups)).applyInPandas(_prove(height), _PROVEN)
    return leaves.select("number", "row").join(proven, "number").select("row.*", "subroot", "root", "proof_sha256", "folded_root")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document, and show that a changed text no longer leads to the root.

    For every other document, by a checksum of its id, the row to check has lost the line breaks of its text.
    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    rows = docs.select(
        "doc_id", "source", leaf_digest([*fields, "text"]).alias("leaf"),
        leaf_digest([*fields, F.when(changed, F.translate("text", "\n", "")).otherwise(F.col("text"))]).alias("now"),
    )
    proven = prove_rows(spark, rows, group="source", order="doc_id")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )

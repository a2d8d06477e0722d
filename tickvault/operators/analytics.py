"""Reusable analytic operators: top-k per group, as-of lookup, connected components.

All three avoid gathering an unbounded group into one task: top-k ranks
inside salted sub-groups before the final ranking, the as-of lookup runs per
company over a bounded history, and connected components tie the nodes of a
link to its smallest node instead of pairing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators.components import smallest_reachable


def top_k_per_group(df: DataFrame, group_cols, order: list, k: int, salt_buckets: int = 32,
                    salt_col: str | None = None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), numbered 1..k.

    Rows are first ranked inside (group, salt) sub-groups, where the salt is a
    hash of ``salt_col`` (or of the whole row), so a group holding a third of
    all rows is cut into ``salt_buckets`` tasks; only each sub-group's top k
    reach the final per-group ranking.
    """
    group_cols = list(group_cols)
    salt_src = F.col(salt_col) if salt_col else F.struct(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_src), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def as_of_lookup(left: DataFrame, right: DataFrame, by: str, on: str, right_cols: list,
                 tie_order: list | None = None) -> DataFrame:
    """For each left row, the right row of the same ``by`` with the greatest ``on`` not after it.

    Both sides are unioned and scanned once per ``by`` value in ``on`` order
    (then ``tie_order``); a right row sorts before a left row with the same
    ``on``.  Left rows with no earlier right row get NULLs.  Each ``by``
    value's history is one window partition, so it must be bounded (for
    example one row per company and day).  ``right_cols`` must not clash
    with the left side's column names.
    """
    tie_order = list(tie_order or [])
    l_cols = left.columns
    r = right.where(F.col(on).isNotNull()).select(
        F.col(by),
        F.col(on).alias("_on"),
        F.lit(0).alias("_side"),
        *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(tie_order)],
        F.struct(*[F.col(c) for c in right_cols]).alias("_r"),
    )
    lft = left.select(*[F.col(c) for c in l_cols], F.col(on).alias("_on"), F.lit(1).alias("_side"))
    both = r.unionByName(lft, allowMissingColumns=True)
    order = [F.col("_on"), F.col("_side")] + [F.col(f"_tie{i}") for i in range(len(tie_order))]
    w = Window.partitionBy(by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_match", F.last("_r", ignorenulls=True).over(w)).where(F.col("_side") == 1)
    return found.select(*[F.col(c) for c in l_cols], *[F.col(f"_match.{c}").alias(c) for c in right_cols])


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of a bipartite graph ``(node, link)``: each node's smallest node in its component.

    ``node`` values are the vertices to group; ``link`` values (e.g. shared
    identifiers) connect every node that carries them.  Each node of a link is
    tied to the link's smallest node, which keeps them connected without
    emitting pairs; the resulting graph may have chains of any length.
    """
    carriers = edges.select("node", "link").distinct()
    smallest = carriers.groupBy("link").agg(F.min("node").alias("b"))
    found = smallest_reachable(carriers.join(smallest, "link").select(F.col("node").alias("a"), "b"))
    return (
        carriers.select("node").distinct().join(found, "node", "left")
        .select("node", F.coalesce("component", "node").alias("label"))
    )


def rounded_quotient(numerator: Column, denominator: Column, precision: int, scale: int) -> Column:
    """Exact quotient of two decimals rounded half away from zero; NULL when the divisor is 0."""
    return F.round(F.try_divide(numerator, denominator), scale).cast(f"decimal({precision},{scale})")

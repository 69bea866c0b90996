"""Connected components of links between nodes, by contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlens.session import cut_lineage


def components(links: DataFrame, rounds: int = 50) -> DataFrame:
    """One node that stands for all nodes reachable from each linked node: node, root.

    ``links`` has the columns ``a`` and ``b``. Each round, every node joins the one
    that a hash, new in each round, puts first among itself and its neighbours; links
    between joined nodes go, and of equal ones one stays. So the links left shrink
    by a constant share a round, also along chains, and a group with very many links
    is done after one or two. Least nodes are combined before the shuffle and joins
    can be split, so a node with very many links is no hot spot. Every round is
    stored in the shared checkpoint folder. Without links the result is empty.
    """
    left = cut_lineage(links.select("a", "b").distinct())
    steps = []
    while not steps or not left.isEmpty():
        if len(steps) == rounds:
            raise RuntimeError(f"components are still linked after {rounds} rounds")

        def placed(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(len(steps)), node).alias("place"), F.col(node).alias("node"))

        both = left.unionAll(left.select("b", "a"))
        joined = cut_lineage(both.groupBy("a").agg(F.min(placed("b")).alias("first"))
                             .select(F.col("a").alias("node"), F.least("first", placed("a"))["node"].alias("root")))
        steps.append(joined)
        ends = (left.join(joined.select(F.col("node").alias("a"), F.col("root").alias("root_a")), "a")
                .join(joined.select(F.col("node").alias("b"), F.col("root").alias("root_b")), "b")
                .where("root_a != root_b"))
        left = cut_lineage(ends.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                           .distinct())
    roots = steps.pop()
    for joined in reversed(steps):
        onward = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = cut_lineage(joined.join(onward, "root", "left").select("node", F.coalesce("last", "root").alias("root")))
    return roots

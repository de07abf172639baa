"""Connected components of a graph given by its edges, without gathering any node's neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b); a component is named by its least node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which
    hang every node below its least known neighbour until only stars are left.  Each
    step is an aggregation and a join on the node, so a hub's neighbours stay spread.
    Every round is checkpointed to the shared folder.  Self-loops and null ends are
    ignored; an edge list without edges gives no rows."""
    links = (
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    )
    state = _fingerprint(links)
    while state[0]:
        links = _small_star(_large_star(links)).checkpoint()
        following = _fingerprint(links)
        if following == state:
            break
        state = following
    roots = links.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return links.select("node", F.col("root").alias("component")).union(roots)


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free sum of hashes: equal for equal edge sets."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the least node around it."""
    both = links.union(links.select("root", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the least of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", "least")).distinct()

"""Depth and root of every node of a forest that is given by parent links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def walk_up(links: DataFrame, node: str, parent: str, scope: Sequence[str] = ()) -> DataFrame:
    """``scope, node, depth, root`` for each link; both are null for nodes on a cycle or below one.

    ``links`` holds each node once, and every parent is a node of the same scope.
    Open nodes know an ancestor and the steps to it.  In a round each looks at that
    ancestor: a finished one finishes it, an open one passes on its own ancestor.  A chain
    of length n takes log2(n) rounds, each an equi-join of the nodes still open.
    """
    key = [*scope, node]
    finished = links.where(F.col(parent).isNull()).select(*key, F.lit(0).cast("bigint").alias("depth"), F.col(node).alias("root"))
    still_open = links.where(F.col(parent).isNotNull()).select(*key, F.col(parent).alias("up"), F.lit(1).cast("bigint").alias("steps"))
    for _ in range(links.count().bit_length() + 1):
        above = finished.select(*scope, F.col(node).alias("up"), F.col("depth").alias("further"), "root").unionByName(
            still_open.select(*scope, F.col(node).alias("up"), F.col("steps").alias("further"), F.col("up").alias("next")),
            allowMissingColumns=True,
        )
        moved = still_open.join(above, [*scope, "up"]).select(*key, "next", (F.col("steps") + F.col("further")).alias("steps"), "root").checkpoint()
        finished = finished.unionByName(moved.where("root is not null").select(*key, F.col("steps").alias("depth"), "root"))
        still_open = moved.where("root is null").select(*key, F.col("next").alias("up"), "steps")
        if still_open.isEmpty():
            break
    return finished.select(*key, F.col("depth").cast("int").alias("depth"), "root").unionByName(still_open.select(*key), allowMissingColumns=True)

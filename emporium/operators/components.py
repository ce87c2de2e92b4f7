"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import saved


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Tie the neighbours of each node ``a`` to the smallest of them and itself.

    ``upward`` looks at all neighbours and moves the larger ones; otherwise only at the smaller
    neighbours, and moves those and the node.  Neither step changes the components.
    """
    if upward:
        links = links.union(links.select("b", "a")).toDF("a", "b")
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = links.join(least, "a")
    if upward:
        moved = moved.where("b > a").select("b", "least")
    else:
        moved = moved.where("b > least").select("b", "least").union(least)
    return moved.toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for each node that is not the smallest of its component.

    ``links`` has two columns of one orderable type.  Alternating star steps end after a number
    of rounds that grows with the logarithm of the nodes; links of a node to itself are ignored.
    A node with very many links costs one pre-aggregated row per task and a join that adaptive
    execution can split.
    """
    a, b = links.columns
    links = saved(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.toDF("node", "root")
        state = now
        links = saved(_stars(_stars(links, upward=True), upward=False))

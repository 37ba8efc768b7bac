"""Connected components of a distributed graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.session import cut_lineage


def _star(edges: DataFrame, both: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node near it: the larger neighbours
    (``both``) or the smaller ones and the node itself."""
    near = edges
    if both:
        near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = near.groupBy("u").agg(F.min("v").alias("low")).select(F.col("u").alias("node"), "low")
    near = near.join(low, F.col("u") == F.col("node"))
    if both:
        near = near.where("v > u").select(F.col("v").alias("u"), F.least("low", "node").alias("v"))
    else:
        near = near.select(F.explode(F.array("node", "v")).alias("u"), F.col("low").alias("v"))
    return near.where("u != v").distinct()


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge to another one; ``component`` is the
    smallest node reachable.

    Nodes are longs. Rounds of large and small stars shrink every component to a star
    around its smallest node, in a number of rounds that grows with the logarithm of the
    longest path. Each round is checkpointed; only a count and a sum reach the driver.
    An empty graph gives no rows.
    """
    stars = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    stars, seen = cut_lineage(stars), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        stars = cut_lineage(_star(_star(stars, both=True), both=False))

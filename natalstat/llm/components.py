"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalstat.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """For edges (a, b): every node with the smallest node it is linked to, as (node, component).

    Each pass links every node to the smallest neighbour known so far and to that one's smallest
    neighbour, so that the distance to the smallest node halves, whatever the shape of the graph.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = stored(both.where("a != b").distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        near = links.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
        jump = labels.alias("x").join(labels.alias("y"), F.col("x.component") == F.col("y.node")).select("x.node", "y.component")
        hook = labels.alias("x").join(near.alias("y"), "node").select(F.col("x.component").alias("node"), "y.component")
        best = near.union(jump).union(hook).groupBy("node").agg(F.min("component").alias("lower"))
        joined = labels.join(best, "node", "left")
        lower = F.least("component", F.coalesce("lower", "component"))
        after = stored(joined.select("node", lower.alias("component"), (lower < F.col("component")).alias("moved")), "labels")
        labels = after.select("node", "component")
        if after.where("moved").isEmpty():
            return labels

"""Connected components of a graph given by its edges, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodata.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node: columns node and component.

    ``edges`` has the columns ``a`` and ``b``; direction, repeats and loops
    don't matter. Every round points each node and its larger neighbours at the
    smallest neighbour, then the same for its smaller ones, until all edges of a
    component point at its smallest node. That takes few rounds, also for long
    chains, and no round gathers a node's neighbours in one task.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
                   "edges")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).collect()[0]
        if state == before or not state[0]:
            break
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = stored(larger.distinct(), "edges")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.union(least).distinct(), "edges")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())

"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.storage import saved


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a long, b long); component is the smallest node reachable.

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then itself and its smaller neighbours, to the least node it
    sees.  The edges shrink to one star per component within a few rounds,
    long chains included.  A hub with very many neighbours is never gathered:
    its least neighbour is a partial aggregate, joined back to its edges.
    """
    edges = edges.select("a", "b").where("a <> b")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_least_neighbour(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        downward = large.where("a > b")
        least = _least_neighbour(downward)
        small = downward.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(small.unionByName(least.withColumnRenamed("least", "b")).distinct(), "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())

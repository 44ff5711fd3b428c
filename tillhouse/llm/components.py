"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillhouse.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until every component is a star round its smallest node: larger
    neighbours move to the smallest neighbour, then smaller ones do. Each halves the paths,
    and neither lets a node gather its neighbours: they are joined to its minimum.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    before = None
    while (state := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())) != before:
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u").select("u", "v", "m")
        edges = moved.select("v", "m").where("v != m").union(moved.select("u", "m")).distinct().toDF("u", "v")
        edges = stored(edges, "links")
    smallest = edges.select(F.col("v").alias("node")).distinct()
    return edges.toDF("node", "component").union(smallest.select("node", F.col("node").alias("component")))

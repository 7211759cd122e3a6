"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (columns `a`, `b`, long) but the smallest.

    The component is named by its smallest node. Each turn hangs every node's larger
    neighbours, then its smaller ones, on the smallest; the edges end as one star for each
    component, after a number of turns that grows with the logarithm of the nodes. Edges stay
    in tables throughout. So do the smallest neighbours, since Spark splits the edges of a node
    that has very many only where both sides of a join come straight from a shuffle.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = written(edges, "edges"), None
    while (now := _checksum(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        low = written(low, "smallest")
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = written(larger, "edges")
        low = written(larger.groupBy("a").agg(F.min("b").alias("m")), "smallest")
        hung = larger.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(hung.union(low.select("a", "m")).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected(spark: SparkSession, edges: DataFrame, scratch: str) -> DataFrame:
    """Rows (node, component) for all ends of the edges (a, b); a component is its smallest node.

    Every round links each node to the smallest node around it, first among larger neighbours, then
    among smaller ones, until only stars are left. Rounds grow with the logarithm of the longest path.
    Each round is written to scratch, so that a lost executor repeats one round at most. A node with
    very many neighbours is reduced to its minimum before anything moves.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges.write.parquet(f"{scratch}/0")
    edges, step, before = spark.read.parquet(f"{scratch}/0"), 0, None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a != b").distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = large.join(small, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        step += 1
        edges.filter("a != b").distinct().write.parquet(f"{scratch}/{step}")
        edges = spark.read.parquet(f"{scratch}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )

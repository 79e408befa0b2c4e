"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node (component) of every node in ``edges`` (a, b).

    Each round turns every node's links towards the smallest node it knows, first for its
    larger neighbours, then for its smaller ones. The number of rounds grows with the
    logarithm of the longest chain, links never multiply, and each round is written
    before the next. Nothing is collected but one checksum per round.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = written(edges, "links"), None
    while True:
        # Larger neighbours of each node are linked to the smallest node around it.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # So are the smaller neighbours, and the node itself.
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(small.union(smallest.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

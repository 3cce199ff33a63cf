"""Stored intermediate tables and connected components, for the operators that link documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentmill.session import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write the frame once to the shared checkpoint folder and read it from there, so that a lost
    executor loses nothing and no later step computes it again."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of the edges (a, b): columns node and component.

    Alternates two steps until nothing changes: every larger neighbour of a node, then every smaller
    one, is linked to the node's smallest neighbour instead. No step gathers a node's neighbours in
    one place, so a node may have any number of them.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("u")).select(F.greatest("b", "m").alias("a"), F.col("m").alias("b"))
        small = small.where("a > b").union(least.select("u", "m")).distinct()
        edges = stored(small, "edges")

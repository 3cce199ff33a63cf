"""Following chains of references, such as parents of parents: to the first row of interest, or to all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentmill.session import checkpoint_dir


def nearest_ends(links: DataFrame, ends: DataFrame) -> DataFrame:
    """``(node, end, hops)`` of each node that reaches a row of ``ends`` by following ``links``.

    ``links`` has one row ``(node, next)`` per node that is no end itself, ``ends`` a column ``end``.
    Nodes whose chain breaks off or runs in a circle are left out. Each round doubles the steps
    that all open nodes have taken, so the rounds grow with the logarithm of the longest chain.
    """
    checkpoint_dir(links.sparkSession)
    marked = ends.select(F.col("end").alias("_end")).distinct()
    jumps = links.join(marked, F.col("next") == F.col("_end"), "left").select(
        "node", F.col("next").alias("end"), F.lit(1).cast("bigint").alias("hops"),
        F.col("_end").isNotNull().alias("found")).checkpoint()
    still_open = nodes = jumps.where("not found").count()
    steps = 1
    # An open chain of more steps than there are open nodes has met a node twice: it is a circle.
    while still_open and steps <= nodes:
        onward = jumps.select(F.col("node").alias("_at"), F.col("end").alias("_to"),
                              F.col("hops").alias("_more"), F.col("found").alias("_found"))
        moved = jumps.where("not found").join(onward, F.col("end") == F.col("_at")).select(
            "node", F.col("_to").alias("end"), (F.col("hops") + F.col("_more")).alias("hops"),
            F.col("_found").alias("found"))
        jumps = jumps.where("found").unionByName(moved).checkpoint()
        still_open = jumps.where("not found").count()
        steps *= 2
    return jumps.where("found").drop("found")


def ancestors(links: DataFrame) -> DataFrame:
    """``(node, ancestor, hops)`` for each row that is reached from a node by following ``links`` once or
    more, with the fewest steps that lead there.

    ``links`` has at most one row ``(node, next)`` per node. On a circle every node is an ancestor of
    itself. Each round doubles the steps taken, so the rounds grow with the logarithm of the longest chain;
    the result has as many rows as the chains have steps in all.
    """
    checkpoint_dir(links.sparkSession)
    jumps = links.select("node", "next").checkpoint()
    known = jumps.select("node", F.col("next").alias("ancestor"), F.lit(1).cast("bigint").alias("hops"))
    found, steps = known.count(), 1
    while True:
        onward = known.select(F.col("node").alias("_at"), F.col("ancestor"), F.col("hops"))
        more = jumps.join(onward, F.col("next") == F.col("_at")).select("node", "ancestor", (F.col("hops") + steps).alias("hops"))
        known = known.unionByName(more).groupBy("node", "ancestor").agg(F.min("hops").alias("hops")).checkpoint()
        before, found = found, known.count()
        if found == before:
            return known
        ahead = jumps.select(F.col("node").alias("_at"), F.col("next").alias("_to"))
        jumps = jumps.join(ahead, F.col("next") == F.col("_at")).select("node", F.col("_to").alias("next")).checkpoint()
        steps *= 2

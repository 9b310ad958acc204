"""Helpers that several operators share: joins with a side of checked size, and connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.sources import stage

BROADCAST_ROWS = 500_000


def counted(side: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``side`` marked for broadcast if it has at most ``rows`` (narrow) rows, else as it is, for
    a shuffled join. ``side`` should be a stored table, since it is counted first."""
    return F.broadcast(side) if side.count() <= rows else side


def connected(links: DataFrame) -> DataFrame:
    """Groups of nodes that links (a, b) connect: columns node and component, the smallest node
    of the group. Nodes without a link to another node are left out.

    Alternates two steps until nothing changes: every larger neighbour of a node moves to the
    node's smallest neighbour, then all smaller neighbours do. Both keep the groups and turn each
    into a star around its smallest node within a few rounds, whatever the size of a group.
    """
    edges = stage(_down(links.where(F.col("a") != F.col("b"))), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = _down(both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                                   F.col("least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        moved = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"),
                                                               F.col("least").alias("b")))).alias("e"))
        edges = stage(_down(moved.select("e.*").where("a != b")), "links")


def _down(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import shared_dir


# A node with more than this share of all links is a hub; there are fewer than as many.
_HUBS = 1024


def _with_least(edges: DataFrame, links: int) -> DataFrame:
    """``edges`` (a, b) with ``m``, the smallest b of each a.

    The minima of hubs are broadcast, so their links stay where they are
    instead of meeting in one task.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
    hubs = F.broadcast(least.where(F.col("n") > links / _HUBS).drop("n"))
    return edges.join(hubs, "a").unionByName(edges.join(hubs, "a", "left_anti").join(least.drop("n"), "a"))


def _large_star(edges: DataFrame, links: int) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both, 2 * links).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _small_star(edges: DataFrame, links: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = _with_least(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), links)
    return down.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(down.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (bigint columns ``a``, ``b``) with a link.

    A component is named after its smallest node, which has no row of its
    own unless it is listed with itself; nodes without links are absent.
    Links with a null end and links of a node to itself say nothing and are
    ignored.  The method alternates large-star and small-star steps until the
    edge list is a set of stars.  Each step is checkpointed to the shared folder.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    before, links = None, edges.count()
    while True:
        stars = _large_star(edges, links).distinct().checkpoint()
        edges = _small_star(stars, stars.count()).distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, links = state, state[0]

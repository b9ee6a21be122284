"""Connected components of a set of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.workspace import stored


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node either hangs on one other or has others hanging on it."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("id"), F.lit(0).alias("up")))
    return ends.groupBy("id").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).filter("ups > least").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every end of ``links`` (``a``, ``b``); the
    component is the smallest id that can be reached.

    Each round links all larger neighbours of a node, then all smaller ones, to
    the smallest node among them. Long chains halve, and at the end every node
    hangs on the smallest of its component. The links stay distributed: joins merge
    and never broadcast, minima are taken before the shuffle, and a node with many links is split by
    adaptive skew handling. Each round is stored, so lost executors cost
    nothing. Links that are in that form already take no round."""
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least.hint("merge"), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.filter("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least.hint("merge"), "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "links")
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)

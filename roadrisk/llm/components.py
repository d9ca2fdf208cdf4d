"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``root``, the smallest node it is linked with over any number of links.

    ``links`` has bigint columns ``a`` and ``b``; nodes without a link to another don't appear,
    and a root appears only as a root. Each pass links every node's neighbours to the smallest
    among them, first the larger ones, then the smaller ones (large-star and small-star), so the
    number of passes grows with the logarithm of the longest chain. Smallest neighbours are
    aggregated before the shuffle, so a node with very many links does no harm.
    """
    def ends(edges: DataFrame) -> DataFrame:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return both.join(least, "a")

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
                     .first())

    edges = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, after = None, mark(edges)
    while before != after:
        large = ends(edges).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = stored(large.where("a != b").distinct(), "links")
        least = small.groupBy("a").agg(F.min("b").alias("least"))
        moved = small.join(least, "a")
        edges = stored(moved.select("a", F.col("least").alias("b"))
                       .union(moved.select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .where("a != b").distinct(), "links")
        before, after = after, mark(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

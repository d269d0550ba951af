"""Connected components of a table of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a long, b long), one row (node, root) for each node that is linked to a
    smaller one, where root is the smallest node reachable.

    Each round points every node's larger neighbours, then its smaller ones, at the
    smallest neighbour. Only minima are gathered for a node, so a node with very many
    links is combined map-side. Links and labels stay in tables; the driver sees one
    checksum a round.
    """
    def checksum(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before, now = None, checksum(stars)
    while now != before:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stored(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        before, now = now, checksum(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))

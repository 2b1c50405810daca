"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.storage import stored


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Move the links (u, v) of each node u to its smallest neighbour, or to u itself where that is smaller."""
    nearest = links.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    moved = (links.where("v > u") if larger_only else links).join(nearest, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved if larger_only else moved.union(nearest.select("u", F.col("least").alias("v")))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    links: columns a and b, two node ids of one orderable type; order,
    repeats, self-links and links with a null are allowed and don't matter.
    Returns (node, component) for every node with a link to another one; no
    row for others.  Each round costs two joins on ids, and the number of
    rounds grows with the logarithm of the longest chain.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs, before = stored(pairs, "links"), None
    while True:
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v")).distinct()
        before = now
        both = pairs.union(pairs.select("v", "u"))
        outward = _toward_smallest(both, larger_only=True).where("u <> v").distinct()
        inward = outward.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        pairs = stored(_toward_smallest(inward, larger_only=False).where("u <> v").distinct(), "links")

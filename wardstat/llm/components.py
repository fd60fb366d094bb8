"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.session import checkpoint_root, checkpointed

LINKS_PER_TASK = 1 << 20  # links are two numbers each, so tables of them need far fewer tasks than texts


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked id.

    ``links`` has columns ``a`` and ``b``.  Each round first ties every larger
    neighbour of a node, then every smaller one, to the smallest; the number of
    rounds grows with the logarithm of the longest path.  Neighbours are never
    gathered in one place: only minima are aggregated and joined back.
    """
    checkpoint_root(links.sparkSession)
    edges = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .distinct())
    before, now = None, _fingerprint(edges)
    while now != before and now[0]:
        tasks = now[0] // LINKS_PER_TASK + 1
        edges = edges.coalesce(tasks)
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("v"), F.least("u", "m").alias("m"))
        upper = edges.join(least, "v").select("u", F.col("m").alias("v")).coalesce(tasks)
        least = upper.groupBy("u").agg(F.min("v").alias("m"))
        edges = checkpointed(
            upper.join(least, "u").select("v", "m").unionByName(least.select(F.col("u").alias("v"), "m"))
            .where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .coalesce(tasks).distinct().coalesce(tasks))
        before, now = now, _fingerprint(edges)
    smallest = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(smallest)


def extend_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components when ``links`` are added to what connected them so far."""
    links = checkpointed(links.select("a", "b"))
    if links.isEmpty():
        return components
    return connected_components(components.select(F.col("id").alias("a"), F.col("component").alias("b"))
                                .unionByName(links))


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first())

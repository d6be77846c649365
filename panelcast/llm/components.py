"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every end of ``links(a, b)``.

    Alternates large-star and small-star steps until nothing changes: the number of
    rounds grows with the logarithm of the number of nodes, and no round makes more
    rows than there are links. A node's neighbours are never gathered in one place.
    """
    edges = checkpoint(links.filter("a != b").select(F.greatest("a", "b").alias("u"),
                                                     F.least("a", "b").alias("v")).distinct())
    nodes = edges.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"),
                                                           F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        edges = checkpoint(small.select("v", "m").union(small.select("u", "m"))
                           .toDF("u", "v").filter("u != v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(edges, nodes["id"] == edges["u"], "left").select(
        "id", F.coalesce("v", "id").alias("component"))

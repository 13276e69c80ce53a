"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixline.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; a component's name is its smallest id.

    Links are rewritten to point at ever smaller neighbours until every id points straight at
    the smallest one it can reach. The number of rewrites grows with the logarithm of the
    longest chain, and no id's neighbours are ever gathered in one row. Links that are null
    on a side or join an id to itself are ignored.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = now
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outward = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(inward.union(lowest).distinct(), "links")

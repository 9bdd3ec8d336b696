"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetry.llm.columns import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type; the result has
    ``node`` and ``component``.  Each pass hangs every neighbour of a node
    under the smallest node in its neighbourhood, first over all neighbours
    larger than the node and then over all smaller ones, which at least halves
    long chains.  Smallest neighbours are found with partial aggregation and
    joined back, so a node with very many links is never gathered in one
    place.  Passes repeat until the links no longer change; every pass is
    written to the shared folder.
    """
    links = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.filter("b > a").join(lowest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Links to the smallest node itself come from its own neighbourhood; now the smaller neighbours.
        lowest = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, F.col("a") == F.col("node"))
        links = written(
            smaller.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct(F.col("a").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.a", "link.b").filter("a <> b").distinct(),
            "links",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    tops = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)

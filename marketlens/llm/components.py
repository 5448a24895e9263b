"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Each row (node, other) with the least of all the node's others, and itself."""
    least = stored(links.groupBy("node").agg(F.min("other").alias("least")), "least")
    return links.join(least, "node").withColumn("least", F.least("least", "node"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (node, other).

    A component is named after its least node. Links are rewired to ever
    smaller nodes, first those to larger neighbours and then those to smaller
    ones, until every node points at the least one. The number of passes
    grows with the logarithm of the longest path; every pass is a shuffle of
    the links, and no group of links is gathered in one place.
    """
    links = stored(links.where("node > other").select("node", "other").distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select("other", "node"))
        larger = _to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        larger = stored(larger.where("node > other").distinct(), "links")
        smaller = _to_least(larger)
        smaller = smaller.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        links = stored(smaller.where("node > other").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select("node", F.col("other").alias("component"))
        seen = state

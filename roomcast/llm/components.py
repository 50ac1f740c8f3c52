"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.llm.common import staged


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map each linked node to the smallest node of its component: columns ``node``, ``component``.

    Links stay in distributed tables throughout.  Each step points neighbours at the
    smallest node they know of, so chains shrink quickly and stars are already final.
    Nodes without links, links to oneself and null ends do not appear in the result.
    """
    a, b = F.col(left), F.col(right)
    edges = staged(
        links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "components")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Stored, so that Spark can split the rows of a node with very many links.
        lowest = staged(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "components")
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = staged(large, "components")
        parent = staged(large.groupBy("u").agg(F.min("v").alias("m")), "components")
        small = large.join(parent, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(small.unionByName(parent.select("u", F.col("m").alias("v"))).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now

"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.tables import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links (a, b)``; a component is its smallest node.

    Alternates two steps until nothing changes. The first links the larger neighbours of each
    node to the smallest one, the second does the same with its smaller neighbours. Both
    keep every component connected and shrink it towards a star round its smallest node, in
    a number of rounds that grows with the logarithm of its size. Each round is a grouped
    minimum and a join, written to the shared work folder. Links that hold a null are ignored.
    """
    links = stage(links.where(F.col("a") != F.col("b"))
                  .select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                  .distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = both.groupBy(F.col("low").alias("node")).agg(F.min("high").alias("least")) \
            .select("node", F.least("node", "least").alias("least"))
        larger = links.join(least, links["low"] == least["node"]) \
            .select(F.col("least").alias("low"), "high").distinct()
        hub = larger.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        joined = larger.join(hub, larger["high"] == hub["node"])
        links = stage(joined.select(F.inline(F.array(
            F.struct(F.col("least").alias("low"), F.col("high").alias("high")),
            F.struct(F.least("least", "low").alias("low"), F.col("low").alias("high")))))
            .where(F.col("low") != F.col("high")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)

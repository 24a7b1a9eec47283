"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodeloom.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that its edges lead to.

    ``edges`` has two columns of equal type without nulls, in either direction and with any
    repeats. Larger neighbours, then smaller ones, are hung under the smallest neighbour until
    every component is a star; that takes a number of rounds logarithmic in its size.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    links, before = written(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("low")).withColumn("low", F.least("low", "node"))
        larger = both.filter("component > node").join(least, "node").select(F.col("component").alias("node"),
                                                                            F.col("low").alias("component"))
        larger = larger.filter("node > component").distinct()
        lowest = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = larger.join(lowest, "node")
        links = written(smaller.select("component", "low").filter("component > low")
                        .union(lowest).toDF("node", "component").distinct(), "links")
    roots = links.select(F.col("component").alias("node"), "component").distinct()
    return links.union(roots)

"""The typed edge log: ``src BIGINT, dst BIGINT, weight DOUBLE, observed_at TIMESTAMP``.

Validation splits it into rows that can enter the graph and a quarantine with reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodeloom.functions.columns import invalid_reason, is_valid_edge

EDGE_LOG_COLUMNS = ["src", "dst", "weight", "observed_at"]


def load_edge_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the edge log, casting the id and weight columns at the boundary."""
    df = spark.read.parquet(path)
    return df.select(
        F.col("src").cast("bigint").alias("src"),
        F.col("dst").cast("bigint").alias("dst"),
        F.col("weight").cast("double").alias("weight"),
        F.col("observed_at").cast("timestamp").alias("observed_at"),
    )


def valid_edges(edges: DataFrame, src: str = "src", dst: str = "dst",
                weight: str = "weight") -> DataFrame:
    """Rows that can enter the graph, with a null weight read as 0."""
    return (edges.where(is_valid_edge(dst, weight))
            .withColumn(weight, F.coalesce(F.col(weight), F.lit(0.0))))


def quarantine_invalid_edges(edges: DataFrame, dst: str = "dst",
                             weight: str = "weight") -> DataFrame:
    """Rows that cannot enter the graph, each with its reason: ``null_dst``,
    ``nan_weight``, ``infinite_weight`` or ``negative_weight``. Null and zero
    weights are valid and are not listed."""
    return (edges.withColumn("reason", invalid_reason(dst, weight))
            .where(F.col("reason").isNotNull()))

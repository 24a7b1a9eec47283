"""Intermediate tables of jobs that run in several steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodeloom.session import checkpoint_dir, short_lived_shuffles


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost executor
    costs only its own tasks, and nothing before this point is computed twice.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    with short_lived_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``number``: a unique long in the order of ``doc_id``.

    It equals ``doc_id`` where that is unique and never null. Otherwise rows are numbered in
    order of ``doc_id``, null last, then of their texts' hashes.
    """
    rows, different = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == different:
        return docs.withColumn("number", F.col("doc_id").cast("long"))
    in_order = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return written(in_order.withColumn("number", F.monotonically_increasing_id()), "numbered")

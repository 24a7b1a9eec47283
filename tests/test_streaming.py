"""Incremental jobs over tables landing in several files: results equal the batch jobs
whatever the batching, and a restart neither loses nor repeats rows."""

import os
import shutil
import tempfile
from datetime import datetime

import pytest

from nodeloom.operators.edges import prepare_graph
from nodeloom.streaming.store import VersionedTable


def split_table(spark, source_dir, name, parts):
    """Write one table as several files, as if it had arrived in pieces (made up for the
    test); returns the folder holding the pieces and their paths."""
    folder = tempfile.mkdtemp(prefix="pieces-", dir="/tmp")
    df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
    paths = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=5)):
        tmp = os.path.join(folder, f"_part{i}")
        piece.coalesce(1).write.parquet(tmp)
        produced = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        paths.append(os.path.join(tmp, produced))
    return paths


def edge_rows(spark, rows):
    """An edge log from (day of March, src, dst, weight); made up for the test."""
    return spark.createDataFrame([(s, d, w, day and datetime(2024, 3, day, 12)) for day, s, d, w in rows],
                                 "src long, dst long, weight double, observed_at timestamp")


def versions(folder):
    return {int(name[2:]) for name in os.listdir(os.path.join(folder, "pairs"))}


def test_a_written_version_leaves_no_shuffle_files(spark, tmp_path):
    import time

    from nodeloom.streaming.store import VersionedTable

    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in blocks.getAllBlocks().mkString(" ").split() if name.startswith("shuffle_")}
    before = shuffled()
    VersionedTable(spark, str(tmp_path)).commit(spark.range(1000).groupBy("id").count(), 0)
    for _ in range(50):
        if shuffled() <= before:
            break
        time.sleep(0.1)
    assert shuffled() <= before

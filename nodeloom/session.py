"""Session helpers: building a session, locating tables and the shared work folder."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that suit this workload; callers on a cluster normally pass their own session.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "spark.nodeloom.outputDir"


def build_session(master: str = "local[*]", app_name: str = "nodeloom",
                  shuffle_partitions: int = 8, **extra_conf: str) -> SparkSession:
    """Create (or return) a session configured for the nodeloom jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _shared_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or for a local session without one, the same folder under the
    machine's temporary folder each time. A cluster session must name one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage")
    return os.path.join(tempfile.gettempdir(), "nodeloom")


def checkpoint_dir(spark: SparkSession) -> str:
    """The context's own folder for checkpoints and written intermediate tables, set under the
    shared root where the session has none yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_shared_root(spark))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, job: str) -> str:
    """Folder where a job writes its result tables and keeps its progress.

    ``spark.nodeloom.outputDir`` wins when set; otherwise it lies under the shared root. Either
    way later sessions with the same settings find it again.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or os.path.join(_shared_root(spark), "nodeloom-output")
    return os.path.join(root, job)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query as soon as it has ended."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with short_lived_shuffles(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)

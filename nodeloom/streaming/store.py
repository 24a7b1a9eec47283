"""Storage helpers for incrementally maintained tables.

``VersionedTable`` keeps a table as immutable versions ``<root>/v=<n>``, where version
``n`` is written by batch ``n``. Applying batch ``n`` always starts from the newest
committed version below ``n``, so a batch that is re-run after a stop (Structured
Streaming replays the same batch id with the same rows) rewrites the same version
instead of adding its rows twice. A version counts as committed once Spark's
``_SUCCESS`` marker exists.

``BatchLog`` keeps append-only outputs as ``<root>/batch=<n>`` partitions, overwritten
per batch id for the same reason.

File-system calls go through Hadoop's FileSystem API, so the same code works on local
disk, HDFS or object stores.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from nodeloom.session import short_lived_shuffles


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def delete_path(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def input_key(*parts: str) -> str:
    """A short stable key for an input location, so that state kept for one input is
    never mixed with another's."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


class VersionedTable:
    """Versions written by this object in this run are expired once two newer committed
    versions exist (``keep``), so a long backfill keeps bounded storage; versions found
    from earlier runs are left alone."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None, keep: int = 2):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.keep = keep
        self._committed: list[int] | None = None
        self._written: list[int] = []

    def _path(self, version: int) -> str:
        return os.path.join(self.root, f"v={version}")

    def _read(self, version: int) -> DataFrame:
        reader = self.spark.read
        if self.schema:
            reader = reader.schema(self.schema)
        return reader.parquet(self._path(version))

    def committed_versions(self) -> list[int]:
        if self._committed is None:
            found = []
            for name in list_children(self.spark, self.root):
                if name.startswith("v=") and path_exists(self.spark, os.path.join(self.root, name, "_SUCCESS")):
                    found.append(int(name[2:]))
            self._committed = sorted(found)
        return self._committed

    def is_committed(self, version: int) -> bool:
        return version in self.committed_versions()

    def latest_before(self, version: int) -> DataFrame | None:
        older = [v for v in self.committed_versions() if v < version]
        return self._read(older[-1]) if older else None

    def commit(self, df: DataFrame, version: int) -> None:
        with short_lived_shuffles(self.spark):
            df.write.mode("overwrite").parquet(self._path(version))
        versions = self.committed_versions()
        if version not in versions:
            versions.append(version)
            versions.sort()
        self._written.append(version)
        newest = versions[-self.keep:]
        for old in [v for v in self._written if v not in newest and v < version]:
            delete_path(self.spark, self._path(old))
            versions.remove(old)
            self._written.remove(old)

    def current(self) -> DataFrame | None:
        versions = self.committed_versions()
        return self._read(versions[-1]) if versions else None


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.root, f"batch={batch_id}"))

    def read(self, schema) -> DataFrame:
        if not list_children(self.spark, self.root):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.root)

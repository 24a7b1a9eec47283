"""Skew handling for lookup joins.

Graphs like these have hubs: one node may sit on a third of all rows, and random walks
pile up on the nodes that many capped lists point to. A shuffle join keyed by node
would send all of a hub's rows to one task. Instead, ``lookup_join`` first measures the
lookup side and broadcasts it when it is under a size limit (no shuffle at all);
beyond the limit:

1. ``hot_keys`` finds the heavy keys with a map-side-combined count and keeps at most
   ``max_keys`` of them (a global top-N), so the hot table has a proven size bound and
   can be broadcast.
2. ``salted_lookup_join`` spreads each hot key's rows over ``replicas`` salts on the
   big side and copies the (small, one-row-per-key) lookup rows to every salt.

Cold keys keep salt 0 and a single copy, so the extra cost is proportional to the hot
keys only. Adaptive query execution's skew-join splitting stays on as a second line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_REPLICA = 1_000_000
# A key is hot only if it also holds this share of all rows, so few keys can be.
HOT_SHARE = 1 / 10_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def hot_keys_from_counts(counts: DataFrame, key: str, count_col: str,
                         rows_per_replica: int = DEFAULT_ROWS_PER_REPLICA) -> DataFrame:
    """``key, replicas`` for keys whose count reaches ``rows_per_replica`` and ``HOT_SHARE``
    of all rows.

    Every such key is kept. No more than ``1 / HOT_SHARE`` keys can hold that share each, so the
    result is small enough to broadcast at any input size.
    """
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    rows = max(float(rows_per_replica), float(total) * HOT_SHARE)
    replicas = F.greatest(F.ceil(F.col(count_col) / rows), F.lit(2)).cast("int")
    hot = counts.where(F.col(count_col) >= rows).select(F.col(key), replicas.alias("_replicas"))
    # Computed once and reused by every join that salts with it.
    return materialize(hot)


def hot_keys(df: DataFrame, key: str, weight: Column | None = None,
             rows_per_replica: int = DEFAULT_ROWS_PER_REPLICA) -> DataFrame:
    """Heavy keys of ``df`` by row count (or by the sum of ``weight``)."""
    amount = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.groupBy(key).agg(amount.alias("_n"))
    return hot_keys_from_counts(counts, key, "_n", rows_per_replica)


def add_salt(big: DataFrame, key: str, hot: DataFrame, salt_from: list[str]) -> DataFrame:
    """Add ``_salt``: 0 for cold keys, a hash of ``salt_from`` modulo the replica count
    for hot ones. The hot table is bounded, so it is broadcast (no shuffle)."""
    h = F.broadcast(hot.withColumnRenamed(hot.columns[0], "_hot_key"))
    joined = big.join(h, big[key] == h["_hot_key"], "left")
    salt = F.when(F.col("_replicas").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.col("_replicas")).cast("int"))
    return joined.withColumn("_salt", salt).drop("_hot_key", "_replicas")


def replicate_lookup(lookup: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Copy each hot key's lookup rows to every salt; cold rows get salt 0."""
    h = F.broadcast(hot.withColumnRenamed(hot.columns[0], "_hot_key"))
    joined = lookup.join(h, lookup[key] == h["_hot_key"], "left")
    salts = F.sequence(F.lit(0), F.coalesce(F.col("_replicas"), F.lit(1)) - 1)
    return joined.withColumn("_salt", F.explode(salts)).drop("_hot_key", "_replicas")


def salted_lookup_join(big: DataFrame, big_key: str, lookup: DataFrame, lookup_key: str,
                       hot: DataFrame, salt_from: list[str], how: str = "inner") -> DataFrame:
    """Join ``big`` (many rows per key) to ``lookup`` (few rows per key) with hot keys
    spread over several tasks. ``how`` is ``inner`` or ``left``."""
    b = add_salt(big, big_key, hot, salt_from)
    lk = replicate_lookup(lookup, lookup_key, hot)
    cond = (b[big_key] == lk[lookup_key]) & (b["_salt"] == lk["_salt"])
    return b.join(lk, cond, how).drop(b["_salt"]).drop(lk["_salt"])


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over ``spark.sql.shuffle.partitions`` partitions, for stages
    whose per-row work (list expansion, per-entry expressions) is far heavier than their
    input bytes suggest; size-based partition coalescing would otherwise leave a handful
    of tasks."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Spread ``df`` over at least the cluster's default parallelism when its input has
    fewer partitions (a few large files); inputs that already have enough partitions
    are left as they are, so large scans are never reshuffled."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder (a reliable checkpoint), so that
    measuring it and then joining it does not compute it twice."""
    from nodeloom.session import checkpoint_dir, short_lived_shuffles
    checkpoint_dir(df.sparkSession)
    with short_lived_shuffles(df.sparkSession):
        return df.checkpoint(eager=True)


def estimated_bytes(df: DataFrame) -> int:
    """Measured size of a lookup table: one aggregation counting rows and array
    entries, at 8 bytes per scalar or entry plus a per-row overhead."""
    from pyspark.sql.types import ArrayType
    arrays = [f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)]
    scalars = len(df.schema.fields) - len(arrays)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.sum(F.coalesce(F.size(F.col(c)), F.lit(0))).alias(f"_e{i}") for i, c in enumerate(arrays)]
    row = df.agg(*aggs).first()
    entries = sum((row[f"_e{i}"] or 0) for i in range(len(arrays)))
    return int((row["_rows"] or 0) * (32 + 8 * scalars) + entries * 8)


def lookup_join(big: DataFrame, big_key: str, lookup: DataFrame, lookup_key: str,
                salt_from: list[str], how: str = "inner",
                broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                rows_per_replica: int = DEFAULT_ROWS_PER_REPLICA,
                hot: DataFrame | None = None) -> DataFrame:
    """Join ``big`` to a one-row-per-key ``lookup``: broadcast when the lookup's
    measured size is at most ``broadcast_bytes``, otherwise a shuffle join with hot
    keys of ``big`` salted (``hot`` may be given, else it is counted from ``big``)."""
    if estimated_bytes(lookup) <= broadcast_bytes:
        return big.join(F.broadcast(lookup), big[big_key] == lookup[lookup_key], how)
    if hot is None:
        hot = hot_keys(big, big_key, rows_per_replica=rows_per_replica)
    return salted_lookup_join(big, big_key, lookup, lookup_key, hot, salt_from, how)

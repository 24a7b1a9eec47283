"""Edge cleaning: from raw directed rows to an undirected, loop-free weighted graph
stored once per direction.

``prepare_graph`` needs exactly one shuffle, on the unordered pair key, and Spark
combines partial sums map-side before it, so a pair repeated many times costs one row
per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodeloom.functions.columns import is_valid_edge, utc_timestamp


def drop_self_loops(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Rows whose endpoints differ; a null endpoint is not known to differ and goes."""
    return edges.where(F.col(src) != F.col(dst))


def canonical_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Order each edge's endpoints so both directions of a pair share one key.

    Null endpoints are dropped first, since ``least``/``greatest`` skip nulls."""
    return (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
            .withColumn("_lo", F.least(src, dst))
            .withColumn(dst, F.greatest(src, dst))
            .withColumn(src, F.col("_lo"))
            .drop("_lo")
            .select(*edges.columns))


def valid_non_loop(edges: DataFrame, src: str = "src", dst: str = "dst",
                   weight: str = "weight") -> DataFrame:
    """Valid rows (see ``is_valid_edge``) that are not self-loops, null weights as 0."""
    return (edges.where(is_valid_edge(dst, weight) & (F.col(src) != F.col(dst)))
            .withColumn(weight, F.coalesce(F.col(weight), F.lit(0.0))))


def exact_sum(value: str | Column) -> Column:
    """A sum of doubles that doesn't depend on the order of rows, for values below a billion
    that 18 decimal places hold exactly; others are added as doubles."""
    value = F.col(value) if isinstance(value, str) else value
    decimal = value.try_cast("decimal(38,18)")
    fits = F.coalesce((decimal.cast("double") == value) & (F.abs(value) < 1e9), F.lit(False))
    return (F.coalesce(F.sum(F.when(fits, decimal)).cast("double"), F.lit(0.0))
            + F.coalesce(F.sum(F.when(~fits, value)), F.lit(0.0)))


def merge_parallel_edges(edges: DataFrame, src: str = "src", dst: str = "dst",
                         weight: str = "weight") -> DataFrame:
    """One row per unordered pair of valid non-loop rows: ``src < dst``, the summed
    weight over both directions and every repeat, and the number of rows."""
    clean = valid_non_loop(edges, src, dst, weight)
    return (clean.select(F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst"),
                         F.col(weight).alias("weight"))
            .groupBy("src", "dst")
            .agg(exact_sum("weight").alias("weight"), F.count(F.lit(1)).alias("rows")))


def both_directions(pairs: DataFrame, src: str = "src", dst: str = "dst",
                    weight: str = "weight", extra: list[str] | None = None) -> DataFrame:
    """Emit every row as ``(src, dst)`` and ``(dst, src)`` with the same weight."""
    extra = extra or []
    keep = [F.col(c) for c in extra]
    fwd = F.struct(F.col(src).alias("a"), F.col(dst).alias("b"))
    rev = F.struct(F.col(dst).alias("a"), F.col(src).alias("b"))
    return (pairs.select(F.inline(F.array(fwd, rev)), F.col(weight).alias("_w"), *keep)
            .select(F.col("a").alias(src), F.col("b").alias(dst), F.col("_w").alias(weight),
                    *extra))


def symmetrize_edges(edges: DataFrame, src: str = "src", dst: str = "dst",
                     weight: str = "weight") -> DataFrame:
    """Every valid non-loop row in both directions with its full weight, unmerged."""
    clean = valid_non_loop(edges, src, dst, weight).select(src, dst, weight)
    return both_directions(clean, src, dst, weight)


def prepare_graph(edges: DataFrame, src: str = "src", dst: str = "dst",
                  weight: str = "weight") -> DataFrame:
    """Validate, drop loops, sum weights per unordered pair and emit each pair in both
    directions with its total. Keeps the caller's three column names.

    Laws: symmetric; loop-free; total weight is twice the valid non-loop input weight;
    a node with only loops or invalid rows disappears.
    """
    merged = merge_parallel_edges(edges, src, dst, weight)
    out = both_directions(merged, "src", "dst", "weight")
    return out.select(F.col("src").alias(src), F.col("dst").alias(dst),
                      F.col("weight").alias(weight))


def log_weights(graph: DataFrame, weight: str = "weight") -> DataFrame:
    """Damp heavy weights: ``w -> ln(1 + w)``. Order within a node is unchanged."""
    return graph.withColumn(weight, F.log1p(F.col(weight)))


def graph_as_of(edges: DataFrame, cutoff: str, time_col: str = "observed_at") -> DataFrame:
    """The prepared graph of rows observed strictly before ``cutoff`` (a UTC timestamp
    text, ``YYYY-MM-DD hh:mm:ss``), whatever their arrival order. The time filter
    reaches the Parquet scan."""
    return prepare_graph(edges.where(F.col(time_col) < utc_timestamp(cutoff)))

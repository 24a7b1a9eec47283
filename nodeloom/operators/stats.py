"""Graph profiling: degrees, hubs, daily volume and approximate counts.

All aggregations here are keyed by node or day and combine partial results map-side,
so a hub's rows are pre-aggregated in every partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodeloom.functions.columns import is_valid_edge, utc_date
from nodeloom.operators.adjacency import (DEFAULT_MAX_DEGREE, cap_degree, cap_tie_nodes,
                                          node_degrees_of, one_way_after_cap)
from nodeloom.operators.edges import both_directions, prepare_graph, valid_non_loop
from nodeloom.operators.skew import materialize


def with_scalars(df: DataFrame, *one_row: DataFrame) -> DataFrame:
    """Attach the columns of one-row aggregates to every row of ``df`` through a
    broadcast equi-join on a constant key (each one-row side is trivially bounded)."""
    out = df.withColumn("_one", F.lit(1))
    for r in one_row:
        out = out.join(F.broadcast(r.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def degree_distribution(graph: DataFrame) -> DataFrame:
    """``degree, nodes``: how many nodes of a prepared graph have each degree."""
    return (node_degrees_of(graph).groupBy("degree")
            .agg(F.count(F.lit(1)).alias("nodes"))
            .select(F.col("degree").cast("bigint"), F.col("nodes").cast("bigint")))


def top_hubs(graph: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` nodes with the largest weighted degree, ties by node:
    ``rank, node, degree, weighted_degree``."""
    top = (node_degrees_of(graph)
           .orderBy(F.desc("weighted_degree"), F.asc("node")).limit(n))
    w = Window.orderBy(F.desc("weighted_degree"), F.asc("node"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "node",
                      F.col("degree").cast("bigint"), "weighted_degree")


def node_activity(edges: DataFrame, time_col: str = "observed_at") -> DataFrame:
    """Per node of the prepared graph: ``node, degree, weighted_degree, rows,
    first_seen, last_seen``; rows and times come from the valid non-loop input rows
    touching the node (repeats counted)."""
    graph = prepare_graph(edges)
    deg = node_degrees_of(graph)
    clean = valid_non_loop(edges).select("src", "dst", "weight", time_col)
    touches = both_directions(clean, extra=[time_col])
    act = (touches.groupBy(F.col("src").alias("node"))
           .agg(F.count(F.lit(1)).alias("rows"), F.min(time_col).alias("first_seen"),
                F.max(time_col).alias("last_seen")))
    return (deg.join(act, "node")
            .select("node", F.col("degree").cast("bigint"), "weighted_degree",
                    F.col("rows").cast("bigint"), "first_seen", "last_seen"))


def daily_edge_activity(edges: DataFrame, time_col: str = "observed_at") -> DataFrame:
    """Per UTC day of observation: ``day, rows, valid_rows, sources, weight``. Late rows
    count on the day they were observed."""
    valid = is_valid_edge()
    return (edges.withColumn("_valid", valid)
            .groupBy(utc_date(F.col(time_col)).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("_valid"), F.lit(1))).alias("valid_rows"),
                 F.count_distinct(F.when(F.col("_valid"), F.col("src"))).alias("sources"),
                 F.coalesce(F.sum(F.when(F.col("_valid"), F.coalesce(F.col("weight"), F.lit(0.0)))),
                            F.lit(0.0)).alias("weight"))
            .select("day", F.col("rows").cast("bigint"), F.col("valid_rows").cast("bigint"),
                    F.col("sources").cast("bigint"), "weight"))


def graph_profile(edges: DataFrame, max_degree: int = DEFAULT_MAX_DEGREE) -> DataFrame:
    """One row describing the edge log and its prepared, capped graph."""
    valid = is_valid_edge()
    raw = edges.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(~valid, F.lit(1))).alias("invalid_rows"),
        F.count(F.when(valid & (F.col("src") == F.col("dst")), F.lit(1))).alias("self_loops"))
    # The prepared graph and its capped form are each read several times below.
    graph = materialize(prepare_graph(edges))
    dist = degree_distribution(graph)
    w = Window.orderBy("degree").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = dist.withColumn("_cum", F.sum("nodes").over(w)).withColumn(
        "_total", F.sum("nodes").over(Window.partitionBy()))
    shape = cum.agg(
        F.sum("nodes").alias("nodes"),
        F.min("degree").alias("min_degree"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("degree"))).alias("median_degree"),
        F.max("degree").alias("max_degree"),
        (F.sum(F.col("degree") * F.col("nodes")) / 2).cast("bigint").alias("pairs"))
    capped = materialize(cap_degree(graph, max_degree))
    capped_n = capped.agg(F.count(F.lit(1)).alias("capped_edges"))
    ties = cap_tie_nodes(graph, max_degree).agg(F.count(F.lit(1)).alias("tie_nodes"))
    one_way = one_way_after_cap(capped).agg(F.count(F.lit(1)).alias("one_way_edges"))
    row = with_scalars(raw, shape, capped_n, ties, one_way)
    return row.select(*[F.col(c).cast("bigint").alias(c) for c in [
        "raw_rows", "invalid_rows", "self_loops", "pairs", "nodes", "min_degree",
        "median_degree", "max_degree", "capped_edges", "tie_nodes", "one_way_edges"]])


def approx_node_count(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the distinct ids among src and dst of valid rows."""
    valid = edges.where(is_valid_edge())
    ids = valid.select(F.explode(F.array("src", "dst")).alias("node"))
    return ids.agg(F.approx_count_distinct("node", rsd).cast("double").alias("nodes"))


def approx_degree_quantiles(graph: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                            accuracy: int = 10000) -> DataFrame:
    """``q, degree``: approximate degree quantiles (Greenwald-Khanna sketches merged
    across partitions)."""
    deg = node_degrees_of(graph)
    arr = deg.agg(F.percentile_approx("degree", list(qs), accuracy).alias("_v"))
    return arr.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                            F.col("_v").cast("array<double>").alias("degree"))))


def heavy_endpoint_nodes(edges: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Nodes that are an endpoint of at least ``min_share`` of the valid rows: ``node,
    share``. A row counts once for src and once for dst when they differ. Counts are
    exact; the per-node aggregation combines map-side, so a hub costs one row per
    partition."""
    valid = edges.where(is_valid_edge())
    total = valid.agg(F.count(F.lit(1)).alias("_total"))
    ends = valid.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("node"))
    counts = ends.groupBy("node").agg(F.count(F.lit(1)).alias("_n"))
    return (with_scalars(counts, total)
            .select("node", (F.col("_n") / F.col("_total")).alias("share"))
            .where(F.col("share") >= F.lit(min_share)))

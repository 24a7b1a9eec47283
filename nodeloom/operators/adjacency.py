"""Capped adjacency: each node keeps its K heaviest out-edges.

The tie rule is fixed (weight descending, then neighbour id ascending), so the capped
lists do not depend on partitioning. ``row_number() <= K`` is planned as a
``WindowGroupLimit``, which keeps the top K per node inside each partition before the
shuffle; a hub's full neighbour list is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nodeloom.operators import skew

DEFAULT_MAX_DEGREE = 30


def _rank_window(src: str = "src", dst: str = "dst", weight: str = "weight"):
    return Window.partitionBy(src).orderBy(F.desc(weight), F.asc(dst))


def cap_degree(graph: DataFrame, max_degree: int = DEFAULT_MAX_DEGREE, src: str = "src",
               dst: str = "dst", weight: str = "weight") -> DataFrame:
    """Each node's ``max_degree`` heaviest out-edges with their ``rank`` from 1.

    The result can be asymmetric: an edge may survive at one end and not the other.
    """
    if max_degree <= 0:
        raise ValueError("max_degree must be positive")
    ranked = graph.select(src, dst, weight).withColumn(
        "rank", F.row_number().over(_rank_window(src, dst, weight)))
    return ranked.where(F.col("rank") <= max_degree).withColumn("rank", F.col("rank").cast("int"))


def adjacency_from_capped(capped: DataFrame, src: str = "src", dst: str = "dst",
                          weight: str = "weight") -> DataFrame:
    """``node, neighbor_ids, weights, total`` from capped edges, heaviest first.

    ``total`` is the running sum of the list in list order, as the draws use it.
    """
    lists = (capped.groupBy(F.col(src).alias("node"))
             .agg(F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col(dst).alias("id"),
                                                        F.col(weight).alias("w")))).alias("_l")))
    return lists.select(
        "node",
        F.transform("_l", lambda e: e["id"]).alias("neighbor_ids"),
        F.transform("_l", lambda e: e["w"]).alias("weights"),
    ).withColumn("total", F.aggregate("weights", F.lit(0.0), lambda a, x: a + x))


def adjacency_lists(graph: DataFrame, max_degree: int = DEFAULT_MAX_DEGREE,
                    log_weight: bool = False) -> DataFrame:
    """One row per node with an out-edge: ``node, neighbor_ids, weights`` (parallel
    lists, heaviest first, ties by id), each of length ``min(max_degree, degree)``.

    With ``log_weight`` the weights are replaced by ``ln(1 + w)`` before the cap.
    """
    g = graph.withColumn("weight", F.log1p("weight")) if log_weight else graph
    return adjacency_from_capped(cap_degree(g, max_degree)).drop("total")


def node_degrees_of(graph: DataFrame) -> DataFrame:
    """``node, degree, weighted_degree`` of a prepared graph (distinct neighbours,
    since a prepared graph has one row per pair and direction)."""
    return (graph.groupBy(F.col("src").alias("node"))
            .agg(F.count(F.lit(1)).alias("degree"), F.sum("weight").alias("weighted_degree")))


def edge_triplets(graph: DataFrame, max_degree: int = DEFAULT_MAX_DEGREE,
                  rows_per_replica: int = skew.DEFAULT_ROWS_PER_REPLICA,
                  broadcast_bytes: int = skew.DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Every prepared edge (including those the cap removed) with both endpoints'
    capped neighbour lists: ``src, dst, src_neighbors, dst_neighbors``.

    Both lookups are keyed by a node. The capped lists are broadcast when their
    measured size allows; otherwise hub keys (an endpoint of a large share of the edges)
    are salted across tasks.
    """
    adj = skew.materialize(adjacency_lists(graph, max_degree).select("node", "neighbor_ids"))
    edges = graph.select("src", "dst")
    with_src = skew.lookup_join(
        edges, "src", adj.withColumnRenamed("neighbor_ids", "src_neighbors"), "node",
        salt_from=["src", "dst"], broadcast_bytes=broadcast_bytes,
        rows_per_replica=rows_per_replica).drop("node")
    both = skew.lookup_join(
        with_src, "dst", adj.withColumnRenamed("neighbor_ids", "dst_neighbors"), "node",
        salt_from=["src", "dst"], broadcast_bytes=broadcast_bytes,
        rows_per_replica=rows_per_replica).drop("node")
    return both.select("src", "dst", "src_neighbors", "dst_neighbors")


def one_way_after_cap(capped: DataFrame) -> DataFrame:
    """Kept edges ``src -> dst`` whose reverse ``dst -> src`` the cap removed."""
    rev = capped.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return capped.join(rev, ["src", "dst"], "left_anti").select("src", "dst", "weight")


def cap_tie_nodes(graph: DataFrame, max_degree: int = DEFAULT_MAX_DEGREE) -> DataFrame:
    """Nodes whose cap falls inside a run of equal weights: the weights at ranks
    ``max_degree`` and ``max_degree + 1`` are equal. Gives ``node, degree, tie_weight,
    tied`` (neighbours with that weight) and ``kept`` (those the cap keeps).

    Only the top ``max_degree + 1`` per node are ranked (bounded per node), and the
    tied count comes from a map-side-combined count per (node, weight).
    """
    top = cap_degree(graph, max_degree + 1)
    boundary = (top.groupBy(F.col("src").alias("node"))
                .agg(F.max(F.when(F.col("rank") == max_degree, F.col("weight"))).alias("w_in"),
                     F.max(F.when(F.col("rank") == max_degree + 1, F.col("weight"))).alias("w_out"),
                     F.collect_list(F.when(F.col("rank") <= max_degree, F.col("weight"))).alias("_kept_w")))
    ties = boundary.where(F.col("w_out").isNotNull() & (F.col("w_in") == F.col("w_out")))
    ties = ties.select("node", F.col("w_in").alias("tie_weight"),
                       F.size(F.filter("_kept_w", lambda x: x == F.col("w_in"))).cast("bigint").alias("kept"))
    per_weight = (graph.groupBy(F.col("src").alias("node"), F.col("weight").alias("tie_weight"))
                  .agg(F.count(F.lit(1)).alias("tied")))
    degrees = graph.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    return (ties.join(per_weight, ["node", "tie_weight"])
            .join(degrees, "node")
            .select("node", F.col("degree").cast("bigint"), "tie_weight",
                    F.col("tied").cast("bigint"), "kept"))


def transition_state_size(capped: DataFrame) -> DataFrame:
    """Per node ``cur`` with a capped list: ``in_edges`` (capped edges into it),
    ``out_len`` (its list length) and ``states = in_edges * out_len``."""
    out_len = capped.groupBy(F.col("src").alias("cur")).agg(F.count(F.lit(1)).cast("int").alias("out_len"))
    in_edges = capped.groupBy(F.col("dst").alias("cur")).agg(F.count(F.lit(1)).alias("in_edges"))
    return (out_len.join(in_edges, "cur", "left")
            .select("cur", F.coalesce("in_edges", F.lit(0)).cast("bigint").alias("in_edges"),
                    "out_len",
                    (F.coalesce("in_edges", F.lit(0)) * F.col("out_len")).cast("bigint").alias("states")))


def capped_weight_share(graph: DataFrame, max_degree: int = DEFAULT_MAX_DEGREE) -> DataFrame:
    """Per node: ``degree``, ``kept`` (capped list length), ``weight`` (prepared
    weighted degree), ``kept_weight`` and ``share = kept_weight / weight`` (null when the
    weight is 0): how much of each node's weight the walkers can still see."""
    total = graph.groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("degree"), F.sum("weight").alias("weight"))
    kept = cap_degree(graph, max_degree).groupBy(F.col("src").alias("node")).agg(
        F.count(F.lit(1)).alias("kept"), F.sum("weight").alias("kept_weight"))
    return (total.join(kept, "node")
            .select("node", F.col("degree").cast("bigint"), F.col("kept").cast("bigint"), "weight",
                    "kept_weight",
                    F.when(F.col("weight") > 0, F.col("kept_weight") / F.col("weight")).alias("share")))

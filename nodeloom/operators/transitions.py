"""Transition probabilities and the weighted draw used by the walkers.

First order: a capped edge's weight over its node's capped total. Second order
(node2vec): after ``prev -> cur``, a neighbour ``x`` of ``cur`` with weight ``w`` weighs
``w/p`` if ``x = prev``, ``w`` if ``x`` is in ``prev``'s capped list, else ``w/q``. A list
whose total is 0 sends all probability to its first entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nodeloom.operators import skew
from nodeloom.operators.adjacency import (DEFAULT_MAX_DEGREE, adjacency_from_capped,
                                          cap_degree)


def validate_bias(p: float, q: float) -> None:
    if not (p > 0 and q > 0) or p != p or q != q or p == float("inf") or q == float("inf"):
        raise ValueError("p and q must be finite and positive")


def biased_weights(neighbor_ids: Column, weights: Column, prev: Column,
                   prev_neighbors: Column, p: float | Column, q: float | Column) -> Column:
    """node2vec weights of ``cur``'s list given the node ``prev`` the walk came from.
    ``p`` and ``q`` may be numbers or columns (several settings in one pass)."""
    pc = p if isinstance(p, Column) else F.lit(float(p))
    qc = q if isinstance(q, Column) else F.lit(float(q))
    return F.zip_with(
        neighbor_ids, weights,
        lambda x, w: F.when(x == prev, w / pc)
        .when(F.array_contains(prev_neighbors, x), w)
        .otherwise(w / qc))


def array_total(weights: Column) -> Column:
    """Sum of a weight list in list order."""
    return F.aggregate(weights, F.lit(0.0), lambda a, x: a + x)


def draw_index(weights: Column, total: Column, u: Column) -> Column:
    """0-based index of the first entry whose running sum exceeds ``u * total``, or 0
    when the total is not positive.

    ``u * total`` sits in the fold's initial value so it is evaluated once per row,
    not once per list entry. The running sums never decrease, so the index equals the
    number of running sums at most ``u * total``.
    """
    init = F.struct((u * total).alias("t"), F.lit(0.0).alias("run"), F.lit(0).alias("n"))

    def step(acc, w):
        run = acc["run"] + w
        return F.struct(acc["t"].alias("t"), run.alias("run"),
                        (acc["n"] + F.when(run <= acc["t"], 1).otherwise(0)).alias("n"))

    idx = F.aggregate(weights, init, step, lambda acc: acc["n"])
    return F.when(total > F.lit(0.0), idx).otherwise(F.lit(0))


def running_sums(weights: Column) -> Column:
    """Running sums of a weight list in list order (computed once per node)."""
    return F.transform(weights, lambda w, i: F.aggregate(F.slice(weights, 1, i + 1), F.lit(0.0),
                                                         lambda a, x: a + x))


def draw_from_negated_sums(neg_sums: Column, total: Column, u: Column) -> Column:
    """The same index as ``draw_index``, from precomputed negated running sums and
    without a per-entry lambda: placing ``-t`` among the negated sums by a native sort,
    its position counts the running sums above ``t``. Everything here is compiled by
    whole-stage code generation."""
    neg_t = -(u * total)
    placed = F.array_position(F.sort_array(F.concat(neg_sums, F.array(neg_t))), neg_t)
    above = (placed - 1).cast("int")
    return F.when(total > F.lit(0.0), F.size(neg_sums) - above).otherwise(F.lit(0))


def probabilities(weights: Column, total: Column) -> Column:
    """Each weight over the total; with a zero total the first entry gets 1."""
    return F.when(total > F.lit(0.0),
                  F.zip_with(weights, F.array_repeat(total, F.size(weights)), lambda w, t: w / t)) \
        .otherwise(F.transform(weights, lambda w, i: F.when(i == 0, F.lit(1.0)).otherwise(F.lit(0.0))))


def capped_adjacency(graph: DataFrame, max_degree: int = DEFAULT_MAX_DEGREE,
                     log_weight: bool = False) -> DataFrame:
    """``node, neighbor_ids, weights, total`` of the capped graph."""
    g = graph.withColumn("weight", F.log1p("weight")) if log_weight else graph
    return adjacency_from_capped(cap_degree(g, max_degree))


def node_transitions(graph: DataFrame, max_degree: int = DEFAULT_MAX_DEGREE,
                     log_weight: bool = False) -> DataFrame:
    """First-order probability of every capped edge: ``src, dst, prob``."""
    adj = capped_adjacency(graph, max_degree, log_weight)
    probs = adj.select("node", "neighbor_ids",
                       probabilities(F.col("weights"), F.col("total")).alias("probs"))
    return probs.select(F.col("node").alias("src"),
                        F.inline(F.arrays_zip(F.col("neighbor_ids").alias("dst"),
                                              F.col("probs").alias("prob"))))


def edge_transitions(graph: DataFrame, p: float = 1.0, q: float = 1.0,
                     max_degree: int = DEFAULT_MAX_DEGREE, log_weight: bool = False,
                     rows_per_replica: int = skew.DEFAULT_ROWS_PER_REPLICA,
                     broadcast_bytes: int = skew.DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Second-order probabilities for every prepared edge ``prev -> cur`` (including
    edges the cap removed) and every ``next`` in ``cur``'s capped list.

    The capped lists are looked up twice per edge (for ``cur`` and for ``prev``); they
    are broadcast when their measured size allows, otherwise hub keys are salted."""
    validate_bias(p, q)
    adj = skew.materialize(capped_adjacency(graph, max_degree, log_weight)
                           .select("node", "neighbor_ids", "weights"))
    edges = skew.spread(graph.select(F.col("src").alias("prev"), F.col("dst").alias("cur")))
    cur_side = adj.select(F.col("node").alias("cur_node"), "neighbor_ids", "weights")
    with_cur = skew.lookup_join(edges, "cur", cur_side, "cur_node", salt_from=["prev", "cur"],
                                broadcast_bytes=broadcast_bytes,
                                rows_per_replica=rows_per_replica).drop("cur_node")
    prev_side = adj.select(F.col("node").alias("prev_node"),
                           F.col("neighbor_ids").alias("prev_neighbors"))
    both = skew.lookup_join(with_cur, "prev", prev_side, "prev_node", salt_from=["prev", "cur"],
                            how="left", broadcast_bytes=broadcast_bytes,
                            rows_per_replica=rows_per_replica).drop("prev_node")
    prev_list = F.coalesce(F.col("prev_neighbors"), F.array().cast("array<bigint>"))
    bw = both.select("prev", "cur", "neighbor_ids",
                     biased_weights(F.col("neighbor_ids"), F.col("weights"), F.col("prev"),
                                    prev_list, p, q).alias("bw"))
    probs = bw.select("prev", "cur", "neighbor_ids",
                      probabilities(F.col("bw"), array_total(F.col("bw"))).alias("probs"))
    return probs.select("prev", "cur", F.inline(F.arrays_zip(F.col("neighbor_ids").alias("next"),
                                                             F.col("probs").alias("prob"))))


def transition_model(graph: DataFrame, p: float = 1.0, q: float = 1.0,
                     max_degree: int = DEFAULT_MAX_DEGREE, log_weight: bool = False) -> DataFrame:
    """All sampling state in one table: first-order rows (``prev`` null) and
    second-order rows per prepared edge."""
    first = node_transitions(graph, max_degree, log_weight).select(
        F.lit(None).cast("bigint").alias("prev"), F.col("src").alias("cur"),
        F.col("dst").alias("next"), "prob")
    second = edge_transitions(graph, p, q, max_degree, log_weight)
    return first.unionByName(second)

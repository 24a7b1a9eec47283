"""Reproducible weighted random walks (DeepWalk: first order; node2vec: second order).

Every draw uses ``u = md5_uniform('seed:start:walk_id:step')``, so walks depend only on
the graph and the parameters: reruns, retries after a lost executor, and different
partitionings give identical rows.

Plan shape. All ``num_walks`` walks of every node advance together, one join per hop.
The first hop needs no join: it is drawn straight from the start node's adjacency row.
For later hops the capped adjacency (one row per node, at most ``max_degree`` entries)
is the lookup side:

* when its measured size is under ``broadcast_bytes`` it is broadcast, and the whole
  walk runs as one pipelined stage with no shuffle;
* otherwise it is hash-partitioned once by (node, salt) and kept on the executors, so
  each hop shuffles only the walks. Nodes many capped lists point to (where walks pile
  up) are salted over several tasks, see ``nodeloom.operators.skew``.

The adjacency is a reliable checkpoint in both forms. In the shuffled form, lineage is
also cut with ``checkpoint()`` every ``checkpoint_every`` hops and after the last one;
the broadcast form has only narrow dependencies on the checkpointed adjacency.

A node2vec walk has ``walk_length + 1`` nodes (one first-order hop, then
``walk_length - 1`` second-order hops); a DeepWalk walk has ``walk_length`` nodes. A
walk that reaches a node with no out-edge (possible only for unprepared, directed
input) ends there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodeloom.functions.columns import draw_key, md5_uniform
from nodeloom.operators import skew
from nodeloom.operators.adjacency import DEFAULT_MAX_DEGREE
from nodeloom.operators.transitions import (array_total, biased_weights, capped_adjacency,
                                            draw_from_negated_sums, draw_index, running_sums,
                                            validate_bias)
from nodeloom.session import checkpoint_dir

DEFAULT_BROADCAST_BYTES = skew.DEFAULT_BROADCAST_BYTES
# Bytes per adjacency entry (id, weight and per-row overhead) for the size check.
ADJACENCY_ENTRY_BYTES = 24
ADJACENCY_ROW_BYTES = 64
WALKS_PER_PARTITION = 200_000


@dataclass(frozen=True)
class WalkSettings:
    num_walks: int = 10
    walk_length: int = 10
    max_degree: int = DEFAULT_MAX_DEGREE
    seed: int = 42
    log_weight: bool = False
    checkpoint_every: int = 3
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
    rows_per_replica: int = skew.DEFAULT_ROWS_PER_REPLICA

    def validate(self) -> None:
        if self.num_walks <= 0 or self.walk_length <= 0 or self.max_degree <= 0:
            raise ValueError("num_walks, walk_length and max_degree must be positive")


def _uniform(seed: int, step: int):
    return md5_uniform(draw_key(seed, "start", "walk_id", F.lit(step)))


def _start_walks(adj: DataFrame, settings: WalkSettings, partitions: int | None = None) -> DataFrame:
    """Step 1 for every node and walk id, drawn from the start node's own list.

    ``partitions`` spreads the start rows evenly first: a walk does far more work per
    adjacency byte than the size-based partition coalescing assumes."""
    if partitions:
        adj = adj.repartition(partitions)
    rows = adj.select(F.col("node").alias("start"), "neighbor_ids", "neg_sums", "total",
                      F.explode(F.sequence(F.lit(0), F.lit(settings.num_walks - 1))).alias("walk_id"))
    u = _uniform(settings.seed, 1)
    nxt = F.get(F.col("neighbor_ids"), draw_from_negated_sums(F.col("neg_sums"), F.col("total"), u))
    return rows.select("start", F.col("walk_id").cast("int").alias("walk_id"),
                       nxt.alias("next"), F.col("neighbor_ids"))


def first_step(graph: DataFrame, settings: WalkSettings = WalkSettings()) -> DataFrame:
    """One first-order hop from every node, for each walk id: ``start, walk_id, next``."""
    settings.validate()
    adj = _with_negated_sums(capped_adjacency(_standard_columns(graph), settings.max_degree, settings.log_weight))
    return _start_walks(adj, settings).select("start", "walk_id", "next")


def _with_negated_sums(adj: DataFrame) -> DataFrame:
    """Adjacency plus the negated running sums of its weights, for lambda-free draws."""
    return adj.withColumn("neg_sums", F.transform(running_sums(F.col("weights")), lambda c: -c))


class _Lookup:
    """The adjacency as the lookup side of every hop: broadcast or pre-partitioned."""

    def __init__(self, adj: DataFrame, settings: WalkSettings, second_order: bool):
        spark = adj.sparkSession
        checkpoint_dir(spark)
        self.adj = adj.checkpoint(eager=True)
        stats = self.adj.agg(F.count(F.lit(1)).alias("rows"),
                             F.sum(F.size("neighbor_ids")).alias("entries")).first()
        size = (stats["rows"] or 0) * ADJACENCY_ROW_BYTES + (stats["entries"] or 0) * ADJACENCY_ENTRY_BYTES
        self.broadcast = size <= settings.broadcast_bytes
        walks_total = (stats["rows"] or 0) * settings.num_walks
        self.partitions = max(spark.sparkContext.defaultParallelism * 2,
                              -(-walks_total // WALKS_PER_PARTITION))
        cols = ["node", "neighbor_ids"] + (["weights"] if second_order else ["neg_sums", "total"])
        side = self.adj.select(*cols)
        if self.broadcast:
            self.side = side
            self.hot = None
        else:
            # Expected arrivals per hop at a node are bounded by num_walks times the
            # number of capped lists that contain it.
            in_counts = (side.select(F.explode("neighbor_ids").alias("node"))
                         .groupBy("node").agg((F.count(F.lit(1)) * settings.num_walks).alias("_n")))
            self.hot = skew.hot_keys_from_counts(in_counts, "node", "_n",
                                                 rows_per_replica=settings.rows_per_replica)
            parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
            salted = skew.replicate_lookup(side, "node", self.hot).withColumnRenamed("_salt", "_asalt")
            # Partitioned once by (node, salt) and kept on the executors (the reliable
            # checkpoint of the adjacency above is its lineage): every hop then shuffles
            # only the walks to match this partitioning.
            self.side = salted.repartition(parts, "node", "_asalt").persist(StorageLevel.MEMORY_AND_DISK)
            self.side.count()

    def release(self) -> None:
        """Drop the executor copy of the partitioned lookup (shuffled form only)."""
        if not self.broadcast:
            self.side.unpersist()

    def join(self, walks: DataFrame) -> DataFrame:
        if self.broadcast:
            return walks.join(F.broadcast(self.side), walks["cur"] == self.side["node"], "left")
        salted = skew.add_salt(walks, "cur", self.hot, ["start", "walk_id"])
        cond = (salted["cur"] == self.side["node"]) & (salted["_salt"] == self.side["_asalt"])
        return salted.join(self.side, cond, "left").drop("_salt", "_asalt")


def _run_walks(graph: DataFrame, settings: WalkSettings, hops: int,
               grid: list[tuple[float, float]] | None) -> DataFrame:
    """Walks of ``hops`` draws after the start node. ``grid`` lists node2vec (p, q)
    settings; all of them advance together in the same joins, sharing the draws' uniform
    numbers, and with several settings the result carries ``p`` and ``q`` columns.
    Without a grid the walks are first order."""
    settings.validate()
    second_order = grid is not None
    adj = _with_negated_sums(capped_adjacency(graph, settings.max_degree, settings.log_weight))
    lookup = _Lookup(adj, settings, second_order)
    start = _start_walks(lookup.adj, settings, lookup.partitions)
    bias_cols = []
    # Only second-order draws look back at the list of the node before.
    last_list = [F.col("neighbor_ids").alias("prev_neighbors")] if second_order else []
    single = second_order and len(grid) == 1
    if single:
        # One setting: the bias stays a pair of literals, folded into the expressions.
        p_bias, q_bias = F.lit(float(grid[0][0])), F.lit(float(grid[0][1]))
    elif second_order:
        p_bias, q_bias = F.col("p"), F.col("q")
        pairs = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.lit(float(q)).alias("q"))
                          for p, q in grid])
        start = start.withColumn("_pq", F.explode(pairs)).select(
            "*", F.col("_pq")["p"].alias("p"), F.col("_pq")["q"].alias("q")).drop("_pq")
        bias_cols = ["p", "q"]
    walks = start.select(
        *bias_cols, "start", "walk_id",
        F.when(F.col("next").isNotNull(), F.array("start", "next"))
         .otherwise(F.array("start")).alias("path"),
        F.col("next").alias("cur"), F.col("start").alias("prev"), *last_list)
    for step in range(2, hops + 1):
        j = lookup.join(walks)
        u = _uniform(settings.seed, step)
        if second_order:
            j = j.withColumn("_bw", biased_weights(F.col("neighbor_ids"), F.col("weights"),
                                                   F.col("prev"), F.col("prev_neighbors"),
                                                   p_bias, q_bias))
            idx = draw_index(F.col("_bw"), array_total(F.col("_bw")), u)
        else:
            idx = draw_from_negated_sums(F.col("neg_sums"), F.col("total"), u)
        nxt = F.get(F.col("neighbor_ids"), idx)
        walks = j.select(
            *bias_cols, "start", "walk_id",
            F.when(nxt.isNotNull(), F.concat("path", F.array(nxt))).otherwise(F.col("path")).alias("path"),
            nxt.alias("cur"), F.col("cur").alias("prev"), *last_list)
        # With a broadcast lookup every task depends only on its own start rows, so a
        # lost task is recomputed alone; only the shuffled form has lineage to cut.
        if (not lookup.broadcast and settings.checkpoint_every > 0
                and step % settings.checkpoint_every == 0 and step < hops):
            walks = walks.checkpoint(eager=True)
    if hops == 0:
        walks = walks.withColumn("path", F.array("start"))
    walks = walks.select(*bias_cols, "start", "walk_id", "path")
    if not lookup.broadcast:
        # The finished walks are checkpointed so the partitioned lookup can be released.
        walks = walks.checkpoint(eager=True)
        lookup.release()
    return walks


def _standard_columns(graph: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight") -> DataFrame:
    """The edge columns under their usual names. A null weight is 0; a negative or non-finite
    one stops the job."""
    value = F.coalesce(F.col(weight).cast("double"), F.lit(0.0))
    usable = (value >= 0) & ~F.isnan(value) & (value < float("inf"))
    return graph.select(
        F.col(src).cast("bigint").alias("src"), F.col(dst).cast("bigint").alias("dst"),
        F.when(usable, value).otherwise(F.raise_error(F.lit("edge weights must be finite and at least 0")))
        .alias("weight"))


def deepwalk_walks(graph: DataFrame, settings: WalkSettings = WalkSettings(), src: str = "src",
                   dst: str = "dst", weight: str = "weight") -> DataFrame:
    """``num_walks`` first-order walks of ``walk_length`` nodes from every node with an
    out-edge: ``start, walk_id, path``. The edge columns may have other names."""
    return _run_walks(_standard_columns(graph, src, dst, weight), settings,
                      settings.walk_length - 1, None)


def node2vec_walks(graph: DataFrame, p: float = 1.0, q: float = 1.0,
                   settings: WalkSettings = WalkSettings(), src: str = "src", dst: str = "dst",
                   weight: str = "weight") -> DataFrame:
    """``num_walks`` second-order walks of ``walk_length + 1`` nodes from every node
    with an out-edge. With ``p = q = 1`` the first ``walk_length`` nodes equal the
    DeepWalk walks."""
    validate_bias(p, q)
    return _run_walks(_standard_columns(graph, src, dst, weight), settings, settings.walk_length,
                      [(float(p), float(q))])


def node2vec_walks_grid(graph: DataFrame, grid: list[tuple[float, float]],
                        settings: WalkSettings = WalkSettings()) -> DataFrame:
    """node2vec walks for several (p, q) settings in one pass: ``p, q, start, walk_id,
    path``. The settings share the adjacency, the joins and the uniform numbers of every
    draw, so differences between them come from the bias alone."""
    if not grid:
        raise ValueError("grid must list at least one (p, q) setting")
    for p, q in grid:
        validate_bias(p, q)
    walks = _run_walks(_standard_columns(graph), settings, settings.walk_length,
                       [(float(p), float(q)) for p, q in grid])
    if len(grid) == 1:
        walks = walks.select(F.lit(float(grid[0][0])).alias("p"), F.lit(float(grid[0][1])).alias("q"), "*")
    return walks


def walk_corpus(walks: DataFrame, output_col: str = "sequence") -> DataFrame:
    """Walks as a training corpus: ``start, walk_id`` and the node ids as decimal text."""
    return walks.select("start", "walk_id",
                        F.transform("path", lambda x: x.cast("string")).alias(output_col))

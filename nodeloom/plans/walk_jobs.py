"""Jobs for transition state, sampling and walks over the edge log's prepared graph
(and over the co-order part graph). Parameters follow the defaults of the walkers:
10 walks per node, walks of 10 nodes, degree cap 30, seed 42; node2vec uses p = 0.5 and
q = 2."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodeloom.operators import embeddings, sampling, transitions, walks
from nodeloom.operators.edges import prepare_graph
from nodeloom.plans.graph_jobs import (CAPPED_CTE, EDGE_LOG_PREPARED_CTES, edge_lines_table, prepared_edge_log,
                                       prepared_graph_ctes, shared_prepared_edge_log)
from nodeloom.plans.pipeline import train_corpus
from nodeloom.session import output_dir, read_table, write_table
from nodeloom.sources import edge_text
from nodeloom.sources.orders import co_order_edges

NODE2VEC_P = 0.5
NODE2VEC_Q = 2.0


def run_node_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.node_transitions(prepared_edge_log(spark, tables_dir))


def run_edge_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.edge_transitions(shared_prepared_edge_log(spark, tables_dir), NODE2VEC_P, NODE2VEC_Q)


def run_transition_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.transition_model(shared_prepared_edge_log(spark, tables_dir), NODE2VEC_P, NODE2VEC_Q)


def run_alias_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.alias_tables(prepared_edge_log(spark, tables_dir))


def run_weighted_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.weighted_draw(prepared_edge_log(spark, tables_dir), requests=200)


def run_first_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    return walks.first_step(prepared_edge_log(spark, tables_dir))


def run_deepwalk_walks(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, "deepwalk_walks")
    return write_table(walks.deepwalk_walks(prepared_edge_log(spark, tables_dir)),
                       os.path.join(out, "walks"))


def run_node2vec_walks(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, "node2vec_walks")
    w = walks.node2vec_walks(prepared_edge_log(spark, tables_dir), NODE2VEC_P, NODE2VEC_Q)
    return write_table(w, os.path.join(out, "walks"))


def edge_log_corpus(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The DeepWalk corpus of the edge log, written as a table."""
    corpus = walks.walk_corpus(walks.deepwalk_walks(prepared_edge_log(spark, tables_dir)))
    return write_table(corpus, os.path.join(output_dir(spark, job), "corpus"))


def run_walk_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_log_corpus(spark, tables_dir, "walk_corpus")


def run_node2vec_walk_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus of biased walks (p = 0.5, q = 2) over the landed edge files, written as a table. Bad
    lines are quarantined."""
    out = output_dir(spark, "node2vec_walk_corpus")
    good = edge_text.write_edge_list(edge_lines_table(spark, tables_dir), os.path.join(out, "edges"), os.path.join(out, "quarantine"))
    graph = write_table(prepare_graph(good.select("src", "dst", "weight")), os.path.join(out, "graph"))
    return write_table(walks.walk_corpus(walks.node2vec_walks(graph, NODE2VEC_P, NODE2VEC_Q)), os.path.join(out, "corpus"))


def run_corpus_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return embeddings.corpus_vocabulary(edge_log_corpus(spark, tables_dir, "corpus_vocabulary"))


def run_walk_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = edge_log_corpus(spark, tables_dir, "walk_pair_counts")
    # The tokens are node ids, which are shorter as numbers.
    counts = embeddings.walk_pair_counts(corpus.select(F.col("sequence").cast("array<bigint>").alias("sequence")))
    return counts.select(F.col("center").cast("string"), F.col("context").cast("string"), "pairs")


def walk_hop_audit(walk_paths: DataFrame, node_probs: DataFrame) -> DataFrame:
    """Hops taken (consecutive nodes of the paths) against the first-order
    probabilities: ``cur, next, hops, from_cur, prob`` for every capped edge."""
    hops = (walk_paths
            .select(F.explode(F.arrays_zip(F.slice("path", 1, F.size("path") - 1).alias("cur"),
                                           F.slice("path", 2, F.size("path") - 1).alias("next"))).alias("h"))
            .select(F.col("h")["cur"].alias("cur"), F.col("h")["next"].alias("next"))
            .groupBy("cur", "next").agg(F.count(F.lit(1)).alias("hops")))
    leaving = hops.groupBy("cur").agg(F.sum("hops").alias("from_cur"))
    edges = node_probs.select(F.col("src").alias("cur"), F.col("dst").alias("next"), "prob")
    return (edges.join(hops, ["cur", "next"], "left").join(leaving, "cur", "left")
            .select("cur", "next", F.coalesce("hops", F.lit(0)).cast("bigint").alias("hops"),
                    F.coalesce("from_cur", F.lit(0)).cast("bigint").alias("from_cur"), "prob"))


def run_walk_hop_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    graph = shared_prepared_edge_log(spark, tables_dir)
    return walk_hop_audit(walks.deepwalk_walks(graph), transitions.node_transitions(graph))


def walk_visit_counts(walk_paths: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most visited nodes over all walk positions: ``rank, node, visits,
    share`` (of all positions). These are the keys a walk hop's join must spread."""
    from nodeloom.operators.stats import with_scalars
    from pyspark.sql import Window
    visits = walk_paths.select(F.explode("path").alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("visits"))
    total = visits.agg(F.sum("visits").alias("_all"))
    top = visits.orderBy(F.desc("visits"), F.asc("node")).limit(n)
    w = Window.orderBy(F.desc("visits"), F.asc("node"))
    return with_scalars(top, total).select(
        F.row_number().over(w).cast("int").alias("rank"), "node", F.col("visits").cast("bigint"),
        (F.col("visits") / F.col("_all")).alias("share"))


def run_walk_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nodes the DeepWalk walks over the edge log visit most."""
    return walk_visit_counts(walks.deepwalk_walks(prepared_edge_log(spark, tables_dir)))


def run_train_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skip-gram vectors (size 64, window 5, one iteration, min count 2) of the edge
    log's DeepWalk corpus, written as ``word, vector``."""
    corpus = edge_log_corpus(spark, tables_dir, "train_embeddings")
    return write_table(train_corpus(corpus), os.path.join(output_dir(spark, "train_embeddings"), "vectors"))


def part_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_graph(co_order_edges(read_table(spark, tables_dir, "lineitem")))


def run_part_graph_walks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible DeepWalk walks over the co-order part graph, written as a table."""
    w = walks.deepwalk_walks(part_graph(spark, tables_dir))
    return write_table(w, os.path.join(output_dir(spark, "part_graph_walks"), "walks"))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB). Walks are reproduced exactly with a recursive CTE: each
# neighbour owns the interval [lo, hi) of running weight sums, and a draw takes the
# neighbour whose interval holds u * total (the first one when the total is 0).



def uniform_sql(key_sql: str) -> str:
    """u(key): first 8 hex digits of md5(key) as an unsigned integer over 2^32."""
    return f"(('0x' || substr(md5({key_sql}), 1, 8))::BIGINT / 4294967296.0)"


def draw_key_sql(step_sql: str) -> str:
    return f"('42:' || w.start || ':' || w.walk_id || ':' || {step_sql})"


INTERVALS_CTE = """
iv AS (SELECT src, dst, weight, rank,
              coalesce(lag(hi) OVER (PARTITION BY src ORDER BY rank), 0.0) AS lo, hi,
              max(hi) OVER (PARTITION BY src) AS total
       FROM (SELECT src, dst, weight, rank,
                    sum(weight) OVER (PARTITION BY src ORDER BY rank
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
             FROM c) s),
starts AS (SELECT DISTINCT src AS start FROM c),
ids AS (SELECT start, walk_id::INT AS walk_id FROM starts, range(10) t(walk_id))"""


def picks_sql(alias: str, u_sql: str) -> str:
    """Join condition choosing one interval of ``alias`` for uniform ``u_sql``."""
    return (f"(({alias}.total > 0 AND {alias}.lo <= {u_sql} * {alias}.total "
            f"AND {u_sql} * {alias}.total < {alias}.hi) OR ({alias}.total <= 0 AND {alias}.rank = 1))")


def deepwalk_sql(prepared_ctes: str, length: int = 10) -> str:
    u = uniform_sql(draw_key_sql("w.n"))
    return f"""
WITH RECURSIVE {prepared_ctes}, {CAPPED_CTE}, {INTERVALS_CTE},
walk(start, walk_id, n, cur, path) AS (
  SELECT start, walk_id, 1, start, [start] FROM ids
  UNION ALL
  SELECT w.start, w.walk_id, w.n + 1, iv.dst, list_append(w.path, iv.dst)
  FROM walk w JOIN iv ON iv.src = w.cur AND {picks_sql('iv', u)}
  WHERE w.n < {length})
SELECT start, walk_id, path FROM walk WHERE n = {length}"""


DEEPWALK_WALKS_SQL = deepwalk_sql(EDGE_LOG_PREPARED_CTES)

PART_GRAPH_WALKS_SQL = deepwalk_sql(prepared_graph_ctes("""
    SELECT a.l_partkey::BIGINT AS src, b.l_partkey::BIGINT AS dst, a.l_quantity::DOUBLE AS weight
    FROM lineitem a JOIN lineitem b
      ON a.l_orderkey = b.l_orderkey AND a.l_linenumber + 1 = b.l_linenumber
    WHERE a.l_quantity IS NOT NULL AND a.l_partkey IS NOT NULL AND b.l_partkey IS NOT NULL"""))

FIRST_STEP_SQL = f"""
WITH {EDGE_LOG_PREPARED_CTES}, {CAPPED_CTE}, {INTERVALS_CTE}
SELECT w.start, w.walk_id, iv.dst AS next
FROM ids w JOIN iv ON iv.src = w.start AND {picks_sql('iv', uniform_sql(draw_key_sql("1")))}"""

# Second-order intervals for every capped edge prev -> cur (the only edges walks take),
# with p = 0.5 and q = 2.
SECOND_ORDER_CTE = """
bw AS (SELECT e.src AS prev, a.src AS cur, a.dst, a.rank,
              CASE WHEN a.dst = e.src THEN a.weight / 0.5
                   WHEN pc.dst IS NOT NULL THEN a.weight ELSE a.weight / 2.0 END AS weight
       FROM c e JOIN c a ON a.src = e.dst
       LEFT JOIN c pc ON pc.src = e.src AND pc.dst = a.dst),
iv2 AS (SELECT prev, cur, dst, rank,
               coalesce(lag(hi) OVER (PARTITION BY prev, cur ORDER BY rank), 0.0) AS lo, hi,
               max(hi) OVER (PARTITION BY prev, cur) AS total
        FROM (SELECT prev, cur, dst, rank,
                     sum(weight) OVER (PARTITION BY prev, cur ORDER BY rank
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
              FROM bw) s)"""

NODE2VEC_WALKS_SQL = f"""
WITH RECURSIVE {EDGE_LOG_PREPARED_CTES}, {CAPPED_CTE}, {INTERVALS_CTE}, {SECOND_ORDER_CTE},
walk(start, walk_id, n, prev, cur, path) AS (
  SELECT w.start, w.walk_id, 2, w.start, iv.dst, [w.start, iv.dst]
  FROM ids w JOIN iv ON iv.src = w.start AND {picks_sql('iv', uniform_sql(draw_key_sql("1")))}
  UNION ALL
  SELECT w.start, w.walk_id, w.n + 1, w.cur, iv2.dst, list_append(w.path, iv2.dst)
  FROM walk w JOIN iv2 ON iv2.prev = w.prev AND iv2.cur = w.cur
   AND {picks_sql('iv2', uniform_sql(draw_key_sql("w.n")))}
  WHERE w.n < 11)
SELECT start, walk_id, path FROM walk WHERE n = 11"""

WALK_CORPUS_SQL = f"""
WITH d AS ({DEEPWALK_WALKS_SQL})
SELECT start, walk_id, path::VARCHAR[] AS sequence FROM d"""

CORPUS_VOCABULARY_SQL = f"""
WITH d AS ({DEEPWALK_WALKS_SQL})
SELECT word, count(*) AS occurrences FROM (SELECT unnest(path)::VARCHAR AS word FROM d) t
GROUP BY word HAVING count(*) >= 2"""

WALK_PAIR_COUNTS_SQL = f"""
WITH d AS ({DEEPWALK_WALKS_SQL}),
t AS (SELECT start, walk_id, unnest(path)::VARCHAR AS tok, generate_subscripts(path, 1) AS i FROM d)
SELECT a.tok AS center, b.tok AS context, count(*) AS pairs
FROM t a JOIN t b ON a.start = b.start AND a.walk_id = b.walk_id
 AND a.i <> b.i AND abs(a.i - b.i) <= 5
GROUP BY 1, 2"""

NODE_TRANSITIONS_SQL = f"""
WITH {EDGE_LOG_PREPARED_CTES}, {CAPPED_CTE},
t AS (SELECT src, dst, weight, rank, sum(weight) OVER (PARTITION BY src) AS total FROM c)
SELECT src, dst, CASE WHEN total > 0 THEN weight / total WHEN rank = 1 THEN 1.0 ELSE 0.0 END AS prob
FROM t"""

WALK_HOP_AUDIT_SQL = f"""
WITH d AS ({DEEPWALK_WALKS_SQL}),
nt AS ({NODE_TRANSITIONS_SQL}),
h AS (SELECT unnest(path[1:len(path) - 1]) AS cur, unnest(path[2:len(path)]) AS next FROM d),
hc AS (SELECT cur, next, count(*) AS hops FROM h GROUP BY 1, 2),
lc AS (SELECT cur, sum(hops) AS from_cur FROM hc GROUP BY 1)
SELECT nt.src AS cur, nt.dst AS next, coalesce(hc.hops, 0) AS hops,
       coalesce(lc.from_cur, 0)::BIGINT AS from_cur, nt.prob
FROM nt LEFT JOIN hc ON hc.cur = nt.src AND hc.next = nt.dst LEFT JOIN lc ON lc.cur = nt.src"""

EDGE_TRANSITIONS_SQL = f"""
WITH {EDGE_LOG_PREPARED_CTES}, {CAPPED_CTE},
bw AS (SELECT e.src AS prev, a.src AS cur, a.dst AS next, a.rank,
              CASE WHEN a.dst = e.src THEN a.weight / 0.5
                   WHEN pc.dst IS NOT NULL THEN a.weight ELSE a.weight / 2.0 END AS w
       FROM p e JOIN c a ON a.src = e.dst
       LEFT JOIN c pc ON pc.src = e.src AND pc.dst = a.dst),
t AS (SELECT *, sum(w) OVER (PARTITION BY prev, cur) AS total FROM bw)
SELECT prev, cur, next, CASE WHEN total > 0 THEN w / total WHEN rank = 1 THEN 1.0 ELSE 0.0 END AS prob
FROM t"""

WALK_VISIT_COUNTS_SQL = f"""
WITH d AS ({DEEPWALK_WALKS_SQL}),
v AS (SELECT node, count(*) AS visits FROM (SELECT unnest(path) AS node FROM d) x GROUP BY node),
t AS (SELECT sum(visits) AS total FROM v)
SELECT (row_number() OVER (ORDER BY visits DESC, node))::INT AS rank, node, visits, visits / t.total AS share
FROM v, t ORDER BY visits DESC, node LIMIT 20"""

TRANSITION_MODEL_SQL = f"""
WITH a AS ({NODE_TRANSITIONS_SQL}), b AS ({EDGE_TRANSITIONS_SQL})
SELECT NULL::BIGINT AS prev, src AS cur, dst AS next, prob FROM a
UNION ALL SELECT prev, cur, next, prob FROM b"""

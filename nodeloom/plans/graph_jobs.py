"""Jobs over the edge sources. Each takes a session and the folder holding the tables
(``<name>.parquet``) and returns the result as a DataFrame. Jobs that publish a table
write it under ``nodeloom.session.output_dir`` (replacing earlier output) and return the
written table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from nodeloom.operators import adjacency, edges as edge_ops, skew, stats
from nodeloom.session import output_dir, read_table, table_path, write_table
from nodeloom.sources import edge_log, edge_text, orders

SNAPSHOT_CUTOFF = "2026-03-01 00:00:00"


def edge_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_log.load_edge_log(spark, table_path(tables_dir, "graph_edges"))


def prepared_edge_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_ops.prepare_graph(edge_log_table(spark, tables_dir))


def shared_prepared_edge_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared graph written once to the shared checkpoint folder, for jobs that
    read it more than once (each read would otherwise redo the aggregation over the
    whole log)."""
    return skew.materialize(prepared_edge_log(spark, tables_dir))


def edge_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_lines")


def run_read_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse landed edge lines into the typed edge table; bad lines go to a quarantine
    table with their reason."""
    out = output_dir(spark, "read_edge_list")
    return edge_text.write_edge_list(edge_lines_table(spark, tables_dir),
                                     os.path.join(out, "edges"), os.path.join(out, "quarantine"))


def run_edge_line_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per landed file and defect class, for source-quality monitoring."""
    return edge_text.edge_line_defects(edge_lines_table(spark, tables_dir))


def run_prepare_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the edge log (invalid rows quarantined) and write the prepared graph."""
    out = output_dir(spark, "prepare_graph")
    log = edge_log_table(spark, tables_dir)
    write_table(edge_log.quarantine_invalid_edges(log), os.path.join(out, "quarantine"))
    return write_table(edge_ops.prepare_graph(log), os.path.join(out, "graph"))


def run_drop_self_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_ops.drop_self_loops(edge_log_table(spark, tables_dir))


def run_canonical_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_ops.canonical_edges(edge_log_table(spark, tables_dir))


def run_merge_parallel_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_ops.merge_parallel_edges(edge_log_table(spark, tables_dir))


def run_symmetrize_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_ops.symmetrize_edges(edge_log_table(spark, tables_dir))


def run_quarantine_invalid_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_log.quarantine_invalid_edges(edge_log_table(spark, tables_dir))


def run_log_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_ops.log_weights(prepared_edge_log(spark, tables_dir))


def run_cap_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adjacency.cap_degree(prepared_edge_log(spark, tables_dir))


def run_adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adjacency.adjacency_lists(prepared_edge_log(spark, tables_dir))


def run_edge_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adjacency.edge_triplets(shared_prepared_edge_log(spark, tables_dir))


def run_one_way_after_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    capped = skew.materialize(adjacency.cap_degree(prepared_edge_log(spark, tables_dir)))
    return adjacency.one_way_after_cap(capped)


def run_cap_tie_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adjacency.cap_tie_nodes(shared_prepared_edge_log(spark, tables_dir))


def run_transition_state_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    capped = skew.materialize(adjacency.cap_degree(prepared_edge_log(spark, tables_dir)))
    return adjacency.transition_state_size(capped)


def run_capped_weight_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each node's prepared weight survives the degree cap of 30."""
    return adjacency.capped_weight_share(prepared_edge_log(spark, tables_dir))


def run_merge_edge_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One prepared graph from good landed lines and valid edge-log rows."""
    good, _ = edge_text.read_edge_list(edge_lines_table(spark, tables_dir))
    log = edge_log_table(spark, tables_dir)
    both = good.select("src", "dst", "weight").unionByName(log.select("src", "dst", "weight"))
    return edge_ops.prepare_graph(both)


def run_graph_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared graph of rows observed before the snapshot cutoff."""
    return edge_ops.graph_as_of(edge_log_table(spark, tables_dir), SNAPSHOT_CUTOFF)


def run_part_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared co-order graph of parts."""
    return edge_ops.prepare_graph(orders.co_order_edges(read_table(spark, tables_dir, "lineitem")))


def run_supply_graph_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared bipartite part-supplier graph (hub-heavy)."""
    return edge_ops.prepare_graph(orders.supply_edges(read_table(spark, tables_dir, "lineitem")))


def run_graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.graph_profile(edge_log_table(spark, tables_dir))


def run_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.degree_distribution(prepared_edge_log(spark, tables_dir))


def run_top_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_hubs(prepared_edge_log(spark, tables_dir))


def run_node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.node_activity(edge_log_table(spark, tables_dir))


def run_daily_edge_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.daily_edge_activity(edge_log_table(spark, tables_dir))


def run_approx_node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_node_count(edge_log_table(spark, tables_dir))


def run_approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_degree_quantiles(prepared_edge_log(spark, tables_dir))


def run_heavy_endpoint_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.heavy_endpoint_nodes(edge_log_table(spark, tables_dir))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names). Each constant
# states what one job returns; tests compare the jobs with them.

# A graph_edges row can enter the graph.
VALID_EDGE_SQL = ("dst IS NOT NULL AND (weight IS NULL OR (NOT isnan(weight) "
                  "AND NOT isinf(weight) AND weight >= 0))")


def prepared_graph_ctes(edges_sql: str) -> str:
    """CTEs ``v`` (valid non-loop rows), ``m`` (merged pairs) and ``p`` (prepared graph)
    over a relation with src, dst, weight."""
    return f"""
v AS (SELECT src, dst, coalesce(weight, 0.0) AS weight FROM ({edges_sql}) e
      WHERE {VALID_EDGE_SQL} AND src <> dst),
m AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, CAST(sum(CAST(weight AS DECIMAL(28,6))) AS DOUBLE) AS w, count(*) AS n
      FROM v GROUP BY 1, 2),
p AS (SELECT a AS src, b AS dst, w AS weight FROM m UNION ALL SELECT b, a, w FROM m)"""


EDGE_LOG_PREPARED_CTES = prepared_graph_ctes("SELECT src, dst, weight FROM graph_edges")

CAPPED_CTE = """
c AS (SELECT src, dst, weight, rank FROM (
        SELECT src, dst, weight,
               row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst) AS rank
        FROM p) r WHERE rank <= 30)"""

DROP_SELF_LOOPS_SQL = "SELECT src, dst, weight, observed_at FROM graph_edges WHERE src <> dst"

CANONICAL_EDGES_SQL = """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, weight, observed_at
FROM graph_edges WHERE dst IS NOT NULL"""

QUARANTINE_INVALID_EDGES_SQL = f"""
SELECT src, dst, weight, observed_at,
       CASE WHEN dst IS NULL THEN 'null_dst' WHEN isnan(weight) THEN 'nan_weight'
            WHEN isinf(weight) THEN 'infinite_weight' ELSE 'negative_weight' END AS reason
FROM graph_edges WHERE NOT ({VALID_EDGE_SQL})"""

MERGE_PARALLEL_EDGES_SQL = f"""
WITH {EDGE_LOG_PREPARED_CTES}
SELECT a AS src, b AS dst, w AS weight, n AS rows FROM m"""

SYMMETRIZE_EDGES_SQL = f"""
WITH {EDGE_LOG_PREPARED_CTES}
SELECT src, dst, weight FROM v UNION ALL SELECT dst, src, weight FROM v"""

PREPARED_GRAPH_SQL = f"WITH {EDGE_LOG_PREPARED_CTES} SELECT src, dst, weight FROM p"

LOG_WEIGHTS_SQL = f"WITH {EDGE_LOG_PREPARED_CTES} SELECT src, dst, ln(1 + weight) AS weight FROM p"

CAP_DEGREE_SQL = f"WITH {EDGE_LOG_PREPARED_CTES}, {CAPPED_CTE} SELECT src, dst, weight, rank::INT AS rank FROM c"

ADJACENCY_LISTS_SQL = f"""
WITH {EDGE_LOG_PREPARED_CTES}, {CAPPED_CTE}
SELECT src AS node, list(dst ORDER BY rank) AS neighbor_ids, list(weight ORDER BY rank) AS weights
FROM c GROUP BY src"""

EDGE_TRIPLETS_SQL = f"""
WITH {EDGE_LOG_PREPARED_CTES}, {CAPPED_CTE},
l AS (SELECT src AS node, list(dst ORDER BY rank) AS ids FROM c GROUP BY src)
SELECT p.src, p.dst, ls.ids AS src_neighbors, ld.ids AS dst_neighbors
FROM p JOIN l ls ON ls.node = p.src JOIN l ld ON ld.node = p.dst"""

CAPPED_WEIGHT_SHARE_SQL = f"""
WITH {EDGE_LOG_PREPARED_CTES}, {CAPPED_CTE},
t AS (SELECT src AS node, count(*) AS degree, sum(weight) AS weight FROM p GROUP BY src),
k AS (SELECT src AS node, count(*) AS kept, sum(weight) AS kept_weight FROM c GROUP BY src)
SELECT node, degree, kept, weight, kept_weight,
       CASE WHEN weight > 0 THEN kept_weight / weight END AS share
FROM t JOIN k USING (node)"""

ONE_WAY_AFTER_CAP_SQL = f"""
WITH {EDGE_LOG_PREPARED_CTES}, {CAPPED_CTE}
SELECT c.src, c.dst, c.weight FROM c
WHERE NOT EXISTS (SELECT 1 FROM c r WHERE r.src = c.dst AND r.dst = c.src)"""

CAP_TIE_NODES_SQL = f"""
WITH {EDGE_LOG_PREPARED_CTES},
r AS (SELECT src, dst, weight,
             row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst) AS rk,
             count(*) OVER (PARTITION BY src) AS deg FROM p),
b AS (SELECT src, max(weight) FILTER (WHERE rk = 30) AS w30,
             max(weight) FILTER (WHERE rk = 31) AS w31, max(deg) AS deg FROM r GROUP BY src)
SELECT b.src AS node, b.deg AS degree, b.w30 AS tie_weight,
       count(*) FILTER (WHERE r.weight = b.w30) AS tied,
       count(*) FILTER (WHERE r.weight = b.w30 AND r.rk <= 30) AS kept
FROM b JOIN r ON r.src = b.src WHERE b.w30 = b.w31 GROUP BY b.src, b.deg, b.w30"""

TRANSITION_STATE_SIZE_SQL = f"""
WITH {EDGE_LOG_PREPARED_CTES}, {CAPPED_CTE},
o AS (SELECT src AS cur, count(*) AS out_len FROM c GROUP BY src),
i AS (SELECT dst AS cur, count(*) AS in_edges FROM c GROUP BY dst)
SELECT o.cur, coalesce(i.in_edges, 0) AS in_edges, o.out_len::INT AS out_len,
       coalesce(i.in_edges, 0) * o.out_len AS states
FROM o LEFT JOIN i USING (cur)"""

GRAPH_AS_OF_SQL = "WITH " + prepared_graph_ctes(
    "SELECT src, dst, weight FROM graph_edges "
    "WHERE observed_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'") + " SELECT src, dst, weight FROM p"

PART_GRAPH_EDGES_SQL = "WITH " + prepared_graph_ctes("""
    SELECT a.l_partkey::BIGINT AS src, b.l_partkey::BIGINT AS dst, a.l_quantity::DOUBLE AS weight
    FROM lineitem a JOIN lineitem b
      ON a.l_orderkey = b.l_orderkey AND a.l_linenumber + 1 = b.l_linenumber
    WHERE a.l_quantity IS NOT NULL AND a.l_partkey IS NOT NULL AND b.l_partkey IS NOT NULL""") + \
    " SELECT src, dst, weight FROM p"

SUPPLY_GRAPH_PREPARE_SQL = "WITH " + prepared_graph_ctes("""
    SELECT 2 * l_partkey::BIGINT AS src, 2 * l_suppkey::BIGINT + 1 AS dst, l_quantity::DOUBLE AS weight
    FROM lineitem
    WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_quantity IS NOT NULL""") + \
    " SELECT src, dst, weight FROM p"

DEGREE_DISTRIBUTION_SQL = f"""
WITH {EDGE_LOG_PREPARED_CTES},
d AS (SELECT src, count(*) AS degree FROM p GROUP BY src)
SELECT degree, count(*) AS nodes FROM d GROUP BY degree"""

NODE_DEGREE_TOTALS_SQL = f"""
WITH {EDGE_LOG_PREPARED_CTES}
SELECT src AS node, count(*) AS degree, sum(weight) AS weighted_degree FROM p GROUP BY src"""

TOP_HUBS_SQL = f"""
WITH {EDGE_LOG_PREPARED_CTES},
d AS (SELECT src AS node, count(*) AS degree, sum(weight) AS weighted_degree FROM p GROUP BY src)
SELECT (row_number() OVER (ORDER BY weighted_degree DESC, node))::INT AS rank, node, degree,
       weighted_degree
FROM d ORDER BY weighted_degree DESC, node LIMIT 20"""

NODE_DEGREES_SQL = f"""
WITH {prepared_graph_ctes("SELECT src, dst, weight FROM graph_edges")},
d AS (SELECT src AS node, count(*) AS degree, sum(weight) AS weighted_degree FROM p GROUP BY src),
t AS (SELECT src, dst, observed_at FROM graph_edges WHERE {VALID_EDGE_SQL} AND src <> dst),
touch AS (SELECT src AS node, observed_at FROM t UNION ALL SELECT dst, observed_at FROM t)
SELECT d.node, d.degree, d.weighted_degree, count(*) AS rows,
       min(touch.observed_at) AS first_seen, max(touch.observed_at) AS last_seen
FROM d JOIN touch USING (node) GROUP BY d.node, d.degree, d.weighted_degree"""

DAILY_EDGE_ACTIVITY_SQL = f"""
SELECT CAST(timezone('UTC', observed_at) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE {VALID_EDGE_SQL}) AS valid_rows,
       count(DISTINCT src) FILTER (WHERE {VALID_EDGE_SQL}) AS sources,
       coalesce(sum(coalesce(weight, 0.0)) FILTER (WHERE {VALID_EDGE_SQL}), 0.0) AS weight
FROM graph_edges GROUP BY 1"""

HEAVY_ENDPOINT_NODES_SQL = f"""
WITH v AS (SELECT src, dst FROM graph_edges WHERE {VALID_EDGE_SQL}),
ends AS (SELECT src AS node FROM v UNION ALL SELECT dst FROM v WHERE dst <> src),
t AS (SELECT count(*) AS total FROM v)
SELECT node, count(*) / max(t.total) AS share FROM ends, t GROUP BY node
HAVING count(*) / max(t.total) >= 0.01"""

GRAPH_PROFILE_SQL = f"""
WITH {EDGE_LOG_PREPARED_CTES}, {CAPPED_CTE},
raw AS (SELECT count(*) AS raw_rows, count(*) FILTER (WHERE NOT ({VALID_EDGE_SQL})) AS invalid_rows,
               count(*) FILTER (WHERE {VALID_EDGE_SQL} AND src = dst) AS self_loops FROM graph_edges),
d AS (SELECT src, count(*) AS degree FROM p GROUP BY src),
shape AS (SELECT count(*) AS nodes, min(degree) AS min_degree,
                 quantile_disc(degree, 0.5) AS median_degree, max(degree) AS max_degree,
                 sum(degree) / 2 AS pairs FROM d),
r AS (SELECT src, weight, row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst) AS rk FROM p),
ties AS (SELECT count(*) AS tie_nodes FROM (
           SELECT src FROM r GROUP BY src
           HAVING max(weight) FILTER (WHERE rk = 30) = max(weight) FILTER (WHERE rk = 31)) x),
ow AS (SELECT count(*) AS one_way_edges FROM c
       WHERE NOT EXISTS (SELECT 1 FROM c r2 WHERE r2.src = c.dst AND r2.dst = c.src))
SELECT raw_rows, invalid_rows, self_loops, pairs::BIGINT AS pairs, nodes, min_degree,
       median_degree, max_degree, (SELECT count(*) FROM c) AS capped_edges, tie_nodes, one_way_edges
FROM raw, shape, ties, ow"""

# Landed edge lines: white space at the ends goes, then runs of spaces and tabs split fields.
EDGE_LINE_CLASSES_CTE = r"""
f AS (SELECT file_name, line_no, line, regexp_extract_all(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), '[^ \t]+') AS fs FROM edge_lines),
k AS (SELECT *, fs[1] AS f0, fs[2] AS f1, fs[3] AS f2, len(fs) AS n FROM f),
cls AS (SELECT file_name, line_no, line, f0, f1, f2, n,
  CASE WHEN n = 0 THEN 'blank'
       WHEN starts_with(f0, '#') THEN 'comment'
       WHEN n < 2 THEN 'too_few_fields'
       WHEN NOT (regexp_full_match(f0, '[+-]?[0-9]+') AND TRY_CAST(f0 AS BIGINT) IS NOT NULL
                 AND regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL)
            THEN 'bad_id'
       WHEN n >= 3 AND NOT coalesce(regexp_full_match(f2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND NOT isinf(TRY_CAST(f2 AS DOUBLE)) AND TRY_CAST(f2 AS DOUBLE) >= 0, false)
            THEN 'bad_weight'
       WHEN TRY_CAST(f0 AS BIGINT) = TRY_CAST(f1 AS BIGINT) THEN 'loop'
       ELSE 'ok' END AS class
  FROM k),
good AS (SELECT file_name, line_no, TRY_CAST(f0 AS BIGINT) AS src, TRY_CAST(f1 AS BIGINT) AS dst,
                coalesce(TRY_CAST(f2 AS DOUBLE), 1.0) AS weight
         FROM cls WHERE class IN ('loop', 'ok'))"""

READ_EDGE_LIST_SQL = f"WITH {EDGE_LINE_CLASSES_CTE} SELECT file_name, line_no, src, dst, weight FROM good"

EDGE_LINE_DEFECTS_SQL = f"""
WITH {EDGE_LINE_CLASSES_CTE}
SELECT file_name, class, count(*) AS lines FROM cls GROUP BY file_name, class"""

MERGE_EDGE_SOURCES_SQL = f"WITH {EDGE_LINE_CLASSES_CTE}, " + prepared_graph_ctes(
    "SELECT src, dst, weight FROM good UNION ALL SELECT src, dst, weight FROM graph_edges") + \
    " SELECT src, dst, weight FROM p"

"""Jobs over saved node vectors, probe vectors and the shared embedding table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodeloom.operators import similarity
from nodeloom.session import output_dir, read_table
from nodeloom.sources import vectors as vsrc
from nodeloom.sources.sinks import write_embeddings, write_index

INDEX_K = 20
PROBE_INDEX_K = 10
PAIR_THRESHOLD = 0.95


def saved(spark: SparkSession, tables_dir: str, keep_null: bool = True) -> DataFrame:
    return vsrc.saved_vectors(read_table(spark, tables_dir, "node_vectors"), keep_null)


def probes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vsrc.probe_vectors(read_table(spark, tables_dir, "probe_vectors"))


def run_write_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved vectors exported as ``word, ARRAY<DOUBLE>`` (unnormalised)."""
    out = output_dir(spark, "write_embeddings")
    return write_embeddings(saved(spark, tables_dir), os.path.join(out, "vectors"))


def run_l2_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.l2_normalize(saved(spark, tables_dir))


def run_vector_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vsrc.vector_quality_report(read_table(spark, tables_dir, "node_vectors"))


def run_duplicate_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.duplicate_vector_groups(saved(spark, tables_dir, keep_null=False))


def run_cosine_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.cosine_scores(probes(spark, tables_dir), saved(spark, tables_dir, keep_null=False))


def nearest_query_vector(dim: int = 32) -> list[float]:
    """The fixed query of the nearest-vector report: component i equals i, from 1."""
    return [float(i) for i in range(1, dim + 1)]


def run_nearest_to_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.nearest_to_vector(saved(spark, tables_dir, keep_null=False),
                                        nearest_query_vector(), INDEX_K)


def run_similarity_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved words (queries) against probe vectors (candidates), top 10."""
    q = saved(spark, tables_dir).select(F.col("word").alias("id"), "vector")
    c = probes(spark, tables_dir).select(F.col("probe_id").alias("id"), "vector")
    return similarity.topk_index(q, c, PROBE_INDEX_K)


def run_reindex_saved_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top-20 self-index of the saved vectors, written as a table."""
    idx = similarity.self_index(saved(spark, tables_dir, keep_null=False), INDEX_K)
    return write_index(idx, os.path.join(output_dir(spark, "reindex_saved_vectors"), "index"))


def probe_lookup(spark: SparkSession, probe_df: DataFrame, tables_dir: str) -> DataFrame:
    q = probe_df.select(F.col("probe_id").alias("id"), "vector")
    c = saved(spark, tables_dir, keep_null=False).select(F.col("word").alias("id"), "vector")
    return similarity.topk_index(q, c, INDEX_K)


def run_probe_lookup_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-20 saved vectors per probe, excluding a word equal to the probe id."""
    idx = probe_lookup(spark, probes(spark, tables_dir), tables_dir)
    return write_index(idx, os.path.join(output_dir(spark, "probe_lookup_index"), "index"))


def run_mutual_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    idx = similarity.self_index(saved(spark, tables_dir, keep_null=False), INDEX_K)
    return similarity.mutual_neighbours(idx)


def run_similar_pairs_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.similar_pairs_above(saved(spark, tables_dir, keep_null=False), PAIR_THRESHOLD)


def run_approx_similarity_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.approx_similarity_index(saved(spark, tables_dir, keep_null=False), INDEX_K)


def run_embeddings_self_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact top-20 self-index of the shared embedding table (ids stay integers)."""
    emb = read_table(spark, tables_dir, "embeddings")
    v = emb.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    return similarity.self_index(v, INDEX_K, id_col="id")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB). Scores are ordered after rounding to 12 decimals, as the jobs
# do, so that equal vectors tie exactly and ties fall to the id.

SAVED_VECTORS_CTE = """
sv AS (SELECT DISTINCT word,
         CASE WHEN vector IS NULL THEN NULL
              WHEN vector.type = 1 THEN vector.values
              ELSE list_transform(range(vector.size),
                     lambda i: coalesce(vector.values[list_position(vector.indices, i)], 0.0)) END
         AS vector, vector AS raw FROM node_vectors),
v AS (SELECT word, vector FROM sv WHERE vector IS NOT NULL),
pv AS (SELECT probe_id, vector::DOUBLE[] AS vector FROM probe_vectors)"""


def cosine_sql(a: str, b: str) -> str:
    """Cosine of two DOUBLE[] expressions, 0 when either is all zeros."""
    return (f"(CASE WHEN list_dot_product({a}, {a}) = 0 OR list_dot_product({b}, {b}) = 0 THEN 0.0 "
            f"ELSE greatest(-1.0, least(1.0, list_dot_product({a}, {b}) / "
            f"(sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b}))))) END)")


def topk_sql(pairs_sql: str, k: int, queries_sql: str, id_type: str) -> str:
    """Lists of the best ``k`` per query from ``pairs_sql`` (id, sid, score); queries
    without pairs get empty lists."""
    return f"""
r AS (SELECT id, sid, score,
             row_number() OVER (PARTITION BY id ORDER BY round(score, 12) DESC, sid) AS rk
      FROM ({pairs_sql}) s QUALIFY rk <= {k}),
l AS (SELECT id, list(sid ORDER BY rk) AS sim_id, list(score ORDER BY rk) AS sim_score FROM r GROUP BY id)
SELECT q.id, coalesce(l.sim_id, []::{id_type}[]) AS sim_id, coalesce(l.sim_score, []::DOUBLE[]) AS sim_score
FROM ({queries_sql}) q LEFT JOIN l ON l.id = q.id"""


WRITE_EMBEDDINGS_SQL = f"WITH {SAVED_VECTORS_CTE} SELECT word, vector FROM sv"

L2_NORMALIZE_SQL = f"""
WITH {SAVED_VECTORS_CTE}
SELECT word, CASE WHEN vector IS NULL THEN NULL
                  WHEN list_dot_product(vector, vector) = 0 THEN list_transform(vector, lambda x: 0.0)
                  ELSE list_transform(vector, lambda x: x / sqrt(list_dot_product(vector, vector))) END
       AS vector
FROM sv"""

VECTOR_QUALITY_REPORT_SQL = f"""
WITH {SAVED_VECTORS_CTE},
c AS (SELECT word, count(*) AS copies FROM node_vectors GROUP BY word)
SELECT sv.word,
       CASE WHEN raw IS NULL THEN 'null' WHEN raw.type = 1 THEN 'dense' ELSE 'sparse' END AS form,
       len(vector)::INT AS dim,
       len(list_filter(vector, lambda x: x <> 0))::INT AS nonzeros,
       sqrt(list_dot_product(vector, vector)) AS norm,
       c.copies, regexp_full_match(sv.word, '[0-9]+') AS plain_id
FROM sv JOIN c USING (word)"""

DUPLICATE_VECTOR_GROUPS_SQL = f"""
WITH {SAVED_VECTORS_CTE}
SELECT list(word ORDER BY word) AS words, count(*)::INT AS n FROM v GROUP BY vector HAVING count(*) >= 2"""

COSINE_SCORES_SQL = f"""
WITH {SAVED_VECTORS_CTE}
SELECT pv.probe_id, v.word, {cosine_sql('pv.vector', 'v.vector')} AS score
FROM pv JOIN v ON true WHERE pv.vector IS NOT NULL"""

NEAREST_TO_VECTOR_SQL = f"""
WITH {SAVED_VECTORS_CTE},
s AS (SELECT word, {cosine_sql('vector', 'list_transform(range(1, 33), lambda i: i::DOUBLE)')} AS score FROM v)
SELECT (row_number() OVER (ORDER BY round(score, 12) DESC, word))::INT AS rank, word, score
FROM s ORDER BY round(score, 12) DESC, word LIMIT 20"""

SIMILARITY_INDEX_SQL = f"""
WITH {SAVED_VECTORS_CTE}, {topk_sql(
    "SELECT sv.word AS id, pv.probe_id AS sid, " + cosine_sql('sv.vector', 'pv.vector') + " AS score "
    "FROM sv JOIN pv ON sv.word <> pv.probe_id WHERE sv.vector IS NOT NULL AND pv.vector IS NOT NULL",
    10, "SELECT word AS id FROM sv", "VARCHAR")}"""

REINDEX_SAVED_VECTORS_SQL = f"""
WITH {SAVED_VECTORS_CTE}, {topk_sql(
    "SELECT a.word AS id, b.word AS sid, " + cosine_sql('a.vector', 'b.vector') + " AS score "
    "FROM v a JOIN v b ON a.word <> b.word", 20, "SELECT word AS id FROM v", "VARCHAR")}"""

# The same index after probe vectors have replaced, added and (where null) removed words.
REFRESHED_INDEX_SQL = f"""
WITH {SAVED_VECTORS_CTE},
u AS (SELECT word, vector FROM v WHERE word NOT IN (SELECT probe_id FROM pv)
      UNION ALL SELECT probe_id, vector FROM pv WHERE vector IS NOT NULL), {topk_sql(
    "SELECT a.word AS id, b.word AS sid, " + cosine_sql('a.vector', 'b.vector') + " AS score "
    "FROM u a JOIN u b ON a.word <> b.word", 20, "SELECT word AS id FROM u", "VARCHAR")}"""

PROBE_LOOKUP_INDEX_SQL = f"""
WITH {SAVED_VECTORS_CTE}, {topk_sql(
    "SELECT pv.probe_id AS id, v.word AS sid, " + cosine_sql('pv.vector', 'v.vector') + " AS score "
    "FROM pv JOIN v ON pv.probe_id <> v.word WHERE pv.vector IS NOT NULL",
    20, "SELECT probe_id AS id FROM pv", "VARCHAR")}"""

MUTUAL_NEIGHBOURS_SQL = f"""
WITH idx AS ({REINDEX_SAVED_VECTORS_SQL}),
e AS (SELECT id AS a, unnest(sim_id) AS b, unnest(sim_score) AS score FROM idx)
SELECT e.a, e.b, e.score FROM e JOIN e r ON r.a = e.b AND r.b = e.a WHERE e.a < e.b"""

SIMILAR_PAIRS_ABOVE_SQL = f"""
WITH {SAVED_VECTORS_CTE},
nz AS (SELECT word, vector FROM v WHERE list_dot_product(vector, vector) > 0),
s AS (SELECT a.word AS a, b.word AS b, {cosine_sql('a.vector', 'b.vector')} AS score
      FROM nz a JOIN nz b ON a.word < b.word)
SELECT a, b, score FROM s WHERE round(score, 12) >= 0.95"""

EMBEDDINGS_SELF_INDEX_SQL = f"""
WITH e AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings WHERE embedding IS NOT NULL),
{topk_sql("SELECT a.id, b.id AS sid, " + cosine_sql('a.vector', 'b.vector') + " AS score "
          "FROM e a JOIN e b ON a.id <> b.id", 20, "SELECT id FROM e", "BIGINT")}"""

"""Cosine similarity: scores, exact top-k joins, threshold joins and an approximate
(k-means cells) index.

Exact top-k is quadratic by nature. Instead of collecting the candidates to the driver,
queries are hashed into blocks of a few thousand vectors. Each task holds one block and
its best ``k`` so far, and candidates, written once, pass by a batch at a time (``nodeloom.operators.vector_blocks``),
so memory is bounded, and neither copies nor per-pair rows are shuffled. A window then merges the lists of the few
parts that candidates are cut into. Ties are broken by id (ascending), and scores are compared after
rounding to 12 decimals so that floating-point noise cannot reorder equal scores.

Score = cosine of the two vectors, 0 when either is all zeros, clipped to [-1, 1].
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from nodeloom.functions.columns import dot, l2_norm
from nodeloom.operators.skew import materialize
from nodeloom.operators.vector_blocks import (FEW_SEARCHES, LEAST_QUERIES, QUERIES_AT_ONCE, SCORE_DECIMALS, best_across,
                                              best_pairs, block_of, count_blocks, cross_tasks, packed_candidates,
                                              packed_queries, pairs_from, together)

DEFAULT_BLOCK_ROWS = 262_144
# Candidates are not held, so their parts may be larger. Fewer parts leave fewer lists to merge.
PASSING_BLOCKS = 8
# Each task of a search reads a part of the candidates; parts of this size fit in its memory.
PART_BYTES = 128 * 1024 * 1024


def l2_normalize(vectors: DataFrame, vector: str = "vector") -> DataFrame:
    """Scale each vector to unit Euclidean length; all-zero stays all-zero, null stays
    null. The norm is computed once per row (outside the per-element lambda)."""
    v = F.col(vector)
    norm = l2_norm(v)
    scaled = F.zip_with(v, F.array_repeat(norm, F.size(v)),
                        lambda x, n: F.when(n > F.lit(0.0), x / n).otherwise(F.lit(0.0)))
    return vectors.withColumn(vector, F.when(v.isNull(), F.lit(None)).otherwise(scaled))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two double arrays in Spark SQL, 0 when either is all zeros."""
    denom = l2_norm(a) * l2_norm(b)
    raw = F.when(denom > F.lit(0.0), dot(a, b) / denom).otherwise(F.lit(0.0))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))


def _matrix(series: pd.Series) -> np.ndarray:
    rows = list(series)
    if not rows:
        return np.zeros((0, 0))
    dims = {len(r) for r in rows}
    if len(dims) != 1:
        raise ValueError(f"vectors of different lengths: {sorted(dims)}")
    return np.asarray(np.stack([np.asarray(r, dtype=np.float64) for r in rows]), dtype=np.float64)


def _unit_rows(m: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(m, axis=1)
    safe = np.where(norms > 0, norms, 1.0)
    return np.where(norms[:, None] > 0, m / safe[:, None], 0.0)


def topk_pairs(queries: DataFrame, candidates: DataFrame, k: int, exclude_same_id: bool = True,
               block_rows: int = DEFAULT_BLOCK_ROWS, qid: str = "qid", qvec: str = "qvec",
               cid: str = "cid", cvec: str = "cvec", barred: DataFrame | None = None) -> DataFrame:
    """Exact top-k join as rows ``qid, rank, cid, score`` (rank from 1).

    Queries and candidates with a null vector take no part; a candidate whose id equals
    the query's id is left out when ``exclude_same_id``. ``barred`` may list pairs ``qid, cid``
    to leave out, any number for a query; each pair is sent only to the task that scores it. Ids
    must be unique then.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    q = queries.select(F.col(qid).alias("qid"), F.col(qvec).alias("qvec")).where(F.col("qvec").isNotNull())
    c = candidates.select(F.col(cid).alias("cid"), F.col(cvec).alias("cvec")).where(F.col("cvec").isNotNull())
    pairs = q.sparkSession.createDataFrame([], "qid string, cid string") if barred is None else barred
    pairs = pairs.select(F.col("qid").cast(q.schema["qid"].dataType), F.col("cid").cast(c.schema["cid"].dataType)).where(
        "qid is not null and cid is not null")
    size = c.agg(F.count("*").alias("rows"), F.sum(F.size("cvec")).alias("entries")).first()
    parts = max(1, math.ceil(size["rows"] / (PASSING_BLOCKS * block_rows)), math.ceil(8 * (size["entries"] or 0) / PART_BYTES))
    blocks = count_blocks(q.count(), min(block_rows, QUERIES_AT_ONCE), FEW_SEARCHES, LEAST_QUERIES)
    best = best_across(packed_queries(q.withColumnRenamed("qvec", "vector"), blocks, pairs, exclude_same_id),
                       materialize(packed_candidates(c.withColumnRenamed("cvec", "vector"), parts)), k)
    w = Window.partitionBy("qid").orderBy(F.desc(F.round("score", SCORE_DECIMALS)), F.asc("cid"))
    return (best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("qid", F.col("rank").cast("int").alias("rank"), "cid", "score"))


def topk_index(queries: DataFrame, candidates: DataFrame, k: int, exclude_same_id: bool = True,
               block_rows: int = DEFAULT_BLOCK_ROWS, qid: str = "id", qvec: str = "vector",
               cid: str = "id", cvec: str = "vector", barred: DataFrame | None = None) -> DataFrame:
    """One row per query: ``id, sim_id, sim_score``, best first. Queries with a null
    vector or no candidate get empty lists. ``barred``: pairs to leave out, see ``topk_pairs``."""
    pairs = topk_pairs(queries, candidates, k, exclude_same_id, block_rows, qid, qvec, cid, cvec, barred)
    lists = (pairs.groupBy("qid")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "cid", "score"))).alias("_l")))
    ctype = candidates.schema[cid].dataType
    all_q = queries.select(F.col(qid).alias("qid")).dropDuplicates(["qid"])
    joined = all_q.join(lists, "qid", "left")
    empty_ids = F.array().cast(ArrayType(ctype))
    empty_scores = F.array().cast("array<double>")
    return joined.select(
        F.col("qid").alias("id"),
        F.coalesce(F.transform("_l", lambda e: e["cid"]), empty_ids).alias("sim_id"),
        F.coalesce(F.transform("_l", lambda e: e["score"]), empty_scores).alias("sim_score"))


def self_index(vectors: DataFrame, k: int, id_col: str = "word", vector: str = "vector",
               block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every vector against all others, never listing itself (by id). Rows with a null
    vector take no part."""
    v = (vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vector"))
         .where(F.col("vector").isNotNull()))
    v = materialize(v)
    return topk_index(v, v, k, True, block_rows)


def cosine_scores(queries: DataFrame, candidates: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                  qid: str = "probe_id", qvec: str = "vector", cid: str = "word",
                  cvec: str = "vector") -> DataFrame:
    """Cosine of every query against every candidate (nulls take no part):
    ``<qid>, <cid>, score``. The output is the full product by definition."""
    q = queries.select(F.col(qid).alias("qid"), F.col(qvec).alias("qvec")).where(F.col("qvec").isNotNull())
    c = candidates.select(F.col(cid).alias("cid"), F.col(cvec).alias("cvec")).where(F.col("cvec").isNotNull())
    rows = cross_tasks(q.withColumnRenamed("qvec", "vector"), c.withColumnRenamed("cvec", "vector"),
                       count_blocks(q.count(), block_rows), count_blocks(c.count(), block_rows))
    return pairs_from(rows, None).select(F.col("qid").alias(qid), F.col("cid").alias(cid), "score")


def similar_pairs_above(vectors: DataFrame, threshold: float, id_col: str = "word",
                        vector: str = "vector", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Unordered pairs ``a < b`` of distinct ids whose cosine is at least ``threshold``.
    Null and all-zero vectors take no part. Exact: every two blocks are scored in NumPy
    and only pairs over the threshold leave the task."""
    v = (vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vec"))
         .where(F.col("vec").isNotNull())
         .where(F.exists("vec", lambda x: x != F.lit(0.0))))
    v = materialize(v)
    blocks = count_blocks(v.count(), block_rows)
    v = v.withColumn("own", block_of("id", blocks))
    # Every two blocks meet once: the lower one is held, the upper one passes by.
    lower = v.withColumn("upper", F.explode(F.sequence("own", F.lit(blocks - 1)))).withColumnsRenamed({"own": "lower"})
    upper = v.withColumn("lower", F.explode(F.sequence(F.lit(0), "own"))).withColumnsRenamed({"own": "upper"})
    task = (F.expr("int(upper * (upper + 1) / 2)") + F.col("lower")).alias("task")
    rows = together(lower.select(task, F.col("id").alias("qid"), F.col("vec").alias("vector")),
                    upper.select(task, F.col("id").alias("cid"), F.col("vec").alias("vector")))
    rows = rows.repartitionById(blocks * (blocks + 1) // 2, F.col("task").cast("int")).sortWithinPartitions("task", "side")
    # Within a block, each pair meets twice.
    within = F.col("task").isin([n * (n + 3) // 2 for n in range(blocks)])
    found = pairs_from(rows, threshold).where(~within | (F.col("qid") < F.col("cid")))
    return found.select(F.least("qid", "cid").alias("a"), F.greatest("qid", "cid").alias("b"), "score")


def nearest_to_vector(vectors: DataFrame, query: list[float], num: int,
                      exclude_id: str | None = None, id_col: str = "word",
                      vector: str = "vector") -> DataFrame:
    """The ``num`` best vectors for one query vector: ``rank, <id>, score``, ordered by
    score descending then id. A global top-N (``TakeOrderedAndProject``) keeps only
    ``num`` rows per partition."""
    if num <= 0:
        raise ValueError("num must be positive")
    qv = F.array(*[F.lit(float(x)) for x in query])
    v = vectors.where(F.col(vector).isNotNull())
    if exclude_id is not None:
        v = v.where(F.col(id_col) != F.lit(exclude_id))
    dims = v.select(F.size(vector).alias("d")).distinct().where(F.col("d") != len(query)).limit(1).collect()
    if dims:
        raise ValueError(f"vectors of different lengths: {dims[0]['d']} and {len(query)}")
    scored = v.select(F.col(id_col), cosine(F.col(vector), qv).alias("score"))
    top = scored.orderBy(F.desc(F.round("score", SCORE_DECIMALS)), F.asc(id_col)).limit(num)
    w = Window.orderBy(F.desc(F.round("score", SCORE_DECIMALS)), F.asc(id_col))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), id_col, "score")


def duplicate_vector_groups(vectors: DataFrame, id_col: str = "word",
                            vector: str = "vector") -> DataFrame:
    """Groups of two or more ids whose vectors are equal in every component:
    ``words`` (sorted) and ``n``. Grouping normalises -0.0 to 0.0."""
    return (vectors.where(F.col(vector).isNotNull())
            .groupBy(F.col(vector))
            .agg(F.array_sort(F.collect_set(F.col(id_col))).alias("words"))
            .select("words", F.size("words").cast("int").alias("n"))
            .where(F.col("n") >= 2))


def mutual_neighbours(index: DataFrame) -> DataFrame:
    """Pairs ``a < b`` where each is in the other's list, with their cosine."""
    pairs = index.select("id", F.inline(F.arrays_zip(F.col("sim_id").alias("other"), F.col("sim_score").alias("score"))))
    # Both entries of a pair meet, so the index is read once.
    pairs = pairs.groupBy(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).agg(
        F.max(F.when(F.col("id") < F.col("other"), F.col("score"))).alias("score"),
        F.max(F.when(F.col("id") > F.col("other"), F.col("score"))).alias("back"))
    return pairs.where("score is not null and back is not null").select("a", "b", "score")


# ---------------------------------------------------------------------------------
# Approximate index: an inverted-file index over k-means cells (Spark MLlib KMeans).


def _cells_of(vectors: DataFrame, centers: np.ndarray, probes: int) -> DataFrame:
    """Add ``cells``: the ``probes`` centroids with the highest cosine to each vector,
    best first. Centroids are a small fixed-size matrix shipped with the function."""
    unit_centers = _unit_rows(centers)
    n_probe = min(probes, len(centers))

    @F.pandas_udf(ArrayType(LongType()))
    def nearest_cells(vecs: pd.Series) -> pd.Series:
        if len(vecs) == 0:
            return pd.Series([], dtype=object)
        m = _matrix(vecs)
        if m.shape[1] != unit_centers.shape[1]:
            raise ValueError(f"vectors of different lengths: {m.shape[1]} and {unit_centers.shape[1]}")
        sims = _unit_rows(m) @ unit_centers.T
        best = np.argsort(-sims, axis=1, kind="stable")[:, :n_probe]
        return pd.Series(list(best.astype(np.int64)))

    return vectors.withColumn("cells", nearest_cells("vec"))


def approx_similarity_index(vectors: DataFrame, k: int, id_col: str = "word",
                            vector: str = "vector", cells: int | None = None, probes: int = 12,
                            copies: int = 2, max_iter: int = 10, seed: int = 7,
                            block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Approximate top-k self-index.

    Vectors are clustered on the unit sphere with MLlib's k-means into ``cells``
    centroids (about the square root of the row count). Each vector is stored in its
    ``copies`` nearest cells (so a neighbour just across a cell border is still found)
    and searched in its ``probes`` nearest cells; true cosines are ranked there. Work is
    about ``n * probes * copies * n / cells`` instead of ``n^2``, and a cell that
    holds many vectors (copies, zero vectors, a dense region) is split into bounded block
    pairs as in the exact join, so no task holds more than two blocks. The centroid
    matrix is the only thing shipped from the driver; it grows with the square root of
    the row count.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    if k <= 0:
        raise ValueError("k must be positive")
    v = (vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vec"))
         .where(F.col("vec").isNotNull()))
    idt = v.schema["id"].dataType
    n = v.count()
    empty_ids = F.array().cast(ArrayType(idt))
    if n == 0:
        return v.select("id", empty_ids.alias("sim_id"), F.array().cast("array<double>").alias("sim_score"))
    n_cells = cells or max(1, int(round(math.sqrt(n))))
    unit = similarity_units(v)
    model = KMeans(k=n_cells, maxIter=max_iter, seed=seed, featuresCol="_features").fit(
        unit.select(array_to_vector("unit").alias("_features")))
    centers = np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    placed = _cells_of(v, centers, max(probes, copies))
    stored = placed.select(F.explode(F.slice("cells", 1, copies)).alias("cell"),
                           F.col("id").alias("cid"), F.col("vec").alias("cvec"))
    placed = placed.withColumn("cells", F.slice("cells", 1, probes))
    probing = placed.select(F.explode("cells").alias("cell"), F.col("id").alias("qid"), F.col("vec").alias("qvec"))
    sizes_c = stored.groupBy("cell").agg(F.count(F.lit(1)).alias("_nc"))
    sizes_q = probing.groupBy("cell").agg(F.count(F.lit(1)).alias("_nq"))
    blocks = (sizes_c.join(sizes_q, "cell")
              .select("cell",
                      F.greatest(F.lit(1), F.ceil(F.col("_nc") / F.lit(float(block_rows)))).cast("int").alias("_bc"),
                      F.greatest(F.lit(1), F.ceil(F.col("_nq") / F.lit(float(block_rows)))).cast("int").alias("_bq")))
    blocks = F.broadcast(blocks)
    task = F.shiftleft("cell", 32) + F.shiftleft(F.col("qb").cast("long"), 16) + F.col("cb")
    q = (probing.join(blocks, "cell")
         .withColumn("qb", F.pmod(F.xxhash64("qid"), F.col("_bq")).cast("int"))
         .withColumn("cb", F.explode(F.sequence(F.lit(0), F.col("_bc") - 1)))
         .select(task.alias("task"), "qid", F.col("qvec").alias("vector")))
    c = (stored.join(blocks, "cell")
         .withColumn("cb", F.pmod(F.xxhash64("cid"), F.col("_bc")).cast("int"))
         .withColumn("qb", F.explode(F.sequence(F.lit(0), F.col("_bq") - 1)))
         .select(task.alias("task"), "cid", F.col("cvec").alias("vector")))
    per = best_pairs(together(q, c).repartition("task").sortWithinPartitions("task", "side", "cid"), k)
    w = Window.partitionBy("qid").orderBy(F.desc(F.round("score", SCORE_DECIMALS)), F.asc("cid"))
    ranked = (per.dropDuplicates(["qid", "cid"])
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    lists = (ranked.groupBy("qid")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "cid", "score"))).alias("_l")))
    all_q = v.select(F.col("id").alias("qid"))
    return (all_q.join(lists, "qid", "left")
            .select(F.col("qid").alias("id"),
                    F.coalesce(F.transform("_l", lambda e: e["cid"]), empty_ids).alias("sim_id"),
                    F.coalesce(F.transform("_l", lambda e: e["score"]), F.array().cast("array<double>")).alias("sim_score")))


def similarity_units(v: DataFrame) -> DataFrame:
    """``unit``: each vector scaled to length 1 (zero vectors stay zero), so that
    Euclidean k-means groups by direction."""
    return l2_normalize(v.select(F.col("vec").alias("unit")), "unit")

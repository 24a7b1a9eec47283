"""Vectors that meet block by block: memory and copies stay bounded, and results stay exact."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from nodeloom.operators import similarity, vector_blocks


def test_best_matches_equal_a_full_sort():
    draw = np.random.default_rng(3)
    m = draw.integers(-2, 3, (700, 3)).astype(float)  # many equal directions and some zero vectors
    m = vector_blocks.matrix(pa.array(m.tolist()))
    best = vector_blocks.BestMatches(m, 20)
    for start in range(0, 700, 90):
        own = np.arange(start, min(start + 90, 700))
        best.add(m[own], (own, own - start))
    keys = np.round(m @ m.T, 12)
    np.fill_diagonal(keys, -np.inf)
    assert (best.places == np.argsort(-keys, axis=1, kind="stable")[:, :20]).all()


def test_scores_leave_a_task_in_small_batches():
    """A block of 3,000 probes and 3,000 words has nine million scores; few of them are in memory at a time."""
    rows = np.eye(4)[np.arange(3000) % 4].tolist()
    ids = pa.array([str(i) for i in range(3000)])
    none = pa.nulls(3000, pa.string())

    def batch(side, qid, cid):
        return pa.record_batch([pa.array([0] * 3000), pa.array([side] * 3000), qid, cid, pa.array(rows)], ["task", "side", "qid", "cid", "vector"])

    met = iter([batch(vector_blocks.HELD, ids, none), batch(vector_blocks.PASSING, none, ids)])
    sizes = [len(b) for b in vector_blocks.score_batches(met, None)]
    assert sum(sizes) == 9_000_000 and max(sizes) <= vector_blocks.ROWS_AT_ONCE


def test_copies_of_rows_grow_with_large_blocks_only(spark):
    vectors = spark.range(30_000).select(F.col("id"), F.array(F.col("id") % 7 + 1.0, F.lit(1.0)).alias("vector"))
    queries, candidates = (vectors.select(F.col("id").alias(name), "vector") for name in ("qid", "cid"))
    blocks = vector_blocks.count_blocks(10**6, similarity.DEFAULT_BLOCK_ROWS)
    parts = vector_blocks.count_blocks(10**6, similarity.PASSING_BLOCKS * similarity.DEFAULT_BLOCK_ROWS, few=2)
    assert vector_blocks.cross_tasks(queries, candidates, blocks, parts).count() <= 18 * 30_000


def test_mutual_neighbours_read_the_index_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(word):
        reads.add(1)
        return word

    rows = [("a", ["b", "c"], [0.9, 0.5]), ("b", ["a"], [0.9]), ("c", ["b"], [0.1]), ("d", [], [])]
    index = spark.createDataFrame(rows, "id string, sim_id array<string>, sim_score array<double>")
    found = similarity.mutual_neighbours(index.select(counted("id").alias("id"), "sim_id", "sim_score"))
    assert [tuple(r) for r in found.collect()] == [("a", "b", 0.9)]
    assert reads.value == 4


def test_search_copies_no_vectors_and_equals_brute_force(spark, capsys, monkeypatch):
    monkeypatch.setattr(similarity, "PART_BYTES", 8 * 3 * 400)  # three parts of candidates
    draw = np.random.default_rng(5)
    m = draw.integers(-2, 3, (1200, 3)).astype(float)
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(m.tolist())], "id long, vector array<double>")
    barred = [(i, int(j)) for i in range(0, 1200, 7) for j in draw.choice(1200, 300, replace=False)]
    pairs = similarity.topk_pairs(vectors, vectors, 9, qid="id", qvec="vector", cid="id", cvec="vector",
                                  barred=spark.createDataFrame(barred, "qid long, cid long"))
    unit = vector_blocks.matrix(pa.array(m.tolist()))
    keys = np.round(unit @ unit.T, 12)
    np.fill_diagonal(keys, -np.inf)
    keys[tuple(np.array(barred).T)] = -np.inf
    expected = np.argsort(-keys, axis=1, kind="stable")[:, :9]
    found = {(r.qid, r.rank): r.cid for r in pairs.collect()}
    assert found == {(i, rank + 1): int(j) for i, row in enumerate(expected) for rank, j in enumerate(row)}
    capsys.readouterr()
    pairs.explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan and "explode" not in plan

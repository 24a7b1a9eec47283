"""Similarity on small vectors with known answers, alias tables and weighted draws."""

import math

import numpy as np
import pytest

from nodeloom.operators import similarity
from nodeloom.sources import vectors as vsrc

TINY = [("a", [1.0, 0.0]), ("b", [3.0, 4.0]), ("c", [0.0, 2.0]), ("d", [-1.0, 0.0]),
        ("e", [2.0, 0.0]), ("z", [0.0, 0.0])]


def vec_df(spark, rows):
    return spark.createDataFrame(rows, "word string, vector array<double>")


def test_tiny_self_index(spark):
    idx = {r.id: (r.sim_id, r.sim_score) for r in similarity.self_index(vec_df(spark, TINY), 2).collect()}
    assert idx["a"][0] == ["e", "b"] and idx["a"][1] == pytest.approx([1.0, 0.6])
    assert idx["b"][0] == ["c", "a"] and idx["b"][1] == pytest.approx([0.8, 0.6])
    assert idx["c"][0] == ["b", "a"] and idx["c"][1] == pytest.approx([0.8, 0.0])
    assert idx["d"][0] == ["c", "z"] and idx["d"][1] == pytest.approx([0.0, 0.0])
    assert idx["e"][0] == ["a", "b"]
    assert idx["z"][0] == ["a", "b"] and idx["z"][1] == pytest.approx([0.0, 0.0])


def test_blocks_do_not_change_the_index(spark):
    rng = np.random.default_rng(3)
    rows = [(f"w{i:03d}", [float(x) for x in rng.normal(size=8)]) for i in range(300)]
    rows += [("copy", rows[0][1])]
    df = vec_df(spark, rows)
    one = {r.id: r.sim_id for r in similarity.self_index(df, 5, block_rows=10_000).collect()}
    many = {r.id: r.sim_id for r in similarity.self_index(df, 5, block_rows=37).collect()}
    assert one == many
    assert one["w000"][0] == "copy" and one["copy"][0] == "w000"


def test_no_candidates_gives_empty_lists(spark):
    q = vec_df(spark, [("q", [1.0, 2.0])]).withColumnRenamed("word", "id")
    c = vec_df(spark, [("q", [1.0, 2.0])]).withColumnRenamed("word", "id")
    row = similarity.topk_index(q, c, 3).first()
    assert row.id == "q" and row.sim_id == [] and row.sim_score == []


def test_dimension_mismatch_raises(spark):
    df = vec_df(spark, [("a", [1.0, 2.0]), ("b", [1.0, 2.0, 3.0])])
    with pytest.raises(Exception):
        similarity.self_index(df, 1).collect()


def test_l2_normalize_keeps_zero(spark):
    out = {r.word: r.vector for r in similarity.l2_normalize(vec_df(spark, TINY + [("n", None)])).collect()}
    assert out["z"] == [0.0, 0.0] and out["n"] is None
    assert math.isclose(sum(x * x for x in out["b"]), 1.0, abs_tol=1e-12)


def test_sparse_vectors_expand(spark):
    rows = [("s", (0, 4, [1, 3], [2.0, 5.0])), ("d", (1, None, None, [1.0, 2.0])), ("n", None)]
    df = spark.createDataFrame(rows, "word string, vector struct<type:tinyint,size:int,indices:array<int>,values:array<double>>")
    out = {r.word: r.vector for r in vsrc.saved_vectors(df).collect()}
    assert out == {"s": [0.0, 2.0, 0.0, 5.0], "d": [1.0, 2.0], "n": None}


def test_duplicate_groups_merge_sparse_and_dense(spark):
    rows = [("x", [0.0, 1.0]), ("y", [0.0, 1.0]), ("z", [-0.0, 1.0]), ("w", [1.0, 0.0])]
    groups = similarity.duplicate_vector_groups(vec_df(spark, rows)).collect()
    assert [(g.words, g.n) for g in groups] == [(["x", "y", "z"], 3)]


def test_similar_pairs_threshold(spark):
    df = vec_df(spark, [("a", [1.0, 0.0]), ("b", [2.0, 0.0]), ("c", [1.0, 1.0]), ("z", [0.0, 0.0])])
    pairs = {(r.a, r.b) for r in similarity.similar_pairs_above(df, 0.95).collect()}
    assert pairs == {("a", "b")}


def test_nearest_to_vector_order(spark):
    out = similarity.nearest_to_vector(vec_df(spark, TINY), [1.0, 0.0], 3).collect()
    assert [(r.rank, r.word) for r in out] == [(1, "a"), (2, "e"), (3, "b")]


def test_similar_pairs_are_the_same_in_many_blocks(spark):
    vectors = [(f"w{i}", [float(i % 7), float(i % 5), 1.0]) for i in range(60)]
    df = spark.createDataFrame(vectors, "word string, vector array<double>")

    def cosine(x, y):
        return np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y)

    expected = sorted((a, b) for a, x in vectors for b, y in vectors if a < b and round(cosine(x, y), 12) >= 0.97)
    for block_rows in (7, 1000):
        found = similarity.similar_pairs_above(df, 0.97, block_rows=block_rows).collect()
        assert sorted((r.a, r.b) for r in found) == expected

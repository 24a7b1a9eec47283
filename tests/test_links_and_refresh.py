"""Suggested links, link prediction and the refreshed index against brute force, on made-up vectors and graphs."""

import hashlib
import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from nodeloom.operators import  similarity
from nodeloom.plans import  walk_jobs
from tests.helpers import tables_dir


def cosines(m: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(m, axis=1)
    return np.round(m @ m.T / np.where(norms > 0, norms, 1)[:, None] / np.where(norms > 0, norms, 1), 12)


def both_ways(spark, pairs) -> object:
    return spark.createDataFrame([(a, b) for a, b in pairs] + [(b, a) for a, b in pairs], "src long, dst long")


@pytest.mark.parametrize("block_rows", [4096, 40])
def test_hubs_get_suggestions_beyond_all_their_links(spark, block_rows):
    draw = np.random.default_rng(1)
    m = draw.normal(size=(300, 6))
    m[7], m[8] = 0, m[9] * 3
    far = 2**60  # ids that a double cannot hold
    pairs = [(far, far + i) for i in range(1, 290) if i % 12] + [(far + int(a), far + int(b)) for a, b in draw.integers(1, 330, (400, 2)) if a < b]
    vectors = spark.createDataFrame([(far + i, v.tolist()) for i, v in enumerate(m)], "node long, vector array<double>")
    barred = both_ways(spark, pairs).select(F.col("src").alias("qid"), F.col("dst").alias("cid"))
    found = {r.id - far: [x - far for x in r.sim_id] for r in similarity.topk_index(
        vectors, vectors, 20, block_rows=block_rows, qid="node", cid="node", barred=barred).collect()}
    scores, linked = cosines(m), {(a - far, b - far) for a, b in pairs} | {(b - far, a - far) for a, b in pairs}
    for i in range(300):
        rest = [j for j in range(300) if j != i and (i, j) not in linked]
        assert found[i] == sorted(rest, key=lambda j: (-scores[i, j], j))[:20]
    assert len(found[0]) == 20


def test_biased_walks_over_landed_files(spark):
    folder = tables_dir("sf0.001")
    rows = walk_jobs.run_node2vec_walk_corpus(spark, folder).collect()
    graph = spark.read.parquet(f"{spark.conf.get('spark.nodeloom.outputDir')}/node2vec_walk_corpus/graph").collect()
    edges = {(str(r.src), str(r.dst)) for r in graph}
    assert sorted((r.start, r.walk_id) for r in rows) == sorted({(r.src, i) for r in graph for i in range(10)})
    assert all(len(r.sequence) == 11 and r.sequence[0] == str(r.start) for r in rows)
    assert all(pair in edges for r in rows for pair in zip(r.sequence, r.sequence[1:]))

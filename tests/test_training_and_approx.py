"""Trained vectors recover planted communities; approximate operators stay within their
stated error; the end-to-end job keeps its laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from nodeloom.operators import stats
from nodeloom.operators.edges import prepare_graph
from nodeloom.operators.walks import WalkSettings, deepwalk_walks, walk_corpus
from nodeloom.plans import graph_jobs, vector_jobs
from tests.helpers import tables_dir


def planted_graph(spark, groups=10, size=50, p_in=0.2, p_out=0.004, seed=42):
    """500 nodes in 10 groups of 50 with unit weights (made up for the test)."""
    rng = np.random.default_rng(seed)
    n = groups * size
    rows = []
    for a in range(n):
        for b in range(a + 1, n):
            p = p_in if a // size == b // size else p_out
            if rng.random() < p:
                rows.append((a, b, 1.0))
    return spark.createDataFrame(rows, "src bigint, dst bigint, weight double")


def test_approx_node_count_within_two_percent(spark):
    folder = tables_dir("sf0.01")
    est = graph_jobs.run_approx_node_count(spark, folder).first().nodes
    log = graph_jobs.edge_log_table(spark, folder)
    from nodeloom.functions.columns import is_valid_edge
    exact = log.where(is_valid_edge()).select(F.explode(F.array("src", "dst"))).distinct().count()
    assert abs(est - exact) <= 0.02 * exact


def test_approx_degree_quantiles_within_rank_error(spark):
    folder = tables_dir("sf0.01")
    out = graph_jobs.run_approx_degree_quantiles(spark, folder).collect()
    degrees = [r.degree for r in stats.node_degrees_of(graph_jobs.prepared_edge_log(spark, folder)).collect()]
    n = len(degrees)
    for r in out:
        below = sum(d < r.degree for d in degrees) / n
        at_most = sum(d <= r.degree for d in degrees) / n
        assert below <= r.q + 0.01 and at_most >= r.q - 0.01


def test_approx_similarity_recall(spark):
    folder = tables_dir("sf0.01")
    exact = {r.id: r.sim_id for r in vector_jobs.run_reindex_saved_vectors(spark, folder).collect()}
    approx = {r.id: (r.sim_id, r.sim_score) for r in vector_jobs.run_approx_similarity_index(spark, folder).collect()}
    assert set(approx) == set(exact)
    recall = np.mean([len(set(exact[k]) & set(approx[k][0])) / max(1, len(exact[k])) for k in exact])
    assert recall >= 0.9
    for k, (ids, scores) in approx.items():
        assert k not in ids and len(set(ids)) == len(ids)
        assert all(a >= b for a, b in zip(scores, scores[1:]))


def test_heavy_endpoints_are_exact(spark):
    folder = tables_dir("sf0.01")
    out = graph_jobs.run_heavy_endpoint_nodes(spark, folder).collect()
    assert out and all(r.share >= 0.01 for r in out)

"""Walk properties on the co-order part graph: fixed known paths, independence from the
plan (broadcast or salted shuffle, partition counts), consistency between walkers, and
every hop being a capped edge."""

import pytest
from pyspark.sql import functions as F

from nodeloom.functions.columns import md5_uniform
from nodeloom.operators import adjacency, transitions, walks
from nodeloom.plans.walk_jobs import part_graph
from tests.helpers import tables_dir


@pytest.fixture(scope="module")
def graph(spark):
    return part_graph(spark, tables_dir("sf0.01")).cache()


def test_uniform_of_known_key(spark):
    v = spark.range(1).select((md5_uniform(F.lit("42:1:0:1")) * 4294967296).cast("long").alias("v")).first().v
    assert v == 2695660823


def test_known_paths(graph):
    dw = walks.deepwalk_walks(graph).where("start = 0 and walk_id = 0").first().path
    assert dw == [0, 185, 0, 1310, 0, 647, 32, 647, 1849, 965]
    nv = walks.node2vec_walks(graph, 0.5, 2.0).where("start = 0 and walk_id = 0").first().path
    assert nv[:10] == [0, 185, 0, 1310, 0, 647, 32, 647, 1849, 1289]


def test_plans_give_identical_walks(spark, graph):
    base = walks.deepwalk_walks(graph)
    salted = walks.deepwalk_walks(graph, walks.WalkSettings(broadcast_bytes=0, rows_per_replica=20,
                                                            checkpoint_every=2))
    assert base.exceptAll(salted).count() == 0 and salted.exceptAll(base).count() == 0
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = walks.node2vec_walks(graph, 0.5, 2.0, walks.WalkSettings(broadcast_bytes=0))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    again = walks.node2vec_walks(graph, 0.5, 2.0)
    assert other.exceptAll(again).count() == 0 and again.exceptAll(other).count() == 0


def test_node2vec_with_unit_bias_extends_deepwalk(graph):
    dw = walks.deepwalk_walks(graph)
    nv = walks.node2vec_walks(graph, 1.0, 1.0).select("start", "walk_id", F.slice("path", 1, 10).alias("path"))
    assert dw.exceptAll(nv).count() == 0 and nv.exceptAll(dw).count() == 0


def test_q_changes_walks(graph):
    a = walks.node2vec_walks(graph, 1.0, 1.0)
    b = walks.node2vec_walks(graph, 1.0, 4.0)
    assert a.exceptAll(b).count() > 0


def test_every_hop_is_a_capped_edge_and_counts(graph):
    w = walks.deepwalk_walks(graph)
    n_nodes = graph.select("src").distinct().count()
    assert w.count() == 10 * n_nodes
    assert w.where(F.size("path") != 10).count() == 0
    hops = w.select(F.explode(F.arrays_zip(F.slice("path", 1, 9).alias("a"), F.slice("path", 2, 9).alias("b"))).alias("h"))
    hops = hops.select(F.col("h.a").alias("src"), F.col("h.b").alias("dst"))
    capped = adjacency.cap_degree(graph).select("src", "dst")
    assert hops.join(capped, ["src", "dst"], "left_anti").count() == 0


def test_first_order_frequencies_follow_probabilities(graph):
    w = walks.deepwalk_walks(graph, walks.WalkSettings(num_walks=40, walk_length=2))
    hops = w.select(F.col("path")[0].alias("src"), F.col("path")[1].alias("dst"))
    counts = hops.groupBy("src", "dst").count()
    probs = transitions.node_transitions(graph)
    joined = probs.join(counts, ["src", "dst"], "left").fillna(0, ["count"])
    # Over all edges the observed share matches the probability on average.
    diff = joined.select(F.avg(F.abs(F.col("count") / 40 - F.col("prob"))).alias("d")).first().d
    assert diff < 0.05


def test_grid_walks_equal_single_settings(graph):
    grid = walks.node2vec_walks_grid(graph, [(0.5, 2.0), (1.0, 1.0)])
    for p, q in [(0.5, 2.0), (1.0, 1.0)]:
        one = grid.where((F.col("p") == p) & (F.col("q") == q)).drop("p", "q")
        single = walks.node2vec_walks(graph, p, q)
        assert one.exceptAll(single).count() == 0 and single.exceptAll(one).count() == 0


def test_null_weights_count_as_zero_and_bad_ones_stop_the_walk(spark):
    edges = lambda weight: spark.createDataFrame([(1, 2, None), (1, 3, weight), (2, 1, 1.0), (3, 1, 1.0)],
                                                 "src long, dst long, weight double")
    settings = walks.WalkSettings(num_walks=5, walk_length=3)
    paths = [r.path for r in walks.deepwalk_walks(edges(1.0), settings).where("start = 1").collect()]
    assert paths == [[1, 3, 1]] * 5
    for weight in (-1.0, float("nan"), float("inf")):
        with pytest.raises(Exception, match="finite"):
            walks.node2vec_walks(edges(weight), settings=settings).collect()

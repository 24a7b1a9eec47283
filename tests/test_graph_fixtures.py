"""Small hand-made graphs with known answers: preparation, capping, transitions,
edge cases of the text loader and of the walkers."""

import pytest

from nodeloom.operators import adjacency, edges, transitions, walks

TINY_LINES = ["1 2", "2 1 2.0", "1 3", "2 3 2.0", "2 4 4.0", "3 3 9.0", "4 5", "4 5", "6 6"]


def lines_df(spark, lines):
    rows = [("f.txt", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_star_keeps_smallest_ids(spark):
    rows = [(0, leaf, 1.0) for leaf in range(100, 140)]
    g = edges.prepare_graph(spark.createDataFrame(rows, "src bigint, dst bigint, weight double"))
    hub = adjacency.adjacency_lists(g).where("node = 0").first()
    assert hub.neighbor_ids == list(range(100, 130))


def test_directed_chain_walks_end_at_dead_end(spark):
    g = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0)], "src bigint, dst bigint, weight double")
    got = {r.start: r.path for r in walks.deepwalk_walks(g, walks.WalkSettings(num_walks=1, walk_length=3)).collect()}
    assert got == {1: [1, 2, 3], 2: [2, 3]}


def test_zero_weights_pick_first_neighbour(spark):
    g = spark.createDataFrame([(1, 2, 0.0), (1, 3, 0.0), (2, 1, 0.0), (3, 1, 0.0)],
                              "src bigint, dst bigint, weight double")
    got = walks.first_step(g, walks.WalkSettings(num_walks=5)).where("start = 1").collect()
    assert {r.next for r in got} == {2}
    probs = {(r.src, r.dst): r.prob for r in transitions.node_transitions(g).collect()}
    assert probs[(1, 2)] == 1.0 and probs[(1, 3)] == 0.0


def test_days_and_cutoff_do_not_depend_on_session_time_zone(spark):
    from nodeloom.plans import graph_jobs
    from tests.helpers import diff_rows, tables_dir
    folder = tables_dir("sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert diff_rows(graph_jobs.run_graph_as_of(spark, folder), graph_jobs.GRAPH_AS_OF_SQL, folder)["equal"]
        daily = graph_jobs.run_daily_edge_activity(spark, folder)
        assert diff_rows(daily, graph_jobs.DAILY_EDGE_ACTIVITY_SQL, folder)["equal"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_walks_accept_other_column_names(spark):
    g = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (2, 3, 5.0), (3, 2, 5.0)], "a int, b int, w double")
    ws = walks.WalkSettings(num_walks=2, walk_length=4)
    got = walks.deepwalk_walks(g, ws, src="a", dst="b", weight="w").collect()
    assert len(got) == 6 and all(len(r.path) == 4 for r in got)
    got2 = walks.node2vec_walks(g, 0.5, 2.0, ws, src="a", dst="b", weight="w").collect()
    assert len(got2) == 6 and all(len(r.path) == 5 for r in got2)

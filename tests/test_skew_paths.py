"""The salted shuffle form of every lookup join gives the same rows as the broadcast
form. Tiny thresholds force hub keys to be split over several salts."""

from collections import Counter

from pyspark.sql import functions as F

from nodeloom.operators import adjacency, skew, transitions
from nodeloom.operators.edges import merge_parallel_edges
from nodeloom.plans.graph_jobs import edge_log_table, prepared_edge_log
from tests.helpers import normalise, tables_dir


def same_rows(a, b):
    """Equal as multisets; sums may differ in the last bits with the summation order."""
    return Counter(normalise(tuple(r), 9) for r in a.collect()) == \
        Counter(normalise(tuple(r), 9) for r in b.collect())


def test_every_hot_key_is_split(spark):
    g = prepared_edge_log(spark, tables_dir("sf0.001"))
    counts = {r["src"]: r["count"] for r in g.groupBy("src").count().collect()}
    found = {r["src"]: r["_replicas"] for r in skew.hot_keys(g, "src", rows_per_replica=5).collect()}
    assert set(found) == {k for k, n in counts.items() if n >= 5}
    assert all(n == max(2, -(-counts[k] // 5)) for k, n in found.items())


def test_pair_sums_do_not_depend_on_row_order(spark):
    log = spark.range(4000).selectExpr("id % 7 AS src", "7 + id % 3 AS dst", "(id % 97) / 100.0D + 0.07D AS weight")
    results = [{tuple(r) for r in merge_parallel_edges(rows).collect()}
               for rows in (log, log.repartition(7), log.orderBy(F.desc("weight")).repartition(3))]
    assert results[0] == results[1] == results[2]


def test_edge_triplets_salted(spark):
    g = prepared_edge_log(spark, tables_dir("sf0.001"))
    assert same_rows(adjacency.edge_triplets(g),
                     adjacency.edge_triplets(g, rows_per_replica=5, broadcast_bytes=0))


def test_edge_transitions_salted(spark):
    g = prepared_edge_log(spark, tables_dir("sf0.001"))
    assert same_rows(transitions.edge_transitions(g, 0.5, 2.0),
                     transitions.edge_transitions(g, 0.5, 2.0, rows_per_replica=5, broadcast_bytes=0))

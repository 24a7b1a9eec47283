"""Laws of graph preparation and transitions on generated edge lists."""

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from nodeloom.operators import edges, transitions

EDGE = st.tuples(st.integers(0, 12), st.one_of(st.none(), st.integers(0, 12)),
                 st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 7.0, -1.0, float("nan"),
                                                        float("inf")])))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(EDGE, min_size=1, max_size=40))
def test_prepared_graph_laws(spark, rows):
    df = spark.createDataFrame(rows, "src bigint, dst bigint, weight double")
    prepared = {(r.src, r.dst): r.weight for r in edges.prepare_graph(df).collect()}
    valid = [(s, d, 0.0 if w is None else w) for s, d, w in rows
             if d is not None and s != d and (w is None or (w == w and 0 <= w < float("inf")))]
    assert all(s != d for s, d in prepared)
    assert all(prepared[(d, s)] == w for (s, d), w in prepared.items())
    assert abs(sum(prepared.values()) - 2 * sum(w for _, _, w in valid)) < 1e-9
    assert {n for pair in prepared for n in pair} == {n for s, d, _ in valid for n in (s, d)}
    if prepared:
        g = edges.prepare_graph(df)
        sums = transitions.node_transitions(g).groupBy("src").agg(F.sum("prob").alias("s")).collect()
        assert all(abs(r.s - 1) < 1e-9 for r in sums)

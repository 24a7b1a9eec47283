"""Approximate search for the largest inner products over balanced posting lists.

Vectors get one more component that gives them all the same length, so that the largest inner
product is also the smallest distance. Centroids come from a sample; crowded ones are split, so
that lists stay balanced. A vector between several clusters is put into each of their lists. A
query finds centroids by walking a graph that links each one to its neighbours, and visits the
lists whose centroids are not much farther away than the nearest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodeloom.llm.tables import written
from nodeloom.session import read_table

NEIGHBOURS = 20
QUERY_STEP = 20
SAMPLE = 100_000
COPIES = 8
FARTHEST_RATIO = 1.3
CELL_ROWS = 10_000

_LINKS = 16


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """Centroids of clusters of similar size: after each round, the emptiest clusters give up
    their centroids to split those that hold over twice the average."""
    draw = np.random.default_rng(3)
    centroids = sample[draw.choice(len(sample), lists, replace=False)].copy()
    for round_number in range(rounds):
        home = np.concatenate([np.argmax(part @ centroids.T - 0.5 * (centroids ** 2).sum(1), axis=1)
                               for part in np.array_split(sample, len(sample) // 4096 + 1)])
        count = np.bincount(home, minlength=lists)
        total = np.zeros_like(centroids, dtype=np.float64)
        np.add.at(total, home, sample)
        centroids = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centroids)
        if round_number < rounds - 2:
            crowded = np.flatnonzero(count > 2 * len(sample) / lists)
            for target, source in zip(np.argsort(count, kind="stable"), crowded):
                centroids[target] = sample[draw.choice(np.flatnonzero(home == source))]
        centroids = centroids.astype(np.float32)
    return centroids


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, each linked to its nearest others."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidGraph:
        degree = min(_LINKS, len(centroids) - 1)
        squares = (centroids ** 2).sum(1)
        links = [np.argsort(squares - 2 * part @ centroids.T, axis=1, kind="stable")[:, 1:degree + 1]
                 for part in np.array_split(centroids, len(centroids) // 1024 + 1)]
        return cls(centroids, np.concatenate(links))

    def nearest(self, vectors: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of and distances to the ``many`` nearest centroids found for each vector.

        All vectors walk the graph at once: each step looks at the links of the best centroid
        that a vector has not left yet, and keeps the best ones seen.
        """
        rows, lists = np.arange(len(vectors))[:, None], len(self.centroids)
        many = min(many, lists)
        squares = (self.centroids ** 2).sum(1)
        own = (vectors ** 2).sum(1)[:, None]

        def distance(at: np.ndarray) -> np.ndarray:
            products = np.einsum("ijk,ik->ij", self.centroids[at], vectors)
            return np.sqrt(np.maximum(own + squares[at] - 2 * products, 0))

        width = min(lists, many + _LINKS)
        start = np.linspace(0, lists - 1, width).astype(int)
        best = np.repeat(start[None], len(vectors), axis=0)
        far = distance(best)
        seen = np.zeros((len(vectors), lists), bool)
        seen[rows, best] = True
        left = np.zeros(best.shape, bool)
        while width < lists and not left.all():
            turn = np.argmin(np.where(left, np.inf, far), axis=1)[:, None]
            done = left[rows, turn]
            left[rows, turn] = True
            linked = self.links[best[rows, turn][:, 0]]
            new = np.where(seen[rows, linked] | done, np.inf, distance(linked))
            seen[rows, linked] = True
            all_far = np.concatenate([far, new], axis=1)
            order = np.argpartition(all_far, width - 1, axis=1)[:, :width]
            best = np.concatenate([best, linked], axis=1)[rows, order]
            left = np.concatenate([left, np.zeros(linked.shape, bool)], axis=1)[rows, order]
            far = all_far[rows, order]
        order = np.argsort(far, axis=1, kind="stable")[:, :many]
        return best[rows, order], far[rows, order]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1).astype(np.float64)


def _assign(vectors: DataFrame, graph: CentroidGraph, longest: float, step: int) -> DataFrame:
    """Add ``lists``, where a vector is stored, and ``visits``, the lists it searches as a query."""
    shared = vectors.sparkSession.sparkContext.broadcast(graph)
    probes = math.ceil(2.5 * math.sqrt(len(graph.centroids)))

    def near(x: np.ndarray, many: int) -> pa.Array:
        at, far = shared.value.nearest(x.astype(np.float32), many)
        # The nearer half always stays: a centroid may lie on the vector itself.
        keep = (far <= FARTHEST_RATIO * far[:, :1]) | (2 * np.arange(far.shape[1]) < many)
        keep |= many >= len(shared.value.centroids)
        return pa.array([row[k] for row, k in zip(at, keep)], pa.list_(pa.int32()))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                x = _matrix(batch.column("vector"))
                squares = (x ** 2).sum(1)
                extra = np.sqrt(np.maximum(longest ** 2 - squares, 0))
                lists = near(np.column_stack([x, extra]), COPIES)
                asks = np.asarray(batch.column("vec_id")) % step == 0
                visits: list[list[int] | None] = [None] * len(x)
                if asks.any():
                    scaled = x[asks] * (longest / np.sqrt(squares[asks]))[:, None]
                    found = near(np.column_stack([scaled, np.zeros(len(scaled))]), probes)
                    for row, visited in zip(np.flatnonzero(asks), found.to_pylist()):
                        visits[row] = visited
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, lists, pa.array(visits, pa.list_(pa.int32()))],
                    [*batch.schema.names, "lists", "visits"])

    return vectors.mapInArrow(assign, "vec_id long, vector array<double>, stored boolean, lists array<int>, visits array<int>")


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors of finite components that are not all zero, as doubles in ``vector``.

    Null vectors and those with a null component are left out, as are vectors whose length is
    not the commonest one.
    """
    whole = F.col("embedding").cast("array<double>")
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == math.inf))
    usable = vectors.select("vec_id", whole.alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(bad, F.lit(True))
        & F.exists("vector", lambda v: v != 0))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return usable.filter(F.size("vector") == (sizes["size"] if sizes else 0))


def search(vectors: DataFrame, neighbours: int = NEIGHBOURS, step: int = QUERY_STEP) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner products for each query.

    ``vectors`` has ``vec_id`` and ``embedding``. Queries are the rows whose id is divisible by
    ``step``; a query isn't its own neighbour. Columns: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the exact inner product. Ties go to the smaller id, and repeated
    ids count once. Of equal vectors only as many are searched as one answer can hold. An empty
    table, or one without usable vectors, gives an empty result.
    """
    usable = usable_vectors(vectors).dropDuplicates(["vec_id"])
    equal = Window.partitionBy("vector").orderBy("vec_id")
    copy = F.row_number().over(equal)
    useful = written(usable.withColumn("copy", copy), "vectors")
    stored = F.col("copy") <= neighbours + 1
    useful = useful.filter(stored | (F.col("vec_id") % step == 0)).withColumn("stored", stored)
    n, longest = useful.agg(F.count("*"), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda s, v: s + v * v)))).first()
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = useful.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()["vector"]
    x = _matrix(sample.combine_chunks())
    x = np.column_stack([x, np.sqrt(np.maximum(longest ** 2 - (x ** 2).sum(1), 0))]).astype(np.float32)
    graph = CentroidGraph.build(fit_centroids(x, min(len(x), math.ceil(math.sqrt(n)))))

    placed = written(_assign(useful.select("vec_id", "vector", "stored"), graph, longest, step), "placed")
    entries = placed.filter("stored").select(F.explode("lists").alias("list"), "vec_id", "vector")
    visits = placed.select(F.explode("visits").alias("list"), F.col("vec_id").alias("query_id"),
                           F.col("vector").alias("asked"))
    found = _search_cells(entries, visits, neighbours)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score"))


def _search_cells(entries: DataFrame, visits: DataFrame, neighbours: int) -> DataFrame:
    """Best entries for each visit of a list. Long lists and crowds of queries are cut into cells
    of about ``CELL_ROWS`` rows a side; every part of a list meets every part of its queries."""
    parts = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias(name))
    cells = F.broadcast(parts(entries, "entry_parts").join(parts(visits, "visit_parts"), "list"))
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    part = lambda key, name: F.pmod(F.xxhash64(key), F.col(name)).cast("int")
    entries = entries.join(cells, "list").select(
        "list", part("vec_id", "entry_parts").alias("a"), every("visit_parts").alias("b"), "vec_id", "vector")
    visits = visits.join(cells, "list").select(
        "list", every("entry_parts").alias("a"), part("query_id", "visit_parts").alias("b"), "query_id", "asked")

    def best(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        stored = stored.sort_values("vec_id", ignore_index=True)
        x, ids = np.stack(stored["vector"]), stored["vec_id"].to_numpy()
        out = []
        for at in range(0, len(asked), 256):
            some = asked.iloc[at:at + 256]
            q, names = np.stack(some["asked"]), some["query_id"].to_numpy()
            products = q @ x.T
            products[names[:, None] == ids] = -np.inf
            # Rounding may swap near ties here, so a few more are kept and scored exactly alike.
            order = np.argsort(-np.round(products, 12), axis=1, kind="stable")[:, :neighbours + 4]
            row = np.repeat(np.arange(len(q)), order.shape[1])
            order = order.ravel()
            keep = np.isfinite(products[row, order])
            row, order = row[keep], order[keep]
            out.append(pd.DataFrame({"query_id": names[row], "vec_id": ids[order],
                                     "score": np.einsum("ij,ij->i", q[row], x[order])}))
        return pd.concat(out)

    keys = ["list", "a", "b"]
    return entries.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(
        best, "query_id long, vec_id long, score double")


def search_embedding_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20 nearest neighbours for every 20th vector of the ``embeddings`` table."""
    return search(read_table(spark, tables_dir, "embeddings"))

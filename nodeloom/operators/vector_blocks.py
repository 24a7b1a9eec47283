"""Two sets of vectors meet block by block.

Every row of one side is held by the tasks of its block, while rows of the other side pass by a batch
at a time. A task thus needs memory for one block and one batch, and blocks can be large. As each row
is copied once for every block of the other side, large blocks keep the shuffle small.

The search for the best matches makes no copies at all: vectors are packed, a few thousand to a row, and
every task reads the packed candidates where they were written once.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Small inputs get smaller blocks, so that more tasks share the work.
LEAST_BLOCK_ROWS = 4096
FEW_BLOCKS = 16
SCORE_DECIMALS = 12
# Scores that a task looks at together.
SCORES_AT_ONCE = 1_000_000
ROWS_AT_ONCE = 250_000
PASSING_AT_ONCE = 2500
HELD, BARRED, PASSING = range(3)
# Queries of one task in the search for best matches; few queries get smaller blocks.
QUERIES_AT_ONCE = 8192
LEAST_QUERIES = 512
FEW_SEARCHES = 48


def count_blocks(rows: int, most_rows: int, few: int = FEW_BLOCKS, least_rows: int = LEAST_BLOCK_ROWS) -> int:
    return max(1, min(few, math.ceil(rows / least_rows)), math.ceil(rows / most_rows))


def block_of(id_col: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int")


def together(held: DataFrame, passing: DataFrame) -> DataFrame:
    """The rows that meet: ``task, side, qid, cid, vector``.

    ``held`` has ``task, qid, vector``, and ``passing`` has ``task, cid, vector``.
    """
    rows = held.withColumn("side", F.lit(HELD)).unionByName(passing.withColumn("side", F.lit(PASSING)), allowMissingColumns=True)
    return rows.select(F.col("task").cast("long"), "side", "qid", "cid", F.col("vector").cast("array<double>"))


def cross_tasks(queries: DataFrame, candidates: DataFrame, query_blocks: int, candidate_blocks: int) -> DataFrame:
    """Rows for one task for each block of ``queries`` (``qid, vector``) and of ``candidates`` (``cid, vector``), in order of ``cid``."""
    def task(query: Column, candidate: Column) -> Column:
        return query * candidate_blocks + candidate

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    held = queries.withColumn("other", every(candidate_blocks)).withColumn("task", task(block_of("qid", query_blocks), F.col("other")))
    passing = candidates.withColumn("other", every(query_blocks)).withColumn("task", task(F.col("other"), block_of("cid", candidate_blocks)))
    rows = together(held.drop("other"), passing.drop("other"))
    return rows.repartitionById(query_blocks * candidate_blocks, F.col("task").cast("int")).sortWithinPartitions("task", "side", "cid")


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows of unit length; zero vectors stay zero."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
    if len(sizes) > 1:
        raise ValueError(f"vectors of different lengths: {sizes.tolist()}")
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1 if sizes.any() else 0)
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, norms, out=np.zeros_like(rows), where=norms > 0)


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Iterator[tuple[int, pa.RecordBatch]]]]:
    """For each task, the rows that it holds and the batches that pass by, each with its side."""
    def runs() -> Iterator[tuple[int, int, pa.RecordBatch]]:
        for batch in batches:
            task, side = batch["task"].to_numpy(), batch["side"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (np.diff(task) != 0) | (np.diff(side) != 0)])) if len(task) else []
            for start, end in itertools.pairwise([*starts, len(task)]):
                step = PASSING_AT_ONCE if side[start] == PASSING else end - start
                for at in range(start, end, step):
                    yield int(task[at]), int(side[at]), batch.slice(at, min(step, end - at))

    for _, rows in itertools.groupby(runs(), key=lambda run: run[0]):
        held, passing = [], None
        for _, side, batch in rows:
            if side != HELD:
                passing = (side, batch)
                break
            held.append(batch)
        if held and passing:
            yield pa.Table.from_batches(held), itertools.chain([passing], ((side, batch) for _, side, batch in rows))


def scored_tiles(held: np.ndarray, passing: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Cosines of all held rows (the first of each tile is named) with the passing ones. The next tile takes the place of the last."""
    if held.shape[1] != passing.shape[1]:
        raise ValueError(f"vectors of different lengths: {held.shape[1]} and {passing.shape[1]}")
    step = max(1, SCORES_AT_ONCE // max(1, len(passing)))
    scores = np.empty((min(step, len(held)), len(passing)))
    for start in range(0, len(held), step):
        rows = held[start:start + step]
        yield start, np.matmul(rows, passing.T, out=scores[:len(rows)])


def first_best(keys: np.ndarray, k: int) -> np.ndarray:
    """Marks the ``k`` highest entries of each row, and of equal ones the first."""
    least = np.partition(keys, keys.shape[1] - k, axis=1)[:, keys.shape[1] - k, None]
    above, equal = keys > least, keys == least
    return above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))


class BestMatches:
    """The ``k`` best candidates so far of each query. Candidates come in the order in which equal scores rank."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k, self.seen = queries, k, 0
        self.keys = np.full((len(queries), k), -np.inf)
        self.scores, self.places = np.zeros((len(queries), k)), np.full((len(queries), k), -1)

    def add(self, candidates: np.ndarray, barred: tuple[np.ndarray, np.ndarray]) -> None:
        """``barred`` names queries, in order, and the candidates that each may not have."""
        for start, scores in scored_tiles(self.queries, candidates):
            inside = slice(*np.searchsorted(barred[0], [start, start + len(scores)]))
            scores[barred[0][inside] - start, barred[1][inside]] = -np.inf
            # An equal score comes too late. Half a unit of the last decimal is left to rounding.
            hits = scores > self.keys[start:start + len(scores), -1:] + 0.4 * 10.0 ** -SCORE_DECIMALS
            found = np.flatnonzero(hits)
            if len(found) > 4 * self.k * len(hits):
                many = np.flatnonzero(np.count_nonzero(hits, axis=1) > self.k)
                hits[many] = first_best(np.where(hits[many], np.round(scores[many], SCORE_DECIMALS), -np.inf), self.k)
                found = np.flatnonzero(hits)
            if len(found):
                query, candidate = np.divmod(found, len(candidates))
                self._merge(start + query, np.clip(scores[query, candidate], -1.0, 1.0), self.seen + candidate)
        self.seen += len(candidates)

    def _merge(self, queries: np.ndarray, scores: np.ndarray, places: np.ndarray) -> None:
        own, row = np.unique(queries, return_inverse=True)
        row = np.concatenate([np.repeat(np.arange(len(own)), self.k), row])
        keys = np.concatenate([self.keys[own].ravel(), np.round(scores, SCORE_DECIMALS)])
        scores, places = np.concatenate([self.scores[own].ravel(), scores]), np.concatenate([self.places[own].ravel(), places])
        order = np.lexsort((places, -keys, row))
        best = order[np.searchsorted(row[order], np.arange(len(own)))[:, None] + np.arange(self.k)]
        self.keys[own], self.scores[own], self.places[own] = keys[best], scores[best], places[best]


def best_of_block(qids: pa.Array, queries: np.ndarray, left_out: pd.DataFrame | None, k: int,
                  passing: Iterator[tuple[pa.Array, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """``qid, cid, score`` of the ``k`` best candidates of each query, as ``passing`` gives them with their ids.

    ``left_out`` has pairs ``cid, query`` that don't count, with the query's place.
    """
    best, cids = BestMatches(queries, k), []
    for ids, candidates in passing:
        barred = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        if left_out is not None:
            here = left_out.merge(pd.DataFrame({"cid": ids.to_pandas(), "candidate": np.arange(len(ids))}), on="cid")
            here = here.sort_values("query")
            barred = here["query"].to_numpy(), here["candidate"].to_numpy()
        best.add(candidates, barred)
        cids.append(ids)
    cids = pa.chunked_array(cids).combine_chunks()
    for start in range(0, len(qids), max(1, ROWS_AT_ONCE // k)):
        part = slice(start, start + max(1, ROWS_AT_ONCE // k))
        query, place = np.nonzero(best.keys[part] > -np.inf)
        yield pa.RecordBatch.from_arrays([qids.take(pa.array(start + query)), cids.take(pa.array(best.places[part][query, place])),
                                          pa.array(best.scores[part][query, place])], ["qid", "cid", "score"])


def best_pairs(rows: DataFrame, k: int) -> DataFrame:
    """``qid, cid, score`` of the ``k`` best candidates with another id of each query within each task, equal scores
    in order of ``cid``.

    ``rows`` are those of ``together``, in order of task, side and ``cid``.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, passing in meetings(batches):
            qids = held["qid"].combine_chunks()
            own = pd.DataFrame({"cid": qids.to_pandas(), "query": np.arange(len(qids))})
            yield from best_of_block(qids, matrix(held["vector"]), own, k,
                                     ((batch["cid"], matrix(batch["vector"])) for _, batch in passing))

    schema = rows.select("qid", "cid", F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(search, schema)


def packed_queries(queries: DataFrame, blocks: int, barred: DataFrame, exclude_same_id: bool) -> DataFrame:
    """A row for each block of ``queries`` (``qid, vector``): ``qids``, their ``queries`` as unit vectors, and the pairs that
    don't count, as the query's place in ``out_queries`` and the candidate's id in ``out_cids``. ``barred`` has ``qid, cid``."""
    rows = queries.withColumn("side", F.lit(HELD)).unionByName(barred.withColumn("side", F.lit(BARRED)), allowMissingColumns=True)
    rows = rows.select("side", "qid", "cid", F.col("vector").cast("array<double>"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if len(batch)]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        sides = table["side"].to_numpy()
        held, out = (table.filter(pa.array(sides == side)) for side in (HELD, BARRED))
        if not len(held):
            return
        places = pd.DataFrame({"qid": held["qid"].to_pandas(), "query": np.arange(len(held))})
        out = pd.DataFrame({"qid": out["qid"].to_pandas(), "cid": out["cid"].to_pandas()}).merge(places, on="qid")[["cid", "query"]]
        if exclude_same_id:
            out = pd.concat([places.rename(columns={"qid": "cid"}), out])
        columns = (held["qid"].combine_chunks(), pa.array(out["query"], pa.int32()), pa.array(out["cid"], table["cid"].type))
        qids, places, cids = (pa.ListArray.from_arrays([0, len(column)], column) for column in columns)
        yield pa.RecordBatch.from_arrays([qids, pa.array([matrix(held["vector"]).tobytes()], pa.binary()), places, cids],
                                         ["qids", "queries", "out_queries", "out_cids"])

    schema = rows.select(F.array("qid").alias("qids"), F.lit(b"").alias("queries"), F.array(F.lit(0)).alias("out_queries"),
                         F.array("cid").alias("out_cids")).schema
    return rows.repartitionById(blocks, block_of("qid", blocks)).mapInArrow(pack, schema)


def packed_candidates(candidates: DataFrame, parts: int) -> DataFrame:
    """``candidates`` (``cid, vector``) packed in order of ``cid``: ``place`` in the partition, ``cids``, and ``candidates`` as unit vectors."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = itertools.count()
        for batch in batches:
            for at in range(0, len(batch), PASSING_AT_ONCE):
                part = batch.slice(at, PASSING_AT_ONCE)
                ids = pa.ListArray.from_arrays([0, len(part)], part["cid"])
                yield pa.RecordBatch.from_arrays([pa.array([next(places)], pa.int32()), ids, pa.array([matrix(part["vector"]).tobytes()], pa.binary())],
                                                 ["place", "cids", "candidates"])

    rows = candidates.select("cid", F.col("vector").cast("array<double>"))
    schema = rows.select(F.lit(0).alias("place"), F.array("cid").alias("cids"), F.lit(b"").alias("candidates")).schema
    return rows.repartitionById(parts, block_of("cid", parts)).sortWithinPartitions("cid").mapInArrow(pack, schema)


def best_across(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``qid, cid, score`` of the ``k`` best of each partition of ``packed_candidates`` for each of the ``packed_queries``.

    The candidates must be kept, as they are read for every block of queries.
    """
    first = F.col("place") == 0
    met = queries.hint("shuffle_replicate_nl").crossJoin(candidates).select(
        "place", "cids", "candidates", *(F.when(first, F.col(c)).alias(c) for c in queries.columns))

    def unpacked(row: dict, ids: str, vectors: str) -> tuple[pa.Array, np.ndarray]:
        ids, held = row[ids].values, np.frombuffer(row[vectors].as_buffer())
        return ids, held.reshape(len(ids), len(held) // len(ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ({name: batch[name][at] for name in batch.schema.names} for batch in batches for at in range(len(batch)))
        blocks = itertools.count()
        block = 0

        def number(row: dict) -> int:
            nonlocal block
            block = next(blocks) if row["place"].as_py() == 0 else block
            return block

        for _, passing in itertools.groupby(rows, key=number):
            row = next(passing)
            qids, held = unpacked(row, "qids", "queries")
            out = pd.DataFrame({"cid": row["out_cids"].values.to_pandas(), "query": row["out_queries"].values.to_numpy()})
            yield from best_of_block(qids, held, out if len(out) else None, k,
                                     (unpacked(each, "cids", "candidates") for each in itertools.chain([row], passing)))

    schema = met.select(F.get("qids", F.lit(0)).alias("qid"), F.get("cids", F.lit(0)).alias("cid"), F.lit(0.0).alias("score")).schema
    return met.mapInArrow(search, schema)


def score_batches(batches: Iterator[pa.RecordBatch], least: float | None) -> Iterator[pa.RecordBatch]:
    """``task, qid, cid, score`` of the pairs that meet in a task, a bounded number at a time; see ``pairs_from``."""
    for held, passing in meetings(batches):
        qids, queries, task = held["qid"].combine_chunks(), matrix(held["vector"]), held["task"][0].as_py()
        for _, batch in passing:
            for start, scores in scored_tiles(queries, matrix(batch["vector"])):
                scores = np.clip(scores, -1.0, 1.0)
                found = np.arange(scores.size) if least is None else np.flatnonzero(np.round(scores, SCORE_DECIMALS) >= least)
                for at in range(0, len(found), ROWS_AT_ONCE):
                    query, candidate = np.divmod(found[at:at + ROWS_AT_ONCE], scores.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(query), task)), qids.take(pa.array(start + query)), batch["cid"].take(pa.array(candidate)),
                         pa.array(scores[query, candidate])], ["task", "qid", "cid", "score"])


def pairs_from(rows: DataFrame, least: float | None) -> DataFrame:
    """``task, qid, cid, score`` of all pairs that meet, or of those whose rounded score is at least ``least``."""
    schema = rows.select("task", "qid", "cid", F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(lambda batches: score_batches(batches, least), schema)

"""Groups of texts whose sets of word n-grams (shingles) have a high Jaccard similarity.

The range of shingle hashes is cut into so many stretches that similar sets must agree on all
shingles of one. Only sets that such stretches connect are compared. Within these families,
shingles are hashed into groups, and the counts by group make each set a point in a tree of
boxes. The sum of the smaller counts bounds how much two sets, or any two sets of two boxes,
can overlap. Only sets that such pairs connect travel whole. They are compared exactly, unless
other pairs have joined them already.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodeloom.llm.components import connected_components
from nodeloom.llm.tables import numbered, written
from nodeloom.llm.text_hashing import row_slices, scramble, shingle_hashes, utf8_column, words_of_rows
from nodeloom.session import read_table

SHINGLE_WORDS = 5
LEAST_PERCENT = 80

GROUPS = 256
LEAF = 32
# Families of more shingles are compared part against part.
CELL_SHINGLES = 4_000_000
CELL_SETS = 4_000


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and distinct shingle hashes of each text in the batch's last column."""
    offsets, data = utf8_column(batch.column(batch.num_columns - 1))
    for first, last in row_slices(offsets):
        words, begins = words_of_rows(offsets, data, first, last)
        for row in range(last - first):
            yield first + row, np.unique(shingle_hashes(words[begins[row]:begins[row + 1]], size))


def _group_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles lie in each group."""
    return np.bincount((shingles.view(np.uint64) >> np.uint64(56)).astype(np.int64), minlength=GROUPS)


def _set_id(shingles: np.ndarray) -> int | None:
    """A hash of the whole set; equal sets share it. Null for an empty one."""
    return int(np.sum(scramble(shingles)).astype(np.int64)) if len(shingles) else None


def stretch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of stretches of a set; two similar sets have one of them in common.

    The range of hashes is cut into more stretches than shingles can differ between two similar
    sets, so that they agree on all shingles of some stretch. Unrelated sets hardly ever do, as a
    stretch holds several shingles. The number of stretches follows from the size range of the
    larger set, which is the smaller one's or the next. If shingles fall into too few stretches,
    as can happen in small sets, single shingles serve as well.
    """
    n, keys = len(shingles), []
    if not n:
        return np.zeros(0, np.int64)
    missing = (100 - percent) * (n + 100 * n // percent) // (100 + percent)
    own_range = math.floor(math.log(n) / -math.log(percent / 100) + 1e-9)
    mixed = scramble(shingles)
    for size_range in (own_range, own_range + 1):
        largest = int((100 / percent) ** (size_range + 1) + 1e-6)
        differ = 2 * (100 - percent) * largest // (100 + percent)
        stretch = ((shingles >> np.uint64(32)) * np.uint64(differ + differ // 8 + 2) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(stretch, prepend=-1))
        sums, held = np.add.reduceat(mixed, starts), np.diff(starts, append=n)
        if len(starts) > missing:
            # The fullest are the most telling, and this many cannot all differ.
            sums = sums[np.lexsort((sums, -held))[:missing + 1]]
        else:
            sums = np.concatenate([sums, mixed[:missing + 1]])
        keys.append(scramble(sums + np.uint64(size_range)))
    return np.concatenate(keys).view(np.int64)


def outlines(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``number``, ``doc_id``, ``set_id``, ``n_shingles``, ``keys`` of stretches and ``counts`` by group of each document."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(_set_id(shingles), len(shingles), stretch_keys(shingles, percent), _group_counts(shingles))
                    for _, shingles in _sets(batch, size)]
            yield _batch([*batch.columns[:2], *zip(*rows)], ["number", "doc_id", "set_id", "n_shingles", "keys", "counts"])

    return docs.select("number", "doc_id", "text").mapInArrow(
        collect, "number long, doc_id long, set_id long, n_shingles long, keys array<long>, counts array<long>")


def _batch(columns: list, names: list[str]) -> pa.RecordBatch:
    kinds = [pa.list_(pa.int64()) if n in ("keys", "shingles", "counts") else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, k)
                                       for c, k in zip(columns, kinds)], names)


def whole_sets(docs: DataFrame, size: int) -> DataFrame:
    """The columns before ``text``, all longs, with the document's ``shingles``."""
    names = [c for c in docs.columns if c != "text"]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, found = 0, 0, []
            for row, shingles in _sets(batch, size):
                found.append(shingles.view(np.int64))
                held += len(shingles)
                if held > 500_000 or row == len(batch) - 1:
                    own = batch.slice(first, row + 1 - first)
                    yield _batch([*own.columns[:-1], found], [*names, "shingles"])
                    first, held, found = row + 1, 0, []

    return docs.select(*names, "text").mapInArrow(
        collect, ", ".join(f"{c} long" for c in names) + ", shingles array<long>")


def families(sets: DataFrame) -> DataFrame:
    """``set_id`` and ``family`` of sets that a chain of common ``keys`` connects with another one."""
    keys = sets.dropDuplicates(["set_id"]).select("set_id", F.explode("keys").alias("key"))
    centre = F.first("set_id").over(Window.partitionBy("key").orderBy("set_id"))
    edges = keys.select("set_id", centre.alias("centre")).filter("set_id != centre").distinct()
    return connected_components(edges).toDF("set_id", "family")


class BoxTree:
    """Points in leaves of ``LEAF``, below boxes that join two boxes each.

    A node is a range of leaves. Its box holds the largest count of each group and the smallest
    set size among its points.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((counts[:, 1], counts[:, 0], sizes))
        self.counts, self.sizes = counts[self.order], sizes[self.order]
        starts = np.arange(0, len(sizes), LEAF)
        self.levels = [(np.maximum.reduceat(self.counts, starts), np.minimum.reduceat(self.sizes, starts))]
        while len(self.levels[-1][1]) > 1:
            high, low = self.levels[-1]
            starts = np.arange(0, len(low), 2)
            self.levels.append((np.maximum.reduceat(high, starts), np.minimum.reduceat(low, starts)))

    def candidates(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of points whose counts allow the similarity, and the bound on their overlap."""
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            high, low = self.levels[level]
            if level < len(self.levels) - 1:
                a, b = (np.concatenate(x) for x in zip(*[(2 * a + i, 2 * b + j) for i in (0, 1) for j in (0, 1)]))
                inside = (a <= b) & (b < len(low))
                a, b = a[inside], b[inside]
            keep = [np.minimum(high[a[s]], high[b[s]]).sum(1) * (100 + percent) >= percent * (low[a[s]] + low[b[s]])
                    for s in _slices(len(a))]
            keep = np.concatenate(keep) if keep else np.zeros(0, bool)
            a, b = a[keep], b[keep]
        for first, second in zip(a.tolist(), b.tolist()):
            x, y = (slice(n * LEAF, (n + 1) * LEAF) for n in (first, second))
            bound = np.minimum(self.counts[x][:, None], self.counts[y][None]).sum(2)
            fits = bound * (100 + percent) >= percent * (self.sizes[x][:, None] + self.sizes[y][None])
            i, j = np.nonzero(np.triu(fits, 1) if first == second else fits)
            if len(i):
                yield self.order[first * LEAF + i], self.order[second * LEAF + j], bound[i, j]


def _slices(n: int, step: int = 20_000) -> list[slice]:
    return [slice(at, at + step) for at in range(0, n, step)]


class Groups:
    """Sets that have been joined; ``root`` is the same for all of a group."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.root(x), self.root(y)
        self.parent[max(x, y)] = min(x, y)

    def roots(self) -> list[int]:
        return [self.root(x) for x in range(len(self.parent))]


def join_possible(counts: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the number of another one that chains of possibly similar sets lead to."""
    counts = np.stack(counts).astype(np.int32)
    groups, roots = Groups(len(counts)), np.arange(len(counts))
    for a, b, _ in BoxTree(counts, counts.sum(1)).candidates(percent):
        apart = roots[a] != roots[b]
        if apart.any():
            for x, y in zip(a[apart].tolist(), b[apart].tolist()):
                groups.join(x, y)
            roots = np.array(groups.roots())
    return roots.tolist()


def join_similar(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the number of another one in its component, the same for all of it."""
    sizes, counts, groups = np.array([len(s) for s in sets]), np.stack([_group_counts(s) for s in sets]), Groups(len(sets))
    for a, b, bound in BoxTree(counts, sizes).candidates(percent):
        for at in np.argsort(-bound / (sizes[a] + sizes[b]), kind="stable"):
            if groups.root(int(a[at])) == groups.root(int(b[at])):
                continue
            one, other = sets[a[at]], sets[b[at]]
            both = len(np.intersect1d(one, other, assume_unique=True))
            if 100 * both >= percent * (len(one) + len(other) - both):
                groups.join(int(a[at]), int(b[at]))
    return groups.roots()


def join_cells(sets: DataFrame, what: str, join: Callable[[list[np.ndarray], int], list[int]], percent: int) -> DataFrame:
    """Two columns of ``set_id``: links found by ``join`` among the sets of each ``family``.

    ``what`` is the column that it compares. A family of several ``parts`` is compared part against part.
    """
    own = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    cells = (sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("family", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "set_id", what))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in _cells(batches):
            if len(cell) > 1:
                ids = cell["set_id"].to_numpy()
                edges = pd.DataFrame({"a": ids, "b": ids[join([np.asarray(x) for x in cell[what]], percent)]})
                yield edges[edges["a"] != edges["b"]]

    keys = ["family", "a", "b"]
    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(link, "a long, b long")


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their sets of ``size``-word shingles, A to Z lower-cased, have a
    Jaccard similarity of at least ``percent`` hundredths. ``component_id`` is the smallest id that
    links lead to, the document's own included. Fewer words form one shingle; a text without
    words, or a null, has an empty set and is linked with nothing. Repeated rows are linked like
    other equal texts. Other columns are ignored.
    """
    docs = numbered(docs).select("number", F.col("doc_id").cast("long"), "text")
    table = written(outlines(docs, size, percent), "outlines")
    sets = table.filter("set_id is not null")
    # One document stands for each set that may be similar to others.
    members = sets.groupBy("set_id").agg(F.min(F.struct("number", "n_shingles", "counts")).alias("one"))
    members = members.select("set_id", "one.number", F.col("one.n_shingles").alias("n"), "one.counts")
    near = written(members.join(families(sets.select("set_id", "keys")), "set_id"), "families")
    parts = near.groupBy("family").agg(F.ceil(F.count("*") / CELL_SETS).alias("parts"))
    possible = connected_components(join_cells(near.join(parts, "family"), "counts", join_possible, percent))
    members = near.select("set_id", "number", "n").join(possible.toDF("set_id", "family"), "set_id")
    parts = members.groupBy("family").agg(
        F.greatest(F.ceil(F.sum("n") / CELL_SHINGLES), F.ceil(F.count("*") / CELL_SETS)).alias("parts"))
    texts = docs.select("number", "text").join(members.join(parts, "family"), "number")
    edges = join_cells(whole_sets(texts.select("set_id", "family", "parts", "text"), size), "shingles", join_similar, percent)
    groups = connected_components(edges).toDF("set_id", "group")
    whole = table.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").withColumn(
        "group", F.coalesce("group", "set_id"))
    smallest = whole.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return whole.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """The rows of ``docs`` less those similar to an earlier one; see ``similar_groups``.

    Of each group the row with the smallest ``doc_id`` stays. All texts without words stay.
    """
    own = {c: c if c in ("doc_id", "text") else f"own_{c}" for c in docs.columns}
    docs_numbered = numbered(docs.withColumnsRenamed(own))
    groups = similar_groups(docs_numbered.select(F.col("number").alias("doc_id"), "text"), size, percent)
    gone = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("number"))
    return docs_numbered.join(gone, "number", "left_anti").select(
        [F.col(name).alias(c) for c, name in own.items()])


def _cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each cell, from frames in which cells follow one another."""
    held: list[pd.DataFrame] = []
    last = None
    for frame in frames:
        for key, rows in frame.groupby(["family", "a", "b"], sort=False):
            if key != last and held:
                yield pd.concat(held)
                held = []
            held.append(rows)
            last = key
    if held:
        yield pd.concat(held)


def group_document_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the ``documents`` table by a similarity of 0.9 over three-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), size=3, percent=90)

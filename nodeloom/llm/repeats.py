"""Removal of long byte strings that documents repeat, over a family of suffix arrays.

Only some suffixes are kept: of every string of ``length`` bytes, the suffix whose first bytes
have the smallest hash. Equal strings thus share a kept suffix, however they are placed. A
batch's suffixes are sorted into an array by the hashes of their beginnings and of all the text
that they stand for. New arrays are scanned against the existing ones while merging, and arrays
of equal size merge, so each suffix takes part in a logarithmic number of merges.

Two suffixes with the same surroundings repeat as a whole. Where only the beginnings agree, at
the edges of a repeated passage, each string is looked up by itself in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodeloom.llm.tables import numbered, written
from nodeloom.llm.text_hashing import BLOCK, row_slices, scramble, utf8_column, window_hashes
from nodeloom.session import read_table

LENGTH = 100

OPEN, REPEATED, PARTLY = 0, 1, 2

# ``place`` holds both ``start`` and ``n``: start * BLOCK + n. That keeps shuffled rows short.
_COLUMNS = ["core", "reach", "doc_id", "place"]
_ARROW = pa.schema([(c, pa.int64()) for c in _COLUMNS] + [("state", pa.int8())])
_SCHEMA = "core long, reach long, doc_id long, place long, state byte"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    span, low = 1, values
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def kept_suffixes(data: np.ndarray, length: int) -> np.ndarray:
    """Rows ``core``, ``reach``, ``start`` and ``n`` for a text of at most ``BLOCK`` bytes.

    Each row stands for the ``n`` strings that begin at ``start`` and after it and that keep
    the same suffix. Rows with equal ``core`` and ``reach`` stand for the same text.
    """
    if len(data) < length:
        return np.zeros((4, 0), np.int64)
    begin = max(1, length // 2)
    (core,) = window_hashes(data, [begin])
    place = np.uint64(BLOCK - 1)
    suffix = _smallest((core & ~place) | np.arange(len(core), dtype=np.uint64), length - begin + 1) & place
    start = np.flatnonzero(np.concatenate([[True], suffix[1:] != suffix[:-1]]))
    n = np.diff(np.append(start, len(suffix)))
    kept = suffix[start].astype(np.int64)
    single = window_hashes(data, [length])[0]
    # All strings of a row follow from its first and last one, as they overlap or touch.
    reach = scramble(single[start] * np.uint64(0x9E3779B97F4A7C15) + single[start + n - 1]
                     + ((kept - start) * BLOCK + n).astype(np.uint64))
    return np.stack([core[kept].view(np.int64), reach.view(np.int64), start, n])


class SuffixArrays:
    """Sorted arrays of suffixes, each more than twice as long as the next.

    Of suffixes that stand for the same text, only the earliest stays; the others are handed
    out as repeats when the arrays that hold them merge.
    """

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Take in a batch with ``_COLUMNS`` as rows; yields those found to be repeats."""
        new, repeats = self._scan(rows)
        yield repeats
        self.levels.append(new)
        while len(self.levels) > 1 and self.levels[-2].shape[1] <= 2 * self.levels[-1].shape[1]:
            yield self._merge()

    def finish(self) -> Iterator[np.ndarray]:
        """Merge all arrays into one."""
        while len(self.levels) > 1:
            yield self._merge()

    def _merge(self) -> np.ndarray:
        merged, repeats = self._scan(np.concatenate([self.levels.pop(), self.levels.pop()], axis=1))
        self.levels.append(merged)
        return repeats

    @staticmethod
    def _scan(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[:, np.lexsort((rows[3], rows[2], rows[1], rows[0]))]
        again = np.zeros(rows.shape[1], bool)
        again[1:] = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] == rows[1, :-1])
        return rows[:, ~again], rows[:, again]


def _rank_in_core(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by core: place within the rows of the same core, and their number."""
    first = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]])) if rows.shape[1] else np.zeros(0, int)
    sizes = np.diff(np.append(first, rows.shape[1]))
    return np.arange(rows.shape[1]) - np.repeat(first, sizes), np.repeat(sizes, sizes)


def _batch(rows: np.ndarray, state: np.ndarray | int) -> pa.RecordBatch:
    state = np.broadcast_to(np.asarray(state, np.int8), rows.shape[1])
    return pa.RecordBatch.from_arrays([pa.array(r) for r in rows] + [pa.array(state)], schema=_ARROW)


def _settle_batch(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sort a batch and settle what it can by itself.

    Of suffixes with one beginning but different surroundings, two are enough to show the others
    that it occurs elsewhere. So however common a passage is, a batch sends on two rows at most.
    """
    arrays = SuffixArrays()
    for repeats in arrays.add(rows):
        yield _batch(repeats, REPEATED)
    place, _ = _rank_in_core(arrays.levels[0])
    yield _batch(arrays.levels[0], np.where(place < 2, OPEN, PARTLY))


def _settle(rows: DataFrame) -> DataFrame:
    """Compare what the batches left open; suffixes found nowhere else are dropped.

    Settled rows pass through, spread over all tasks, so that ``rows`` is computed only once.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = SuffixArrays()
        for batch in batches:
            is_open = pc.equal(batch.column("state"), OPEN)
            yield batch.filter(pc.invert(is_open))
            left = batch.filter(is_open)
            for repeats in arrays.add(np.stack([left.column(c).to_numpy() for c in _COLUMNS])):
                yield _batch(repeats, REPEATED)
        for repeats in arrays.finish():
            yield _batch(repeats, REPEATED)
        if arrays.levels:
            _, sizes = _rank_in_core(arrays.levels[0])
            yield _batch(arrays.levels[0][:, sizes > 1], PARTLY)

    place = F.when(F.col("state") == OPEN, F.col("core")).otherwise(F.xxhash64("doc_id", "place"))
    return rows.repartition(place).mapInArrow(scan, _SCHEMA).select(
        "doc_id", F.shiftright("place", BLOCK.bit_length() - 1).alias("start"),
        F.col("place").bitwiseAND(BLOCK - 1).alias("n"), "state")


def _blocks(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """A text in blocks that overlap by one byte less than ``length``."""
    for at in range(0, max(1, len(data) - length + 1), BLOCK - length + 1):
        yield at, data[at:at + BLOCK]


def _suffix_rows(docs: DataFrame, length: int) -> DataFrame:
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = utf8_column(batch.column(1))
            ids = batch.column(0).to_numpy()
            for first, last in row_slices(offsets, 8 * BLOCK):
                found = []
                for row in range(first, last):
                    for at, block in _blocks(data[offsets[row]:offsets[row + 1]], length):
                        core, reach, start, n = kept_suffixes(block, length)
                        found.append(np.stack([core, reach, np.full(len(core), ids[row]), (start + at) * BLOCK + n]))
                yield from _settle_batch(np.concatenate(found, axis=1))

    return docs.select("doc_id", "text").mapInArrow(sample, _SCHEMA)


def _string_rows(docs: DataFrame, partly: DataFrame, length: int) -> DataFrame:
    """A row for each string that partly repeated suffixes stand for.

    Reads all columns of ``docs``, so that Spark can use its shuffled rows for later joins too.
    """
    places = partly.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("ns"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, held = [], 0
            for doc_id, text, starts, ns in zip(*(batch.column(c) for c in ("doc_id", "text", "starts", "ns"))):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                starts, ns = starts.values.to_numpy(), ns.values.to_numpy()
                at = np.unique(np.repeat(starts, ns) + np.arange(ns.sum()) - np.repeat(np.cumsum(ns) - ns, ns))
                for begin, block in _blocks(data, length):
                    (hashes,) = window_hashes(block, [length])
                    here = at[(at >= begin) & (at < begin + len(hashes))]
                    found.append(np.stack([hashes[here - begin].view(np.int64), np.zeros_like(here),
                                           np.full(len(here), doc_id.as_py()), here * BLOCK + 1]))
                    held += len(here)
                if held > BLOCK:
                    yield from _settle_batch(np.concatenate(found, axis=1))
                    found, held = [], 0
            if found:
                yield from _settle_batch(np.concatenate(found, axis=1))

    return docs.join(places, "doc_id").mapInArrow(look_up, _SCHEMA)


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``start`` and ``n``: from ``start`` on, each of the next ``n`` positions begins
    a string of ``length`` bytes that also begins earlier, in a document with a smaller id or
    before it in the same one. ``doc_id`` must be unique and not null."""
    suffixes = written(_settle(_suffix_rows(docs, length)), "suffixes")
    strings = _settle(_string_rows(docs, suffixes.filter(F.col("state") == PARTLY), length))
    return suffixes.union(strings).filter(F.col("state") == REPEATED).select("doc_id", "start", "n")


def covered_spans(starts: np.ndarray, ns: np.ndarray, length: int) -> np.ndarray:
    """Begin and end of the longest runs of bytes that the repeated strings cover."""
    order = np.argsort(starts, kind="stable")
    begins = starts[order]
    ends = np.maximum.accumulate(begins + ns[order] + length - 1)
    new = np.concatenate([[True], begins[1:] > ends[:-1]])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(begins) - 1)
    return np.stack([begins[new], ends[last]], axis=1)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Take every byte out of ``text`` that lies in a string of ``length`` bytes which also
    begins earlier; see ``repeated_strings``.

    Keeps all columns and adds ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and
    ``n_spans``. Strings are judged on the texts as given. A null text counts as empty. Rows
    without an id come last; among rows that share one, or have none, those whose texts have the
    smaller hash are earlier, and of equal rows one is.
    """
    return _cut_repeats(docs, length, readable=False)


def _cut_repeats(docs: DataFrame, length: int, readable: bool) -> DataFrame:
    """See ``remove_repeats``. If ``readable``, ``text`` is what is left, and ``kept`` stays empty.

    One step does it all, since each further Python step in a task has a process of its own, which
    keeps its memory for later tasks.
    """
    names = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    others = F.struct(*(c for c in names if c != "text")).alias("own")
    docs = numbered(docs.select(others, "doc_id", "text")).filter(F.col("number").isNotNull()).select(
        "own", F.col("number").alias("doc_id"), "text")
    found = repeated_strings(docs, length).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("n").alias("ns"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows, texts = [], []
                for text, starts, ns in zip(*part.columns[1:]):
                    data = (text.as_py() or "").encode()
                    spans = covered_spans(starts.values.to_numpy(), ns.values.to_numpy(), length) \
                        if starts.is_valid else np.zeros((0, 2), np.int64)
                    edges = [0, *spans.ravel().tolist(), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    if readable:
                        texts.append(kept.decode("utf-8", "ignore") if len(spans) else text.as_py())
                    rows.append((b"" if readable else kept, len(data), len(data) - len(kept), len(spans)))
                kept, *counts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, part.column(1).type) if readable else part.column(1),
                     pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)],
                    ["own", "text", "kept", "n_bytes", "n_removed", "n_spans"])

    zero = F.lit(0).cast("long")
    schema = docs.select("own", "text", F.lit(b"").alias("kept"), zero.alias("n_bytes"), zero.alias("n_removed"),
                         zero.alias("n_spans")).schema
    return docs.join(found, "doc_id", "left").select("own", "text", "starts", "ns").mapInArrow(
        cut, schema).select(*(F.col("text") if c == "text" else F.col("own")[c].alias(c) for c in names),
                            "kept", "n_bytes", "n_removed", "n_spans")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeats taken out of ``text``, for texts that have anything left.

    Characters that a cut leaves incomplete go too. Texts without repeats stay as they are.
    """
    cut = _cut_repeats(docs, length, readable=True)
    return cut.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes"))).select(docs.columns)


def clean_document_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated strings of 100 bytes from the whole ``documents`` table and digest what
    is left of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))

"""Groups of texts whose SimHash fingerprints differ in few bits.

Fingerprints are cut into a ring of segments, one more than bits may differ. If two differ in no
more bits than that, there is a segment from which differences add up slowly: none in it, at most
one in it and the next, at most two in three, and so on around the ring. The first two of these
conditions make the join key, so a pair meets only where 26 bits agree but for one. The longer
chains are checked next, and only what passes them all is compared bit by bit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodeloom.llm.components import connected_components
from nodeloom.llm.tables import written
from nodeloom.session import read_table

SHINGLE_WORDS = 5
MOST_BITS = 4
SEED = 42
BLOCK = 1 << 22
# Keys that more fingerprints share are compared part against part.
CELL = 20_000
_GAP = re.compile(rb"[\x20\x09-\x0D]")


def _blocks(text: bytes) -> Iterator[bytes]:
    """The text in pieces of about ``BLOCK`` bytes that end between words."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + BLOCK)
        end = gap.end() if gap else len(text)
        yield text[at:end]
        at = end


def _hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of each ``size`` words in a row, joined by blanks."""
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    digest = xxhash.xxh64_intdigest
    return np.array([digest(line[a:b], SEED) for a, b in zip(starts.tolist(), (ends[size - 1:] - 1).tolist())], np.uint64)


def fingerprint(text: bytes, size: int) -> int:
    """A bit is 1 if it is set in more than half of the hashes of the text's shingles. A to Z are
    lower-cased. Fewer words than ``size`` form one shingle; no words give 0."""
    ones, total, words = np.zeros(64, np.int64), 0, []
    for block in _blocks(text):
        words += block.lower().split()
        if len(words) >= size:
            bits = _hashes(words, size).view(np.uint8)
            for at in range(0, len(bits), 1 << 20):
                ones += np.unpackbits(bits[at:at + (1 << 20)], bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
            total += len(words) - size + 1
            words = words[len(words) - size + 1:]
    if not total and words:
        ones, total = np.unpackbits(_hashes(words, len(words)).view(np.uint8), bitorder="little").astype(np.int64), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a long, of every document. A null text is empty."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint((text.as_py() or "").encode(), size) for text in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "bits": pa.array(bits.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(take, "doc_id long, bits long")


def _segments(most: int) -> list[tuple[int, int]]:
    """First bit and width of each segment of the ring."""
    ends = [64 * i // (most + 1) for i in range(most + 2)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def ring_keys(sets: DataFrame, most: int) -> DataFrame:
    """``first``, ``key`` and ``bits``: from each segment of the ring, its value with that of the next one.

    The next one may differ in one bit. Of two values that do, one has an odd number of ones; that
    one is listed under all its neighbours too.
    """
    segments, rows = _segments(most), []
    for i, (at, width) in enumerate(segments):
        start, long = segments[(i + 1) % len(segments)]
        own = F.shiftrightunsigned("bits", at).bitwiseAND(F.lit((1 << width) - 1))
        following = F.shiftrightunsigned("bits", start).bitwiseAND(F.lit((1 << long) - 1))
        flips = F.when(F.bit_count(following) % 2 == 1, F.array(*[F.lit(0)] + [F.lit(1 << b) for b in range(long)])).otherwise(
            F.array(F.lit(0)))
        rows.append(F.transform(flips, lambda flip: F.struct(
            F.lit(i).alias("first"), (F.shiftleft(own, long) + following.bitwiseXOR(flip.cast("long"))).alias("key"))))
    return sets.select("bits", F.explode(F.flatten(F.array(*rows))).alias("at")).select("at.first", "at.key", "bits")


def _passes(one: np.ndarray, other: np.ndarray, first: np.ndarray, most: int) -> np.ndarray:
    """Whether differences add up slowly enough from segment ``first`` on, for every chain."""
    segments, differ = _segments(most), one ^ other
    masks = np.array([((1 << width) - 1) << at for at, width in segments], np.uint64)
    left = np.arange(len(one))
    total = np.zeros(len(one), np.int64)
    for length in range(len(segments)):
        total = total + np.bitwise_count(differ[left] & masks[(first[left] + length) % len(segments)])
        fits = total <= length
        left, total = left[fits], total[fits]
    out = np.zeros(len(one), bool)
    out[left] = True
    return out


def link_neighbours(cells: np.ndarray, first: np.ndarray, bits: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect what is similar within each run of equal ``cells``: one fewer than its
    members for each group, however many pairs are similar."""
    parent, links = np.arange(len(bits)), []

    def roots(x: np.ndarray) -> np.ndarray:
        while True:
            up = parent[x]
            if np.array_equal(up, x):
                return x
            x = up

    one, step = np.arange(len(bits)), 1
    while len(one):
        one = one[one + step < len(bits)]
        one = one[cells[one] == cells[one + step]]
        apart = one[roots(one) != roots(one + step)] if links else one
        for at in apart[_passes(bits[apart], bits[apart + step], first[apart], most)].tolist():
            a, b = int(roots(np.array([at]))[0]), int(roots(np.array([at + step]))[0])
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((at, at + step))
        step += 1
    return links


def similar_fingerprints(sets: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """``a`` and ``b``: enough pairs of the different ``bits`` to connect all that differ in at most
    ``most`` bits."""
    keys = ring_keys(sets, most)
    crowded = keys.groupBy("first", "key").agg(F.ceil(F.count("*") / CELL).alias("parts")).where("parts > 1")
    keys = keys.join(crowded, ["first", "key"], "left").fillna(1, ["parts"])
    own = F.pmod(F.xxhash64("bits"), F.col("parts"))
    keys = keys.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    cells = keys.select("first", "bits", F.xxhash64("first", "key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, first, bits in _whole_cells(batches):
            links = np.array(link_neighbours(cell, first, bits.view(np.uint64), most), np.int64).reshape(-1, 2)
            yield pa.record_batch({"a": pa.array(bits[links[:, 0]]), "b": pa.array(bits[links[:, 1]])})

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")


def _whole_cells(batches: Iterator[pa.RecordBatch], rows: int = 500_000) -> Iterator[list[np.ndarray]]:
    """Columns ``cell``, ``first`` and ``bits`` of many rows at a time, never parting a cell."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            table = pa.Table.from_batches(held)
            cell = table["cell"].to_numpy()
            cut = int(np.flatnonzero(cell != cell[-1])[-1]) + 1 if cell[0] != cell[-1] else 0
            if cut:
                yield [table[name].to_numpy()[:cut] for name in ("cell", "first", "bits")]
            held = table.slice(cut).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield [table[name].to_numpy() for name in ("cell", "first", "bits")]


def similar_groups(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``fingerprint`` has 16 hex digits. Documents whose fingerprints differ in at most ``most`` bits
    are linked; ``component_id`` is the smallest id that links lead to. Texts without words, nulls
    included, have the fingerprint 0 and are linked like others. Repeated rows are linked like
    other copies, rows without a ``doc_id`` too. Other columns are ignored.
    """
    table = written(fingerprints(docs, size), "fingerprints")
    sets = written(table.groupBy("bits").agg(F.min("doc_id").alias("smallest")), "different-fingerprints")
    groups = connected_components(similar_fingerprints(sets.select("bits"), most)).toDF("bits", "group")
    sets = sets.join(groups, "bits", "left").withColumn("group", F.coalesce("group", "bits"))
    smallest = sets.groupBy("group").agg(F.min("smallest").alias("component_id"))
    found = sets.select("bits", "group").join(smallest, "group").select("bits", "component_id")
    return table.join(found, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def group_document_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the ``documents`` table by fingerprints of four-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), size=4, most=4)

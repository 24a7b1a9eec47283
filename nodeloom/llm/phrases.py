"""Finds phrases whose words occur together far more often than apart.

Each word is counted once, with the words that follow it: a window as long as the longest phrase,
padded where its piece of text ends. Counts of shorter phrases follow from those of the windows
that they begin, by a rollup. Before it, the last words of rare windows are replaced by padding.
That changes no count of a phrase that is frequent enough, and leaves few rows to roll up.

Words are told apart by 64-bit hashes and spelled out for the phrases found alone.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodeloom.llm.tables import written
from nodeloom.llm.text_hashing import row_slices, scramble, utf8_column, word_hashes
from nodeloom.session import read_table

LONGEST = 3
LEAST_COUNT = 10
MOST_PHRASES = 2000
NO_LANGUAGE = "und"
PADDING = 0
# Windows that a task counts before it hands them on.
HELD_WINDOWS = 1_000_000
# Tasks over which the windows of one first word are spread.
WORD_PARTS = 16

_BREAKS = b".,;:!?\n\x0b\x0c\r"
# Bytes as they count: A to Z lower-cased, every end of a piece a line feed, tabs blanks.
_READ_AS = np.array([10 if b in _BREAKS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For some rows at a time: their bytes, and the start, hash, row and piece of each word."""
    offsets, data = utf8_column(batch["text"])
    for first, last in row_slices(offsets):
        begin, end = int(offsets[first]), int(offsets[last])
        apart = np.full(end - begin + last - first, 10, np.uint8)
        bounds = offsets[first:last + 1] - begin + np.arange(last - first + 1)
        keep = np.ones(len(apart), bool)
        keep[bounds[1:] - 1] = False
        apart[keep] = _READ_AS[data[begin:end]]
        starts, hashes = word_hashes(apart, lower=False)
        pieces = np.searchsorted(np.flatnonzero(apart == 10), starts)
        yield apart, starts, hashes, first + np.searchsorted(bounds, starts, side="right") - 1, pieces


def _count_windows(langs: np.ndarray, words: np.ndarray, pieces: np.ndarray,
                   longest: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Language, hashes and number of all different windows: each word with those that follow it in its piece.

    They are ordered by their first words, which compresses well. Only different windows are ever spelled out.
    """
    def following(at: np.ndarray | slice, k: int) -> np.ndarray:
        """The words ``k`` places after those ``at``, or padding."""
        later = np.full(len(words), PADDING, np.uint64)
        np.copyto(later[:len(words) - k], words[k:], where=pieces[k:] == pieces[:len(words) - k])
        return later[at]

    key = langs.view(np.uint64)
    for k in range(longest):
        key = scramble(key * np.uint64(0x9E3779B97F4A7C15) + following(slice(None), k))
    order = np.argsort(key)
    key = key[order]
    begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    counts, one = np.diff(begins, append=len(key)), order[begins]
    del key, order, begins
    by_word = np.lexsort((following(one, 1 % longest), words[one]))
    one = one[by_word]
    return langs[one], [following(one, k) for k in range(longest)], counts[by_word]


def count_windows(docs: DataFrame, longest: int) -> DataFrame:
    """``lang`` as in ``docs``, a long, the hashes ``w1``, ``w2`` and so on, and ``n``; each task merges equal windows."""
    names = [f"w{k + 1}" for k in range(longest)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last_piece = [], 0, 0

        def merged() -> Iterator[pa.RecordBatch]:
            columns = [np.concatenate(column) for column in zip(*held)]
            held.clear()
            langs, windows, counts = _count_windows(*columns, longest)
            del columns
            for at in range(0, len(langs), 100_000):
                part = slice(at, at + 100_000)
                columns = [pa.array(column[part].view(np.int64)) for column in (langs, *windows, counts)]
                yield pa.record_batch(columns, ["lang", *names, "n"])

        for batch in batches:
            row_langs = batch["lang"].to_numpy()
            for _, _, words, rows, pieces in _words(batch):
                if held and size + len(words) > HELD_WINDOWS:
                    yield from merged()
                    size = 0
                if len(words):
                    held.append((row_langs[rows], words, pieces + last_piece))
                    size, last_piece = size + len(words), last_piece + int(pieces[-1]) + 1
        if held:
            yield from merged()

    return docs.mapInArrow(count, f"lang long, {', '.join(f'{w} long' for w in names)}, n long")


def _run_sums(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, where its run of equal keys begins and the run's sum of ``n``."""
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    lengths = np.diff(np.append(begins, len(keys)))
    return np.repeat(begins, lengths), np.repeat(np.add.reduceat(n, begins), lengths)


def _cut_rare(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Replace the last word of windows that occur less than ``least`` times by padding, and all but the
    first word where the first two are that rare together.

    Rows come in the order of ``key``, a hash of the first two words followed by one of the others. If
    different windows share a hash, some rare ones are kept, which does no harm. Rows that still are
    too few wait for the next batch.
    """
    waiting, begun = np.zeros((0, 0), np.int64), (None, None)
    for batch in itertools.chain(batches, [None]):
        new = [np.stack([c.to_numpy() for c in batch.columns])] if batch else []
        rows = np.concatenate([waiting, *new], axis=1) if waiting.size else new[0] if new else waiting
        if not rows.size:
            continue
        key, words, n = rows[0], rows[3:-1], rows[-1]
        (pair_begins, pairs), (begins, windows) = _run_sums(key >> 32, n), _run_sums(key, n)
        pairs, windows = (pairs >= least) | (key >> 32 == begun[0]), (windows >= least) | (key == begun[1])
        ready = pair_begins[-1] if not pairs[-1] else begins[-1] if not windows[-1] else len(key)
        if batch:
            begun, waiting = (key[-1] >> 32 if pairs[-1] else None, key[-1] if windows[-1] else None), rows[:, ready:]
        else:
            ready = len(key)
        words = np.where(pairs, words, PADDING)
        words[-1] = np.where(windows, words[-1], PADDING)
        columns = [pa.array(c[:ready]) for c in (*rows[1:3], *words, n)]
        yield pa.record_batch(columns, ["lang", *[f"w{k}" for k in range(1, len(columns) - 1)], "n"])


def count_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase`` (an array of word hashes) and ``n``: all single words, and all phrases of
    up to ``longest`` words that occur ``least`` times."""
    words = [f"w{k + 1}" for k in range(longest)]
    # All windows with the same first two words meet in one task, and those with the same first word in a few.
    windows = count_windows(docs, longest).repartition("lang", "w1", F.pmod("w2", F.lit(WORD_PARTS)))
    key = F.shiftleft(F.xxhash64("lang", *words[:2]), 32).bitwiseOR(F.shiftrightunsigned(F.xxhash64("lang", *words), 32))
    windows = windows.select(key.alias("key"), "lang", *words, "n").sortWithinPartitions("key")
    kept = windows.mapInArrow(lambda batches: _cut_rare(batches, least), windows.drop("key").schema)
    kept = kept.groupBy("lang", *words).agg(F.sum("n").alias("n"))
    sums = kept.rollup("lang", *words).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    # A rollup row that leaves out k columns has the bits of the last k set.
    length = longest - F.bit_count("left_out")
    phrase = F.slice(F.array(*words), 1, F.greatest(length, F.lit(0)))
    sums = sums.select("lang", phrase.alias("phrase"), "n").where(F.get("phrase", F.size("phrase") - 1) != PADDING)
    return sums.where((F.size("phrase") == 1) | (F.col("n") >= least))


def weakest_cuts(counts: DataFrame, least: int) -> DataFrame:
    """Phrases of two and more words that occur ``least`` times, with the counts ``l`` and ``r`` of the two
    parts that explain the phrase best, and the ``score`` that this cut leaves it."""
    phrases = counts.where((F.size("phrase") > 1) & (F.col("n") >= least)).select("lang", "phrase", F.col("n").alias("a"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("phrase", 1, F.col("k")).alias("head"),
                       F.slice("phrase", F.col("k") + 1, F.size("phrase")).alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("(1000000 * cast(a as decimal(16,0)) * cast(a as decimal(16,0))) "
                   "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    best = F.min_by(F.struct("l", "r", "score"), F.struct("score", "k"))
    return cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(best.alias("cut")).select(
        "lang", "phrase", "a", "cut.*")


def _inner_phrases(longest: int) -> Column:
    """All shorter phrases of two and more words inside ``phrase``."""
    parts = [F.when(F.size("phrase") >= at + length, F.slice("phrase", at + 1, length))
             for length in range(2, longest) for at in range(longest - length + 1)]
    whole = F.array_compact(F.array(*parts))
    return F.array_distinct(F.filter(whole, lambda part: F.size(part) < F.size("phrase")))


def without_fragments(phrases: DataFrame, longest: int, percent: int) -> DataFrame:
    """Drop phrases that occur inside a longer one in at least ``percent`` hundredths of all cases."""
    if longest < 3:
        return phrases
    inside = phrases.where(F.size("phrase") > 2).select("lang", F.col("a").alias("longer"), F.explode(_inner_phrases(longest)).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return phrases.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).drop("longer")


def spelled_words(docs: DataFrame) -> DataFrame:
    """``hash`` and ``word`` of all words, with repeats."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, starts, hashes, _, _ in _words(batch):
                found, first = np.unique(hashes, return_index=True)
                gaps = np.flatnonzero((data == 10) | (data == 32))
                starts = starts[first]
                ends = gaps[np.searchsorted(gaps, starts)]
                text = data.tobytes()
                words = [text[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch({"hash": pa.array(found.view(np.int64)), "word": pa.array(words, pa.string())})

    return docs.mapInArrow(spell, "hash long, word string")


def _spelled(phrases: DataFrame, docs: DataFrame) -> DataFrame:
    """``phrase`` as text."""
    words = phrases.select("lang", F.col("phrase").alias("key"), F.posexplode("phrase").alias("at", "hash"))
    known = spelled_words(docs).join(words.select("hash").distinct(), "hash", "left_semi").distinct()
    words = words.join(known, "hash").groupBy("lang", "key").agg(
        F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    text = words.select("lang", F.col("key").alias("phrase"), F.array_join("words.word", " ").alias("text"))
    return phrases.join(text, ["lang", "phrase"]).drop("phrase").withColumnRenamed("text", "phrase")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, most: int = MOST_PHRASES,
                 percent: int = 50) -> DataFrame:
    """The ``most`` strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut at ``. , ; : ! ?`` and line ends; phrases of two to ``longest`` words never cross a
    cut. ``a`` is how often the phrase occurs, at least ``least`` times, and ``n`` counts all words of the
    language. A phrase can be cut into a head and a rest that occur ``l`` and ``r`` times;
    ``score`` is a million times ``a * a / (l * r)``, rounded down, for the cut that makes it smallest.
    Phrases that mostly occur as part of a longer one are dropped. A null ``lang`` counts as
    ``und``, a null text as empty. Repeated rows count each time, and other columns are ignored.
    """
    named = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("name"), "text")
    docs = named.select(F.xxhash64("name").alias("lang"), "text")
    counts = written(count_phrases(docs, longest, least), "phrase-counts")
    totals = counts.where(F.size("phrase") == 1).groupBy("lang").agg(F.sum("n").alias("total"))
    found = written(weakest_cuts(counts, least), "phrase-scores")
    # Only these can be among the first ones, whatever their words are.
    rank = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    found = without_fragments(found, longest, percent).withColumn("rank", rank).where(F.col("rank") <= most)
    found = written(found.drop("rank"), "first-phrases")
    names = named.select("name").distinct().select("name", F.xxhash64("name").alias("lang"))
    found = _spelled(found, docs).join(totals.join(names, "lang"), "lang").withColumn("lang", F.col("name"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def collocate_document_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the ``documents`` table."""
    return collocations(read_table(spark, tables_dir, "documents"))

"""Scoring whole documents by a word-frequency model and a recurrent language model.

Word counts are taken over all training documents. The commonest words are known to every task;
the counts of the others are joined to the documents that hold them. The recurrent model
predicts the commonest words and one token for all others, whose own frequencies then tell
which of them it is, so that every text has a proper probability. It learns from all training
documents too, in the tasks that read them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodeloom.llm.recurrent import RATE, START, WORDS, Learner, RecurrentModel
from nodeloom.llm.tables import written
from nodeloom.llm.text_hashing import row_slices, utf8_column, words_of_rows
from nodeloom.session import read_table

KNOWN_WORDS = 500_000
PARTS = 6
WORDS_AT_ONCE = 1_000_000
# Words of a part that are worth a learner of their own, whose state has to be sent on.
LEAST_WORDS = 250_000

# Stands for the end of a text among the word hashes.
END = np.uint64(0)
OTHER = 0


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, token hashes and the tokens' begin by row, for some rows at a time."""
    offsets, data = utf8_column(batch.column(batch.num_columns - 1))
    for first, last in row_slices(offsets):
        words, begins = words_of_rows(offsets, data, first, last)
        yield first, np.insert(words, begins[1:], END), begins + np.arange(len(begins))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n`` over all texts; each text ends with one more token."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [t for _, t, _ in _tokens(batch)]
            if tokens:
                words, n = np.unique(np.concatenate(tokens), return_counts=True)
                yield pa.record_batch({"word": pa.array(words.view(np.int64)), "n": pa.array(n, pa.int64())})

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class WordTable:
    """The commonest words in order of their hashes, with counts and numbers in the model, and
    the totals of tokens and different words: all, and those the model doesn't tell apart."""

    words: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    tokens: int
    distinct: int
    other_tokens: int
    other_distinct: int

    @classmethod
    def collect(cls, counts: DataFrame, most: int = KNOWN_WORDS) -> WordTable:
        tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        known = counts.orderBy(F.desc("n"), "word").limit(most).toArrow()
        words, n = known["word"].to_numpy().view(np.uint64), known["n"].to_numpy()
        by_count = np.lexsort((words, -n))
        modelled = by_count[words[by_count] != END][:WORDS - 2]
        numbers = np.full(len(words), OTHER)
        numbers[modelled] = np.arange(2, 2 + len(modelled))
        numbers[words == END] = START
        order = np.argsort(words)
        told = numbers != OTHER
        return cls(words[order], n[order], numbers[order], tokens, distinct,
                   tokens - int(n[told].sum()), distinct - int(told.sum()))

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if not among the commonest) and number in the model of each token."""
        if not len(self.words):
            return np.zeros(len(tokens), np.int64), np.where(tokens == END, START, OTHER)
        different, which = np.unique(tokens, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, different), len(self.words) - 1)
        known = self.words[at] == different
        numbers = np.where(known, self.numbers[at], np.where(different == END, START, OTHER))
        return np.where(known, self.counts[at], 0)[which], numbers[which]

    def model_counts(self) -> np.ndarray:
        counts = np.zeros(WORDS)
        counts[self.numbers] = self.counts
        counts[OTHER] = self.other_tokens
        return counts


def _number(docs: DataFrame, table: WordTable) -> DataFrame:
    """``part`` and ``numbers`` (in the model, two bytes each) of each text; each task deals its
    texts out evenly over the parts."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in batches:
            for _, tokens, begins in _tokens(batch):
                numbers = np.split(shared.value.find(tokens)[1].astype(np.int16), begins[1:-1])
                parts = np.arange(row, row + len(numbers)) % PARTS
                row += len(numbers)
                yield pa.record_batch({"part": pa.array(parts, pa.int32()),
                                       "numbers": pa.array([n.tobytes() for n in numbers], pa.binary())})

    return docs.select("text").mapInArrow(number, "part int, numbers binary")


def _average(a: tuple[int, np.ndarray | None], b: tuple[int, np.ndarray | None]) -> tuple[int, np.ndarray | None]:
    """Mean of two learners' states, weighted by the words that each learned from."""
    if not a[0] or not b[0]:
        return a if a[0] else b
    words = a[0] + b[0]
    return words, a[1] + (b[1] - a[1]) * np.float32(b[0] / words)


def fit(docs: DataFrame, table: WordTable) -> RecurrentModel:
    """Train the recurrent model on all texts, where they lie.

    The texts are learned in ``PARTS`` parts. For each, every task goes on from the common state
    with its own texts; then the states are averaged in a tree, so that the driver receives few
    of them however many tasks there are. Many small files are read by few tasks.
    """
    context = docs.sparkSession.sparkContext
    numbered = written(_number(docs, table), "numbered-words")
    learners = max(1, table.tokens // (PARTS * LEAST_WORDS))
    state = Learner.start(table.model_counts()).state
    for part in range(PARTS):
        shared = context.broadcast(state)
        rate = RATE * (1 - part / PARTS)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, rate=rate) -> Iterator[pa.RecordBatch]:
            learner, held, size, words = Learner(shared.value.copy()), [], 0, 0
            for batch in batches:
                for text in batch.column("numbers"):
                    held.append(text.as_py())
                    size += len(held[-1]) // 2
                    if size >= WORDS_AT_ONCE:
                        learner.learn(np.frombuffer(b"".join(held), np.int16), rate)
                        held, size, words = [], 0, words + size
            learner.learn(np.frombuffer(b"".join(held), np.int16), rate)
            if words + size:
                yield pa.record_batch({"words": pa.array([words + size]), "state": pa.array([learner.state.tobytes()])})

        texts = numbered.filter(F.col("part") == part).select("numbers").coalesce(learners)
        learned = texts.mapInArrow(learn, "words long, state binary")
        states = learned.rdd.map(lambda r: (r["words"], np.frombuffer(r["state"], np.float32).reshape(3, -1)))
        words, found = states.treeAggregate((0, None), _average, _average, depth=3)
        state = found if words else state
        shared.destroy()
    return Learner(state.copy()).model


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Add two log10 probabilities of each whole text to the rows of ``docs``.

    Columns of ``docs`` but ``text``, then ``n_tokens`` (words and the end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (each token by its count plus one) and
    ``score`` (by the recurrent model). A null text counts as empty; A to Z are lower-cased.
    ``training`` needs only ``text``.
    """
    counts = written(count_words(training), "word-counts")
    table = WordTable.collect(counts)
    shared = docs.sparkSession.sparkContext.broadcast((table, fit(training, table)))
    others = [c for c in docs.columns if c != "text"]
    docs = docs.select(F.struct(*others).alias("own"), "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, model = shared.value
        row = TaskContext.get().partitionId() << 40
        unseen, unseen_other = (np.log10(n) for n in (
            table.tokens + table.distinct + 1, table.other_tokens + table.other_distinct + 1))
        for batch in batches:
            numbers, sizes, known, base, other, rare = [], [], [], [], [], []
            for _, tokens, begins in _tokens(batch):
                count, number = table.find(tokens)
                logs = np.log10(np.maximum(count, 1) + (count > 0))
                by_row = lambda values, at=begins[:-1]: np.add.reduceat(values, at)
                numbers.append(number.astype(np.int16))
                sizes.append(np.diff(begins))
                known.append(by_row((count > 0).astype(np.int64)))
                base.append(by_row(logs - unseen))
                other.append(by_row(np.where(number == OTHER, logs - unseen_other, 0)))
                gone = count == 0
                cuts = np.cumsum(by_row(gone.astype(np.int64)))[:-1]
                rare += np.split(tokens[gone].view(np.int64), cuts)
            if not sizes:
                continue
            size = np.concatenate(sizes)
            logs = model.score(np.concatenate(numbers), np.concatenate([[0], np.cumsum(size)]))
            yield pa.record_batch({
                "row": pa.array(np.arange(row, row + len(size))), "own": batch.column(0),
                "n_tokens": pa.array(size, pa.int64()), "n_known": np.concatenate(known),
                "base_score": np.concatenate(base), "score": logs / np.log(10) + np.concatenate(other),
                "rare": pa.array(rare, pa.list_(pa.int64()))})
            row += len(size)

    schema = docs.select(
        F.lit(0).cast("long").alias("row"), "own", F.lit(0).cast("long").alias("n_tokens"),
        F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"),
        F.array().cast("array<long>").alias("rare")).schema
    scored = written(docs.mapInArrow(score, schema), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "own.*", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(table.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def score_document_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from about six sevenths of them.

    A document is held out if the CRC-32 of its id, as text, leaves 2 when divided by 7.
    """
    docs = read_table(spark, tables_dir, "documents")
    remainder = F.crc32(F.col("doc_id").cast("string")) % 7
    held_out = F.coalesce(remainder == 2, F.lit(False))
    return score_documents(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.filter(~held_out))

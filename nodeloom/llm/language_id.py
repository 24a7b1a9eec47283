"""Language identification of whole texts.

Character n-grams of one to three characters are hashed and weighted by TF-IDF. A multinomial
logistic regression over them is trained by following the regularised leader with elastic-net
penalties, which leaves most weights at zero. A temperature, fitted on documents kept out of
training, turns its outputs into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodeloom.session import read_table

BUCKETS = 1 << 15
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"

_CHUNK = 1 << 20
_LETTER = regex.compile(r"\p{L}")
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's n-grams, lower-cased, and how often each occurs."""
    total = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), _CHUNK):
        before = min(at, 2)  # so that n-grams run on from the chunk before
        part = text[at - before:at + _CHUNK].lower().encode("utf-32-le", "surrogatepass")
        chars = np.frombuffer(part, np.uint32)
        one = chars * _MIX[0]
        two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * _MIX[1] + one[1:]
        three = (two[:-1] ^ (two[:-1] >> np.uint32(15))) * _MIX[2] + one[2:]
        new = [one[before:], two[max(before - 1, 0):], three]
        total += np.bincount(np.concatenate(new) >> np.uint32(17), minlength=BUCKETS)
    found = np.flatnonzero(total)
    return found, total[found]


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, weights by bucket and language, and the temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def features(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return tf_idf(self.idf, buckets, counts)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; ``und`` with 0 for a null or a text without letters."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        buckets, counts = ngram_counts(text)
        outputs = self.features(buckets, counts) @ self.weights[buckets] + self.bias
        chances = softmax(outputs / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def softmax(outputs: np.ndarray) -> np.ndarray:
    e = np.exp(outputs - outputs.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def tf_idf(idf: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    x = (1 + np.log(counts)) * idf[buckets]
    return x / max(1e-12, float(np.sqrt(x @ x)))


def train_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int = 3,
                  alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases by the FTRL-proximal rule with per-coordinate steps.

    ``rows`` holds buckets, values and class. The bias is the weight of one more feature that
    is always 1.
    """
    leader = np.zeros((BUCKETS + 1, classes))
    squares = np.zeros((BUCKETS + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = leader[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2)

    order = np.random.default_rng(5)
    for _ in range(passes):
        for row in order.permutation(len(rows)):
            buckets, values, target = rows[row]
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            now = weights(at)
            error = softmax(x @ now)
            error[target] -= 1
            gradient = x[:, None] * error
            more = squares[at] + gradient ** 2
            leader[at] += gradient - (np.sqrt(more) - np.sqrt(squares[at])) / alpha * now
            squares[at] = more
    final = weights(slice(None))
    return final[:-1].astype(np.float32), final[-1]


def best_temperature(outputs: np.ndarray, targets: np.ndarray) -> float:
    """The divisor of the outputs under which the targets are likeliest."""
    tried = np.exp(np.linspace(np.log(0.05), np.log(10), 60))
    loss = [-np.log(softmax(outputs / t)[np.arange(len(targets)), targets] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of all documents with a text, and of those with each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total[ngram_counts(text.as_py())[0]] += 1
                total[BUCKETS] += 1
        found = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(found, pa.int64()), "docs": pa.array(total[found])})

    frequencies = np.zeros(BUCKETS + 1, np.int64)
    counted = docs.select("text").dropna().mapInArrow(count, "bucket long, docs long")
    for row in counted.groupBy("bucket").agg(F.sum("docs").alias("docs")).collect():  # at most BUCKETS + 1
        frequencies[row["bucket"]] = row["docs"]
    return int(frequencies[BUCKETS]), frequencies[:BUCKETS]


def fit_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    Document frequencies cover all rows. The classifier sees at most ``per_language`` documents
    of each language, picked by the hash of their text; every fifth of them sets the
    temperature instead of being trained on. Only documents whose hashes lie in a range that
    holds about four times as many different texts are put in order, however common a language is.
    """
    docs = docs.select("text", "lang").dropna()
    n_docs, frequencies = document_frequencies(docs)
    sizes = docs.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))  # one row per language
    place = F.shiftrightunsigned("pick", 12) / float(1 << 52)
    picks = docs.select("lang", F.xxhash64("text").alias("pick")).join(F.broadcast(sizes), "lang").filter(
        place * F.col("texts") < 4 * per_language).select("lang", "pick").distinct()
    order = Window.partitionBy("lang").orderBy("pick")
    picks = picks.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language)
    chosen = docs.withColumn("pick", F.xxhash64("text")).join(
        F.broadcast(picks.drop("n")), ["lang", "pick"], "left_semi").dropDuplicates(["lang", "pick"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_counts(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch({
                "lang": batch.column("lang"), "pick": batch.column("pick"),
                "buckets": pa.array([b.astype(np.int32) for b, _ in found], pa.list_(pa.int32())),
                "counts": pa.array([c.astype(np.int32) for _, c in found], pa.list_(pa.int32()))})

    sample = chosen.select("lang", "pick", "text").mapInArrow(
        count, "lang string, pick long, buckets array<int>, counts array<int>").toArrow()
    order_of = np.argsort(sample["pick"].to_numpy(), kind="stable")
    names = np.array(sample["lang"].to_pylist(), dtype=object)[order_of]
    languages = sorted(set(names))
    idf = np.log((1 + n_docs) / (1 + frequencies)) + 1
    rows = []
    for at, name in zip(order_of.tolist(), names):
        buckets, counts = (sample[c][at].values.to_numpy() for c in ("buckets", "counts"))
        rows.append((buckets, tf_idf(idf, buckets, counts), languages.index(name)))
    if not rows:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    kept_out = rows[::5]
    trained = [r for i, r in enumerate(rows) if i % 5] or rows
    weights, bias = train_weights(trained, len(languages))
    outputs = np.array([x @ weights[b] + bias for b, x, _ in kept_out])
    return LanguageModel(languages, idf, weights, bias,
                         best_temperature(outputs, np.array([t for *_, t in kept_out])))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, from its ``text`` alone.

    A null text or one without any letter gives ``und`` with score 0. Columns of these names
    are replaced, all others kept.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(place)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(predict, schema)


def identify_document_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learning from two thirds of the labelled ones.

    A document is held out from learning if the CRC-32 of its id, as text, leaves 1 when
    divided by 3.
    """
    docs = read_table(spark, tables_dir, "documents")
    remainder = F.crc32(F.col("doc_id").cast("string")) % 3
    model = fit_language_model(docs.filter(remainder != 1))
    held_out = F.coalesce(remainder == 1, F.lit(False))
    return predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")

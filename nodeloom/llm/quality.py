"""Quality rules and a target-likeness score for documents, in Spark's own functions alone.

The rules count words, symbols, repeated lines and repeated three-word windows. Documents
that pass them are judged by how much likelier their words are under a trusted collection than
under the raw corpus: both are multinomials over hashed words and word pairs, and the sum of
log ratios is divided by the number of such n-grams.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nodeloom.llm.tables import written
from nodeloom.session import read_table

SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
BUCKETS = 10_000
LABELLED_SAMPLE = 20_000
# A bucket counts if the trusted documents hold so many standard deviations more or less of it
# than all documents do.
LEAST_DEVIATIONS = 3


def _with_words(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("words", F.filter(F.split(text, SPACES), lambda w: w != ""))


def _ngrams() -> Column:
    """Buckets of the words and of the pairs of neighbouring words in ``words``."""
    words, pairs = F.col("words"), F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0)))
    half = BUCKETS // 2  # the many different pairs would blur the words' counts
    bucket = lambda *w: F.pmod(F.xxhash64(*w), F.lit(half)).cast("int")
    return F.concat(F.transform(words, lambda w: bucket(w)),
                    F.transform(pairs, lambda w, i: bucket(w, F.get("words", i + 1)) + half))


def labelled_sample(trusted_ids: DataFrame, rejected_ids: DataFrame, most: int = LABELLED_SAMPLE) -> DataFrame:
    """At most ``most`` ids of each kind, picked by hash: ``labelled_id``, ``good`` and ``counted``.

    Ids come from ``doc_id``; one of both kinds is rejected. Four fifths of the trusted ones are
    ``counted`` for the ratios; all others set the threshold, as texts that the ratios don't know.
    """
    def pick(ids: DataFrame, good: bool) -> DataFrame:
        return (ids.select(F.col("doc_id").alias("labelled_id")).distinct().dropna()
                .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most).withColumn("good", F.lit(good)))

    trusted = pick(trusted_ids.join(rejected_ids.select("doc_id"), "doc_id", "left_anti"), True)
    counted = F.col("good") & (F.pmod(F.xxhash64(F.lit("counted"), "labelled_id"), F.lit(5)) > 0)
    return trusted.union(pick(rejected_ids, False)).withColumn("counted", counted)


def log_ratios(docs: DataFrame, sample: DataFrame) -> list[float]:
    """For each bucket, the log of its probability in the counted documents over that in all.

    One is added to each count. Ratios that chance may explain are 0, and so are all without any
    trusted document.
    """
    flagged = docs.select("doc_id", "text").join(
        F.broadcast(sample.filter("counted")), F.col("doc_id") == F.col("labelled_id"), "left")
    ngrams = _with_words(flagged).select(F.explode(_ngrams()).alias("bucket"), "labelled_id")
    counts = ngrams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("labelled_id").alias("trusted"))
    raw, trusted = [1] * BUCKETS, [1] * BUCKETS
    for row in counts.collect():  # one row for each bucket at most
        raw[row["bucket"]] += row["raw"]
        trusted[row["bucket"]] += row["trusted"]
    if sum(trusted) == BUCKETS:
        return [0.0] * BUCKETS
    share = sum(trusted) / sum(raw)
    return [math.log(t / (r * share)) if abs(t - r * share) >= LEAST_DEVIATIONS * math.sqrt(t + r * share * share)
            else 0.0 for t, r in zip(trusted, raw)]


def _ratio(ratios: list[float]) -> Column:
    """Mean log ratio of the n-grams in ``ngrams``; 0 without any."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    total = F.aggregate("ngrams", F.lit(0.0), lambda s, b: s + F.get(table, b))
    return F.when(F.size("ngrams") > 0, total / F.size("ngrams")).otherwise(0.0)


def least_ratio(docs: DataFrame, sample: DataFrame, ratios: list[float]) -> float:
    """The threshold that tells labelled documents of enough words apart best: the share of good
    ones that reach it and the share of bad ones below it have the largest sum."""
    judged = docs.select("doc_id", "text").join(
        F.broadcast(sample.filter("not counted")), F.col("doc_id") == F.col("labelled_id"))
    rows = (_with_words(judged).filter(F.size("words") >= FEWEST_WORDS).withColumn("ngrams", _ngrams())
            .groupBy("labelled_id", "good").agg(F.min(_ratio(ratios)).alias("ratio"))
            .select("ratio", "good").collect())  # one row for each sampled id at most
    n_good = sum(row["good"] for row in rows)
    n_bad = len(rows) - n_good
    if not n_good or not n_bad:
        return -math.inf
    change = dict.fromkeys((row["ratio"] for row in rows), 0.0)
    for row in rows:
        change[row["ratio"]] += -1 / n_good if row["good"] else 1 / n_bad
    least, best, gain = -math.inf, 0.0, 0.0
    for ratio in sorted(change):
        if gain > best:
            least, best = ratio, gain
        gain += change[ratio]
    return least


def rule_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_words`` and the counts behind the rules, and ``words`` itself.

    ``word_chars``: code points in words. ``n_symbols``: characters of ``SYMBOLS``.
    ``n_dup_lines``: lines with a word that equal an earlier line. ``n_repeat_words``: words
    in three-word windows found at least twice in the text, the first included. A null text
    counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACE_CHARS, "") != "")
    windows = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.xxhash64(
        w, F.get("words", i + 1), F.get("words", i + 2)))
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    repeats = F.filter("placed", lambda x, i: (x["hash"] == F.get("placed", i + 1)["hash"])
                       | ((i > 0) & (x["hash"] == F.get("placed", i - 1)["hash"])))
    # Each such window covers three words, less those that the next one covers as well.
    covered = F.aggregate(
        "repeats", F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("words")),
        lambda s, p: F.struct(p.alias("last"), (s["words"] + F.least(p - s["last"], F.lit(3))).alias("words")),
        lambda s: s["words"])
    return (_with_words(docs)
            .withColumns({"windows": windows, "lines": lines})
            .withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
            .withColumn("repeats", F.sort_array(F.transform(repeats, lambda x: x["place"])))
            .withColumns({
                "n_words": F.size("words").cast("long"),
                "word_chars": F.char_length(F.translate(text, SPACE_CHARS, "")).cast("long"),
                "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                "n_repeat_words": F.coalesce(covered, F.lit(0).cast("long"))})
            .drop("windows", "lines", "placed", "repeats"))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, rejected_ids: DataFrame | None = None) -> DataFrame:
    """The counts of ``rule_counts`` with ``base_failed``, ``kept`` and ``ratio``, by ``doc_id``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated windows.
    ``kept``: the rules hold and the mean log ratio reaches ``least_ratio``, which
    trusted and rejected documents set; without either of them, the rules decide alone. The raw side of the ratio counts every document.
    Repeated rows are judged one by one; other columns are ignored.
    """
    sample = written(labelled_sample(
        trusted_ids, trusted_ids.limit(0) if rejected_ids is None else rejected_ids), "labelled")
    ratios = log_ratios(docs, sample)
    least = least_ratio(docs, sample, ratios)
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (rule_counts(docs.select("doc_id", "text")).withColumn("ngrams", _ngrams())
            .withColumns({"base_failed": failed, "ratio": _ratio(ratios)})
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & (F.col("ratio") >= least)).alias("kept"),
                    "ratio"))


def judge_document_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the whole ``documents`` table; those labelled as good and not toxic are the trusted
    collection, and those labelled as bad or toxic are to be rejected."""
    labels = read_table(spark, tables_dir, "labels")
    return judge_quality(read_table(spark, tables_dir, "documents"), labels.filter("quality = 1 and toxic = 0"),
                         labels.filter("quality = 0 or toxic = 1"))

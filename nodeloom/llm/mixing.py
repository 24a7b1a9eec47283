"""Mixing document sources to target weights by Pareto order sampling.

Every source has a weight. The mix holds a given share of all words; a source stops at a
given number of repeats, and what it can't take goes to the others by weight. A document
gets the whole copies that its source's target allows for certain. The rest is sampled:
documents are ranked by their random odds divided by the odds of their inclusion, and taken
in that order until the words left to the source are used up. One further document per source
is then put in or left out where that brings the source closer to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nodeloom.llm.tables import written
from nodeloom.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
SEED = 11

_RANGES = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words for each source.

    Sources take the weights in turn, ordered by code point with null last. With a common
    level, each source gets the smaller of its limit and level times weight. The level is the
    largest of those that follow when the sources that fill up first are held at their limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "*", weight.cast("double").alias("weight"), (F.col("source_size") * most).alias("limit"))
    fills = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    earlier = fills.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) * share
             - F.coalesce(F.sum("limit").over(earlier), F.lit(0))) / F.sum("weight").over(
                 fills.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least("limit", F.col("level") * F.col("weight")).cast("double").alias("target")))


def _with_sources(docs: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sources.withColumnRenamed("source", "mixed_source")
    return docs.join(sources, F.col("source").eqNullSafe(F.col("mixed_source"))).drop("mixed_source")


def _rank() -> Column:
    """Random odds over inclusion odds, brought into the range from 0 to 1."""
    odds = F.col("random") / (1 - F.col("random")) * (1 - F.col("chance")) / F.col("chance")
    return F.when(F.col("chance") > 0, odds / (1 + odds)).otherwise(1.0)


def sampling_plan(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                  most: float = MOST_REPEATS) -> DataFrame:
    """One row per source that settles how often each of its documents is taken.

    ``sizes`` has ``source``, ``size`` and ``random``, and is read several times. A document is
    taken ``whole`` times, and once more if its rank is at most ``last_rank``; at the rank
    ``exception`` it's the other way round. Running totals are first kept for ranges of ranks,
    so that only documents of one short range per source are put in order.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = source_targets(sizes, weights, share, most).withColumn("whole", F.floor(ratio)).withColumns(
        {"chance": ratio - F.col("whole"), "rest": F.col("target") - F.col("whole") * F.col("source_size")})
    ranked = _with_sources(sizes, sources).withColumn("rank", _rank())
    ranked = written(ranked.select("source", "size", "rank", "rest"), "ranked")

    part = F.floor(F.col("rank") * _RANGES)
    up_to = Window.partitionBy("source").orderBy("part")
    parts = ranked.groupBy("source", part.alias("part")).agg(
        F.sum("size").alias("words"), F.first("rest").alias("rest"))
    parts = parts.withColumn("before", F.sum("words").over(up_to) - F.col("words"))
    cut = parts.filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
    in_cut = _with_sources(ranked.drop("rest"), cut.select("source", "part", "before", "rest")).filter(
        part == F.col("part"))
    in_order = Window.partitionBy("source").orderBy("rank").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2
    last = in_cut.withColumn("fits", middle <= F.col("rest")).groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("fits"), F.col("rank"))),
                   F.first("part") / _RANGES - 0.5 / _RANGES).alias("last_rank"))
    plan = (sources.withColumnRenamed("source", "name")
            .join(last, F.col("name").eqNullSafe(F.col("source")), "left").drop("source")
            .withColumnRenamed("name", "source").fillna({"last_rank": -1.0}))
    plan = written(plan, "mixing-plan")

    judged = _with_sources(ranked.drop("rest"), plan).withColumn("in", F.col("rank") <= F.col("last_rank"))
    taken = judged.groupBy("source").agg(F.sum(F.when(F.col("in"), F.col("size")).otherwise(0)).alias("words"))
    missing = F.col("rest") - F.col("words")
    after = F.abs(F.abs(missing) - F.col("size"))
    swaps = (_with_sources(judged, taken).filter((F.col("in") == (missing < 0)) & (after < F.abs(missing))
                                                 & (F.col("chance") > 0))
             .groupBy("source").agg(F.min_by("rank", F.struct(after, "rank")).alias("exception"))
             .withColumnRenamed("source", "name"))
    # As a written table it has a known size, so Spark sends it to the documents while it is
    # small, rather than dealing a large source's documents to one task.
    return written(plan.join(swaps, F.col("source").eqNullSafe(F.col("name")), "left").drop("name"),
                   "complete-mixing-plan")


def _size_and_random(seed: int) -> dict[str, Column]:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    return {"size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
            "random": (bits + 0.5) / float(1 << 52)}


def _copies() -> Column:
    more = (F.col("rank") <= F.col("last_rank")) != F.coalesce(F.col("rank") == F.col("exception"), F.lit(False))
    return (F.col("whole") + F.when(F.col("chance") > 0, more.cast("long")).otherwise(0)).cast("int")


def mix_counts(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
               most: float = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Columns: ``doc_id``, ``size`` in words, ``source_size``, ``target`` (both of its source),
    ``taken`` (words, repeats counted) and ``copies``. A null text has size 0. Documents with
    equal id and text share one random number, so repeated rows are taken together, and reruns
    agree. Other columns are ignored; an empty table gives an empty table.
    """
    sizes = written(docs.select("doc_id", "source", *(
        c.alias(n) for n, c in _size_and_random(seed).items())), "sizes")
    plan = sampling_plan(sizes, weights, share, most)
    return (_with_sources(sizes, plan).withColumn("rank", _rank()).withColumn("copies", _copies())
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                  most: float = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_counts`` says."""
    measures = _size_and_random(seed)
    sizes = written(docs.select("source", *(c.alias(n) for n, c in measures.items())), "sizes")
    plan = sampling_plan(sizes, weights, share, most).select(
        F.col("source").alias("name"), F.struct("whole", "chance", "last_rank", "exception").alias("plan"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    joined = docs.select(row, "source", measures["random"].alias("random")).join(
        plan, F.col("source").eqNullSafe(F.col("name"))).select("row", "random", "plan.*")
    copies = joined.withColumn("rank", _rank()).select("row", _copies().alias("copies"))
    return copies.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mix_document_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table: 1.5 times its words, weights 5, 2 and 1 in turn."""
    return mix_counts(read_table(spark, tables_dir, "documents"))

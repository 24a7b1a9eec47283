"""URL rules looked up in a cascade of Bloom filters, in Spark's own functions alone.

A rule is a host and the beginning of a path; it holds for the host and its subdomains. Each
URL gives a few keys, one for every host ending and path beginning that a rule could name. The
listed rules go into a first Bloom filter. Keys of the corpus that pass it without being listed
go into a second one, listed keys that pass that into a third, and so on until none is left.
Since the filters are built against every key that occurs, the answer for those keys is exact,
and no join with the list is needed.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nodeloom.llm.tables import written
from nodeloom.session import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


@dataclass(frozen=True)
class BloomFilter:
    """Bits in words of 63, and the numbers of the hash functions that set a key's bits."""

    words: list[int]
    hashes: range

    def holds(self, key: str | Column) -> Column:
        table = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")
        found = F.lit(True)
        for number in self.hashes:
            bit = _bit(key, number, len(self.words))
            found = found & (F.get(table, F.floor(bit / 63).cast("int")).bitwiseAND(_one(bit)) != 0)
        return found


def _one(bit: Column) -> Column:
    """A word in which only this bit is set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 63).cast("int"))


def _bit(key: str | Column, number: int, words: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(number)), F.lit(63 * words))


def bloom_filter(keys: DataFrame, count: int, false_share: float, first_hash: int = 0) -> BloomFilter:
    """A filter over the column ``key`` that lets about ``false_share`` of other keys pass.

    Filters of one cascade need different hash functions, or the same keys would pass them all.
    """
    hashes = range(first_hash, first_hash + max(1, round(-math.log2(false_share))))
    words = -(-max(1, math.ceil(1.45 * len(hashes) * count)) // 63)
    bits = keys.select(F.explode(F.array(*(_bit("key", i, words) for i in hashes))).alias("bit"))
    table = [0] * words
    for row in bits.groupBy(F.floor(F.col("bit") / 63).alias("word")).agg(F.bit_or(_one(F.col("bit"))).alias("bits")).collect():
        table[row["word"]] = row["bits"]
    return BloomFilter(table, hashes)


@dataclass(frozen=True)
class Cascade:
    """Filters over listed and unlisted keys in turn."""

    filters: list[BloomFilter]

    def lists(self, key: str | Column) -> Column:
        """Whether a key of the universe is listed: the first filter that lacks it decides."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in range(len(self.filters) - 1, -1, -1):
            answer = F.when(~self.filters[level].holds(key), F.lit(level % 2 == 1)).otherwise(answer)
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade of the keys in ``listed``, exact for every key of ``universe``.

    Both have one column ``key``; null keys and repeats are ignored. The first filter's error is
    set so that about as many unlisted keys pass as there are listed ones. The filters' size
    therefore follows the list, times the logarithm of the universe over the list.
    """
    ins = written(listed.dropna().distinct(), "listed-keys")
    outs = written(universe.dropna().distinct().join(ins, "key", "left_anti"), "unlisted-keys")
    n_in, n_out = ins.count(), outs.count()
    filters: list[BloomFilter] = []
    share = min(0.5, n_in / max(1, n_out) / math.sqrt(2))
    while n_in:
        filters.append(bloom_filter(ins, n_in, share, filters[-1].hashes.stop if filters else 0))
        outs = written(outs.filter(filters[-1].holds("key")), "passing-keys")
        ins, outs = outs, ins
        n_in, n_out, share = ins.count(), n_in, 0.5
    return Cascade(filters)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased.
    Path: from there up to ``?``, ``#`` or the end. Both are empty for a null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def _keys(labels: int, path_lengths: list[int]) -> Column:
    """Host endings of up to ``labels`` labels, each with path beginnings of the given lengths."""
    hosts = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in range(1, labels + 1))))
    return F.flatten(F.transform(hosts, lambda host: F.transform(
        F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length("path")),
        lambda n: F.concat(host, F.substring("path", F.lit(1), n)))))


def _listed(cascade: Cascade, action: str) -> Column:
    """The keys that the cascade lists, with their lengths and the action."""
    return F.transform(F.filter("keys", lambda key: cascade.lists(key)), lambda key: F.struct(
        F.length(key).alias("length"), key.alias("rule"), F.lit(action).alias("verdict")))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page by its ``url``.

    ``rules`` holds (``allow`` or ``block``, host, path beginning with a slash). A rule fits
    its host and all subdomains, for paths that start with the rule's. The longest rule wins;
    ``rule`` is null and the verdict ``allow`` if none fits. Repeated rows stay; other columns
    are ignored.
    """
    spark = pages.sparkSession
    labels = max((host.count(".") + 1 for _, host, _ in rules), default=1)
    path_lengths = sorted({len(path) for _, _, path in rules}) or [1]
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "keys", _keys(labels, path_lengths))
    universe = written(urls.select(F.explode("keys").alias("key")).distinct(), "url-keys")
    found = []
    for action in ("allow", "block"):
        listed = spark.createDataFrame([(h + p,) for a, h, p in rules if a == action], "key string")
        found.append(_listed(build_cascade(listed, universe), action))
    longest = F.reduce(
        F.concat(*found), F.lit(None).cast("struct<length:int,rule:string,verdict:string>"),
        lambda best, x: F.when(best.isNull() | (x["length"] > best["length"]), x).otherwise(best))
    return urls.withColumn("best", longest).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def filter_page_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every URL of the ``pages`` table by ``RULES``."""
    return filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), RULES)

"""Reusable column expressions. All are built-in Spark SQL functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def md5_uniform(key: Column) -> Column:
    """A uniform number in [0, 1) from a text key: the first 8 hex digits of md5(key)
    read as an unsigned integer, divided by 2^32.

    Unlike ``rand(seed)`` it does not depend on partitioning, so retries and reruns
    draw the same numbers.
    """
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def draw_key(seed: int, *parts: Column | str) -> Column:
    """``seed:part1:part2:...`` with integers as plain decimal text."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in cols])


def is_valid_edge(dst: str = "dst", weight: str = "weight") -> Column:
    """An edge row can enter the graph: dst is known and the weight is null (read as 0)
    or a finite number at least 0. ``isnan`` is explicit because NaN compares above
    every number in Spark."""
    w = F.col(weight)
    finite_non_negative = (~F.isnan(w)) & (w >= F.lit(0.0)) & (w < F.lit(float("inf")))
    return F.col(dst).isNotNull() & (w.isNull() | finite_non_negative)


def invalid_reason(dst: str = "dst", weight: str = "weight") -> Column:
    """Why an edge row cannot enter the graph, or null when it can."""
    w = F.col(weight)
    return (F.when(F.col(dst).isNull(), F.lit("null_dst"))
            .when(F.isnan(w), F.lit("nan_weight"))
            .when((w == F.lit(float("inf"))) | (w == F.lit(float("-inf"))), F.lit("infinite_weight"))
            .when(w < F.lit(0.0), F.lit("negative_weight")))


def plain_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(col.rlike(r"^[0-9]+\z"), F.lit(False))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def l2_norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC (``YYYY-MM-DD hh:mm:ss``), whatever the session
    time zone."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")

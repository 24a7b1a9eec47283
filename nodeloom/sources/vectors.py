"""Saved node vectors and probe vectors.

Saved vectors come as MLlib's vector type, which other tools read as
``STRUCT<type, size, indices, values>``: type 1 is dense (``values`` holds every
component), type 0 is sparse (``indices`` with ``values`` give the non-zero ones).
They are expanded here to plain ``ARRAY<DOUBLE>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from nodeloom.functions.columns import l2_norm, plain_digits


def expand_vector(vec: Column) -> Column:
    """An ML vector struct as a dense double array; null stays null.

    A sparse vector becomes ``size`` components, taking ``values[j]`` where
    ``indices[j]`` equals the position and 0 elsewhere.
    """
    dense = vec.getField("values")
    sparse = F.transform(
        F.sequence(F.lit(0), vec.getField("size") - 1),
        lambda i: F.coalesce(
            F.get(vec.getField("values"), F.array_position(vec.getField("indices"), i) - 1),
            F.lit(0.0)),
    )
    return (F.when(vec.isNull(), F.lit(None))
            .when(vec.getField("type") == 1, dense)
            .otherwise(F.when(vec.getField("size") > 0, sparse)
                       .otherwise(F.array().cast("array<double>"))))


def vector_form(vec: Column) -> Column:
    return (F.when(vec.isNull(), F.lit("null"))
            .when(vec.getField("type") == 1, F.lit("dense"))
            .otherwise(F.lit("sparse")))


def as_double_array(df: DataFrame, col: str) -> Column:
    """A vector column as ``ARRAY<DOUBLE>`` whether it is stored as an ML vector struct,
    an MLlib vector UDT or an array of floats or doubles."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, StructType):
        return expand_vector(F.col(col))
    if isinstance(dtype, ArrayType):
        return F.col(col).cast("array<double>")
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(col), "float64")


def saved_vectors(node_vectors: DataFrame, keep_null: bool = True) -> DataFrame:
    """Distinct saved vectors as ``word STRING, vector ARRAY<DOUBLE>``.

    Exactly repeated rows count once (the table promises that rows with one word are
    copies). Words are kept exactly as stored.
    """
    out = node_vectors.select(F.col("word"), as_double_array(node_vectors, "vector").alias("vector"))
    out = out.dropDuplicates(["word"])
    if not keep_null:
        out = out.where(F.col("vector").isNotNull())
    return out


def probe_vectors(probes: DataFrame) -> DataFrame:
    """Probe vectors as ``probe_id STRING, vector ARRAY<DOUBLE>``."""
    return probes.select(F.col("probe_id").cast("string").alias("probe_id"),
                         as_double_array(probes, "vector").alias("vector"))


def vector_quality_report(node_vectors: DataFrame) -> DataFrame:
    """One row per distinct word: storage form, expanded length, non-zero count, norm,
    how many input rows carry the word, and whether it is a plain digit id."""
    v = F.col("vector")
    per_word = (node_vectors
                .groupBy("word")
                .agg(F.first("vector", ignorenulls=False).alias("vector"),
                     F.count(F.lit(1)).alias("copies")))
    expanded = expand_vector(v)
    return per_word.select(
        "word",
        vector_form(v).alias("form"),
        F.when(v.isNull(), F.lit(None)).otherwise(F.size(expanded)).cast("int").alias("dim"),
        F.when(v.isNull(), F.lit(None))
         .otherwise(F.size(F.filter(expanded, lambda x: x != F.lit(0.0)))).cast("int").alias("nonzeros"),
        F.when(v.isNull(), F.lit(None)).otherwise(l2_norm(expanded)).alias("norm"),
        F.col("copies").cast("bigint").alias("copies"),
        plain_digits(F.col("word")).alias("plain_id"),
    )

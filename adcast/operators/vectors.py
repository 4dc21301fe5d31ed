"""Sparse feature vectors built from long (id, index, value) tables without Python.

Spark SQL has no constructor for ML vectors, but a vector is stored in Parquet
as its SQL struct (type, size, indices, values). Writing that struct and
reading it back with a ``VectorUDT`` schema yields real sparse vectors, built
entirely in the JVM, and the write also cuts the lineage before iterative model
fitting.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcast.operators.corpus import MAX_BROADCAST_TERMS
from adcast.operators.groups import broadcast_if_small
from adcast.session import scratch_path

_ENTRY = "array<struct<i:int,v:double>>"


def sparse_vectors(entries: DataFrame, ids: DataFrame, id_col: str, index_col: str, value_col: str,
                   size: int, spark: SparkSession, name: str = "vectors", out: str = "features") -> DataFrame:
    """(id, features): one sparse vector per row of ``ids`` from its (index, value) entries.

    Entries are gathered per id in index order (a document's entries are
    bounded by the vocabulary cap); ids without entries get an empty vector.
    """
    grouped = entries.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct(
        F.col(index_col).cast("int").alias("i"), F.col(value_col).cast("double").alias("v")))).alias("__e"))
    full = ids.select(id_col).distinct().join(grouped, id_col, "left")
    e = F.coalesce(F.col("__e"), F.array().cast(_ENTRY))
    vec = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(int(size)).alias("size"),
                   F.transform(e, lambda s: s["i"]).alias("indices"),
                   F.transform(e, lambda s: s["v"]).alias("values"))
    path = scratch_path(spark, name)
    full.select(F.col(id_col).cast("string").alias(id_col), vec.alias(out)).write.mode("overwrite").parquet(path)
    schema = T.StructType([T.StructField(id_col, T.StringType()), T.StructField(out, VectorUDT())])
    back = spark.read.schema(schema).parquet(path)
    return back.withColumn(out, F.col(out).alias(out, metadata={"ml_attr": {"num_attrs": int(size)}}))


def indexed_terms(weights: DataFrame, vocab: DataFrame, term: str = "term") -> tuple[DataFrame, int]:
    """``weights`` with 0-based term indices (vocabulary rank - 1), and the number of terms."""
    idx = vocab.select(term, (F.col("rank") - 1).cast("int").alias("index"))
    return weights.join(broadcast_if_small(idx, MAX_BROADCAST_TERMS), term), idx.count()


def vector_parts(df: DataFrame, column: str) -> DataFrame:
    """``df``, written and read back with a vector column as its struct (type, size, indices, values); a dense vector has values only."""
    path = scratch_path(df.sparkSession, "vector-parts")
    df.write.parquet(path)
    parts = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
    schema = ", ".join(f"`{f.name}` {parts if f.name == column else f.dataType.simpleString()}" for f in df.schema)
    return df.sparkSession.read.schema(schema).parquet(path)

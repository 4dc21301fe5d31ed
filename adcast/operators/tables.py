"""General table operators: projection, filters, missing values, text keys,
slices and small dictionary tables.

These are thin, declarative DataFrame steps; Catalyst prunes columns and
pushes filters into the scans they sit on.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcast.operators.encoding import scalar
from adcast.operators.groups import broadcast_if_small
from adcast.operators.splits import ordered_positions


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows without a missing value in ``cols`` (all columns by default)."""
    return df.na.drop(how="any", subset=list(cols) if cols else None)


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace missing values per column by a sentinel (0, -1, -999, 'missing', ...)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def fill_mean(fit_df: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace missing values by the mean of the present values in ``fit_df`` (one aggregate row)."""
    row = fit_df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(row[c])) for c in cols})


def missing_flags(df: DataFrame, cols: Sequence[str], present: bool = False, prefix: str = "no_") -> DataFrame:
    """0/1 flag per column: 1 when missing (or when present, with ``present``)."""
    return df.withColumns({f"{prefix}{c}": (F.col(c).isNotNull() if present else F.col(c).isNull()).cast("int")
                           for c in cols})


def concat_fields(cols: Sequence[str], sep: str = " ", null_as: str = "") -> Column:
    """Joined text of several columns, a missing value written as ``null_as``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_as)) for c in cols])


def row_slice(df: DataFrame, order: Sequence[str], start: int, n: int) -> DataFrame:
    """Rows ``start`` .. ``start + n - 1`` in an explicit total order, which the result need not be in."""
    placed = ordered_positions(df, order, df.sparkSession, "row-slice")
    return placed.where(F.col("position").between(start, start + n - 1)).drop("position")


def tail_split(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """``df`` with ``split``: 'valid' for exactly the last ``n`` rows by ``order``, else 'train'."""
    placed = ordered_positions(df, order, df.sparkSession, "tail-split")
    first = placed.count() - n
    return placed.withColumn("split", F.when(F.col("position") >= first, "valid").otherwise("train")).drop("position")


def lookup_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small inline dictionary as a DataFrame."""
    return spark.createDataFrame(list(rows), schema)


def map_values(df: DataFrame, col: str, dictionary: DataFrame, out: str, key: str = "value", label: str = "label",
               max_rows: int = 100_000) -> DataFrame:
    """Relabel ``col`` through a (key, label) dictionary; unknown keys give null.

    Duplicate keys keep the smallest label; the dictionary is broadcast only
    after checking its size.
    """
    d = dictionary.groupBy(key).agg(F.min(label).alias(out))
    d = broadcast_if_small(d, max_rows)
    return df.join(d.withColumnRenamed(key, "__key"), F.col(col) == F.col("__key"), "left").drop("__key")


def embedding_table(spark: SparkSession, path: str, dim: int) -> DataFrame:
    """(word, vector) from text lines 'word v1 ... vn'; malformed lines are dropped.

    Lines are split in the JVM; a word listed twice keeps both rows (callers
    average them, as the pooled embeddings do).
    """
    lines = spark.read.option("encoding", "UTF-8").text(path)
    parts = F.split(F.trim(F.col("value")), r"\s+")
    vec = F.transform(F.slice(parts, 2, dim), lambda x: x.cast(T.FloatType()))
    return (lines.select(parts[0].alias("word"), vec.alias("vector"), F.size(parts).alias("__n"))
            .where((F.col("__n") == dim + 1) & F.forall("vector", lambda x: x.isNotNull()))
            .drop("__n"))

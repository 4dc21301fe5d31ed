"""Fixed schemas of the ad tables and readers that apply them.

Each table is read with an explicit schema so that a changed upstream file
fails loudly instead of silently changing types, and so that Spark prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _I, _DT = T.StringType(), T.DoubleType(), T.IntegerType(), T.DateType()

# Columns shared by every ad table, in their stored order.
AD_COLUMNS = [
    ("item_id", _S), ("user_id", _S), ("region", _S), ("city", _S),
    ("parent_category_name", _S), ("category_name", _S),
    ("param_1", _S), ("param_2", _S), ("param_3", _S),
    ("title", _S), ("description", _S), ("price", _D), ("item_seq_number", _I),
    ("activation_date", _DT), ("user_type", _S),
]
IMAGE_COLUMNS = [("image", _S), ("image_top_1", _I)]
TARGET = "deal_probability"


def _struct(cols: Iterable[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "train_ads": _struct(AD_COLUMNS + IMAGE_COLUMNS + [(TARGET, _D)]),
    "test_ads": _struct(AD_COLUMNS + IMAGE_COLUMNS),
    "active_ads": _struct(AD_COLUMNS),
    "ad_periods": _struct([("item_id", _S), ("activation_date", _DT), ("date_from", _DT), ("date_to", _DT)]),
    "ad_images": _struct([("image", _S), ("height", _I), ("width", _I), ("n_channels", _I),
                          ("data", T.BinaryType())]),
    "model_scores": _struct([("model", _S), ("item_id", _S), (TARGET, _D)]),
    "category_names": _struct([("value", _S), ("label", _S)]),
    "city_points": _struct([("region", _S), ("city", _S), ("lat", _D), ("lon", _D)]),
    "word_vectors": _struct([("word", _S), ("vector", T.ArrayType(T.FloatType()))]),
}

LISTING_SCHEMA = _struct(AD_COLUMNS + IMAGE_COLUMNS + [(TARGET, _D), ("source", _S)])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None) -> DataFrame:
    """Header CSV with a fixed schema; quoted text may span lines. Optional column subset.

    Multi-line CSV cannot be split inside a file, so convert it to Parquet once
    (``read_csv(...).write.parquet``) before repeated jobs.
    """
    df = (spark.read.schema(schema).option("header", True).option("multiLine", True)
          .option("escape", '"').option("encoding", "UTF-8").option("dateFormat", "yyyy-MM-dd").csv(path))
    return df.select(*columns) if columns else df


def read_image_files(spark: SparkSession, path: str) -> DataFrame:
    """A folder of photo files as an image table (image id, height, width, n_channels, data).

    Spark's image source decodes each file to raw BGR bytes row by row; a
    missing or corrupt file keeps its row with null sizes (``dropInvalid`` off).
    The image id is the file name without its extension.
    """
    raw = spark.read.format("image").option("dropInvalid", False).load(path)
    name = F.regexp_extract(F.col("image.origin"), r"([^/]+?)(\.[^./]*)?$", 1)
    valid = F.col("image.nChannels") > 0
    return raw.select(name.alias("image"),
                      F.when(valid, F.col("image.height")).alias("height"),
                      F.when(valid, F.col("image.width")).alias("width"),
                      F.when(valid, F.col("image.nChannels")).alias("n_channels"),
                      F.col("image.data").alias("data"))


def union_tagged(parts: dict[str, DataFrame], source_col: str = "source") -> DataFrame:
    """Union tables by column name, tagging each row with its source.

    Columns missing from a part become null, so train (with target), test and
    active ads stack into one listing table that can be split back by ``source``.
    """
    frames = [df.withColumn(source_col, F.lit(tag)) for tag, df in parts.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def labelled_and_unlabelled(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Train and test ads as one table tagged 'train' / 'test' (the usual feature scope)."""
    train = read_table(spark, base_dir, "train_ads")
    test = read_table(spark, base_dir, "test_ads")
    if columns is not None:
        train = train.select(*columns)
        test = test.select(*[c for c in columns if c in test.columns])
    return union_tagged({"train": train, "test": test})


def all_ads(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Train, test and active ads tagged by source, restricted to ``columns``."""
    parts = {}
    for tag in ("train", "test", "active"):
        df = read_table(spark, base_dir, f"{tag}_ads")
        parts[tag] = df.select(*[c for c in columns if c in df.columns])
    return union_tagged(parts)

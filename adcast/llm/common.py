"""Reading tables, and attaching per-group values to rows when a few groups hold most of the rows."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: At most this many groups are broadcast by ``attach_groups``.
MAX_HOT_GROUPS = 1000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, as stored."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    Texts of single-byte characters take Spark's fast ``lower``; the others are
    translated letter by letter, because ``lower`` would also change accented capitals.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left-join ``groups`` (one row per ``key``, ``size`` = how many rows hold it) to ``rows``.

    A plain join would send every row of a popular group to one task. Groups
    that hold more than 1 / MAX_HOT_GROUPS of the rows number fewer than
    MAX_HOT_GROUPS whatever the data, so they are broadcast; their rows then go
    through the shuffle join under keys of their own, which match nothing and
    spread evenly. ``key`` must be a bigint or a hash as text, without nulls,
    and the column names must not clash. ``groups`` is read several times: pass a written table.
    """
    values = [c for c in groups.columns if c not in (key, size)]
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = (groups.where(F.col(size) > F.lit(total / MAX_HOT_GROUPS))
           .select(key, F.struct(*values).alias("__hot")))
    rest = (groups.where(F.col(size) <= F.lit(total / MAX_HOT_GROUPS))
            .select(F.col(key).alias("__key"), F.struct(*values).alias("__rest")))
    spread = F.when(F.col("__hot").isNull(), F.col(key)).otherwise(
        F.xxhash64(F.monotonically_increasing_id()).cast(rows.schema[key].dataType))
    joined = (rows.join(F.broadcast(hot), key, "left").withColumn("__key", spread)
              .join(rest, "__key", "left").withColumn("__found", F.coalesce("__hot", "__rest")))
    return joined.select(*rows.columns, *[F.col("__found")[v].alias(v) for v in values])


def word_blocks(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``data``, which only spaces separate, in lists from about ``size`` bytes each."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end

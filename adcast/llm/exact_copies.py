"""Exact de-duplication: content hash, then the bytes themselves, then one row per text stays.

Everything runs as built-in DataFrame functions. Texts are equal when they are
identical after A-Z is put in lower case; a null text counts as empty.

Rows are grouped by a 128-bit hash together with the text, so two texts that
share a hash never fall into one group. Spark combines equal rows before the
shuffle: a text that fills a third of the table costs one row per map task, and
no task ever holds a group's members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.llm.common import attach_groups, lower_ascii, read_table
from adcast.session import materialize

#: One row per distinct text stays: that with the largest id.
EXACT_COPIES_SQL = """
WITH normal AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY t) AS keep_id, count(*) OVER (PARTITION BY t) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY t) AS kept, sha256(t) AS text_sha256
FROM normal
"""


def content_hash(text: Column) -> Column:
    """128 bits of the text as 16 bytes."""
    return F.unhex(F.md5(text))


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min",
                 hash_of=content_hash) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256): which row of each group of equal texts stays.

    ``keep`` is 'min' or 'max': the smallest or the largest id of a group stays.
    Rows without an id never stay before rows with one; a group of only such rows
    has a null ``keep_id`` and keeps them. Rows that repeat both id and text get
    the same answer. Other columns are ignored, whatever their names. An empty
    table gives an empty result.
    """
    text = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("body"))
    hashed = rows.select("id", "body", hash_of(F.col("body")).alias("hash"), F.sha2("body", 256).alias("text_sha256"))
    best = (F.min if keep == "min" else F.max)("id")
    texts = (hashed.groupBy("hash", "body").agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
             .select(F.xxhash64("hash", F.sha2("body", 256)).alias("group"), F.sha2("body", 256).alias("digest"),
                     "keep_id", "group_size"))
    texts = materialize(texts, docs.sparkSession, "equal-texts")
    # 64 bits of join key can meet by chance among billions of texts, so a key stands for its list of texts.
    groups = texts.groupBy("group").agg(
        F.collect_list(F.struct("digest", "keep_id", "group_size")).alias("texts"), F.sum("group_size").alias("rows"))
    found = attach_groups(hashed.select("id", "text_sha256", F.xxhash64("hash", "text_sha256").alias("group")),
                          groups, "group", "rows")
    own = F.filter("texts", lambda t: t["digest"] == F.col("text_sha256"))[0]
    found = found.select("id", "text_sha256", own.alias("own"))
    return found.select(F.col("id").alias(id_col), F.col("own.keep_id").alias("keep_id"), F.col("own.group_size").alias("group_size"),
                        F.col("id").eqNullSafe(F.col("own.keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min",
                hash_of=content_hash) -> DataFrame:
    """``docs`` with one whole row per distinct text: that with the smallest ('min') or largest ('max') id.

    All columns are returned as they were. Rows without an id stay only when
    their text has no row with one. Exactly one of several equal rows stays.
    """
    body = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    rank = F.col(id_col) if keep == "max" else -F.col(id_col)
    rows = docs.select(body.alias("__body"), F.struct(rank.isNotNull(), rank).alias("__rank"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"))
    kept = rows.groupBy(hash_of(F.col("__body")).alias("__hash"), "__body").agg(F.max_by("__row", "__rank").alias("__row"))
    return kept.select("__row.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the id that stays for its text, so that training sees each text once.

    The largest ``doc_id`` of equal texts stays: later crawls supersede earlier ones.
    """
    return label_copies(read_table(spark, tables_dir, "documents"), keep="max")

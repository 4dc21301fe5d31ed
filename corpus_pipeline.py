"""From raw documents to packed training sequences.

Each stage works on what the one before it kept. Its result is written to the
shared folder and read again, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adcast.llm import exact_copies, languages, near_copies, packing
from adcast.llm.common import read_table
from adcast.llm.vocabularies import vocabulary_path
from adcast.session import materialize


def keep_readable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language, with the one found; texts without letters go."""
    return languages.keep_languages(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the smallest id."""
    return exact_copies.drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each component of near-duplicates, that with the smallest id."""
    return near_copies.drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with its token ids and language."""
    return packing.pack_documents(docs, vocabulary_path("byte_bpe_50k.json"), carry=("lang",))


STAGES = [
    ("language identification", keep_readable),
    ("exact de-duplication", keep_one_copy),
    ("near-duplicate removal", keep_one_version),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``: one row per packed piece.

    Null, empty and unreadable texts go in the first stage; rows without an id
    are documents like any other; an empty table gives no rows.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), spark, name.replace(" ", "-"))
    return docs

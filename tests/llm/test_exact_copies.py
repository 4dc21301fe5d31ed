"""Exact de-duplication against a DuckDB statement and against Python dictionaries."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from adcast.llm.exact_copies import EXACT_COPIES_SQL, drop_copies, exact_copies, label_copies
from tests.conftest import tables_dir
from tests.oracle import assert_same

SCHEMA = "doc_id long, text string, keep_id string, body int"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    con = duckdb.connect()
    path = os.path.join(tables_dir(scale), "documents.parquet")
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    assert_same(exact_copies(spark, tables_dir(scale)), con, EXACT_COPIES_SQL, keys=["doc_id"])


def test_odd_rows_and_hash_collisions(spark):
    """Nulls, empty texts, accents, repeated rows and clashing column names, with a hash that always collides."""
    rows = [(1, "Ab", "x", 1), (2, "aB", "y", 2), (3, None, "x", 1), (4, "", None, None), (5, "Äb", "x", 1),
            (6, "äb", "x", 1), (7, "z" * 100_000, "x", 1), (7, "z" * 100_000, "x", 1), (None, "ab", "x", 1),
            (None, "only", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for hash_of in (None, lambda text: F.lit(b"same")):
        extra = {"hash_of": hash_of} if hash_of else {}
        got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in label_copies(docs, keep="max", **extra).collect()}
        assert got == {(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 4, 2, False), (4, 4, 2, True),
                       (5, 5, 1, True), (6, 6, 1, True), (7, 7, 2, True), (None, None, 1, True)}
        kept = drop_copies(docs, keep="min", **extra)
        assert kept.columns == docs.columns
        assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "5", "6", "7", "None"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert label_copies(docs).count() == 0 and drop_copies(docs).count() == 0

"""Numeric checks of the learned pieces against NumPy and properties of their outputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from adcast.operators.vectors import sparse_vectors
from adcast.plans import corpus
from tests.conftest import tables_dir


def test_sparse_vectors_round_trip(spark):
    entries = spark.createDataFrame([("a", 3, 1.5), ("a", 0, 2.0), ("b", 1, -1.0)], "id string, i int, v double")
    ids = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    vecs = {r["id"]: r["features"] for r in sparse_vectors(entries, ids, "id", "i", "v", 5, spark).collect()}
    assert vecs["a"].toArray().tolist() == [2.0, 0, 0, 1.5, 0]
    assert vecs["b"].toArray().tolist() == [0, -1.0, 0, 0, 0]
    assert vecs["c"].numNonzeros() == 0


def test_tfidf_rows_have_unit_norm(spark):
    w = corpus.tfidf_vectors(spark, tables_dir("odd"))
    sq = w.groupBy("item_id").agg(F.sum(F.col("weight") ** 2).alias("s")).toPandas()
    assert np.allclose(sq["s"], 1.0)

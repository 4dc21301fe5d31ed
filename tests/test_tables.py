"""Small golden cases for the general table operators and the Unicode text rules."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from adcast.functions import text as tx
from adcast.functions.scalars import bucketize_right_closed, clip, log_transform
from adcast.operators import tables as tb


def test_fill_flags_concat(spark):
    df = spark.createDataFrame([("a", None, "x"), ("b", 2.0, None)], "id string, p double, t string")
    out = tb.missing_flags(tb.fill_constant(df, {"p": -1.0}), ["t"]).withColumn(
        "key", tb.concat_fields(["id", "t"], "_", "NA")).orderBy("id").collect()
    assert [r.p for r in out] == [-1.0, 2.0]
    assert [r.no_t for r in out] == [0, 1]
    assert [r.key for r in out] == ["a_x", "b_NA"]


def test_fill_mean_and_drop_incomplete(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "x double")
    assert sorted(r.x for r in tb.fill_mean(df, df, ["x"]).collect()) == [1.0, 2.0, 3.0]
    assert tb.drop_incomplete(df).count() == 2


def test_slices(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    assert sorted(r.k for r in tb.row_slice(df, ["k"], 10, 3).collect()) == [10, 11, 12]
    labels = tb.tail_split(df.withColumn("tied", F.col("k") % 7), ["tied", "k"], 20).withColumnRenamed("split", "s").groupBy("s").count().collect()
    assert {r.s: r["count"] for r in labels} == {"train": 80, "valid": 20}


def test_map_values_unknown_is_null(spark):
    d = tb.lookup_table(spark, [("а", "A"), ("а", "B"), ("б", "C")], "value string, label string")
    df = spark.createDataFrame([("а",), ("в",), (None,)], "c string")
    got = {r.c: r.out for r in tb.map_values(df, "c", d, "out").collect()}
    assert got == {"а": "A", "в": None, None: None}


def test_embedding_table_reads_text_lines(spark):
    folder = tempfile.mkdtemp(prefix="adcast-vec-")
    with open(os.path.join(folder, "v.txt"), "w", encoding="utf-8") as f:
        f.write("кот 1 2 3\nпёс 0.5 -1 2\nbroken 1 2\n")
    rows = {r.word: list(r.vector) for r in tb.embedding_table(spark, folder, 3).collect()}
    assert rows == {"кот": [1.0, 2.0, 3.0], "пёс": [0.5, -1.0, 2.0]}


def test_scalar_rules(spark):
    df = spark.createDataFrame([(-0.5,), (0.1,), (1.5,), (None,)], "x double")
    out = df.select(clip(F.col("x")).alias("c"),
                    bucketize_right_closed(F.col("x"), [-0.99, 0.1, 1.1], ["low", "high"]).alias("b"),
                    log_transform(F.col("x"), "log").alias("l")).collect()
    assert [r.c for r in out] == [0.0, 0.1, 1.0, None]
    assert [r.b for r in out] == ["low", "low", None, None]
    assert out[0].l is None and out[3].l is None


def test_text_rules_on_made_up_cyrillic(spark):
    # Made-up strings for the test: mixed scripts, a ё, digits with a decimal dot.
    df = spark.createDataFrame([("Cтол  ёлка 3.5 кг. Новый!",), ("",), (None,)], "t string")
    row = df.select(tx.clean_letters(F.col("t")).alias("c"), tx.sentences(F.col("t")).alias("s"),
                    tx.repair_mixed_script_columns(F.col("t"))["description_fixed"].alias("r")).collect()
    assert row[0].c == "cтол ёлка кг новый"
    assert row[0].s == ["cтол елка 3,5 кг", "новый"]
    assert row[0].r.split()[0] == "Cтол"  # an upper-case Latin C is not a look-alike pair letter
    assert row[1].c == "" and row[1].s == []
    assert row[2].c is None

"""Grouping operators against brute-force answers on small tables built here, with ties, nulls and repeats."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from adcast.operators.groups import key_set_stats


def test_key_set_stats_matches_group_by(spark):
    rows = [("x", "p", 1.0), ("x", "q", 2.0), ("y", "p", 4.0), ("y", None, 8.0), (None, "p", 16.0), ("x", "p", 32.0)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, a string, b string, v double")
    sets = {"a": ["a"], "b": ["b"], "a+b": ["a", "b"]}
    got = key_set_stats(df, sets, [F.sum("v").alias("s"), F.count(F.lit(1)).alias("n")], ["id"]).collect()
    got = {(r.id, r.key_set): (r.s, r.n) for r in got}
    assert len(got) == len(rows) * len(sets)
    for i, (a, b, _) in enumerate(rows):
        for name, keys in sets.items():
            mine = dict(zip(["a", "b"], [a, b]))
            if any(mine[k] is None for k in keys):
                assert got[(i, name)] == (None, None)
                continue
            members = [r for r in rows if all(dict(zip(["a", "b"], r[:2]))[k] == mine[k] for k in keys)]
            assert got[(i, name)] == (sum(r[2] for r in members), len(members))


def test_median_target_encoding_is_exact(spark):
    from adcast.operators.encoding import fit_target_encoding
    rows = [("a", 0.0), ("a", 0.0), ("a", 1.0), ("a", 0.5), ("b", 0.2), ("b", 0.2), ("b", None), (None, 0.4)]
    df = spark.createDataFrame(rows, "k string, y double")
    table, prior = fit_target_encoding(df, ["k"], "y", "median", min_samples_leaf=0, smoothing=1e-9)
    got = {r.k: (r.n, r.value) for r in table.collect()}
    assert got == {"a": (4, 0.25), "b": (2, 0.2), None: (1, 0.4)}
    assert abs(prior - 2.3 / 7) < 1e-12


def test_hashed_normal_noise_is_standard_and_salted(spark):
    from adcast.operators.encoding import standard_normal
    df = spark.range(50_000).select(F.col("id").cast("string").alias("id"), F.lit("region").alias("ks"))
    z = df.select(standard_normal(F.col("id"), [F.col("ks"), "price", "mean"], 0).alias("a"),
                  standard_normal(F.col("id"), [F.col("ks"), "price", "sd"], 0).alias("b"),
                  standard_normal(F.col("id"), [F.col("ks"), "price", "mean"], 0).alias("a2"))
    r = z.agg(F.avg("a"), F.stddev("a"), F.corr("a", "b"), F.max(F.abs(F.col("a") - F.col("a2"))),
              F.avg((F.abs("a") < 1.96).cast("double"))).first()
    assert abs(r[0]) < 0.02 and abs(r[1] - 1) < 0.02 and abs(r[2]) < 0.02 and r[3] == 0.0
    assert abs(r[4] - 0.95) < 0.005


def test_key_set_stats_null_keys_form_a_group(spark):
    rows = [("x", None, 1.0), ("x", "", 2.0), (None, None, 4.0), (None, "", 8.0), ("x", None, 16.0)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, a string, b string, v double")
    sets = {"a": ["a"], "b": ["b"], "a+b": ["a", "b"]}
    got = key_set_stats(df, sets, [F.sum("v").alias("s")], ["id"], null_keys_group=True).collect()
    got = {(r.id, r.key_set): r.s for r in got}
    for i, (a, b, _) in enumerate(rows):
        mine = {"a": a, "b": b}
        for name, keys in sets.items():
            want = sum(r[2] for r in rows if all({"a": r[0], "b": r[1]}[k] == mine[k] for k in keys))
            assert got[(i, name)] == want, (i, name)


def test_grouped_exact_quantiles_equal_spark_percentile(spark):
    from adcast.operators.quantiles import exact_quantiles_by

    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), float(rng.randint(0, 50))) for _ in range(4000)]
    rows += [("c", 2.0), ("b", None), ("a", 1e9)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(6)
    probs = [0.25, 0.5, 0.75, 0.999]
    got = {r.g: (r.n, list(r.quantiles)) for r in exact_quantiles_by(df, ["g"], "x", probs).collect()}
    want = {r.g: (r.n, list(r.q)) for r in df.where("x IS NOT NULL").groupBy("g").agg(
        F.count("x").alias("n"), F.percentile("x", F.array(*[F.lit(p) for p in probs])).alias("q")).collect()}
    assert got == want

"""Properties of the splits: sizes, determinism under repartitioning, and stratum bins."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from adcast.operators import splits as ops
from adcast.plans import splits
from adcast.sources.tables import read_table
from tests.conftest import tables_dir
from tests.oracle import assert_same, duck


def test_random_split_share_and_determinism(spark):
    t = tables_dir("sf0.01")
    a = splits.random_split(spark, t).toPandas().set_index("item_id")["split"]
    n = len(a)
    share = (a == "valid").mean()
    assert abs(share - 0.10) <= 0.01 and (a == "train").any() and (a == "valid").any()
    shuffled = read_table(spark, t, "train_ads").select("item_id").repartition(7).orderBy(F.rand(3))
    b = ops.random_split(shuffled, "item_id", 0.10, splits.SEED, spark).toPandas().set_index("item_id")["split"]
    assert n == len(b) and (a.sort_index() == b.sort_index()).all()


def test_folds_balanced_and_complete(spark):
    t = tables_dir("odd")
    f = splits.assign_folds(spark, t).toPandas()
    train = read_table(spark, t, "train_ads").count()
    assert len(f) == train and f["item_id"].is_unique
    sizes = f["fold"].value_counts()
    assert set(sizes.index) <= set(range(5)) and sizes.max() - sizes.min() <= 1


def test_stratified_exact_counts_and_bins(spark):
    t = tables_dir("sf0.01")
    s = splits.stratified_split(spark, t)
    pdf = s.toPandas()
    for _, g in pdf.groupby("bin"):
        assert (g["split"] == "train").sum() == math.ceil(0.9 * len(g))
    assert_same(s.select("item_id", "bin"), duck(t), splits.STRATIFIED_BINS_SQL, ["item_id"])


def test_positions_are_a_permutation(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("k", F.col("id") * 7 % 1000)
    pos = ops.ordered_positions(df, ["k"], spark).toPandas()
    assert sorted(pos["position"]) == list(range(1000))
    assert (pos.sort_values("k")["position"].values == range(1000)).all()


def test_exact_quantiles_equal_spark_percentile(spark):
    import random

    from adcast.operators.splits import exact_quantiles

    rng = random.Random(11)
    values = [round(rng.random(), 2) for _ in range(3000)] + [0.0] * 2000 + [None] * 30 + [1.0] * 7
    df = spark.createDataFrame([(v,) for v in values], "y double").repartition(9)
    probs = [0.0, 0.2, 0.4, 0.5, 0.6, 0.8, 0.999, 1.0]
    want = df.agg(F.percentile("y", F.array(*[F.lit(p) for p in probs]))).first()[0]
    assert exact_quantiles(df, "y", probs) == want
    one = spark.createDataFrame([(3.5,), (None,)], "y double")
    assert exact_quantiles(one, "y", [0.2, 0.9]) == [3.5, 3.5]
    none = spark.createDataFrame([(None,)], "y double")
    assert exact_quantiles(none, "y", [0.5]) == [None]

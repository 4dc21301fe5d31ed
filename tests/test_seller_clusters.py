"""Seller clusters on planted groups, and folds that are balanced within strata."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np

from adcast.operators.splits import assign_folds
from adcast.plans.sellers import CLUSTER_MEASURES, CLUSTERS, seller_clusters
from adcast.session import table_path
from adcast.sources.tables import SCHEMAS


def write(spark, folder, name, rows):
    full = [tuple({"item_id": i, "user_id": u, "category_name": c, "activation_date": d, "price": p, "region": "r", "city": "c", "title": "t",
                   "parent_category_name": "p", "user_type": "Private", "item_seq_number": 1}.get(f) for f in SCHEMAS[name].fieldNames()) for i, u, c, d, p in rows]
    spark.createDataFrame(full, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_planted_groups(spark, tmp_path):
    """Big dear sellers of active ads and small cheap ones of labelled ads; repeated rows change nothing."""
    day = date(2017, 3, 15)
    active = [(f"a{u}-{i}", f"big{u}", f"c{i % 6}", day + timedelta(i % 10), 90_000.0 + u) for u in range(12) for i in range(40)]
    train = [(f"t{u}", f"small{u}", "c0", day, 10.0 + u % 3) for u in range(30)] + [("none", "unpriced", "c0", day, None)]
    for folder, times in (("once", 1), ("twice", 2)):
        write(spark, tmp_path / folder, "active_ads", active * times)
        write(spark, tmp_path / folder, "train_ads", train)
        write(spark, tmp_path / folder, "test_ads", [])
    once, twice = ({r.user_id: r for r in seller_clusters(spark, str(tmp_path / f)).collect()} for f in ("once", "twice"))
    assert len(once) == 43 and all(once[u][:-1] == twice[u][:-1] for u in once)
    assert (once["big1"].n_active, once["big1"].n_labelled, once["small1"].n_active, once["small1"].n_labelled) == (40, 0, 0, 1)
    assert not {r.cluster for u, r in once.items() if u.startswith("big")} & {r.cluster for u, r in once.items() if u.startswith("small")}
    by_measures = {}
    for r in once.values():
        assert by_measures.setdefault(tuple(r[m] for m in CLUSTER_MEASURES), r.cluster) == r.cluster


def test_clusters_are_settled(spark, sf0001):
    rows = seller_clusters(spark, sf0001).toPandas()
    scaling = spark.read.parquet(table_path(spark, "seller_cluster_scaling", sf0001)).toPandas().set_index("measure")
    x = np.log1p(rows[CLUSTER_MEASURES].astype(float).clip(lower=0))
    x = ((x - scaling["mean"]) / scaling["sd"])[CLUSTER_MEASURES].fillna(0).to_numpy()
    own = rows["cluster"].to_numpy()
    centres = np.stack([x[own == c].mean(0) for c in range(CLUSTERS)])
    distance = np.sqrt(((x[:, None] - centres) ** 2).sum(2))
    assert (distance[np.arange(len(x)), own] <= distance.min(1) + 0.01).all()


def test_folds_are_balanced_within_strata(spark):
    df = spark.range(103).selectExpr("id", "id % 7 as s", "if(id % 5 = 0, null, id % 2) as n")
    folds = assign_folds(df, "id", 4, 1, spark, ["s", "n"]).join(df, "id").toPandas()
    assert len(folds) == 103
    for groups in (["s", "n"], []):
        counts = folds.groupby([*groups, "fold"], dropna=False).size().unstack("fold", fill_value=0) if groups else folds.groupby("fold").size().to_frame().T
        assert (counts.max(axis=1) - counts.min(axis=1) <= 1).all()

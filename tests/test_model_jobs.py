"""Model jobs on ads made up for the test: a category and a word decide the outcome, so a working model beats the mean."""

from __future__ import annotations

import random
import threading
from datetime import date, timedelta

import pytest
from adcast.plans import models
from adcast.sources.tables import SCHEMAS

WORDS = ["стол", "шкаф", "диван", "новый", "старый", "кресло", "лампа", "ковёр"]


@pytest.fixture(scope="module")
def ads(spark, tmp_path_factory):
    """A tables folder; 65 cities, every other one sells well, and so do ads that say 'срочно'."""
    rng, folder = random.Random(5), str(tmp_path_factory.mktemp("ads"))
    for name, n in (("train_ads", 1200), ("test_ads", 60)):
        rows = []
        for i in range(n):
            city, urgent = rng.randrange(65), rng.random() < 0.5
            row = {"item_id": f"{name}{i}", "user_id": f"u{i % 50}", "region": "край", "city": f"город {city:02d}", "parent_category_name": "Дом",
                   "category_name": f"Мебель {city % 2}", "param_1": None, "param_2": None, "param_3": None, "title": " ".join(rng.sample(WORDS, 2)),
                   "description": " ".join(rng.sample(WORDS, 4)) + (" срочно" if urgent else "") + (" я редкость" if i == 7 else ""), "price": rng.choice([None, 100.0, 900.0]),
                   "item_seq_number": i, "activation_date": date(2017, 3, 15) + timedelta(i % 14), "user_type": "Private", "image": None,
                   "image_top_1": None, "deal_probability": min(1.0, max(0.0, 0.5 * (city % 2) + 0.3 * urgent + rng.uniform(0, 0.1)))}
            rows.append(tuple(row[c] for c in SCHEMAS[name].fieldNames()))
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", ["boosted_deal_model", "logistic_link_model", "ridge_text_model", "text_tree_deal_model", "select_and_refit"])
def test_beats_the_mean(spark, ads, job):
    scores = getattr(models, job)(spark, ads)
    report = {r.metric: r.value for r in models.model_report(spark, job, ads).collect()}
    constant = report.get("constant_rmse", 0.28)
    assert report.get("holdout_rmse", report.get("refit_holdout_rmse")) < 0.97 * constant
    assert scores.count() == 60 and scores.select("item_id").distinct().count() == 60
    assert scores.where("deal_probability is null").count() == 0
    if job == "select_and_refit":
        kept = {r.feature for r in spark.read.parquet(models.model_dir(spark, job, ads) + "/kept_features").collect()}
        assert kept & {"category_name", "city"} and not kept & {"region", "param_1", "user_type"}
        assert {r.n_features for r in scores.collect()} == {len(kept)}
    if job == "text_tree_deal_model":
        terms = spark.read.parquet(models.model_dir(spark, job, ads) + "/vocabulary_description")
        assert {"срочно", "я", "редкость"} <= {r.term for r in terms.collect()}


def test_ensemble_beats_the_mean(spark, ads):
    assert models.variant_ensemble(spark, ads).count() == 60
    report = {r.metric: r.value for r in models.model_report(spark, "variant_ensemble", ads).collect()}
    mean = report.pop("mean")
    # Averaging scores can't do worse than the variants do on average, unless one is left out or counted twice.
    assert len(report) == 4 and mean < sum(report.values()) / 4 < 0.2


def test_stack_and_cross_validation(spark, ads):
    curve = models.boosted_cv_rounds(spark, ads).orderBy("round").collect()
    best = [r for r in curve if r.best]
    assert len(best) == 1 and best[0].mean_rmse == min(r.mean_rmse for r in curve) < 0.25
    assert [r.round for r in curve] == list(range(1, best[0].round + 51))
    assert models.ridge_oof_stack(spark, ads).count() == 60
    terms = spark.read.parquet(models.model_dir(spark, "ridge_oof_stack", ads) + "/vocabulary_description").where("term in ('я', 'редкость')")
    assert terms.count() == 2
    report = {r.metric: r.value for r in models.model_report(spark, "ridge_oof_stack", ads).collect()}
    assert report["second_level_rmse"] < 1.05 * report["first_level_rmse"] < 0.8 * report["constant_rmse"]


def test_importance_ranks_the_planted_category_first(spark, ads):
    ranks = {r.feature: r.gain_rank for r in models.feature_importance(spark, ads).collect()}
    assert min(ranks["category_name"], ranks["city"]) == 1 and min(ranks["region"], ranks["param_1"]) > 4

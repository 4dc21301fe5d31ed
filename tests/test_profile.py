"""Cross-tabulation and correlation where a column is constant or values differ only in case."""

from __future__ import annotations

import pytest

from adcast.functions.text import sentences
from adcast.operators.blend import model_agreement
from adcast.plans import corpus
from tests.conftest import tables_dir


def test_agreement_with_a_constant_model(spark):
    scores = {"m": [0.1, 0.2, 0.4], "M": [0.5, 0.5, 0.5], "x.`y": [0.3, 0.2, 0.0]}
    rows = [(m, str(i), s) for m, values in scores.items() for i, s in enumerate(values)]
    got = {(r.model_a, r.model_b): r for r in model_agreement(spark.createDataFrame(rows, "model string, item_id string, score double"), list(scores)).collect()}
    assert len(got) == 6 and got["m", "M"].r is None and got["M", "m"].mean_r is None
    assert got["m", "x.`y"].r == got["m", "x.`y"].mean_r == pytest.approx(-1.0)


def test_sentences_collapse_no_break_spaces(spark):
    text = spark.createDataFrame([(" Дом   у моря .   ! Да",)], "t string")
    assert text.select(sentences(text.t)).first()[0] == ["дом у моря", "да"]


def test_saved_tables_of_two_folders_stay_apart(spark):
    small, large = (corpus.fit_vocabulary(spark, tables_dir(scale)) for scale in ("sf0.001", "sf0.01"))
    assert 0 < small.count() < large.count()

"""Jobs whose result no SQL statement states: brute-force answers, bounds and exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from adcast.plans import models
from tests.conftest import tables_dir


def _brute_stem(token: str, endings: list[str], min_stem: int) -> str:
    fits = [e for e in endings if token.endswith(e) and len(token) - len(e) >= min_stem]
    return token[: len(token) - max(len(e) for e in fits)] if fits else token


def test_saved_model_rescoring_is_exact(spark):
    t = tables_dir("sf0.001")
    fitted = {r.item_id: r.deal_probability for r in models.boosted_deal_model(spark, t).collect()}
    rescored = {r.item_id: r.deal_probability for r in models.score_saved_model(spark, t).collect()}
    test_ids = {r.item_id for r in spark.read.parquet(f"{t}/test_ads.parquet").select("item_id").collect()}
    assert set(fitted) == set(rescored) == test_ids
    assert all(fitted[k] == rescored[k] for k in fitted)
    assert all(0.0 <= v <= 1.0 for v in fitted.values())

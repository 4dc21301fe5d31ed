"""Scoring arriving ad files with the saved model gives the batch scores, and a rerun adds nothing."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np

from adcast.plans import models
from adcast.streaming.scoring import score_arriving_ads
from tests.conftest import tables_dir


def test_stream_scores_equal_batch_scores(spark):
    t = tables_dir("sf0.01")
    batch = models.boosted_deal_model(spark, t).toPandas().set_index("item_id").sort_index()
    work = tempfile.mkdtemp(prefix="adcast-stream-")
    src = os.path.join(work, "incoming")
    os.makedirs(src)
    shutil.copy(os.path.join(t, "test_ads.parquet"), os.path.join(src, "part-0.parquet"))
    out, ckpt = os.path.join(work, "scores"), os.path.join(work, "ckpt")
    base = models.model_dir(spark, "boosted_deal_model", t)
    score_arriving_ads(spark, src, base, out, ckpt).awaitTermination()
    score_arriving_ads(spark, src, base, out, ckpt).awaitTermination()
    got = spark.read.parquet(out).toPandas().set_index("item_id").sort_index()
    assert len(got) == len(batch)
    assert np.allclose(got["deal_probability"].values, batch["deal_probability"].values)

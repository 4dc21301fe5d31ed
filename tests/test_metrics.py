"""The bucketed AUC equals a brute-force pair count, ties included."""

from __future__ import annotations

import numpy as np

from adcast.operators.metrics import roc_auc


def test_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g in ("m1", "m2"):
        scores = np.round(rng.normal(size=3000), 2)  # rounding makes many ties
        labels = (rng.random(3000) < 1 / (1 + np.exp(-scores))).astype(int)
        rows += [(g, int(l), float(s)) for l, s in zip(labels, scores)]
    df = spark.createDataFrame(rows, "model string, label int, p double")
    got = {r.model: r.auc for r in roc_auc(df, "model", scores_per_range=3).collect()}
    for g in ("m1", "m2"):
        s = np.array([r[2] for r in rows if r[0] == g])
        y = np.array([r[1] for r in rows if r[0] == g])
        pos, neg = s[y == 1], s[y == 0]
        wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
        assert abs(got[g] - wins / (len(pos) * len(neg))) < 1e-12

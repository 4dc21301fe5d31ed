"""Nearest vectors against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from adcast.llm import neighbours
from adcast.llm.neighbours import best_leaves, fit_tree, leaves_of, nearest, nearest_embeddings
from tests.conftest import tables_dir


def brute_force(vectors, queries, k):
    """(query, rank, id, cosine) over a dictionary of usable vectors."""
    ids = sorted(vectors)
    unit = np.stack([np.asarray(vectors[i], float) / np.linalg.norm(vectors[i]) for i in ids])
    rows = {}
    for q in queries:
        scores = (unit * unit[ids.index(q)]).sum(1)
        best = sorted((-round(s, 12), i) for s, i in zip(scores.tolist(), ids) if i != q)[:k]
        rows |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    return rows


def test_best_bin_first_visits_every_leaf_once():
    points = np.random.default_rng(0).normal(size=(9000, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = fit_tree(points)
    order = list(best_leaves(points[0], tree))
    assert sorted(order) == list(range(max(tree.leaf) + 1)) and len(order) > 16
    assert order.index(leaves_of(points[:1], tree)[0]) < 3


def test_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=4).tolist() for i in range(100)}
    vectors |= {i: [1.0, 2.0, 3.0, 4.0] for i in range(100, 150)} | {150: [2.0, 4.0, 6.0, 8.0], 151: [1e200, 0.0, 0.0, 0.0]}
    odd = [(None, [1.0, 1.0, 1.0, 1.0]), (200, None), (210, [0.0] * 4), (220, [1.0, None, 1.0, 1.0]), (230, [float("nan"), 1.0, 1.0, 1.0]),
           (240, [float("inf"), 1.0, 1.0, 1.0]), (0, vectors[0]), (100, vectors[100])]
    rows = spark.createDataFrame([(i, v, "x", 1) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, ids string, leaf int")
    got = nearest(rows, rows.where("vec_id % 10 = 0"), recall=1.0).collect()
    vectors[151] = [1.0, 0.0, 0.0, 0.0]
    want = brute_force(vectors, range(0, 151, 10), 5)
    assert {(r.query_id, r.rank): r.vec_id for r in got} == {k: v[0] for k, v in want.items()}
    assert all(abs(r.score - want[r.query_id, r.rank][1]) < 1e-9 for r in got)
    few = nearest(rows.where("vec_id < 3"), rows.where("vec_id = 0")).collect()
    assert [(r.query_id, r.rank) for r in few] == [(0, 1), (0, 2)]
    assert nearest(rows.limit(0), rows.limit(0)).count() == 0


def test_calibration_takes_a_share_of_equal_queries(spark, monkeypatch):
    rng, taken = np.random.default_rng(2), []
    rows = spark.createDataFrame([(i, [1.0, 2.0, 3.0] if i % 2 else rng.normal(size=3).tolist()) for i in range(1000)],
                                 "vec_id long, embedding array<double>")
    monkeypatch.setattr(neighbours, "_calibrated_visits", lambda index, queries, *rest: taken.extend(queries["id"]) or 1)
    assert nearest(rows, rows, k=2).count() == 2000
    assert 50 < sum(i % 2 for i in taken) < 150


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_recall(spark, scale):
    rows = spark.read.parquet(f"{tables_dir(scale)}/embeddings.parquet").collect()
    vectors = {r.vec_id: r.embedding for r in rows if r.vec_id is not None and r.embedding and None not in r.embedding
               and np.isfinite(r.embedding).all() and any(r.embedding)}
    want, got = brute_force(vectors, [i for i in vectors if i % 50 == 0], 5), defaultdict(set)
    for r in nearest_embeddings(spark, tables_dir(scale)).collect():
        got[r.query_id].add(r.vec_id)
    assert all(len(v) == 5 for v in got.values())
    assert sum(i in got[q] for (q, _), (i, _) in want.items()) / len(want) >= 0.93

"""Similar word sets against all pairs, and comparable ads against their statement."""

from __future__ import annotations

import random

import pytest

from adcast.operators.similar_sets import similar_sets
from adcast.plans.comparables import COMPARABLE_ADS_SQL, comparable_ads
from tests.conftest import tables_dir
from tests.oracle import assert_same, duck


def test_similar_sets_equal_all_pairs(spark):
    """Sets of one to forty words; one word is in most of them."""
    rng = random.Random(3)
    sets = {("x", ("w",)), ("x", ("v", "w")), ("y", ("w",)), ("x", ())}
    for n in [1, 2, 3, 3, 4, 5, 8, 9, 12, 16, 17, 20, 33, 40] * 12:
        base = rng.sample(range(60), n)
        for changed in range(3):
            words = {f"t{w}" for w in base[changed * n // 5:]} | {f"t{rng.randrange(60)}" for _ in range(changed * n // 6)} | ({"w"} if rng.random() < 0.7 else set())
            sets.add((rng.choice("xy"), tuple(sorted(words))))
    sets = sorted(sets)
    want = {(a, b) for a in sets for b in sets if a != b and a[0] == b[0] and 2 * len({*a[1]} & {*b[1]}) >= max(1, len({*a[1]} | {*b[1]}))}
    rows = similar_sets(spark.createDataFrame(sets, "place string, words array<string>"), "place", "words").collect()
    got = [tuple((s.place, tuple(sorted(s.words))) for s in r) for r in rows]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 500


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_comparable_ads(spark, scale):
    assert_same(comparable_ads(spark, tables_dir(scale)), duck(tables_dir(scale)), COMPARABLE_ADS_SQL, ["source", "item_id"], rel=1e-9, abs_=1e-9)

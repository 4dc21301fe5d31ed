"""Source comparison against exact sums over every word."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adcast.llm import divergence
from adcast.llm.divergence import SCALE, audit_sources, share

SCHEMA = "doc_id long, text string, lang string, source string, term string, value long"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs, top):
    uses, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in docs:
        terms = TERM.findall((text or "").translate(LOWER))
        uses[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    rows = set()
    for lang, documents in held.items():
        kept = [t for t, n in documents.items() if n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + SCALE * (counts[t] + 1) // total for t in kept}
        groups = {s: (c, shares(c)) for (l, s), c in uses.items() if l == lang}
        q = shares(sum((c for c, _ in groups.values()), Counter()))
        for source, (counts, p) in groups.items():
            pairs = [(-sum((p[t] - o[t]) ** 2 // o[t] for t in kept), s.encode()) for s, (_, o) in groups.items() if s != source]
            telling = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(telling)[:top])):
                rows |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return rows


def documents():
    pick = random.Random(3)
    words = ["The", "the", "ÉTÉ", "été", "naïve", "x1y", "don't", "日本", "ﬀ", "𝒳", "Ångström", *[f"w{chr(97 + i)}" for i in range(26)]]
    docs = [(i, pick.choice(["", " ", " ", "\n"]).join(pick.choices(words, k=pick.randrange(30))) if i % 9 else " ".join(words),
             pick.choice(["en", "fr", None]), pick.choice(["a", "b", "é", None]), "x", 1) for i in range(150)]
    return docs + [(200, None, "en", "silent", "x", 1), (201, "once only", "rare", "a", "x", 1), (202, "", "rare", "b", "x", 1),
                   (203, "again " * 5000, "en", "a", "x", 1)]


@pytest.mark.parametrize("top, held", [(200, 500_000), (5, 20), (1, 500_000)])
def test_equal_to_sums_over_every_word(spark, monkeypatch, top, held):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    docs = documents()
    rows = [tuple(r) for r in audit_sources(spark.createDataFrame(docs, SCHEMA).repartition(3), top=top).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected(docs, top)


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_very_large_counts_are_exact(spark):
    uses, total = 3 * 10**15 + 7, 10**16 + 1
    row = spark.range(1).select(share(F.lit(uses), F.lit(total)).alias("p")).first()
    assert row.p == 1 + SCALE * (uses + 1) // total

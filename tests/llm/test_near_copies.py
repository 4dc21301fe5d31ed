"""Fingerprints, links and components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from adcast.llm import near_copies
from adcast.llm.near_copies import (connected, drop_near_copies, fingerprint, label_near_copies, link_prints,
                                    spanning_links)
from tests.conftest import tables_dir


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints):
    """Index of the first print that each one reaches."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("block", [1, 2, 3, 7, 200_000])
def test_fingerprint(monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_WORDS", block)
    for text in (None, "", " \n ", "One", "One two", "One two THREE", "É\x85é a b c\x1cd e f", "a b c d e f g h " * 9, " x  y\tz\x0bw "):
        assert fingerprint(text) == plain_fingerprint(text), text


def clusters(seed, n=400):
    """Numbers in chains and clumps that differ in few bits, and lone ones."""
    rng, numbers = random.Random(seed), {0, (1 << 64) - 1}
    while len(numbers) < n:
        near = rng.choice(sorted(numbers)) if rng.random() < 0.8 else rng.getrandbits(64)
        for _ in range(rng.randint(0, 5)):
            near ^= 1 << rng.randrange(64)
        numbers.add(near)
    return sorted(numbers)


@pytest.mark.parametrize("block", [5, 4096])
def test_links_connect_what_brute_force_connects(spark, block):
    numbers = clusters(block)
    signed = np.array(numbers, np.uint64).view(np.int64).tolist()
    roots = connected(link_prints(spark.createDataFrame([(s,) for s in signed], "print long"), block=block))
    got = {r.node: r.root for r in roots.collect()}
    groups, want = {}, {}
    for s, first in zip(signed, plain_components(numbers)):
        groups.setdefault(got.get(s, s), set()).add(s)
        want.setdefault(first, set()).add(s)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_spanning_links_of_one_group():
    numbers = clusters(3, 150)
    links = spanning_links(np.array(numbers, np.uint64))
    assert len(links) == len(numbers) - len(set(plain_components(numbers)))


ODD = [(5, None), (9, ""), (3, "one"), (None, "one"), (None, "only words without an id here"), (7, "x y z " * 30_000),
       (8, "x y z " * 30_000), (8, "x y z " * 30_000), *[(100 + i, "The same text once more") for i in range(60)]]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in ODD], "doc_id long, text string, print string, row int")
    rows = label_near_copies(docs).collect()
    prints = [plain_fingerprint(t) for _, t in ODD]
    roots = plain_components(prints)
    least = [min((i for (i, _), r in zip(ODD, roots) if r == root and i is not None), default=None) for root in roots]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted((tuple(r) for r in rows), key=key) == sorted(((i, f"{p:016x}", c) for (i, _), p, c in zip(ODD, prints, least)), key=key)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(c) for c in dict(zip(roots, least)).values())
    assert label_near_copies(docs.limit(0)).count() == 0 and drop_near_copies(docs.limit(0)).count() == 0


def test_whole_documents(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet").orderBy("doc_id").collect()
    prints = [plain_fingerprint(r.text) for r in docs]
    want = {r.doc_id: (f"{p:016x}", docs[root].doc_id) for r, p, root in zip(docs, prints, plain_components(prints))}
    got = near_copies.near_copies(spark, tables_dir("sf0.01")).collect()
    assert len(got) == len(docs) and {r.doc_id: (r.fingerprint, r.component_id) for r in got} == want

"""Packed sequences: every token lies in one piece, and sequences are full."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adcast.llm.packing import Piece, best_fill, pack_documents, pack_window, packed_documents
from adcast.llm.vocabularies import vocabulary_path
from tests.conftest import tables_dir

PATH = vocabulary_path("byte_bpe_50k.json")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 40))
def test_best_fill_equals_brute_force(lengths, gap):
    counts = [lengths.count(n) for n in range(42)]
    taken = best_fill(counts, gap)
    best = max(sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k) if sum(c) <= gap)
    assert sum(n * times for n, times in taken.items()) == best
    assert all(times <= counts[n] for n, times in taken.items())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_window_is_full_but_for_the_last(lengths):
    pieces = [Piece(i, 0, n, np.arange(n)) for i, n in enumerate(lengths)]
    sequences = list(pack_window(pieces, 16))
    assert all(sum(len(p.ids) for p in s) == 16 for s in sequences[:-1])
    tokens = sorted((p.own, int(t)) for s in sequences for p in s for t in p.ids)
    assert tokens == [(i, t) for i, n in enumerate(lengths) for t in range(n)]
    assert all(p.ids[0] == p.start for s in sequences for p in s)


def check(rows, texts, capacity):
    """``texts``: (id, text) pairs whose ids differ, or whose texts are equal where they don't."""
    tokenizer, of_doc, of_sequence = Tokenizer.from_file(PATH), defaultdict(list), defaultdict(list)
    for r in rows:
        of_doc[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        of_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) // 4
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        copies = sum(d == doc_id for d, _ in texts)
        assert sorted(t for start, part in of_doc[doc_id] for t in enumerate(part, start)) == sorted([*enumerate(ids)] * copies)
    for parts in of_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return [sum(n for _, n in parts) for parts in of_sequence.values()]


@pytest.mark.parametrize("window", [50, 100_000])
def test_odd_rows(spark, window):
    texts = [(1, None), (2, ""), (None, "no id <|endoftext|> x"), (3, "long text " * 5000), *[(4, "copy of a text")] * 300,
             (2 ** 60 + 1, "large id"), *[(5 + i, f"a{blank * 1_000_000}b{blank * 5000}") for i, blank in enumerate(" \n\t")]]
    docs = spark.createDataFrame([(i, t, f"x{i}", 0) for i, t in texts], "doc_id long, text string, ids string, start int").coalesce(1)
    filled = check(pack_documents(docs, PATH, capacity=64, window=window).collect(), texts, 64)
    assert sum(n < 64 for n in filled) <= 1
    carried = pack_documents(docs.withColumnRenamed("ids", "note"), PATH, carry=("note",)).collect()
    assert all(r.note == f"x{r.doc_id}" for r in carried)
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_whole_documents(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet")
    filled = check(pack_documents(docs, PATH).collect(), [(r.doc_id, r.text) for r in docs.collect()], 2048)
    assert sum(n < 2048 for n in filled) <= 1
    assert packed_documents(spark, tables_dir("sf0.001")).where("ids_crc32 is null").count() == 0

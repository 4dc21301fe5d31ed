"""Code lengths against a plain context model, and accuracy on documents that were held out."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log2
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adcast.llm import languages
from adcast.llm.languages import (_children, _counts, _trees, code_lengths, document_languages, keep_languages, fit_trees,
                                  predict, sample_texts)
from tests.conftest import tables_dir

TEXTS = [("en", "the cat and the hat"), ("en", "that thin hen"), ("de", "der Hut und die Kätzchen"), ("de", "dünn"), ("xx", "t")]


def plain_bits(text, lang):
    """The text's cost by the definition: longest context first, an escape for each that lacks the byte."""
    followers = defaultdict(Counter)
    for _, learned in [t for t in TEXTS if t[0] == lang]:
        data = b"\n\n\n" + learned.encode()
        for i in range(3, len(data)):
            for size in range(4):
                followers[data[i - size:i]][data[i]] += 1
    data, bits = b"\n\n\n" + text.encode(), 0.0
    for i in range(3, len(data)):
        for size in range(3, -1, -1):
            seen = followers.get(data[i - size:i])
            if not seen:
                continue
            everything = seen.total() + len(seen)
            if data[i] in seen:
                bits += log2(everything / seen[data[i]])
                break
            bits += log2(everything / len(seen))
        else:
            bits += 8
    return bits


@pytest.mark.parametrize("block", [3, 1000])
def test_code_lengths(monkeypatch, block):
    monkeypatch.setattr(languages, "BLOCK_BYTES", block)
    rows = pd.concat(_counts(iter([pd.DataFrame(TEXTS, columns=["lang", "text"])])))
    trees = _trees(rows.groupby(["lang", "size", "gram"], as_index=False)["n"].sum())
    texts = ["the hut", "", "z", "漢字 ünd thé", "dünn", "the cat and the hat\n\n\nthat"]
    want = [[plain_bits(t, lang) for lang in trees.languages] for t in texts]
    np.testing.assert_allclose(code_lengths(texts, trees, _children(trees)), want, rtol=1e-5)


def test_odd_rows(spark):
    learned = spark.createDataFrame([*TEXTS, (None, "nobody knows"), ("en", None), ("en", "")], "lang string, text string")
    texts = [None, "", "12 345 !", "²", "the hen", "die Hüte", "the hat " * 100_000]
    rows = spark.createDataFrame([(t, "x") for t in texts], "text string, lang string")
    found = rows.select(predict(spark, fit_trees(learned))("text").alias("p")).collect()
    assert [r.p.lang for r in found] == ["und"] * 4 + ["en", "de", "en"]
    assert all(0 <= r.p.score <= 1 for r in found) and found[-1].p.score == 1
    nothing = rows.select(predict(spark, fit_trees(learned.limit(0)))("text").alias("p")).collect()
    assert {r.p.lang for r in nothing} == {"und"}


def test_every_language_has_a_sample(spark):
    rows = [("de", f"kurz {i}") for i in range(10)] + [("de", "der lange Text " * 2000), ("en", "the long text " * 2000)]
    rows += [("fr", f"texte {i:03}") for i in range(500)] + [("fr", "encore")] * 2000
    docs = spark.createDataFrame(rows, "lang string, text string")
    for seed in range(4):  # other texts, other hashes
        texts = docs.withColumn("text", F.concat("text", F.lit(f" {seed}")))
        found = defaultdict(list)
        for r in sample_texts(texts, 1000).collect():
            found[r.lang].append(len(r.text))
        assert set(found) == {"de", "en", "fr"} and 1000 <= sum(found["fr"]) < 1011 and 1 <= len(found["de"]) <= 11
        assert fit_trees(texts, sample_bytes=1000).languages == ["de", "en", "fr"]
    assert sorted(map(tuple, sample_texts(docs, 10**9).collect())) == sorted((lang, t) for lang, t in set(rows))


def test_unreadable_documents_go(spark):
    rows = [(i, t, lang, "x") for i, (lang, t) in enumerate(TEXTS * 4)] + [(None, "the", None, None), (99, "123", "en", "x"), (98, None, "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    kept = keep_languages(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 2
    english = keep_languages(docs, ["en"])
    assert 0 < english.count() < kept.count() and {r.lang for r in english.collect()} == {"en"}
    assert keep_languages(docs.limit(0)).count() == 0


def test_readable_documents_stay_without_labels(spark):
    rows = [(1, "the hat", None), (2, "漢字", None), (3, "12 345 !", None), (4, None, None), (5, "", None), (None, "12\nhen", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_languages(docs).collect()} == {1, 2, None}
    kept_out = next(i for i in range(100) if crc32(str(i).encode()) % 4 == 2)
    docs = spark.createDataFrame([(kept_out, "the hat", "en"), (kept_out, "1", "en")], docs.schema)
    assert [r.text for r in keep_languages(docs).collect()] == ["the hat"]


def test_held_out_accuracy(spark):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables_dir('sf0.1')}/documents.parquet").select("doc_id", "lang").collect()}
    rows = document_languages(spark, tables_dir("sf0.1")).collect()
    assert len(rows) == len(labels)
    unseen = [r for r in rows if r.held_out]
    assert len(unseen) > len(rows) / 5
    assert sum(r.lang_pred == labels[r.doc_id] for r in unseen) / len(unseen) > 0.97

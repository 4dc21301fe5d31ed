"""The sentence corpus against rules applied letter by letter, cleaning modes, and photo features against the single measures."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from adcast.functions.text import ABBREVIATIONS, clean_text, corpus_sentences
from adcast.operators.encoding import standardize, unstandardize
from adcast.plans import text
from tests.conftest import tables_dir


def plain_sentences(text):
    x = text.lower().replace("ё", "е").replace("²", "2")
    x = re.sub(r"(?<=[0-9])\.(?=[0-9])", ",", x)
    x = re.sub(r"(?:[a-zа-я]\.){2,}", lambda m: m[0].replace(".", ""), x)
    x = re.sub("|".join(rf"(?<=[^а-я]){a}\." for a in ABBREVIATIONS), lambda m: m[0][:-1] + " ", x)
    pieces = [" ".join(re.sub("[^a-zа-я0-9]", " ", p).split()) for p in re.split(r"[.!?;\n]", x)]
    return [p for p in pieces if p]


def sentences_of(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.s for r in df.select("i", corpus_sentences(F.col("t")).alias("s")).orderBy("i").collect()]


def test_abbreviations_end_no_sentence(spark):
    texts = [f"Цена 5 {a}. за всё" for a in ABBREVIATIONS]
    assert sentences_of(spark, texts) == [[f"цена 5 {a} за все"] for a in ABBREVIATIONS]
    # At the start of the text, or as the end of a word, the same letters end a sentence.
    assert sentences_of(spark, ["Руб. за шт.", "Стол. Дом."]) == [["руб", "за шт"], ["стол", "дом"]]


def test_sentences_equal_plain_rules(spark):
    texts = ["5 руб. за шт. Торг!", "А.С. Пушкин, т.е. поэт. Да", "3.5 м². 1.2.3", "", " . ; \n", "Ул. Мира д. 5 кв. 7", "x.y.z. ok; i.e. no", "5 м.кв. дом",
             "НОВЫЙ...стол?!да", "a.b c.", "тел.8.900.1"]
    assert sentences_of(spark, texts) == [plain_sentences(t) for t in texts]


def test_saved_corpus(spark):
    rows = text.sentence_corpus(spark, tables_dir("sf0.001")).collect()
    ads = {(s, r.item_id, f): r[f] for s in ("train", "test") for r in spark.read.parquet(f"{tables_dir('sf0.001')}/{s}_ads.parquet").collect()
           for f in ("title", "description")}
    found = {}
    for r in sorted(rows, key=lambda r: r.pos):
        found.setdefault((r.source, r.item_id, r.field), []).append(r)
    for key, value in ads.items():
        pieces, kept = plain_sentences(value or ""), found.get(key, [])
        assert [r.pos for r in kept] == list(range(len(pieces)))
        for r, piece in zip(kept, pieces):
            mixed = [bool(re.search("[a-z]", t) and re.search("[а-я]", t)) for t in piece.split()]
            assert r.n_mixed == sum(mixed)
            assert [t for t, m in zip(r.sentence.split(), mixed) if not m] == [t for t, m in zip(piece.split(), mixed) if not m]


@pytest.mark.parametrize("mode, expected", [
    ("letters", "новый стол a b"), ("symbols", "новый, стол 3.5 a-b"), ("latin_cyrillic", "новый стол 3.5 a b"), ("no_punct", "новый стол 35 ab")])
def test_cleaning_modes(spark, mode, expected):
    df = spark.createDataFrame([(" Новый,  СТОЛ №3.5 a-b",)], "t string") if mode == "symbols" else spark.createDataFrame([(" Новый,  СТОЛ 3.5 a-b",)], "t string")
    assert df.select(clean_text(F.col("t"), mode, symbols="№").alias("t")).first().t == expected


def test_unstandardize_is_the_inverse(spark):
    x = F.col("id").cast("double")
    assert spark.range(5).where(F.abs(unstandardize(standardize(x, 3.0, 2.5), 3.0, 2.5) - x) > 1e-12).count() == 0

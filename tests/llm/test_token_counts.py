"""Token counts from distinct pre-tokens against whole-text tokenisation."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from adcast.llm.token_counts import document_token_counts, token_counts
from adcast.llm.vocabularies import vocabulary_path
from tests.conftest import tables_dir

PATH = vocabulary_path("byte_bpe_50k.json")


def library_count(text):
    return len(Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("head_size", [1, 1000])
def test_odd_rows(spark, head_size):
    texts = [None, "", "  two  spaces \n", "it's <|endoftext|> here", "end <|endoftext|>", "<|endoftext|><|endoftext|>x",
             "漢字 ÄÖ é 12345", "word " * 20_000, "a" * 3000, "word", "word", "x\x00y \x1c z !"]
    ids = [None, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9, 10]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, piece string, row int")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in token_counts(docs, PATH, head_size=head_size).collect())
    assert got == sorted((i or 0, len((t or "").encode()), library_count(t)) for i, t in zip(ids, texts))


def test_empty_table(spark):
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_whole_documents(spark):
    tokenizer = Tokenizer.from_file(PATH)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet").collect()}
    rows = document_token_counts(spark, tables_dir("sf0.001")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_tokens, r.over_limit) == (n, n > 512)

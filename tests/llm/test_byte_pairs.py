"""Tree-reduced byte-level BPE against the library that defines the encoding."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from adcast.llm.byte_pairs import decode_documents, decode_tree, encode_documents, encode_tree, encoded_documents
from adcast.llm.vocabularies import encode_text, rank_file, vocabulary_path
from tests.conftest import tables_dir

PATH = vocabulary_path("byte_bpe_50k.tiktoken")


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aab  \n\t'srelv12.,-éß漢字 ́😀"), max_size=200), st.integers(1, 40))
def test_tree_equals_library(text, leaf):
    encoding = rank_file(PATH)
    ids = encode_tree(text, encoding, leaf)
    assert ids == encoding.encode_ordinary(text)
    assert decode_tree(ids, encoding, leaf) == text.encode()


def test_long_runs_without_breaks():
    encoding = rank_file(PATH)
    for text in ("ab" * 5000, " " * 9000, "!?" * 4000 + "x", "'s" * 3000, "7" * 5000, "漢" * 4000):
        assert encode_tree(text, encoding) == encoding.encode_ordinary(text)


def test_very_long_white_space():
    """The library's splitter fails on it, so the expected ids come from its single pieces."""
    encoding = rank_file(PATH)
    for blank in (" ", "\n", "\t", "\u00a0", " \n"):
        run = blank * (1_000_000 // len(blank))
        piece, last = run[:-1], run[-1]
        for text, ids in ((f"a{run}b", [*encoding.encode("a"), *encoding._encode_single_piece(piece), *encoding.encode(f"{last}b")]),
                          (run, encoding._encode_single_piece(run))):
            assert encode_tree(text, encoding) == ids
            assert decode_tree(ids, encoding) == text.encode()
    text = f"x{' ' * 5000}y{chr(10) * 4097}z {' ' * 4095}"
    assert encode_text(text, encoding) == encoding.encode_ordinary(text)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "a b" * 3000, None), (2, "<|endoftext|>", "z")],
                                 "doc_id long, text string, token_ids string")
    rows = decode_documents(encode_documents(docs, PATH), PATH).collect()
    assert [bytes(r.decoded).decode() for r in rows] == ["", "", "a b" * 3000, "<|endoftext|>"]
    assert encode_documents(docs.limit(0), PATH).count() == 0


def test_digests_of_whole_documents(spark):
    encoding = rank_file(PATH)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet").collect()}
    rows = encoded_documents(spark, tables_dir("sf0.001")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = encoding.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()

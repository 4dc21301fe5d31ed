"""The stages in order, on documents made up for the test and on the odd tables."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import tables_dir

PROSE = "the quick brown fox jumps over the lazy dog while the other dogs sleep in the warm sun of a long summer day " * 9


def test_each_stage_takes_effect(spark, tmp_path):
    rows = [(1, PROSE), (2, PROSE.upper()), (3, PROSE + "again"), (4, "1234 5678"), (5, None), (6, "something else entirely"),
            (7, "something else entirely"), (None, "no id but a text of its own")]
    docs = spark.createDataFrame([(i, t, "en", "src0", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        kept.append(sorted({r.doc_id or 0 for r in docs.select("doc_id").collect()}))
        assert stage is corpus_pipeline.pack or docs.columns == columns
    assert kept == [[0, 1, 2, 3, 6, 7], [0, 1, 3, 6], [0, 1, 6], [0, 1, 6]]
    assert sorted({r.doc_id or 0 for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}) == [0, 1, 6]


def test_pieces_carry_the_language_found(spark, tmp_path):
    """Texts in two languages; a label that is missing or wrong is put right by what the text says."""
    german = "der schnelle braune Fuchs springt über den faulen Hund und die anderen Hunde schlafen in der warmen Sonne " * 9
    # The last three ids are held out from learning.
    rows = [(1, PROSE, "en"), (4, german, "de"), (5, f"tomorrow {PROSE}"[:400], None), (7, f"morgen {german}"[:300], None), (15, german[50:700], "en")]
    docs = spark.createDataFrame([(*r, "src0", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r.lang for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == {1: "en", 4: "de", 5: "en", 7: "de", 15: "de"}


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_unlabelled_documents(spark, tmp_path):
    docs = spark.createDataFrame([(1, PROSE), (2, "something else entirely"), (3, "1234 5678")], "doc_id long, text string")
    docs.selectExpr("*", "string(null) lang", "'src0' source", "1 n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 2}


def test_odd_tables(spark):
    assert corpus_pipeline.run(spark, tables_dir("odd")).count() > 500

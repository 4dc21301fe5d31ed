"""Corpus jobs: vocabularies, term counts, TF-IDF, character grams, ranked
terms, cohort n-grams, word-id sequences and pooled word vectors."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcast.functions.text import STOP_WORDS, WORD_TOKEN, word_tokens
from adcast.operators import corpus as cp
from adcast.operators.profile import top_values_per_group
from adcast.session import materialize, save_table
from adcast.sources.tables import labelled_and_unlabelled, read_table

VOCAB_MAX_TERMS = 5000
CHAR_VOCAB_TERMS = 10_000
SEQ_MAX_WORDS = 50_000
SEQ_LEN = 100
VECTOR_DIM = 100
TOP_NGRAMS = 100


class Vocabulary(NamedTuple):
    """Which word unigrams and bigrams a text field's vocabulary takes: by default not stop words, letters, or rare or very common terms."""

    min_length: int = 2
    stop_words: Sequence[str] | None = STOP_WORDS
    min_docs: int = 3
    max_share: float = 0.9
    max_terms: int | None = VOCAB_MAX_TERMS


#: Every term, or only the commonest.
EVERY_TERM = Vocabulary(1, None, 1, 1.0, None)
COMMONEST_TERMS = EVERY_TERM._replace(max_terms=VOCAB_MAX_TERMS)


def _terms(col: str, rules: Vocabulary):
    """Unigrams and bigrams of lower-cased word tokens.

    Tokens are projected to a column first: a higher-order function that
    referenced the tokenising expression itself would re-run it per n-gram.
    """
    return word_tokens(F.col(col), min_len=rules.min_length, stop_words=rules.stop_words), lambda tk: cp.ngram_terms(tk, [1, 2])


def _docs(spark: SparkSession, tables: str, col: str) -> DataFrame:
    """(item_id, ``col``) of train and test ads; 'params' stands for the three parameters joined by spaces."""
    if col == "params":
        params = ["param_1", "param_2", "param_3"]
        return labelled_and_unlabelled(spark, tables, ["item_id", *params]).select("item_id", F.concat_ws(" ", *params).alias(col))
    return labelled_and_unlabelled(spark, tables, ["item_id", col])


def word_vocabulary(spark: SparkSession, tables: str, field: str,
                    rules: Vocabulary = Vocabulary()) -> tuple[DataFrame, DataFrame, int]:
    """Document-term counts, fitted vocabulary and document count of a text field of train and test ads.

    The counts are written once to the shared scratch folder: both the
    vocabulary fit and every later use read them back instead of running the
    tokenising regex over all texts again.
    """
    docs = _docs(spark, tables, field)
    n_docs = docs.count()
    tokens, grams = _terms(field, rules)
    docs = docs.select("item_id", tokens.alias("__tk"))
    counts = materialize(cp.doc_term_counts(docs, "item_id", grams(F.col("__tk"))), spark, f"{field}-term-counts")
    vocab = cp.fit_vocabulary(counts, n_docs, rules.min_docs, rules.max_share, rules.max_terms)
    return counts, materialize(vocab, spark, f"{field}-vocabulary"), n_docs


def fit_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Unigram and bigram vocabulary of ad titles: 3 <= df <= 0.9 N, the 5,000 most frequent; saved for scoring."""
    _, vocab, _ = word_vocabulary(spark, tables, "title")
    return save_table(vocab.select("term", "df", "total", "rank"), spark, "title_vocabulary", tables)


def _vocab_sql(field: str, max_terms: int = VOCAB_MAX_TERMS) -> str:
    stop = ", ".join(f"'{w}'" for w in STOP_WORDS)
    return f"""docs AS (SELECT item_id, {field} AS t FROM train_ads UNION ALL SELECT item_id, {field} FROM test_ads),
toks AS (SELECT item_id, list_filter(regexp_extract_all(lower(coalesce(t, '')), '[\\p{{L}}\\p{{N}}_]+'),
                                      lambda x: length(x) >= 2 AND x NOT IN ({stop})) AS tk FROM docs),
occ AS (SELECT item_id, unnest(tk) AS term FROM toks
        UNION ALL
        SELECT item_id, unnest(list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1])) FROM toks WHERE len(tk) >= 2),
dt AS (SELECT item_id, term, count(*) AS n FROM occ GROUP BY item_id, term),
st AS (SELECT term, count(*) AS df, sum(n) AS total FROM dt GROUP BY term),
vocab AS (SELECT term, df, CAST(total AS BIGINT) AS total,
                 CAST(row_number() OVER (ORDER BY total DESC, term) AS INTEGER) AS rank
          FROM st WHERE df >= 3 AND df <= 0.9 * (SELECT count(*) FROM docs)
          ORDER BY total DESC, term LIMIT {max_terms})"""


FIT_VOCABULARY_SQL = "WITH " + _vocab_sql("title") + "\nSELECT term, df, total, rank FROM vocab"


def count_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Long document-term counts of ad titles over the fitted title vocabulary."""
    counts, vocab, _ = word_vocabulary(spark, tables, "title")
    return cp.restrict_to_vocabulary(counts, vocab.select("term")).select("item_id", "term", "n")


COUNT_VECTORS_SQL = "WITH " + _vocab_sql("title") + """
SELECT dt.item_id, dt.term, CAST(dt.n AS INTEGER) AS n FROM dt JOIN vocab USING (term)
"""


def description_tfidf(spark: SparkSession, tables: str, field: str = "description",
                      rules: Vocabulary = Vocabulary()) -> tuple[DataFrame, DataFrame]:
    """Sublinear, smoothed, L2-normalised TF-IDF of a text field: (weights, vocabulary with idf)."""
    counts, vocab, n_docs = word_vocabulary(spark, tables, field, rules)
    vocab_idf = cp.with_idf(vocab, n_docs, smooth=True)
    weights = cp.tfidf_weights(counts, vocab_idf, "item_id", sublinear=True)
    return weights, vocab_idf


def tfidf_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Long TF-IDF weights of ad descriptions; the vocabulary with idf is saved for later scoring."""
    weights, vocab_idf = description_tfidf(spark, tables)
    save_table(vocab_idf.select("term", "df", "total", "rank", "idf"), spark, "description_tfidf_vocabulary", tables)
    return weights.select("item_id", "term", "weight")


def _tfidf_sql(field: str) -> str:
    return "WITH " + _vocab_sql(field) + """,
w AS (SELECT dt.item_id, dt.term, (1 + ln(dt.n)) * (ln((1 + (SELECT count(*) FROM docs)) / (1 + vocab.df)) + 1) AS w
      FROM dt JOIN vocab USING (term))
SELECT item_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY item_id)) AS weight FROM w"""


TFIDF_VECTORS_SQL = _tfidf_sql("description")


def char_ngram_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of 3-, 4- and 5-character grams of each title with all whitespace removed."""
    docs = _docs(spark, tables, "title")
    docs = docs.select("item_id", F.regexp_replace(F.col("title"), r"(?U)\s", "").alias("__t"))
    return cp.doc_term_counts(docs, "item_id", cp.char_gram_terms(F.col("__t"), [3, 4, 5]), "gram")


CHAR_NGRAM_COUNTS_SQL = r"""
WITH docs AS (SELECT item_id, regexp_replace(title, '[\t\n\x0B\f\r\x{85}\p{Z}]', '', 'g') AS t FROM train_ads
              UNION ALL SELECT item_id, regexp_replace(title, '[\t\n\x0B\f\r\x{85}\p{Z}]', '', 'g') FROM test_ads),
g AS (SELECT item_id, unnest(list_transform(range(1, length(t) - n + 2), lambda i: substring(t, i, n))) AS gram
      FROM docs, (VALUES (3), (4), (5)) v(n) WHERE length(t) >= n)
SELECT item_id, gram, CAST(count(*) AS INTEGER) AS n FROM g GROUP BY item_id, gram
"""


def char_tfidf(spark: SparkSession, tables: str) -> DataFrame:
    """TF-IDF of lower-cased character 2- and 3-grams of titles (spaces kept) over the 10,000 commonest grams."""
    docs = _docs(spark, tables, "title")
    n_docs = docs.count()
    docs = docs.select("item_id", F.lower(F.col("title")).alias("__t"))
    counts = cp.doc_term_counts(docs, "item_id", cp.char_gram_terms(F.col("__t"), [2, 3]), "gram")
    vocab = materialize(cp.fit_vocabulary(counts, n_docs, max_terms=CHAR_VOCAB_TERMS, term="gram"), spark, "gram-vocabulary")
    vocab_idf = cp.with_idf(vocab, n_docs, smooth=True)
    return cp.tfidf_weights(counts, vocab_idf, "item_id", sublinear=False, term="gram").select("item_id", "gram", "weight")


CHAR_TFIDF_SQL = """
WITH docs AS (SELECT item_id, lower(title) AS t FROM train_ads UNION ALL SELECT item_id, lower(title) FROM test_ads),
g AS (SELECT item_id, unnest(list_transform(range(1, length(t) - n + 2), lambda i: substring(t, i, n))) AS gram
      FROM docs, (VALUES (2), (3)) v(n) WHERE length(t) >= n),
dt AS (SELECT item_id, gram, count(*) AS n FROM g GROUP BY item_id, gram),
st AS (SELECT gram, count(*) AS df, sum(n) AS total FROM dt GROUP BY gram),
vocab AS (SELECT * FROM st ORDER BY total DESC, gram LIMIT 10000),
w AS (SELECT dt.item_id, dt.gram, dt.n * (ln((1 + (SELECT count(*) FROM docs)) / (1 + vocab.df)) + 1) AS w
      FROM dt JOIN vocab USING (gram))
SELECT item_id, gram, w / sqrt(sum(w * w) OVER (PARTITION BY item_id)) AS weight FROM w
"""

RANK_LIST_SIZE = 20


def rank_terms(spark: SparkSession, tables: str) -> DataFrame:
    """20 description terms with the highest idf, the lowest idf and the highest peak TF-IDF weight."""
    weights, vocab_idf = description_tfidf(spark, tables)
    peak = weights.groupBy("term").agg(F.max("weight").alias("max_weight"))
    terms = vocab_idf.select("term", "idf").join(peak, "term", "left")
    lists = {"high_idf": [F.col("idf").desc(), F.col("term")], "low_idf": [F.col("idf").asc(), F.col("term")],
             "high_weight": [F.col("max_weight").desc_nulls_last(), F.col("term")]}
    parts = []
    for name, order in lists.items():
        top = terms.orderBy(*order).limit(RANK_LIST_SIZE)
        parts.append(top.select(F.lit(name).alias("list"),
                                F.row_number().over(Window.orderBy(*order))
                                .cast("int").alias("rank"), "term", "idf", "max_weight"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RANK_TERMS_SQL = _tfidf_sql("description").replace(
    "SELECT item_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY item_id)) AS weight FROM w",
    """,
tw AS (SELECT item_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY item_id)) AS weight FROM w),
terms AS (SELECT vocab.term, ln((1 + (SELECT count(*) FROM docs)) / (1 + vocab.df)) + 1 AS idf, max(tw.weight) AS max_weight
          FROM vocab LEFT JOIN tw USING (term) GROUP BY vocab.term, vocab.df),
l AS (SELECT 'high_idf' AS list, CAST(row_number() OVER (ORDER BY idf DESC, term) AS INTEGER) AS rank, term, idf, max_weight FROM terms
      UNION ALL SELECT 'low_idf', CAST(row_number() OVER (ORDER BY idf, term) AS INTEGER), term, idf, max_weight FROM terms
      UNION ALL SELECT 'high_weight', CAST(row_number() OVER (ORDER BY max_weight DESC NULLS LAST, term) AS INTEGER), term, idf, max_weight FROM terms)
SELECT list, rank, term, idf, max_weight FROM l WHERE rank <= 20""")


def cohort_top_bigrams(spark: SparkSession, tables: str) -> DataFrame:
    """Top 100 description bigrams and words in the high-deal (>= 0.9) and low-deal (<= 0.05) cohorts."""
    train = read_table(spark, tables, "train_ads")
    y = F.col("deal_probability")
    docs = train.select("item_id", F.when(y >= 0.90, "high").when(y <= 0.05, "low").alias("cohort"),
                        word_tokens(F.col("description"), min_len=2, stop_words=STOP_WORDS).alias("tk")) \
                .where(F.col("cohort").isNotNull())
    occ = docs.select("cohort", F.explode(F.array(
        F.struct(F.lit("bigram").alias("kind"), cp.ngram_terms(F.col("tk"), [2]).alias("terms")),
        F.struct(F.lit("word").alias("kind"), F.col("tk").alias("terms")))).alias("k"))
    terms = occ.select("cohort", F.col("k.kind").alias("kind"), F.explode("k.terms").alias("term"))
    top = top_values_per_group(terms, ["cohort", "kind"], "term", TOP_NGRAMS)
    return top.select("cohort", "kind", "rank", "term", "n")


COHORT_TOP_BIGRAMS_SQL = """
WITH t AS (SELECT CASE WHEN deal_probability >= 0.90 THEN 'high' WHEN deal_probability <= 0.05 THEN 'low' END AS cohort,
                  list_filter(regexp_extract_all(lower(coalesce(description, '')), '[\\p{L}\\p{N}_]+'),
                              lambda x: length(x) >= 2 AND x NOT IN (""" + ", ".join(f"'{w}'" for w in STOP_WORDS) + """)) AS tk
           FROM train_ads),
c AS (SELECT * FROM t WHERE cohort IS NOT NULL),
occ AS (SELECT cohort, 'word' AS kind, unnest(tk) AS term FROM c
        UNION ALL SELECT cohort, 'bigram', unnest(list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1]))
        FROM c WHERE len(tk) >= 2),
n AS (SELECT cohort, kind, term, count(*) AS n FROM occ GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY cohort, kind ORDER BY n DESC, term) AS INTEGER) AS rank FROM n)
SELECT cohort, kind, rank, term, n FROM r WHERE rank <= 100
"""


def token_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Per ad description: the last 100 word ids (ids by frequency from 1, below 50,000), left-padded with 0."""
    docs = _docs(spark, tables, "description").select(
        "item_id", word_tokens(F.col("description"), pattern=WORD_TOKEN).alias("tk"))
    totals = docs.select(F.explode("tk").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    ids = cp.word_ids(totals, SEQ_MAX_WORDS)
    return cp.padded_sequences(docs, "item_id", F.col("tk"), ids, SEQ_LEN)


TOKEN_SEQUENCES_SQL = """
WITH docs AS (SELECT item_id, regexp_extract_all(lower(coalesce(description, '')), '[\\p{L}\\p{N}_]+') AS tk FROM train_ads
              UNION ALL SELECT item_id, regexp_extract_all(lower(coalesce(description, '')), '[\\p{L}\\p{N}_]+') FROM test_ads),
w AS (SELECT word, count(*) AS total FROM (SELECT unnest(tk) AS word FROM docs) GROUP BY word),
ids AS (SELECT word, row_number() OVER (ORDER BY total DESC, word) AS id FROM w),
ids_kept AS (SELECT word, CAST(id AS INTEGER) AS id FROM ids WHERE id < 50000),
p AS (SELECT item_id, unnest(tk) AS word, unnest(range(len(tk))) AS pos FROM docs),
s AS (SELECT p.item_id, list(k.id ORDER BY p.pos) AS l FROM p JOIN ids_kept k USING (word) GROUP BY p.item_id),
d AS (SELECT docs.item_id, coalesce(s.l, []::INTEGER[]) AS l FROM docs LEFT JOIN s USING (item_id))
SELECT item_id, list_concat(list_transform(range(greatest(0, 100 - len(l))), lambda x: CAST(0 AS INTEGER)),
                            CASE WHEN len(l) > 100 THEN l[len(l) - 99:] ELSE l END) AS seq FROM d
"""


def pooled_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Per ad: mean pretrained word vector of its title tokens (unknown words as zeros) and known-token count."""
    docs = _docs(spark, tables, "title")
    vectors = read_table(spark, tables, "word_vectors")
    return cp.mean_word_vectors(docs, "item_id", word_tokens(F.col("title"), pattern=WORD_TOKEN),
                                vectors, VECTOR_DIM)


POOLED_EMBEDDINGS_SQL = """
WITH docs AS (SELECT item_id, regexp_extract_all(lower(coalesce(title, '')), '[\\p{L}\\p{N}_]+') AS tk FROM train_ads
              UNION ALL SELECT item_id, regexp_extract_all(lower(coalesce(title, '')), '[\\p{L}\\p{N}_]+') FROM test_ads),
e AS (SELECT word, unnest(range(100)) AS i, unnest(vector) AS v FROM word_vectors),
ev AS (SELECT word, i, avg(v) AS v FROM e GROUP BY word, i),
t AS (SELECT item_id, len(tk) AS ntok, unnest(tk) AS word FROM docs),
j AS (SELECT t.item_id, t.ntok, ev.i, sum(ev.v) AS s FROM t JOIN ev USING (word) GROUP BY t.item_id, t.ntok, ev.i),
known AS (SELECT t.item_id, count(*) AS n_known FROM t WHERE word IN (SELECT word FROM word_vectors) GROUP BY t.item_id),
g AS (SELECT d.item_id, len(d.tk) AS ntok, r.i FROM docs d, (SELECT unnest(range(100)) AS i) r)
SELECT g.item_id,
       list(CAST(CASE WHEN g.ntok = 0 THEN 0.0 ELSE coalesce(j.s, 0.0) / g.ntok END AS FLOAT) ORDER BY g.i) AS vector,
       CAST(coalesce(max(known.n_known), 0) AS INTEGER) AS n_known
FROM g LEFT JOIN j ON j.item_id = g.item_id AND j.i = g.i LEFT JOIN known ON known.item_id = g.item_id
GROUP BY g.item_id
"""

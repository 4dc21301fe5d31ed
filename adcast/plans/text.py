"""Jobs that compute per-ad text statistics and cleaned text.

All text work is expressed with Spark's built-in string, regex and array
functions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.functions import text as tx
from adcast.session import save_table
from adcast.sources.tables import labelled_and_unlabelled

# Whitespace as Unicode defines it, for the DuckDB statements (RE2 syntax).
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_NWS = r"[^\t\n\x0B\f\r\x{85}\p{Z}]+"


def _ads(spark: SparkSession, tables: str, cols: list[str]) -> DataFrame:
    return labelled_and_unlabelled(spark, tables, ["item_id", *cols])


def text_length_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per ad and text field: characters, three word counts, distinct words and lexical diversity."""
    ads = _ads(spark, tables, ["title", "description"])
    longf = ads.select("item_id", F.explode(F.array(
        F.struct(F.lit("title").alias("field"), F.col("title").alias("t")),
        F.struct(F.lit("description").alias("field"), F.col("description").alias("t")))).alias("x"))
    t = F.col("x.t")
    cols = tx.text_length_columns(t)
    return longf.select("item_id", F.col("x.field").alias("field"), *[c.alias(n) for n, c in cols.items()])


TEXT_LENGTH_STATS_SQL = f"""
WITH ads AS (SELECT item_id, title, description FROM train_ads UNION ALL SELECT item_id, title, description FROM test_ads),
l AS (SELECT item_id, 'title' AS field, title AS t FROM ads UNION ALL SELECT item_id, 'description', description FROM ads),
c AS (SELECT item_id, field, t, CAST(len(regexp_extract_all(t, '{_NWS}')) AS INTEGER) AS words_ws,
             CAST(len(list_distinct(regexp_extract_all(t, '{_NWS}'))) AS INTEGER) AS n_distinct FROM l)
SELECT item_id, field, CAST(length(t) AS INTEGER) AS n_chars, words_ws,
       CAST(len(string_split(t, ' ')) AS INTEGER) AS words_space,
       CAST(len(regexp_extract_all(t, '[^\\p{{L}}\\p{{N}}_]+')) + 1 AS INTEGER) AS words_sep,
       n_distinct, CASE WHEN words_ws = 0 THEN NULL ELSE 100.0 * n_distinct / words_ws END AS diversity
FROM c
"""


def char_class_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per ad description: counts, runs and shares of punctuation, digits, capitals, ASCII, blanks; newlines."""
    ads = _ads(spark, tables, ["description"])
    cols = tx.char_class_columns(F.col("description"))
    order = ["n_chars", "n_punct", "n_digit", "n_upper", "n_ascii", "n_blank", "runs_punct", "runs_digit",
             "runs_upper", "runs_ascii", "share_punct", "share_digit", "share_upper", "share_ascii", "n_newlines"]
    return ads.select("item_id", *[cols[n].alias(n) for n in order])


def _cnt(pat: str) -> str:
    return f"CAST(len(regexp_extract_all(d, '{pat}')) AS INTEGER)"


_CLASSES = {"punct": r"[!-/:-@\[-`{-~]", "digit": r"\p{Nd}", "upper": "[A-Z]", "ascii": r"[\x00-\x7F]",
            "blank": r"[ \t]"}

CHAR_CLASS_PROFILE_SQL = (
    "WITH ads AS (SELECT item_id, description AS d FROM train_ads UNION ALL SELECT item_id, description FROM test_ads),\n"
    "c AS (SELECT item_id, CAST(length(d) AS INTEGER) AS n_chars, "
    + ", ".join(f"{_cnt(p)} AS n_{k}" for k, p in _CLASSES.items()) + ", "
    + ", ".join(f"{_cnt(_CLASSES[k] + '{2,}')} AS runs_{k}" for k in ("punct", "digit", "upper", "ascii")) + ", "
    + _cnt(r"\n") + " AS n_newlines FROM ads)\n"
    "SELECT item_id, n_chars, n_punct, n_digit, n_upper, n_ascii, n_blank, runs_punct, runs_digit, runs_upper, runs_ascii, "
    + ", ".join(f"CASE WHEN n_chars = 0 THEN NULL ELSE n_{k} / n_chars END AS share_{k}"
                for k in ("punct", "digit", "upper", "ascii"))
    + ", n_newlines FROM c")


def stopword_share(spark: SparkSession, tables: str) -> DataFrame:
    """Per ad description: tokens, stop-word tokens, their share, and the count of the word 'есть'."""
    ads = _ads(spark, tables, ["description"])
    cols = tx.stopword_columns(F.col("description"))
    return ads.select("item_id", *[c.alias(n) for n, c in cols.items()])


_STOP_SQL = ", ".join(f"'{w}'" for w in tx.STOP_WORDS)
STOPWORD_SHARE_SQL = f"""
WITH ads AS (SELECT item_id, description FROM train_ads UNION ALL SELECT item_id, description FROM test_ads),
t AS (SELECT item_id, regexp_extract_all(lower(coalesce(description, '')), '[\\p{{L}}\\p{{N}}]+') AS toks FROM ads)
SELECT item_id, CAST(len(toks) AS INTEGER) AS n_tokens,
       CAST(len(list_filter(toks, lambda x: x IN ({_STOP_SQL}))) AS INTEGER) AS n_stop,
       CASE WHEN len(toks) = 0 THEN NULL ELSE len(list_filter(toks, lambda x: x IN ({_STOP_SQL}))) / len(toks) END AS stop_share,
       CAST(len(list_filter(toks, lambda x: x = 'есть')) AS INTEGER) AS n_word
FROM t
"""


def clean_text(spark: SparkSession, tables: str) -> DataFrame:
    """Lower-cased letters-only title and description with single spaces."""
    ads = _ads(spark, tables, ["title", "description"])
    return ads.select("item_id", tx.clean_letters(F.col("title")).alias("title_clean"),
                      tx.clean_letters(F.col("description")).alias("description_clean"))


def _clean_sql(c: str) -> str:
    return f"trim(regexp_replace(regexp_replace(lower({c}), '[^\\p{{L}}]', ' ', 'g'), ' +', ' ', 'g'))"


CLEAN_TEXT_SQL = f"""
WITH ads AS (SELECT item_id, title, description FROM train_ads UNION ALL SELECT item_id, title, description FROM test_ads)
SELECT item_id, {_clean_sql('title')} AS title_clean, {_clean_sql('description')} AS description_clean FROM ads
"""


def split_sentences(spark: SparkSession, tables: str) -> DataFrame:
    """Table of normalised, cleaned sentences of ad descriptions: (item_id, pos, sentence)."""
    ads = _ads(spark, tables, ["description"])
    return ads.select("item_id", F.posexplode(tx.sentences(F.col("description"))).alias("pos", "sentence")) \
              .select("item_id", F.col("pos").cast("int"), "sentence")


SPLIT_SENTENCES_SQL = """
WITH ads AS (SELECT item_id, description AS d FROM train_ads UNION ALL SELECT item_id, description FROM test_ads),
n AS (SELECT item_id, regexp_replace(regexp_replace(translate(d, 'ёЁ²', 'еЕ2'), '([0-9])\\.([0-9])', '\\1,\\2', 'g'),
                                     '([0-9])\\.([0-9])', '\\1,\\2', 'g') AS t FROM ads WHERE d IS NOT NULL),
p AS (SELECT item_id, list_filter(list_transform(string_split_regex(t, '[.!?;\\n]'),
                                                 lambda s: trim(regexp_replace(lower(s), '[\\s\\x0B\\x{85}\\p{Z}]+', ' ', 'g'))),
                                  lambda s: s <> '') AS l FROM n)
SELECT item_id, CAST(unnest(range(len(l))) AS INTEGER) AS pos, unnest(l) AS sentence FROM p WHERE len(l) > 0
"""


def token_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Per ad description: Latin and Cyrillic letter counts and tokens per script class."""
    ads = _ads(spark, tables, ["description"])
    cols = tx.token_class_columns(F.col("description"))
    return ads.select("item_id", *[c.alias(n) for n, c in cols.items()])


TOKEN_CLASSES_SQL = r"""
WITH ads AS (SELECT item_id, lower(coalesce(description, '')) AS d FROM train_ads
             UNION ALL SELECT item_id, lower(coalesce(description, '')) FROM test_ads),
t AS (SELECT item_id, d, regexp_extract_all(d, '[\p{L}\p{Nd}]+') AS toks FROM ads)
SELECT item_id,
  CAST(len(regexp_extract_all(d, '[a-z]')) AS INTEGER) AS n_latin,
  CAST(len(regexp_extract_all(d, '[а-яё]')) AS INTEGER) AS n_cyrillic,
  CAST(len(list_filter(toks, lambda x: regexp_full_match(x, '\p{Nd}+'))) AS INTEGER) AS t_number,
  CAST(len(list_filter(toks, lambda x: regexp_full_match(x, '[а-яё]+'))) AS INTEGER) AS t_cyrillic,
  CAST(len(list_filter(toks, lambda x: regexp_full_match(x, '[a-z]+'))) AS INTEGER) AS t_latin,
  CAST(len(list_filter(toks, lambda x: regexp_full_match(x, '[a-zа-яё\p{Nd}]+') AND regexp_matches(x, '[a-z]')
                                  AND regexp_matches(x, '[а-яё]'))) AS INTEGER) AS t_mixed_script,
  CAST(len(list_filter(toks, lambda x: regexp_full_match(x, '[а-яё\p{Nd}]+') AND regexp_matches(x, '[а-яё]')
                                  AND regexp_matches(x, '\p{Nd}'))) AS INTEGER) AS t_cyrillic_digits,
  CAST(len(list_filter(toks, lambda x: regexp_full_match(x, '[a-z\p{Nd}]+') AND regexp_matches(x, '[a-z]')
                                  AND regexp_matches(x, '\p{Nd}'))) AS INTEGER) AS t_latin_digits
FROM t
"""


def repair_mixed_script(spark: SparkSession, tables: str) -> DataFrame:
    """Descriptions with mixed Latin/Cyrillic look-alike words mapped to each word's majority script."""
    ads = _ads(spark, tables, ["description"])
    cols = tx.repair_mixed_script_columns(F.col("description"))
    return ads.select("item_id", cols["description_fixed"].alias("description_fixed"), cols["n_mixed"].alias("n_mixed"))


_CYR = "".join(c for c, _ in tx.LOOKALIKE_PAIRS)
_LAT = "".join(l for _, l in tx.LOOKALIKE_PAIRS)
REPAIR_MIXED_SCRIPT_SQL = f"""
WITH ads AS (SELECT item_id, description AS d FROM train_ads UNION ALL SELECT item_id, description FROM test_ads),
t AS (SELECT item_id, d, regexp_extract_all(d, '{_NWS}') AS toks FROM ads)
SELECT item_id,
  CASE WHEN d IS NULL THEN NULL ELSE array_to_string(list_transform(toks, lambda x:     CASE WHEN len(regexp_extract_all(x, '[a-z]')) = 0 OR len(regexp_extract_all(x, '[а-я]')) = 0 THEN x
         WHEN len(regexp_extract_all(x, '[a-z]')) > len(regexp_extract_all(x, '[а-я]')) THEN translate(x, '{_CYR}', '{_LAT}')
         WHEN len(regexp_extract_all(x, '[а-я]')) > len(regexp_extract_all(x, '[a-z]')) THEN translate(x, '{_LAT}', '{_CYR}')
         WHEN regexp_matches(x, '[{_LAT}]') AND NOT regexp_matches(x, '[{_CYR}]') THEN translate(x, '{_LAT}', '{_CYR}')
         WHEN regexp_matches(x, '[{_CYR}]') AND NOT regexp_matches(x, '[{_LAT}]') THEN translate(x, '{_CYR}', '{_LAT}')
         ELSE x END), ' ') END AS description_fixed,
  CAST(CASE WHEN d IS NULL THEN 0 ELSE len(list_filter(toks, lambda x: regexp_matches(x, '[a-z]') AND regexp_matches(x, '[а-я]'))) END AS INTEGER) AS n_mixed
FROM t
"""


def sentence_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Clean sentences of every ad's title and description, with words of mixed script repaired; saved for text models."""
    ads = labelled_and_unlabelled(spark, tables, ["item_id", "title", "description"])
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in ("title", "description")])
    texts = ads.select("source", "item_id", F.inline(fields)).where("text is not null")
    pieces = texts.select("source", "item_id", "field", F.posexplode(tx.corpus_sentences(F.col("text"))).alias("pos", "piece"))
    repaired = tx.repair_mixed_script_columns(F.col("piece"))
    out = pieces.select("source", "item_id", "field", "pos", repaired["description_fixed"].alias("sentence"), repaired["n_mixed"].alias("n_mixed"))
    return save_table(out, spark, "sentence_corpus", tables)

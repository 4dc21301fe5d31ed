"""Which sources of a language write differently, and by which words.

Every source and every language as a whole gives each word of the language's
vocabulary a share of what it says, in billionths. Two lists of shares are
compared word by word: f = (p - q)^2 / q, rounded down, is large where the first
says a word far more often than the second, or never.

Most words have the same few counts, so words are first grouped into cells of
equal counts and f is worked out once per cell. To find a source's most telling
words, its cells are ranked by f, and the numbers of words in them are added up
until there are enough; only the words of those cells are then looked at.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcast.llm.common import read_table, word_blocks
from adcast.session import materialize

SCALE = 1_000_000_000
MIN_DOCS = 3
TOP_TERMS = 200
#: A task passes its counts on when it holds this many different words.
HELD_TERMS = 500_000

#: By byte: letters in lower case, a space for other ASCII characters, and the bytes of all other characters as they are.
LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() else ord(" ") for b in range(128)) + bytes(range(128, 256))


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = defaultdict(lambda: (Counter(), Counter()))  # by language and source: occurrences and documents of each term

    def passed_on() -> Iterator[pd.DataFrame]:
        for (lang, source), (uses, docs) in held.items():
            if not uses:
                continue
            yield pd.DataFrame({"lang": lang, "source": source, "term": [t.decode() for t in uses],
                                "uses": list(uses.values()), "docs": [docs[t] for t in uses]})
        held.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            (uses, docs), own = held[lang, source], set()
            size -= len(uses)
            for words in word_blocks(text.encode().translate(LETTERS)):
                uses.update(words)
                own.update(words)
            docs.update(own)
            size += len(uses)
            if size >= HELD_TERMS:
                yield from passed_on()
                size = 0
    yield from passed_on()


def vocabulary(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(lang, term, uses, sources): the terms in at least ``min_docs`` documents of a language, with their uses by source."""
    counts = docs.mapInPandas(_count_terms, "lang string, source string, term string, uses long, docs long")
    # Tasks have added up their own counts already, so one exchange by term serves both sums.
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "uses")).alias("sources"))
            .where(F.col("docs") >= min_docs).drop("docs"))


def share(uses: Column, total: Column) -> Column:
    """1 + floor(SCALE * (uses + 1) / total), exactly."""
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (uses + 1).cast("decimal(20,0)"), total.cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """f of shares ``p`` against ``q``, exactly."""
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums = {}
    for batch in batches:
        for lang, cells in batch.groupby("lang"):
            shares, terms = np.stack(cells["shares"]), cells["terms"].to_numpy()
            total = sums.setdefault(lang, np.zeros((shares.shape[1],) * 2, np.int64))
            for own in range(len(total)):
                total[own] += terms @ ((shares[:, own, None] - shares) ** 2 // shares)
    for lang, total in sums.items():
        own, other = np.indices(total.shape).reshape(2, -1)
        yield pd.DataFrame({"lang": lang, "own": own, "other": other, "value": total.ravel()})


def compare_sources(terms: DataFrame, languages: DataFrame) -> DataFrame:
    """(lang, source, item, value): the sum of f over the vocabulary for every source against every other of its language.

    The result has a row for every two sources, so it is meant for up to some
    thousands of them per language.
    """
    uses = F.map_from_entries("used")
    shares = F.transform("sources", lambda s: share(F.coalesce(uses[s["source"]], F.lit(0)), s["uses"] + F.col("terms")))
    cells = (terms.select("lang", F.col("sources").alias("used")).join(languages, "lang")
             .select("lang", shares.alias("shares")).groupBy("lang", "shares").agg(F.count(F.lit(1)).alias("terms")))
    sums = (cells.mapInPandas(_pair_sums, "lang string, own int, other int, value long")
            .groupBy("lang", "own", "other").agg(F.sum("value").alias("value")))
    sources = languages.select("lang", F.posexplode("sources.source").alias("own", "source"), F.col("sources.source").alias("items"))
    pairs = sources.select("lang", "own", "source", F.posexplode("items").alias("other", "item")).where("own != other")
    return (pairs.join(sums, ["lang", "own", "other"], "left")
            .select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value")))


def telling_terms(terms: DataFrame, languages: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, item, value, rank): the ``top`` terms that each source uses more than its language, by f, then in UTF-8 order."""
    used = terms.select("lang", "term", F.col("uses").alias("lang_uses"), F.explode("sources").alias("own")).select(
        "lang", "own.source", "own.uses", "lang_uses", "term")
    totals = languages.select("lang", "terms", F.col("uses").alias("lang_total"), F.explode("sources").alias("own")).select(
        "lang", "own.source", F.col("own.uses").alias("total"), "lang_total", "terms")
    cell = ["lang", "source", "uses", "lang_uses"]
    p, q = share(F.col("uses"), F.col("total") + F.col("terms")), share(F.col("lang_uses"), F.col("lang_total") + F.col("terms"))
    cells = (used.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).join(totals, ["lang", "source"])
             .select(*cell, "n", p.alias("p"), q.alias("q")).where("p > q").withColumn("value", divergence(F.col("p"), F.col("q"))))
    cells = materialize(cells, terms.sparkSession, "count-cells")

    group = Window.partitionBy("lang", "source")
    falling = group.orderBy(F.desc("value"))
    # Every value has a term at least, so more than ``top`` values are never needed.
    values = (cells.groupBy("lang", "source", "value").agg(F.sum("n").alias("n"))
              .withColumn("place", F.row_number().over(falling)).where(F.col("place") <= top)
              .withColumn("before", F.sum("n").over(falling) - F.col("n")).where(F.col("before") < top))
    chosen = cells.join(values.select("lang", "source", "value"), ["lang", "source", "value"]).select(*cell, "value")
    ranked = used.join(materialize(chosen, terms.sparkSession, "chosen-cells"), cell).withColumn(
        "rank", F.row_number().over(group.orderBy(F.desc("value"), "term")))
    return ranked.where(F.col("rank") <= top).select("lang", "source", F.col("term").alias("item"), "value", "rank")


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                  min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source in ``docs``.

    Part ``pair`` ranks the other sources of the language by how far the source's
    shares lie from theirs; part ``term`` has the ``top`` words that it uses more
    than the language does. Terms are runs of letters and non-ASCII characters,
    with A-Z in lower case. Null texts, languages and sources count as empty
    ones; a language without vocabulary has pairs of value 0 and no terms; other
    columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    named = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    terms = materialize(vocabulary(named, min_docs), spark, "source-terms")
    said = terms.select("lang", F.explode("sources").alias("own")).groupBy("lang", "own.source").agg(F.sum("own.uses").alias("uses"))
    languages = (named.select("lang", "source").distinct().join(said, ["lang", "source"], "left").groupBy("lang")
                 .agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("uses", F.lit(0)).alias("uses")))).alias("sources"))
                 .join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("uses").alias("uses")), "lang", "left")
                 .fillna(0, ["terms", "uses"]))
    languages = materialize(languages, spark, "source-totals")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = compare_sources(terms, languages).withColumn("rank", F.row_number().over(order))
    both = pairs.withColumn("part", F.lit("pair")).unionByName(telling_terms(terms, languages, top).withColumn("part", F.lit("term")))
    return both.select("lang", "source", "part", "item", "value", "rank")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in what they say, and the words that give them away."""
    return audit_sources(read_table(spark, tables_dir, "documents"))

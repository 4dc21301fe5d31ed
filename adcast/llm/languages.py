"""Language identification by prediction by partial matching over bytes.

Each language has a context tree: how often each byte followed each context of
up to three bytes in a sample of its texts. A text's code length in a language
is the sum of what each of its bytes costs in the longest known context; where a
context never saw the byte, an escape is paid and the next shorter one asked.
The language that codes the text shortest is the answer. The statistics stay
frozen while texts are scored, so a byte's cost depends on four bytes only and is
worked out beforehand for every sequence that the samples hold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcast.llm.common import read_table

#: Longest context in bytes.
ORDER = 3
#: About so many bytes of each language's texts are learned from.
SAMPLE_BYTES = 2_000_000
#: Bytes scored at a time, so that a very long text needs little memory.
BLOCK_BYTES = 1 << 18
UNKNOWN = "und"

LETTER = regex.compile(r"\p{L}")
#: What stands before a text's first byte.
START = b"\n" * ORDER


class Level(NamedTuple):
    """Byte sequences of one length, sorted, and what they cost; entry 0 of ``cost`` and ``escape`` is for unknown ones."""

    grams: np.ndarray
    cost: np.ndarray    # bits of the last byte after the others, by language
    escape: np.ndarray  # bits of finding the next byte unknown after the sequence, by language


class Trees(NamedTuple):
    languages: list[str]
    levels: list[Level]  # by length, from 1


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for text in texts:
                data = np.frombuffer(START + text.encode(), np.uint8).astype(np.int64)
                gram = np.zeros(len(data) - ORDER, np.int64)
                for size in range(1, ORDER + 2):
                    gram |= data[ORDER + 1 - size:len(data) + 1 - size] << 8 * (size - 1)
                    grams, n = np.unique(gram, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "size": size, "gram": grams, "n": n})


def sample_texts(rows: DataFrame, sample_bytes: int) -> DataFrame:
    """Different texts of each language in ``rows`` (lang, text), in the order of their hashes until they reach ``sample_bytes``.

    A language with any text has at least one. How often a text is repeated makes no difference.
    """
    rows = rows.withColumn("place", F.shiftrightunsigned(F.xxhash64("text", F.lit("sample")), 1))
    bits = F.length(F.bin("place"))

    def up_to(column: Column, last: dict[str, int]) -> DataFrame:
        return rows.where(column <= F.create_map(*[F.lit(v) for pair in last.items() for v in pair])[F.col("lang")])

    def sizes(texts: DataFrame) -> DataFrame:
        return texts.groupBy("lang", "place").agg(F.max(F.octet_length("text")).cast("long").alias("bytes"))

    # Each further bit doubles the texts, so the first length that suffices leaves few to be put in order.
    enough, held = {}, Counter()
    for r in sorted(sizes(rows).groupBy("lang", bits.alias("bits")).agg(F.sum("bytes").alias("bytes")).collect(), key=lambda r: r.bits):
        if held[r.lang] < sample_bytes:
            enough[r.lang] = r.bits
        held[r.lang] += r.bytes
    if not enough:
        return rows.select("lang", "text")
    before = F.sum("bytes").over(Window.partitionBy("lang").orderBy("place")) - F.col("bytes")
    taken = sizes(up_to(bits, enough)).withColumn("before", before).where(F.col("before") < sample_bytes)
    last = {r.lang: r.place for r in taken.groupBy("lang").agg(F.max("place").alias("place")).collect()}
    return up_to(F.col("place"), last).select("lang", "text").distinct()


def fit_trees(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_bytes: int = SAMPLE_BYTES) -> Trees:
    """Context trees of every language in ``docs``, from a sample of different texts of about ``sample_bytes`` per language.

    Of a text that is longer than the whole sample, the beginning is read. Rows
    without a text or a language teach nothing. Without any other rows there are
    no languages, and every text is ``und``.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text != ''")
    texts = sample_texts(rows, sample_bytes).withColumn("text", F.substring("text", 1, sample_bytes))
    counts = (texts.mapInPandas(_counts, "lang string, size int, gram long, n long")
              .groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")).toPandas())
    return _trees(counts) if len(counts) else Trees([], [])


def _trees(counts: pd.DataFrame) -> Trees:
    languages = sorted(counts["lang"].unique())
    grams = {size: np.unique(g) for size, g in counts.groupby("size")["gram"]}
    for size in range(ORDER + 1, 1, -1):  # a text's first contexts reach into START
        grams[size - 1] = np.union1d(grams[size - 1], grams[size] >> 8)
    seen = {}
    for size, rows in counts.groupby("size"):
        seen[size] = np.zeros((len(grams[size]), len(languages)))
        seen[size][np.searchsorted(grams[size], rows["gram"]), np.searchsorted(languages, rows["lang"])] = rows["n"]
    levels, shorter = [], np.full((1, len(languages)), 8.0)  # any byte costs 8 bits where nothing is known
    total, kinds = seen[1].sum(0, keepdims=True), (seen[1] > 0).sum(0, keepdims=True)
    parent, suffix = np.zeros(len(grams[1]), int), np.zeros(len(grams[1]), int)
    for size in range(1, ORDER + 2):
        n, escape = seen[size], np.log2((total + kinds) / np.maximum(kinds, 1), where=kinds > 0, out=np.zeros(total.shape))
        known = np.log2((total + kinds)[parent] / np.maximum(n, 1), where=n > 0, out=np.zeros(n.shape))
        cost = np.where(n > 0, known, escape[parent] + shorter[suffix])
        unknown = escape + shorter if size == 1 else np.zeros((1, len(languages)))
        if levels:
            levels[-1] = levels[-1]._replace(escape=np.vstack([np.zeros(len(languages)), escape]).astype(np.float32))
        levels.append(Level(grams[size], np.vstack([unknown, cost]).astype(np.float32), np.zeros((1, 1), np.float32)))
        if size <= ORDER:
            longer = grams[size + 1]
            parent = np.searchsorted(grams[size], longer >> 8)
            suffix, shorter = np.searchsorted(grams[size], longer & (1 << 8 * size) - 1), cost
            total, kinds = np.zeros(n.shape), np.zeros(n.shape)
            np.add.at(total, parent, seen[size + 1])
            np.add.at(kinds, parent, seen[size + 1] > 0)
    return Trees([str(x) for x in languages], levels)


def _children(trees: Trees) -> list[np.ndarray]:
    """By length: (number of a sequence without its last byte) * 256 + last byte -> number of the sequence, 0 if unknown."""
    tables, shorter = [], np.zeros(1, np.int64)
    for i, level in enumerate(trees.levels):
        table = np.zeros((len(shorter) + (i > 0)) * 256, np.int32)
        before = np.searchsorted(shorter, level.grams >> 8) + 1 if i else 0
        table[before * 256 + (level.grams & 255)] = np.arange(1, len(level.grams) + 1)
        tables.append(table)
        shorter = level.grams
    return tables


def _costs(data: np.ndarray, trees: Trees, children: list[np.ndarray]) -> np.ndarray:
    """Bits by language of every byte of ``data`` from the fourth on."""
    numbers = [children[0][data]]  # by length, of the sequence that starts at each byte
    for table in children[1:]:
        numbers.append(table[numbers[-1][:-1] * 256 + data[len(numbers):]])
    bits = trees.levels[-1].cost[numbers[-1]]
    at = np.flatnonzero(numbers[-1] == 0)
    for size in range(ORDER, 0, -1):
        if not len(at):
            break
        start = at + ORDER - size
        bits[at] += trees.levels[size - 1].escape[numbers[size - 1][start]]
        shorter = numbers[size - 1][start + 1]
        bits[at] += trees.levels[size - 1].cost[shorter]
        at = at[shorter == 0]
    return bits


def code_lengths(texts: list[str], trees: Trees, children: list[np.ndarray]) -> np.ndarray:
    """Bits that each text takes in each language."""
    lengths, parts, owners, held = np.zeros((len(texts), len(trees.languages))), [], [], 0

    def score() -> None:
        data = np.frombuffer(b"".join(parts), np.uint8)
        starts = np.cumsum([0, *map(len, parts[:-1])])
        # The first bytes of a part are only context, and so are what runs from one part into the next.
        bits = np.vstack([np.zeros((ORDER, len(trees.languages)), np.float32), _costs(data, trees, children)])
        for i in range(ORDER):
            bits[starts + i] = 0
        np.add.at(lengths, owners, np.add.reduceat(bits, starts, axis=0, dtype=np.float64))

    for owner, text in enumerate(texts):
        data = START + text.encode()
        for start in range(0, len(data) - ORDER, BLOCK_BYTES):
            parts.append(data[start:start + BLOCK_BYTES + ORDER])
            owners.append(owner)
            held += len(parts[-1])
            if held >= BLOCK_BYTES:
                score()
                parts, owners, held = [], [], 0
    if parts:
        score()
    return lengths


def predict(spark: SparkSession, trees: Trees):
    """A column function: text to (lang, score).

    ``lang`` is ``und`` with score 0 for texts that are null or have no letter.
    ``score`` is the chance of the language if all were equally likely before.
    """
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("lang string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trees = shared.value
        children = _children(trees)
        for texts in batches:
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            readable = np.flatnonzero([bool(trees.languages and t and LETTER.search(t)) for t in texts])
            if len(readable):
                bits = code_lengths([texts.iat[i] for i in readable], trees, children)
                lang[readable] = np.array(trees.languages, object)[bits.argmin(1)]
                score[readable] = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
            yield pd.DataFrame({"lang": lang, "score": score})
    return of


def held_out(id_column: Column) -> Column:
    """Whether a document is kept for measuring: a fixed quarter of the ids, no row without an id."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    trees = fit_trees(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict(spark, trees)("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def keep_languages(docs: DataFrame, wanted: list[str] | None = None) -> DataFrame:
    """``docs`` (doc_id, text, lang and any others) in one of the ``wanted`` languages, by default in any; ``lang`` is the one found.

    Texts that are null or have no letter are in no language. Where no labelled
    document teaches a language, every text with a letter stays as it is.
    """
    trees = fit_trees(docs.where(~held_out(F.col("doc_id"))))
    if not trees.languages:
        return docs.where(F.col("text").rlike(LETTER.pattern))
    # A function that may change its mind is not run again for the filter.
    found = docs.withColumn("lang", predict(docs.sparkSession, trees).asNondeterministic()("text")["lang"])
    return found.where(F.col("lang").isin(wanted) if wanted is not None else F.col("lang") != UNKNOWN)

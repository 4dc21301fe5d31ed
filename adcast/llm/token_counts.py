"""Token counts of whole texts without making a single token id per document.

A byte-level BPE never merges across pre-tokens, so a text has as many tokens as
its pre-tokens have together. The corpus's distinct pre-tokens are tokenised once
each; documents only need their pre-token frequencies joined to those counts.

A few hundred thousand pre-tokens make up nearly all text. Their counts are
broadcast (``HEAD_SIZE`` entries at any corpus size) and summed where the
document is read. All other pre-tokens go through a shuffle join, where none can
be frequent enough to burden one task. Both ways give the same exact counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adcast.llm.common import read_table
from adcast.llm.vocabularies import SPLIT_PATTERN, vocabulary_path
from adcast.session import materialize

#: At most this many of the most frequent pre-tokens have their counts broadcast.
HEAD_SIZE = 2 ** 18
#: A task hands its partial frequencies on when it holds this many distinct pre-tokens.
FLUSH_SIZE = 500_000


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def _splitter(path: str) -> Callable[[str], list[str]]:
    """Text to pre-tokens. Added tokens are cut out first, as the tokenizers library does."""
    find = regex.compile(SPLIT_PATTERN).findall
    added = [regex.escape(t.content) for t in _tokenizer(path).get_added_tokens_decoder().values()]
    if not added:
        return find
    cut = regex.compile(f"({'|'.join(sorted(added, key=len, reverse=True))})")

    def split(text: str) -> list[str]:
        if not cut.search(text):
            return find(text)
        return [p for i, part in enumerate(cut.split(text)) for p in ([part] if i % 2 else find(part))]
    return split


def _frequencies(path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, seen = _splitter(path), Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(split(text))
                if len(seen) >= FLUSH_SIZE:
                    yield pd.DataFrame({"piece": list(seen), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"piece": list(seen), "n": list(seen.values())})
    return run


def count_pieces(path: str):
    """A column function: how many tokens the tokenizer makes of each string."""
    @F.pandas_udf("long")
    def count(pieces: pd.Series) -> pd.Series:
        encoded = _tokenizer(path).encode_batch_fast(pieces.tolist(), add_special_tokens=False)
        return pd.Series([len(e.ids) for e in encoded], dtype="int64")
    return count


def _split_counts(path: str, head):
    """Per text: the tokens of frequent pre-tokens as a sum, the other pre-tokens with their frequencies."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, known = _splitter(path), head.value
        for batch in batches:
            sums, rest = [], []
            for text in batch["text"]:
                pieces = split(text)
                tokens = list(map(known.get, pieces))
                if None in tokens:
                    others = Counter(p for p, t in zip(pieces, tokens) if t is None)
                    rest.append([{"piece": p, "n": n} for p, n in others.items()])
                    tokens = filter(None, tokens)
                else:
                    rest.append([])
                sums.append(sum(tokens))
            yield pd.DataFrame({"row": batch["row"], "id": batch["id"], "n_bytes": batch["n_bytes"], "tokens": sums,
                                "rest": rest})
    return run


def _least_frequency(pieces: DataFrame, head_size: int) -> float:
    """A frequency that at most ``head_size`` pieces reach, found from counts per eighth of a power of two."""
    steps = pieces.groupBy(F.floor(F.log2("n") * 8).alias("step")).count().collect()
    for step, count in sorted(steps, reverse=True):
        head_size -= count
        if head_size < 0:
            return 2 ** ((step + 1) / 8)
    return 0.0


def token_counts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 head_size: int = HEAD_SIZE) -> DataFrame:
    """(id, n_bytes, n_tokens), one row per row of ``docs``, as the tokenizer file's library counts them.

    A null text counts as empty (0 bytes, 0 tokens); ids may be null or repeat.
    Added tokens inside a text count as one token each. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = (texts.select("text").mapInPandas(_frequencies(path), "piece string, n long")
              .groupBy("piece").agg(F.sum("n").alias("n")))
    pieces = materialize(pieces.withColumn("tokens", count_pieces(path)("piece")), spark, "piece-counts")
    frequent = pieces.where(F.col("n") >= _least_frequency(pieces, head_size)).toPandas()
    head = spark.sparkContext.broadcast(dict(zip(frequent["piece"], frequent["tokens"].tolist())))

    rows = texts.select(F.monotonically_increasing_id().alias("row"), "id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    id_type = dict(texts.dtypes)["id"]
    # Written once, because row numbers hold only within one reading of the documents.
    parts = materialize(rows.mapInPandas(
        _split_counts(path, head),
        f"row long, id {id_type}, n_bytes long, tokens long, rest array<struct<piece:string,n:long>>"), spark, "row-counts")
    rare = (parts.select("row", F.explode("rest").alias("r")).select("row", "r.piece", "r.n")
            .join(pieces.select("piece", F.col("tokens").alias("each")), "piece")
            .select("row", F.lit(None).cast(id_type).alias("id"), F.lit(None).cast("long").alias("n_bytes"),
                    (F.col("n") * F.col("each")).alias("tokens")))
    return (parts.select("row", "id", "n_bytes", "tokens").unionByName(rare).groupBy("row")
            .agg(F.max("id").alias(id_col), F.max("n_bytes").alias("n_bytes"), F.sum("tokens").alias("n_tokens")).drop("row"))


def document_token_counts(spark: SparkSession, tables_dir: str, path: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether it is over ``limit`` and must be cut for a model of that context."""
    counts = token_counts(read_table(spark, tables_dir, "documents"), path or vocabulary_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)

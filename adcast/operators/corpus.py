"""Corpus operators over a long document-term table.

Text is tokenised with built-in regex and array functions, exploded to
(doc, term) rows and counted; vocabularies, document frequencies, TF-IDF
weights and L2 norms are aggregates and joins over that long form. A vocabulary
is broadcast only after its rows have been counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcast.functions.text import adjacent_ngrams, char_ngrams
from adcast.operators.groups import broadcast_if_small
from adcast.operators.splits import ordered_positions

#: Word vectors are broadcast up to this many words (100 numbers each: about 80 MB).
MAX_BROADCAST_WORDS = 100_000
#: Vocabularies are broadcast up to this many terms.
MAX_BROADCAST_TERMS = 200_000


def ngram_terms(tokens: Column, ns: Sequence[int]) -> Column:
    """All n-grams of the token array for each n in ``ns``, concatenated."""
    arrays = [adjacent_ngrams(tokens, n) for n in ns]
    return arrays[0] if len(arrays) == 1 else F.concat(*arrays)


def char_gram_terms(text: Column, ns: Sequence[int]) -> Column:
    """All character n-grams of the text for each n in ``ns``, concatenated."""
    arrays = [char_ngrams(text, n) for n in ns]
    return arrays[0] if len(arrays) == 1 else F.concat(*arrays)


def doc_term_counts(docs: DataFrame, id_col: str, terms: Column, term_name: str = "term") -> DataFrame:
    """(id, term, n): occurrences of each term in each document."""
    return (docs.select(id_col, F.explode(terms).alias(term_name))
            .groupBy(id_col, term_name).agg(F.count(F.lit(1)).cast("int").alias("n")))


def fit_vocabulary(counts: DataFrame, n_docs: int, min_df: int = 1, max_df: float = 1.0,
                   max_terms: int | None = 100_000, term: str = "term") -> DataFrame:
    """(term, df, total, rank): terms with min_df <= df <= max_df * N, the ``max_terms`` most frequent.

    Ties on total count are broken by the term; the top-k runs per partition
    and merges (``orderBy(...).limit(k)``), never sorting the whole term table
    in one task. With ``max_terms`` None all terms stay, ranked by a distributed sort.
    """
    stats = counts.groupBy(term).agg(F.count(F.lit(1)).alias("df"), F.sum("n").cast("bigint").alias("total"))
    kept = stats.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_docs)))
    order = [F.col("total").desc(), F.col(term).asc()]
    if max_terms is None:
        ranked = ordered_positions(kept, order, counts.sparkSession, "vocabulary")
        return ranked.withColumn("rank", (F.col("position") + 1).cast("int")).drop("position")
    kept = kept.orderBy(*order).limit(int(max_terms))
    return kept.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_idf(vocab: DataFrame, n_docs: int, smooth: bool = True) -> DataFrame:
    """Add ``idf``: ln((1 + N) / (1 + df)) + 1 when smoothed, else ln(N / df) + 1."""
    if smooth:
        idf = F.log(F.lit(1.0 + n_docs) / (F.col("df") + 1.0)) + 1.0
    else:
        idf = F.log(F.lit(float(n_docs)) / F.col("df")) + 1.0
    return vocab.withColumn("idf", idf)


def restrict_to_vocabulary(counts: DataFrame, vocab: DataFrame, term: str = "term") -> DataFrame:
    """Keep only (doc, term) rows whose term is in the vocabulary, a written table."""
    return counts.join(broadcast_if_small(vocab, MAX_BROADCAST_TERMS), term)


def tfidf_weights(counts: DataFrame, vocab_idf: DataFrame, id_col: str, sublinear: bool = False,
                  normalize: bool = True, term: str = "term") -> DataFrame:
    """(id, term, weight) with raw or 1 + ln(tf) term frequency times idf, L2-normalised per document.

    A document's norm is an aggregate over its own terms only, so the window
    per document is bounded by the document's length.
    """
    joined = restrict_to_vocabulary(counts, vocab_idf.select(term, "idf"), term)
    tf = (1.0 + F.log(F.col("n").cast("double"))) if sublinear else F.col("n").cast("double")
    w = joined.select(id_col, term, (tf * F.col("idf")).alias("w"))
    if not normalize:
        return w.withColumnRenamed("w", "weight")
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(id_col)))
    return w.select(id_col, term, (F.col("w") / norm).alias("weight")).where(F.col("weight") > 0)


def word_ids(counts_by_word: DataFrame, max_id: int, word: str = "word") -> DataFrame:
    """(word, id): words ranked by total count descending then word, ids from 1, below ``max_id``."""
    order = [F.col("total").desc(), F.col(word).asc()]
    top = counts_by_word.orderBy(*order).limit(max_id - 1)
    return top.select(word, F.row_number().over(Window.orderBy(*order)).cast("int").alias("id"))


def padded_sequences(docs: DataFrame, id_col: str, tokens: Column, ids: DataFrame, max_len: int,
                     word: str = "word") -> DataFrame:
    """Per document: ids of its known tokens in order, the last ``max_len`` kept, left-padded with 0.

    Tokens are exploded with their positions, joined to the broadcast id table
    (bounded by the id cap) and gathered back per document in position order.
    """
    pos = docs.select(id_col, F.posexplode(tokens).alias("pos", word))
    known = pos.join(F.broadcast(ids), word)
    gathered = known.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("pos", "id"))).alias("__s"))
    seqs = docs.select(id_col).join(gathered, id_col, "left")
    ids_arr = F.transform(F.coalesce(F.col("__s"), F.array().cast("array<struct<pos:int,id:int>>")), lambda s: s["id"])
    n = F.size(ids_arr)
    last = F.when(n > max_len, F.slice(ids_arr, n - max_len + 1, max_len)).otherwise(ids_arr)
    padded = F.concat(F.array_repeat(F.lit(0), F.greatest(F.lit(0), F.lit(max_len) - F.size(last))), last)
    return seqs.select(id_col, padded.alias("seq"))


def mean_word_vectors(docs: DataFrame, id_col: str, tokens: Column, vectors: DataFrame, dim: int,
                      word: str = "word", vector: str = "vector") -> DataFrame:
    """(id, vector, n_known): element-wise mean of token vectors, unknown tokens counting as zeros.

    A word listed several times uses the mean of its vectors. Each document joins
    its distinct tokens with their counts, so a common word costs a document one
    row, and adds up the few vectors it gets.
    """
    table = (vectors.select(word, F.posexplode(vector).alias("i", "v"))
             .groupBy(word, "i").agg(F.avg("v").alias("v"))
             .groupBy(word).agg(F.sort_array(F.collect_list(F.struct("i", "v"))).alias("__iv"))
             .select(word, F.transform("__iv", lambda s: s["v"]).alias("__vec")))
    sized = docs.select(id_col, tokens.alias("__t")).select(id_col, "__t", F.size("__t").alias("__ntok"))
    counts = sized.select(id_col, "__ntok", F.explode_outer("__t").alias(word)).groupBy(id_col, "__ntok", word).agg(F.count(word).alias("__n"))
    joined = counts.join(broadcast_if_small(table, MAX_BROADCAST_WORDS), word, "left")
    known = F.when(F.col("__vec").isNotNull(), F.struct(F.col("__n").cast("double").alias("n"), F.col("__vec").alias("v")))
    # Sorted, so that the sum doesn't hang on the order in which rows arrive.
    gathered = joined.groupBy(id_col, "__ntok").agg(F.array_sort(F.collect_list(known)).alias("__known"))
    total = F.aggregate("__known", F.array_repeat(F.lit(0.0), dim), lambda acc, w: F.zip_with(acc, w["v"], lambda a, b: a + b * w["n"]))
    mean = F.transform(total, lambda x: F.coalesce(F.try_divide(x, F.col("__ntok")), F.lit(0.0)).cast("float"))
    n_known = F.aggregate("__known", F.lit(0.0), lambda n, w: n + w["n"]).cast("int")
    return gathered.select(id_col, mean.alias("vector"), n_known.alias("n_known"))

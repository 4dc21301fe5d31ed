"""Byte-level BPE encoding and decoding as a tree reduction over pieces of a text.

A text is cut in halves down to short leaves. Each leaf is encoded on its own
and neighbours are joined on the way up. Joining re-encodes a window around the
seam that grows on both sides until it ends at a sure break: a place where the
split pattern ends a match whatever stands around it. Tokens outside the window
then can't depend on anything inside, so they are kept as they are. Decoding
concatenates the bytes of halves up the same kind of tree.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.llm.common import read_table
from adcast.llm.vocabularies import encode_text, rank_file, vocabulary_path

LEAF_CHARS = 1024
LEAF_TOKENS = 4096
FIRST_REACH = 32

#: The split pattern never matches across the end of a run of letters or of digits, nor from other characters
#: into white space, and it never looks back.
SURE_BREAK = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})|(?<=\S)(?=\s)")


@lru_cache(maxsize=4)
def _token_bytes(encoding: tiktoken.Encoding) -> list[int]:
    """Length in bytes of each token id."""
    sizes = [0] * (encoding.max_token_value + 1)
    for token in encoding.token_byte_values():
        sizes[encoding.encode_single_token(token)] = len(token)
    return sizes


def _window(text: str, start: int, seam: int, end: int) -> tuple[int, int]:
    """The sure breaks nearest to ``seam`` on either side, or the ends of text[start:end]."""
    reach, low, high = FIRST_REACH, None, None
    while low is None or high is None:
        first, last = max(start, seam - reach), min(end, seam + reach)
        base = max(start, first - 1)
        for match in SURE_BREAK.finditer(text[base:min(end, last + 1)]):
            place = base + match.start()
            if start < place <= seam:
                low = place
            if seam <= place <= last and place < end:
                high = place
                break
        if low is None and first == start:
            low = start
        if high is None and last == end:
            high = end
        reach *= 2
    return low, high


def _covering(ids: list[int], n_bytes: int, sizes: list[int], step: int) -> int:
    """How many tokens from the front (step 1) or the back (step -1) make up ``n_bytes``."""
    count, at = 0, 0 if step == 1 else -1
    while n_bytes > 0:
        n_bytes -= sizes[ids[at]]
        at += step
        count += 1
    return count


def encode_tree(text: str, encoding: tiktoken.Encoding, leaf: int = LEAF_CHARS) -> list[int]:
    """Token ids of ``text``, equal to ``encoding.encode_ordinary(text)``."""
    sizes = _token_bytes(encoding)

    def encode(start: int, end: int) -> list[int]:
        if end - start <= leaf:
            return encode_text(text[start:end], encoding)
        seam = (start + end) // 2
        left, right = encode(start, seam), encode(seam, end)
        low, high = _window(text, start, seam, end)
        if low < high:
            kept = len(left) - _covering(left, len(text[low:seam].encode()), sizes, -1)
            gone = _covering(right, len(text[seam:high].encode()), sizes, 1)
            left[kept:] = encode_text(text[low:high], encoding)
            right = right[gone:]
        left += right
        return left

    return encode(0, len(text))


def decode_tree(ids: list[int], encoding: tiktoken.Encoding, leaf: int = LEAF_TOKENS) -> bytes:
    """The bytes that ``ids`` stand for."""
    if len(ids) <= leaf:
        return encoding.decode_bytes(ids)
    middle = len(ids) // 2
    return decode_tree(ids[:middle], encoding, leaf) + decode_tree(ids[middle:], encoding, leaf)


def encode_column(path: str):
    """A column function: text to its ids as little-endian unsigned 32-bit integers. A null text counts as empty."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoding = rank_file(path)
        return texts.map(lambda t: np.array(encode_tree(t or "", encoding), "<u4").tobytes())
    return encode


def decode_column(path: str):
    """A column function: ids as written by ``encode_column`` back to bytes."""
    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        encoding = rank_file(path)
        return ids.map(lambda i: decode_tree(np.frombuffer(i, "<u4").tolist(), encoding))
    return decode


def encode_documents(docs: DataFrame, path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_col``, which replaces a column of that name."""
    return docs.withColumn(ids_col, encode_column(path)(F.col(text_col)))


def decode_documents(docs: DataFrame, path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that ``ids_col`` stands for in ``bytes_col``, which replaces a column of that name."""
    return docs.withColumn(bytes_col, decode_column(path)(F.col(ids_col)))


def encoded_documents(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    Comparing them with those of another tokenizer build shows whether both
    produce the same training data, without moving the ids themselves.
    """
    path = path or vocabulary_path("byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode_documents(encode_documents(docs, path), path)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

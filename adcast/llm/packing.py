"""Packing tokenised documents into training sequences of fixed capacity with next to no padding.

Minimum bin slack: each sequence starts with the longest piece that is left, and
a subset-sum over the lengths of the others finds what fills the gap best. The
reachable sums are the bits of one integer, so adding a length is a shift and an
or. Walking back through the steps gives how many pieces of each length to take,
and the same choice serves as many sequences as there are pieces for. If no
choice fills the gap, one more piece is cut to fit.

Each task packs the documents it reads, window by window, so token ids are never
shuffled and memory stays bounded. What doesn't fill a sequence waits for the
next window; only the last sequence of a task can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.llm.common import read_table
from adcast.llm.vocabularies import encode_text, json_file, vocabulary_path

CAPACITY = 2048
#: Tokens that a task gathers before it packs them.
WINDOW_TOKENS = 4_000_000


class Piece(NamedTuple):
    """A run of one document's tokens."""

    own: tuple  # the document's id and what else its pieces carry
    start: int
    doc_tokens: int
    ids: np.ndarray


def best_fill(counts: list[int], gap: int) -> dict[int, int]:
    """How many pieces of each length to take so that they fill ``gap`` best without passing it.

    ``counts[n]`` is the number of pieces of length n.
    """
    reached, mask, steps = 1, (1 << gap + 1) - 1, []
    for length in range(gap, 0, -1):
        left, times = min(counts[length], gap // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << length * times & mask
            left -= times
            times *= 2
        if reached >> gap:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + times
            total -= length * times
    return taken


def pack_window(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Lists of pieces that fill a sequence each. Only the last list may hold less than ``capacity`` tokens."""
    by_length: list[list[Piece]] = [[] for _ in range(capacity + 1)]
    for piece in reversed(pieces):
        by_length[len(piece.ids)].append(piece)
    counts = [len(p) for p in by_length]
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            taken = best_fill(counts, capacity - longest)
            counts[longest] += 1
            taken[longest] = taken.get(longest, 0) + 1
            slack = capacity - sum(n * times for n, times in taken.items())
            # Of the lengths that can be cut to fit, the most frequent one is in the least demand.
            cut = max((n for n in range(slack + 1, longest + 1) if counts[n] > taken.get(n, 0)),
                      key=lambda n: counts[n] - taken.get(n, 0), default=0) if slack else 0
            need = taken | {cut: taken.get(cut, 0) + 1} if cut else taken
            for _ in range(min(counts[n] // times for n, times in need.items())):
                sequence = [by_length[n].pop() for n, times in taken.items() for _ in range(times)]
                if cut:
                    piece = by_length[cut].pop()
                    sequence.append(piece._replace(ids=piece.ids[:slack]))
                    by_length[cut - slack].append(piece._replace(start=piece.start + slack, ids=piece.ids[slack:]))
                yield sequence
            for n in (*need, cut - slack):
                counts[n] = len(by_length[n])


def _pack(path: str, capacity: int, end_id: int, window: int, columns: list[str]):
    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[list[Piece]]:
        encoding, waiting, held = json_file(path), [], 0
        for batch in batches:
            for text, *own in batch.itertuples(index=False, name=None):
                ids = np.array([*encode_text(text, encoding, added=True), end_id], "<u4")
                whole = len(ids) - len(ids) % capacity
                for start in range(0, whole, capacity):
                    yield [Piece(own, start, len(ids), ids[start:start + capacity])]
                if whole < len(ids):
                    waiting.append(Piece(own, whole, len(ids), ids[whole:]))
                    held += len(ids) - whole
                if held >= window:
                    *full, last = pack_window(waiting, capacity)
                    yield from full
                    waiting, held = last, sum(len(p.ids) for p in last)
        yield from pack_window(waiting, capacity)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, rows = TaskContext.get().partitionId() << 33, []
        for number, pieces in enumerate(sequences(batches)):
            offset = 0
            for p in pieces:
                rows.append((*p.own, p.start, len(p.ids), p.doc_tokens, first + number, offset, p.ids.tobytes()))
                offset += len(p.ids)
            if len(rows) >= 10_000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)
    return run


PIECE = {"start": "long", "length": "long", "doc_tokens": "long", "sequence_id": "long", "offset": "long", "ids": "binary"}


def pack_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = 1, window: int = WINDOW_TOKENS, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per piece: (id, start, length, doc_tokens, sequence_id, offset, ids), then the columns to ``carry``.

    A document is its text's token ids followed by ``end_id``; a null text counts
    as empty, so every row of ``docs`` has at least one token. ``ids`` holds the
    piece's ids as little-endian unsigned 32-bit integers; the pieces of a
    sequence follow each other from ``offset`` 0 without gaps. Ids may be null or
    repeat: their rows are packed one by one. Other columns are ignored.
    """
    # As text, values pass through pandas unchanged even where some are null.
    own = {f"own{i}": name for i, name in enumerate((id_col, *carry))}
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), *[F.col(c).cast("string").alias(n) for n, c in own.items()])
    packed = rows.mapInPandas(_pack(path, capacity, end_id, window, [*own, *PIECE]),
                              ", ".join(f"{n} {t}" for n, t in {**dict.fromkeys(own, "string"), **PIECE}.items()))
    first, *others = [F.col(n).cast(docs.schema[c].dataType).alias(c) for n, c in own.items()]
    return packed.select(first, *PIECE, *others)


def packed_documents(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Where each part of each document lies in the training sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), path or vocabulary_path("byte_bpe_50k.json"))
    return with_checksums(packed)


def with_checksums(packed: DataFrame) -> DataFrame:
    """Packed pieces with ``ids_crc32`` in place of the ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a key, and a shard is a range of keys. To find where the
ranges must end, the bytes below candidate keys are counted exactly over all
partitions; each round probes more finely between the two candidates around a
target, until every boundary is close enough to its share. Only then do the rows
move, once, to where they belong.

The key starts with a hash of the text and ends with a hash of the row. Copies
of a text therefore stay together, yet even a text that fills a third of the
table can be cut where a shard is full, and otherwise the order is random.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.llm.common import read_table
from adcast.session import materialize

KEY_BITS, TEXT_BITS = 63, 40
#: A round counts at most about 2 ** PROBE_BITS candidate keys.
PROBE_BITS = 16
#: Shard boundaries lie within this share of a shard's bytes, if rows are small enough.
TOLERANCE = 0.001
#: A shard is sorted in pieces of about this many bytes.
PIECE_BYTES = 256 << 20


class Splitter(NamedTuple):
    """A key, and the bytes and rows that lie below it."""

    key: int
    bytes: int
    rows: int


def find_splitters(rows: DataFrame, targets: list[float], tolerances: list[float]) -> list[Splitter]:
    """For each target the splitter whose bytes below come within its tolerance, or as near as keys allow.

    ``rows`` has a ``key`` of KEY_BITS bits and ``size`` in bytes. Each round
    looks only at rows whose key starts like an unfinished splitter's.
    """
    spark, shift, found = rows.sparkSession, KEY_BITS, []
    open_ranges = {0: (0, 0, list(zip(targets, tolerances)))}  # by leading bits: bytes and rows below, what is sought there
    while open_ranges and targets:
        near = rows
        if shift < KEY_BITS:
            starts = spark.createDataFrame([(p,) for p in open_ranges], "start long")
            near = rows.join(F.broadcast(starts), F.shiftright("key", shift) == F.col("start"), "left_semi")
        step = min(shift, max(1, PROBE_BITS - len(open_ranges).bit_length()))
        shift -= step
        counts = near.groupBy(F.shiftright("key", shift).alias("cell")).agg(F.sum("size"), F.count(F.lit(1))).collect()
        cells = np.array(sorted(counts), np.int64).reshape(-1, 3)
        finer = {}
        for start, (below, rows_below, sought) in open_ranges.items():
            own = cells[slice(*np.searchsorted(cells[:, 0], [start << step, start + 1 << step]))]
            sizes = below + np.concatenate([[0], np.cumsum(own[:, 1])])
            numbers = rows_below + np.concatenate([[0], np.cumsum(own[:, 2])])
            for target, tolerance in sought:
                i = max(0, min(int(np.searchsorted(sizes, target, "right")) - 1, len(own) - 1))
                end = target - sizes[i] > sizes[i + 1] - target
                if shift == 0 or abs(sizes[i + end] - target) <= tolerance:
                    found.append(Splitter(int(own[i, 0] + end) << shift, int(sizes[i + end]), int(numbers[i + end])))
                else:
                    finer.setdefault(int(own[i, 0]), (int(sizes[i]), int(numbers[i]), []))[2].append((target, tolerance))
        open_ranges = finer
    return sorted(found)


def place(splitters: list[Splitter], pieces_each: int):
    """A column function: key to (piece, shard, rows of the shard before the piece)."""
    keys = np.array([s.key for s in splitters], np.uint64)
    rows = np.array([0, *(s.rows for s in splitters)], np.int64)
    shards = np.arange(len(rows)) // pieces_each
    before = rows - rows[shards * pieces_each]

    @F.pandas_udf("piece int, shard int, before long")
    def of(key: pd.Series) -> pd.DataFrame:
        piece = np.searchsorted(keys, key.to_numpy(np.uint64), "right")
        return pd.DataFrame({"piece": piece, "shard": shards[piece], "before": before[piece]})
    return of


def shard_rows(docs: DataFrame, size: Column, shards: int, text_col: str = "text", tolerance: float = TOLERANCE,
               piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0), near-equal in the sum of ``size``.

    ``size`` must be a positive whole number for every row. A boundary falls
    between two rows, so a shard can be off by half of the largest row. Columns
    named ``shard`` or ``slot`` are replaced; nulls and repeated rows are rows
    like any other; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    row, low = F.monotonically_increasing_id(), KEY_BITS - TEXT_BITS
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text_col), 64 - TEXT_BITS), low).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("row"), 64 - low))
    # Written once: the counts and the exchange must see the same keys.
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]).alias("doc"),
                        size.cast("long").alias("size"), F.col(f"`{text_col}`").alias("text"), row.alias("row"))
    keyed = materialize(keyed.select("doc", "size", "row", key.alias("key")), spark, "sharding-keys")
    total = keyed.agg(F.sum("size")).first()[0] or 0
    each = max(1, round(total / shards / piece_bytes))
    targets = [total * i / (shards * each) for i in range(1, shards * each)]
    loose = [(tolerance if i % each == 0 else 0.1) * total / (shards * (1 if i % each == 0 else each)) for i in range(1, shards * each)]
    splitters = find_splitters(keyed.select("key", "size"), targets, loose) if total else []
    # As many partitions as pieces, so that a task's share stays the same at any size.
    placed = keyed.withColumn("at", place(splitters, each)("key")).repartition(len(splitters) + 1, "at.piece")
    number = F.expr("row_number() OVER (PARTITION BY at.piece ORDER BY key, row)")
    return placed.select("doc.*", F.col("at.shard").alias("shard"), (number - 1 + F.col("at.before")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=N`` of Parquet files per shard."""
    sharded.write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Which shard and slot each document has, so that every training worker reads as many bytes."""
    text = F.col("text")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16
    placed = shard_rows(read_table(spark, tables_dir, "documents"), size, shards)
    return placed.select("doc_id", size.alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

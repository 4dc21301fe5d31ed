"""Near-duplicate documents by similarity-preserving fingerprints that differ in few bits.

Each text gets a 64-bit fingerprint: a bit is 1 if it is set in over half of the
hashes of the text's word shingles. Texts that share most shingles share most bits.

Two fingerprints that differ in at most three bits agree on at least three of six
blocks of bits, so they meet under one of the 20 choices of three blocks. Those
that meet are compared through a pivot table: the distances of each fingerprint
to fixed reference fingerprints. By the triangle inequality a pair can be
discarded as soon as one of its distances differs by more than the bit limit;
survivors are verified bit by bit. A meeting group passes on a spanning forest,
never all its pairs, and a large group is split into blocks that meet pairwise.
Fingerprints that links connect, directly or not, form one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from adcast.llm.common import attach_groups, read_table
from adcast.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Words hashed at a time, so that a very long text needs little memory.
BLOCK_WORDS = 200_000
#: Fingerprints of one meeting group that are compared in one go.
BLOCK_PRINTS = 4096
N_PIVOTS = 16

_hash = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint, unsigned; 0 without words.

    A-Z count as a-z; words are what stands between ASCII white space. A text of
    fewer than ``words_each`` words is one shingle.
    """
    rest, tail, ones, total = (text or "").encode().lower(), [], np.zeros(64, np.int64), 0
    while rest:
        words = rest.split(None, BLOCK_WORDS)
        rest = words.pop() if len(words) > BLOCK_WORDS else b""
        words = tail + words
        if len(words) < words_each and (rest or total):
            tail = words
            continue
        size = min(words_each, len(words))
        if not size:
            break
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
        hashes = np.fromiter(map(_hash, shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
        total += len(hashes)
        tail = words[len(words) - words_each + 1:] if words_each > 1 else []
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    """``fingerprint`` of each text as a signed 64-bit number."""
    return pd.Series(np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64))


def hexadecimal(number: Column) -> Column:
    """16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def meeting_keys(number: Column, max_bits: int = MAX_BITS) -> Column:
    """Keys such that numbers which differ in at most ``max_bits`` bits share at least one.

    There are twice as many blocks as bits may differ, so half of them agree.
    """
    blocks = 2 * max_bits
    ends = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << ends[b + 1]) - (1 << ends[b]) for b in chosen) for chosen in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("blocks"), number.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])


def spanning_links(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Pairs (member, first member) for every set of ``prints`` connected by links, the first excepted.

    Each print is compared only with those not reached yet, so a dense group of
    copies costs little more than one pass.
    """
    pivots = np.random.default_rng(HASH_SEED).integers(0, 1 << 64, N_PIVOTS, np.uint64)
    table = np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    links, left = [], np.arange(len(prints))
    while len(left):
        first, left = left[0], left[1:]
        waiting = [first]
        while waiting and len(left):
            one = waiting.pop()
            low, high = np.searchsorted(table[left, 0], [table[one, 0] - max_bits, table[one, 0] + max_bits + 1])
            near = left[low:high]
            near = near[(np.abs(table[near] - table[one]) <= max_bits).all(axis=1)]
            near = near[np.bitwise_count(prints[near] ^ prints[one]) <= max_bits]
            if len(near):
                links += [(int(prints[n]), int(prints[first])) for n in near]
                left = left[~np.isin(left, near, assume_unique=True)]
                waiting += near.tolist()
    return links


def _links(max_bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [pair for group in batch["prints"] for pair in spanning_links(np.asarray(group, np.int64).view(np.uint64), max_bits)]
            yield pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])
    return run


def link_prints(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK_PRINTS) -> DataFrame:
    """Links (a, b) that connect all ``print`` values of ``prints`` (distinct) which differ in at most ``max_bits`` bits."""
    keyed = prints.select("print", F.explode(meeting_keys(F.col("print"), max_bits)).alias("key"))
    large = (keyed.groupBy("key").count().where(F.col("count") > block)
             .select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("print"), blocks).cast("int")
    # Block i meets block j in the unit (i, j) with i <= j.
    units = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    groups = (keyed.join(large, "key", "left").select("key", "print", F.explode(units).alias("unit"))
              .groupBy("key", "unit").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1))
    return groups.select("prints").mapInPandas(_links(max_bits), "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that links lead to, for every node of ``links`` (a, b) but the roots.

    Alternates two steps that keep components together: each node hands its
    larger, then its smaller neighbours to the smallest one it knows, until all
    links point at roots. The number of rounds grows with the logarithm of the
    longest chain. Each round is a written table, so a lost executor costs one round.
    """
    spark, before = links.sparkSession, None

    def with_least(edges: DataFrame, least: Column) -> DataFrame:
        nodes = edges.groupBy("node").agg(least.alias("least"), F.count(F.lit(1)).alias("links"))
        return attach_groups(edges, materialize(nodes, spark, "least-neighbours"), "node", "links")

    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct()
    while True:
        edges = materialize(edges, spark, "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = (with_least(both, F.least(F.min("root"), F.first("node"))).where(F.col("root") > F.col("node"))
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        smaller = with_least(materialize(larger, spark, "links"), F.min("root"))
        edges = (smaller.select("node", F.col("least").alias("root"))
                 .unionByName(smaller.select(F.col("root").alias("node"), F.col("least").alias("root")))
                 .where("node != root").distinct())


def components(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``prints`` (print, first, rows; one row per print) with ``first`` lowered to the smallest of the component."""
    roots = connected(link_prints(prints, max_bits))
    named = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = materialize(named, prints.sparkSession, "components")
    least = named.groupBy("root").agg(F.min("first").alias("least"), F.count(F.lit(1)).alias("prints"))
    found = attach_groups(named, materialize(least, prints.sparkSession, "component-ids"), "root", "prints")
    return found.select("print", F.col("least").alias("first"), "rows")


def label_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id), one row per row of ``docs``.

    ``component_id`` is the smallest id whose text can be reached through links,
    null if none of them has an id. Null, empty and blank texts have fingerprint
    0 and are linked like any other. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col)).alias("print")), spark, "fingerprints")
    prints = materialize(rows.groupBy("print").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows")), spark, "distinct-prints")
    found = attach_groups(rows, materialize(components(prints, max_bits), spark, "named-prints"), "print", "rows")
    return found.select(F.col("id").alias(id_col), hexadecimal(F.col("print")).alias("fingerprint"), F.col("first").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one whole row per component: that with the smallest id; one without an id only if none has one."""
    spark = docs.sparkSession
    rows = materialize(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row"),
                                   fingerprints(F.col(text_col)).alias("print")), spark, "fingerprinted")
    rank = F.struct(F.col("doc")[id_col].isNull(), F.col("doc")[id_col], F.col("row").alias("row"))
    prints = materialize(rows.groupBy("print").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("rows")), spark, "distinct-prints")
    kept = components(prints, max_bits).select("first.row").distinct()
    return rows.join(kept, "row", "left_semi").select("doc.*")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its component of near-duplicates, of which training should see one."""
    return label_near_copies(read_table(spark, tables_dir, "documents"))

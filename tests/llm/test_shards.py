"""Shards hold every row once, in gapless slots, with near-equal bytes."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from adcast.llm.shards import find_splitters, shard_rows, sharded_documents, write_shards
from tests.conftest import tables_dir


def by_shard(rows, size):
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += size(r)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


def test_splitters_equal_brute_force(spark):
    sizes = {(k * 7919 << 40) % (1 << 63): k % 90 + 1 for k in range(1, 500)}
    rows = spark.createDataFrame(list(sizes.items()), "key long, size long")
    total = sum(sizes.values())
    targets = [total * i / 9 for i in range(1, 9)]
    found = find_splitters(rows, targets, [0.0] * 8)
    for target, s in zip(targets, found):
        assert s.bytes == sum(n for k, n in sizes.items() if k < s.key) and s.rows == sum(k < s.key for k in sizes)
        assert abs(s.bytes - target) == min(abs(sum(n for k, n in sizes.items() if k < key) - target) for key in sizes)


def test_one_text_in_a_third_of_the_rows(spark, tmp_path):
    texts = [*["the same text"] * 1000, *[f"text {i} " * (i % 7) for i in range(1990)], *[None] * 10]
    docs = spark.createDataFrame([(i % 900, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, shard string, row int")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    for piece_bytes in (1 << 28, 1500):
        placed = shard_rows(docs, size, 8, piece_bytes=piece_bytes)
        assert placed.columns == ["doc_id", "text", "row", "shard", "slot"]
        rows = placed.collect()
        assert Counter((r.doc_id, r.text) for r in rows) == Counter((i % 900, t) for i, t in enumerate(texts))
        sizes = by_shard(rows, lambda r: len(r.text or "") + 16)
        assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 2 * 90
        assert len({r.shard for r in rows if r.text == "text 6 " * 6}) == 1
    write_shards(placed, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 8


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b" * 500_000)], "doc_id int, text string")
    assert len(by_shard(shard_rows(docs, F.octet_length("text"), 5).collect(), lambda r: 1)) <= 2
    assert shard_rows(docs.limit(0), F.octet_length("text"), 5).count() == 0


def test_whole_documents(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_dir('sf0.1')}/documents.parquet").collect()}
    rows = sharded_documents(spark, tables_dir("sf0.1")).collect()
    assert len(rows) == len(texts)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 16, zlib.crc32(texts[r.doc_id].encode())) for r in rows)
    sizes = by_shard(rows, lambda r: r.size)
    assert sorted(sizes) == list(range(40))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)

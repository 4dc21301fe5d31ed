"""Archives: exact round trips, and recovery of every record that damage left whole."""

from __future__ import annotations

import gzip
import hashlib
from collections import defaultdict

import pytest

from adcast.llm.archives import archived_pages, read_archives, record, salvage, write_archives
from tests.conftest import tables_dir


def written(i, text, refers_to=None):
    return record(f"<urn:page:{i}>", f"http://a.example/{i}", text, hashlib.sha1(text.encode()).hexdigest(), refers_to, "2024-01-01T00:00:00Z")


RECORDS = [written(i, f"page {i} é \x1f " * (i * 40) + "WARC/1.1\r\n\r\n") for i in range(6)]


@pytest.mark.parametrize("form", [lambda r: r, gzip.decompress])
def test_damaged_records_are_skipped(form):
    """Bytes are changed, cut out and put in on purpose."""
    parts = [form(r) for r in RECORDS]
    flipped = bytearray(parts[2])
    flipped[len(flipped) // 2] ^= 0xFF
    data = parts[0] + parts[1] + bytes(flipped) + parts[3] + b"noise \x1f\x8b\x08 \nWARC/1.0 noise" + parts[4] + parts[5][:-9]
    found = list(salvage(data))
    assert [f.record_id for f in found if not f.problem] == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]
    gaps = [(f.offset, f.length) for f in found if f.problem]
    starts = [data.index(parts[3]), data.index(b"noise"), data.index(parts[4])]
    assert gaps == [(len(parts[0] + parts[1]), len(flipped)), (starts[1], starts[2] - starts[1]), (starts[2] + len(parts[4]), len(parts[5]) - 9)]
    assert sum(f.length for f in found) == len(data)


def test_whole_file_compression_and_odd_input():
    data = gzip.compress(b"".join(gzip.decompress(r) for r in RECORDS))
    assert [f.record_id for f in salvage(data)] == [f"<urn:page:{i}>" for i in range(6)]
    assert list(salvage(b"")) == [] and [f.problem for f in salvage(b"x" * 99)] == ["no record starts here"]


def want(pages):
    """The expected rows for (page_id, html) pairs."""
    groups = defaultdict(list)
    for i, html in pages:
        groups[html or ""].append(i)
    rows = []
    for i, html in pages:
        body = (html or "").encode()
        first = max((x for x in groups[html or ""] if x is not None), default=None)
        again = len(body) >= 1000 and first is not None and first != i
        rows.append((i, len(body), hashlib.sha1(body).hexdigest(), "revisit" if again else "response", first if again else None))
    return sorted(rows, key=str)


def test_odd_rows(spark, tmp_path):
    large = "é" * 500
    pages = [(1, None), (2, ""), (3, large), (4, large), (4, large), (None, large), (5, "x" * 999), (6, "x" * 999), (7, "a\r\n\r\nb" * 300_000),
             (None, "y" * 1000), (None, "y" * 1000), *[(i, large) for i in range(-100, -50)]]
    table = spark.createDataFrame([(i, f"http://a.example/\r\nX: {i}" if i else None, h, "x", 1) for i, h in pages],
                                  "page_id long, url string, html string, digest string, rows int")
    path = str(tmp_path / "archives")
    write_archives(table, path)
    rows = read_archives(spark, path).collect()
    assert not [r for r in rows if r.problem]
    ids = [int(r.record_id[10:-1]) if r.record_id != "<urn:page:none>" else None for r in rows]
    got = [(i, r.payload_bytes, r.payload_digest, r.type, int(r.refers_to[10:-1]) if r.refers_to else None) for i, r in zip(ids, rows)]
    assert sorted(got, key=str) == want(pages)
    assert all(bytes(r.payload).decode() == dict(pages)[i] for i, r in zip(ids, rows) if r.payload and i is not None)
    write_archives(table.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_small_equal_pages_are_spread_over_files(spark, tmp_path):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        pages = spark.range(0, 400, 1, 4).selectExpr("id page_id", "'http://a.example/' url", "if(id % 2 = 0, null, repeat(string(id), 900)) html")
        write_archives(pages, str(tmp_path / "archives"))
        rows = read_archives(spark, str(tmp_path / "archives")).where("payload_bytes = 0").groupBy("archive").count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(r["count"] for r in rows) == 200 and max(r["count"] for r in rows) <= 50


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_pages(spark, scale):
    pages = spark.read.parquet(f"{tables_dir(scale)}/pages.parquet").collect()
    got = sorted((tuple(r) for r in archived_pages(spark, tables_dir(scale)).collect()), key=str)
    assert got == want([(r.page_id, r.html) for r in pages])

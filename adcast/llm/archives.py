"""WARC archives of web pages: a writer, and a reader that recovers what it can from damaged files.

Each record is a gzip member of its own, as web archives usually have it. A page
whose content another record already holds becomes a revisit record without it.

The reader checks each record: the member's checksum, the declared lengths and
the payload's digest. After a failed check it searches for the next gzip member
or version line that starts a valid record, goes on from there, and reports the
bytes in between as a gap, with the reason.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from adcast.llm.common import attach_groups, read_table
from adcast.session import materialize, scratch_path

#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: The text writer puts a separator after every value. This one is the end of an empty gzip member (an empty last
#: block, checksum 0, length 0) whose start ends every value, so that files are plain sequences of gzip members.
EMPTY_MEMBER_START, EMPTY_MEMBER_END = b"\x1f\x8b\x08\0\0\0\0\0\0\x03", "\x03" + "\0" * 9

VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
CANDIDATE = re.compile(rb"\x1f\x8b\x08|" + VERSION_LINE.pattern)
READ_BYTES = 1 << 14
BATCH_BYTES = 32 << 20


class Damage(Exception):
    """A record fails a check."""


class Found(NamedTuple):
    """A record, or a gap if ``problem`` is set. Offset and length are those of the member or record in its file."""

    offset: int
    length: int
    problem: str | None = None
    type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None


FOUND = ("offset long, length long, problem string, type string, record_id string, refers_to string, target_uri string, "
         "payload_digest string, payload_bytes long, payload binary")


def record(record_id: str, url: str | None, payload: str, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record in a gzip member, or a revisit record if ``refers_to`` names the record with the payload."""
    body = payload.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = http if refers_to else http + body
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": record_id, "WARC-Date": date,
        # Line ends in an address would start a field of their own.
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": refers_to and PROFILE, "WARC-Refers-To": refers_to,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _member(data: bytes, start: int) -> tuple[bytes, int]:
    """What a gzip member holds, and where it ends."""
    inflate, parts, at = zlib.decompressobj(31), [], start
    try:
        while not inflate.eof and at < len(data):
            parts.append(inflate.decompress(data[at:at + READ_BYTES]))
            at += READ_BYTES
    except zlib.error as error:
        raise Damage(f"gzip: {error}") from error
    if not inflate.eof:
        raise Damage("gzip: cut off")
    return b"".join(parts), min(at, len(data)) - len(inflate.unused_data)


def _record(data: bytes, start: int) -> tuple[Found, int]:
    """The record whose version line starts at ``start``, and where it ends."""
    body = data.find(b"\r\n\r\n", start) + 4
    if body < 4:
        raise Damage("fields without an end")
    fields = _fields(data[start:body - 4])
    length = fields.get("content-length", "")
    end = body + int(length) if length.isascii() and length.isdigit() else -1
    if end < 0 or data[end:end + 4] != b"\r\n\r\n":
        raise Damage("wrong content length")
    kind, payload, size = fields.get("warc-type"), data[body:end], end - body
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        declared = _fields(head).get("content-length", "")
        size = int(declared) if declared.isdigit() else len(payload)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if algorithm == "sha1" and len(digest) == 32:
        digest = base64.b32decode(digest.upper()).hex()
    if kind == "revisit":
        payload = None
    elif algorithm == "sha1" and hashlib.sha1(payload).hexdigest() != digest.lower():
        raise Damage("wrong payload digest")
    else:
        size = len(payload)
    return Found(start, end + 4 - start, None, kind, fields.get("warc-record-id"), fields.get("warc-refers-to"),
                 fields.get("warc-target-uri"), digest.lower() or None, size, payload), end + 4


def salvage(data: bytes) -> Iterator[Found]:
    """The valid records of an archive, compressed by record, as a whole or not at all, and the gaps between them."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b", at):
                content, end = _member(data, at)
                found = [f._replace(offset=at, length=end - at) for f in salvage(content)]
                if found and all(f.problem for f in found):
                    raise Damage(found[0].problem)
            elif VERSION_LINE.match(data, at):
                one, end = _record(data, at)
                found = [one]
            else:
                raise Damage("no record starts here")
        except (Damage, ValueError) as error:
            if gap is None:
                gap, problem = at, str(error)
            later = CANDIDATE.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if gap is not None:
            yield Found(gap, at - gap, problem)
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield Found(gap, at - gap, problem)


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["archive", *Found._fields]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows, held = [], 0
            for found in salvage(content):
                rows.append((path, *found))
                held += 1000 + len(found.payload or b"")
                if held > BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and gap of the archives under ``path``: (archive, offset, length, problem, ...record).

    ``problem`` is null for records. A revisit has no ``payload``, but the digest
    and size of the one it refers to. A file is read by one task and must be
    below 2 GB, Spark's limit for binary files.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInPandas(_read, "archive string, " + FOUND)


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: datetime | None = None) -> None:
    """Write a record per row of ``pages``, one archive file per partition.

    Of equal contents of at least ``LEAST_REVISIT_BYTES``, the row with the largest
    id is stored in full (all of them, if rows repeat that id; or if none has an
    id) and the others refer to it. Null content counts as empty. Other columns
    are ignored.
    """
    spark, when = pages.sparkSession, (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(html).alias("digest"))
    is_large = F.octet_length("html") >= LEAST_REVISIT_BYTES
    large, small = rows.where(is_large), rows.where(~is_large)
    groups = large.groupBy("digest").agg(F.max("id").alias("stored"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    # Small contents refer to nothing. They stay out of the join, which would bring all equal ones to one task.
    rows = (attach_groups(large, materialize(groups, spark, "equal-pages"), "digest", "rows")
            .unionByName(small.withColumn("stored", F.lit(None).cast(rows.schema["id"].dataType))))
    refers = F.when(F.col("stored").isNotNull() & ~F.col("stored").eqNullSafe(F.col("id")), record_id(F.col("stored")))

    @F.pandas_udf(BinaryType())
    def member(ids: pd.Series, urls: pd.Series, bodies: pd.Series, digests: pd.Series, stored: pd.Series) -> pd.Series:
        return pd.Series([record(*row, when) + EMPTY_MEMBER_START for row in zip(ids, urls, bodies, digests, stored)], dtype=object)

    members = rows.select(member(record_id(F.col("id")), "url", "html", "digest", refers).cast("string").alias("value"))
    members.write.option("lineSep", EMPTY_MEMBER_END).text(path)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives of all pages hold, read back from the written files."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    found = read_archives(spark, path).where("problem is null")
    digest = F.coalesce(F.sha1("payload"), F.col("payload_digest"))
    return found.select(page_id(F.col("record_id")).alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
                        F.col("type").alias("record_type"), page_id(F.col("refers_to")).alias("refers_to"))

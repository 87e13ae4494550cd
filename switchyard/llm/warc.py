"""Web archives (WARC): writing pages with revisit records, and reading what damaged files still hold."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pages in one archive file. A reader holds one compressed file in memory, and hands on its payloads in portions.
PAGES_PER_FILE = 2_000
PORTION_BYTES = 16 << 20
READ_BYTES = 1 << 12
RECORD_END = "\r\n\r\n"
PAGE_URN = "urn:page:"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MEMBER = b"\x1f\x8b\x08"
# What the text writer puts after each record: a gzip member that holds nothing.
EMPTY_MEMBER = gzip.compress(b"", mtime=0).decode("latin-1")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 1000, id_col: str = "page_id",
                   url_col: str = "url", body_col: str = "html") -> None:
    """Write one record per row of ``pages``, a gzip member each, into WARC files below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest id is stored as a response. The others are revisit records that
    refer to it and carry the response's headers only. A null payload is empty,
    a null URL leaves its header out. Rows that repeat an id are written each;
    rows without an id revisit a page that has one, if any.
    """
    payload = F.coalesce(F.col(body_col), F.lit(""))
    digested = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.regexp_replace(F.col(url_col), r"\s", "%20").alias("url"),
        payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha1(payload.cast("binary")).alias("digest"))
    shared = digested.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("kept_id"), F.count("*").alias("copies")).where("copies > 1").select(
        F.col("digest").alias("shared_digest"), "kept_id")
    placed = digested.join(shared, F.when(F.col("size") >= min_revisit_bytes, F.col("digest")) == F.col("shared_digest"), "left")
    revisit = F.col("kept_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    page_urn = F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", page_urn),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.col("url")), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{PAGE_URN}"), F.col("kept_id").cast("string"), F.lit(">")))),
        header("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)

    @F.pandas_udf("binary")
    def member(records: pd.Series) -> pd.Series:
        return records.map(lambda r: gzip.compress(r.encode(), 4, mtime=0))

    # The text writer passes bytes on as they are, through the file system that the path names.
    placed.select(member(F.concat(record, F.lit(RECORD_END))).cast("string").alias("record")).write.option(
        "lineSep", EMPTY_MEMBER).option("encoding", "ISO-8859-1").option("maxRecordsPerFile", PAGES_PER_FILE).text(path)


class Record(NamedTuple):
    """A record, or with ``headers`` None a gap: bytes that belong to no valid record, and why."""

    start: int
    end: int
    headers: dict[str, str] | None
    payload: bytes
    problem: str | None = None


def _parse(data: bytes, at: int) -> Record:
    """The plain record at ``at``; a gap of no length if there is none that passes its checks."""
    def bad(problem: str) -> Record:
        return Record(at, at, None, b"", problem)

    if not VERSION.match(data, at):
        return bad("no version line")
    head_end = data.find(b"\r\n\r\n", at)
    if VERSION.search(data, at + 1, max(head_end, at + 1)):
        return bad("header is cut short")
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:] if head_end > 0 else []
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return bad("no content length")
    start, end = head_end + 4, head_end + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return bad("record does not end where its length says")
    block = data[start:end]
    payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if algorithm.lower() == "sha1" and headers.get("warc-type") != "revisit":
        found = hashlib.sha1(payload).digest()
        if digest.lower() != found.hex() and digest.upper() != base64.b32encode(found).decode():
            return bad("payload digest differs")
    if headers.get("warc-type") == "revisit":
        full = re.search(rb"(?i)\r\ncontent-length: *(\d+)", block)
        headers["full-length"] = full[1].decode() if full else ""
    return Record(at, end + 4, headers, payload)


def _member(data: bytes, at: int) -> list[Record]:
    """The records of the gzip member at ``at``, placed at the member's bytes; a gap without a problem if it is empty."""
    inflater, plain, end = zlib.decompressobj(31), b"", at
    try:
        while not inflater.eof and end < len(data):  # in parts, as what follows the member is copied
            plain += inflater.decompress(data[end : end + READ_BYTES])
            end += READ_BYTES
    except zlib.error as error:
        return [Record(at, at, None, b"", f"gzip: {error}")]
    if not inflater.eof:
        return [Record(at, at, None, b"", "gzip: member is cut short")]
    end = min(end, len(data)) - len(inflater.unused_data)
    return [record._replace(start=at, end=end) for record in salvage(plain)] or [Record(at, end, None, b"")]


def salvage(data: bytes) -> Iterator[Record]:
    """All valid records of an archive's bytes, plain or with gzip members, and the gaps between them.

    Where a record or member fails its checks, the search goes on from the next
    byte that could begin one, and what was skipped is reported as one gap.
    """
    at, gap_start, problem = 0, None, None
    while at < len(data):
        found = _member(data, at) if data.startswith(GZIP_MEMBER, at) else [_parse(data, at)]
        if found[0].end == at:
            if gap_start is None:
                gap_start, problem = at, found[0].problem
            starts = [data.find(GZIP_MEMBER, at + 1), *(m.start() for m in [VERSION.search(data, at + 1)] if m)]
            at = min((s for s in starts if s >= 0), default=len(data))
            continue
        if gap_start is not None:
            yield Record(gap_start, at, None, b"", problem)
            gap_start = None
        yield from (r for r in found if r.headers is not None or r.problem)
        at = found[-1].end
    if gap_start is not None:
        yield Record(gap_start, len(data), None, b"", problem)


def read_archives(spark: SparkSession, path: str, payloads: bool = True, portion_bytes: int = PORTION_BYTES) -> DataFrame:
    """Records and gaps of all archive files below ``path``.

    Columns: ``file, start, end`` (bytes), ``record_type`` (null for a gap),
    ``record_id, target_uri, refers_to, payload_digest`` as stored, ``payload``,
    ``payload_bytes`` (of a revisit, what its original had) and ``problem``, why
    a gap's first record was refused. Without ``payloads`` these are checked,
    but null in the result. An empty file gives no rows.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for name, content in zip(files.path, files.content, strict=True):
                rows, held = [], 0
                for r in salvage(content):
                    h = r.headers or {}
                    size = h["full-length"] or None if "full-length" in h else len(r.payload)
                    rows.append((name, r.start, r.end, h.get("warc-type"), h.get("warc-record-id"), h.get("warc-target-uri"),
                                 h.get("warc-refers-to"), h.get("warc-payload-digest"), r.payload if payloads else None,
                                 None if r.headers is None or size is None else int(size), r.problem))
                    held += len(r.payload) if payloads else 0
                    if held >= portion_bytes:
                        yield frame(rows)
                        rows, held = [], 0
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})

    schema = ("file string, start long, end long, record_type string, record_id string, target_uri string, "
              "refers_to string, payload_digest string, payload binary, payload_bytes long, problem string")
    columns = [field.split()[0] for field in schema.split(", ")]
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(read, schema)


def page_of(urn: Column) -> Column:
    """The page id in a record id that ``write_archives`` made; null for a page without one."""
    return F.try_to_number(F.regexp_extract(urn, rf"{PAGE_URN}(-?\d+)", 1), F.lit("S9999999999999999999")).cast("long")

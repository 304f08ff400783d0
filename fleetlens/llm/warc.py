"""WARC archives as seekable Zstandard bundles.

Records are grouped into independently compressed frames of a few hundred
kilobytes.  A bundle ends with a seek table in a skippable frame, so any
Zstandard tool reads the whole file and a reader that knows the table fetches
one frame alone.  An index maps each record to its file, its frame and its
place within the frame.

Of pages with equal payloads of at least ``min_revisit`` bytes the one with the
largest id is written as a response; the others become revisit records that
refer to it.  Smaller payloads are always responses.  A null payload is empty, a
null URL is left out of the header, and pages with a null id rank lowest.  Rows
that repeat id and payload are written as often as they occur.  An empty table
gives no archive and an empty index.  Further columns are ignored.
"""

from __future__ import annotations

import datetime
import hashlib
import posixpath
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import file_rows, filesystem, scratch, session, stored, write_file

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def record(page: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit if it refers to another page."""
    revisit = refers_to is not None
    block = HTTP % len(payload) + (b"" if revisit else payload)
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{quote(page, safe='')}>",
            "WARC-Date": date, "WARC-Target-URI": url and quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Refers-To": f"<urn:page:{quote(refers_to, safe='')}>" if revisit else None,
            "WARC-Profile": PROFILE if revisit else None,
            "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes, at: int = 0) -> tuple[dict[str, str], dict[str, str], bytes, int]:
    """The headers, the HTTP headers and the payload of the record at ``at``, and where the next begins."""
    end = data.index(b"\r\n\r\n", at)
    fields = lambda lines: dict(x.split(": ", 1) for x in lines[1:])
    head = fields(data[at:end].decode().split("\r\n"))
    start, size = end + 4, int(head["Content-Length"])
    body = data.index(b"\r\n\r\n", start)
    return head, fields(data[start:body].decode().split("\r\n")), data[body + 4:start + size], start + size + 4


class Bundle:
    """Collects records into frames and writes them with their seek table."""

    def __init__(self, frame_bytes: int, level: int):
        self.frame_bytes, self.compressor = frame_bytes, zstandard.ZstdCompressor(level=level)
        self.frames: list[tuple[bytes, int]] = []
        self.open: list[bytes] = []
        self.fill = self.size = 0

    def add(self, data: bytes) -> tuple[int, int, int]:
        """Returns the frame, the offset in it and the length of the record."""
        place = (len(self.frames), self.fill, len(data))
        self.open.append(data)
        self.fill += len(data)
        if self.fill >= self.frame_bytes:
            self.close_frame()
        return place

    def close_frame(self) -> None:
        if self.open:
            frame = self.compressor.compress(b"".join(self.open))
            self.frames.append((frame, self.fill))
            self.size += len(frame)
            self.open, self.fill = [], 0

    def parts(self) -> list[bytes]:
        self.close_frame()
        entries = b"".join(struct.pack("<II", len(f), n) for f, n in self.frames)
        footer = entries + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        return [*(f for f, _ in self.frames), struct.pack("<II", SKIPPABLE, len(footer)), footer]


def frames(path: str, only: int | None = None) -> Iterator[bytes]:
    """The unpacked frames of a bundle, or one of them, found by its seek table."""
    where, inner = filesystem(path)
    with where.open_input_file(inner) as f:
        f.seek(f.size() - 9)
        count, _, magic = struct.unpack("<IBI", f.read(9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        f.seek(f.size() - 9 - 8 * count)
        table, at = list(struct.iter_unpack("<II", f.read(8 * count))), 0
        for k, (packed, size) in enumerate(table):
            if only in (None, k):
                f.seek(at)
                yield zstandard.ZstdDecompressor().decompress(f.read(packed), max_output_size=size)
            at += packed


def read_record(path: str, frame: int, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Random access to one record through its index row."""
    data = next(frames(path, frame))[offset:offset + length]
    head, _, payload, _ = parse(data)
    return head, payload


def with_revisits(pages: DataFrame, id_col: str, payload_col: str, url_col: str, min_revisit: int) -> DataFrame:
    """(id, url, payload, digest, revisit, refers_to).  Only ids and digests are
    grouped; payloads are not shuffled unless very many pages are revisits."""
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = stored(rows.where(F.octet_length("payload") >= min_revisit).select("id", "digest"), "payload-digests")
    repeated = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (large.join(stored(repeated.select("digest", "refers_to"), "repeated-payloads"), "digest")
                .where("refers_to is not null and not id <=> refers_to")
                .select(F.col("id").alias("page"), F.col("digest").alias("same"), "refers_to").distinct())
    return (rows.join(stored(revisits, "revisits"), F.col("id").eqNullSafe(F.col("page")) & (F.col("digest") == F.col("same")), "left")
            .select("id", "url", "payload", "digest", "refers_to"))


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", payload_col: str = "html",
                   url_col: str = "url", min_revisit: int = 1000, frame_bytes: int = 256 << 10,
                   bundle_bytes: int = 64 << 20, level: int = 3, date: str | None = None) -> DataFrame:
    """Write every page as a record and return the index: id, file, frame,
    offset, length.  ``folder`` must lie on storage that all executors share."""
    spark = session(pages.sparkSession)
    folder = folder or scratch(spark, "warc")
    date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_revisits(pages, id_col, payload_col, url_col, min_revisit)

    def finish(bundle, ids, places):
        path = posixpath.join(folder, f"{uuid.uuid4().hex}.warc.zst")
        write_file(path, bundle.parts())
        return pa.record_batch([pa.array(ids), pa.array([path] * len(ids)), *(pa.array(x, pa.int64()) for x in zip(*places, strict=True))],
                               ["id", "file", "frame", "offset", "length"])

    def run(batches):
        bundle, ids, places = Bundle(frame_bytes, level), [], []
        for batch in batches:
            for page, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                name = "" if page is None else str(page)
                places.append(bundle.add(record(name, url, payload, digest, None if refers_to is None else str(refers_to), date)))
                ids.append(name)
                if bundle.size >= bundle_bytes:
                    yield finish(bundle, ids, places)
                    bundle, ids, places = Bundle(frame_bytes, level), [], []
        if ids:
            yield finish(bundle, ids, places)

    return stored(rows.mapInArrow(run, "id string, file string, frame long, offset long, length long"), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the bundles in ``index``: id, payload_bytes,
    payload_digest, record_type, refers_to; ids as text.  The digest of a
    response is computed from the payload read and must equal its header."""
    files = [(r.file,) for r in index.select("file").distinct().collect()]  # one name for each bundle

    def page(name):
        return unquote(name[len("<urn:page:"):-1]) or None if name else None

    def run(batches):
        for batch in batches:
            for path in batch["file"].to_pylist():
                for data in frames(path):
                    at, out = 0, []
                    while at < len(data):
                        head, http, payload, at = parse(data, at)
                        digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
                        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{path}: payload of {head['WARC-Record-ID']} is damaged")
                        out.append((page(head["WARC-Record-ID"]), int(http["Content-Length"]), digest, kind, page(head.get("WARC-Refers-To"))))
                    yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names)

    names = ["id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    schema = "id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    return file_rows(index.sparkSession, files, "file string").mapInArrow(run, schema)

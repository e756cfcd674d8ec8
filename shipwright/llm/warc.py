"""Web archives: writing pages as WARC records and reading archives by byte ranges.

Each record is a gzip member of its own, so an archive can be read from any member on.
A reading task gets a byte range, looks in it for the first bytes of a member, and takes one for
real if it inflates to a WARC header. It reads every record that starts in its range, to the end of the record,
even if that lies in the next range. So one large archive is read by many tasks, and each record once.

Files are opened with pyarrow's file systems: local paths, S3, GCS, ABFS and HDFS addresses. Writing tasks that fail
or run twice leave files that no list names; only listed files are read.

Edge cases: a null payload is empty; records may lack an address; a null key is read back as null.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwright.session import stored, work_dir

GZIP, WARC = b"\x1f\x8b\x08", b"WARC/1."
#: Payloads under this many bytes are always written out.
REVISIT_BYTES = 1000
#: Bytes per archive, per reading task, and per read.
ARCHIVE_BYTES, RANGE_BYTES, BLOCK = 1 << 30, 32 << 20, 1 << 18


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def with_revisits(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """Add ``digest`` (SHA-1), ``payload_bytes`` and ``refers_to``: for a payload that the record with the largest key
    holds already, that key."""
    pages = pages.withColumn(payload, F.coalesce(F.col(payload).cast("binary"), F.lit(b""))).withColumn(
        "digest", F.sha1(payload)).withColumn("payload_bytes", F.octet_length(payload).cast("long"))
    again = pages.filter(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max(key).alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    again = stored(again, "repeated-payloads")
    return pages.join(again, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("holder").eqNullSafe(F.col(key)), F.col("holder"))).drop("holder")


def record(key, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One compressed record. A revisit holds the HTTP header only, which tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if key is None else key}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "") or None,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, key: str, url: str, payload: str, folder: str | None = None,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row and return the list of archives (path, bytes, records).

    ``folder`` must be one that all executors share; by default it is a new one under the checkpoint folder.
    """
    folder = (folder or work_dir(pages.sparkSession, "archives")).rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        store.create_dir(root, recursive=True)
        out, name, size, n = None, "", 0, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"{uuid4().hex}.warc.gz"
                    out, size, n = store.open_output_stream(f"{root}/{name}", compression=None), 0, 0
                data = record(*row, date)
                out.write(data)
                size, n = size + len(data), n + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield _listed(folder, name, size, n)
        if out is not None:
            out.close()
            yield _listed(folder, name, size, n)

    rows = with_revisits(pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(payload).alias("payload")), "key", "payload")
    return stored(rows.select("key", "url", "payload", "digest", "refers_to").mapInArrow(
        write, "path string, bytes long, records long"), "archive-list")


def _listed(folder: str, name: str, size: int, n: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size], "records": [n]})


class Archive:
    """An open archive and the bytes of it that have been read but not used."""

    def __init__(self, path: str):
        store, path = _file_system(path)
        self.file = store.open_input_file(path)
        self.at, self.data = 0, b""

    def seek(self, to: int) -> None:
        """Go to a place at or after the present one."""
        if to > self.at + len(self.data):
            self.file.seek(to)
            self.data = b""
        else:
            self.data = self.data[to - self.at:]
        self.at = to

    def more(self) -> bool:
        new = self.file.read(BLOCK)
        self.data += new
        return bool(new)

    def next_member(self, end: int) -> bool:
        """Go to the next member that starts before ``end``."""
        while self.at < end:
            found = self.data.find(GZIP)
            if found < 0:
                self.seek(self.at + max(0, len(self.data) - len(GZIP) + 1))
                if not self.more():
                    return False
                continue
            self.seek(self.at + found)
            if self.at < end and self.inflate(len(WARC)).startswith(WARC):
                return True
            self.seek(self.at + 1)
        return False

    def inflate(self, least: int | None = None) -> bytes:
        """The member that starts here, or its first ``least`` bytes; what isn't a member gives b"".

        A whole member is left behind.
        """
        packed, parts, size, used = zlib.decompressobj(31), [], 0, 0
        try:
            while not packed.eof and (least is None or size < least):
                if used == len(self.data) and not self.more():
                    return b""
                piece = self.data[used:used + BLOCK]
                parts.append(packed.decompress(piece, least or 0))
                size += len(parts[-1])
                used += len(piece)
        except zlib.error:
            return b""
        if least is None:
            self.seek(self.at + used - len(packed.unused_data))
        return b"".join(parts)


def parse(data: bytes) -> dict:
    """The fields of an inflated record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    key = lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">") or None if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1]) if revisit else len(payload)
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex() if revisit else hashlib.sha1(payload).hexdigest()
    return {"key": key("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": key("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload}


def read_archives(archives: DataFrame, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the listed archives (path, bytes).

    Of a response, length and digest are those of the payload as read; of a revisit, those that it states.
    Without ``payloads`` that column is left out.
    """
    schema = "key string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
    schema += ", payload binary" * payloads
    types = [pa.string()] * 4 + [pa.int64(), pa.string()] + [pa.binary()] * payloads
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        as_batch = lambda: pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in zip(names, types)], names)
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                archive = Archive(path)
                archive.seek(start)
                while archive.next_member(start + range_bytes):
                    rows.append(parse(archive.inflate()))
                    size += rows[-1]["payload_bytes"] if payloads else 100
                    if size >= 16 << 20:
                        yield as_batch()
                        rows, size = [], 0
        if rows:
            yield as_batch()

    ranges = archives.filter("bytes > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    tasks = max(1, min(ranges.count(), 100_000))
    return ranges.repartition(tasks).mapInArrow(read, schema)

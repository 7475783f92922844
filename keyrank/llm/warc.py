"""Web archives in seekable Zstandard bundles.

A bundle holds WARC records in independent frames of about a megabyte, then a footer
with the sizes of all frames, in the seekable format that Zstandard tools read.  A
record is found by its frame and its offset in the decompressed frame, so reading one
record never touches the rest of the bundle.  A page whose payload another page holds
already becomes a revisit record without that payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrank.llm.tables import materialise
from keyrank.session import new_run_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit of page ``refers_to`` with the HTTP header only.
    It is dated now, as pages carry no time of capture."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{uuid.uuid4().urn if page_id is None else f'urn:page:{page_id}'}>",
        f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header and body of every record in ``data``."""
    fields = lambda head: dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        header = fields(data[at:end])
        block = data[end + 4 : end + 4 + int(header["Content-Length"])]
        http, body = block.split(b"\r\n\r\n", 1)
        yield header, fields(http), body
        at = end + 8 + len(block)


class BundleWriter:
    def __init__(self, path: str):
        self.files, self.place = FileSystem.from_uri(path)
        self.out = self.files.open_output_stream(self.place, compression=None)
        self.path, self.frames, self.open, self.held, self.size = path, [], [], 0, 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame of the record and its offset there."""
        if self.held >= FRAME_BYTES:
            self.end_frame()
        at = (len(self.frames), self.held)
        self.open.append(record)
        self.held += len(record)
        return at

    def end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.open))
        self.out.write(packed)
        self.frames.append((len(packed), self.held))
        self.size += len(packed)
        self.open, self.held = [], 0

    def close(self) -> None:
        if self.open:
            self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    def __init__(self, path: str):
        files, place = FileSystem.from_uri(path)
        self.data = files.open_input_file(place)
        end = self.data.size()
        count, _, magic = struct.unpack("<IBI", self.data.read_at(9, end - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        self.frames, start = [], 0
        for packed, full in struct.iter_unpack("<II", self.data.read_at(8 * count, end - 9 - 8 * count)):
            self.frames.append((start, packed, full))
            start += packed

    def frame(self, i: int) -> bytes:
        start, packed, full = self.frames[i]
        return zstandard.ZstdDecompressor().decompress(self.data.read_at(packed, start), max_output_size=full)


def write_archives(pages: DataFrame, folder: str, least_shared: int = 0, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for every row of ``pages`` and return the index: page_id, bundle,
    frame, offset, length.

    Among rows with equal payloads of at least ``least_shared`` bytes those with the
    largest id are responses, the others revisit it.  NULL payloads count as empty.  Rows
    without an id are responses.  Other columns are not read.  A repeated task writes new bundles; only those in
    the index count.
    """
    base = pages.select(F.col(id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html"))
    base = base.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    first = base.where(F.octet_length("html") >= least_shared).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = base.join(first, "digest", "left").select("page_id", "url", "html", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            index = []
            for page, address, text, refers_to in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if writer is None or writer.size >= BUNDLE_BYTES:
                    if writer:
                        writer.close()
                    files, place = FileSystem.from_uri(folder)
                    files.create_dir(place, recursive=True)
                    writer = BundleWriter(f"{folder}/pages-{uuid.uuid4().hex}.warc.zst")
                record = warc_record(page, address, text.encode(), refers_to)
                index.append((page, writer.path, *writer.add(record), len(record)))
            if index:
                types = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), types)], ["page_id", "bundle", "frame", "offset", "length"])
        if writer:
            writer.close()

    return materialise(rows.mapInArrow(write, INDEX), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the bundles named in ``index``, read back frame by frame, with
    size and digest of the full payload.  A revisit takes both from its headers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, frame in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows = []
                for header, http, body in parse_records(BundleReader(path).frame(frame)):
                    number = lambda name: int(header[name][10:-1]) if header.get(name, "").startswith("<urn:page:") else None
                    revisit = header["WARC-Type"] == "revisit"
                    size = int(http["Content-Length"]) if revisit else len(body)
                    digest = header["WARC-Payload-Digest"][5:] if revisit else payload_digest(body)
                    rows.append((number("WARC-Record-ID"), size, digest, header["WARC-Type"], number("WARC-Refers-To")))
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return index.select("bundle", "frame").distinct().mapInArrow(read, RECORD)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives below ``spark.checkpoint.dir``."""
    return new_run_dir(pages.sparkSession, "archives")

"""Web pages in ZIP-packaged WARC archives, written and read by byte ranges.

An archive is a ZIP file whose members are stored as they are: a ``.warc.gz``
with one gzip stream per record, and an index that gives the place of each.
A reader goes from the end of the file to its central directory (ZIP64 or
not), from there to the members, and reads single records without unpacking.
Pages whose payload is that of another page are stored as revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.arrays import portions
from terrastat.runtime import new_run_folder
from terrastat.sources.binary_files import read_files, write_files
from terrastat.sources.catalog import read_table

ARCHIVE_BYTES = 8 << 20
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PAGE = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, archive string"
#: Marks a 32-bit size or offset whose value is in the ZIP64 extra field.
IN_EXTRA = 0xFFFFFFFF


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC payload digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record, a revisit if it ``refers_to`` another page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else f"<{PAGE}{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """The columns of a record; a response's payload is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    found = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or digest(payload) != found):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload is not the one that was written")
    page = lambda name: int(number) if (number := fields.get(name, "").strip("<>").removeprefix(PAGE)) else None
    return {
        "page_id": page("WARC-Record-ID"),
        "payload_bytes": size,
        "payload_digest": found,
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "url": fields.get("WARC-Target-URI"),
    }


class StoredArchive:
    """Members of a ZIP file, found and read by byte ranges.

    ``read(start, length)`` returns bytes of the file of ``size`` bytes.
    """

    def __init__(self, read: Callable[[int, int], bytes], size: int):
        self.read = read
        tail_at = max(0, size - 22 - 0xFFFF)
        tail = bytes(read(tail_at, size - tail_at))
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP file")
        count, length, start = struct.unpack_from("<HII", tail, end + 10)
        locator = end - 20
        if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
            (end64,) = struct.unpack_from("<Q", tail, locator + 8)
            count, length, start = struct.unpack_from("<QQQ", bytes(read(end64, 56)), 32)
        self.members: dict[str, tuple[int, int]] = {}
        directory, at = bytes(read(start, length)), 0
        for _ in range(count):
            method, packed, full, name_length, extra_length, note_length, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
            name = directory[at + 46 : at + 46 + name_length].decode()
            extra = directory[at + 46 + name_length : at + 46 + name_length + extra_length]
            while len(extra) >= 4:
                kind, n = struct.unpack_from("<HH", extra)
                if kind == 1:
                    wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                    full, packed, header = (next(wide) if v == IN_EXTRA else v for v in (full, packed, header))
                extra = extra[4 + n :]
            if method == zipfile.ZIP_STORED:
                self.members[name] = (header, packed)
            at += 46 + name_length + extra_length + note_length

    def open(self, name: str) -> Callable[[int, int], bytes]:
        """A reader of ranges of a stored member."""
        header, size = self.members[name]
        name_length, extra_length = struct.unpack_from("<HH", bytes(self.read(header + 26, 4)))
        first = header + 30 + name_length + extra_length
        return lambda start, length: self.read(first + start, min(length, size - start))

    def records(self) -> Iterator[bytes]:
        """Every record that the index lists."""
        index = bytes(self.open(INDEX)(0, self.members[INDEX][1])).decode()
        warc = self.open(RECORDS)
        for line in index.splitlines():
            place = json.loads(line[line.index("{") :])
            yield zlib.decompress(warc(int(place["offset"]), int(place["length"])), 31)


def pack_archive(records: list[tuple[str, bytes]]) -> bytes:
    """A ZIP file of gzip records and their keys; its last byte is a line feed."""
    index, at = [], 0
    for key, record in records:
        index.append(f"{key} {json.dumps({'offset': str(at), 'length': str(len(record)), 'filename': RECORDS})}\n")
        at += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.comment = b"\n"
        for name, data in ((RECORDS, b"".join(r for _, r in records)), (INDEX, "".join(index).encode())):
            archive.writestr(zipfile.ZipInfo(name), data)
    return out.getvalue()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``; null html: empty) to
    archives in ``folder``, a new folder.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with
    the largest id holds the payload and the others refer to it; repeated rows
    of that id all hold it.  Pages without an id always hold theirs.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, kept, size = TaskContext.get().partitionId() << 24, [], 0

        def file() -> pa.RecordBatch:
            # The writer ends every file with the line feed that is this one's last byte.
            return pa.RecordBatch.from_pydict({"number": [number], "size": [len(kept)], "content": pa.array([pack_archive(kept)[:-1]], pa.binary())})

        for batch in portions(batches, text=2):
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                record = gzip.compress(warc_record(page_id, url, (html or "").encode(), refers_to, date), 5, mtime=0)
                kept.append((f"{PAGE}{'' if page_id is None else page_id}", record))
                size += len(record)
                if size >= archive_bytes:
                    yield file()
                    number, kept, size = number + 1, [], 0
        if kept:
            yield file()

    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    shared = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
    joined = rows.join(shared.where("n > 1").select("sha1", "holder"), "sha1", "left")
    refers_to = F.when(F.col("page_id") < F.col("holder"), F.col("holder"))
    write_files(joined.select("page_id", "url", "html", refers_to.alias("refers_to")).mapInArrow(archives, "number long, size long, content binary"), folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in (c.split() for c in RECORD_COLUMNS.split(", "))])
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = memoryview(content.as_buffer())
                archive = StoredArchive(lambda start, length: data[start : start + length], len(data))
                yield pa.RecordBatch.from_pylist([read_record(r) | {"archive": path} for r in archive.records()], schema)

    return read_files(spark, folder).select("path", "content").mapInArrow(records, RECORD_COLUMNS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to archives and list the records read back."""
    store = new_run_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), store)
    return read_archives(spark, store)

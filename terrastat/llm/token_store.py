"""Token ids in binary files with random access to every token.

An id is cut into bytes.  Level 0 holds the lowest byte of every token, level
1 the next byte of those tokens that have one, and so on.  A bitmap on each
level marks the tokens that go on to the next, and a directory of its set bits
before each block gives a token's place there.  So a token, or a run of them,
is read by address; nothing before it is decoded.

A file, little-endian: ``TOKS``, version, number of levels (3 x uint32 with
padding), documents and tokens (uint64); per document its id (int64), whether
it has one (uint8) and its end (uint64); per level the number of bytes
(uint64), the bytes, the bitmap and the directory (uint32).
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.llm.arrays import portions
from terrastat.llm.word_tokens import default_tokenizer, encode_texts, with_end
from terrastat.runtime import new_run_folder
from terrastat.sources.binary_files import read_files, write_files
from terrastat.sources.catalog import read_table

HEAD = struct.Struct("<4sIIIQQ")
MAGIC, VERSION = b"TOKS", 1
#: Bytes of bitmap that one entry of the directory covers.
BLOCK = 64
FILE_TOKENS = 8_000_000
ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1).astype(np.uint8)


def pack_tokens(ids: np.ndarray, ends: np.ndarray, doc_ids: np.ndarray, known: np.ndarray) -> bytes:
    """One file of the documents whose ids end at ``ends`` in ``ids``."""
    levels: list[bytes] = []
    rest = ids.astype("<u4")
    while len(rest) or not levels:
        more = rest > 0xFF
        bitmap = np.packbits(more)
        blocks = np.add.reduceat(ONES[bitmap], np.arange(0, len(bitmap), BLOCK), dtype=np.uint32) if len(bitmap) else np.empty(0, np.uint32)
        before = np.cumsum(blocks, dtype=np.uint32) - blocks
        levels += [struct.pack("<Q", len(rest)), rest.astype(np.uint8).tobytes(), bitmap.tobytes(), before.astype("<u4").tobytes()]
        rest = rest[more] >> 8
    head = HEAD.pack(MAGIC, VERSION, len(levels) // 4, 0, len(ends), len(ids))
    return b"".join([head, doc_ids.astype("<i8").tobytes(), known.astype(np.uint8).tobytes(), ends.astype("<u8").tobytes(), *levels])


class TokenFile:
    """Reads a file of :func:`pack_tokens` in place."""

    def __init__(self, content: bytes | memoryview):
        magic, version, levels, _, docs, self.n_tokens = HEAD.unpack_from(content)
        if magic != MAGIC or version != VERSION:
            raise ValueError("not a token file of this version")
        at = HEAD.size

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(content, kind, n, at)
            at += found.nbytes
            return found

        self.doc_ids, self.known, self.ends = take("<i8", docs), take("u1", docs).astype(bool), take("<u8", docs).astype(np.int64)
        self.levels = []
        for _ in range(levels):
            n = int(take("<u8", 1)[0])
            bitmap = (n + 7) // 8
            self.levels.append((take("u1", n), take("u1", bitmap), take("<u4", -(-bitmap // BLOCK))))

    def _rank(self, level: int, at: int) -> int:
        """Tokens before ``at`` that go on to the next level."""
        _, bitmap, before = self.levels[level]
        byte, bit = divmod(at, 8)
        block = byte // BLOCK
        if block >= len(before):
            block = len(before) - 1
        if block < 0:
            return 0
        n = int(before[block]) + int(ONES[bitmap[block * BLOCK : byte]].sum())
        return n + (int(ONES[bitmap[byte] >> (8 - bit)]) if bit else 0)

    def tokens(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """Ids at ``[start, stop)``."""
        if stop <= start:
            return np.empty(0, np.uint32)
        chunks, bitmap, _ = self.levels[level]
        ids = chunks[start:stop].astype(np.uint32)
        first = start // 8
        more = np.flatnonzero(np.unpackbits(bitmap[first : (stop + 7) // 8])[start - 8 * first :][: stop - start])
        if len(more):
            below = self._rank(level, start)
            ids[more] |= self.tokens(below, below + len(more), level + 1) << np.uint32(8)
        return ids

    def token(self, at: int) -> int:
        return int(self.tokens(at, at + 1)[0])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, file_tokens: int = FILE_TOKENS
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``; null text: empty) and write token
    files to ``folder``, a new folder, in ascending ``doc_id``.

    ``end_id`` follows each document.  Null ids come first; rows that share an
    id follow one another by text.  Other columns are ignored.
    """

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 24
        kept: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0

        def file() -> pa.RecordBatch:
            ids, lengths, doc_ids, known = map(np.concatenate, zip(*kept))
            content = pack_tokens(ids, np.cumsum(lengths), doc_ids, known)
            return pa.RecordBatch.from_pydict({"number": [number], "size": [len(ids)], "content": pa.array([content], pa.binary())})

        for batch in portions(batches):
            doc_ids = batch.column(0)
            ids, bounds = with_end(*encode_texts(batch.column(1), tokenizer), end_id)
            known = np.asarray(doc_ids.is_valid())
            kept.append((ids, np.diff(bounds), np.asarray(doc_ids.fill_null(0)), known))
            size += len(ids)
            if size >= file_tokens:
                full = file()
                number, size, kept = number + 1, 0, []
                yield full
        if kept:
            yield file()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    write_files(ordered.mapInArrow(files, "number long, size long, content binary"), folder)


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document in the files of ``folder``: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens``, ``ids_crc32`` (of its ids as
    little-endian uint32), ``file`` number and ``file_start`` in that file."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = TokenFile(memoryview(content.as_buffer()))
                starts = np.concatenate([[0], found.ends[:-1]]).astype(np.int64)
                sums = []
                for a, b in zip(starts.tolist(), found.ends.tolist()):
                    sums.append(zlib.crc32(found.tokens(a, b)))
                yield pa.RecordBatch.from_pydict(
                    {
                        "file": pa.array(np.full(len(starts), number)),
                        "doc_id": pa.array(found.doc_ids, mask=~found.known),
                        "file_start": pa.array(starts),
                        "n_tokens": pa.array(found.ends - starts),
                        "ids_crc32": pa.array(np.array(sums, np.int64)),
                    }
                )

    files = read_files(spark, folder)
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select(F.col("number").alias("file"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    found = files.select("number", "content").mapInArrow(
        documents, "file long, doc_id long, file_start long, n_tokens long, ids_crc32 long"
    )
    return found.join(starts, "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32", "file", "file_start"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of every document to token files and index them from the files."""
    store = new_run_folder(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), store, default_tokenizer())
    return read_token_index(spark, store)

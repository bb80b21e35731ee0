"""Documents packed into training sequences of fixed length.

Best-fit decreasing: the longest pieces go first, each into the open sequence
that it fills best.  Spark deals all pieces out evenly and every task packs its
share, so no task sees more than a partition of (small) piece rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.arrays import portions
from terrastat.llm.word_tokens import default_tokenizer, encode_texts, with_end
from terrastat.sources.catalog import read_table

SEQUENCE_TOKENS = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, which must come in descending order.

    A segment tree over remaining capacities knows which of them open bins
    have, so the tightest one that still fits is found in logarithmic time.
    """
    leaves = 1 << capacity.bit_length()
    tree = bytearray(2 * leaves)
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    where, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for k, length in enumerate(lengths.tolist()):
        node = leaves + length
        while not tree[node]:
            # Up until a right neighbour holds a bin, then down to its smallest capacity.
            while node & 1 and node > 1:
                node >>= 1
            if node <= 1:
                break
            node += 1
        if node > 1:
            while node < leaves:
                node = 2 * node + (not tree[2 * node])
            left = node - leaves
            at = bins[left].pop()
            if not bins[left]:
                tree[node] = 0
                while node > 1 and not tree[node ^ 1]:
                    node >>= 1
                    tree[node] = 0
        else:
            left, at = capacity, opened
            opened += 1
        where[k], offset[k] = at, capacity - left
        left -= length
        if left:
            bins[left].append(at)
            node = leaves + left
            while node and not tree[node]:
                tree[node] = 1
                node >>= 1
    return where, offset


def cut_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Token pieces of ``docs`` (``doc_id``, ``text``; null text: empty), each
    document's ids with ``end_id`` after them.  Only documents longer than a
    sequence are cut, into whole sequences and a rest."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            ids, bounds = with_end(*encode_texts(batch.column(1), tokenizer), end_id)
            sizes = np.diff(bounds)
            counts = -(-sizes // sequence_tokens)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * sequence_tokens
            length = np.minimum(sizes[row] - start, sequence_tokens)
            first = (bounds[row] + start).tolist()
            sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(first, length.tolist())]
            columns = [batch.column(0).take(pa.array(row)), piece.astype(np.int32), start, length, np.array(sums, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(pieces, PIECES)


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; sequences
    are gapless from 0 and hold at most ``sequence_tokens``."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (share := [*batches]):
            return
        table = pa.Table.from_batches(share)
        # A fixed order makes a repeated task pack alike.
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        where, offset = best_fit(np.asarray(table["length"]), sequence_tokens)
        where += TaskContext.get().partitionId() << 40
        yield from table.append_column("sequence_id", pa.array(where)).append_column("offset", pa.array(offset)).to_batches(50_000)

    return pieces.repartition(F.xxhash64("doc_id", "piece")).mapInArrow(packed, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Pack all of ``docs``, one row per piece.

    Rows with null or repeated ids are documents of their own; an empty table
    gives no rows; other columns are ignored.
    """
    return pack_pieces(cut_documents(docs, tokenizer, sequence_tokens, end_id), sequence_tokens)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer())

"""Byte-level BPE by prefixes: encoding that can be appended to and edited.

The BPE encoding of a string ends in one token, and what stands before that
token is the encoding of the shorter prefix.  So a table of the last token of
every prefix holds the encodings of all prefixes at once.  The last token of a
prefix is the only vocabulary token that ends there and would stay apart from
the last token before it.  Appending bytes extends the table; after an edit it
is built again from there until the old tokens fit once more.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.arrays import ChunkCodes, portions
from terrastat.sources.catalog import read_table

#: How the tokenizer splits a text; merges never cross these parts.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
NEVER = float("inf")
#: Pairs of tokens and chunks of text whose results a worker remembers.
PAIRS_KEPT, CHUNKS_KEPT = 1_000_000, 600_000


def default_ranks() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class ByteBpe:
    """A byte-level BPE vocabulary: ``ranks`` of byte strings, merged lowest first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self._edges: dict[bytes, tuple[list, list] | None] = {}

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def edges(self, token: bytes) -> tuple[list, list] | None:
        """How the first and the last part of ``token`` grow while its bytes are
        merged: pairs of the part and the rank of the merge that ends it.  None
        if the merges don't lead to the token."""
        if token not in self._edges:
            parts = [token[i : i + 1] for i in range(len(token))]
            left, right = [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
                if rank == NEVER:
                    break
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            whole = len(parts) == 1
            self._edges[token] = ([*left, (token, NEVER)], [*right, (token, NEVER)]) if whole else None
        return self._edges[token]

    def stay_apart(self, before: bytes, after: bytes) -> bool:
        """Whether BPE leaves the two tokens side by side as they are.

        At each moment the last part of ``before`` touches the first part of
        ``after``.  They merge if their merge comes ahead of both tokens' next
        own merges there; of equal ranks the one further left goes first.
        """
        key = (before, after)
        known = self.apart.get(key)
        if known is None:
            rights, lefts = self.edges(before), self.edges(after)
            known = rights is not None and lefts is not None
            i = j = 0
            while known:
                (a, ends_a), (b, ends_b) = rights[1][i], lefts[0][j]
                merge = self.ranks.get(a + b, NEVER)
                if merge < ends_a and merge <= ends_b and merge != NEVER:
                    known = False
                elif ends_a == ends_b == NEVER:
                    break
                elif ends_a <= ends_b:
                    i += 1
                else:
                    j += 1
            if len(self.apart) >= PAIRS_KEPT:
                self.apart.clear()
            self.apart[key] = known
        return known

    def encode(self, part: bytes) -> list[int]:
        """Ids of one part of a split text; a part that is a token is that token."""
        rank = self.ranks.get(part)
        return [rank] if rank is not None else Prefixes(self, part).ids()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


class Prefixes:
    """The encodings of all prefixes of a growing, editable byte string."""

    def __init__(self, bpe: ByteBpe, data: bytes = b""):
        self.bpe, self.data = bpe, b""
        self.last: list[bytes] = [b""]
        self.append(data)

    def append(self, more: bytes) -> None:
        self.data += more
        self._extend(len(self.data))

    def _extend(self, length: int) -> None:
        """Find the last tokens of all prefixes up to ``length`` bytes."""
        bpe, last, data = self.bpe, self.last, self.data
        ranks, apart, longest = bpe.ranks, bpe.apart, bpe.longest
        for end in range(len(last), length + 1):
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                token = data[start:end]
                if token not in ranks:
                    continue
                if start:
                    fits = apart.get((last[start], token))
                    if fits is None:
                        fits = bpe.stay_apart(last[start], token)
                else:
                    fits = bpe.edges(token) is not None
                if fits:
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token of the vocabulary ends at byte {end}")

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of ``[start, stop)``.

        A last token depends on the bytes and last tokens that one token can
        reach back to.  So once that many after the edit are the old ones, all
        that follow are, too.
        """
        old, reach = self.last[stop + 1 :], self.bpe.longest
        self.data = self.data[:start] + new + self.data[stop:]
        del self.last[start + 1 :]
        first = start + len(new)
        self._extend(first)
        for done in range(reach, len(old), reach):
            self._extend(first + done)
            if self.last[-reach:] == old[done - reach : done]:
                self.last += old[done:]
                return
        self._extend(len(self.data))

    def ids(self, end: int | None = None) -> list[int]:
        """The encoding of the first ``end`` bytes, all by default."""
        at = len(self.data) if end is None else end
        found = []
        while at:
            token = self.last[at]
            found.append(self.bpe.ranks[token])
            at -= len(token)
        return found[::-1]


@lru_cache(maxsize=2)
def _codes(path: str) -> ChunkCodes:
    import regex

    bpe, split = ByteBpe.from_file(path), regex.compile(SPLIT)

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [[i for part in split.findall(chunk) for i in bpe.encode(part.encode())] for chunk in chunks]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum())), lengths

    return ChunkCodes(encode, limit=CHUNKS_KEPT)


def _encode(batch: pa.RecordBatch, ranks: str) -> pa.ListArray:
    """Ids of each row's words (column 1)."""
    words = batch.column(1)
    bounds = np.asarray(words.offsets, dtype=np.int64)
    ids, ends = _codes(ranks).gather(words.flatten().dictionary_encode(), bounds - bounds[0])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))


@lru_cache(maxsize=2)
def _tokens(path: str) -> pa.Array:
    bytes_of = ByteBpe.from_file(path).bytes_of
    return pa.array([bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)], pa.large_binary())


def _decode(ids: pa.ListArray, ranks: str) -> pa.Array:
    """The bytes of each row's ids."""
    bounds = np.asarray(ids.offsets, dtype=np.int64)
    found = _tokens(ranks).take(ids.flatten())
    _, ends, data = found.buffers()
    ends = np.frombuffer(ends, np.int64, len(found) + 1)[bounds - bounds[0]]
    data = memoryview(data) if data else b""
    return pa.array([data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())


def _words(docs: DataFrame) -> DataFrame:
    # White space and the word after it are split alike alone and in the text.
    words = F.regexp_extract_all(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"(?U)\s*\S+|\s+"), F.lit(0))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words"))


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and token ``ids`` (an array) of every row of ``docs``.

    Null texts are encoded as empty ones, which have no ids; other columns are
    ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), _encode(batch, ranks)], ["doc_id", "ids"])

    return _words(docs).mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` bytes of encoded documents; null ids give no bytes."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            ids = batch.column(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, _decode(ids, ranks)], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """``encode_documents`` and ``decode_documents`` in one pass, so that each
    task needs one Python worker with one vocabulary, and not two."""

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            ids = _encode(batch, ranks)
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, _decode(ids, ranks)], ["doc_id", "ids", "decoded"])
            del ids
            pa.default_memory_pool().release_unused()

    return _words(docs).mapInArrow(both, "doc_id long, ids array<int>, decoded binary")


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids of every document and of the bytes they decode to."""
    return round_trip(read_table(spark, folder, "documents"), default_ranks()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

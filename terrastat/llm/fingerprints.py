"""MinHash fingerprints of documents.

A fingerprint keeps, for each of 64 universal hash functions, one byte of the
smallest hash over the text's shingles (runs of twelve bytes).  The share of
equal bytes estimates the Jaccard similarity of two texts.  Candidates for near
duplicates are texts that agree on a band of the signature; they are joined in
Spark and their similarity is verified on the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.llm.arrays import offsets, portions
from terrastat.llm.similar_texts import SIMILARITY, links_in_buckets, shingle_sets
from terrastat.runtime import new_run_folder
from terrastat.sources.catalog import read_table

PERMUTATIONS = 64
SHINGLE_BYTES = 12
#: Hash functions of one band: similar texts agree on all of a band's in at least one of the bands, nearly always.
BAND = 4
FACTORS, SALTS = np.random.default_rng(64).integers(0, 2**31, (2, PERMUTATIONS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def minimum_hashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over each set; no set may be empty."""
    found = np.empty((len(bounds) - 1, PERMUTATIONS), np.uint32)
    for k in range(PERMUTATIONS):
        mixed = (shingles ^ SALTS[k]) * FACTORS[k]
        found[:, k] = np.minimum.reduceat(mixed, bounds[:-1])
    return found


def signatures(texts: list[bytes]) -> np.ndarray:
    """The fingerprint of each text as 64 bytes; a short text has one shingle, all of it."""
    sizes = np.array([len(t) for t in texts], np.int64)
    # Zeros after each text complete the shingle of a short one.
    data = np.frombuffer(b"".join(t + bytes(SHINGLE_BYTES) for t in texts), np.uint8).astype(np.uint32)
    starts = offsets(sizes + SHINGLE_BYTES)
    p = np.uint32(0x01000193)
    two = data[:-1] * p + data[1:]
    four = two[:-2] * (p * p) + two[2:]
    eight = four[:-4] * (p * p * p * p) + four[4:]
    rolled = eight[:-4] * (p * p * p * p) + four[8:]
    rolled = np.concatenate([rolled, np.zeros(len(data) - len(rolled), np.uint32)])
    rolled ^= rolled >> np.uint32(15)
    kept = np.maximum(1, sizes - SHINGLE_BYTES + 1)
    inside = np.ones(len(data), bool)
    inside[np.minimum(np.repeat(starts[:-1] + kept, sizes + SHINGLE_BYTES - kept) + _steps(sizes + SHINGLE_BYTES - kept), len(data) - 1)] = False
    least = minimum_hashes(rolled[inside], offsets(kept))
    return ((least ^ (least >> np.uint32(13))) * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


def _steps(lengths: np.ndarray) -> np.ndarray:
    return np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity; one in 256 bytes agrees by chance."""
    equal = (a == b).mean(axis=-1)
    return np.clip((equal - 1 / 256) / (1 - 1 / 256), 0, 1)


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


COLUMNS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(doc_ids: list, texts: list[str], following: list[str]) -> dict[str, list]:
    """The result columns of documents with known successors."""
    edited = [_edited(t, f) for t, f in zip(texts, following)]
    own, next_, new = (signatures([t.encode() for t in x]) for x in (texts, following, edited))
    return {
        "doc_id": doc_ids,
        "n_chars": [len(t) for t in texts],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": [s.tobytes().hex() for s in own],
        "edited_fingerprint": [s.tobytes().hex() for s in new],
        "near_edited": likeness(own, new).tolist(),
        "near_next": likeness(own, next_).tolist(),
    }


def fingerprint_changes(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row of ``docs`` and of the text after an edit that
    puts the start of the next document, in descending ``doc_id``, over its
    second half; after the last document comes the first.

    Null texts are empty.  Null ids come last, rows with equal ids follow one
    another by text, and a single row is its own successor.  Texts are shuffled
    once; only the rows at the ends of partitions are looked at again.
    """
    kinds = [c.split() for c in COLUMNS.split(", ")]
    arrow = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
    schema = pa.schema([*((n, arrow[t]) for n, t in kinds), ("part", pa.int64()), ("end", pa.string()), ("text", pa.string())])

    def edge(part: int, end: str, doc_id: int | None, text: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"doc_id": doc_id, "part": part, "end": end, "text": text}], schema)

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, texts = TaskContext.get().partitionId(), [], []
        for batch in portions(batches, size=2 << 20):
            if not texts:
                yield edge(part, "first", batch.column(0)[0].as_py(), batch.column(1)[0].as_py())
            ids, texts = ids + batch.column(0).to_pylist(), texts + batch.column(1).to_pylist()
            if len(texts) > 1:
                rows = _compared(ids[:-1], texts[:-1], texts[1:])
                nothing = {n: [None] * (len(ids) - 1) for n in ("part", "end", "text")}
                yield pa.RecordBatch.from_pydict(rows | nothing, schema)
            ids, texts = ids[-1:], texts[-1:]
        if texts:
            yield edge(part, "last", ids[0], texts[0])

    def at_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _compared(*(c.to_pylist() for c in batch.columns))
            yield pa.RecordBatch.from_pydict(rows, pa.schema([schema.field(n) for n, _ in kinds]))

    order = [F.col("doc_id").desc_nulls_last(), F.col("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    store = new_run_folder(docs.sparkSession, "fingerprints")
    ordered = rows.repartitionByRange(order[0]).sortWithinPartitions(*order)
    ordered.mapInArrow(inside, f"{COLUMNS}, part long, end string, text string").write.parquet(store)
    found = docs.sparkSession.read.parquet(store)
    # One row per partition and end.
    parts = found.where("end IS NOT NULL").groupBy("part").agg(
        F.max(F.when(F.col("end") == "first", F.col("text"))).alias("first"),
        F.max(F.when(F.col("end") == "last", F.struct("doc_id", "text"))).alias("last"),
    )
    by_part = Window.orderBy("part")
    following = F.coalesce(F.lead("first").over(by_part), F.first("first").over(by_part))
    ends = parts.select("last.doc_id", "last.text", following.alias("following"))
    return found.where("end IS NULL").select(*[n for n, _ in kinds]).unionByName(ends.mapInArrow(at_ends, COLUMNS))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links between different texts that agree on a band of their MinHash
    signature over five-word shingles and are verified to be similar: columns
    as in :func:`terrastat.llm.similar_texts.links_in_buckets`."""
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            shingles, bounds = shingle_sets(batch.column(1))
            filled = np.flatnonzero(np.diff(bounds))
            if len(filled):
                least = minimum_hashes((shingles >> np.uint64(32)).astype(np.uint32), np.append(bounds[filled], bounds[-1]))
                bands = least.reshape(len(filled), -1, BAND)
                lists = pa.array(bands.tolist(), pa.list_(pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(filled)), lists], ["node", "bands"])

    keyed = docs.select(F.md5(F.col("text").cast("binary")).alias("node"), "text")
    found = keyed.mapInArrow(bands, "node string, bands array<array<long>>").select("node", F.posexplode("bands").alias("run", "band"))
    members = found.select("node", "run", F.xxhash64("run", "band").alias("bucket")).distinct()
    store = new_run_folder(docs.sparkSession, "bands")
    members.write.parquet(store)
    return links_in_buckets(docs, docs.sparkSession.read.parquet(store), similarity)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and how they tell an edited text."""
    return fingerprint_changes(read_table(spark, folder, "documents"))

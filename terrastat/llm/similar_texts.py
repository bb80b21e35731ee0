"""Texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

A chosen-path join: every run samples a token from each set by one shared hash,
so similar sets mostly choose the same one and meet in its bucket.  Buckets
that are too large are split again by a second token, whose hash depends on the
path so far.  Small buckets are compared by brute force, exactly.  Runs repeat
until a pair at the threshold is found with the target recall.

Equal texts are one node, so thousands of copies cost one comparison.  No
pairs leave a bucket: it gives each text's number of links and one link to the
first text of its group there.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.arrays import offsets, portions, spans, split_words
from terrastat.runtime import new_run_folder
from terrastat.sources.catalog import read_table

SHINGLE_WORDS, SIMILARITY, RECALL = 5, 0.8, 0.9999
#: Texts in a bucket before it is split by another token, and texts compared with as many in one go.
SPLIT_FROM, TILE = 200, 1_000
#: Tokens of a comparison, and columns of its matrix of sets and tokens, held at once.
TOKENS, COLUMNS = 200_000, 1_024


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of five words of every text, and each text's offsets.

    Shorter texts have one shingle of all their words, texts without words none.
    """
    words, bounds = split_words(texts)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)), np.uint64, len(words.dictionary))
    filled = np.asarray(pc.greater(pc.binary_length(words.dictionary), 0))
    indices = np.asarray(words.indices)
    real = filled[indices] if len(indices) else np.empty(0, bool)
    bounds = offsets(real.astype(np.int64))[bounds]
    each = hashes[indices[real]]
    counts = np.diff(bounds)
    padded = np.concatenate([each, np.zeros(SHINGLE_WORDS, np.uint64)])
    rolled = np.zeros(len(each), np.uint64)
    left = np.repeat(bounds[1:], counts) - np.arange(len(each))
    for k in range(SHINGLE_WORDS):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, padded[k : k + len(each)], np.uint64(0))
    kept = np.where(counts > 0, np.maximum(1, counts - SHINGLE_WORDS + 1), 0)
    return rolled[spans(bounds[:-1], kept)], offsets(kept)


def chosen_paths(shingles: np.ndarray, bounds: np.ndarray, runs: int) -> tuple[np.ndarray, np.ndarray]:
    """For every non-empty set and run, the path of one token and that of two."""
    counts = np.diff(bounds)
    starts = bounds[:-1][counts > 0]
    sizes = counts[counts > 0]
    first, second = (np.empty((len(starts), runs), np.uint64) for _ in range(2))
    rng = np.random.default_rng(20)
    for run in range(runs):
        salt, factor = rng.integers(0, 2**63, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        mixed = (shingles ^ salt) * factor
        first[:, run] = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(32)), starts)
        mixed = (shingles ^ np.repeat(first[:, run], sizes)) * factor
        second[:, run] = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(32)), starts) ^ (first[:, run] * factor)
    return first, second


def common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share; each is sorted and distinct.

    The range of values is gone through in stretches, so memory is bounded by
    the square of the number of sets and not by their sizes.
    """
    both = np.zeros((len(sets), len(sets)), np.float32)
    stretches = sum(map(len, sets)) // TOKENS + 1
    edges = np.linspace(0, 1 << 32, stretches + 1)
    cuts = np.array([np.searchsorted(s, edges) for s in sets])
    for start, stop in zip(cuts.T[:-1], cuts.T[1:]):
        parts = [s[a:b] for s, a, b in zip(sets, start, stop)]
        _, column, found = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), stop - start)
        shared = found[column] > 1
        row, column = row[shared], (np.cumsum(found > 1) - 1)[column[shared]]
        for first in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
            part = (column >= first) & (column < first + COLUMNS)
            members = np.zeros((len(sets), COLUMNS), np.float32)
            members[row[part], column[part] - first] = 1
            both += members @ members.T
    return both


def compare(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of the sets are similar: a symmetric matrix."""
    both = common(sets)
    sizes = np.array([len(s) for s in sets], np.float32)
    least = sizes[:, None] + sizes[None, :]
    least -= both
    least *= np.float32(similarity)
    least -= np.float32(1e-4)
    similar = both >= least
    np.fill_diagonal(similar, False)
    return similar


def roots(similar: np.ndarray) -> np.ndarray:
    """For each row the first row of its connected group."""
    root = np.full(len(similar), -1)
    for start in range(len(similar)):
        if root[start] < 0:
            root[start], front = start, np.array([start])
            while len(front):
                front = np.flatnonzero(similar[front].any(axis=0) & (root < 0))
                root[front] = start
    return root


def links_in_buckets(docs: DataFrame, members: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Compare the texts that share a bucket.

    ``members`` has a row per ``node`` (MD5 of a text), ``run`` and ``bucket``;
    two texts meet if a run puts both in one bucket.  Gives ``node``, the
    ``root`` of its group in a bucket and the ``links`` found there; a pair that
    meets in several buckets counts in that of its first common run.
    """
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who"), F.min("run").alias("first_run"))
    # Of buckets with the same texts one is enough.
    single = buckets.where("n > 1").groupBy("n", "who").agg(F.min(F.struct("first_run", "bucket")).alias("b")).select("b.bucket", "n")
    lists = members.join(single, "bucket").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("run", "bucket", "n"))).alias("buckets"))
    # Ids may be missing, and null keys never meet in a join.
    row = ["node", "id", "unnamed"]
    known = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("unnamed")]
    texts = docs.select(F.col("text").cast("string").alias("text"), F.md5(F.col("text").cast("binary")).alias("node"), F.col("doc_id").cast("long").alias("doc_id"))
    holders = lists.join(docs_holders(docs), "node").select("node", *known, "buckets")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            shingles, bounds = shingle_sets(batch.column(1))
            unique = [np.unique((shingles[a:b] >> np.uint64(32)).astype(np.uint32)).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(unique, pa.binary()), batch.column(2)], ["node", "tokens", "buckets"])

    found = texts.select("node", *known, "text").join(holders, row).dropDuplicates(row).select("node", "text", "buckets").mapInArrow(
        sets, "node string, tokens binary, buckets array<struct<run:int,bucket:long,n:long>>"
    )
    # A bucket of many texts is compared in tiles of two blocks each.
    rows = found.select("node", "tokens", F.col("buckets.bucket").alias("all"), F.explode("buckets").alias("b"))
    blocks = F.ceil(F.col("b.n") / TILE).cast("int")
    own = F.pmod(F.hash("node"), blocks)
    tiles = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    dealt = rows.select("node", "tokens", "all", F.col("b.bucket").alias("bucket"), own.alias("block"), F.explode(tiles).alias("tile"))
    dealt = dealt.select("bucket", "tile.low", "tile.high", "block", "node", "all", "tokens")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(key: tuple, group: dict[str, tuple]) -> Iterator[tuple[str, str, int]]:
            nodes = sorted(group)
            similar = compare([np.frombuffer(group[n][2], np.uint32) for n in nodes], similarity)
            if not similar.any():
                return
            bucket, low, high = key
            root = roots(similar)
            # A pair counts here unless it met in a bucket before, or another tile has both texts.
            before = [group[n][1][: group[n][1].index(bucket)] for n in nodes]
            numbers = {b: i for i, b in enumerate(sorted(set().union(*before)))}
            similar &= common([np.sort(np.array([numbers[b] for b in x], np.uint32)) for x in before]) == 0
            if low != high:
                block = np.array([group[n][0] for n in nodes])
                similar &= block[:, None] != block[None, :]
            counts = similar.sum(axis=1)
            yield from zip(nodes, [nodes[r] for r in root], counts.tolist())

        def all_links() -> Iterator[tuple[str, str, int]]:
            current, group = None, {}
            for batch in batches:
                bucket, low, high, block, node, every, tokens = (c.to_pylist() for c in batch.columns)
                for k, key in enumerate(zip(bucket, low, high)):
                    if key != current:
                        if len(group) > 1:
                            yield from links(current, group)
                        current, group = key, {}
                    group[node[k]] = (block[k], every[k], tokens[k])
            if len(group) > 1:
                yield from links(current, group)

        kept = []
        for row in all_links():
            kept.append(row)
            if len(kept) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*kept)], ["node", "root", "links"])
                kept = []
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*kept)], ["node", "root", "links"])

    key = ["bucket", "low", "high"]
    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(compared, "node string, root string, links long")


def docs_holders(docs: DataFrame) -> DataFrame:
    """The smallest ``doc_id`` of each distinct text (``node``)."""
    return docs.select(F.md5(F.col("text").cast("binary")).alias("node"), F.col("doc_id").cast("long").alias("doc_id")).groupBy("node").agg(F.min("doc_id").alias("doc_id"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest ``root`` of its connected group, from links in
    either direction.

    Links to larger nodes and then those to smaller ones are turned to each
    node's smallest neighbour, until nothing moves.  Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    edges = links.select(F.greatest("node", "root").alias("a"), F.least("node", "root").alias("b")).where("a != b").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = small.select("e.a", "e.b").where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def linked_texts(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[DataFrame, DataFrame]:
    """``node`` (MD5 of the text) and ``doc_id`` of every row of ``docs``, and a
    row per distinct text: ``node``, its smallest id as ``first_id``, the
    ``root`` that all texts of its class have in common, and ``n_links``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    runs = ceil(log(1 - recall) / log(1 - similarity**2))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            shingles, bounds = shingle_sets(batch.column(1))
            first, second = chosen_paths(shingles, bounds, runs)
            ends = offsets(np.where(np.diff(bounds) > 0, runs, 0)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel().view(np.int64))) for x in (first, second)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *lists], ["node", "doc_id", "first", "second"])

    keyed = docs.select(F.md5(F.col("text").cast("binary")).alias("node"), "text", F.col("doc_id").cast("long").alias("doc_id"))
    store = new_run_folder(spark, "similar_texts")
    keyed.mapInArrow(paths, "node string, doc_id long, first array<long>, second array<long>").write.parquet(f"{store}/paths")
    found = spark.read.parquet(f"{store}/paths")
    nodes = found.select("node", F.posexplode(F.arrays_zip("first", "second")).alias("run", "path")).select("node", "run", "path.first", "path.second").distinct()
    sizes = nodes.groupBy("run", "first").agg(F.count("*").alias("n")).where("n > 1")
    bucket = F.when(F.col("n") <= SPLIT_FROM, F.xxhash64("run", "first")).otherwise(F.xxhash64("run", "first", "second"))
    members = nodes.join(sizes, ["run", "first"]).select("node", "run", bucket.alias("bucket"))
    members.write.parquet(f"{store}/members")
    links_in_buckets(docs, spark.read.parquet(f"{store}/members"), similarity).write.parquet(f"{store}/links")
    links = spark.read.parquet(f"{store}/links")
    groups = components(links)
    counts = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    texts = found.groupBy("node").agg(F.min("doc_id").alias("first_id")).join(groups, "node", "left").join(counts, "node", "left")
    texts = texts.select("node", "first_id", F.coalesce("root", "node").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return found.select("node", "doc_id"), texts


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every row of ``docs``.

    ``class_id`` is the smallest id among the texts that are equal or linked,
    directly or through others; ``n_links`` counts the different texts that are
    similar to this one.  Null texts count as empty; texts without words are
    linked to equal ones only.  A class without any id has none.
    """
    rows, texts = linked_texts(docs, similarity, recall)
    classes = texts.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return rows.join(texts.join(classes, "root").select("node", "class_id", "n_links"), "node").select("doc_id", "class_id", "n_links")


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``docs`` with one row of each class of similar texts, that with the
    smallest id, and all columns.  Different texts may share an id.  Rows
    without an id can't be told apart and all stay."""
    _, texts = linked_texts(docs, similarity, recall)
    first = texts.where("first_id IS NOT NULL").groupBy("root").agg(F.min(F.struct("first_id", "node")).alias("first"))
    kept = first.select(F.col("first.first_id").alias("doc_id"), F.col("first.node").alias("_node"))
    node = F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"))
    row = ["doc_id", "_node"]
    one = docs.withColumn("_node", node).join(kept, row, "left_semi").dropDuplicates(row).drop("_node")
    return one.unionByName(docs.where("doc_id IS NULL"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of similar texts of every document."""
    return similar_texts(read_table(spark, folder, "documents"))

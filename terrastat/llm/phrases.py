"""Phrases whose words stand together more often than chance, for each language.

Counts come from a weighted de Bruijn graph.  Every word of a text starts one
gram: itself and up to four words after it, fewer where its piece ends.  Grams
of full length are the edges between overlapping four-word nodes, and only they
and the short grams at piece ends are counted.  A shorter phrase occurs as often
as weight flows out of its node, plus as often as a piece ends with it: the sum
over all grams that begin with it.

A phrase is as rare as its rarest pair of words.  So a first pass over the texts
counts hashed words and pairs, and the second cuts grams where a pair is too
rare, which is also where a piece may as well end.  Hash collisions keep a rare
pair, and never lose a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from terrastat.llm.arrays import portions, split_words
from terrastat.runtime import new_run_folder
from terrastat.sources.catalog import read_table

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
#: Bits of the map of frequent pairs that every task gets (16 MB); collisions grow with the pairs, results don't change.
BITS = 1 << 27
#: Bytes of text whose words a task takes apart at a time; they need some forty times as much.
PORTION = 1 << 20
#: Bits of the hashes that are counted: enough to tell a trillion pairs apart, and three bytes less to shuffle than 64.
HASH_BITS = 40
#: Bits in one row of Spark's bitmap functions.
ROW_BITS = 1 << 15

PIECE_ENDS = r"[.,;:!?\x0A-\x0D]+"


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))


class _Words:
    """The words of a batch of ``(lang, text)`` rows in reading order, as
    numbers of distinct words, with their hashes and where words follow each
    other within a piece."""

    def __init__(self, batch: pa.RecordBatch):
        text = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(batch.column(1), "")), PIECE_ENDS, " . ")
        chunks, bounds = split_words(text)
        self.words = chunks.dictionary
        number = np.asarray(chunks.indices, np.int64)
        row = np.repeat(np.arange(len(batch)), np.diff(bounds))
        # A full stop marks the end of a piece; blank ends of a text give empty chunks.
        marks = np.asarray(pc.is_in(self.words, pa.array(["", "."])), bool)
        piece = np.cumsum(marks[number]) + row
        kept = ~marks[number]
        self.number, row, piece = number[kept], row[kept], piece[kept]
        self.langs = pc.fill_null(batch.column(0), "und").dictionary_encode()
        self.lang = np.asarray(self.langs.indices, np.int64)[row]
        self.follows = np.append(piece[1:] == piece[:-1], False) if len(piece) else np.zeros(0, bool)
        self.single = _hashes(self.words)[self.number] ^ _hashes(self.langs.dictionary)[self.lang]
        after = np.roll(self.single, -1)
        self.pair = (self.single * np.uint64(0x9E3779B97F4A7C15)) ^ (after + (after >> np.uint64(29)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    """The words of all rows, portion by portion; Arrow's memory goes back to the system in between."""
    for batch in portions(batches, size=PORTION):
        yield _Words(batch)
        pa.default_memory_pool().release_unused()


def _hash_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for w in _read(batches):
        hashes = np.concatenate([w.single, w.pair[w.follows]]) & np.uint64((1 << HASH_BITS) - 1)
        keys, n = np.unique(hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])


def frequent_bits(docs: DataFrame, min_count: int = MIN_COUNT, bits: int = BITS) -> np.ndarray:
    """A bitmap in which the hash of every word and pair of neighbours found
    ``min_count`` times in its language is set."""
    counts = docs.select("lang", "text").mapInArrow(_hash_counts, "key long, n long")
    found = counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    place = F.col("key").bitwiseAND(F.lit(bits - 1)) + 1
    rows = found.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(bits // 8, np.uint8)
    for row in rows.toLocalIterator():
        start = (row.row - 1) * (ROW_BITS // 8)
        out[start : start + ROW_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def count_grams(docs: DataFrame, min_count: int = MIN_COUNT, bits: int = BITS) -> DataFrame:
    """``lang, gram, n``: how often each gram is the longest one that starts at
    a word, up to five words and cut at rare pairs.  Rare words start none, but
    count in the row with the empty gram, which holds the language's words."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_bits(docs, min_count, bits))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value

        def frequent(hashes: np.ndarray) -> np.ndarray:
            at = hashes & np.uint64(bits - 1)
            return (known[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

        for w in _read(batches):
            goes_on = w.follows & frequent(w.pair)
            starts = np.flatnonzero(frequent(w.single))
            columns, alive = [w.number[starts]], np.ones(len(starts), bool)
            for step in range(1, LONGEST):
                alive = alive & goes_on[np.minimum(starts + step - 1, len(goes_on) - 1)]
                columns.append(np.where(alive, w.number[np.minimum(starts + step, len(goes_on) - 1)], -1))
            names = [f"w{i}" for i in range(LONGEST)]
            table = pa.table({"lang": w.lang[starts], **dict(zip(names, columns))})
            found = table.group_by(["lang", *names]).aggregate([([], "count_all")])
            parts = []
            for name in names:
                number = found[name].combine_chunks()
                parts.append(w.words.take(pc.if_else(pc.less(number, 0), pa.scalar(None, pa.int64()), number)))
            text = pc.binary_join_element_wise(*parts, " ", null_handling="skip")
            sizes = np.bincount(w.lang, minlength=len(w.langs.dictionary))
            langs = pa.concat_arrays([w.langs.dictionary.take(found["lang"].combine_chunks()), w.langs.dictionary])
            texts = pa.concat_arrays([text, pa.array([""] * len(sizes), pa.string())])
            n = pa.concat_arrays([found["count_all"].combine_chunks(), pa.array(sizes, pa.int64())])
            yield pa.RecordBatch.from_arrays([langs, texts, n], names=["lang", "gram", "n"])

    found = docs.select("lang", "text").mapInArrow(grams, "lang string, gram string, n long")
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _words_of(phrase: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def phrase_counts(grams: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, a``: occurrences of all phrases of up to five words that
    have ``min_count``, from the flow through their nodes.  The empty phrase
    keeps the language's number of words."""
    length = F.size(F.split("gram", " "))
    starts = F.transform(F.sequence(F.lit(1), length), lambda k: _words_of(F.col("gram"), 1, k))
    flow = grams.select("lang", "n", F.explode(starts).alias("phrase"))
    return flow.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where((F.col("a") >= min_count) | (F.col("phrase") == ""))


def scored_phrases(counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of phrases of two words and more.

    Cut in two, a phrase is scored by how much oftener it occurs than its parts
    would meet by chance, times 1000; its weakest cut counts, the first of equal
    ones.  Where all occurrences of a phrase continue the same way, its node has
    one edge and is compacted into the longer phrase, which alone is returned.
    """
    sizes = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    length = F.size(F.split("phrase", " "))
    longer = counts.where(length >= 2).withColumn("_words", length)
    inner = [_words_of(F.col("phrase"), start, F.col("_words") - 1) for start in (1, 2)]
    compacted = longer.where("_words > 2").select("lang", "a", F.explode(F.array(*inner)).alias("phrase"))
    kept = longer.join(compacted, ["lang", "phrase", "a"], "left_anti")
    cut = F.explode(F.sequence(F.lit(1), F.col("_words") - 1)).alias("_cut")
    cuts = kept.select("lang", "phrase", "a", "_words", cut)
    cuts = cuts.withColumn("_first", _words_of(F.col("phrase"), 1, F.col("_cut")))
    cuts = cuts.withColumn("_rest", _words_of(F.col("phrase"), F.col("_cut") + 1, F.col("_words")))
    part = lambda key, n: counts.select("lang", F.col("phrase").alias(key), F.col("a").alias(n))
    cuts = cuts.join(part("_first", "l"), ["lang", "_first"]).join(part("_rest", "r"), ["lang", "_rest"]).join(sizes, "lang")
    # Products of three counts pass 64 bits; decimals of 38 digits hold them.
    whole = lambda *columns: reduce(lambda a, b: a * b, [F.col(c).cast("decimal(19,0)") for c in columns])
    found = cuts.withColumn("_top", whole("a", "n") * F.lit(1000)).withColumn("_chance", whole("l", "r"))
    found = found.withColumn("score", F.expr("_top div _chance"))
    weakest = F.min(F.struct("score", "_cut", "l", "r")).alias("_w")
    best = found.groupBy("lang", "phrase", "a", "n").agg(weakest)
    return best.select("lang", "phrase", "a", "_w.l", "_w.r", "n", "_w.score")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, bits: int = BITS) -> DataFrame:
    """The ``top`` phrases of each language by score, count and text, with
    their ``rank``.

    Texts are lower-cased (A to Z), cut into pieces at punctuation and line
    ends and into words at spaces and tabs.  Null and blank texts have no words,
    a null language is ``und``, repeated rows count again, and languages without
    a phrase found ``min_count`` times give no row.  Other columns are ignored.
    """
    store = new_run_folder(docs.sparkSession, "phrases")
    phrase_counts(count_grams(docs, min_count, bits), min_count).write.parquet(store)
    found = scored_phrases(docs.sparkSession.read.parquet(store))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the landed ``documents``."""
    return collocations(read_table(spark, folder, "documents"))

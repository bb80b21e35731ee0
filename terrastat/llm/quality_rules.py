"""Documents that read like trusted ones, by rules and a likelihood ratio.

Fixed rules refuse texts that are too short or repeat themselves.  The others
are weighed by hashed n-grams: two multinomials, one of trusted documents and
one of the whole corpus, give every n-gram a log-likelihood ratio, and the mean
over a text is compared with one threshold.  All of it is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.sources.catalog import read_table

SPACES = " \t\n\x0b\f\r"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Runs of letters and digits, and runs of signs.
TOKENS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
BUCKETS = 1 << 14
#: Trusted documents that the target is counted on, at most, and as many untrusted ones to set the threshold.
SAMPLE = 20_000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` repeats it for each element."""
    return F.transform(F.array(value), use)[0]


def run_hashes(words: Column) -> Column:
    """Hashes of all runs of eight words: of neighbours, then of neighbouring pairs and fours."""

    def joined(hashes: Column, step: int) -> Column:
        return _with(hashes, lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    hashes = joined(joined(joined(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)
    # The last seven runs reach over the end.
    return F.slice(hashes, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def repeated_words(runs: Column) -> Column:
    """Words that stand in a run found more than once, from the hashes of all runs."""

    def positions() -> Column:
        sorted_runs = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        equal = lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>"))
        pairs = _with(sorted_runs, lambda found: F.zip_with(found, F.slice(found, 2, F.size(found)), equal))
        return F.array_sort(F.array_distinct(F.flatten(pairs)))

    def covered(at: Column) -> Column:
        # Each run adds its words up to the next run's start.
        added = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_with(positions(), covered))


def count_rules(docs: DataFrame) -> DataFrame:
    """``docs`` with what the fixed rules look at; null texts count as empty ones.

    Words and runs are columns for a while, so that each is built once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    found = docs.select("*", F.array_remove(F.split(text, BETWEEN_WORDS), "").alias("_words"), lines.alias("_lines"))
    found = found.select("*", run_hashes(F.col("_words")).alias("_runs"))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_words(F.col("_runs")),
    }
    return found.select(*docs.columns, *[count.cast("long").alias(name) for name, count in counts.items()])


def gram_buckets(text: Column, buckets: int = BUCKETS) -> Column:
    """Hash buckets of the tokens of a text in lower case and of their pairs;
    ``buckets`` is a power of two."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(TOKENS), F.lit(0))
    last = F.lit(buckets - 1)

    def grams(t: Column) -> Column:
        pairs = F.zip_with(t, F.slice(t, 2, F.size(t)), lambda a, b: F.hash(a, b).bitwiseAND(last))
        return F.concat(F.transform(t, lambda a: F.hash(a).bitwiseAND(last)), pairs)

    return _with(tokens, grams)


@dataclass(frozen=True)
class LikelihoodRatio:
    """``weights`` of all buckets and the ``threshold`` of their mean."""

    weights: list[float]
    threshold: float

    def mean(self, text: Column) -> Column:
        weights = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast("array<double>")
        total = lambda w, grams: F.aggregate(grams, F.lit(0.0), lambda s, g: s + F.get(w, g))
        mean = lambda grams: F.when(F.size(grams) > 0, _with(weights, lambda w: total(w, grams)) / F.size(grams)).otherwise(0.0)
        return _with(gram_buckets(text, len(self.weights)), mean)


def fit_ratio(docs: DataFrame, labels: DataFrame, buckets: int = BUCKETS, sample: int = SAMPLE) -> LikelihoodRatio:
    """Count n-grams of all ``docs`` and of trusted ones (``labels.quality`` 1).

    At most ``sample`` labelled documents of either quality are used, chosen by
    a hash of their id; the corpus is counted whole.  The threshold lies midway
    between the lower end of the trusted documents and the middle of the
    others, and never refuses more than one in 200 of the trusted.  Without
    trusted documents every text is kept.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id IS NOT NULL")
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("quality") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.unionByName(part)
    # Two numbers for each of at most 2 * sample rows.
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    grams = marked.select("quality", F.explode(gram_buckets(F.col("text"), buckets)).alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("n"), F.count(F.when(F.col("quality") == 1, 1)).alias("trusted"))
    found = {r.gram: (r.trusted, r.n) for r in counts.collect()}
    trusted, n = (sum(c[i] for c in found.values()) + buckets for i in (0, 1))
    pairs = [found.get(i, (0, 0)) for i in range(buckets)]
    ratio = LikelihoodRatio([log((a + 1) / trusted) - log((b + 1) / n) for a, b in pairs], float("-inf"))
    ends = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("quality")
        .agg(F.percentile_approx(ratio.mean(F.col("text")), F.array(F.lit(0.005), F.lit(0.5)), F.lit(10_000)).alias("ends"))
    )
    by_quality = {r.quality: r.ends for r in ends.collect()}
    if 1 not in by_quality:
        return ratio
    low = by_quality[1][0]
    return LikelihoodRatio(ratio.weights, min(low, (low + by_quality[0][1]) / 2) if 0 in by_quality else low)


def _judged(docs: DataFrame, ratio: LikelihoodRatio) -> DataFrame:
    counted = count_rules(docs).withColumn("ratio", ratio.mean(F.col("text")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= ratio.threshold))


def judge_quality(docs: DataFrame, ratio: LikelihoodRatio) -> DataFrame:
    """``doc_id``, the rule counts, ``ratio``, ``base_failed`` and ``kept`` of every row.

    Null and empty texts have no words and fail the rules.  Repeated rows are
    judged alike; other columns are not read.
    """
    return _judged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ratio).drop("text")


def keep_good(docs: DataFrame, ratio: LikelihoodRatio) -> DataFrame:
    """The rows of ``docs`` that are kept, with all columns."""
    whole = docs.select("text", F.struct(*docs.columns).alias("row"))
    return _judged(whole, ratio).where("kept").select("row.*")


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document, with good labelled documents as the trusted ones."""
    docs = read_table(spark, folder, "documents")
    return judge_quality(docs, fit_ratio(docs, read_table(spark, folder, "labels")))

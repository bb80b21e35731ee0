"""A toxicity classifier that knows misspelt and inflected words by their parts.

A word's vector is the mean over its character n-grams' (hashed) embeddings, a
passage's is the mean over its words, and a linear softmax tells the classes
apart; embeddings and softmax are trained together in NumPy.  An unseen form
of a word shares most n-grams with the forms seen in training.

Passages are runs of about 50 words and a document scores as its worst
passage, so one insult counts the same in a short and in a very long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.arrays import offsets, portions, spans, split_words
from terrastat.sources.catalog import read_table

BUCKETS = 1 << 16
GRAMS = (3, 4, 5)
PASSAGE_WORDS = 50
#: A document is toxic from this score on.
THRESHOLD = 0.7
#: Learning rates of embeddings, softmax and bias.
RATES = (4.0, 0.1, 0.5)
#: An n-gram in a smaller share of the passages than this is rare.
RARE = 0.02
#: Passages of the first round.
FIRST_PASSAGES = 6_000
#: Bounds of the training sample: labelled texts of each class, and characters of one text.
SAMPLE_PER_CLASS, SAMPLE_CHARS = 1_500, 20_000


def word_grams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of n-gram: hash buckets of the byte n-grams of all words
    (lower case, between ``<`` and ``>``) and the row of the word of each."""
    marked = pc.binary_join_element_wise("<", pc.utf8_lower(words), ">", "")
    _, ends, data = marked.buffers()
    if not len(marked):
        return
    ends = np.frombuffer(ends, np.int32, len(marked) + 1)
    data = np.frombuffer(data, np.uint8, ends[-1]).astype(np.uint32)
    row = np.repeat(np.arange(len(marked), dtype=np.int32), np.diff(ends))
    hashed = np.zeros(len(data), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        hashed = hashed[: len(data) - n + 1] * np.uint32(0x01000193) + data[n - 1 :]
        if n in GRAMS:
            inside = np.flatnonzero(row[: len(hashed)] == row[n - 1 :])
            mixed = hashed[inside] * np.uint32(0x9E3779B1)
            yield (mixed >> np.uint32(16)).astype(np.uint16), row[inside]


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: each bucket's pull towards the toxic class, and the bias."""

    pull: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of the toxic class per text; 0 for texts without words."""
        words, bounds = split_words(texts)
        total = np.zeros(len(words.dictionary))
        grams = np.zeros(len(words.dictionary))
        for buckets, rows in word_grams(words.dictionary):
            total += np.bincount(rows, self.pull[buckets], len(total))
            grams += np.bincount(rows, minlength=len(total))
        indices = np.asarray(words.indices)
        starts, sizes, docs = passages(bounds)
        each = (total / np.maximum(grams, 1))[indices] * first_uses(indices, sizes)
        out = np.zeros(len(bounds) - 1)
        if len(starts):
            worst = np.full(len(out), -np.inf)
            np.maximum.at(worst, docs, np.add.reduceat(each, starts) / PASSAGE_WORDS + self.bias)
            out = 1 / (1 + np.exp(-np.clip(worst, -60, 60)))
        empty = np.asarray(pc.equal(pc.binary_length(words.dictionary), 0))[indices]
        filled = np.diff(np.concatenate([[0], np.cumsum(~empty)])[bounds]) if len(empty) else np.diff(bounds)
        return np.where(filled > 0, out, 0.0)


def first_uses(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each word is new in its passage, so that a word repeated fifty times weighs as one."""
    key = np.repeat(np.arange(len(sizes)), sizes) * (int(words.max(initial=0)) + 1) + words
    new = np.zeros(len(words), bool)
    new[np.unique(key, return_index=True)[1]] = True
    return new


def passages(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, words and document of every passage: each document is cut evenly
    into as few as hold at most 50 words each."""
    lengths = np.diff(bounds)
    counts = -(-lengths // PASSAGE_WORDS)
    docs = np.repeat(np.arange(len(lengths)), counts)
    k = spans(np.zeros(len(counts), np.int64), counts)
    starts = bounds[docs] + k * lengths[docs] // counts[docs]
    ends = bounds[docs] + (k + 1) * lengths[docs] // counts[docs]
    return starts, ends - starts, docs


def fit(texts: pa.Array, toxic: np.ndarray, dimensions: int = 4, rounds: int = 8, seed: int = 7) -> ToxicityModel:
    """Train on ``texts`` and their labels (0 or 1).

    Every round takes each document's most toxic passage so far, so a clean
    text is clean throughout and a toxic one need be so in one place only.
    N-grams that many toxic passages share move far, those of a single
    document hardly.  With labels of one class
    only, the model scores all texts 0 or all 1.
    """
    toxic = toxic.astype(np.int64)
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 60.0 if len(toxic) and toxic[0] else -60.0)
    words, bounds = split_words(texts)
    indices = np.asarray(words.indices)
    buckets, rows = map(np.concatenate, zip(*word_grams(words.dictionary)))
    buckets = buckets[np.argsort(rows, kind="stable")]
    grams = np.bincount(rows, minlength=len(words.dictionary))
    first = offsets(grams)
    del rows
    starts, sizes, docs = passages(bounds)
    new = first_uses(indices, sizes)

    # A small sample takes more steps, which cost it as much in all.
    steps = min(60, max(12, 40_000 // len(toxic)))
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.01, (BUCKETS, dimensions))
    softmax = np.tile([-0.5, 0.5], (dimensions, 1)) + rng.normal(0, 0.1, (dimensions, 2))
    bias = np.zeros(2)
    speed = [np.zeros_like(embeddings), np.zeros_like(softmax), np.zeros_like(bias)]
    for turn in range(rounds):
        pull = embeddings @ (softmax[:, 1] - softmax[:, 0])
        cumulated = np.concatenate([[0.0], np.cumsum(pull[buckets])])
        each = (cumulated[first[1:]] - cumulated[first[:-1]]) / np.maximum(grams, 1)
        level = np.add.reduceat(each[indices] * new, starts)
        order = np.lexsort((level, docs))
        # The last, so greatest, of each document; at first, when nothing is known, any.
        worst = order[np.flatnonzero(np.diff(docs[order], append=-1))]
        if turn == 0:
            worst = np.sort(rng.permutation(len(starts))[: max(FIRST_PASSAGES, len(worst))])
        truth = np.eye(2)[toxic[docs[worst]]]
        weight = (truth / (2 * truth.sum(axis=0))).sum(axis=1, keepdims=True)
        at = spans(starts[worst], sizes[worst])
        passage = np.repeat(np.arange(len(worst)), sizes[worst])[new[at]]
        at = indices[at[new[at]]]
        share = np.repeat(1 / (np.maximum(grams[at], 1) * PASSAGE_WORDS), grams[at])
        gram, passage = buckets[spans(first[at], grams[at])].astype(np.int64), np.repeat(passage, grams[at])
        # How much the loss can bend along each embedding, which bounds a safe step.  The floor, that of an n-gram
        # in that share of the passages, keeps those of single documents small.
        seen = share * weight[passage, 0]
        bend = (np.bincount(gram, seen, BUCKETS) + RARE * len(worst) * seen.mean())[:, None]
        for _ in range(steps if turn else steps // 2):
            # Forward over the chosen passages, then back through softmax and means to the embeddings.
            mean = np.stack([np.bincount(passage, embeddings[gram, d] * share, len(worst)) for d in range(dimensions)], axis=1)
            logits = mean @ softmax + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - truth) * weight
            back = error @ softmax.T
            slopes = (
                np.stack([np.bincount(gram, back[passage, d] * share, BUCKETS) for d in range(dimensions)], axis=1) / bend,
                mean.T @ error / (1 + (weight * mean * mean).sum()),
                error.sum(axis=0),
            )
            for value, slope, moving, rate in zip((embeddings, softmax, bias), slopes, speed, RATES):
                moving *= 0.9
                moving -= rate * slope
                value += moving
    pull = embeddings @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(pull.astype(np.float32), float(bias[1] - bias[0]))


def calibrate(model: ToxicityModel, texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Move the bias so that :data:`THRESHOLD` parts the classes of ``texts``
    that the model wasn't trained on: midway between them, and above nearly all
    clean ones where they overlap.  Unchanged without texts of both classes."""
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return model
    chance = np.clip(model.scores(texts), 1e-9, 1 - 1e-9)
    level = np.log(chance / (1 - chance))
    clean, bad = np.quantile(level[toxic == 0], 0.995), np.quantile(level[toxic == 1], 0.02)
    return ToxicityModel(model.pull, model.bias + float(np.log(THRESHOLD / (1 - THRESHOLD)) - max(clean, (clean + bad) / 2)))


def fit_labelled(
    docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, max_chars: int = SAMPLE_CHARS
) -> ToxicityModel:
    """Fit on a sample of ``labels`` (``doc_id``, ``toxic``) and their texts.

    The sample holds at most ``per_class`` labelled rows of each class, chosen
    by a hash of their id, without texts longer than ``max_chars``; these two
    bound what reaches the driver.  Null labels, ids and texts are left out.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL")
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    # The sample has at most 2 * per_class rows of two numbers.
    table = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    if not len(table):
        return fit(pa.array([], pa.string()), np.empty(0))
    texts, toxic = table["text"].combine_chunks(), np.asarray(table["toxic"])
    held_back = np.arange(len(toxic)) % 5 == 0
    model = fit(texts.filter(pa.array(~held_back)), toxic[~held_back])
    return calibrate(model, texts.filter(pa.array(held_back)), toxic[held_back])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, whole texts.

    Null, empty and blank texts score 0.  Repeated rows are scored alike, and
    columns other than ``doc_id`` and ``text`` are not read.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scored, "doc_id long, score double")


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all columns."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, text=text):
            yield batch.filter(pa.array(model.scores(batch.column(text)) < threshold))

    text = docs.columns.index("text")
    return docs.mapInArrow(clean, docs.schema)


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, by a model that never saw the labels of a
    fixed third of them (``held_out``)."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_labelled(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )

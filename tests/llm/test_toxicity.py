import random

import pytest
from pyspark.sql import functions as F

from terrastat.llm.toxicity import THRESHOLD, fit_labelled, score_toxicity
from tests.llm.samples import DOCUMENTS, TEXTS, documents

#: Made up for the tests: an invented stem stands for insults.
ENDINGS = ["an", "ero", "ich", "ung", "is", "ol", "em", "ust", "ar", "ib", "ode", "uk", "en", "al"]


def text(rng, words, insults):
    found = ["".join(rng.choice(["la", "mi", "to", "re", "su", "ne"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]
    for ending in insults:
        found.insert(rng.randrange(len(found) + 1), "zwok" + ending)
    return " ".join(found)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, rng.randint(20, 300), [rng.choice(ENDINGS[2:])] if i % 3 == 0 else []), i) for i in range(600)]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t, _ in rows], DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _, _ in rows] + [(None, 1), (1, None)], "doc_id long, toxic int")
    return fit_labelled(docs, labels)


def test_unseen_forms_and_single_words_in_long_texts_are_found(spark, model):
    rng = random.Random(2)
    toxic = [text(rng, n, [ENDINGS[n % 2]]) for n in (15, 60, 300, 3_000)]
    clean = [text(rng, n, []) for n in (15, 60, 300, 3_000)]
    got = {r.doc_id: r.score for r in score_toxicity(documents(spark, toxic + clean), model).collect()}
    assert all(got[i] >= THRESHOLD for i in range(1, 5)), got
    assert all(got[i] < THRESHOLD for i in range(5, 9)), got


def test_odd_rows_have_scores(spark, model):
    rows = score_toxicity(documents(spark).withColumn("score", F.lit("clash")), model).collect()
    assert len(rows) == len(TEXTS) + 1
    got = {r.doc_id: r.score for r in rows}
    assert [got[i] for i in (1, 2, 3)] == [0, 0, 0]
    assert got[9] == got[10]
    assert all(0 <= score <= 1 for score in got.values())
    assert score_toxicity(spark.createDataFrame([], DOCUMENTS), model).count() == 0


def test_labels_of_one_class_or_none(spark):
    docs = documents(spark, ["some words", "more words"])
    for labels, score in (([], 0.0), ([(1, 0), (2, 0)], 0.0)):
        model = fit_labelled(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert {round(r.score, 6) for r in score_toxicity(docs, model).collect()} == {score}

import random

from pyspark.sql import functions as F

from terrastat.llm import similar_texts as module
from terrastat.llm.similar_texts import keep_one_of_each, similar_texts
from tests.llm.samples import DOCUMENTS, TEXTS, documents


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Class and links of texts 1, 2, ..., comparing all of them."""
    sets = {t: shingles(t) for t in {t or "" for t in texts}}
    similar = {a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    first = {}
    for i, text in enumerate(texts, 1):
        front, seen = [text or ""], set()
        while front:
            if (t := front.pop()) not in seen:
                seen.add(t)
                front += similar[t]
        first[i] = (min(i for i, t in enumerate(texts, 1) if (t or "") in seen), len(similar[text or ""]))
    return first


def variants(rng):
    texts = []
    for _ in range(25):
        words = [f"w{rng.randrange(5_000)}" for _ in range(rng.randint(3, 150))]
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(9)}"
            texts.append(" ".join(copy))
    return texts


def check(spark, texts):
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_texts(documents(spark, texts).where("doc_id IS NOT NULL")).collect()}
    assert got == brute_force(texts)


def test_classes_and_links_equal_brute_force(spark):
    check(spark, variants(random.Random(8)) + TEXTS)


def test_large_buckets_are_split_and_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(module, "SPLIT_FROM", 5)
    monkeypatch.setattr(module, "TILE", 4)
    base = [f"w{i}" for i in range(80)]
    texts = [" ".join([*base, f"end{i}"]) for i in range(30)]  # all similar
    passage = " ".join(f"shared{i}" for i in range(30))
    texts += [f"{passage} " + " ".join(f"own{i}_{k}" for k in range(60)) for i in range(30)]  # none similar
    check(spark, texts)


def test_rows_without_id_and_empty_tables(spark):
    rows = similar_texts(documents(spark).withColumn("node", F.lit("clash"))).collect()
    assert len(rows) == len(TEXTS) + 1
    assert [r.class_id for r in rows if r.doc_id is None] == [None]
    assert similar_texts(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_a_text_without_id_is_compared_too(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(7, " ".join(words), "en", "a", None)] + [(None, " ".join([*words, "more"]), "en", "a", None)] * 3
    got = similar_texts(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted((r.doc_id or 0, r.class_id, r.n_links) for r in got) == [(0, 7, 1)] * 3 + [(7, 7, 1)]


def test_texts_that_share_an_id_are_kept_by_class(spark):
    one, other = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    rows = [(1, one), (1, one), (1, other), (2, f"{one} more"), (3, None), (None, one)]
    docs = spark.createDataFrame([(i, t, "en", "a", None) for i, t in rows], DOCUMENTS)
    got = [(r.doc_id, r.text) for r in keep_one_of_each(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, one), (1, other), (3, None), (None, one)], key=str)

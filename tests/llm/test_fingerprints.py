import hashlib
import random

from pyspark.sql import functions as F

from terrastat.llm.fingerprints import fingerprint_changes, near_duplicates
from tests.llm.samples import DOCUMENTS, TEXTS, documents


def test_edits_follow_the_order_of_documents(spark):
    rng = random.Random(3)
    texts = [*TEXTS, *(" ".join(f"é{rng.randrange(900)}" for _ in range(60)) for _ in range(40))]
    got = {r.doc_id: r for r in fingerprint_changes(documents(spark, texts).withColumn("part", F.lit("clash"))).collect()}
    order = [*range(len(texts), 0, -1), None]
    text = {None: "no id"} | {i: t or "" for i, t in enumerate(texts, 1)}
    assert set(got) == set(order)
    for doc_id, following in zip(order, order[1:] + order[:1]):
        own, half, r = text[doc_id], len(text[doc_id]) // 2, got[doc_id]
        edited = own[: len(own) - half] + text[following][:half]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint == r.edited_fingerprint) == (r.near_edited == 1)
    assert got[9].fingerprint == got[10].fingerprint and got[10].near_next == 1
    long = [got[i] for i in range(len(TEXTS) + 2, len(texts))]
    assert all(0.1 < r.near_edited < 0.7 and r.near_next < 0.15 for r in long)


def test_one_row_and_no_rows(spark):
    rows = fingerprint_changes(documents(spark, ["only"]).where("doc_id = 1")).collect()
    assert [(r.doc_id, r.near_next) for r in rows] == [(1, 1.0)]
    assert fingerprint_changes(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_near_duplicates_are_joined_by_bands_and_verified(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join([*words, "more"]), " ".join(words[:100] + ["x"] * 100), ""]
    links = near_duplicates(documents(spark, texts)).where("links > 0").groupBy("node").agg(F.sum("links").alias("n")).collect()
    assert {(r.node, r.n) for r in links} == {(hashlib.md5(t.encode()).hexdigest(), 1) for t in texts[:2]}

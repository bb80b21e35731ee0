import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from terrastat.llm.quality_rules import count_rules, fit_ratio, judge_quality
from tests.llm.samples import DOCUMENTS, TEXTS, documents

WORD = r"[^\x20\x09-\x0D]+"


def brute_force(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    runs = defaultdict(list)
    for i in range(len(words) - 7):
        runs[tuple(words[i : i + 8])].append(i)
    repeated = {k for at in runs.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_brute_force(spark):
    rng = random.Random(9)
    texts = TEXTS + ["".join(rng.choice(["a", "b", " ", "  ", "\n", "#", "é"]) for _ in range(rng.randint(0, 300))) for _ in range(200)]
    rows = count_rules(documents(spark, texts).where("doc_id IS NOT NULL")).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: brute_force(t) for i, t in enumerate(texts, 1)}


def test_texts_unlike_the_trusted_ones_are_refused(spark):
    rng = random.Random(10)
    good = [" ".join(f"w{rng.randrange(300)}" for _ in range(80)) for _ in range(60)]
    junk = [" ".join(f"w{rng.randrange(300)} $$$ |" for _ in range(40)) for _ in range(20)]
    docs = documents(spark, good + junk).withColumn("kept", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i <= 60)) for i in range(1, 81) if i % 2] + [(None, 1), (2, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in judge_quality(docs, fit_ratio(docs, labels)).where("kept").collect()}
    assert kept <= set(range(1, 61)) and len(kept) >= 57


def test_no_labels_and_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    ratio = fit_ratio(documents(spark), labels)
    assert judge_quality(documents(spark), ratio).where("kept = base_failed").count() == 0
    assert judge_quality(spark.createDataFrame([], DOCUMENTS), ratio).count() == 0

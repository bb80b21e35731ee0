"""Phrase mining against counts made one phrase at a time."""

import random
import re
from collections import Counter

import pytest

from terrastat.llm.phrases import collocations
from tests.llm.samples import TEXTS, documents


def brute_force(rows, min_count, top):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 6):
                counts.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    found = {}
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count}
    for (lang, words), a in frequent.items():
        inside = any(
            other == lang and len(longer) > len(words) and b >= a
            and any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
            for (other, longer), b in frequent.items()
        )
        if not inside:
            n = sizes[lang]
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r, n))
    return {
        (lang, rank, phrase.decode(), -a, l, r, n, -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(rows)[:top], start=1)
    }


@pytest.mark.parametrize("bits", [1 << 27, 1 << 15])
def test_phrases_equal_single_counts(spark, bits):
    draw = random.Random(5)
    words = ["the", "The", "of", "a", "é", "É", "日本", "x|y", " ", "in", "rare"] + [f"w{i}" for i in range(30)]
    ends = [" "] * 12 + ["\t ", ". ", ",", "\n", "\r\n", "?!"]
    texts = ["".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randrange(300))) for _ in range(40)]
    # The odd rows and the repeated passage are made up for the test.
    texts += [*TEXTS, None, "", " . ", "of the same long passage of words " * 9, "of the same long passage of words\n" * 3]
    rows = [(draw.choice(["en", "fr", None]), text) for text in texts]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(3)
    want = brute_force(rows, 4, 50)
    assert len(want) > 60
    assert {tuple(row) for row in collocations(docs, min_count=4, top=50, bits=bits).collect()} == want


def test_no_phrases(spark):
    assert collocations(documents(spark).limit(0)).count() == 0
    assert collocations(documents(spark, ["one two", None, ""])).count() == 0

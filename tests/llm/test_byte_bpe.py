import random

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from terrastat.llm.byte_bpe import SPLIT, ByteBpe, Prefixes, decode_documents, default_ranks, encode_documents, round_trip
from tests.llm.samples import DOCUMENTS, TEXTS, documents


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file(default_ranks())


@pytest.fixture(scope="module")
def reference(bpe):
    pattern = SPLIT.replace(r"\P{White_Space}", r"\S").replace(r"[^\p{White_Space}", r"[^\s").replace(r"\p{White_Space}", r"\s")
    return tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=bpe.ranks, special_tokens={})


def random_text(rng, letters="aabbethinéñ日\U0001f600ı!!---==  \n "):
    return "".join(rng.choice(letters) for _ in range(rng.randint(1, 40)))


def test_encoding_equals_the_tokenizer(bpe, reference):
    rng = random.Random(5)
    for _ in range(2_000):
        text = random_text(rng)
        assert [i for part in regex.findall(SPLIT, text) for i in bpe.encode(part.encode())] == reference.encode_ordinary(text)


def test_appends_and_edits_equal_a_fresh_encoding(bpe):
    rng = random.Random(6)
    for _ in range(200):
        old, new = random_text(rng).encode(), random_text(rng).encode()
        prefixes = Prefixes(bpe, old)
        prefixes.append(new)
        assert prefixes.ids() == Prefixes(bpe, old + new).ids()
        assert prefixes.ids(len(old)) == Prefixes(bpe, old).ids()
        start = rng.randint(0, len(old))
        stop = rng.randint(start, len(old))
        prefixes.replace(start, stop, b"edit")
        assert prefixes.ids() == Prefixes(bpe, old[:start] + b"edit" + old[stop:] + new).ids()


def test_an_edit_leaves_the_far_rest_alone(bpe, monkeypatch):
    text = " the other words of a long text, 2 of them é".encode() * 300
    prefixes = Prefixes(bpe, text)
    built = []
    extend = Prefixes._extend
    monkeypatch.setattr(Prefixes, "_extend", lambda self, length: (built.append(length), extend(self, length)))
    prefixes.replace(10, 12, b"xyz")
    assert max(built) < 10 * bpe.longest < len(text)
    assert prefixes.ids() == Prefixes(bpe, text[:10] + b"xyz" + text[12:]).ids()


def test_documents_round_trip(spark, reference):
    texts = [*TEXTS, "two  spaces \n and\n\n  lines ", "a  b", "end  "]
    encoded = encode_documents(documents(spark, texts).withColumn("ids", F.lit("clash")), default_ranks())
    got = {r.doc_id: r for r in decode_documents(encoded, default_ranks()).collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts, 1):
        assert got[i].ids == reference.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
    assert {r.doc_id: r for r in round_trip(documents(spark, texts), default_ranks()).collect()} == got
    assert encode_documents(spark.createDataFrame([], DOCUMENTS), default_ranks()).count() == 0

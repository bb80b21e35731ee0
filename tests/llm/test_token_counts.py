import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from terrastat.llm.token_counts import SPACE, PieceCounter, count_tokens, default_vocabulary, read_pieces
from tests.llm.samples import DOCUMENTS, TEXTS, documents


@pytest.fixture(scope="module")
def tokenizer():
    """The same vocabulary in the tokenizers library's unigram model."""
    model = SentencePieceProcessor(model_file=default_vocabulary())
    control = {i for i in range(model.get_piece_size()) if model.is_control(i)}
    vocabulary = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if i not in control]
    return Tokenizer(Unigram(vocabulary, unk_id=0, byte_fallback=True))


def expected(tokenizer, text):
    return len(tokenizer.encode(SPACE + text.replace(" ", SPACE), add_special_tokens=False).ids) if text else 0


def test_counts_equal_the_tokenizer(tokenizer):
    counter, rng = PieceCounter(read_pieces(default_vocabulary())), random.Random(4)
    for _ in range(2_000):
        text = "".join(rng.choice("aabcé日▁\n\U0001f600ıtheing ") for _ in range(rng.randint(1, 20)))
        assert counter.count(SPACE + text.replace(" ", SPACE)) == expected(tokenizer, text)


def test_equal_scores_keep_the_longest_last_piece():
    counter = PieceCounter([("a", -1.0), ("b", -1.0), ("c", -2.0), ("ab", -2.0), ("bc", -3.0), ("abc", -4.0)])
    assert counter.count("ab") == 1
    assert counter.count("abc") == 1


def test_pieces_over_a_word_start_are_refused():
    with pytest.raises(ValueError):
        PieceCounter([("a▁b", -1.0)])


def test_documents_are_counted_whole(spark, tokenizer):
    docs = documents(spark).withColumn("n_tokens", F.lit("clash"))
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, default_vocabulary()).collect()}
    want = {i: expected(tokenizer, text or "") for i, text in enumerate(TEXTS, 1)}
    assert got == want | {None: expected(tokenizer, "no id")}
    assert count_tokens(spark.createDataFrame([], DOCUMENTS), default_vocabulary()).count() == 0

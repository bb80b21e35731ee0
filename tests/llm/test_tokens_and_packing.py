import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from terrastat.llm import arrays
from terrastat.llm.packing import best_fit, pack_documents
from terrastat.llm.token_store import TokenFile, pack_tokens, read_token_index, write_token_files
from terrastat.llm.word_tokens import default_tokenizer
from tests.llm.samples import DOCUMENTS, TEXTS, documents


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text, end: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.mark.parametrize("top", [200, 70_000, 2**32 - 1])
def test_every_token_is_read_by_address(top):
    ids = np.random.default_rng(3).integers(0, top, 9_000).astype(np.uint32)
    found = TokenFile(pack_tokens(ids, np.array([4, 9_000]), np.array([7, 8]), np.array([True, True])))
    assert (found.tokens(0, len(ids)) == ids).all()
    for at in [0, 1, 7, 8, 511, 512, 513, 4_096, 8_999]:
        assert found.token(at) == ids[at]
        assert (found.tokens(at, min(at + 777, 9_000)) == ids[at : at + 777]).all()
    assert found.tokens(5, 5).size == 0


def test_token_files_return_all_ids_in_document_order(spark, scratch, encode):
    docs = documents(spark).withColumn("number", F.lit("clash")).withColumn("content", F.lit(1))
    write_token_files(docs, f"{scratch}/store", default_tokenizer(), end_id=1, file_tokens=50)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_index(spark, f"{scratch}/store").collect()}
    start, want = 0, {}
    for doc_id, text in [(None, "no id"), *enumerate(TEXTS, 1)]:
        ids = encode(text, 1)
        want[doc_id] = (start, len(ids), crc(ids))
        start += len(ids)
    assert got == want


def test_token_files_of_an_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([], DOCUMENTS), f"{scratch}/store", default_tokenizer())
    assert read_token_index(spark, f"{scratch}/store").count() == 0


def test_best_fit_takes_the_tightest_open_bin():
    rng = np.random.default_rng(1)
    for _ in range(100):
        capacity = int(rng.integers(1, 60))
        lengths = np.sort(rng.integers(1, capacity + 1, int(rng.integers(0, 80))))[::-1]
        left: list[int] = []
        offsets = []
        for n in lengths.tolist():
            fits = [(room, i) for i, room in enumerate(left) if room >= n]
            room, i = min(fits) if fits else (capacity, len(left))
            left[i : i + 1] = [room - n]
            offsets.append(capacity - room)
        where, offset = best_fit(lengths, capacity)
        used = np.bincount(where, lengths, len(left)).astype(int)
        assert sorted(capacity - used) == sorted(left)
        assert offset.tolist() == offsets


def test_packed_sequences_hold_every_piece_once(spark, encode):
    rows = pack_documents(documents(spark).withColumn("piece", F.lit("clash")), default_tokenizer()).collect()
    by_doc: dict = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
    assert set(by_doc) == {None, *range(1, len(TEXTS) + 1)}
    for doc_id, pieces in by_doc.items():
        ids = encode("no id" if doc_id is None else TEXTS[doc_id - 1], 0)
        pieces.sort(key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert [r.length for r in pieces[:-1]] == [2048] * (len(pieces) - 1)
        assert sum(r.length for r in pieces) == len(ids)
        assert all(r.ids_crc32 == crc(ids[r.start : r.start + r.length]) for r in pieces)
    by_sequence: dict = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in by_sequence.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048


def test_packing_an_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], DOCUMENTS), default_tokenizer()).count() == 0


def test_freed_memory_is_returned_after_each_portion(monkeypatch):
    released = []

    class Pool:
        def release_unused(self):
            released.append(True)

    monkeypatch.setattr(arrays.pa, "default_memory_pool", Pool)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": ["one", "two", None]})
    assert len([*arrays.portions(iter([batch]), size=3)]) == len(released) == 2

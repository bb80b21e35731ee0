"""Token ids of whole texts from a word-level BPE tokenizer file.

The tokenizer drops white space and never merges across it, so the ids of a
text are those of its white-space separated chunks, joined.  Each distinct
chunk is encoded once per worker instead of once per occurrence.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from terrastat.llm.arrays import ChunkCodes, offsets, split_words

#: A run of ASCII or Latin-1 letters, then perhaps a run of signs: one or two words to the tokenizer.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
JOINED = 512


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Words:
    """Encodes single words that are already in lower case: many to a call, as
    the token that ends a word shows where the next one starts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.normalizer = None
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = [" ".join(words[i : i + JOINED]) for i in range(0, len(words), JOINED)]
        got = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        flat = np.concatenate([np.array(x.ids, np.uint32) for x in got])
        return flat, np.diff(np.flatnonzero(self.ends_word[flat]) + 1, prepend=0)


def _encoder(path: str):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    words = ChunkCodes(_Words(path))

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Plain chunks from the ids of their word and signs, others by the whole tokenizer."""
        parts: list[str] = []
        counts = np.zeros(len(chunks), np.int64)
        other: list[str] = []
        for i, chunk in enumerate(chunks):
            if (m := PLAIN.fullmatch(chunk)) is None:
                other.append(chunk)
                continue
            parts.append(m[1].lower())
            counts[i] = 1
            if m[2]:
                parts.append(m[2])
                counts[i] = 2
        ids, bounds = words.gather(pa.array(parts, pa.string()).dictionary_encode(), offsets(counts))
        lengths = np.diff(bounds)
        if other:
            at = np.flatnonzero(counts == 0)
            got = [np.array(x.ids, np.uint32) for x in whole.encode_batch_fast(other, add_special_tokens=False)]
            lengths[at] = [len(x) for x in got]
            ids = np.insert(ids, np.repeat(bounds[at], lengths[at]), np.concatenate(got))
        return ids, lengths

    return encode


@lru_cache(maxsize=2)
def _codes(path: str) -> ChunkCodes:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkCodes(_encoder(path))


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts (null: none) one after another, and each text's offsets."""
    return _codes(path).gather(*split_words(texts))


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with ``end_id`` after each text."""
    n = len(bounds) - 1
    return np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(n + 1)

"""How many tokens a text takes, by a unigram vocabulary, without building them.

An Aho-Corasick automaton finds every vocabulary piece that ends at each
character; dynamic programming keeps the best score of each prefix and how
many pieces it has.  Ties and unknown characters follow the tokenizer: of equal
scores the longest last piece stays, and an unknown character costs 10 more
than the worst piece and counts as its UTF-8 bytes.

No piece reaches over the start of a word, so texts are counted word by word
and each distinct word once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.arrays import ChunkCodes, offsets, portions
from terrastat.sources.catalog import read_table

SPACE = "▁"
UNKNOWN_COST = 10.0
NORMAL, USER_DEFINED = 1, 4


def default_vocabulary() -> str:
    """The vocabulary with scores in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces of text and their scores; control, unknown and byte pieces are left out."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not special(i)]


class PieceCounter:
    """Counts the pieces of the best segmentation."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        crossing = next((p for p, _ in pieces if SPACE in p.lstrip(SPACE)), None)
        if crossing is not None:
            raise ValueError(f"piece {crossing!r} reaches over the start of a word")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.known = {p for p, _ in pieces if len(p) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_COST

    def count(self, text: str) -> int:
        """Pieces of ``text``, in which ``SPACE`` stands for each space."""
        n = len(text)
        best, pieces = [0.0] + [-np.inf] * n, [0] * (n + 1)
        longest = [0] * (n + 1)
        done = 0

        def unknown_until(end: int) -> None:
            # An unknown character can only follow the best way to the character before it.
            nonlocal done
            while done < end:
                char = text[done]
                if char not in self.known and best[done] + self.unknown > best[done + 1]:
                    best[done + 1] = best[done] + self.unknown
                    pieces[done + 1] = pieces[done] + len(char.encode("utf-8", "surrogatepass"))
                done += 1

        for last, (length, score) in self.automaton.iter(text):
            end = last + 1
            unknown_until(last)
            found = best[end - length] + score
            if found > best[end] or found == best[end] and length > longest[end]:
                best[end], pieces[end], longest[end] = found, pieces[end - length] + 1, length
        unknown_until(n)
        return pieces[n]


@lru_cache(maxsize=2)
def _codes(path: str) -> ChunkCodes:
    counter = PieceCounter(read_pieces(path))

    def count(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts = [counter.count(w.replace(" ", SPACE)) for w in words]
        return np.array(counts, np.uint32), np.ones(len(words), np.int64)

    return ChunkCodes(count)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs``, whole texts.

    A space is put before each text, as the tokenizer does.  Null and empty
    texts have no tokens.  Other columns are ignored.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words = batch.column(1)
            bounds = np.asarray(words.offsets, dtype=np.int64)
            counts, _ = _codes(vocabulary).gather(words.flatten().dictionary_encode(), bounds - bounds[0])
            total = offsets(counts.astype(np.int64))[bounds - bounds[0]]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(total))], ["doc_id", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = F.when(text != "", F.concat(F.lit(" "), text)).otherwise("")
    words = F.regexp_extract_all(marked, F.lit(" *[^ ]+| +"), F.lit(0))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words")).mapInArrow(
        counted, "doc_id long, n_tokens long"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token counts of all documents."""
    return count_tokens(read_table(spark, folder, "documents"), default_vocabulary())

"""Ragged NumPy arrays over Arrow text columns, shared by the operators here.

Texts come into Python as Arrow batches.  Splitting, looking up distinct words
and gathering their results are array operations; only work on *distinct*
words runs one word at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges ``[start, start + length)``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """``[0, l0, l0 + l1, ...]``."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def portions(batches: Iterator[pa.RecordBatch], text: int = 1, size: int = 12 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that column ``text`` holds about ``size`` bytes in
    each, which bounds the arrays built from it; a longer text stays whole.
    Memory that Arrow has freed goes back to the system after each portion:
    workers live on between tasks and would keep it from other processes."""
    for batch in batches:
        column = batch.column(text)
        # Words that are already apart take about 8 bytes each.
        sizes = pc.multiply(pc.list_value_length(column), 8) if pa.types.is_list(column.type) else pc.binary_length(column)
        ends = np.cumsum(np.asarray(pc.fill_null(sizes, 0), dtype=np.int64))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Every text cut at ASCII white space, and the offsets of each text's
    chunks.  White space at the ends of a text gives an empty chunk there."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds = np.asarray(lists.offsets, dtype=np.int64)
    return lists.flatten().dictionary_encode(), bounds - bounds[0]


class ChunkCodes:
    """The numbers that belong to each distinct chunk of text (its token ids),
    computed once while the table keeps the chunk.

    ``encode`` maps a list of chunks to ``(flat values, length per chunk)``.
    The table is emptied when it holds ``limit`` chunks, which bounds its
    memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self._empty()

    def _empty(self) -> None:
        self.rows: dict[str, int] = {}
        self.flat = np.empty(0, np.uint32)
        self.lengths = np.empty(0, np.int64)

    def rows_of(self, chunks: list[str]) -> np.ndarray:
        if len(self.rows) > self.limit:
            self._empty()
        rows = self.rows
        new = [c for c in chunks if c not in rows]
        if new:
            flat, lengths = self.encode(new)
            rows.update(zip(new, range(len(rows), len(rows) + len(new))))
            self.flat = np.concatenate([self.flat, flat.astype(np.uint32)])
            self.lengths = np.concatenate([self.lengths, lengths.astype(np.int64)])
        return np.fromiter(map(rows.__getitem__, chunks), np.int64, len(chunks))

    def gather(self, words: pa.DictionaryArray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of every text's chunks joined up, and each text's offsets."""
        rows = pa.array(self.rows_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())).take(words.indices)
        table = pa.LargeListArray.from_arrays(pa.array(offsets(self.lengths)), pa.array(self.flat))
        found = table.take(rows)
        ends = np.asarray(found.offsets)
        return np.asarray(found.flatten()), (ends - ends[0])[bounds]

"""Vectorised text helpers for Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words are maximal runs of characters other than these: space, tab, \n, \v, \f, \r.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def bounded(batches: Iterable[pa.RecordBatch], column: str,
            max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in slices of about ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        cell = np.cumsum(lengths, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()  # tasks share a worker's memory with Spark's own


def split_words(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in one array, and the n+1 offsets at which each text's begin.

    Null and blank texts have no words.
    """
    parts = pc.ascii_split_whitespace(text.fill_null(""))
    flat, offsets = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))
    return flat.filter(real), before[offsets]


def codes_of(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """An integer per value, equal exactly where the values are, and the distinct values."""
    coded = values.dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element, the index of the text it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` within each text."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[offsets[1:]] - total[offsets[:-1]]

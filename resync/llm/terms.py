"""Counting terms in batches of texts, packed by length.

A term is a run of letters A to Z and characters beyond ASCII, with A to Z in lower case.  Its
bytes decide how it is counted: up to eight are one unsigned 64-bit word, up to sixteen are two,
and these words are sorted by radix and their runs counted.  Longer terms are sorted as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: For each byte, itself in lower case if it belongs to a term, else 0.
TERM_BYTES = np.zeros(256, np.uint8)
TERM_BYTES[0x80:] = np.arange(0x80, 0x100)
TERM_BYTES[ord("a"):ord("z") + 1] = TERM_BYTES[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """A stable order by the given numbers, the last key first, through their 16-bit digits."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, 8 * key.itemsize, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def find_terms(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term bytes of all texts (0 elsewhere), where each term starts, its length, its text's index."""
    text = pa.concat_arrays([text.fill_null("")])  # from the first byte of its buffer
    edges = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1, 4 * text.offset).astype(np.int64)
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    found = np.append(TERM_BYTES[data], np.zeros(16, np.uint8))  # two words can be read from any start
    inside = found > 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[edges[:-1]] = inside[edges[:-1]]  # a term doesn't go on in the next text
    start = np.flatnonzero(starts)
    stops = np.flatnonzero(inside & np.append(~inside[1:] | starts[1:], True))
    return found, start, stops + 1 - start, np.searchsorted(edges, start, "right") - 1


def _word(found: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The ``length`` bytes from each start on as one number, at most eight, filled with zeros."""
    windows = np.ndarray(len(found) - 7, ">u8", found, strides=(1,))
    spare = (8 * (8 - np.minimum(length, 8))).astype(np.uint64)
    return windows[start].astype(np.uint64) >> spare << spare


def _runs(new: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs begin, how long they are, and how many texts each covers; texts ascend in runs."""
    first = np.flatnonzero(new)
    changes = new | np.append(True, text[1:] != text[:-1])
    return first, np.diff(np.append(first, len(new))), np.add.reduceat(changes, first, dtype=np.int64)


def count_terms(text: pa.Array, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Per bucket of lengths: group, term, occurrences and texts of each term of each group of texts."""
    found, start, length, of = find_terms(text)
    group = group.astype(np.uint32)
    for low, high in ((0, 8), (8, 16)):
        mine = np.flatnonzero((length > low) & (length <= high))
        if not len(mine):
            continue
        keys = [_word(found, start[mine] + at, length[mine] - at) for at in range(low, -1, -8)] + [group[of[mine]]]
        order = radix_order(keys)
        keys = [key[order] for key in keys]
        new = np.append(True, np.any([key[1:] != key[:-1] for key in keys], 0))
        first, n, texts = _runs(new, of[mine][order])
        spelled = np.stack([key[first] for key in keys[-2::-1]], 1).astype(">u8").view(np.uint8)
        ends = np.append(0, np.cumsum((spelled > 0).sum(1))).astype(np.int32)
        yield keys[-1][first], pa.StringArray.from_buffers(
            len(first), pa.py_buffer(ends), pa.py_buffer(spelled[spelled > 0])), n, texts
    mine = np.flatnonzero(length > 16)
    if len(mine):
        edge = np.zeros(len(found) + 1, np.int8)
        edge[start[mine]] += 1
        edge[start[mine] + length[mine]] -= 1
        ends = np.append(0, np.cumsum(length[mine])).astype(np.int32)
        terms = pa.StringArray.from_buffers(len(mine), pa.py_buffer(ends), pa.py_buffer(found[np.cumsum(edge[:-1], dtype=np.int8) > 0]))
        order = pc.sort_indices(terms).to_numpy()
        order = order[radix_order([group[of[mine]][order]])]
        terms, groups = terms.take(pa.array(order)), group[of[mine]][order]
        differ = pc.not_equal(terms[1:], terms[:-1]).to_numpy(zero_copy_only=False)
        first, n, texts = _runs(np.append(True, differ | (groups[1:] != groups[:-1])), of[mine][order])
        yield groups[first], terms.take(pa.array(first)), n, texts

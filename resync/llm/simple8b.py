"""Simple-8b coding of token ids: several small numbers to one 64-bit word.

A coded word has a selector in its top 4 bits and equal-width numbers in the other 60, the
first one lowest.  Blocks of ``BLOCK_IDS`` numbers are coded alone, so both directions work
on all blocks at once.  Numbers of more than 60 bits are escapes: their word holds only the
selector, and the number itself stands in a list after the words.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 1024
#: Numbers per word for selectors 0 to 13; each takes 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = 15


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For each position, the selector of the fullest word that could begin there.

    Works on widths in bits, one row per block; the padding is too wide to fit, so no word
    runs over its block's end.
    """
    rows = -(-len(ids) // BLOCK_IDS)
    wide = np.full((rows, BLOCK_IDS + COUNTS[0]), 255, np.uint8)
    widths = np.full(rows * BLOCK_IDS, 255, np.uint8)
    widths[:len(ids)] = np.frexp(ids.astype(float))[1]
    wide[:, :BLOCK_IDS] = widths.reshape(rows, BLOCK_IDS)
    best = np.where(wide <= 60, len(COUNTS) - 1, ESCAPE).astype(np.uint8)
    size = 1
    for selector in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[selector])
        while size < count:  # the widest of ``size`` numbers from each position on
            grow = min(size, count - size)
            wide[:, :-grow] = np.maximum(wide[:, :-grow], wide[:, grow:])
            size += grow
        best[wide <= 60 // count] = selector
    return best[:, :BLOCK_IDS].ravel()[:len(ids)]


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coded words, the word at which each block begins (and the end), and escaped numbers."""
    ids = ids.astype(np.uint64)
    blocks = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    if not len(ids):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64), ids
    selector = _selectors(ids)
    step = np.where(selector == ESCAPE, 1, COUNTS[np.minimum(selector, len(COUNTS) - 1)])
    starts = np.zeros(len(ids), bool)
    at = blocks[:-1]
    while len(at):  # one word further in every block
        starts[at] = True
        after = at + step[at]
        at = after[after < np.minimum((at // BLOCK_IDS + 1) * BLOCK_IDS, len(ids))]
    first = np.flatnonzero(starts)
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s, count in enumerate(COUNTS):
        mine = np.flatnonzero(chosen == s)
        for k in range(count if len(mine) else 0):
            words[mine] |= ids[first[mine] + k] << np.uint64(k * (60 // int(count)))
    return words, np.searchsorted(first, blocks), ids[first[chosen == ESCAPE]]


def decode(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The numbers of any run of whole blocks; ``escaped`` are the escaped ones among them."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = np.where(selector == ESCAPE, 1, COUNTS[np.minimum(selector, len(COUNTS) - 1)])
    at = np.cumsum(count) - count
    ids = np.empty(int(count.sum()), np.uint64)
    for s, n in enumerate(COUNTS):
        mine = np.flatnonzero(selector == s)
        width = 60 // int(n)
        for k in range(n if len(mine) else 0):
            ids[at[mine] + k] = words[mine] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    ids[at[selector == ESCAPE]] = escaped
    return ids

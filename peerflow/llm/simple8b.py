"""Word-aligned integer coding: each 64-bit word holds a selector and as many ids as fit.

The top four bits of a word select how many ids share the other 60 bits.  The
last selector is the escape: one id of up to 60 bits, for ids too wide for
company.  Coding starts anew with every block of ``BLOCK`` ids, so any block
can be decoded from its offset, and numpy decodes all blocks at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``ids``, and the index of each block's first word."""
    n = len(ids)
    heads = np.arange(0, n, BLOCK)
    padded = np.append(ids.astype(np.uint64), np.zeros(COUNTS[0], dtype=np.uint64))
    narrow = np.minimum(padded[:n], 0xFFFFFFFF).astype(np.uint32)
    too_wide = {}  # for each useful selector and position, the next id that its width can't hold
    for k in range(len(COUNTS) - 2, -1, -1):
        wide = np.append(np.flatnonzero(narrow >= np.uint32(1 << WIDTHS[k])), n + COUNTS[0]).astype(np.int32)
        runs = np.diff(wide, prepend=-1)
        if runs.max() > COUNTS[k]:
            runs[-1] = n - 1 - (wide[-2] if len(wide) > 1 else -1)
            too_wide[k] = np.repeat(wide, runs)
    steps, selectors = [heads[:0]], [heads[:0]]
    place, end = heads, np.minimum(heads + BLOCK, n)
    while len(place):  # all blocks take their next word together
        selector = np.full(len(place), len(COUNTS) - 1)
        for k, wide in too_wide.items():
            selector[wide[place] >= np.minimum(place + COUNTS[k], end)] = k
        steps.append(place)
        selectors.append(selector)
        place = place + COUNTS[selector]
        going = place < end
        place, end = place[going], end[going]
    starts = np.concatenate(steps)
    order = np.argsort(starts)
    starts, selector = starts[order], np.concatenate(selectors)[order]
    left = np.minimum((starts // BLOCK + 1) * BLOCK, n) - starts
    words = np.zeros(len(starts), dtype=np.uint64)
    for k, (count, width) in enumerate(zip(COUNTS, WIDTHS, strict=True)):
        own = np.flatnonzero(selector == k)
        first = starts[own]
        value = np.zeros(len(own), dtype=np.uint64)
        for j in range(count):
            value |= padded[first + j] << np.uint64(j * width)
        used = np.minimum(left[own], count) * width  # bits of ids beyond the block's end go
        words[own] = value & ((np.uint64(1) << used.astype(np.uint64)) - np.uint64(1)) | np.uint64(k << 60)
    return words, np.searchsorted(starts, heads)


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids coded in ``words``."""
    if not n:
        return np.zeros(0, dtype=np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    ids = np.zeros(ends[-1], dtype=np.uint64)
    for k in np.unique(selector):
        own = np.flatnonzero(selector == k)
        lanes = np.arange(COUNTS[k])
        mask = np.uint64((1 << int(WIDTHS[k])) - 1)
        ids[(ends[own] - COUNTS[k])[:, None] + lanes] = (words[own, None] >> (lanes * WIDTHS[k]).astype(np.uint64)) & mask
    begin = (ends - COUNTS[selector])[offsets]  # the last word of a block may hold fewer ids than it could
    sizes = np.minimum(BLOCK, n - np.arange(len(offsets)) * BLOCK)
    return ids[np.arange(n) + np.repeat(begin - np.arange(len(offsets)) * BLOCK, sizes)]

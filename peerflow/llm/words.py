"""Words and word shingles of many texts at once, as 64-bit hashes made by numpy.

A word is a run of ASCII letters and digits or of characters beyond ASCII;
Latin capitals count as their small letters.  Everything else separates words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[128:] = True
IN_WORD[[ord(c) for c in "0123456789abcdefghijklmnopqrstuvwxyz"]] = True
MASKS = np.array([(1 << 8 * k) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
FACTOR, START = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x243F6A8885A308D3)


class Words(NamedTuple):
    hashes: np.ndarray  # uint64, one per word
    starts: np.ndarray  # first byte of each word in the UTF-8 of its own text
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words at the end


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(texts: pa.Array, fold: np.ndarray = FOLD, in_word: np.ndarray = IN_WORD) -> Words:
    """All words of all texts, in order; a null text has none.

    ``fold`` gives the byte that each byte counts as, ``in_word`` the bytes of words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0]) if len(texts) else 0
    data = np.zeros(size + 8, dtype=np.uint8)
    if size:
        data[:size] = fold[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
        capital = (fold[ord("A")] == ord("a")) & (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)  # À to Þ in UTF-8
        data[1:][capital] += 32
    offsets = offsets - offsets[0] if len(texts) else np.zeros(1, dtype=np.int64)
    inside = in_word[data[:size]]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]  # a text's end also ends a word
    begins[edges] = inside[edges]
    stops[offsets[1:][offsets[:-1] < offsets[1:]] - 1] |= inside[offsets[1:][offsets[:-1] < offsets[1:]] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    eights = np.ndarray((size + 1,), "<u8", data.tobytes(), strides=(1,))  # the 8 bytes from each position on
    lengths = ends - starts
    hashes = np.full(len(starts), START)
    at, done = np.arange(len(starts)), 0
    while len(at):
        part = eights[starts[at] + done] & MASKS[np.minimum(lengths[at] - done, 8)]
        value = (hashes[at] ^ part) * FACTOR
        hashes[at] = value ^ (value >> np.uint64(29))
        done += 8
        at = at[lengths[at] > done]
    first = np.searchsorted(starts, offsets)
    own = np.repeat(offsets[:-1], np.diff(first))
    return Words(mixed(hashes ^ lengths.astype(np.uint64)), starts - own, ends - own, first)


def shingles_of(words: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and the index of each text's first one.

    A text of fewer words has one shingle, made of all its words; a text
    without words has none.
    """
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < n))
    numbers = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(numbers)])
    values = np.zeros(first[-1], dtype=np.uint64)
    full = np.ones(first[-1], dtype=bool)
    full[first[:-1][short]] = False
    begin = np.arange(first[-1]) - np.repeat(first[:-1], numbers) + np.repeat(words.first[:-1], numbers)
    at = begin[full]
    run = np.full(len(at), START)
    for k in range(n):
        run = (run + words.hashes[at + k]) * FACTOR
    values[full] = mixed(run)
    for text in short:
        run = START
        with np.errstate(over="ignore"):
            for h in words.hashes[words.first[text] : words.first[text + 1]]:
                run = (run + h) * FACTOR
            values[first[text]] = mixed(np.array([run ^ np.uint64(counts[text])]))[0]
    return values, first

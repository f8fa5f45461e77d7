"""Byte-level BPE as a streaming transducer, and its decoder.

How far ahead must one read before a token can no longer change?  A merge
(u, v) can only alter what lies left of it by taking u away from a later merge
that would end with u or with a token grown from u.  The longest chain of such
merges, in the order of their ranks, bounds the bytes that matter.  It follows
from the merge list alone.  A word of any length thus passes through a buffer
of fixed size: tokens that end that far before the end of the buffer are final.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerflow.llm.shared import text_slices

# The split pattern of byte-level BPE vocabularies of this kind.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Words of the pattern above never reach over these coarser ones.
COARSE = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
NEVER = 1 << 30


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte: itself if it is visible in Latin-1, else one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Bytes after a token that decide whether it is final, for merges in the order of their ranks."""
    chain: dict[str, int] = defaultdict(int)  # by left part: the longest chain that ends with such a merge
    left_part: dict[str, str] = {}
    for left, right in merges:
        if left + right in left_part:
            raise ValueError(f"two merges make the token {left + right!r}")
        longest, grown_from = 0, right
        while grown_from:
            longest = max(longest, chain.get(grown_from, 0))
            grown_from = left_part.get(grown_from, "")
        chain[left] = max(chain[left], len(left) + longest)
        left_part[left + right] = left
    return max(chain.values(), default=0)


class ByteBPE:
    """Encodes and decodes as the tokenizer file says, without its special tokens being added."""

    def __init__(self, path: str, most_words: int = 1 << 19):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.of_byte = np.array([vocabulary[letters[b]] for b in range(256)])
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], dtype=np.int64)
        self.base = max(vocabulary.values()) + 1
        keys = pairs[:, 0] * self.base + pairs[:, 1]
        self.order = np.append(np.argsort(keys), 0)  # the ranks, sorted by pair
        self.keys = np.append(keys[self.order[:-1]], -1)
        self.made = pairs[:, 2]
        byte_of = {letter: byte for byte, letter in letters.items()}
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.lookahead = sufficient_lookahead(merges)
        self.buffer = 4 * self.lookahead + 64
        self.most_words = most_words
        self.known = {token: array("I", [i]).tobytes() for token, i in self.special.items()}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.base + right
        found = np.searchsorted(self.keys[:-1], pairs)
        return np.where(self.keys[found] == pairs, self.order[found], NEVER)

    def merged(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges in the order of their ranks until none is left, to all words side by side.

        Returns the ids of all words and where each word's ids end.
        """
        ids = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = np.full(len(ids), NEVER)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self.ranks(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(first, append=len(ids))
            low = np.repeat(np.minimum.reduceat(rank, first), sizes)
            going = low < NEVER
            if not going.all():
                done.append((owner[~going], ids[~going]))
                ids, owner, rank, low = ids[going], owner[going], rank[going], low[going]
            at = np.flatnonzero(rank == low)
            if not len(at):
                break
            follows = np.diff(at, prepend=-2) == 1  # the same pair again, sharing a token: every other one merges
            if follows.any():
                run = np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            ids[at] = self.made[rank[at]]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            ids, owner, rank, at = ids[keep], owner[keep], rank[keep], place[at]
            touched = np.zeros(len(ids), dtype=bool)
            touched[at] = touched[at[at > 0] - 1] = True
            stale = np.flatnonzero(touched)
            rank[stale] = NEVER
            stale = stale[stale + 1 < len(ids)]
            stale = stale[owner[stale] == owner[stale + 1]]
            rank[stale] = self.ranks(ids[stale], ids[stale + 1])
        owner, ids = (np.concatenate(x) for x in zip((owner[:0], ids[:0]), *done, strict=True))
        return ids[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner, minlength=len(words)))

    def stream(self, data: bytes) -> Iterator[np.ndarray]:
        """Tokens of one long word, emitted once nothing further on can change them."""
        start = 0
        while len(data) - start > self.buffer:
            ids, _ = self.merged([data[start : start + self.buffer]])
            ends = np.cumsum([len(self.bytes_of[i]) for i in ids.tolist()])
            final = int(np.searchsorted(ends, self.buffer - self.lookahead, side="right"))
            yield ids[:final]
            start += int(ends[final - 1])
        yield self.merged([data[start:]])[0]

    def learn(self, words: set[str]) -> None:
        """Add coarse words and their parts to the table of known words."""
        split = {}
        for word in words:
            stem = word.rstrip(punctuation)
            if stem.lstrip(" ").isalpha() and stem[:2] != "  ":  # letters, then marks
                if len(stem) < len(word):
                    split[word] = [stem, word[len(stem) :]]
                else:
                    split[word] = [word]
            else:
                split[word] = WORD.findall(word)
        parts = [p for p in set().union(*split.values()) if p not in self.known]
        data = [p.encode() for p in parts]
        ids, ends = self.merged([d if len(d) <= self.buffer else b"" for d in data])
        codes, start = ids.astype("<u4").tobytes(), 0
        for part, own, end in zip(parts, data, (4 * ends).tolist(), strict=True):
            self.known[part] = codes[start:end] if len(own) <= self.buffer else np.concatenate(list(self.stream(own))).astype("<u4").tobytes()
            start = end
        for word, own in split.items():
            if len(own) > 1:
                self.known[word] = b"".join(map(self.known.__getitem__, own))

    def encode(self, texts: list[str]) -> list[array]:
        """The ids of each text.  Special tokens written out in a text become their ids."""
        split: list[list[str]] = []
        for text in texts:
            if any(map(text.__contains__, self.special)):
                parts = self.special_split.split(text)
                split.append([w for p in parts for w in ([p] if p in self.special else COARSE.findall(p))])
            else:
                split.append(COARSE.findall(text))
        words = set().union(*split).difference(self.special)
        if len(self.known) > self.most_words:
            self.known = {token: array("I", [i]).tobytes() for token, i in self.special.items()}
        self.learn(words.difference(self.known))
        return [array("I", b"".join(map(self.known.__getitem__, own))) for own in split]

    def decode(self, ids: Iterable[int], step: int = 1 << 14) -> Iterator[str]:
        """Text of the ids, part by part.  Bytes of a character that isn't complete wait for the next part."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        ids = list(ids)
        for start in range(0, len(ids), step):
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, ids[start : start + step])))
        yield state.decode(b"", final=True)


def round_trips(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by
    commas) and ``decoded_sha256`` (of the decoded text in UTF-8), one row per
    row of ``docs``.  A null text counts as empty and has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBPE(tokenizer)
        decimal = {i: str(i) for i in bpe.bytes_of}
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                rows = []
                for ids in bpe.encode([text or "" for text in part.column("text").to_pylist()]):
                    listed = hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode())
                    decoded = hashlib.sha256()
                    for piece in bpe.decode(ids):
                        decoded.update(piece.encode())
                    rows.append((len(ids), listed.hexdigest(), decoded.hexdigest()))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), pa.string()), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"{id_col} {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")

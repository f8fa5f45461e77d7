"""Token ids of many texts from a word-level tokenizer, each different word encoded once."""

from __future__ import annotations

import os
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORD_END = "</w>"  # closes the last token of each word in the vocabulary
LINE = 512  # words that the library gets at once

ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[ord(c) for c in "0123456789abcdefghijklmnopqrstuvwxyz"]] = True
LATIN = 0xC3  # first UTF-8 byte of the letters À to ÿ
NO_LETTERS = (0x97, 0xB7)  # second byte of × and ÷, which lie among them


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words_and_marks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts cut at white space and before a word's closing marks, and the number of pieces of each text.

    Every word gives two pieces, the second often empty.  The tokenizer cuts there
    as well: a letter or digit is never in one token with a mark after it.
    Texts that may name special tokens, which hold both, are cut at white space only.
    """
    texts = pc.fill_null(texts, "")
    ordinary = not pc.any(pc.match_substring(texts, "<|")).as_py()
    if ordinary:
        texts = pc.ascii_lower(texts)  # as the tokenizer does, to have fewer different words
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    cuts = offsets[1:].copy()
    if ordinary and offsets[-1] > offsets[0]:
        data = np.frombuffer(words.buffers()[2], np.uint8)
        ends = offsets[:-1] + pc.binary_length(pc.ascii_rtrim(words, characters=punctuation)).to_numpy()
        last, one_before = data[np.maximum(ends - 1, 0)], data[np.maximum(ends - 2, 0)]
        known = ALPHANUMERIC[last] | (one_before == LATIN) & (last >= 0x80) & ~np.isin(last, NO_LETTERS)
        cuts = np.where(known & (ends > offsets[:-1]), ends, cuts)
    both = np.append(np.stack([offsets[:-1], cuts], axis=1).ravel(), offsets[-1:]).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.string(), 2 * len(words), [None, pa.py_buffer(both), words.buffers()[2]])
    return pieces, 2 * pc.list_value_length(split).to_numpy()


class WordEncoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library that drops white space.

    No token of such a tokenizer reaches over white space, so the ids of a text
    are those of its words in a row.  Arrow numbers the different words of a
    batch, the library encodes those not seen before, and numpy lines up the
    ids.  A table keeps at most ``most_words`` words, beyond those of one batch,
    and starts anew when it is full.
    """

    def __init__(self, path: str, most_words: int = 1 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.most_words = most_words
        self.forget()

    @classmethod
    def of_worker(cls, path: str) -> WordEncoder:
        """The encoder that this Python worker keeps, so that a task starts with the words of earlier ones."""
        kept = cls.__dict__.get("kept", {})
        if path not in kept:
            cls.kept = kept = {path: cls(path)}
        return kept[path]

    def forget(self) -> None:
        self.places: dict[str, int] = {"": 0}  # of every known word in the table
        self.ids = np.zeros(0, dtype=np.uint32)
        self.starts, self.sizes = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def learn(self, words: list[str]) -> None:
        """Put new words into the table.

        Words of letters go to the library in long lines, where each has one closing
        token.  Others, and lines in which some word has more, are encoded word by word.
        """
        plain, apart = [], []
        for word in words:
            (plain if word.isalpha() else apart).append(word)
        known, ids, sizes = [], [], []
        lines = [plain[start : start + LINE] for start in range(0, len(plain), LINE)]
        encode = lambda texts: self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        for line, code in zip(lines, encode([" ".join(line) for line in lines]), strict=True):
            own = np.array(code.ids, dtype=np.uint32)
            ends = np.flatnonzero(self.closes[own]) + 1
            if len(ends) == len(line):
                known += line
                ids.append(own)
                sizes.append(np.diff(ends, prepend=0))
            else:
                apart += line
        codes = [code.ids for code in encode(apart)]
        ids.append(np.array([number for code in codes for number in code], dtype=np.uint32))
        sizes.append(np.array([len(code) for code in codes], dtype=np.int64))
        new = np.concatenate(sizes)
        self.places.update(zip(known + apart, range(len(self.sizes), len(self.sizes) + len(new)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(new) - new])
        self.sizes, self.ids = np.concatenate([self.sizes, new]), np.concatenate([self.ids, *ids])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each closed by ``end_id``, and the number of ids of each text.

        A null text has its end id only.
        """
        pieces, counts = words_and_marks(texts)
        numbered = pieces.dictionary_encode()
        words = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        unknown = [word for word in words if word not in self.places]
        if len(self.places) + len(unknown) > self.most_words:
            self.forget()
            unknown = [word for word in words if word]
        self.learn(unknown)
        places = np.fromiter(map(self.places.__getitem__, words), dtype=np.int64, count=len(words))[numbered.indices.to_numpy()]
        sizes = self.sizes[places]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[places] - (ends - sizes), sizes)
        at += np.arange(len(at))
        closed = np.append(0, ends)[np.cumsum(counts)]
        return np.insert(self.ids[at], closed, end_id), np.diff(closed, prepend=0) + 1

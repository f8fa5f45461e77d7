"""Token jobs against the tokenizers library, and exact round trips of the codings."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from peerflow.llm import byte_bpe, packing, simple8b, token_files, word_ids

ODD = [
    None, "", "  two  blanks \n\n new\tlines\r\n", "don't WE'LL I'M", "<|endoftext|> told <|startoftext|>", "Ünï ÉCOLE ñandú İstanbul ǅ",
    "漢字かな 😀😀 ٣٤", "a\x1cb \x85 c\xa0d", "é ́x", "!!!,,.word.,!", "x" * 5000, "thth" * 2000, "0123456789" * 30, "end,", "end, word. end",
]


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(word_ids.default_tokenizer())


@pytest.fixture(scope="module")
def byte_tokenizer():
    return Tokenizer.from_file(byte_bpe.default_tokenizer())


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.ByteBPE(byte_bpe.default_tokenizer())


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("most_words", [1 << 20, 8])
def test_word_encoder_equals_the_library(word_tokenizer, most_words):
    encoder = word_ids.WordEncoder(word_ids.default_tokenizer(), most_words)
    for texts in (ODD, ODD[::-1], []):
        ids, sizes = encoder.encode(pa.array(texts, pa.string()), 7)
        assert [i.tolist() for i in np.split(ids, np.cumsum(sizes))[:-1]] == [[*ids_of(word_tokenizer, t), 7] for t in texts]


def test_byte_bpe_equals_the_library(bpe, byte_tokenizer):
    texts = [t or "" for t in ODD]
    for text, ids in zip(texts, bpe.encode(texts), strict=True):
        assert list(ids) == ids_of(byte_tokenizer, text)
        assert "".join(bpe.decode(ids, step=3)) == byte_tokenizer.decode(list(ids), skip_special_tokens=False) == text


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=60))
def test_any_text(bpe, byte_tokenizer, word_tokenizer, text):
    assert list(bpe.encode([text])[0]) == ids_of(byte_tokenizer, text)
    assert ENCODER.encode(pa.array([text]), 7)[0].tolist() == [*ids_of(word_tokenizer, text), 7]


ENCODER = word_ids.WordEncoder(word_ids.default_tokenizer())


def test_long_words_pass_through_a_small_buffer(bpe, byte_tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "buffer", bpe.lookahead + 130)
    rng = random.Random(2)
    for letters in ("ab", "the", "aeiourstn", "漢字"):
        text = "".join(rng.choice(letters) for _ in range(3000))
        assert np.concatenate(list(bpe.stream(text.encode()))).tolist() == ids_of(byte_tokenizer, text)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**60 - 1)), max_size=3000))
def test_coding_of_ids(values):
    ids = np.array(values, dtype=np.uint64)
    words, offsets = simple8b.pack(ids)
    assert (simple8b.unpack(words, offsets, len(ids)) == ids).all()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * k % 47, t, "clash", k) for k, t in enumerate(ODD * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, piece int")


def test_token_files(spark, docs, word_tokenizer, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path, word_ids.default_tokenizer(), end_id=2)
    start = 0
    got = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    for row in sorted(docs.collect()):
        ids = np.array([*ids_of(word_tokenizer, row.text), 2], dtype="<u4")
        assert tuple(got[row.doc_id]) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_round_trips(docs, byte_tokenizer):
    for row in byte_bpe.round_trips(docs, byte_bpe.default_tokenizer()).join(docs.select("doc_id", "text"), "doc_id").collect():
        ids = ids_of(byte_tokenizer, row.text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


@pytest.mark.parametrize("lot", [8, 32768])
def test_packing(docs, word_tokenizer, monkeypatch, lot):
    monkeypatch.setattr(packing, "LOT", lot)
    pieces = packing.packed_documents(docs, word_ids.default_tokenizer(), capacity=64).toPandas()
    whole = {r.doc_id: np.array([*ids_of(word_tokenizer, r.text), 0], dtype="<u4") for r in docs.collect()}
    for doc, own in pieces.groupby("doc_id"):
        own = own.sort_values("piece")
        assert own["piece"].tolist() == list(range(len(own))) and own["length"].sum() == len(whole[doc])
        assert (own["length"].iloc[:-1] == 64).all()
        assert [zlib.crc32(whole[doc][a : a + n].tobytes()) for a, n in zip(own["start"], own["length"], strict=True)] == own["ids_crc32"].tolist()
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist() and own["length"].sum() <= 64


def test_evolution_never_loses_a_piece_and_never_gets_worse():
    lengths = np.random.default_rng(4).integers(300, 900, 800)
    first = packing.best_fit(lengths, np.argsort(-lengths), np.full(800, -1), 2048)
    for bins in packing.evolved(lengths, [first], 2048, [1]):
        fill = np.bincount(bins, lengths)
        assert fill.max() <= 2048 and fill.min() > 0 and fill.sum() == lengths.sum()
    assert packing.evolved(lengths, [first], 2048, [1])[0].max() <= first.max()


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_documents(none, word_ids.default_tokenizer()).collect() == []
    assert byte_bpe.round_trips(none, byte_bpe.default_tokenizer()).collect() == []
    token_files.write_token_files(none, str(tmp_path / "none"), word_ids.default_tokenizer(), end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_a_worker_keeps_its_words_between_tasks(monkeypatch):
    monkeypatch.setattr(word_ids.WordEncoder, "kept", {}, raising=False)
    first = word_ids.WordEncoder.of_worker(word_ids.default_tokenizer())
    first.encode(pa.array(["two words"]), 2)
    again = word_ids.WordEncoder.of_worker(word_ids.default_tokenizer())
    assert again is first and "words" in again.places

"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector.  A pass over the whole corpus adds
up the random vectors of each word's neighbours, which gives similar vectors to
words used alike.  A document is the mean of its words' vectors, once for the
words themselves and once for their shapes (case, digits and marks).  A network
with one hidden layer turns that into a probability, calibrated by temperature
on labelled documents it hasn't learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerflow.llm.shared import text_slices
from peerflow.llm.words import FOLD, IN_WORD, mixed, words_of

WORDS, SIZE, NONZERO = 1 << 14, 32, 2  # hashed vocabulary, length of a vector, entries of a random vector
PART = 256  # words whose vectors are added up together

SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[ord("a") : ord("z") + 1], SHAPE[ord("A") : ord("Z") + 1], SHAPE[ord("0") : ord("9") + 1], SHAPE[128:] = (ord(c) for c in "aA0a")
VISIBLE = np.arange(256) > 32
VIEWS = ((FOLD, IN_WORD), (SHAPE, VISIBLE))

_drawn = mixed(np.arange(WORDS * NONZERO, dtype=np.uint64)).reshape(NONZERO, WORDS)
PLACES, SIGNS = (_drawn % np.uint64(SIZE)).astype(np.int64), np.where(_drawn >> np.uint64(63), 1.0, -1.0)


def word_numbers(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each view of the texts, the number of every word and the index of each text's first one."""
    for fold, in_word in VIEWS:
        words = words_of(texts, fold, in_word)
        yield (words.hashes % np.uint64(WORDS)).astype(np.int64), words.first


def context_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for every word of each view, from its neighbours in all documents."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(VIEWS), WORDS * SIZE))
        for batch in batches:
            for part in text_slices(batch, "text"):
                for own, (numbers, first) in zip(sums, word_numbers(part.column("text")), strict=True):
                    inner = np.ones(len(numbers), dtype=bool)
                    inner[first[:-1][first[:-1] < len(numbers)]] = False
                    after = np.flatnonzero(inner)
                    for word, other in ((numbers[after], numbers[after - 1]), (numbers[after - 1], numbers[after])):
                        for place, sign in zip(PLACES, SIGNS, strict=True):
                            own += np.bincount(word * SIZE + place[other], sign[other], WORDS * SIZE)
        parts = sums.astype("<f4").reshape(-1, PART * SIZE)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])], ["part", "sums"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, own in zip(batch.column("part").to_pylist(), batch.column("sums").to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(own, "<f4").astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.astype("<f4").tobytes() for s in sums.values()], pa.binary())], ["part", "sums"])

    columns = "part int, sums binary"
    rows = docs.select("text").mapInArrow(add_up, columns).repartition("part").mapInArrow(total, columns).collect()  # the vectors alone: 4 MB
    vectors = np.zeros((len(VIEWS) * WORDS // PART, PART * SIZE))
    for row in rows:
        vectors[row.part] = np.frombuffer(row.sums, "<f4")
    vectors = vectors.reshape(len(VIEWS), WORDS, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=2, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text; zeros for one without words."""
    means = []
    for own, (numbers, first) in zip(vectors, word_numbers(texts), strict=True):
        sums = np.zeros((len(texts), own.shape[1]), dtype=np.float32)
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            sums[filled] = np.add.reduceat(own[numbers], first[:-1][filled])
        means.append(sums / np.maximum(np.diff(first), 1)[:, None])
    return np.concatenate(means, axis=1)


@dataclass
class Network:
    """Probability of label 1 from pooled vectors."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.centre) / self.scale @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, units: int = 24, steps: int = 1500, rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> Network:
    """Train with Adam on four fifths of the rows; the rest sets the temperature."""
    rng = np.random.default_rng(seed)
    net = Network(x.mean(0), x.std(0) + 1e-3, rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], units)), np.zeros(units), np.zeros(units), 0.0)
    order = rng.permutation(len(x))
    held, own = order[: len(x) // 5], order[len(x) // 5 :]
    state = {name: [0.0, 0.0] for name in ("hidden", "hidden_bias", "out", "out_bias")}
    for step in range(1, steps + 1):
        pick = rng.choice(own, min(256, len(own)), replace=False)
        inputs = (x[pick] - net.centre) / net.scale
        inner = np.tanh(inputs @ net.hidden + net.hidden_bias)
        error = (1 / (1 + np.exp(-np.clip(inner @ net.out + net.out_bias, -30, 30))) - y[pick]) / len(pick)
        back = np.outer(error, net.out) * (1 - inner**2)
        slopes = {"hidden": inputs.T @ back, "hidden_bias": back.sum(0), "out": inner.T @ error, "out_bias": error.sum()}
        for name, slope in slopes.items():
            slope = slope + decay * getattr(net, name)
            first, second = state[name] = [0.9 * state[name][0] + 0.1 * slope, 0.999 * state[name][1] + 0.001 * slope**2]
            setattr(net, name, getattr(net, name) - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8))
    if len(held):
        logits, truth = net.logits(x[held]), y[held]
        loss = lambda t: np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).mean()
        net.temperature = min(np.geomspace(0.5, 20, 60), key=loss)
    return net


def pooled_rows(docs: DataFrame, vectors: np.ndarray, network: Network | None = None) -> DataFrame:
    """``id`` with the pooled vector of each text, or with its ``score`` if there is a network."""
    name, kind = ("score", pa.float64()) if network else ("vector", pa.list_(pa.float32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                x = pooled(part.column("text"), vectors)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(network.scores(x) if network else list(x), kind)], ["id", name])

    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, {name} {'double' if network else 'array<float>'}")


def quality_scores(docs: DataFrame, labels: DataFrame, most_rows: int = 12000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text from 0 to 1, higher for better quality.

    ``labels`` has the id and ``quality`` (0 or 1) of documents to learn from; at
    most ``most_rows`` of them are used, chosen by a hash of the id.  Word vectors
    come from all documents.  Null and empty texts are scored as texts without
    words.  Without labels of both kinds, all scores are the labels' mean, or 0.5.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = labels.select(F.col(id_col).alias("id"), "quality").where("id is not null and quality is not null")
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(most_rows)
    vectors = context_vectors(texts)
    sample = pooled_rows(texts.join(F.broadcast(chosen.select("id")), "id", "leftsemi"), vectors).join(chosen, "id").toPandas()
    y = sample["quality"].to_numpy(float)
    if len(set(y)) < 2:
        return texts.select(F.col("id").alias(id_col), F.lit(float(y.mean()) if len(y) else 0.5).alias("score"))
    network = fit_network(np.stack(sample["vector"]).astype(float), y)
    return pooled_rows(texts, vectors, network).withColumnRenamed("id", id_col)

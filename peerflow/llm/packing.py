"""Packing of tokenised documents into as few fixed-length sequences as possible.

Documents are cut into pieces, and pieces dealt to lots of bounded size.  A
lot starts from best-fit decreasing.  If that needs more sequences than the
lot's tokens could fill, a grouping genetic algorithm goes on: crossover puts
well-filled sequences of one packing into another, takes out the sequences
that hold the same pieces, and best-fits the pieces left over.  Every lot
evolves on several islands, which are Spark tasks; after each round, the best
packing of an island moves on to the next one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerflow.llm.shared import checkpointed, text_slices
from peerflow.llm.word_ids import WordEncoder

LOT = 32768  # pieces, about
SLICE_BYTES = 2 << 20  # of text that are encoded at once
ISLANDS, MEMBERS, CHILDREN, ROUNDS = 3, 4, 12, 3


def best_fit(lengths: np.ndarray, order: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Put the pieces ``order`` (longest first) where the least room is left over; ``bins`` has -1 for them."""
    bins = bins.copy()
    placed = np.flatnonzero(bins >= 0)
    room = capacity - np.bincount(bins[placed], lengths[placed]).astype(np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    for number, left in enumerate(room.tolist()):
        free[left].append(number)
    some = sum(1 << left for left in range(capacity + 1) if free[left])  # bit r: a sequence has room r
    count = len(room)
    for piece, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fits = some >> length
        if fits:
            left = length + (fits & -fits).bit_length() - 1
            number = free[left].pop()
            if not free[left]:
                some ^= 1 << left
        else:
            left, number = capacity, count
            count += 1
        bins[piece] = number
        if not free[left - length]:
            some |= 1 << left - length
        free[left - length].append(number)
    return bins


def crossed(lengths: np.ndarray, into: np.ndarray, source: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A packing with some of the fullest sequences of ``source`` and what they leave of ``into``."""
    fill = np.bincount(source, lengths)
    chance = (fill / capacity) ** 8 * rng.uniform(0.1, 0.6)
    taken = (rng.random(len(fill)) < chance)[source]
    broken = np.zeros(into.max() + 1, dtype=bool)
    broken[into[taken]] = True
    child = np.where(broken[into] & ~taken, -1, into)
    child[taken] = into.max() + 1 + source[taken]
    whole = child >= 0
    child[whole] = np.unique(child[whole], return_inverse=True)[1]
    loose = np.flatnonzero(~whole)
    return best_fit(lengths, loose[np.argsort(-lengths[loose], kind="stable")], child, capacity)


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> float:
    """Higher for fewer sequences and, at the same number, for uneven room, which is easier to fill."""
    fill = np.bincount(bins, lengths) / capacity
    return -len(fill) + float((fill**2).mean())


def evolved(lengths: np.ndarray, members: list[np.ndarray], capacity: int, seed: list[int]) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)
    score = lambda bins: fitness(lengths, bins, capacity)
    while len(members) < MEMBERS:  # noise in the order makes different packings
        order = np.argsort(-lengths * rng.uniform(0.9, 1, len(lengths)), kind="stable")
        members.append(best_fit(lengths, order, np.full(len(lengths), -1), capacity))
    for _ in range(CHILDREN):
        members.sort(key=score, reverse=True)
        if members[0].max() + 1 <= least:
            break
        into, source = rng.permutation(len(members))[:2]
        members[-1] = max(members[-1], crossed(lengths, members[into], members[source], capacity, rng), key=score)
    return sorted(members, key=score, reverse=True)


def packed_lots(lots: DataFrame, capacity: int) -> DataFrame:
    """The best packing found for each lot: ``lot`` and ``bins``, in the order of its ``lengths``."""

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot, lengths in zip(batch.column("lot"), batch.column("lengths"), strict=True):
                sizes = lengths.values.to_numpy()
                bins = best_fit(sizes, np.argsort(-sizes, kind="stable"), np.full(len(sizes), -1), capacity)
                done = int(bins.max()) + 1 <= -(-int(sizes.sum()) // capacity)
                yield pa.RecordBatch.from_pylist(
                    [{"lot": lot.as_py(), "done": done, "score": fitness(sizes, bins, capacity), "bins": bins}],
                    pa.schema([("lot", pa.int64()), ("done", pa.bool_()), ("score", pa.float64()), ("bins", pa.list_(pa.int64()))]),
                )

    def island(turn: int):
        def live(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            sizes = np.asarray(rows["lengths"].iloc[0])
            best = evolved(sizes, [np.asarray(b) for b in rows["bins"]], capacity, [turn, *map(int, key)])
            out = rows.iloc[[0] * len(best)][["lot", "island"]].copy()
            out["bins"], out["score"] = best, [fitness(sizes, b, capacity) for b in best]
            return out

        return live

    first = checkpointed(lots.select("lot", "lengths").mapInArrow(start, "lot long, done boolean, score double, bins array<long>"))
    best = first.select("lot", "score", "bins")
    islands = first.where("not done").select("lot", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "bins")
    if not islands.isEmpty():
        by_score = Window.partitionBy("lot", "island").orderBy(F.desc("score"))
        for turn in range(ROUNDS):
            held = islands.join(lots.select("lot", "lengths"), "lot")
            state = checkpointed(held.groupBy("lot", "island").applyInPandas(island(turn), "lot long, island int, bins array<long>, score double"))
            elite = state.withColumn("place", F.row_number().over(by_score)).where("place = 1")
            moved = elite.select("lot", ((F.col("island") + 1) % ISLANDS).alias("island"), "bins")
            islands = state.select("lot", "island", "bins").union(moved)
            best = best.union(state.select("lot", "score", "bins"))
    return best.groupBy("lot").agg(F.max_by("bins", "score").alias("bins"))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, add ``end_id`` and cut what is longer than ``capacity`` tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                rows, at = [], 0
                ids, sizes = encoder.encode(part.column("text"), end_id)
                for doc, size in zip(part.column("id").to_pylist(), sizes.tolist(), strict=True):
                    for piece, start in enumerate(range(0, size, capacity)):
                        own = ids[at + start : at + min(start + capacity, size)]
                        rows.append((doc, piece, start, len(own), zlib.crc32(own)))
                    at += size
                names = ["id", "piece", "start", "length", "crc"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                del ids
                pa.default_memory_pool().release_unused()  # else the worker holds the buffers of its largest slices for good
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, "id long, piece int, start long, length long, crc long")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place all documents in sequences of at most ``capacity`` tokens.

    Returns one row per piece: the id, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` in that sequence.

    A null text counts as empty and takes one token, its end.  Null ids and
    repeated rows are packed like others.  An empty table gives an empty result.
    """
    pieces = checkpointed(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col))
    count = -(-pieces.count() // LOT)
    lot = F.pmod(F.xxhash64("id", "piece", "crc", F.monotonically_increasing_id()), F.lit(max(1, count)))
    fields = F.collect_list(F.struct("length", "id", "piece", "start", "crc"))  # LOT pieces, about
    lots = pieces.groupBy(lot.alias("lot")).agg(fields.alias("pieces")).withColumn("lengths", F.col("pieces.length"))
    lots = checkpointed(lots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot, pieces, bins in zip(*(batch.column(c) for c in ("lot", "pieces", "bins")), strict=True):
                own = pa.RecordBatch.from_struct_array(pieces.values)
                bins = bins.values.to_numpy()
                order = np.argsort(bins, kind="stable")
                own, bins = own.take(pa.array(order)), bins[order]
                lengths = own.column("length").to_numpy()
                before = np.cumsum(lengths) - lengths
                offset = before - before[np.searchsorted(bins, bins)]
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(c) for c in ("id", "piece", "start", "length", "crc")), pa.array((lot.as_py() << 32) + bins), pa.array(offset)],
                    [id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
                )

    columns = f"{id_col} long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return lots.join(packed_lots(lots, capacity), "lot").select("lot", "pieces", "bins").mapInArrow(place, columns)

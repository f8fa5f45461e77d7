"""Near-identical embeddings with the same label, by iterative quantisation.

Rotations learned on a sample turn vectors into balanced binary codes.  Every
code is cut into substrings, each the key of a table: vectors whose codes differ
in fewer places than there are substrings share at least one bucket, and most
others that are close do as well.  Buckets are compared in blocks with the
original vectors, in double precision, and return counts instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerflow.llm.graph import components, local_roots
from peerflow.llm.shared import checkpointed, whole_groups
from peerflow.llm.words import mixed

BLOCK_ROWS = 1024  # a larger bucket is compared in pairs of blocks
SMALL = 2048  # vectors of one label and length that are compared in full, without codes
BUCKET_ROWS = 64  # vectors in a bucket, about, if codes are balanced
RECALL = 0.995  # share of pairs at the threshold that some table has to find
TRIAL_PAIRS = 2000  # on which the recall is measured
BALANCED = 8  # rotations about the mean; if they aren't enough, others turn about the origin


def learn_rotation(x: np.ndarray, seed: int, steps: int = 40) -> np.ndarray:
    """Principal directions of ``x``, turned so that signs lose as little as possible."""
    rng = np.random.default_rng(seed)
    directions = np.linalg.svd(x - x.mean(0), full_matrices=False)[2].T
    y = x @ directions
    turn = np.linalg.qr(rng.normal(size=(y.shape[1], y.shape[1])))[0]
    for _ in range(steps):
        u, _, v = np.linalg.svd(np.sign(y @ turn).T @ y)
        turn = (u @ v).T
    return directions @ turn


def bits_of(x: np.ndarray, centre: np.ndarray, rotation: np.ndarray, width: int) -> np.ndarray:
    """The code of each vector under one rotation, as numbers of ``width`` bits; bits left over are not used."""
    bits = (x - centre) @ rotation > 0
    width = min(width, bits.shape[1])
    tables = bits.shape[1] // width
    return bits[:, : tables * width].reshape(len(x), tables, width) @ (np.int64(1) << np.arange(width))


def pairs_at(x: np.ndarray, cosine: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Made-up pairs of that cosine: sampled vectors moved towards others of the sample, or in any direction."""
    one = x[rng.integers(len(x), size=TRIAL_PAIRS)]
    towards = np.where(np.arange(TRIAL_PAIRS)[:, None] % 2, x[rng.integers(len(x), size=TRIAL_PAIRS)], rng.normal(size=one.shape))
    towards = towards - (towards * one).sum(1, keepdims=True) * one + 1e-12 * rng.normal(size=one.shape)
    towards /= np.linalg.norm(towards, axis=1, keepdims=True)
    two = cosine * one + np.sqrt(1 - cosine**2) * towards
    return one, two / np.linalg.norm(two, axis=1, keepdims=True)


class Codes:
    """Rotations for the vectors of one length, as many as it takes to find nearly all pairs at the threshold.

    Codes about the mean are balanced, which keeps buckets small.  Where all vectors
    have one direction in common, they cut through close pairs, too.  Codes about the
    origin don't: how often they part two vectors depends on their angle alone.
    """

    def __init__(self, x: np.ndarray, width: int, cosine: float):
        self.width, self.turns = width, []
        one, two = pairs_at(x, cosine, np.random.default_rng(0))
        missed = np.ones(len(one), dtype=bool)
        while missed.mean() > 1 - RECALL:
            number = len(self.turns)
            centre = x.mean(0) if number < BALANCED else np.zeros(x.shape[1])
            rotation = learn_rotation(x, number, steps=40 if number < BALANCED else 0)
            codes = (bits_of(side[missed], centre, rotation, width) for side in (one, two))
            missed[missed] = ~np.equal(*codes).any(axis=1)
            self.turns.append((centre, rotation))

    def keys(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([bits_of(x, centre, rotation, self.width) for centre, rotation in self.turns], axis=1)


def table_keys(x: np.ndarray, kind: np.ndarray, codes: Codes | None) -> np.ndarray:
    """For every vector, the bucket it falls in in each table; without codes, all of a kind share one."""
    keys = codes.keys(x).astype(np.uint64) if codes else np.zeros((len(x), 1), dtype=np.uint64)
    tables = np.arange(keys.shape[1], dtype=np.uint64) << np.uint64(40)
    return mixed(mixed(kind.view(np.uint64))[:, None] + keys + tables)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def links_within_buckets(members: DataFrame, cosine: float) -> DataFrame:
    """Links of each vector in a pair of blocks: ``id``, their number ``n``, and ``root``, one it is linked to.

    A pair that meets in several tables counts in the first of them only.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key", "one", "two"]):
            key, one, two, part, ids, size, place = (table.column(c).to_numpy() for c in ("key", "one", "two", "part", "id", "size", "place"))
            vectors = table.column("vector").combine_chunks()
            lists = table.column("keys").combine_chunks()
            keys, first = lists.values.to_numpy(), lists.offsets.to_numpy()
            new = (np.diff(key) != 0) | (np.diff(one) != 0) | (np.diff(two) != 0)
            bounds = np.concatenate([[0], np.flatnonzero(new) + 1, [len(ids)]])
            links, roots = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                x = as_matrix(vectors.slice(a, b - a))
                near = x @ x.T >= cosine
                np.fill_diagonal(near, False)
                if one[a] != two[a]:
                    near &= part[a:b, None] != part[None, a:b]
                if not near.any():
                    continue
                for earlier in range(place[a]):
                    key_then = keys[first[a:b] + earlier]
                    near &= key_then[:, None] != key_then[None, :]
                links[a:b] = near @ size[a:b]
                roots[a:b] = a + local_roots(b - a, *np.nonzero(near))
            found = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(c[found]) for c in (ids, links, ids[roots])], ["id", "n", "root"])

    ready = members.repartition("key", "one", "two").sortWithinPartitions("key", "one", "two")
    return ready.mapInArrow(compare, "id long, n long, root long")


def linked_vectors(embeddings: DataFrame, cosine: float = 0.98, most_rows: int = 20000, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link all vectors of one label whose cosine is at least ``cosine``.

    Rotations are learned on at most ``most_rows`` vectors, chosen by a hash, and
    added until made-up pairs at the threshold are found with a recall of ``RECALL``.
    Labels with few vectors are compared in full.
    Returns one row per row of ``embeddings``: the id, ``n_links``,
    ``component_id`` (the smallest id reached over links) and ``kept`` (it is the
    row's own).

    Vectors that are null, empty or zero, that hold null or non-finite values or
    lack a label, and rows with a null id, link with nothing.  Vectors link with
    those of their own length only.  Equal vectors are compared as one.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0)
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.col(label_col).cast("long").alias("label")).where(usable)
    ids = embeddings.select(F.col(id_col).alias("id"))
    equal = checkpointed(rows.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("size")).select("*", F.size("vector").alias("length")))
    large = checkpointed(equal.groupBy("label", "length").count().where(F.col("count") > SMALL))
    codes = {}
    for length, most in large.groupBy("length").agg(F.max("count")).collect():
        sample = equal.where(F.col("length") == length).orderBy(F.xxhash64("id"), "id").limit(most_rows).select("vector").toPandas()["vector"]
        x = np.stack(sample)
        codes[length] = Codes(x / np.linalg.norm(x, axis=1, keepdims=True), math.ceil(math.log2(most / BUCKET_ROWS)), cosine)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, coded = batch.column("length").to_numpy(), batch.column("large").to_numpy(zero_copy_only=False)
            for length, many in set(zip(lengths.tolist(), coded.tolist(), strict=True)):
                part = batch.filter(pa.array((lengths == length) & (coded == many)))
                kinds = mixed(part.column("label").to_numpy().view(np.uint64)) + np.uint64(length)
                keys = table_keys(as_matrix(part.column("vector")), kinds, codes[length] if many else None)
                offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
                lists = pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "size", "vector")), lists], ["id", "size", "vector", "keys"])

    sized = equal.join(large.select("label", "length", F.lit(True).alias("large")), ["label", "length"], "left")
    sized = sized.select("id", "size", "vector", "label", "length", F.coalesce("large", F.lit(False)).alias("large"))
    coded = checkpointed(sized.mapInArrow(code, "id long, size long, vector array<double>, keys array<long>"))
    keyed = coded.select("id", F.posexplode("keys").alias("place", "key"))
    shared = keyed.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / BLOCK_ROWS).alias("parts"))
    members = keyed.join(shared, "key").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    members = members.select("id", "key", "place", "part", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    found = checkpointed(links_within_buckets(members.join(coded, "id"), cosine))
    groups = components(found, "id", "root").withColumnRenamed("node", "id")
    per_vector = (
        equal.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
        .join(groups, "id", "left")
        .select("label", "vector", F.coalesce("component", "id").alias("component_id"), (F.coalesce("n", F.lit(0)) + F.col("size") - 1).alias("n_links"))
    )
    known = rows.join(per_vector, ["label", "vector"]).groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    own = F.coalesce("component_id", "id")
    return ids.join(known, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), F.coalesce(own == F.col("id"), F.lit(True)).alias("kept")
    )

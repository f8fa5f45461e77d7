"""Near copies: documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

1. Every text is reduced to a MinHash signature.  Texts with the same
   shingles form a class and go on as one row.
2. Signatures are cut into bands; rows and bands follow from the wanted
   recall.  Documents that share a band meet in a bucket.
3. Within a bucket, documents are compared with a few leaders instead of with
   each other, and joined to clusters of possible near copies.
4. Every cluster's full shingle sets are compared, in blocks.  Only here are
   links made.  A block returns a count for each document and a link to one
   other, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerflow.llm.graph import components, local_roots
from peerflow.llm.shared import checkpointed, filtered_by, gathered, text_slices, whole_groups
from peerflow.llm.words import mixed, shingles_of, words_of

BUCKET_ROWS = 4096  # a larger bucket is split
BLOCK_ROWS = 1024  # a larger cluster is compared in pairs of blocks
SKETCH = "id long, a long, b long, bands array<long>, signature binary"


def choose_bands(similarity: float, recall: float, most_hashes: int = 96) -> tuple[int, int]:
    """Bands and rows a band: the most selective split that still finds ``recall`` of the pairs at ``similarity``."""
    best = (1, 1)
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def sketches(docs: DataFrame, bands: int, rows: int, shingle: int) -> DataFrame:
    """Signature, band hashes and a digest of the shingles (``a``, ``b``) of every text that has words."""
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    shifts = mixed(np.arange(1001, bands * rows + 1001, dtype=np.uint64)).astype(np.uint32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                values, first = shingles_of(words_of(part.column("text")), shingle)
                filled = np.flatnonzero(np.diff(first))
                if not len(filled):
                    continue
                starts = first[:-1][filled]
                short = (values >> np.uint64(32)).astype(np.uint32)
                least = np.stack([np.minimum.reduceat(short * f + s, starts) for f, s in zip(factors, shifts, strict=True)], axis=1)
                keys = np.zeros((len(filled), bands), dtype=np.uint64)
                for row in range(rows):
                    keys = mixed(keys + least[:, row::rows].astype(np.uint64) + np.uint64(row + 1))
                keys = mixed(keys ^ np.arange(bands, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(filled)),
                        pa.array(np.add.reduceat(values, starts).view(np.int64)),
                        pa.array(np.add.reduceat(mixed(values), starts).view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(len(filled) + 1, dtype=np.int32) * bands, keys.ravel().view(np.int64)),
                        pa.array([x.tobytes() for x in (least & 0xFF).astype(np.uint8)], pa.binary()),
                    ],
                    ["id", "a", "b", "bands", "signature"],
                )

    return docs.mapInArrow(sketch, SKETCH)


def joined_to_leaders(members: DataFrame, core: float, reach: float) -> DataFrame:
    """Link the members of every bucket (``key``, ``part``) to leaders with a similar signature.

    The first member leads.  All within distance ``reach`` are linked to it; those within
    ``core`` need no further comparison, since whatever is near them is within reach of
    the leader too.  The first of the others leads next.  A document gets one link, to the
    smallest one it is joined with.  A row with ``b`` null names a leader of bucket ``key``.
    """

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key", "part"]):
            key, part, ids = (table.column(c).to_numpy() for c in ("key", "part", "id"))
            signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
            open_, found, leaders = np.arange(len(ids)), [], []
            while len(open_):
                head = np.ones(len(open_), dtype=bool)
                head[1:] = (key[open_[1:]] != key[open_[:-1]]) | (part[open_[1:]] != part[open_[:-1]])
                leaders.append(open_[head])
                leader = open_[head][np.cumsum(head) - 1][~head]
                open_ = open_[~head]
                far = np.concatenate([(signs[open_[k : k + 8192]] != signs[leader[k : k + 8192]]).mean(1) for k in range(0, len(open_), 8192)] or [np.zeros(0)])
                near = far <= reach
                found.append((open_[near], leader[near]))
                open_ = open_[far > core]
            own, number = np.unique(ids, return_inverse=True)
            a, b = (number[np.concatenate([x[side] for x in found])] for side in (0, 1))
            roots, led = own[local_roots(len(own), a, b)], np.concatenate(leaders)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([own, ids[led]])),
                    pa.concat_arrays([pa.array(roots), pa.nulls(len(led), pa.int64())]),
                    pa.concat_arrays([pa.nulls(len(own), pa.int64()), pa.array(key[led])]),
                ],
                ["a", "b", "key"],
            )

    sorted_ = members.repartition("key", "part").sortWithinPartitions("key", "part", "id")
    return sorted_.select("key", "part", "id", "signature").mapInArrow(lead, "a long, b long, key long")


def candidate_clusters(classes: DataFrame, similarity: float, hashes: int) -> DataFrame:
    """Cluster (``node``, ``component``) the documents that may have near copies."""
    noise = 3 * math.sqrt(similarity * (1 - similarity) / hashes)
    core, reach = 0.1, 1 - similarity + noise + 0.1
    keyed = classes.select("id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / BUCKET_ROWS)
    members = keyed.join(shared, "key").select("id", "key", parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).alias("part"))
    members = checkpointed(members.join(classes.select("id", "signature"), "id"))
    links = checkpointed(joined_to_leaders(members, core, reach))
    split = members.where("parts > 1").select("key").distinct()
    if not split.isEmpty():
        leaders = links.where("b is null").select(F.col("a").alias("id"), "key").join(split, "key").withColumn("part", F.lit(0))
        again = leaders.join(classes.select("id", "signature"), "id")
        links = links.union(joined_to_leaders(again, core, reach + 2 * core))
    return components(links.where("b is not null"), "a", "b")


def similar_pairs(first: np.ndarray, owner: np.ndarray, n: int, similarity: float) -> np.ndarray:
    """Which of ``n`` sets are similar, as an ``n`` x ``n`` matrix; ``owner`` has the set of each value in ``first``."""
    _, value, count = np.unique(first, return_inverse=True, return_counts=True)
    sizes = np.bincount(owner, minlength=n)
    common = count[value] > 1
    own, column = owner[common], np.unique(value[common], return_inverse=True)[1]
    both = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    own, column = own[order], column[order]
    wide = max(1, (16 << 20) // (4 * n))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
        start, end = np.searchsorted(column, [low, low + wide])
        held = np.zeros((n, min(wide, int(column[end - 1]) - low + 1)), dtype=np.float32)
        held[own[start:end], column[start:end] - low] = 1
        both += held @ held.T
    return both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-4


def verified_links(members: DataFrame, similarity: float, shingle: int) -> DataFrame:
    """Compare full shingle sets within each cluster, in pairs of blocks.

    Returns rows of ``id``, ``n`` (documents linked to it, copies included) and
    ``root`` (a document it is linked to, over links of this block).
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                values, first = shingles_of(words_of(part.column("text")), shingle)
                rows = [np.unique(values[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in rows])]).astype(np.int32)
                own = pa.ListArray.from_arrays(offsets, np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("component", "parts", "part", "id", "size")), own],
                    ["component", "parts", "part", "id", "size", "shingles"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["component", "one", "two"], rows=256):
            names = ("component", "one", "two", "part", "id", "size")
            cluster, one, two, part, ids, size = (table.column(c).to_numpy() for c in names)
            lists = table.column("shingles").combine_chunks()
            values, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            new = (np.diff(cluster) != 0) | (np.diff(one) != 0) | (np.diff(two) != 0)
            bounds = np.concatenate([[0], np.flatnonzero(new) + 1, [len(ids)]])
            links, roots = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                owner = np.repeat(np.arange(b - a), np.diff(offsets[a : b + 1]))
                near = similar_pairs(values[offsets[a] : offsets[b]], owner, b - a, similarity)
                np.fill_diagonal(near, False)
                if one[a] != two[a]:
                    near &= part[a:b, None] != part[None, a:b]
                links[a:b] = near @ size[a:b]
                roots[a:b] = a + local_roots(b - a, *np.nonzero(near))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, links, ids[roots])], ["id", "n", "root"])

    columns = "component long, parts long, part long, id long, size long"
    full = members.mapInArrow(sets, f"{columns}, shingles array<long>")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    blocks = full.withColumn("other", other).select(
        "component", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "part", "id", "size", "shingles"
    )
    ready = blocks.repartition("component", "one", "two").sortWithinPartitions("component", "one", "two", "id")
    return ready.mapInArrow(compare, "id long, n long, root long")


def near_copies(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, recall: float = 0.999, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by a shingle similarity of at least ``similarity``.

    Returns one row per row of ``docs``: the id, ``group_id`` (the smallest id
    reached over links), ``n_links`` (other documents linked directly, copies
    included) and ``kept`` (it is the one that stays).

    Texts without words, null ones among them, and rows with a null id link with
    nothing and stay.  Texts shorter than a shingle are compared as a whole.
    Rows that share an id count as one document.  Other columns are ignored.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    drawn = checkpointed(sketches(texts, bands, rows, shingle))
    lowest = F.min(F.struct("id", "bands", "signature")).alias("least")
    classes = drawn.groupBy("a", "b").agg(lowest, F.countDistinct("id").alias("size")).select("a", "b", "least.*", "size")
    count = drawn.count()
    classes = checkpointed(gathered(classes, count))
    clusters = checkpointed(gathered(candidate_clusters(classes, similarity, bands * rows), count))
    parts = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    members = clusters.join(parts, "component").join(classes.select(F.col("id").alias("node"), "size"), "node").select(
        F.col("node").alias("id"), "component", "parts", F.pmod(F.xxhash64("node"), "parts").alias("part"), "size"
    )
    members = checkpointed(gathered(members, count))
    own = filtered_by(texts, members.select("id"), "id", "leftsemi")
    found = checkpointed(verified_links(members.join(own, "id"), similarity, shingle))
    found = gathered(found, found.count())
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found, "id", "root").withColumnRenamed("node", "id")
    linked = classes.where("size > 1").select("id").union(groups.select("id")).distinct()
    per_class = (
        classes.join(linked, "id")
        .join(counts, "id", "left")
        .join(groups, "id", "left")
        .select("a", "b", F.coalesce("component", "id").alias("group_id"), (F.coalesce("n", F.lit(0)) + F.col("size") - 1).alias("n_links"))
    )
    per_document = drawn.select("id", "a", "b").join(per_class, ["a", "b"]).groupBy("id").agg(F.min("group_id").alias("group_id"), F.max("n_links").alias("n_links"))
    ids = docs.select(F.col(id_col).alias("id"))
    return ids.join(per_document, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("group_id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns as they were."""
    dropped = near_copies(docs, id_col=id_col, text_col=text_col, **settings).where("not kept").select(F.col(id_col).alias("_id"))
    return filtered_by(docs, checkpointed(dropped), F.col(id_col) == F.col("_id"), "leftanti")

"""Passages that repeat anywhere in a corpus, by sparse suffix sorting.

Of all suffixes of a text, only those that start at a minimiser stay: the run
of ``ANCHOR`` words with the smallest hash within each window of ``length``
words.  A passage that occurs twice has the same minimisers both times, so
sorting the suffixes by their first words makes its occurrences neighbours.
Neighbours are compared over their extension to the left and right, window by
window, which gives the exact bounds of what they share.  Suffixes with the same
whole extension, as in copies, are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerflow.llm.shared import checkpointed, filtered_by, text_slices, whole_groups
from peerflow.llm.words import Words, mixed, words_of

ANCHOR = 12  # words at the start of a suffix that it is sorted by
REACH = 62  # windows around a suffix, one bit each; longer runs start a new suffix
PLACES = np.uint64((1 << 20) - 1)  # low bits of a minimiser's hash, which give way to its place
TEXT = ["id", "version"]  # what a text is known by: its row's id and a hash of the text itself
GROUP_ROWS = 1 << 16  # neighbours compared in one task


class Suffixes(NamedTuple):
    text: np.ndarray  # index of the text
    low: np.ndarray  # first window (word number in the text)
    count: np.ndarray  # windows from there on
    key: np.ndarray  # hash of the first words
    around: np.ndarray  # hash of all windows
    windows: np.ndarray  # hash of every window
    at: np.ndarray  # index of the first one of each suffix in windows


def runs_of_words(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, from hashes of runs of powers of two."""
    size, total, done = 1, np.zeros(len(hashes) - length + 1, dtype=np.uint64), 0
    while True:
        if length & size:
            total = mixed(total * np.uint64(3) + hashes[done : done + len(total)])
            done += size
        if done == length:
            return total
        hashes = mixed(hashes[:-size] * np.uint64(5) + hashes[size:])
        size *= 2


def lowest_around(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    size, low = 1, values
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    return np.minimum(low[: len(values) - width + 1], low[width - size :])


def suffixes_of(words: Words, length: int) -> Suffixes:
    """The retained suffixes of all texts that have at least ``length`` words."""
    if len(words.hashes) < length:
        none = np.zeros(0, dtype=np.int64)
        return Suffixes(none, none, none, none.view(np.uint64), none.view(np.uint64), none.view(np.uint64), none)
    windows = runs_of_words(words.hashes, length)
    starts = runs_of_words(words.hashes, ANCHOR) & ~PLACES | np.arange(len(words.hashes) - ANCHOR + 1, dtype=np.uint64) & PLACES
    chosen = lowest_around(starts, length - ANCHOR + 1)  # of equal starts in a window, the leftmost
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inner = np.flatnonzero(text[: len(windows)] == text[length - 1 :])  # windows within one text
    windows, chosen, text = windows[inner], chosen[inner], text[inner]
    new = np.ones(len(inner), dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    place = np.arange(len(inner)) - np.repeat(at, np.diff(at, append=len(inner)))
    at = np.flatnonzero(place % REACH == 0)
    place = (place % REACH).astype(np.uint64)
    around = np.add.reduceat(mixed(windows + place * np.uint64(0x9E3779B97F4A7C15)), at) if len(at) else windows[:0]
    return Suffixes(text[at], inner[at] - words.first[text[at]], np.diff(at, append=len(inner)), chosen[at] & ~PLACES, around, windows, at)


def retained_suffixes(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = suffixes_of(words_of(part.column("text")), length)
                columns = [found.low.astype(np.int32), found.count.astype(np.int32), found.key.view(np.int64), found.around.view(np.int64)]
                yield pa.RecordBatch.from_arrays([*(part.column(c).take(pa.array(found.text)) for c in TEXT), *map(pa.array, columns)], [*TEXT, "low", "windows", "key", "around"])

    return texts.mapInArrow(run, "id long, version long, low int, windows int, key long, around long")


def compared_neighbours(texts: DataFrame, groups: DataFrame, length: int) -> DataFrame:
    """Which windows around each suffix of ``groups`` occur elsewhere too.

    Returns ``key`` and ``around`` with two bit sets: ``repeated``, and ``first``
    for the windows whose first occurrence is in the group's own first text.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                wanted = part.column("groups")
                owner = pc.list_parent_indices(wanted).to_numpy()
                rows = wanted.flatten()
                found = suffixes_of(words_of(part.column("text")), length)
                place = {pair: k for k, pair in enumerate(zip(found.text.tolist(), found.low.tolist(), strict=True))}
                low = rows.field("low").to_numpy()
                at = np.array([place[pair] for pair in zip(owner.tolist(), low.tolist(), strict=True)], dtype=np.int64)
                sizes = found.count[at]
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                taken = np.arange(offsets[-1]) + np.repeat(found.at[at] - offsets[:-1], sizes)
                hashes = pa.ListArray.from_arrays(offsets.astype(np.int32), found.windows[taken].view(np.int64))
                names = ["key", "around", "low", "n", "parts"]
                yield pa.RecordBatch.from_arrays([*(part.column(c).take(pa.array(owner)) for c in TEXT), *(rows.field(c) for c in names), hashes], [*TEXT, *names, "hashes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key", "part"]):
            lists = table.column("hashes").combine_chunks()
            hashes, owner = lists.flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy()
            sizes = np.bincount(owner, minlength=table.num_rows)
            place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            ids, versions, low, n, parts, part = (table.column(c).to_numpy() for c in (*TEXT, "low", "n", "parts", "part"))
            own = (hashes.view(np.uint64) % parts[owner].astype(np.uint64)).astype(np.int64) == part[owner]
            hashes, owner, place = hashes[own], owner[own], place[own]
            order = np.lexsort((low[owner] + place, versions[owner], ids[owner], hashes))
            hashes, owner, place = hashes[order], owner[order], place[order]
            start = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, dtype=np.int64)
            total = np.add.reduceat(n[owner], start) if len(start) else start
            repeated = np.repeat(total > 1, np.diff(start, append=len(hashes)))
            first = np.zeros(len(hashes), dtype=bool)
            first[start] = True
            bits = np.int64(1) << place
            sums = np.zeros((2, table.num_rows), dtype=np.int64)
            np.add.at(sums[0], owner, bits * repeated)
            np.add.at(sums[1], owner, bits * (repeated & first))
            yield pa.RecordBatch.from_arrays([*(table.column(c).combine_chunks() for c in ("key", "around")), *map(pa.array, sums)], ["key", "around", "repeated", "first"])

    columns = "key long, around long, low int, n long, parts long"
    per_text = groups.groupBy(*TEXT).agg(F.collect_list(F.struct("key", "around", "low", "n", "parts")).alias("groups"))
    per_text = checkpointed(per_text)
    own = filtered_by(texts, per_text.select(*TEXT), TEXT, "leftsemi").join(per_text, TEXT)
    extended = own.mapInArrow(extend, f"id long, version long, {columns}, hashes array<long>")
    dealt = extended.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    neighbours = dealt.repartition("key", "part").sortWithinPartitions("key", "part")
    found = neighbours.mapInArrow(compare, "key long, around long, repeated long, first long")
    return found.groupBy("key", "around").agg(F.bit_or("repeated").alias("repeated"), F.bit_or("first").alias("first"))


def stretches_by_text(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``repeated_passages`` with ``id`` and ``version`` of their text."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version")).where("id is not null")
    suffixes = retained_suffixes(texts, length)
    alike = suffixes.groupBy("key", "around").agg(F.min(F.struct(*TEXT, "low")).alias("at"), F.count("*").alias("n"))
    keys = alike.groupBy("key").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).where("total > 1")
    parts = F.ceil(F.col("kinds") / GROUP_ROWS)
    groups = checkpointed(alike.join(keys, "key").select("key", "around", "at.*", "n", parts.alias("parts")))
    marks = compared_neighbours(texts, groups, length)
    marks = checkpointed(groups.select("key", "around", F.struct(*TEXT, "low").alias("at")).join(marks.where("repeated != 0"), ["key", "around"]))
    found = suffixes.join(marks, ["key", "around"])
    own = F.struct(*TEXT, "low") == F.col("at")
    first = F.when(own, F.col("first")).otherwise(0)
    per_text = found.select(*TEXT, "low", "repeated", first.alias("first")).groupBy(*TEXT).agg(F.collect_list(F.struct("low", "repeated", "first")).alias("marks"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lanes = np.arange(REACH)
        for batch in batches:
            rows = []
            for doc, version, marks in zip(*(batch.column(c).to_pylist() for c in TEXT), batch.column("marks"), strict=True):
                low, repeated, first = (marks.values.field(c).to_numpy() for c in ("low", "repeated", "first"))
                for bits, is_first in ((repeated & first, True), (repeated & ~first, False)):
                    starts = np.unique((low[:, None] + lanes)[(bits[:, None] >> lanes & 1).astype(bool)])
                    if len(starts):
                        cut = np.flatnonzero(np.diff(starts) > length)
                        rows += [(doc, version, int(a), int(b) + length, is_first) for a, b in zip(starts[np.append(0, cut + 1)], starts[np.append(cut, -1)], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((*[pa.int64()] * 4, pa.bool_()))], [*TEXT, "start", "end", "first"])

    return per_text.mapInArrow(stretches, "id long, version long, start long, end long, first boolean")


def repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every stretch of at least ``length`` words that also occurs elsewhere in ``docs``.

    Returns one row per stretch: the id, ``start`` and ``end`` (word numbers, end
    not included) and ``first``, true where none of it has an earlier occurrence
    by id and place.  Case and punctuation don't count, see ``words``.

    Null, empty and shorter texts have no such stretch, and rows with a null id
    are left out.  Different texts that share an id are told apart.  An empty table
    gives an empty result.
    """
    return stretches_by_text(docs, length, id_col, text_col).select(F.col("id").alias(id_col), "start", "end", "first")


def without_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated passage cut out but where it occurs first.

    Documents of which nothing is left are dropped; all others keep their columns.
    """
    later = stretches_by_text(docs, length, id_col, text_col).where("not first")
    cuts = checkpointed(later.groupBy(F.col("id").alias("_id"), F.col("version").alias("_version")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts")))
    same = (F.col(id_col) == F.col("_id")) & (F.xxhash64(text_col) == F.col("_version"))
    touched = filtered_by(docs, cuts.select("_id", "_version"), same, "leftsemi").join(cuts, same).drop("_id", "_version")
    schema = docs.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                words, texts = words_of(part.column(text_col)), []
                for k, (text, cuts) in enumerate(zip(part.column(text_col).to_pylist(), part.column("_cuts").to_pylist(), strict=True)):
                    data, kept, at = (text or "").encode(), [], 0
                    first, last = words.first[k], words.first[k + 1]
                    for span in cuts:
                        kept.append(data[at : words.starts[first + span["start"]]])
                        at = words.starts[first + span["end"]] if first + span["end"] < last else len(data)
                    texts.append(b"".join([*kept, data[at:]]).decode(errors="ignore").strip())
                left = part.set_column(part.schema.get_field_index(text_col), text_col, pa.array(texts, pa.string())).drop_columns(["_cuts"])
                yield left.filter(pc.not_equal(left.column(text_col), ""))

    rest = filtered_by(docs, cuts.select("_id", "_version"), same, "leftanti")
    return rest.unionByName(touched.mapInArrow(cut, schema))

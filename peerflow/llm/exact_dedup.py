"""Exact copies, found by exchanging compressed fingerprints instead of texts.

Every partition sorts the 48-bit fingerprints of its texts, codes the gaps
between them with a Golomb-Rice code and sends each range of the fingerprint
space to its owner.  An owner answers with a bitmap per message that marks
the fingerprints seen more than once.  Only the texts marked in this way are
shuffled, and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerflow.llm.shared import checkpointed, filtered_by, partitions

FINGERPRINT_BITS = 48
MESSAGE = "sender int, owner int, n int, bits int, quotients binary, remainders binary"


def rice_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of sorted numbers: gap quotients in unary, remainders in ``bits`` bits.

    The two parts are kept apart, which lets numpy decode all values at once.
    """
    gaps = np.diff(values, prepend=0)
    bits = max(0, int(np.log2(max(1.0, gaps.mean()))))
    quotients = gaps >> bits
    ends = np.cumsum(quotients + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, dtype=np.uint8)
    unary[ends] = 1
    shifts = np.arange(bits, dtype=np.int64)
    rests = ((gaps[:, None] >> shifts) & 1).astype(np.uint8)
    return bits, np.packbits(unary).tobytes(), np.packbits(rests).tobytes()


def rice_decode(n: int, bits: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.int64) << bits
    if bits:
        rests = np.unpackbits(np.frombuffer(remainders, np.uint8), count=n * bits).reshape(n, bits)
        gaps += rests.astype(np.int64) @ (np.int64(1) << np.arange(bits, dtype=np.int64))
    return np.cumsum(gaps)


def messages_of(fingerprints: np.ndarray, sender: int, owners: int) -> Iterator[tuple]:
    """One message for every owner of a range that these fingerprints fall in.

    A fingerprint that occurs here several times is sent twice, which is
    enough for its owner to see that it repeats.
    """
    values, counts = np.unique(fingerprints, return_counts=True)
    values = np.repeat(values, np.minimum(counts, 2))
    width = -(-(1 << FINGERPRINT_BITS) // owners)
    owner = values // width
    bounds = np.flatnonzero(np.diff(owner, prepend=-1, append=owners))
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        bits, quotients, remainders = rice_encode(values[start:end] - owner[start] * width)
        yield sender, int(owner[start]), int(end - start), bits, quotients, remainders


def repeated(messages: pd.DataFrame) -> pd.DataFrame:
    """The owner's answer: per message, a bitmap of the fingerprints that occur more than once."""
    sent = [rice_decode(*m) for m in messages[["n", "bits", "quotients", "remainders"]].itertuples(index=False)]
    values, counts = np.unique(np.concatenate(sent), return_counts=True)
    twice = values[counts > 1]
    marks = [np.isin(x, twice, assume_unique=False) for x in sent]
    found = np.array([m.any() for m in marks])
    answer = messages.loc[found, ["sender", "owner"]].copy()
    answer["marks"] = [np.packbits(m).tobytes() for m, any_ in zip(marks, found, strict=True) if any_]
    return answer


def suspect_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Fingerprints (column ``fp``) that occur in more than one row."""
    owners = partitions(fingerprints.sparkSession)
    width = -(-(1 << FINGERPRINT_BITS) // owners)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sender = [], 0
        for batch in batches:
            own.append(batch.column("fp").to_numpy())
            sender = batch.column("sender")[0].as_py() if batch.num_rows else sender
        if sum(map(len, own)):
            names = ["sender", "owner", "n", "bits", "quotients", "remainders"]
            kinds = [pa.int32()] * 4 + [pa.binary()] * 2
            rows = zip(*messages_of(np.concatenate(own), sender, owners), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds, strict=True)], names)

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for m in batch.to_pylist():
                values = rice_decode(m["n"], m["bits"], m["quotients"], m["remainders"]) + m["owner"] * width
                marks = np.unpackbits(np.frombuffer(m["marks"], np.uint8), count=m["n"]).astype(bool)
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(values[marks]))], ["fp"])

    sent = checkpointed(fingerprints.withColumn("sender", F.spark_partition_id()).mapInArrow(send, MESSAGE))
    answers = sent.groupBy("owner").applyInPandas(repeated, "sender int, owner int, marks binary")
    return sent.join(answers, ["sender", "owner"]).mapInArrow(receive, "fp long").distinct()


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents of identical text; the largest id of each group stays.

    Returns one row per row of ``docs``: the id, ``keep_id``, ``group_size``
    (rows with this text), ``kept`` and ``text_sha256``.

    A null text counts as empty, and all empty texts are copies of each other.
    A row with a null id stays only if its whole group has null ids.  Rows that
    repeat an id together with its text all carry the verdict of that id.  An
    empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    fingerprint = F.shiftrightunsigned(F.xxhash64("text"), 64 - FINGERPRINT_BITS)
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("fp", fingerprint)
    digests = checkpointed(texts.select("id", "fp", F.unhex(F.sha2("text", 256)).alias("sha")))
    suspects = filtered_by(texts, checkpointed(suspect_fingerprints(digests.select("fp"))), "fp", "leftsemi")
    same = suspects.groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("n")).where("n > 1")
    groups = same.select(F.unhex(F.sha2("text", 256)).alias("sha"), "keep_id", "n")
    alone = F.col("n").isNull()
    return digests.join(groups, "sha", "left").select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each different text, all columns as they were.

    Rows that repeat both id and text are reduced to one of them.
    """
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    marks = exact_copies(docs, id_col, text_col).select(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha"), "kept")
    marks = checkpointed(marks)
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (digest == F.col("_sha"))
    repeats = marks.where("kept").groupBy("_id", "_sha").count().where("count > 1").drop("count")
    leave = checkpointed(marks.where("not kept").drop("kept").union(repeats))
    rest = filtered_by(docs, leave, same, "leftanti")
    if repeats.isEmpty():
        return rest
    return rest.unionByName(filtered_by(docs, repeats, same, "leftsemi").dropDuplicates([id_col, text_col]))

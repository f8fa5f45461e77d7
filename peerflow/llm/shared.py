"""Small helpers that several corpus jobs use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerflow.session import checkpointed

__all__ = ["checkpointed", "filtered_by", "gathered", "read_table", "partitions", "text_slices", "whole_groups"]

SLICE_BYTES = 4 << 20
BROADCAST_ROWS = 1 << 20  # of a few short columns: some tens of MB
TASK_ROWS = 50_000  # of a few short columns: the least that is worth a task of its own
FEWEST_TASKS = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def filtered_by(rows: DataFrame, keys: DataFrame, on: str | list[str] | Column, how: str) -> DataFrame:
    """Semi or anti join of rows with long texts and stored keys.

    Up to ``BROADCAST_ROWS`` keys go to the texts; beyond that, both sides are
    shuffled.
    """
    few = keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(keys) if few else keys, on, how)


def gathered(rows: DataFrame, count: int) -> DataFrame:
    """``rows``, about ``count`` short ones, in no more partitions than they need.

    Every task of a shuffle or checkpoint leaves files of its own.  Where steps repeat over few
    rows, those of nearly empty partitions would take far more disk than the rows.
    """
    return rows.coalesce(max(FEWEST_TASKS, count // TASK_ROWS))


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice come to ``limit`` bytes or are a single row.

    Working memory then follows the slice, however many long texts Spark has
    put into one batch.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 4096) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal keys is cut.

    Each table holds many whole groups, so that numpy can work on all of them
    at once instead of once per group.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            held.append(part)
            count += part.num_rows
            if count < rows:
                continue
            table = pa.Table.from_batches(held)
            cut = last_group_start(table, keys)
            if cut:
                yield table.slice(0, cut)
                rest = table.slice(cut).combine_chunks().to_batches()
                held, count = rest, table.num_rows - cut
    if count:
        yield pa.Table.from_batches(held)


def last_group_start(table: pa.Table, keys: list[str]) -> int:
    differs = np.zeros(table.num_rows, dtype=bool)
    for key in keys:
        values = table.column(key).to_numpy()
        differs |= values != values[-1]
    other = np.flatnonzero(differs)
    return int(other[-1]) + 1 if len(other) else 0

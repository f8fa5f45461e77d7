"""Outputs of a job that runs in batches, each batch committed exactly once.

A batch writes its outputs into fresh folders, then one commit record.  The
record names every folder that readers see from then on, so outputs of one
batch appear together or not at all, and a batch that stopped halfway is simply
ignored.  Nothing is ever overwritten or deleted.

The next batch reads only the record before its own.  To keep that record
short, every ``fan_in`` folders of one output are merged into one of the next
level when a batch commits.  A row is thus rewritten once a level, and a
batch opens a number of folders that grows with the logarithm of the number
of batches before it.  Merging is part of the commit: a stop in between leaves
the old folders in force.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = "last_seq long, parts array<struct<name: string, folder: string, level: int>>"


class Part(NamedTuple):
    name: str  # the output it belongs to
    folder: str  # relative to the log's folder
    level: int  # how often its rows have been merged


class State(NamedTuple):
    last_seq: int | None
    parts: list[Part]


class MissingBatch(RuntimeError):
    """A batch can't start because the one before it was never committed here."""


class BatchLog:
    """The committed outputs under ``folder``; ``merges`` says how rows of an output are condensed when merged."""

    def __init__(self, spark: SparkSession, folder: str, merges: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None, fan_in: int = 8):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.merges = merges or {}
        self.fan_in = fan_in

    def _commits(self, suffix: str = "") -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.folder}/_commits{suffix}")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def _state_after(self, batch_id: int) -> State | None:
        found = self._commits(f"/batch_id={batch_id}")
        record = found.first() if found else None
        return State(record.last_seq, [Part(*part) for part in record.parts]) if record else None

    def latest(self) -> int | None:
        """The number of the newest committed batch."""
        found = self._commits()
        if found is None or "batch_id" not in found.columns:
            return None
        return found.agg(F.max(F.col("batch_id").cast("int"))).first()[0]

    def open(self, batch_id: int) -> Batch | None:
        """Start a batch on what the one before it has left; None if it is committed already."""
        if self._state_after(batch_id):
            return None
        before = self._state_after(batch_id - 1) if batch_id else State(None, [])
        if before is None:
            raise MissingBatch(f"batch {batch_id - 1} is not in {self.folder}")
        return Batch(self, batch_id, before)

    def open_next(self) -> Batch:
        """Start the batch after the newest one."""
        latest = self.latest()
        return self.open(0 if latest is None else latest + 1)

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of output ``name`` in all committed batches."""
        latest = self.latest()
        return self.rows(self._state_after(latest).parts if latest is not None else [], name, schema)

    def rows(self, parts: list[Part], name: str, schema: T.StructType) -> DataFrame:
        folders = [f"{self.folder}/{part.folder}" for part in parts if part.name == name]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)


class Batch:
    """One attempt at a batch; its outputs count once it is committed."""

    def __init__(self, log: BatchLog, batch_id: int, before: State):
        self.log = log
        self.batch_id = batch_id
        self.before = before
        self.parts = list(before.parts)

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of output ``name`` as earlier batches have left them."""
        return self.log.rows(self.before.parts, name, schema)

    def write(self, name: str, rows: DataFrame, replace: bool = False) -> DataFrame:
        """Add ``rows`` to an output, or let them take the place of all earlier ones; returns them as stored."""
        if replace:
            self.parts = [part for part in self.parts if part.name != name]
        return self._store(name, rows, 0)

    def _store(self, name: str, rows: DataFrame, level: int) -> DataFrame:
        part = Part(name, f"{name}/{self.batch_id}-{level}-{uuid.uuid4().hex}", level)
        path = f"{self.log.folder}/{part.folder}"
        rows.write.mode("errorifexists").parquet(path)
        self.parts.append(part)
        return self.log.spark.read.schema(rows.schema).parquet(path)

    def _merge_full_levels(self) -> None:
        for name in sorted({part.name for part in self.parts}):
            level = 0
            while len(full := [part for part in self.parts if part.name == name and part.level == level]) >= self.log.fan_in:
                rows = self.log.spark.read.parquet(*(f"{self.log.folder}/{part.folder}" for part in full))
                self.parts = [part for part in self.parts if part not in full]
                level += 1
                self._store(name, self.log.merges.get(name, lambda same: same)(rows), level)

    def commit(self, last_seq: int | None = None) -> None:
        """Make this batch's outputs visible; ``last_seq`` is the highest sequence number applied so far."""
        self._merge_full_levels()
        record = self.log.spark.createDataFrame([(last_seq, self.parts)], COMMIT_SCHEMA)
        record.write.mode("errorifexists").parquet(f"{self.log.folder}/_commits/batch_id={self.batch_id}/attempt={uuid.uuid4().hex}")

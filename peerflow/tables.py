"""The ten tables as one immutable bundle of DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from peerflow.schema import COMMAND_SCHEMAS, SCHEMAS, TABLE_NAMES


@dataclass(frozen=True)
class Tables:
    """One consistent state of the school's tables.

    Operators are pure functions of a ``Tables`` value: they never change it,
    they return new frames.
    """

    peers: DataFrame
    tasks: DataFrame
    checks: DataFrame
    p2p: DataFrame
    verter: DataFrame
    transferred_points: DataFrame
    friends: DataFrame
    recommendations: DataFrame
    xp: DataFrame
    time_tracking: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        return replace(self, **frames)

    def items(self):
        for f in fields(self):
            yield f.name, getattr(self, f.name)


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    schema = SCHEMAS.get(name) or COMMAND_SCHEMAS[name]
    return spark.read.schema(schema).parquet(_path(root, name))


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Load the ten tables stored as Parquet under ``root``."""
    return Tables(**{name: read_table(spark, root, name) for name in TABLE_NAMES})


def empty_tables(spark: SparkSession) -> Tables:
    """Ten empty tables with the declared schemas."""
    return Tables(**{name: spark.createDataFrame([], SCHEMAS[name]) for name in TABLE_NAMES})


def unique_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """Collapse rows that are copies of one row (they share their key).

    De-duplicating on the key alone shuffles by that key, so a later join on
    it reuses the partitioning.  Copies are whole-row equal, so callers filter
    rows before collapsing them: the filter then reaches the Parquet scan.
    """
    return df.dropDuplicates([key])

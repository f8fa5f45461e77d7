"""Export jobs: write stored tables as delimited text and read them back.

Each job writes into a fresh run folder (never over an input) and returns
the written files read back with the import reader, without its rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerflow.plans.io import run_folder
from peerflow.schema import TABLE_NAMES
from peerflow.sources import loading
from peerflow.sources.delimited import read_delimited
from peerflow.tables import load_tables

DELIMITER = ","


def export_one(spark: SparkSession, root: str, table: str, delimiter: str = DELIMITER) -> DataFrame:
    path = f"{run_folder(spark, 'export')}/{table}.csv"
    loading.export_table(load_tables(spark, root), table, path, delimiter)
    return read_delimited(spark, path, table, delimiter)


def export_peers(spark: SparkSession, root: str) -> DataFrame:
    return export_one(spark, root, "peers")


def export_tasks(spark: SparkSession, root: str) -> DataFrame:
    return export_one(spark, root, "tasks")


def export_checks(spark: SparkSession, root: str) -> DataFrame:
    return export_one(spark, root, "checks")


def export_p2p(spark: SparkSession, root: str) -> DataFrame:
    return export_one(spark, root, "p2p")


def export_verter(spark: SparkSession, root: str) -> DataFrame:
    return export_one(spark, root, "verter")


def export_transferred_points(spark: SparkSession, root: str) -> DataFrame:
    return export_one(spark, root, "transferred_points")


def export_friends(spark: SparkSession, root: str) -> DataFrame:
    return export_one(spark, root, "friends")


def export_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return export_one(spark, root, "recommendations")


def export_xp(spark: SparkSession, root: str) -> DataFrame:
    return export_one(spark, root, "xp")


def export_time_tracking(spark: SparkSession, root: str) -> DataFrame:
    return export_one(spark, root, "time_tracking")


def table_counts(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each frame."""
    counts = [df.agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
              for n, df in frames.items()]
    return reduce(DataFrame.unionByName, counts)


def export_all(spark: SparkSession, root: str, delimiter: str = DELIMITER) -> DataFrame:
    """Write all ten tables under the file names the full import reads; count the written rows."""
    folder = run_folder(spark, "export-all")
    paths = loading.export_all(load_tables(spark, root), folder, delimiter)
    return table_counts(spark, {t: read_delimited(spark, paths[t], t, delimiter) for t in TABLE_NAMES})

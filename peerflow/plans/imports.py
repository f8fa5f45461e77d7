"""Imports that store their result: delimited files appended to stored tables, all or nothing.

Each job takes the stored tables and the file or folder to load, and returns
the merged table as written to a new folder under the session's shared one.
The stored tables themselves are never changed.  A file that breaks a rule
raises ``ImportRejected``.  Where the stored tables are themselves results of
these jobs, ``trusted=True`` checks the new rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerflow.plans.io import run_folder, write_new
from peerflow.plans.transfers import table_counts
from peerflow.sources import loading
from peerflow.tables import Tables


def import_table(spark: SparkSession, stored: Tables, table: str, path: str, delimiter: str = ",", multi_line: bool | None = None, trusted: bool = False) -> DataFrame:
    """Append the rows of one file to ``table``."""
    merged = loading.import_table(spark, stored, table, path, delimiter, multi_line, trusted)
    return write_new(merged, f"{run_folder(spark, 'import')}/{table}")


def import_all(spark: SparkSession, stored: Tables, folder: str, delimiter: str = ",", apply_rules: bool = False, multi_line: bool | None = None, trusted: bool = False) -> DataFrame:
    """Append the ten files of ``folder``, validated together; returns the rows of each stored table."""
    done = loading.import_all(spark, stored, folder, delimiter, apply_rules, multi_line, trusted)
    out = run_folder(spark, "import-all")
    return table_counts(spark, {name: write_new(rows, f"{out}/{name}") for name, rows in done.tables.items()})


def import_p2p_with_ledger(spark: SparkSession, stored: Tables, path: str, delimiter: str = ",", multi_line: bool | None = None, trusted: bool = False) -> DataFrame:
    """Append reviews and let their Starts pay; returns the ledger afterwards."""
    p2p, ledger = loading.import_p2p_with_ledger(spark, stored, path, delimiter, multi_line, trusted)
    out = run_folder(spark, "import-p2p")
    write_new(p2p, f"{out}/p2p")
    return write_new(ledger, f"{out}/transferred_points")


def import_xp_checked(spark: SparkSession, stored: Tables, path: str, delimiter: str = ",", multi_line: bool | None = None, trusted: bool = False) -> DataFrame:
    """Append awards, refusing the whole file if any award breaks the XP rules."""
    merged = loading.import_xp_checked(spark, stored, path, delimiter, multi_line, trusted)
    return write_new(merged, f"{run_folder(spark, 'import-xp')}/xp")

"""All-or-nothing imports and exports of the ten tables.

An import reads a delimited file with the declared schema, appends its rows
to the stored table and validates the merged tables with every constraint.
Any violation fails the whole import and nothing is returned for writing;
otherwise the merged tables are returned.  ``trusted`` says that the stored
tables come from earlier imports, so that only new rows need checking.

New ids are always the stored maximum plus a sequence number, so after a load
every later id exceeds the loaded ones without a separate counter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerflow.operators.ledger import apply_payments, paid_pairs
from peerflow.operators.quality import validate_added, validate_all
from peerflow.operators.writes import CODE, xp_reasons
from peerflow.schema import KEYS, TABLE_NAMES
from peerflow.session import checkpointed, new_run_dir, stored_rows
from peerflow.sources.delimited import bad_times, read_delimited_raw, typed, write_delimited
from peerflow.tables import Tables

# How many violations an exception message quotes; the full set is stored.
QUOTED_VIOLATIONS = 20


class ImportRejected(Exception):
    """The load broke a rule; nothing was appended.

    ``path`` has the table of all violations, ``sample`` the first of them.
    """

    def __init__(self, path: str, sample: list):
        self.path = path
        self.sample = sample
        super().__init__(f"import rejected; all violations are in {path}, the first: {sample}")


def _file_name(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.csv"


def _check(violations: DataFrame) -> None:
    violations = checkpointed(violations)
    sample = violations.limit(QUOTED_VIOLATIONS).collect()
    if sample:
        path = f"{new_run_dir(violations.sparkSession, 'rejected')}/violations"
        violations.write.parquet(path)
        raise ImportRejected(path, [tuple(r) for r in sample])


def _time_violations(raw: DataFrame, table: str) -> DataFrame:
    return bad_times(raw, table).select(
        F.lit(table).alias("table_name"), F.lit("time_format").alias("rule"),
        F.lit("time_us").alias("column_name"), F.col(KEYS[table]).cast("string").alias("key"),
    )


@dataclass(frozen=True)
class Loaded:
    """Merged tables after a successful load and the rows the files added."""

    tables: Tables
    loaded: dict[str, DataFrame]


def load_files(spark: SparkSession, stored: Tables, files: dict[str, str], delimiter: str, multi_line: bool | None = None, trusted: bool = False) -> Loaded:
    """Append files ``{table: path}`` to the stored tables, validating all of them together."""
    loaded, merged, problems = {}, {}, []
    for table, path in files.items():
        raw = stored_rows(read_delimited_raw(spark, path, table, delimiter, multi_line))  # parsed once
        problems.append(_time_violations(raw, table))
        loaded[table] = typed(raw, table)
        merged[table] = stored.get(table).unionByName(loaded[table])
    tables = stored.with_tables(**merged)
    violations = validate_added(stored, loaded) if trusted else validate_all(tables, tuple(files))
    for extra in problems:
        violations = violations.unionByName(extra)
    _check(violations)
    return Loaded(tables=tables, loaded=loaded)


def import_table(spark: SparkSession, stored: Tables, table: str, path: str, delimiter: str, multi_line: bool | None = None, trusted: bool = False) -> DataFrame:
    """Stored rows plus every file row of ``table``; raises :class:`ImportRejected` on any violation."""
    return load_files(spark, stored, {table: path}, delimiter, multi_line, trusted).tables.get(table)


def import_p2p_with_ledger(spark: SparkSession, stored: Tables, path: str, delimiter: str, multi_line: bool | None = None, trusted: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load reviews; each loaded Start pays its reviewer a point. Returns (p2p, ledger)."""
    done = load_files(spark, stored, {"p2p": path}, delimiter, multi_line, trusted)
    ledger = apply_payments(done.tables.transferred_points, paid_pairs(done.loaded["p2p"], done.tables.checks))
    return done.tables.p2p, ledger


def _refuse_bad_awards(tables: Tables, awards: DataFrame, semantics: str = CODE) -> None:
    refused = xp_reasons(tables, awards.select("id", "check_id", "xp_amount"), semantics).where(
        F.col("reason").isNotNull()
    )
    _check(
        refused.select(
            F.lit("xp").alias("table_name"), F.col("reason").alias("rule"),
            F.lit("xp_amount").alias("column_name"), F.col("id").cast("string").alias("key"),
        )
    )


def import_xp_checked(spark: SparkSession, stored: Tables, path: str, delimiter: str, multi_line: bool | None = None, trusted: bool = False) -> DataFrame:
    """Load awards, refusing the whole file if any award breaks the XP rules."""
    done = load_files(spark, stored, {"xp": path}, delimiter, multi_line, trusted)
    _refuse_bad_awards(stored, done.loaded["xp"])
    return done.tables.xp


def import_all(
    spark: SparkSession, stored: Tables, folder: str, delimiter: str, apply_rules: bool = False, multi_line: bool | None = None, trusted: bool = False
) -> Loaded:
    """Load the ten files ``<table>.csv`` of ``folder``, validated together, all or nothing.

    With ``apply_rules`` the loaded reviews pay the ledger and every loaded
    award must pass the XP rules.
    """
    done = load_files(spark, stored, {t: _file_name(folder, t) for t in TABLE_NAMES}, delimiter, multi_line, trusted)
    if not apply_rules:
        return done
    _refuse_bad_awards(done.tables, done.loaded["xp"])
    ledger = apply_payments(done.tables.transferred_points, paid_pairs(done.loaded["p2p"], done.tables.checks))
    return Loaded(tables=done.tables.with_tables(transferred_points=ledger), loaded=done.loaded)


def export_table(t: Tables, table: str, path: str, delimiter: str) -> None:
    """Write one whole table as delimited text with a header."""
    write_delimited(t.get(table), path, table, delimiter)


def export_all(t: Tables, folder: str, delimiter: str) -> dict[str, str]:
    """Write all ten tables under the names the full import reads; returns their paths."""
    paths = {}
    for table in TABLE_NAMES:
        paths[table] = _file_name(folder, table)
        export_table(t, table, paths[table], delimiter)
    return paths

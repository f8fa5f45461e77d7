"""Write-rule jobs: apply the stored command tables to the stored tables.

Each job stores its decisions (with the reason of every refusal) and the
rows it adds as new tables in a fresh run folder, never over an input, and
returns the stored decisions ``(seq, accepted)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerflow.operators import writes
from peerflow.plans import defaults as d
from peerflow.plans.io import run_folder, write_new
from peerflow.tables import load_tables, read_table


def store_result(result: writes.BatchResult, out: str) -> DataFrame:
    """Write a batch result under ``out`` and return its stored decisions."""
    for name, rows in result.added.items():
        write_new(rows, f"{out}/added/{name}")
    if result.ledger is not None:
        write_new(result.ledger, f"{out}/transferred_points")
    decisions = write_new(result.decisions, f"{out}/decisions")
    return decisions.select("seq", "accepted")


def _commands(spark: SparkSession, root: str, kind: str | None) -> DataFrame:
    commands = read_table(spark, root, "check_commands")
    if kind is None:
        return commands
    return commands.where(F.col("kind") == kind).drop("kind")


def add_xp(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    result = writes.add_xp(t, read_table(spark, root, "xp_requests"))
    return store_result(result, run_folder(spark, "add-xp"))


def add_xp_spec(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    result = writes.add_xp(t, read_table(spark, root, "xp_requests"), semantics=writes.SPEC)
    return store_result(result, run_folder(spark, "add-xp-spec"))


def add_p2p(spark: SparkSession, root: str, as_of=d.COMMANDS_AS_OF) -> DataFrame:
    t = load_tables(spark, root)
    result = writes.add_p2p(t, _commands(spark, root, "p2p"), as_of)
    return store_result(result, run_folder(spark, "add-p2p"))


def add_verter(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    commands = _commands(spark, root, "verter").drop("checking_peer")
    return store_result(writes.add_verter(t, commands), run_folder(spark, "add-verter"))


def add_verter_spec(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    commands = _commands(spark, root, "verter").drop("checking_peer")
    return store_result(writes.add_verter(t, commands, semantics=writes.SPEC), run_folder(spark, "add-verter-spec"))


def apply_check_commands(spark: SparkSession, root: str, as_of=d.COMMANDS_AS_OF) -> DataFrame:
    t = load_tables(spark, root)
    result = writes.apply_check_commands(t, _commands(spark, root, None), as_of)
    return store_result(result, run_folder(spark, "commands"))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids for the stored XP requests above every stored XP id, in ``seq`` order."""
    t = load_tables(spark, root)
    return writes.assign_ids(t.xp, read_table(spark, root, "xp_requests"))

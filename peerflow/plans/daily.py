"""The school's day: waiting commands and award requests become the next state of the tables.

A store is a folder with the rows that each day added.  All rows of a day appear
together, once its commit record is written, or not at all: readers look only at
committed days, so a run that fails halfway leaves nothing to clean up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerflow.operators import writes
from peerflow.plans import defaults as d
from peerflow.plans.io import run_folder
from peerflow.schema import SCHEMAS
from peerflow.streaming.batchlog import BatchLog
from peerflow.tables import Tables, load_tables, read_table

GROWING = ("checks", "p2p", "verter", "xp")
LEDGER = "transferred_points"


def current_tables(spark: SparkSession, stored: Tables, store: str) -> Tables:
    """``stored`` as all committed days of the store have left it."""
    log = BatchLog(spark, store)
    frames = {name: stored.get(name).unionByName(log.read(name, SCHEMAS[name])) for name in GROWING}
    if log.latest() is not None:  # each day writes the whole ledger
        frames[LEDGER] = log.read(LEDGER, SCHEMAS[LEDGER])
    return stored.with_tables(**frames)


def store_day(
    spark: SparkSession, stored: Tables, commands: DataFrame, requests: DataFrame, as_of: dt.date, store: str, on_error: str = "set_aside"
) -> DataFrame:
    """Apply one day's commands and requests to the store; returns its decisions ``(source, seq, accepted, reason)``.

    Refused rows are kept whole, with the reason, as ``refused_check_commands`` and
    ``refused_xp_requests``.  With ``on_error="raise"`` a refusal raises
    ``CommandsRefused`` before anything is written.  Days follow each other: one run at a time may write to a store.
    """
    result = writes.apply_daily_batch(current_tables(spark, stored, store), commands, requests, as_of, on_error)
    day = BatchLog(spark, store).open_next()
    for name in GROWING:
        day.write(name, result.added[name])
    day.write(LEDGER, result.ledger, replace=True)
    refused = result.decisions.where(~F.col("accepted"))
    for source, rows in (("check_commands", commands), ("xp_requests", requests)):
        reasons = refused.where(F.col("source") == source).select("seq", "reason")
        day.write(f"refused_{source}", rows.join(reasons, "seq"))
    decisions = day.write("decisions", result.decisions)
    day.commit()
    return decisions.select("source", "seq", "accepted", "reason")


def apply_daily_batch(spark: SparkSession, root: str, as_of: dt.date = d.COMMANDS_AS_OF, on_error: str = "set_aside", store: str | None = None) -> DataFrame:
    """Apply all waiting commands and award requests under ``root``; ``store`` is a new one by default."""
    commands, requests = read_table(spark, root, "check_commands"), read_table(spark, root, "xp_requests")
    decided = store_day(spark, load_tables(spark, root), commands, requests, as_of, store or run_folder(spark, "daily"), on_error)
    return decided.select("source", "seq", "accepted")

"""Streaming jobs over the tables under a data folder.

The command and log tables are read as file streams; each job runs until
the available input is processed (``availableNow``) and returns the
stream's final result.  Outputs and the checkpoint live in a fresh run
folder under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerflow.plans import defaults as d
from peerflow.plans.io import run_folder
from peerflow.streaming import streams
from peerflow.tables import load_tables, read_table


def _source(root: str, name: str) -> str:
    """The stored table, one file or a folder of part files; as a pattern, since a stream takes no single file."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def stream_transfer_points(spark: SparkSession, root: str) -> DataFrame:
    """The ledger kept current from the review log read as a stream."""
    out = run_folder(spark, "stream-ledger")
    query = streams.stream_transfer_points(spark, _source(root, "p2p"), read_table(spark, root, "checks"), out)
    query.awaitTermination()
    return streams.current_ledger(spark, out)


def stream_xp(spark: SparkSession, root: str) -> DataFrame:
    """Decisions on the XP requests read as a stream."""
    out = run_folder(spark, "stream-xp")
    query = streams.stream_xp(spark, _source(root, "xp_requests"), lambda: load_tables(spark, root), out)
    query.awaitTermination()
    return streams.decisions(spark, out).select("seq", "accepted")


def stream_commands(spark: SparkSession, root: str, as_of=d.COMMANDS_AS_OF) -> DataFrame:
    """Decisions on the review and test commands read as a stream."""
    out = run_folder(spark, "stream-commands")
    query = streams.stream_commands(spark, _source(root, "check_commands"), load_tables(spark, root), as_of, out)
    query.awaitTermination()
    return streams.decisions(spark, out).select("seq", "accepted")


def stream_presence(spark: SparkSession, root: str) -> DataFrame:
    """Who is on campus after the gate log has been read as a stream."""
    out = run_folder(spark, "stream-presence")
    streams.stream_presence(spark, _source(root, "time_tracking"), out).awaitTermination()
    return streams.current_presence(spark, out)

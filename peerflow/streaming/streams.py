"""Write rules and the campus list on Structured Streaming.

Each stream gives the same final result as its batch job over all rows,
whatever the batch boundaries, stops and restarts.  Every micro-batch starts
from the tables as all earlier committed batches left them and commits its own
outputs once, by batch id (see ``batchlog``), so no stream needs a state store.

* ``stream_transfer_points`` keeps the ids of paid reviews sorted by id, and a
  batch looks a review up only in the ranges of ids that it holds itself.
* ``stream_xp`` and ``stream_commands`` run the batch job on every micro-batch.
  New ids start above the tables as they were when the stream began, and
  ``seq`` rises across batches, so ids do not depend on batch boundaries.
* ``stream_presence`` keeps each peer's latest gate row.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from peerflow.operators import writes
from peerflow.operators.attendance import latest_gate_rows, present_peers
from peerflow.operators.ledger import apply_payments
from peerflow.schema import COMMAND_SCHEMAS, ENTERED, LEFT, SCHEMAS, START
from peerflow.streaming.batchlog import Batch, BatchLog
from peerflow.tables import Tables, unique_rows

PAID_REVIEWS = "paid_reviews"
PAYMENTS = "ledger_payments"
DECISIONS = "decisions"
GATE_ROWS = "latest_gate_rows"
ID_SPANS = 64  # ranges of ids in which a batch looks for reviews that were paid before

DECISION_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType())]
)
PAID_SCHEMA = T.StructType([f for f in SCHEMAS["p2p"] if f.name in ("id", "check_id", "checking_peer")])
PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("checking_peer", T.StringType()),
        T.StructField("checked_peer", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("first_id", T.LongType()),
    ]
)


def _read_stream(spark: SparkSession, source: str, schema: T.StructType, options: dict[str, str] | None) -> DataFrame:
    return spark.readStream.schema(schema).options(**(options or {})).parquet(source)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------------ ledger

def summed_payments(payments: DataFrame) -> DataFrame:
    """One row per pair of peers: reviews paid and the first of their ids."""
    return payments.groupBy("checking_peer", "checked_peer").agg(F.sum("n").alias("n"), F.min("first_id").alias("first_id"))


def sorted_by_id(rows: DataFrame) -> DataFrame:
    """Rows stored so that every file, and every row group in it, holds a narrow range of ids."""
    return rows.repartitionByRange("id").sortWithinPartitions("id")


def id_ranges(rows: DataFrame, spans: int = ID_SPANS) -> Column:
    """A condition on ``id`` that holds for all ids of ``rows`` and for few others.

    The ids are cut into at most ``spans`` spans of one width, each narrowed to the
    ids in it.  So one late row among new ones adds a range of a single id.
    """
    low, high = rows.agg(F.min("id"), F.max("id")).first()
    if low is None:
        return F.lit(False)
    span = F.floor((F.col("id") - low) / ((high - low) // spans + 1))
    ranges = rows.where("id is not null").groupBy(span.alias("span")).agg(F.min("id").alias("low"), F.max("id").alias("high")).collect()
    return functools.reduce(operator.or_, (F.col("id").between(r.low, r.high) for r in ranges))


def _ledger_log(spark: SparkSession, out: str) -> BatchLog:
    return BatchLog(spark, out, {PAID_REVIEWS: sorted_by_id, PAYMENTS: summed_payments})


def stream_transfer_points(
    spark: SparkSession,
    source: str,
    checks: DataFrame,
    out: str,
    options: dict[str, str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count review Starts per (reviewer, reviewed) as review rows arrive.

    Copies of a row share its id.  A copy pays nothing, however long after the
    first one it arrives.  Rows without an id can't be told from copies and pay nothing.
    """
    log = _ledger_log(spark, out)
    owners = unique_rows(checks).select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer"))
    starts = _read_stream(spark, source, SCHEMAS["p2p"], options).where((F.col("state") == START) & F.col("id").isNotNull())

    def pay(rows: DataFrame, batch_id: int) -> None:
        batch = log.open(batch_id)
        if batch is None:
            return
        paid_before = batch.read(PAID_REVIEWS, PAID_SCHEMA).select("id").where(id_ranges(rows))
        unpaid = unique_rows(rows.select(*PAID_SCHEMA.names)).join(paid_before, "id", "left_anti")
        paid = batch.write(PAID_REVIEWS, sorted_by_id(unpaid))
        pairs = paid.join(owners, "check_id").groupBy("checking_peer", "checked_peer")
        batch.write(PAYMENTS, pairs.agg(F.count("*").alias("n"), F.min("id").alias("first_id")))
        batch.commit()

    return _start(starts.writeStream.foreachBatch(pay), f"{out}/_checkpoint", available_now)


def current_ledger(spark: SparkSession, out: str) -> DataFrame:
    """The ledger kept by :func:`stream_transfer_points`: reviews paid per pair."""
    payments = summed_payments(_ledger_log(spark, out).read(PAYMENTS, PAYMENT_SCHEMA))
    return payments.select("checking_peer", "checked_peer", F.col("n").alias("points_amount"))


# ---------------------------------------------------------------- presence

def _presence_log(spark: SparkSession, out: str) -> BatchLog:
    return BatchLog(spark, out, {GATE_ROWS: latest_gate_rows})


def stream_presence(
    spark: SparkSession, source: str, out: str, options: dict[str, str] | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep each peer's latest gate row as gate rows arrive, some of them late or repeated."""
    log = _presence_log(spark, out)
    gates = _read_stream(spark, source, SCHEMAS["time_tracking"], options).where(F.col("state").isin(ENTERED, LEFT))

    def update(rows: DataFrame, batch_id: int) -> None:
        batch = log.open(batch_id)
        if batch is None:
            return
        batch.write(GATE_ROWS, latest_gate_rows(rows))
        batch.commit()

    return _start(gates.writeStream.foreachBatch(update), f"{out}/_checkpoint", available_now)


def current_presence(spark: SparkSession, out: str) -> DataFrame:
    """Who is on campus after every committed batch of :func:`stream_presence`."""
    return present_peers(_presence_log(spark, out).read(GATE_ROWS, SCHEMAS["time_tracking"]))


# --------------------------------------------------------------------- XP

def stream_xp(
    spark: SparkSession,
    source: str,
    current: Callable[[], Tables],
    out: str,
    options: dict[str, str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Route XP requests to accepted (appended to ``added/xp``) or refused, per micro-batch.

    ``current`` returns the tables afresh; each batch reads them again.
    """
    log = BatchLog(spark, out)
    starting = current()

    def route(requests: DataFrame, batch_id: int) -> None:
        batch = log.open(batch_id)
        if batch is None:
            return
        t = current()
        t = t.with_tables(xp=t.xp.unionByName(batch.read("added_xp", SCHEMAS["xp"])))
        result = writes.add_xp(t, requests, bases=starting)
        batch.write("added_xp", result.added["xp"])
        batch.write(DECISIONS, result.decisions)
        batch.commit()

    stream = _read_stream(spark, source, COMMAND_SCHEMAS["xp_requests"], options)
    return _start(stream.writeStream.foreachBatch(route), f"{out}/_checkpoint", available_now)


def decisions(spark: SparkSession, out: str) -> DataFrame:
    """Every committed decision ``(seq, accepted, reason)`` of a stream."""
    return BatchLog(spark, out).read(DECISIONS, DECISION_SCHEMA)


# --------------------------------------------------------------- commands

def _commands_log(spark: SparkSession, out: str) -> BatchLog:
    return BatchLog(spark, out, {PAYMENTS: summed_payments})


def _with_added(stored: Tables, added: Callable[[str, T.StructType], DataFrame]) -> Tables:
    """The stored tables plus the rows that committed batches have added to them."""
    names = ("checks", "p2p", "verter")
    return stored.with_tables(**{name: stored.get(name).unionByName(added(f"added_{name}", SCHEMAS[name])) for name in names})


class OutOfOrderCommands(ValueError):
    """A micro-batch holds commands at or below a sequence number already applied."""


def _require_rising_seq(batch: Batch, commands: DataFrame) -> int | None:
    """Commands must arrive in rising ``seq`` across batches; refuse a batch that goes back.

    The commit record before the batch says how far earlier ones came.  Returns
    how far this one comes.
    """
    done = batch.before.last_seq
    low, high = commands.agg(F.min("seq"), F.max("seq")).first()
    if None not in (done, low) and low <= done:
        raise OutOfOrderCommands(f"batch {batch.batch_id} starts at seq {low}, already applied up to {done}")
    return done if high is None else high


def stream_commands(
    spark: SparkSession,
    source: str,
    stored: Tables,
    as_of: dt.date,
    out: str,
    options: dict[str, str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply review and test commands per micro-batch, each batch seeing all earlier ones."""
    log = _commands_log(spark, out)

    def apply(commands: DataFrame, batch_id: int) -> None:
        batch = log.open(batch_id)
        if batch is None:
            return
        last_seq = _require_rising_seq(batch, commands)
        t = _with_added(stored, batch.read)
        result = writes.apply_check_commands(t, commands, as_of, bases=stored)
        for name, rows in result.added.items():
            batch.write(f"added_{name}", rows)
        paid = result.added["p2p"].where(F.col("state") == START).join(
            t.checks.unionByName(result.added["checks"]).select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer")),
            "check_id",
        )
        batch.write(PAYMENTS, paid.groupBy("checking_peer", "checked_peer").agg(F.count("*").alias("n"), F.min("id").alias("first_id")))
        batch.write(DECISIONS, result.decisions)
        batch.commit(last_seq)

    stream = _read_stream(spark, source, COMMAND_SCHEMAS["check_commands"], options)
    return _start(stream.writeStream.foreachBatch(apply), f"{out}/_checkpoint", available_now)


def commands_ledger(spark: SparkSession, stored: Tables, out: str) -> DataFrame:
    """The stored ledger after every committed batch's payments."""
    return apply_payments(stored.transferred_points, summed_payments(_commands_log(spark, out).read(PAYMENTS, PAYMENT_SCHEMA)))


def commands_tables(spark: SparkSession, stored: Tables, out: str) -> Tables:
    """The tables after every committed batch."""
    t = _with_added(stored, _commands_log(spark, out).read)
    return t.with_tables(transferred_points=commands_ledger(spark, stored, out))

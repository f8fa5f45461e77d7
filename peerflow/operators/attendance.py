"""Attendance: how long each peer stays on campus per day, from the gate log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerflow.functions import int_div
from peerflow.functions.columns import MICROS_PER_SECOND
from peerflow.schema import ENTERED, LEFT
from peerflow.tables import Tables, unique_rows

SLICE_US = 60 * MICROS_PER_SECOND

def campus_time(t: Tables) -> DataFrame:
    """Per (peer, date): closed visits, seconds on campus, open visits and stray exits.

    A day's gate rows (copies once, states 1 and 2 only) are ordered by
    (time_us, id).  An entry immediately followed by an exit is a closed
    visit lasting until that exit; an entry followed by another entry or by
    nothing is an open visit; an exit not immediately after an entry is a
    stray exit.  The ordering window holds one peer's rows of one day.
    """
    rows = unique_rows(t.time_tracking.where(F.col("state").isin(ENTERED, LEFT)))
    day = Window.partitionBy("peer", "date").orderBy("time_us", "id")
    marked = rows.select(
        "peer", "date", "time_us", "state",
        F.lead("state").over(day).alias("next_state"),
        F.lead("time_us").over(day).alias("next_us"),
        F.lag("state").over(day).alias("prev_state"),
    )
    entry = F.col("state") == ENTERED
    closed = entry & (F.col("next_state") == LEFT)
    return marked.groupBy("peer", "date").agg(
        F.count_if(closed).alias("visits"),
        F.coalesce(
            int_div(F.sum(F.when(closed, F.col("next_us") - F.col("time_us"))), F.lit(MICROS_PER_SECOND)),
            F.lit(0).cast("long"),
        ).alias("seconds"),
        F.count_if(entry & ~F.coalesce(F.col("next_state") == LEFT, F.lit(False))).alias("open_visits"),
        F.count_if(~entry & ~F.coalesce(F.col("prev_state") == ENTERED, F.lit(False))).alias("stray_exits"),
    )


def campus_peak(t: Tables, slice_us: int = SLICE_US) -> DataFrame:
    """Per date, the most peers on campus at one time and the earliest time it was reached.

    A peer's last gate row at a time says whether it is on campus from then on.
    Arrivals and departures are summed per time, and running totals stay within
    slices of the day of ``slice_us``.  Each slice gives its own change and peak; only
    these meet per day, so no task holds a whole day's gate rows.
    """
    rows = t.time_tracking.where(F.col("state").isin(ENTERED, LEFT) & F.col("time_us").isNotNull() & F.col("date").isNotNull())
    last = rows.groupBy("peer", "date", "time_us").agg((F.max_by("state", "id") == ENTERED).cast("long").alias("inside"))
    before = F.lag("inside", 1, 0).over(Window.partitionBy("peer", "date").orderBy("time_us"))
    moments = last.withColumn("change", F.col("inside") - before).groupBy("date", "time_us").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("slice", int_div(F.col("time_us"), F.lit(slice_us)))
    present = F.sum("change").over(Window.partitionBy("date", "slice").orderBy("time_us"))
    slices = moments.withColumn("present", present).groupBy("date", "slice").agg(
        F.sum("change").alias("change"), F.max(F.struct("present", (-F.col("time_us")).alias("early"))).alias("peak")
    )
    earlier = Window.partitionBy("date").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("peak.present") + F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (
        slices.select("date", F.struct(total.alias("present"), "peak.early").alias("peak"))
        .groupBy("date")
        .agg(F.max("peak").alias("peak"))
        .where("peak.present > 0")
        .select("date", F.col("peak.present").alias("peak_peers"), (-F.col("peak.early")).alias("peak_us"))
    )


def latest_gate_rows(rows: DataFrame) -> DataFrame:
    """Each peer's gate row with the greatest date, then time, then id."""
    latest = rows.groupBy("peer").agg(F.max(F.struct("date", "time_us", "id", "state")).alias("last"))
    return latest.select("last.id", "peer", "last.date", "last.time_us", "last.state")


def present_peers(rows: DataFrame) -> DataFrame:
    """Per peer, the time of its latest gate row, and whether it is on campus.

    Everyone starts a day outside.  So a peer is on campus if its latest row is an
    entry on the latest day in ``rows``.
    """
    latest = latest_gate_rows(rows)
    today = rows.agg(F.max("date").alias("today"))
    inside = (F.col("state") == ENTERED) & (F.col("date") == F.col("today"))
    return latest.crossJoin(F.broadcast(today)).select(
        "peer", F.col("date").alias("last_date"), F.col("time_us").alias("last_us"), inside.alias("on_campus")
    )

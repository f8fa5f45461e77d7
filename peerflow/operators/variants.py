"""Reports as the programme's specification states them.

Where the specification asks for a different answer than the coded report,
the answer is a separate function here; the coded report stays unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerflow.functions import in_block, month_name, percent_2dp, percent_floor
from peerflow.functions.columns import NOON_US
from peerflow.operators.outcomes import block_tasks, check_outcomes
from peerflow.operators.runs import days_with_run
from peerflow.operators.reports import _birthday_match, _entries_of_known_peers, _top_votes, _vote_counts
from peerflow.schema import ENTERED, LEFT
from peerflow.tables import Tables, unique_rows


def awarded_tasks_spec(t: Tables) -> DataFrame:
    """XP awards of successful checks only, with peer and task code."""
    xp = unique_rows(t.xp)
    passed = check_outcomes(t).where("is_success").select("id", "peer", "task")
    return xp.join(passed, xp["check_id"] == passed["id"]).select(
        "peer", F.substring_index("task", "_", 1).alias("task"), F.col("xp_amount").alias("xp")
    )


def stayed_on_campus_spec(t: Tables, day: dt.date) -> DataFrame:
    """Peers who entered on ``day`` and left at most once; the last exit is not leaving."""
    rows = unique_rows(t.time_tracking.where(F.col("date") == F.lit(day)))
    return (
        rows.groupBy("peer")
        .agg(F.count_if(F.col("state") == ENTERED).alias("entries"), F.count_if(F.col("state") == LEFT).alias("exits"))
        .where((F.col("entries") >= 1) & (F.col("exits") <= 1))
        .select("peer")
    )


def block_finishers_spec(t: Tables, block: str) -> DataFrame:
    """Peers who passed every task of the block, dated by the last first-pass date."""
    titles = block_tasks(t, block)
    size = titles.agg(F.count("*").alias("size")).where(F.col("size") > 0)
    passed = check_outcomes(t).where("is_success").join(
        titles.withColumnRenamed("title", "task"), "task", "left_semi"
    )
    first_pass = passed.groupBy("peer", "task").agg(F.min("date").alias("first_date"))
    per_peer = first_pass.groupBy("peer").agg(F.count("*").alias("passed"), F.max("first_date").alias("date"))
    return (
        per_peer.join(F.broadcast(size), per_peer["passed"] == size["size"]).select("peer", "date").orderBy("date")
    )


def recommended_reviewer_spec(t: Tables) -> DataFrame:
    """Most recommended reviewer among a peer's friends, friendship mutual, one vote per friend."""
    edges = t.friends.select("peer1", "peer2").union(t.friends.select("peer2", "peer1"))
    friends = edges.where(F.col("peer1") != F.col("peer2")).distinct().withColumn("fw", F.lit(1).cast("long"))
    recs = t.recommendations.select("peer", "recommended_peer").distinct().withColumn("rw", F.lit(1).cast("long"))
    return _top_votes(_vote_counts(friends, recs))


def block_participation_spec(t: Tables, block1: str, block2: str) -> DataFrame:
    """Percent of known peers in four disjoint groups: only block1, only block2, both, neither."""
    started = t.checks.groupBy("peer").agg(
        F.bool_or(in_block(F.col("task"), block1)).alias("b1"),
        F.bool_or(in_block(F.col("task"), block2)).alias("b2"),
    )
    peers = t.peers.select(F.col("nickname").alias("peer")).distinct()
    flags = peers.join(started, "peer", "left")
    b1 = F.coalesce(F.col("b1"), F.lit(False))
    b2 = F.coalesce(F.col("b2"), F.lit(False))
    counts = flags.agg(
        F.count("*").alias("n"),
        F.count_if(b1 & ~b2).alias("c1"),
        F.count_if(~b1 & b2).alias("c2"),
        F.count_if(b1 & b2).alias("c3"),
        F.count_if(~b1 & ~b2).alias("c4"),
    )
    return counts.select(
        percent_2dp(F.col("c1"), F.col("n")).alias("only_block1"),
        percent_2dp(F.col("c2"), F.col("n")).alias("only_block2"),
        percent_2dp(F.col("c3"), F.col("n")).alias("both_blocks"),
        percent_2dp(F.col("c4"), F.col("n")).alias("neither_block"),
    )


def birthday_checks_spec(t: Tables) -> DataFrame:
    """Percent of all peers who ever passed, and who ever failed, a check on their birthday."""
    per_peer = (
        _birthday_match(check_outcomes(t), t)
        .groupBy("peer")
        .agg(F.bool_or("is_success").alias("passed"), F.bool_or("is_failure").alias("failed"))
    )
    peers = t.peers.select(F.col("nickname").alias("peer")).distinct()
    flags = peers.join(per_peer, "peer", "left")
    counts = flags.agg(
        F.count("*").alias("n"),
        F.count_if(F.coalesce("passed", F.lit(False))).alias("p"),
        F.count_if(F.coalesce("failed", F.lit(False))).alias("f"),
    )
    return counts.select(
        percent_2dp(F.col("p"), F.col("n")).alias("passed_pct"),
        percent_2dp(F.col("f"), F.col("n")).alias("failed_pct"),
    )


def lucky_days_spec(t: Tables, n: int) -> DataFrame:
    """Days with a run of at least ``n`` lucky checks in a row, by review start time.

    Per day, checks are ordered by (start_us, id); pending checks are
    skipped.  A lucky check passed, did not fail, and its best award reaches
    80% of its task's positive maximum; any other check breaks the run.  The
    runs are found by :func:`peerflow.operators.runs.days_with_run`, which
    spreads a busy day over many tasks.
    """
    outcomes = check_outcomes(t).where(
        F.col("date").isNotNull() & F.col("start_us").isNotNull() & (F.col("is_success") | F.col("is_failure"))
    )
    best = t.xp.groupBy("check_id").agg(F.max("xp_amount").alias("best_xp"))
    tasks = t.tasks.select(F.col("title").alias("task"), "max_xp")
    rows = outcomes.join(best, outcomes["id"] == best["check_id"], "left").join(tasks, "task", "left")
    lucky = (
        F.col("is_success")
        & ~F.col("is_failure")
        & (F.col("max_xp") > 0)
        & (F.col("best_xp").cast("long") * 5 >= F.col("max_xp").cast("long") * 4)
    )
    flagged = rows.select("date", "start_us", "id", F.coalesce(lucky, F.lit(False)).alias("lucky"))
    return days_with_run(flagged, n).select(F.col("date").alias("lucky_day"))


def frequent_leavers_spec(t: Tables, m: int, n: int, as_of: dt.date) -> DataFrame:
    """Peers with more than ``m`` exits in the window, each day's final exit not counted."""
    first = as_of - dt.timedelta(days=n)
    exits = unique_rows(
        t.time_tracking.where((F.col("state") == LEFT) & F.col("date").between(F.lit(first), F.lit(as_of)))
    )
    per_day = exits.groupBy("peer", "date").agg((F.count("*") - 1).alias("extra"))
    return per_day.groupBy("peer").agg(F.sum("extra").alias("total")).where(F.col("total") > m).select("peer")


def early_entry_share_spec(t: Tables) -> DataFrame:
    """Per birth month, the truncated percent of its peers' entries made before noon."""
    per_month = (
        _entries_of_known_peers(t)
        .groupBy(F.month("birthday").alias("m"))
        .agg(F.count_if(F.col("time_us") < NOON_US).alias("early"), F.count("*").alias("n"))
    )
    return per_month.select(
        month_name(F.col("m"), pad=False).alias("month"),
        percent_floor(F.col("early"), F.col("n")).cast("int").alias("early_entries"),
    )

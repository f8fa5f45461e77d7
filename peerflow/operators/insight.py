"""What the logs say about peers over time: cohorts, reviewers and whole profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerflow.operators.outcomes import check_outcomes
from peerflow.schema import ENTERED, FAILURE, START, SUCCESS
from peerflow.session import checkpointed
from peerflow.tables import Tables, unique_rows


def cohort_activity(t: Tables) -> DataFrame:
    """Per starting month and later month, how many of the peers who started then still make and pass checks.

    A peer starts in the month of its first check.  Checks are first reduced to one row
    per peer and month, so the busiest peer has no more rows than there are months.
    """
    dated = check_outcomes(t).where(F.col("date").isNotNull())
    month = F.trunc("date", "month").alias("month")
    months = checkpointed(dated.groupBy("peer", month).agg(F.bool_or("is_success").alias("passed")))
    started = months.groupBy("peer").agg(F.min("month").alias("cohort_month"))
    active = months.join(started, "peer").groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_peers"), F.count_if("passed").alias("passing_peers")
    )
    last = months.agg(F.max("month").alias("last"))
    every_month = F.explode(F.expr("sequence(cohort_month, last, interval 1 month)"))
    cohorts = started.groupBy("cohort_month").agg(F.count("*").alias("cohort_peers"))
    return cohorts.crossJoin(F.broadcast(last)).select("cohort_month", "cohort_peers", every_month.alias("month")).join(
        active, ["cohort_month", "month"], "left"
    ).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later"), "cohort_peers",
        *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("active_peers", "passing_peers")),
    )


def review_reliability(t: Tables) -> DataFrame:
    """Per reviewer, how many checks it passed that were tested, how many of them the test failed, and
    how many one would expect from the tasks: each counts as the share of failed ones among all tested
    passes of its task.

    Passes are counted per reviewer and task first; the shares come from those counts.
    """
    passes = t.p2p.where(F.col("state") == SUCCESS).select("checking_peer", "check_id").distinct()
    tests = t.verter.where(F.col("state").isin(SUCCESS, FAILURE)).groupBy("check_id").agg(
        F.bool_or(F.col("state") == FAILURE).alias("failed")
    )
    tasks = unique_rows(t.checks).select(F.col("id").alias("check_id"), "task")
    counts = passes.join(tests, "check_id").join(tasks, "check_id").groupBy("checking_peer", "task").agg(
        F.count("*").alias("n"), F.count_if("failed").alias("failed")
    )
    counts = checkpointed(counts)
    shares = counts.groupBy("task").agg((F.sum("failed") / F.sum("n")).alias("share"))
    return counts.join(shares, "task").groupBy("checking_peer").agg(
        F.sum("n").alias("tested_passes"),
        F.sum("failed").alias("overturned"),
        F.sum(F.col("n") * F.col("share")).alias("expected_overturned"),
    )


PROFILE = (
    "xp", "passed_tasks", "failed_checks", "pending_checks", "points_change",
    "reviews_given", "friends", "recommended_by", "campus_days",
)


def peer_profiles(t: Tables) -> DataFrame:
    """One row per peer: XP, passed tasks, failed and pending checks, points, reviews given, friends,
    recommendations and days on campus; 0 where nothing is known.

    Every log is reduced to one row per peer it names.  The rows of all logs are then added up in
    one aggregation, instead of a join for each log.
    """
    checks = checkpointed(check_outcomes(t).select("id", "peer", "task", "is_success", "is_failure"))
    owners = checks.select(F.col("id").alias("check_id"), "peer")
    per_task = checks.groupBy("peer", "task").agg(
        F.bool_or("is_success").cast("long").alias("passed"),
        F.count_if("is_failure").alias("failed"),
        F.count_if(~F.col("is_success") & ~F.col("is_failure")).alias("pending"),
    )
    starts = unique_rows(t.p2p.where(F.col("state") == START)).join(owners.select("check_id"), "check_id", "left_semi")
    points = t.transferred_points.distinct()

    def pairs(rows: DataFrame, peer: str, other: str) -> DataFrame:
        return rows.where(F.col(peer) != F.col(other)).select(F.col(peer).alias("peer"), F.col(other).alias("other"))

    def totals(rows: DataFrame, peer: str = "peer", **sums: Column) -> DataFrame:
        return rows.groupBy(F.col(peer).alias("peer")).agg(*(total.alias(name) for name, total in sums.items()))

    amount, one = F.sum("points_amount"), F.count("*")
    known = [
        totals(unique_rows(t.xp).join(owners, "check_id"), xp=F.sum("xp_amount")),
        totals(per_task, passed_tasks=F.sum("passed"), failed_checks=F.sum("failed"), pending_checks=F.sum("pending")),
        totals(points, "checking_peer", points_change=amount),
        totals(points, "checked_peer", points_change=-amount),
        totals(starts, "checking_peer", reviews_given=one),
        totals(pairs(t.friends, "peer1", "peer2").union(pairs(t.friends, "peer2", "peer1")).distinct(), friends=one),
        totals(pairs(t.recommendations, "recommended_peer", "peer").distinct(), recommended_by=one),
        totals(t.time_tracking.where(F.col("state") == ENTERED).select("peer", "date").distinct(), campus_days=one),
    ]
    everything = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), known)
    summed = everything.groupBy("peer").agg(*(F.sum(name).alias(name) for name in PROFILE))
    peers = t.peers.select(F.col("nickname").alias("peer")).distinct()
    return peers.join(summed, "peer", "left").select("peer", *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in PROFILE))

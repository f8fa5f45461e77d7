"""Reports over the school's tables.

Each function takes a :class:`~peerflow.tables.Tables` and its parameters and
returns a lazy DataFrame.  Facts are aggregated before they are joined, hot
keys are left to partial aggregation and adaptive skew handling, and only
one-row scalars are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerflow.functions import in_block, month_name, percent_floor
from peerflow.functions.columns import NOON_US
from peerflow.operators.outcomes import block_tasks, check_outcomes
from peerflow.schema import ENTERED, LEFT
from peerflow.session import checkpointed
from peerflow.tables import Tables, unique_rows


def net_transfers(t: Tables) -> DataFrame:
    """Net points between each unordered pair of peers, smaller name first.

    ``points_amount`` is what ``peer1`` earned from ``peer2`` minus the
    reverse; several rows of one direction are summed, zeros are kept, and a
    self-pair nets to 0.
    """
    a, b = F.col("checking_peer"), F.col("checked_peer")
    amount = F.col("points_amount").cast("long")
    signed = F.when(a == b, F.lit(0).cast("long")).when(a < b, amount).otherwise(-amount)
    return (
        t.transferred_points.select(F.least(a, b).alias("peer1"), F.greatest(a, b).alias("peer2"), signed.alias("v"))
        .groupBy("peer1", "peer2")
        .agg(F.sum("v").alias("points_amount"))
    )


def awarded_tasks(t: Tables) -> DataFrame:
    """Every XP award with its peer and the task code before the first '_'."""
    xp = unique_rows(t.xp)
    checks = unique_rows(t.checks).select("id", "peer", "task")
    return xp.join(checks, xp["check_id"] == checks["id"], "inner").select(
        "peer", F.substring_index("task", "_", 1).alias("task"), F.col("xp_amount").alias("xp")
    )


def stayed_on_campus(t: Tables, day: dt.date) -> DataFrame:
    """Peers with an entry on ``day`` and no exit at all that day."""
    day_rows = t.time_tracking.where(F.col("date") == F.lit(day))
    return (
        day_rows.groupBy("peer")
        .agg(
            F.bool_or(F.col("state") == ENTERED).alias("entered"),
            F.bool_or(F.col("state") == LEFT).alias("left"),
        )
        .where(F.col("entered") & ~F.coalesce(F.col("left"), F.lit(False)))
        .select("peer")
    )


def _signed_legs(ledger: DataFrame) -> DataFrame:
    """Each ledger row as +amount to the reviewer and -amount to the reviewed."""
    amount = F.col("points_amount").cast("long")
    legs = F.explode(
        F.array(
            F.struct(F.col("checking_peer").alias("peer"), amount.alias("v")),
            F.struct(F.col("checked_peer").alias("peer"), (-amount).alias("v")),
        )
    )
    return ledger.select(legs.alias("leg")).select("leg.peer", "leg.v")


def _changes_for_peers(t: Tables, legs: DataFrame) -> DataFrame:
    totals = legs.groupBy("peer").agg(F.sum("v").alias("points_change"))
    peers = t.peers.select(F.col("nickname").alias("peer"))
    return peers.join(totals, "peer", "left").select(
        "peer", F.coalesce(F.col("points_change"), F.lit(0).cast("long")).alias("points_change")
    )


def points_change(t: Tables) -> DataFrame:
    """Earned minus paid review points of every peer, 0 if inactive; change descending."""
    return _changes_for_peers(t, _signed_legs(t.transferred_points)).orderBy(F.desc("points_change"))


def points_change_from_net(t: Tables) -> DataFrame:
    """The same changes built from :func:`net_transfers`; change then peer descending."""
    net = net_transfers(t)
    legs = net.select(
        F.explode(
            F.array(
                F.struct(F.col("peer1").alias("peer"), F.col("points_amount").alias("v")),
                F.struct(F.col("peer2").alias("peer"), (-F.col("points_amount")).alias("v")),
            )
        ).alias("leg")
    ).select("leg.peer", "leg.v")
    return _changes_for_peers(t, legs).orderBy(F.desc("points_change"), F.desc("peer"))


def top_task_per_day(t: Tables) -> DataFrame:
    """Most-checked task of each day, any outcome, all ties kept.

    Counting first leaves one row per (day, task), so the per-day maximum
    runs on a tiny frame whatever the number of checks.
    """
    counts = (
        unique_rows(t.checks.where(F.col("date").isNotNull())).groupBy("date", "task").agg(F.count("*").alias("n"))
    )
    best = counts.groupBy("date").agg(F.max("n").alias("n"))
    return counts.join(best, ["date", "n"]).select(F.col("date").alias("day"), "task")


def block_finishers(t: Tables, block: str) -> DataFrame:
    """Peers who passed the block's greatest title, with their first passing date."""
    last = block_tasks(t, block).agg(F.max("title").alias("last_title")).where(F.col("last_title").isNotNull())
    passed = check_outcomes(t).where("is_success")
    return (
        passed.join(F.broadcast(last), passed["task"] == last["last_title"], "inner")
        .groupBy("peer")
        .agg(F.min("date").alias("date"))
        .orderBy("date")
    )


def _vote_counts(friends: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Votes (peer, recommended_peer, votes) from weighted friend and recommendation edges.

    Both edge lists are reduced to distinct pairs with a weight before the
    join, so repeated rows multiply weights instead of rows.
    """
    votes = friends.join(recommendations, friends["peer1"] == recommendations["peer"], "inner").where(
        F.col("recommended_peer") != F.col("peer2")
    )
    return votes.groupBy(F.col("peer2").alias("peer"), "recommended_peer").agg(
        F.sum(F.col("fw") * F.col("rw")).alias("votes")
    )


def _top_votes(votes: DataFrame) -> DataFrame:
    """Candidates with the peer's highest vote count, ties kept.

    ``rank() == 1`` is planned with a partial group limit before the shuffle:
    each task forwards only its local top ties per peer, and the votes are
    computed once.
    """
    ranked = votes.withColumn("r", F.rank().over(Window.partitionBy("peer").orderBy(F.desc("votes"))))
    return ranked.where(F.col("r") == 1).select("peer", "recommended_peer").orderBy("peer", "recommended_peer")


def recommended_reviewer(t: Tables) -> DataFrame:
    """For each peer, the reviewer most recommended by peers that list it as a friend.

    A friends row (peer1, peer2) carries peer1's recommendations to peer2;
    only rows whose peer1 is a known peer vote.  Ties are kept.
    """
    peers = t.peers.select(F.col("nickname").alias("peer1"))
    friends = (
        t.friends.join(peers, "peer1", "left_semi").groupBy("peer1", "peer2").agg(F.count("*").alias("fw"))
    )
    recs = t.recommendations.groupBy("peer", "recommended_peer").agg(F.count("*").alias("rw"))
    return _top_votes(_vote_counts(friends, recs))


def block_participation(t: Tables, block1: str, block2: str) -> DataFrame:
    """Counts of peers who started block1, block2, both, and (among known peers) neither."""
    started = t.checks.groupBy("peer").agg(
        F.bool_or(in_block(F.col("task"), block1)).alias("b1"),
        F.bool_or(in_block(F.col("task"), block2)).alias("b2"),
    )
    peers = t.peers.select(F.col("nickname").alias("peer"), F.lit(True).alias("known")).distinct()
    both = started.join(peers, "peer", "full_outer")
    b1 = F.coalesce(F.col("b1"), F.lit(False))
    b2 = F.coalesce(F.col("b2"), F.lit(False))
    known = F.coalesce(F.col("known"), F.lit(False))
    return both.agg(
        F.count_if(b1).alias("started_block1"),
        F.count_if(b2).alias("started_block2"),
        F.count_if(b1 & b2).alias("started_both"),
        F.count_if(known & ~b1 & ~b2).alias("started_neither"),
    )


def _birthday_match(outcomes: DataFrame, t: Tables) -> DataFrame:
    peers = t.peers.where(F.col("birthday").isNotNull()).select(F.col("nickname").alias("peer"), "birthday")
    return outcomes.join(peers, "peer", "inner").where(
        (F.month("date") == F.month("birthday")) & (F.dayofmonth("date") == F.dayofmonth("birthday"))
    )


def birthday_checks(t: Tables) -> DataFrame:
    """Truncated percent of birthday checks that passed and that failed."""
    matched = _birthday_match(check_outcomes(t), t)
    n = F.count("*")
    return matched.agg(
        percent_floor(F.count_if("is_success"), n).alias("successful"),
        percent_floor(F.count_if("is_failure"), n).alias("unsuccessful"),
    )


def passed_two_not_third(t: Tables, t1: str, t2: str, t3: str) -> DataFrame:
    """Peers who passed ``t1`` and ``t2`` but never ``t3`` (full titles)."""
    passed = check_outcomes(t).where(F.col("task").isin(t1, t2, t3) & F.col("is_success"))
    flags = passed.groupBy("peer").agg(
        F.bool_or(F.col("task") == t1).alias("f1"),
        F.bool_or(F.col("task") == t2).alias("f2"),
        F.bool_or(F.col("task") == t3).alias("f3"),
    )
    return flags.where(F.col("f1") & F.col("f2") & ~F.col("f3")).select("peer")


def prerequisite_depth(t: Tables) -> DataFrame:
    """Steps from a root task (depth 0) to each task reachable from one.

    Pointer jumping: every task holds an ancestor and its distance, and each
    round replaces the ancestor by the ancestor's ancestor, doubling the
    distance covered.  Every round is stored, so plans stay short, and settles
    at least one more task as long as any still leads to a root.  Tasks in or
    below a cycle never do, and a chain through a missing title loses its rows
    at the failed join, so both are omitted.
    """
    hops = t.tasks.select(
        F.col("title").alias("task"),
        F.col("parent_task").alias("anc"),
        F.when(F.col("parent_task").isNull(), 0).otherwise(1).alias("dist"),
    )
    before = None
    while True:
        hops = checkpointed(hops)
        climbing = hops.where(F.col("anc").isNotNull())
        left = climbing.count()
        if left in (0, before):
            break
        before = left
        up = hops.select(F.col("task").alias("anc"), F.col("anc").alias("anc2"), F.col("dist").alias("dist2"))
        jumped = climbing.join(up, "anc").select("task", F.col("anc2").alias("anc"), (F.col("dist") + F.col("dist2")).alias("dist"))
        hops = hops.where(F.col("anc").isNull()).unionByName(jumped)
    return hops.where(F.col("anc").isNull()).select("task", F.col("dist").cast("int").alias("prev_count"))


def _task_matches(t: Tables, check_tasks: DataFrame) -> DataFrame:
    """Pairs (task, max_xp) of a check task value and each catalogue title occurring in it.

    ``_`` in a title matches any one character and ``%`` any run, as in SQL
    LIKE; a backslash is a character like others.  The pattern join runs on distinct task values against the
    fixed-size catalogue, so no fact row ever meets a nested loop.
    """
    pattern = F.concat(F.lit("%"), F.replace("title", F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    return check_tasks.join(t.tasks.select("title", "max_xp"), F.like(F.col("task"), pattern)).select(
        "task", "max_xp"
    )


def lucky_days(t: Tables, n: int) -> DataFrame:
    """Days with at least ``n`` awards worth 80% or more of a matching task's maximum.

    Checks need a date and any review row; outcomes are not read.  A title
    occurring inside another counts once per match.
    """
    reviewed = t.p2p.select(F.col("check_id").alias("id")).distinct()
    checks = unique_rows(t.checks.where(F.col("date").isNotNull())).join(reviewed, "id", "left_semi")
    awards = unique_rows(t.xp.where(F.col("xp_amount").isNotNull()))
    facts = awards.join(checks, awards["check_id"] == checks["id"]).select("date", "task", "xp_amount")
    matches = _task_matches(t, checks.select("task").distinct())
    qualifying = facts.join(matches, "task").where(
        (F.col("max_xp") > 0) & (F.col("xp_amount").cast("long") * 5 >= F.col("max_xp").cast("long") * 4)
    )
    return (
        qualifying.groupBy("date").agg(F.count("*").alias("n")).where(F.col("n") >= n).select(F.col("date").alias("lucky_day"))
    )


def top_xp_peer(t: Tables) -> DataFrame:
    """The peer or peers with the highest total XP, every recorded award counting."""
    xp = unique_rows(t.xp)
    checks = unique_rows(t.checks).select("id", "peer")
    totals = (
        xp.join(checks, xp["check_id"] == checks["id"]).groupBy("peer").agg(F.sum("xp_amount").alias("xp"))
    )
    best = totals.agg(F.max("xp").alias("best"))
    return totals.join(F.broadcast(best), totals["xp"] == best["best"]).select("peer", "xp")


def early_arrivers(t: Tables, before_us: int, n: int) -> DataFrame:
    """Peers with at least ``n`` entries strictly before ``before_us`` over all dates."""
    visits = unique_rows(t.time_tracking.where((F.col("state") == ENTERED) & (F.col("time_us") < before_us)))
    return visits.groupBy("peer").agg(F.count("*").alias("n")).where(F.col("n") >= n).select("peer")


def frequent_leavers(t: Tables, m: int, n: int, as_of: dt.date) -> DataFrame:
    """Peers with at least ``m`` exits from ``as_of`` minus ``n`` days to ``as_of``."""
    first = as_of - dt.timedelta(days=n)
    visits = unique_rows(
        t.time_tracking.where((F.col("state") == LEFT) & F.col("date").between(F.lit(first), F.lit(as_of)))
    )
    return visits.groupBy("peer").agg(F.count("*").alias("n")).where(F.col("n") >= m).select("peer")


def _entries_of_known_peers(t: Tables) -> DataFrame:
    entries = unique_rows(t.time_tracking.where(F.col("state") == ENTERED)).select("peer", "date", "time_us")
    peers = t.peers.where(F.col("birthday").isNotNull()).select(F.col("nickname").alias("peer"), "birthday")
    return entries.join(peers, "peer")


def early_entry_share(t: Tables) -> DataFrame:
    """Per month, percent of entries before noon among entries made in the peer's birth month."""
    entries = _entries_of_known_peers(t).where(F.month("date") == F.month("birthday"))
    early = F.count_if(F.col("time_us") < NOON_US)
    per_month = (
        entries.groupBy(F.month("date").alias("m"))
        .agg(early.alias("early"), F.count("*").alias("n"))
        .where(F.col("early") > 0)
    )
    return per_month.select(
        month_name(F.col("m"), pad=True).alias("month"),
        percent_floor(F.col("early"), F.col("n")).cast("int").alias("early_entries"),
    )

"""Course progress: how tasks are attempted and passed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerflow.functions import percent_2dp
from peerflow.functions.columns import ratio_2dp
from peerflow.operators.outcomes import check_outcomes
from peerflow.operators.sequences import last_value
from peerflow.schema import START
from peerflow.session import checkpointed
from peerflow.tables import Tables, unique_rows


def task_pass_rate(t: Tables) -> DataFrame:
    """Per task: attempts, passes, failures, pending checks, peers who passed, and the average
    number of attempts a peer needed up to and including its first pass (checks in id order).

    The outcomes are stored once, since three steps read them.  Two partial
    aggregations and one join on (peer, task) follow; nothing collects
    a group's rows, so a hot peer or task stays spread over tasks.
    """
    checks = checkpointed(check_outcomes(t).select("id", "peer", "task", "is_success", "is_failure"))
    first_pass = checks.where("is_success").groupBy("peer", "task").agg(F.min("id").alias("first_pass"))
    per_peer = (
        checks.join(first_pass, ["peer", "task"])
        .where(F.col("id") <= F.col("first_pass"))
        .groupBy("peer", "task")
        .agg(F.count("*").alias("tries"))
        .groupBy("task")
        .agg(F.count("*").alias("peers_passed"), F.sum("tries").alias("tries"))
    )
    counts = checks.groupBy("task").agg(
        F.count("*").alias("attempts"),
        F.count_if("is_success").alias("passed"),
        F.count_if("is_failure").alias("failed"),
        F.count_if(~F.col("is_success") & ~F.col("is_failure")).alias("pending"),
    )
    return counts.join(per_peer, "task", "left").select(
        "task", "attempts", "passed", "failed", "pending",
        F.coalesce("peers_passed", F.lit(0).cast("long")).alias("peers_passed"),
        ratio_2dp(F.col("tries"), F.col("peers_passed")).alias("avg_attempts_to_pass"),
    )


def reviewer_load(t: Tables) -> DataFrame:
    """Per reviewer and week (Monday of the check's date): reviews started and the
    reviewer's percent of all reviews started that week, rounded half up to 2 decimals.

    Review Starts (copies once) of checks with a date are counted with
    partial aggregation, so a hot reviewer never reaches one task whole; the
    weekly totals are a second small aggregate joined back.
    """
    starts = t.p2p.where(F.col("state") == START).dropDuplicates(["id"])
    dated = unique_rows(t.checks.where(F.col("date").isNotNull())).select(
        F.col("id").alias("check_id"), F.date_trunc("week", F.col("date")).cast("date").alias("week")
    )
    load = starts.join(dated, "check_id").groupBy("checking_peer", "week").agg(F.count("*").alias("reviews"))
    totals = load.groupBy("week").agg(F.sum("reviews").alias("week_reviews"))
    return load.join(totals, "week").select(
        "checking_peer", "week", "reviews", percent_2dp(F.col("reviews"), F.col("week_reviews")).alias("share_pct")
    )


def peer_streaks(t: Tables) -> DataFrame:
    """Per peer, the longest run of passed checks in id order; failures end a run, pending checks don't.

    Every pass is put down to the failure before it, found over bounded ranges
    of ids, so a hot peer's checks stay spread over tasks.
    """
    checks = check_outcomes(t).select("peer", F.col("id").alias("seq"), "is_success", "is_failure")
    failure = F.when(F.col("is_failure"), F.col("seq"))
    runs = last_value(checks, ["peer"], failure, "after", inclusive=False)
    passed = F.count_if(F.col("is_success") & ~F.col("is_failure"))
    return runs.groupBy("peer", "after").agg(passed.alias("n")).groupBy("peer").agg(F.max("n").alias("longest_streak"))


def _first_passes(t: Tables) -> DataFrame:
    """The lowest id of each peer's passed checks of a task."""
    return check_outcomes(t).where("is_success").groupBy("peer", "task").agg(F.min("id").alias("passed_id"))


def available_tasks(t: Tables) -> DataFrame:
    """The tasks each peer may start next: not passed yet, and without a prerequisite or with a passed one."""
    peers = t.peers.select(F.col("nickname").alias("peer")).where("peer is not null").distinct()
    tasks = t.tasks.select(F.col("title").alias("task"), "parent_task").distinct()
    passed = checkpointed(_first_passes(t).select("peer", "task"))
    open_to_all = peers.crossJoin(tasks.where("parent_task is null").select("task"))  # every such pair is a result
    unlocked = (
        passed.withColumnRenamed("task", "parent_task").join(tasks, "parent_task").join(peers, "peer", "left_semi").select("peer", "task")
    )
    return open_to_all.union(unlocked).distinct().join(passed, ["peer", "task"], "left_anti")


def audit_prerequisites(t: Tables) -> DataFrame:
    """Checks that a peer started before passing the task's prerequisite, earlier meaning a lower id."""
    tasks = t.tasks.where("parent_task is not null").select(F.col("title").alias("task"), "parent_task").distinct()
    passes = _first_passes(t).withColumnRenamed("task", "parent_task")
    checks = unique_rows(t.checks).select("id", "peer", "task").join(tasks, "task")
    early = F.col("passed_id").isNull() | (F.col("passed_id") >= F.col("id"))
    return checks.join(passes, ["peer", "parent_task"], "left").where(early).select("id", "peer", "task", "parent_task")

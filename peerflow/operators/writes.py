"""Write rules of the review workflow, applied to whole batches of commands.

A command batch is ordered by a unique positive ``seq``.  The result equals
applying the commands one at a time in ``seq`` order, each refused command
changing nothing, but it is computed with joins, aggregates and windows
instead of a sequential loop:

* A review key (reviewed peer, reviewer, task) is open exactly when the last
  valid command on it was a ``Start``, whether that command was accepted or
  not.  So a command is accepted when it differs from the previous valid
  command's kind (or the stored state, for the first one): a ``lag`` over
  the key's commands decides every command at once.
* New ids are the stored maximum plus ``seq``: above every stored id, rising
  with ``seq``, distinct, reproducible, and computed without a global sort.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collections.abc import Callable

from peerflow.operators.ledger import apply_payments
from peerflow.operators.sequences import last_value
from peerflow.schema import FAILURE, START, STATES, SUCCESS
from peerflow.session import checkpointed
from peerflow.tables import Tables, unique_rows

CODE, SPEC = "code", "spec"

# Stores an intermediate result and returns a frame reading it; the default
# checkpoints into the shared checkpoint folder.
Materialize = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BatchResult:
    """Decisions for every command plus the rows the batch adds or rewrites.

    ``decisions`` has ``seq``, ``accepted`` and ``reason`` (NULL when
    accepted).  ``added`` maps a table name to its new rows; ``ledger`` is
    the whole points ledger afterwards when the batch pays points.
    """

    decisions: DataFrame
    added: dict[str, DataFrame]
    ledger: DataFrame | None = None


def id_base(table: DataFrame) -> DataFrame:
    """One row, ``base``: the largest stored id, 0 when there is none."""
    return table.agg(F.coalesce(F.max("id"), F.lit(0).cast("long")).alias("base"))


def assign_ids(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """``(seq, id)`` for new rows: ids above every stored id, in ``seq`` order."""
    return new_rows.crossJoin(F.broadcast(id_base(stored))).select(
        "seq", (F.col("base") + F.col("seq")).alias("id")
    )


def _flag(keys: DataFrame, name: str) -> DataFrame:
    return keys.distinct().withColumn(name, F.lit(True))


def _is(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


# ---------------------------------------------------------------- XP awards

def xp_reasons(t: Tables, awards: DataFrame, semantics: str = CODE) -> DataFrame:
    """``awards`` (any columns plus check_id, xp_amount) with the reason each is refused, NULL if accepted.

    The outcome reads the states of the check's highest-id review and test
    rows.  As coded, a check with no review is not unsuccessful, so its award
    passes; with ``semantics="spec"`` the check must really have succeeded.
    Awards do not affect each other.  Only the logs of the awarded checks are
    aggregated: the award ids are broadcast-sized in practice and semi-join
    the logs before any shuffle.
    """
    wanted = awards.select("check_id").distinct()
    checks = unique_rows(t.checks).select(F.col("id").alias("check_id"), "task").join(wanted, "check_id", "left_semi")
    reviews = t.p2p.join(wanted, "check_id", "left_semi").groupBy("check_id").agg(
        F.max_by("state", "id").alias("p_state")
    )
    tests = t.verter.join(wanted, "check_id", "left_semi").groupBy("check_id").agg(
        F.max_by("state", "id").alias("v_state"), F.lit(True).alias("has_verter")
    )
    tasks = t.tasks.select(F.col("title").alias("task"), "max_xp", F.lit(True).alias("known_task"))
    rows = (
        awards.join(checks.withColumn("known_check", F.lit(True)), "check_id", "left")
        .join(tasks, "task", "left")
        .join(reviews, "check_id", "left")
        .join(tests, "check_id", "left")
    )
    p, v = F.col("p_state"), F.col("v_state")
    if semantics == SPEC:
        successful = (p == SUCCESS) & (~_is("has_verter") | (v == SUCCESS))
        unsuccessful = ~F.coalesce(successful, F.lit(False))
    else:
        unsuccessful = (p.isNotNull() & (p != SUCCESS)) | (v.isNotNull() & (v != SUCCESS))
    reason = (
        F.when(~_is("known_check"), "unknown_check")
        .when(~_is("known_task"), "unknown_task")
        .when(F.col("xp_amount").isNull(), "null_amount")
        .when(unsuccessful, "check_not_successful")
        .when(F.col("xp_amount") > F.col("max_xp"), "above_max_xp")
    )
    return rows.select(*awards.columns, reason.alias("reason"))


def add_xp(
    t: Tables,
    requests: DataFrame,
    semantics: str = CODE,
    materialize: Materialize = checkpointed,
    bases: Tables | None = None,
) -> BatchResult:
    """Accept or refuse XP requests ``(seq, check_id, xp_amount)``; accepted ones get new ids."""
    decided = materialize(
        xp_reasons(t, requests.select("seq", "check_id", "xp_amount"), semantics).withColumn(
            "accepted", F.col("reason").isNull()
        )
    )
    added = decided.where("accepted").crossJoin(F.broadcast(id_base((bases or t).xp))).select(
        (F.col("base") + F.col("seq")).alias("id"), "check_id", "xp_amount"
    )
    return BatchResult(decisions=decided.select("seq", "accepted", "reason"), added={"xp": added})


# ------------------------------------------------------------ peer reviews

KEY = ["checked_peer", "checking_peer", "task"]


def _known(commands: DataFrame, t: Tables) -> DataFrame:
    peers = t.peers.select("nickname").distinct()
    return (
        commands.join(
            _flag(peers.select(F.col("nickname").alias("checked_peer")), "checked_known"), "checked_peer", "left"
        )
        .join(_flag(peers.select(F.col("nickname").alias("checking_peer")), "checking_known"), "checking_peer", "left")
        .join(_flag(t.tasks.select(F.col("title").alias("task")), "task_known"), "task", "left")
    )


def _decide_reviews(
    t: Tables, commands: DataFrame, as_of: dt.date, bases: Tables | None, materialize: Materialize
) -> DataFrame:
    """Every review command with ``accepted``, ``reason`` and, when accepted, its new rows' ids.

    New ids start above the ids of ``bases`` (default ``t``).  Intermediate
    steps are stored with ``materialize`` so each step plans from stored rows.
    """
    bases = bases or t
    rows = _known(commands, t)
    state = F.col("state")
    pre = (
        F.when(state.isNull(), "null_state")
        .when(~state.isin(*STATES), "bad_state")
        .when(~_is("checked_known") | ~_is("checking_known"), "unknown_peer")
        .when(~_is("task_known"), "unknown_task")
    )
    rows = rows.withColumn("pre_reason", pre)
    valid = rows.where(F.col("pre_reason").isNull())

    keys = valid.select(*KEY).distinct()
    owners = unique_rows(t.checks).select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer"), "task")
    stored = (
        t.p2p.select("id", "check_id", "checking_peer", "state")
        .join(owners, "check_id")
        .join(keys, KEY, "left_semi")
        .groupBy(*KEY)
        .agg(F.max_by("state", "id").alias("last_state"), F.max("check_id").alias("last_check"))
    )
    checks_base = id_base(bases.checks).withColumnRenamed("base", "checks_base")
    p2p_base = id_base(bases.p2p).withColumnRenamed("base", "p2p_base")
    is_start = F.col("state") == START
    decided = materialize(
        valid.join(stored, KEY, "left")
        .crossJoin(F.broadcast(checks_base))
        .crossJoin(F.broadcast(p2p_base))
        .withColumn("is_start", is_start)
    )
    decided = last_value(decided, KEY, F.col("is_start"), "previous_start", inclusive=False)
    decided = (
        decided.withColumn(
            "open_before",
            F.coalesce(F.col("previous_start"), F.coalesce(F.col("last_state") == START, F.lit(False))),
        )
        .withColumn("accepted", F.col("is_start") != F.col("open_before"))
        .withColumn("new_check", F.when(F.col("accepted") & F.col("is_start"), F.col("checks_base") + F.col("seq")))
    )
    decided = last_value(materialize(decided), KEY, F.col("new_check"), "latest_new_check", inclusive=True)
    decided = (
        decided.withColumn("check_id", F.coalesce(F.col("latest_new_check"), F.col("last_check")))
        .withColumn("p2p_id", F.when(F.col("accepted"), F.col("p2p_base") + F.col("seq")))
        .withColumn(
            "reason",
            F.when(~F.col("accepted") & F.col("is_start"), "already_open").when(~F.col("accepted"), "not_open"),
        )
        .withColumn("check_date", F.lit(as_of))
    )
    refused = materialize(rows.where(F.col("pre_reason").isNotNull())).select(
        "seq", *KEY, "state", "time_us", F.lit(False).alias("accepted"), F.col("pre_reason").alias("reason")
    )
    cols = ["seq", *KEY, "state", "time_us", "accepted", "reason"]
    extra = ["new_check", "check_id", "p2p_id", "check_date"]
    return decided.select(*cols, *extra).unionByName(
        refused.select(*cols, *[F.lit(None).cast("long" if c != "check_date" else "date").alias(c) for c in extra])
    )


def _review_outputs(t: Tables, decided: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    accepted = decided.where("accepted")
    new_checks = accepted.where(F.col("new_check").isNotNull()).select(
        F.col("new_check").alias("id"), F.col("checked_peer").alias("peer"), "task", F.col("check_date").alias("date")
    )
    new_reviews = accepted.select(F.col("p2p_id").alias("id"), "check_id", "checking_peer", "state", "time_us")
    pairs = (
        accepted.where(F.col("state") == START)
        .groupBy("checking_peer", "checked_peer")
        .agg(F.count("*").alias("n"), F.min("p2p_id").alias("first_id"))
    )
    return {"checks": new_checks, "p2p": new_reviews}, apply_payments(t.transferred_points, pairs)


def add_p2p(t: Tables, commands: DataFrame, as_of: dt.date, materialize: Materialize = checkpointed) -> BatchResult:
    """Open and close reviews; each accepted Start creates a check dated ``as_of`` and pays a point."""
    decided = materialize(_decide_reviews(t, commands, as_of, None, materialize))
    added, ledger = _review_outputs(t, decided)
    return BatchResult(decisions=decided.select("seq", "accepted", "reason"), added=added, ledger=ledger)


# --------------------------------------------------------- automated tests

def _stored_targets(t: Tables, pairs: DataFrame, semantics: str) -> DataFrame:
    """Stored target check per (checked_peer, task).

    As coded: the check owning the highest-id review row, whatever its state.
    As specified: among checks with a ``Success`` review row, the greatest by
    (check date, that row's time, that row's id), NULLs lowest.
    """
    owners = (
        unique_rows(t.checks)
        .select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer"), "task", "date")
        .join(pairs, ["checked_peer", "task"], "left_semi")
    )
    reviews = t.p2p.select("id", "check_id", "state", "time_us").join(owners, "check_id")
    if semantics == SPEC:
        reviews = reviews.where(F.col("state") == SUCCESS)
        order = F.struct("date", "time_us", "id")
    else:
        order = F.col("id")
    return reviews.groupBy("checked_peer", "task").agg(F.max_by("check_id", order).alias("stored_target"))


def _decide_tests(
    t: Tables,
    commands: DataFrame,
    events: DataFrame | None,
    semantics: str,
    bases: Tables | None,
    materialize: Materialize,
) -> DataFrame:
    """Every test command with ``accepted``, ``reason``, ``target`` and its new verter id.

    ``events`` are accepted review commands of the same batch
    ``(seq, checked_peer, task, check_id, state)``; a test command targets the
    check of the latest such event before it, else the stored target.
    """
    pairs = commands.select("checked_peer", "task").distinct()
    cmds = commands.join(_stored_targets(t, pairs, semantics), ["checked_peer", "task"], "left")
    if events is not None:
        marks = events.select("seq", "checked_peer", "task", F.col("check_id").alias("event_check"))
        both = cmds.withColumn("event_check", F.lit(None).cast("long")).unionByName(
            marks, allowMissingColumns=True
        )
        both = last_value(both, ["checked_peer", "task"], F.col("event_check"), "recent", inclusive=False)
        cmds = materialize(
            both.where(F.col("event_check").isNull())
            .withColumn("target", F.coalesce(F.col("recent"), F.col("stored_target")))
            .drop("event_check", "recent")
        )
    else:
        cmds = cmds.withColumn("target", F.col("stored_target"))

    targets = cmds.select(F.col("target").alias("check_id")).where(F.col("check_id").isNotNull()).distinct()
    stored_success = _flag(
        t.p2p.where(F.col("state") == SUCCESS).select("check_id").join(targets, "check_id", "left_semi"),
        "stored_success",
    ).withColumnRenamed("check_id", "target")
    stored_tests = (
        t.verter.join(targets, "check_id", "left_semi")
        .groupBy(F.col("check_id").alias("target"))
        .agg(
            F.bool_or(F.col("state") == START).alias("stored_start"),
            F.bool_or(F.col("state").isin(SUCCESS, FAILURE)).alias("stored_result"),
        )
    )
    cmds = cmds.join(stored_success, "target", "left").join(stored_tests, "target", "left")
    passed = _is("stored_success")
    if events is not None:
        first_success = (
            events.where(F.col("state") == SUCCESS)
            .groupBy(F.col("check_id").alias("target"))
            .agg(F.min("seq").alias("success_seq"))
        )
        cmds = cmds.join(first_success, "target", "left")
        passed = passed | F.coalesce(F.col("success_seq") < F.col("seq"), F.lit(False))

    state = F.col("state")
    pre = (
        F.when(state.isNull(), "null_state")
        .when(~state.isin(*STATES), "bad_state")
        .when(F.col("target").isNull(), "no_target")
        .when(~passed, "review_not_passed")
    )
    cmds = materialize(cmds.withColumn("pre_reason", pre))
    valid = F.col("pre_reason").isNull()
    is_start = state == START
    is_result = state.isin(SUCCESS, FAILURE)
    first_starts = (
        cmds.where(valid & is_start).groupBy("target").agg(F.min("seq").alias("first_start"))
    )
    cmds = cmds.join(first_starts, "target", "left")
    started = _is("stored_start") | F.coalesce(F.col("first_start") < F.col("seq"), F.lit(False))
    cmds = cmds.withColumn("started", started)
    first_results = (
        cmds.where(valid & is_result & F.col("started")).groupBy("target").agg(F.min("seq").alias("first_result"))
    )
    cmds = cmds.join(first_results, "target", "left")
    accept_start = is_start & ~_is("stored_start") & (F.col("seq") == F.col("first_start"))
    accept_result = is_result & ~_is("stored_result") & (F.col("seq") == F.col("first_result"))
    reason = (
        F.when(~valid, F.col("pre_reason"))
        .when(is_start & ~accept_start, "already_started")
        .when(is_result & ~F.col("started"), "not_started")
        .when(is_result & ~accept_result, "already_finished")
    )
    verter_base = id_base((bases or t).verter).withColumnRenamed("base", "verter_base")
    return (
        cmds.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .crossJoin(F.broadcast(verter_base))
        .withColumn("verter_id", F.when(F.col("accepted"), F.col("verter_base") + F.col("seq")))
    )


def _test_rows(decided: DataFrame) -> DataFrame:
    return decided.where("accepted").select(
        F.col("verter_id").alias("id"), F.col("target").alias("check_id"), "state", "time_us"
    )


def add_verter(
    t: Tables, commands: DataFrame, semantics: str = CODE, materialize: Materialize = checkpointed
) -> BatchResult:
    """Attach test commands to their target check, one Start then one result per check."""
    decided = materialize(_decide_tests(t, commands, None, semantics, None, materialize))
    return BatchResult(decisions=decided.select("seq", "accepted", "reason"), added={"verter": _test_rows(decided)})


def apply_check_commands(
    t: Tables,
    commands: DataFrame,
    as_of: dt.date,
    materialize: Materialize = checkpointed,
    bases: Tables | None = None,
) -> BatchResult:
    """Apply review and test commands of one batch in a single ``seq`` order.

    Review commands never depend on test commands, so they are decided
    first.  Each test command then resolves its target as of its own
    ``seq`` from the accepted review commands before it.  New ids start above
    the ids of ``bases`` (default ``t``); a stream passes its starting tables
    so ids do not depend on where batches begin.
    """
    kind = F.col("kind")
    reviews = materialize(_decide_reviews(t, commands.where(kind == "p2p").drop("kind"), as_of, bases, materialize))
    events = reviews.where("accepted").select("seq", "checked_peer", "task", "check_id", "state")
    tests = materialize(
        _decide_tests(
            t,
            commands.where(kind == "verter").select("seq", "checked_peer", "task", "state", "time_us"),
            events,
            CODE,
            bases,
            materialize,
        )
    )
    other = commands.where(kind.isNull() | ~kind.isin("p2p", "verter")).select(
        "seq", F.lit(False).alias("accepted"), F.lit("unknown_kind").alias("reason")
    )
    added, ledger = _review_outputs(t, reviews)
    added["verter"] = _test_rows(tests)
    decisions = (
        reviews.select("seq", "accepted", "reason")
        .unionByName(tests.select("seq", "accepted", "reason"))
        .unionByName(other)
    )
    return BatchResult(decisions=decisions, added=added, ledger=ledger)


# ------------------------------------------------------------- whole days

class CommandsRefused(Exception):
    """A batch that must be applied whole holds commands that are refused; nothing was stored."""

    def __init__(self, refused: int, sample: list):
        self.refused, self.sample = refused, sample
        super().__init__(f"{refused} commands refused, the first: {sample}")


def apply_daily_batch(
    t: Tables, commands: DataFrame, requests: DataFrame, as_of: dt.date, on_error: str = "set_aside", materialize: Materialize = checkpointed
) -> BatchResult:
    """Apply the review and test commands, then decide the XP requests by what they left.

    A request can only name a check that was stored before.  ``decisions`` also has
    ``source``, the input a row is from.  With ``on_error="raise"`` any refusal raises
    :class:`CommandsRefused`; by default refused rows change nothing.
    """
    if on_error not in ("set_aside", "raise"):
        raise ValueError(f"on_error is {on_error!r}, not 'set_aside' or 'raise'")
    applied = apply_check_commands(t, commands, as_of, materialize)
    new = {name: materialize(rows) for name, rows in applied.added.items()}
    later = t.with_tables(p2p=t.p2p.unionByName(new["p2p"]), verter=t.verter.unionByName(new["verter"]))
    awarded = add_xp(later, requests, materialize=materialize)
    decisions = materialize(
        applied.decisions.withColumn("source", F.lit("check_commands")).unionByName(awarded.decisions.withColumn("source", F.lit("xp_requests")))
    )
    if on_error == "raise":
        refused = decisions.where(~F.col("accepted"))
        count = refused.count()
        if count:
            raise CommandsRefused(count, [tuple(r) for r in refused.select("source", "seq", "reason").orderBy("source", "seq").limit(20).collect()])
    return BatchResult(decisions, {**new, "xp": awarded.added["xp"]}, applied.ledger)

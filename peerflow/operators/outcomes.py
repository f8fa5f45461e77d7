"""Shared derivations: the outcome of each check and the tasks of a block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerflow.functions import in_block
from peerflow.schema import FAILURE, SUCCESS
from peerflow.tables import Tables, unique_rows


def check_outcomes(t: Tables, reviews: DataFrame | None = None) -> DataFrame:
    """Outcome flags and review start time of every distinct check.

    ``is_success``: some review row is exactly ``Success`` and some test row
    is exactly ``Success`` or the check has no test row.  ``is_failure``: some
    review or test row is exactly ``Failure``.  Dirty data can set both;
    neither means pending.  ``start_us`` is the earliest review time.

    Each log is reduced to one row per check with map-side partial
    aggregation, so a hot check or reviewer never reaches one task whole.
    ``reviews`` may give that of the review log, if it is known already.
    """
    reviews = reviews or t.p2p.groupBy("check_id").agg(
        F.bool_or(F.col("state") == SUCCESS).alias("p2p_success"),
        F.bool_or(F.col("state") == FAILURE).alias("p2p_failure"),
        F.min("time_us").alias("start_us"),
    )
    tests = t.verter.groupBy("check_id").agg(
        F.bool_or(F.col("state") == SUCCESS).alias("verter_success"),
        F.bool_or(F.col("state") == FAILURE).alias("verter_failure"),
        F.lit(True).alias("has_verter"),
    )
    checks = unique_rows(t.checks)
    joined = (
        checks.join(reviews, checks["id"] == reviews["check_id"], "left")
        .drop("check_id")
        .join(tests, checks["id"] == tests["check_id"], "left")
    )
    success = F.coalesce(F.col("p2p_success"), F.lit(False)) & (
        F.coalesce(F.col("verter_success"), F.lit(False)) | F.col("has_verter").isNull()
    )
    failure = F.coalesce(F.col("p2p_failure"), F.lit(False)) | F.coalesce(F.col("verter_failure"), F.lit(False))
    return joined.select(
        checks["id"], "peer", "task", "date", "start_us",
        success.alias("is_success"), failure.alias("is_failure"),
    )


def block_tasks(t: Tables, block: str) -> DataFrame:
    """Task titles of ``block``: its name in any case, digits, '_' and more."""
    return t.tasks.select("title").where(in_block(F.col("title"), block)).distinct()

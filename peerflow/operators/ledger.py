"""The points ledger: each review Start pays the reviewer one point from the reviewed peer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerflow.schema import START
from peerflow.session import checkpointed
from peerflow.tables import Tables, unique_rows


def paid_pairs(reviews: DataFrame, checks: DataFrame) -> DataFrame:
    """(checking_peer, checked_peer, n, first_id) over Start rows of known checks.

    Copies of a row (same id) count once; ``first_id`` is the smallest review
    id of the pair, unique across pairs since each row has one pair.
    """
    starts = reviews.where(F.col("state") == START).dropDuplicates()
    owners = unique_rows(checks).select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer"))
    return starts.join(owners, "check_id").groupBy("checking_peer", "checked_peer").agg(
        F.count("*").alias("n"), F.min("id").alias("first_id")
    )


def rebuild_ledger(t: Tables) -> DataFrame:
    """Recount the ledger from the whole review log: one row per paying pair."""
    return paid_pairs(t.p2p, t.checks).select(
        "checking_peer", "checked_peer", F.col("n").alias("points_amount")
    )


def rebuilt_ledger_rows(t: Tables) -> DataFrame:
    """The rebuilt ledger with ids, ready to store: each pair's id is its first review id."""
    return paid_pairs(t.p2p, t.checks).select(
        F.col("first_id").alias("id"), "checking_peer", "checked_peer", F.col("n").cast("int").alias("points_amount")
    )


def apply_payments(ledger: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``pairs.n`` to every stored row of each pair; unseen pairs get one new row.

    New ids exceed every stored id: the stored maximum plus the pair's
    ``first_id`` offset from the smallest ``first_id`` of the batch.  That
    needs two one-row aggregates, not a global sort.
    """
    gains = pairs.select("checking_peer", "checked_peer", "n", "first_id")
    updated = ledger.join(gains, ["checking_peer", "checked_peer"], "left").select(
        "id", "checking_peer", "checked_peer",
        (F.col("points_amount") + F.coalesce(F.col("n"), F.lit(0))).cast("int").alias("points_amount"),
    )
    base = ledger.agg(F.coalesce(F.max("id"), F.lit(0)).alias("base"))
    low = gains.agg(F.min("first_id").alias("low"))
    fresh = (
        gains.join(ledger.select("checking_peer", "checked_peer").distinct(), ["checking_peer", "checked_peer"], "left_anti")
        .crossJoin(F.broadcast(base)).crossJoin(F.broadcast(low))
        .select(
            (F.col("base") + 1 + F.col("first_id") - F.col("low")).alias("id"),
            "checking_peer", "checked_peer", F.col("n").cast("int").alias("points_amount"),
        )
    )
    return updated.unionByName(fresh)


def transfer_points(t: Tables, reviews: DataFrame) -> DataFrame:
    """The whole ledger after a batch of new review rows; failed and open reviews pay too."""
    return apply_payments(t.transferred_points, checkpointed(paid_pairs(reviews, t.checks)))

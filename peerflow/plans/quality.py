"""Validation, audit and ledger jobs over the tables under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerflow.operators import audits, cleaning, ledger, quality, repair
from peerflow.plans.io import run_folder, write_new
from peerflow.tables import load_tables


def validate_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_not_null(load_tables(spark, root))


def validate_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_primary_keys(load_tables(spark, root))


def validate_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_foreign_keys(load_tables(spark, root))


def validate_status(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_status(load_tables(spark, root))


def validate_visit_state(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_visit_state(load_tables(spark, root))


def validate_lengths(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_lengths(load_tables(spark, root))


def validate_all(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_all(load_tables(spark, root))


def audit_task_tree(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_task_tree(load_tables(spark, root))


def audit_p2p_stages(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_p2p_stages(load_tables(spark, root))


def audit_open_reviews(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_open_reviews(load_tables(spark, root))


def audit_verter_stages(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_verter_stages(load_tables(spark, root))


def audit_ledger(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_ledger(load_tables(spark, root))


def audit_xp(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_xp(load_tables(spark, root))


def audit_visits(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_visits(load_tables(spark, root))


def audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run the seven audits on one load of the tables, store each audit's rows, count them."""
    out = run_folder(spark, "audits")
    frames = audits.audit_frames(load_tables(spark, root))
    stored = {name: write_new(df, f"{out}/{name}") for name, df in frames.items()}
    return audits.audit_counts(stored)


def rebuild_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Recount the ledger from the review log and store it as a new table."""
    out = run_folder(spark, "ledger")
    stored = write_new(ledger.rebuilt_ledger_rows(load_tables(spark, root)), f"{out}/transferred_points")
    return stored.select("checking_peer", "checked_peer", F.col("points_amount").cast("long").alias("points_amount"))


def transfer_points(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stored review log as one batch of new rows to the stored ledger."""
    t = load_tables(spark, root)
    out = run_folder(spark, "ledger")
    return write_new(ledger.transfer_points(t, t.p2p), f"{out}/transferred_points")


def clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Store ten clean tables that load together and, beside them, the rows set aside with the rules they break."""
    out = run_folder(spark, "clean")
    split = cleaning.split_deliveries(load_tables(spark, root))
    for table, rows in split.kept.items():
        write_new(rows, f"{out}/{table}.parquet")
    return cleaning.quarantine_report({table: write_new(rows, f"{out}/quarantine/{table}") for table, rows in split.quarantined.items()})


def repair_deliveries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the ten tables with misspelt states and references set right; returns every replaced value."""
    t, out = load_tables(spark, root), out or run_folder(spark, "repaired")
    found = repair.all_corrections(t)
    for name, rows in repair.repaired(t, found).items():
        rows.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
    return write_new(repair.replaced_values(t, found), f"{out}/replaced_values")

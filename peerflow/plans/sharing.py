"""Jobs that store tables for readers outside the daily work: profiles, and tables without real names."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from peerflow.operators import insight, pseudonyms
from peerflow.plans.io import run_folder, write_new
from peerflow.tables import load_tables


class NameTaken(ValueError):
    """A pseudonym equals a name in the tables or another pseudonym; choose another secret."""


def peer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Store one row per peer with all that is known about it."""
    return write_new(insight.peer_profiles(load_tables(spark, root)), f"{run_folder(spark, 'profiles')}/peer_profiles")


def pseudonymise_tables(
    spark: SparkSession, root: str, secret: str | None = None, shared: str | None = None, names: str | None = None
) -> DataFrame:
    """Write the ten tables under ``shared`` without real names; returns the list of names and pseudonyms.

    The list is stored at ``names``, away from the shared tables.  Give the same ``secret`` again to get the
    same pseudonyms; without one, a new secret is drawn and forgotten, so later copies can't be joined with this one.
    The secret is part of the query plans: keep Spark's event logs of this job as private as the list.
    """
    secret = secret or secrets.token_hex(32)
    t = load_tables(spark, root)
    known = write_new(pseudonyms.names_and_pseudonyms(t, secret), names or f"{run_folder(spark, 'names')}/names")
    taken = known.select("pseudonym").union(known.select("name")).groupBy("pseudonym").count().where("count > 1")
    if taken.take(1):
        raise NameTaken("a pseudonym is already in use; choose another secret")
    shared = shared or run_folder(spark, "shared")
    for table, rows in pseudonyms.pseudonymised(t, secret).items():
        rows.write.mode("errorifexists").parquet(f"{shared}/{table}.parquet")
    return known

"""Reports that other SQL can use by name.

Publishing computes all reports from one state of the tables, stores each as a
table, and gives reports and tables their names in the catalog.  A name is a
view of stored files, so publishing again moves it to the new files in one step
and never deletes anything; readers of the old files finish undisturbed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerflow.operators import reports
from peerflow.plans.io import run_folder, write_new
from peerflow.schema import SCHEMAS, TABLE_NAMES
from peerflow.tables import Tables, load_tables

HOUR_US = 3600 * 1_000_000


def all_reports(
    t: Tables,
    day: dt.date = dt.date(2024, 3, 12),
    finish_block: str = "C",
    blocks: tuple[str, str] = ("C", "DO"),
    titles: tuple[str, str, str] = ("C1_shell_basics", "C2_string_library", "C3_text_filter"),
    lucky_run: int = 2,
    arrivals: tuple[int, int] = (9 * HOUR_US, 2),
    leaves: tuple[int, int, dt.date] = (2, 30, dt.date(2024, 6, 15)),
) -> dict[str, DataFrame]:
    """Every report over ``t``, by name.

    ``arrivals`` is (before which time of day, how often), ``leaves`` (how often, in how
    many days, up to which day).
    """
    return {
        "net_transfers": reports.net_transfers(t),
        "awarded_tasks": reports.awarded_tasks(t),
        "stayed_on_campus": reports.stayed_on_campus(t, day),
        "points_change": reports.points_change(t),
        "points_change_from_net": reports.points_change_from_net(t),
        "top_task_per_day": reports.top_task_per_day(t),
        "block_finishers": reports.block_finishers(t, finish_block),
        "recommended_reviewer": reports.recommended_reviewer(t),
        "block_participation": reports.block_participation(t, *blocks),
        "birthday_checks": reports.birthday_checks(t),
        "passed_two_not_third": reports.passed_two_not_third(t, *titles),
        "prerequisite_depth": reports.prerequisite_depth(t),
        "lucky_days": reports.lucky_days(t, lucky_run),
        "top_xp_peer": reports.top_xp_peer(t),
        "early_arrivers": reports.early_arrivers(t, *arrivals),
        "frequent_leavers": reports.frequent_leavers(t, *leaves),
        "early_entry_share": reports.early_entry_share(t),
    }


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _name(spark: SparkSession, database: str, name: str, path: str, columns: list[str]) -> None:
    """Let ``database.name`` stand for the Parquet files at ``path``.  A table of that name is never replaced."""
    fields = ", ".join(map(_quoted, columns))
    spark.sql(f"CREATE OR REPLACE VIEW {_quoted(database)}.{_quoted(name)} AS SELECT {fields} FROM parquet.{_quoted(path)}")


def publish_reports(spark: SparkSession, root: str, database: str | None = None, **parameters) -> DataFrame:
    """Store all reports over the tables under ``root`` and name them, and the tables, in ``database``.

    The default is the session's current database, where SQL needs no prefix.
    ``parameters`` are those of :func:`all_reports`.  Names are given once every report is stored, so
    a failing report leaves the earlier ones in place.  Returns ``(report, row_count)``.
    """
    database = database or spark.catalog.currentDatabase()
    out = run_folder(spark, "reports")
    stored = {name: write_new(report, f"{out}/{name}") for name, report in all_reports(load_tables(spark, root), **parameters).items()}
    for name, report in stored.items():
        _name(spark, database, name, f"{out}/{name}", report.columns)
    for table in TABLE_NAMES:
        _name(spark, database, table, f"{root.rstrip('/')}/{table}.parquet", SCHEMAS[table].fieldNames())
    counts = [report.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("report"), "row_count") for name, report in stored.items()]
    return reduce(DataFrame.unionByName, counts)

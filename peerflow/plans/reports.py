"""Report jobs over the tables stored under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerflow.operators import attendance, insight, outcomes, progress, reports, variants
from peerflow.plans import defaults as d
from peerflow.tables import load_tables


def check_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.check_outcomes(load_tables(spark, root))


def block_tasks(spark: SparkSession, root: str, block: str = d.BLOCK) -> DataFrame:
    return outcomes.block_tasks(load_tables(spark, root), block)


def net_transfers(spark: SparkSession, root: str) -> DataFrame:
    return reports.net_transfers(load_tables(spark, root))


def awarded_tasks(spark: SparkSession, root: str) -> DataFrame:
    return reports.awarded_tasks(load_tables(spark, root))


def stayed_on_campus(spark: SparkSession, root: str, day=d.DAY) -> DataFrame:
    return reports.stayed_on_campus(load_tables(spark, root), day)


def points_change(spark: SparkSession, root: str) -> DataFrame:
    return reports.points_change(load_tables(spark, root))


def points_change_from_net(spark: SparkSession, root: str) -> DataFrame:
    return reports.points_change_from_net(load_tables(spark, root))


def top_task_per_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_task_per_day(load_tables(spark, root))


def block_finishers(spark: SparkSession, root: str, block: str = d.FINISH_BLOCK) -> DataFrame:
    return reports.block_finishers(load_tables(spark, root), block)


def recommended_reviewer(spark: SparkSession, root: str) -> DataFrame:
    return reports.recommended_reviewer(load_tables(spark, root))


def block_participation(spark: SparkSession, root: str, blocks=d.BLOCK_PAIR) -> DataFrame:
    return reports.block_participation(load_tables(spark, root), *blocks)


def birthday_checks(spark: SparkSession, root: str) -> DataFrame:
    return reports.birthday_checks(load_tables(spark, root))


def passed_two_not_third(spark: SparkSession, root: str, titles=d.TASK_TRIPLE) -> DataFrame:
    return reports.passed_two_not_third(load_tables(spark, root), *titles)


def prerequisite_depth(spark: SparkSession, root: str) -> DataFrame:
    return reports.prerequisite_depth(load_tables(spark, root))


def lucky_days(spark: SparkSession, root: str, n: int = d.LUCKY_RUN) -> DataFrame:
    return reports.lucky_days(load_tables(spark, root), n)


def top_xp_peer(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_xp_peer(load_tables(spark, root))


def early_arrivers(spark: SparkSession, root: str, before_us: int = d.EARLY_BEFORE_US, n: int = d.EARLY_TIMES) -> DataFrame:
    return reports.early_arrivers(load_tables(spark, root), before_us, n)


def frequent_leavers(spark: SparkSession, root: str, m: int = d.LEAVE_TIMES, n: int = d.LEAVE_DAYS, as_of=d.AS_OF) -> DataFrame:
    return reports.frequent_leavers(load_tables(spark, root), m, n, as_of)


def early_entry_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.early_entry_share(load_tables(spark, root))


def awarded_tasks_spec(spark: SparkSession, root: str) -> DataFrame:
    return variants.awarded_tasks_spec(load_tables(spark, root))


def stayed_on_campus_spec(spark: SparkSession, root: str, day=d.DAY) -> DataFrame:
    return variants.stayed_on_campus_spec(load_tables(spark, root), day)


def block_finishers_spec(spark: SparkSession, root: str, block: str = d.FINISH_BLOCK) -> DataFrame:
    return variants.block_finishers_spec(load_tables(spark, root), block)


def recommended_reviewer_spec(spark: SparkSession, root: str) -> DataFrame:
    return variants.recommended_reviewer_spec(load_tables(spark, root))


def block_participation_spec(spark: SparkSession, root: str, blocks=d.BLOCK_PAIR) -> DataFrame:
    return variants.block_participation_spec(load_tables(spark, root), *blocks)


def birthday_checks_spec(spark: SparkSession, root: str) -> DataFrame:
    return variants.birthday_checks_spec(load_tables(spark, root))


def lucky_days_spec(spark: SparkSession, root: str, n: int = d.LUCKY_RUN) -> DataFrame:
    return variants.lucky_days_spec(load_tables(spark, root), n)


def frequent_leavers_spec(spark: SparkSession, root: str, m: int = d.LEAVE_TIMES_SPEC, n: int = d.LEAVE_DAYS, as_of=d.AS_OF) -> DataFrame:
    return variants.frequent_leavers_spec(load_tables(spark, root), m, n, as_of)


def early_entry_share_spec(spark: SparkSession, root: str) -> DataFrame:
    return variants.early_entry_share_spec(load_tables(spark, root))


def campus_time(spark: SparkSession, root: str) -> DataFrame:
    return attendance.campus_time(load_tables(spark, root))


def task_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    return progress.task_pass_rate(load_tables(spark, root))


def reviewer_load(spark: SparkSession, root: str) -> DataFrame:
    return progress.reviewer_load(load_tables(spark, root))


def peer_streaks(spark: SparkSession, root: str) -> DataFrame:
    return progress.peer_streaks(load_tables(spark, root))


def available_tasks(spark: SparkSession, root: str) -> DataFrame:
    return progress.available_tasks(load_tables(spark, root))


def audit_prerequisites(spark: SparkSession, root: str) -> DataFrame:
    return progress.audit_prerequisites(load_tables(spark, root))


def campus_peak(spark: SparkSession, root: str) -> DataFrame:
    return attendance.campus_peak(load_tables(spark, root))


def cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    return insight.cohort_activity(load_tables(spark, root))


def review_reliability(spark: SparkSession, root: str) -> DataFrame:
    return insight.review_reliability(load_tables(spark, root))

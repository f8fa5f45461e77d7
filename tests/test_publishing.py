"""Published reports by name in SQL."""

import os

import pytest
from pyspark.errors import AnalysisException

from peerflow.operators import reports
from peerflow.plans.publishing import publish_reports
from peerflow.tables import load_tables
from tests.helpers import assert_same_rows, data_root
from tests.school import ROWS, school


@pytest.fixture()
def database(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS published")
    return "published"


def test_each_name_gives_the_rows_of_its_report(spark, database):
    root = os.path.join(data_root(), "sf0.001")
    counts = {r.report: r.row_count for r in publish_reports(spark, root, database).collect()}
    t = load_tables(spark, root)
    own = {"lucky_days": reports.lucky_days(t, 2), "net_transfers": reports.net_transfers(t), "early_entry_share": reports.early_entry_share(t)}
    assert len(counts) == 17
    for name, report in own.items():
        assert_same_rows(spark.table(f"{database}.{name}").collect(), report.collect())
    assert all(spark.table(f"{database}.{name}").count() == n for name, n in counts.items())


def test_reports_and_tables_join_and_follow_a_new_state(spark, database, tmp_path):
    joined = """
        SELECT p.nickname, c.points_change, count(a.task) AS awards
        FROM published.peers p JOIN published.points_change c ON c.peer = p.nickname LEFT JOIN published.awarded_tasks a ON a.peer = p.nickname
        GROUP BY ALL ORDER BY p.nickname"""
    found = []
    for state, more in (("one", {}), ("two", {"transferred_points": [(8, "ada", "dee", 5)]})):
        for name, rows in school(spark, **more).items():
            rows.write.parquet(f"{tmp_path}/{state}/{name}.parquet")
        assert publish_reports(spark, f"{tmp_path}/{state}", database).count() == 17
        found.append([tuple(r) for r in spark.sql(joined).collect()])
    before, after = ({name: change for name, change, _ in rows} for rows in found)
    assert before.keys() == {row[0] for row in ROWS["peers"]} and after["ada"] == before["ada"] + 5


def test_a_table_with_a_reports_name_is_left_alone(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS taken")
    spark.range(3).write.mode("overwrite").option("path", f"{tmp_path}/own").saveAsTable("taken.net_transfers")
    with pytest.raises(AnalysisException):
        publish_reports(spark, os.path.join(data_root(), "sf0.001"), "taken")
    assert spark.table("taken.net_transfers").count() == 3

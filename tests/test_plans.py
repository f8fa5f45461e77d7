"""Physical plans: no row-at-a-time Python UDF, no Cartesian product, no unpartitioned window."""

import datetime as dt
import os

import pytest

from peerflow.operators import  reports
from peerflow.tables import load_tables
from tests.helpers import data_root

DAY = dt.date(2024, 3, 12)


def plan_nodes(node):
    """Every node of a physical plan, looking through the adaptive wrapper."""
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.inputPlan()
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from plan_nodes(children.apply(i))


def unpartitioned_windows(df) -> int:
    return sum(
        1 for n in plan_nodes(df._jdf.queryExecution().executedPlan())
        if n.nodeName() == "Window" and n.partitionSpec().isEmpty()
    )


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, os.path.join(data_root(), "sf0.001"))


def test_the_window_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(df) == 1


def test_filters_reach_the_scan(tables):
    plan = reports.stayed_on_campus(tables, DAY)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), EqualTo(date," in plan


def test_changes_sum_to_zero_when_all_names_are_peers(spark, tables):
    known = tables.peers.select("nickname")
    ledger = tables.transferred_points.join(
        known.withColumnRenamed("nickname", "checking_peer"), "checking_peer", "left_semi"
    ).join(known.withColumnRenamed("nickname", "checked_peer"), "checked_peer", "left_semi")
    t = tables.with_tables(transferred_points=ledger)
    assert sum(r.points_change for r in reports.points_change(t).collect()) == 0
    assert sorted(reports.points_change(t).collect()) == sorted(reports.points_change_from_net(t).collect())

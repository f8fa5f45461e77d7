"""Runs of lucky checks on days with so many checks that they spread over several tasks."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from peerflow.operators import attendance
from peerflow.operators.runs import days_with_run
from peerflow.schema import SCHEMAS
from peerflow.tables import empty_tables

ROWS = 30_000
RUNS = {1: 7, 2: 40, 3: 15_000, 4: 1}  # day of March: its longest run


@pytest.fixture
def flags(spark):
    """Every third check breaks the luck but for one planted run in the middle of the day."""
    days = spark.createDataFrame(list(RUNS.items()), "day int, run int")
    rows = days.join(spark.range(ROWS))
    start = F.lit(ROWS // 3)
    planted = (F.col("id") > start) & (F.col("id") <= start + F.col("run"))
    beside = (F.col("id") == start) | (F.col("id") == start + F.col("run") + 1)
    lucky = planted | (~beside & (F.col("id") % 3 == 0) & (F.col("run") > 1) & (F.abs(F.col("id") - start) > 20_000))
    return rows.select(F.make_date(F.lit(2024), F.lit(3), "day").alias("date"), F.col("id").alias("start_us"), "id", lucky.alias("lucky"))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_every_busy_day_has_its_exact_longest_run(spark, flags, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        for day, run in RUNS.items():
            found = {r.date.day for r in days_with_run(flags, run).collect()}
            assert found == {d for d, other in RUNS.items() if other >= run}, (day, run)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_slices_are_made_once(spark, flags):
    plan = days_with_run(flags, 3)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("MapInPandas") == 1


@pytest.mark.parametrize("slice_us", [1, 7, 1000])
def test_campus_peak_equals_a_plain_scan(spark, slice_us):
    """Made-up gate rows; the width of a slice doesn't matter."""
    rng = random.Random(slice_us)
    rows = [(k, rng.choice("abcdef"), dt.date(2024, 3, rng.randint(1, 3)), rng.randint(0, 40), rng.choice([1, 1, 2, None])) for k in range(200)]
    want = {}
    for day in {r[2] for r in rows}:
        inside, own = set(), sorted((r for r in rows if r[2] == day and r[4]), key=lambda r: (r[3], r[0]))
        for k, (_, peer, _, time, state) in enumerate(own):
            (inside.add if state == 1 else inside.discard)(peer)
            if (k + 1 == len(own) or own[k + 1][3] > time) and len(inside) > want.get(day, (0, 0))[0]:
                want[day] = (len(inside), time)
    t = empty_tables(spark).with_tables(time_tracking=spark.createDataFrame(rows, SCHEMAS["time_tracking"]))
    assert {r.date: (r.peak_peers, r.peak_us) for r in attendance.campus_peak(t, slice_us).collect()} == want

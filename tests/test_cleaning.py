"""Cleaning against a search in plain Python, and its two laws: what is kept loads, and nothing can be added."""

import datetime as dt
import os

import pytest

from peerflow.operators.cleaning import quarantine_report, split_deliveries
from peerflow.operators.quality import validate_all
from peerflow.schema import KEYS, LENGTH_LIMITS, NULLABLE, REFERENCES, SCHEMAS, STATES, TABLE_NAMES
from peerflow.tables import Tables, load_tables
from tests.helpers import data_root
from tests.school import ROWS, day, school

DAY = dt.date(2024, 3, 12)


def breaks_alone(table: str, row: dict) -> bool:
    required = any(value is None and column not in NULLABLE.get(table, ()) for column, value in row.items())
    long = any(t == table and row[c] is not None and len(row[c]) > limit for t, c, limit in LENGTH_LIMITS)
    allowed = {"p2p": STATES, "verter": STATES, "time_tracking": (1, 2)}.get(table)
    return required or long or bool(allowed) and row["state"] is not None and row["state"] not in allowed


def plain_report(t: Tables) -> set[tuple]:
    """Take rows away until every reference of those left names one of them."""
    rows = {name: [r.asDict() for r in frame.distinct().collect()] for name, frame in t.items()}
    given = {name: {r[KEYS[name]] for r in rows[name]} for name in rows}
    faulty = lambda name, row, parents: breaks_alone(name, row) or any(
        child == name and row[column] is not None and row[column] not in parents[parent] for child, column, parent, _ in REFERENCES
    )
    left = {name: [r for r in rows[name] if not faulty(name, r, given)] for name in rows}
    while True:
        keys = {name: {r[KEYS[name]] for r in left[name]} for name in left}
        fewer = {name: [r for r in left[name] if not faulty(name, r, keys)] for name in left}
        if fewer == left:
            break
        left = fewer
    text = lambda value: None if value is None else str(value)
    return {(name, text(r[KEYS[name]]), faulty(name, r, given)) for name in rows for r in rows[name] if r not in left[name]}


def report(split) -> set[tuple]:
    rows = [tuple(r) for r in quarantine_report(split.quarantined).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_taking_rows_away_one_by_one(spark, folder):
    t = load_tables(spark, os.path.join(data_root(), folder))
    split = split_deliveries(t)
    assert report(split) == plain_report(t)
    assert validate_all(split.kept).isEmpty()


def test_chains_and_loops_of_parents(spark):
    chain = [(f"C{i}_step", f"C{i - 1}_step" if i else "C_nowhere", 10) for i in range(40)]
    loop = [("A1_egg", "A2_hen", 10), ("A2_hen", "A1_egg", 10), ("A3_nest", "A2_hen", 10)]
    checks = [(100, "ada", "C39_step", day(3, 1)), (101, "ada", "A3_nest", day(3, 1))]
    t = school(spark, tasks=chain + loop, checks=checks, xp=[(100, 100, 5), (101, 101, 5)])
    want = {("tasks", f"C{i}_step", i == 0) for i in range(40)} | {("checks", "100", False), ("xp", "100", False)}
    assert report(split_deliveries(t)) == want


def test_no_quarantined_row_can_be_added_back(spark):
    more = {
        "peers": [("x" * 31, DAY), ("fay", None), ("ada", DAY)],
        "checks": [(100, "fay", "C1_hello", DAY), (101, "ada", "C9_none", DAY)],
        "p2p": [(100, 100, "ada", "Start", 1), (101, 1, "ada", "start", 1), (1, 1, "bo", "Start", 5)],
        "friends": [(100, "ada", "fay")],
    }
    split = split_deliveries(school(spark, **more))
    assert validate_all(split.kept).isEmpty()
    assert [split.kept.get(name).count() for name in TABLE_NAMES] == [len(ROWS[name]) for name in TABLE_NAMES]
    for name, rows in split.quarantined.items():
        for row in rows.drop("broken_rules").collect():
            back = spark.createDataFrame([row], SCHEMAS[name])
            assert not validate_all(split.kept.with_tables(**{name: split.kept.get(name).union(back)}), (name,)).isEmpty(), row


def test_both_halves_are_read_from_stored_rows_without_another_shuffle(spark):
    split = split_deliveries(school(spark))
    for frame in [*(rows for _, rows in split.kept.items()), *split.quarantined.values()]:
        assert frame.inputFiles()
        assert "Exchange" not in frame._jdf.queryExecution().executedPlan().toString()

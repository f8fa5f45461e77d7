"""Reports and checks on a small school against answers worked out by hand."""

from decimal import Decimal

import pytest

from peerflow.operators import attendance, outcomes, progress, quality, reports, variants
from peerflow.schema import KEYS, REFERENCES, SCHEMAS
from tests.school import HOUR, ROWS, day, school


@pytest.fixture(scope="module")
def t(spark):
    return school(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_outcomes(t):
    got = {r.id: (r.is_success, r.is_failure) for r in outcomes.check_outcomes(t).collect()}
    assert {i for i, (good, _) in got.items() if good} == {1, 4, 5, 7, 10}
    assert {i for i, (_, bad) in got.items() if bad} == {2, 3, 8}


def test_points(t):
    assert rows(reports.net_transfers(t)) == [("ada", "bo", 1), ("ada", "cy", 0), ("ada", "dee", -2), ("bo", "cy", 0)]
    want = [("ada", -1), ("bo", -1), ("cy", 0), ("dee", 2), ("eli", 0)]
    assert rows(reports.points_change(t)) == want
    assert rows(reports.points_change_from_net(t)) == want


def test_awards(t):
    good = [("ada", "C1", 80), ("ada", "C2", 150), ("ada", "C3", 300), ("bo", "C1", 100), ("cy", "SQL1", 150)]
    assert rows(variants.awarded_tasks_spec(t)) == good
    assert rows(reports.awarded_tasks(t)) == sorted([*good, ("cy", "DO1", 60)])
    assert rows(reports.top_xp_peer(t)) == [("ada", 530)]


def test_top_task_per_day_keeps_ties(t):
    assert rows(reports.top_task_per_day(t)) == [
        (day(3, 8), "C1_hello"), (day(3, 9), "C1_hello"), (day(3, 11), "C1_hello"), (day(3, 12), "C3_sockets"),
        (day(3, 15), "C3_sockets"), (day(4, 2), "DO1_disks"), (day(4, 2), "SQL1_views"),
    ]


def test_blocks(t):
    for finishers in (reports.block_finishers, variants.block_finishers_spec):
        assert rows(finishers(t, "C")) == [("ada", day(3, 15))]
        assert rows(finishers(t, "SQL")) == [("cy", day(4, 2))]
    assert rows(reports.block_participation(t, "C", "SQL")) == [(3, 1, 0, 1)]


def test_recommended_reviewer(t):
    assert rows(reports.recommended_reviewer(t)) == [("ada", "cy"), ("ada", "dee"), ("bo", "dee"), ("cy", "dee")]
    assert rows(variants.recommended_reviewer_spec(t)) == [
        ("ada", "bo"), ("ada", "cy"), ("ada", "dee"), ("bo", "dee"), ("cy", "dee"),
    ]


def test_checks_of_peers(t):
    assert rows(reports.birthday_checks(t)) == [(66, 33)]
    assert rows(reports.passed_two_not_third(t, "C1_hello", "C2_pipes", "DO1_disks")) == [("ada",)]
    assert rows(reports.passed_two_not_third(t, "C1_hello", "C2_pipes", "C3_sockets")) == []


def test_prerequisite_depth(t):
    assert rows(reports.prerequisite_depth(t)) == [
        ("C1_hello", 0), ("C2_pipes", 1), ("C3_sockets", 2), ("DO1_disks", 2), ("SQL1_views", 1),
    ]


def test_prerequisite_depth_of_a_long_chain(spark, t):
    chain = [(f"C{k}_step", f"C{k - 1}_step" if k else None, 1) for k in range(5000)]
    loop = [("A1_loop", "A2_loop", 1), ("A2_loop", "A1_loop", 1), ("A3_lost", "A9_missing", 1)]
    long = t.with_tables(tasks=spark.createDataFrame(chain + loop, SCHEMAS["tasks"]))
    assert rows(reports.prerequisite_depth(long)) == sorted((f"C{k}_step", k) for k in range(5000))


def test_lucky_days(t):
    lucky = [(day(3, 8),), (day(3, 11),), (day(3, 15),), (day(4, 2),)]
    assert rows(reports.lucky_days(t, 1)) == lucky and rows(variants.lucky_days_spec(t, 1)) == lucky
    assert rows(reports.lucky_days(t, 2)) == [] and rows(variants.lucky_days_spec(t, 2)) == []


def test_visits(t):
    assert rows(reports.stayed_on_campus(t, day(3, 8))) == [("bo",)]
    assert rows(variants.stayed_on_campus_spec(t, day(3, 8))) == [("ada",), ("bo",)]
    assert rows(reports.early_arrivers(t, 8 * HOUR + 1, 2)) == [("cy",)]
    assert rows(reports.frequent_leavers(t, 2, 30, day(3, 20))) == [("cy",)]
    assert rows(variants.frequent_leavers_spec(t, 0, 30, day(3, 20))) == [("cy",)]


def test_task_pass_rate(t):
    got = {r.task: tuple(r)[1:] for r in progress.task_pass_rate(t).collect()}
    assert got["C1_hello"] == (5, 2, 2, 1, 2, Decimal("2.00"))


def test_progress(t):
    assert rows(progress.peer_streaks(t)) == [("ada", 3), ("bo", 1), ("cy", 1), ("dee", 0)]
    assert rows(progress.available_tasks(t)) == [
        ("ada", "SQL1_views"), ("bo", "C2_pipes"), ("bo", "SQL1_views"), ("cy", "C1_hello"), ("cy", "DO1_disks"),
        ("dee", "C1_hello"), ("eli", "C1_hello"),
    ]
    assert rows(progress.audit_prerequisites(t)) == [(7, "cy", "SQL1_views", "C1_hello")]


def test_campus_peak(t):
    assert rows(attendance.campus_peak(t)) == [(day(3, 8), 3, 9 * HOUR)]


def test_a_sound_school_has_no_violations(t):
    assert rows(quality.validate_all(t)) == []


@pytest.mark.parametrize("child,column,parent", [r[:3] for r in REFERENCES])
def test_every_reference_is_checked(spark, child, column, parent):
    place = SCHEMAS[child].fieldNames().index(column)
    broken = list(ROWS[child][-1])
    key = 99 if isinstance(broken[0], int) else "Z9_new"
    broken[0] = key
    broken[place] = 12345 if isinstance(broken[place], int) else "nobody"
    found = rows(quality.validate_foreign_keys(school(spark, **{child: [tuple(broken)]})))
    assert found == [(child, "foreign_key", column, str(key))]


def test_row_rules(spark):
    bad = school(
        spark,
        peers=[("x" * 31, day(1, 1))],
        tasks=[("A1_" + "y" * 48, "C1_hello", 1)],
        p2p=[(90, 9, "bo", "success", HOUR)],
        verter=[(91, 9, "Done", HOUR)],
        time_tracking=[(92, "bo", day(3, 9), HOUR, 3)],
    )
    assert rows(quality.validate_status(bad)) == [("p2p", "status", "state", "90"), ("verter", "status", "state", "91")]
    assert rows(quality.validate_visit_state(bad)) == [("time_tracking", "visit_state", "state", "92")]
    assert {r[3] for r in rows(quality.validate_lengths(bad))} == {"x" * 31, "A1_" + "y" * 48}

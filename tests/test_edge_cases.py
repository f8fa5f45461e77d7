"""Cases the hand-built school lacks, each on a few rows built here."""

import datetime as dt

from peerflow.operators import reports, variants, writes
from peerflow.operators.outcomes import block_tasks
from peerflow.schema import COMMAND_SCHEMAS, SCHEMAS, TABLE_NAMES
from peerflow.tables import Tables

H = 3600 * 1_000_000
DAY = dt.date(2024, 1, 15)


def make(spark, **rows) -> Tables:
    return Tables(**{n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]) for n in TABLE_NAMES})


def people(*names):
    return [(n, dt.date(2000, 1, 1)) for n in names]


def accepted(result):
    return sorted(r.seq for r in result.decisions.collect() if r.accepted)


def test_review_commands_on_one_key(spark):
    t = make(spark, peers=people("ann", "bob"), tasks=[("C1_a", None, 100)])
    states = ["Success", "Start", "Start", "Failure", "Success", "Start"]
    cmds = spark.createDataFrame(
        [(i + 1, "ann", "bob", "C1_a", s, H) for i, s in enumerate(states)],
        "seq long, checked_peer string, checking_peer string, task string, state string, time_us long",
    )
    result = writes.add_p2p(t, cmds, DAY)
    assert accepted(result) == [2, 4, 6]
    assert result.added["checks"].count() == 2
    assert [tuple(r) for r in result.ledger.select("checking_peer", "checked_peer", "points_amount").collect()] == [
        ("bob", "ann", 2)
    ]
    # the result closes the check its Start opened
    reviews = {r.id: r.check_id for r in result.added["p2p"].collect()}
    assert len(set(reviews.values())) == 2


def test_newer_open_review_hides_an_older_success(spark):
    t = make(
        spark, peers=people("ann", "bob", "cid"), tasks=[("C1_a", None, 100)],
        checks=[(1, "ann", "C1_a", DAY), (2, "ann", "C1_a", DAY)],
        p2p=[(1, 1, "bob", "Start", H), (2, 1, "bob", "Success", 2 * H), (3, 2, "cid", "Start", 3 * H)],
    )
    cmds = spark.createDataFrame([(1, "ann", "C1_a", "Start", 4 * H)], "seq long, checked_peer string, task string, state string, time_us long")
    assert accepted(writes.add_verter(t, cmds)) == []
    spec = writes.add_verter(t, cmds, semantics=writes.SPEC)
    assert accepted(spec) == [1]
    assert [r.check_id for r in spec.added["verter"].collect()] == [1]


def test_mixed_batch_sees_earlier_reviews(spark):
    t = make(spark, peers=people("ann", "bob"), tasks=[("C1_a", None, 100)])
    cmds = spark.createDataFrame(
        [(1, "verter", "ann", None, "C1_a", "Start", H), (2, "p2p", "ann", "bob", "C1_a", "Start", H),
         (3, "verter", "ann", None, "C1_a", "Start", H), (4, "p2p", "ann", "bob", "C1_a", "Success", 2 * H),
         (5, "verter", "ann", None, "C1_a", "Success", 3 * H), (6, "verter", "ann", None, "C1_a", "Start", 3 * H),
         (7, "verter", "ann", None, "C1_a", "Success", 4 * H), (8, "verter", "ann", None, "C1_a", "Failure", 5 * H),
         (9, "other", "ann", None, "C1_a", "Start", 5 * H)],
        COMMAND_SCHEMAS["check_commands"],
    )
    result = writes.apply_check_commands(t, cmds, DAY)
    assert accepted(result) == [2, 4, 6, 7]


def test_xp_rules(spark):
    t = make(
        spark, peers=people("ann", "bob"), tasks=[("C1_a", None, 100)],
        checks=[(1, "ann", "C1_a", DAY), (2, "ann", "C1_a", DAY), (3, "ann", "C1_a", DAY)],
        p2p=[(1, 1, "bob", "Start", H), (2, 1, "bob", "Success", H), (3, 3, "bob", "Start", H)],
    )
    req = spark.createDataFrame(
        [(1, 1, 100), (2, 1, 101), (3, 1, -5), (4, 2, 50), (5, 3, 50), (6, 9, 10), (7, 1, None)],
        COMMAND_SCHEMAS["xp_requests"],
    )
    assert accepted(writes.add_xp(t, req)) == [1, 3, 4]
    assert accepted(writes.add_xp(t, req, semantics=writes.SPEC)) == [1, 3]


def test_lucky_runs_and_pattern_matches(spark):
    checks = [(1, "ann", "C1_a", DAY), (2, "ann", "C1_a", DAY), (3, "ann", "C1_a", DAY)]
    p2p = [(1, 1, "bob", "Success", 1 * H), (2, 2, "bob", "Failure", 2 * H), (3, 3, "bob", "Success", 3 * H)]
    xp = [(1, 1, 80), (2, 2, 100), (3, 3, 100)]
    t = make(spark, peers=people("ann", "bob"), tasks=[("C1_a", None, 100)], checks=checks, p2p=p2p, xp=xp)
    assert [r.lucky_day for r in reports.lucky_days(t, 2).collect()] == [DAY]
    assert variants.lucky_days_spec(t, 2).count() == 0
    assert [r.lucky_day for r in variants.lucky_days_spec(t, 1).collect()] == [DAY]
    two_titles = make(
        spark, peers=people("ann", "bob"), tasks=[("C1_a", None, 100), ("C1_ab", None, 100)],
        checks=[(1, "ann", "C1_ab", DAY)], p2p=[(1, 1, "bob", "Start", H)], xp=[(1, 1, 100)],
    )
    assert [r.lucky_day for r in reports.lucky_days(two_titles, 2).collect()] == [DAY]


def test_titles_with_marks_that_patterns_use(spark):
    """Made-up titles; only "_" and "%" stand for other characters."""
    titles = ["C1\\a", "C1\\", "D%e", "\\%"]
    checks = [(1, "ann", "C1\\a", DAY), (2, "ann", "D1\\e", DAY), (3, "ann", "C1a", DAY)]
    t = make(
        spark, peers=people("ann", "bob"), tasks=[(title, None, 100) for title in titles], checks=checks,
        p2p=[(k, k, "bob", "Start", H) for k in (1, 2, 3)], xp=[(k, k, 100) for k in (1, 2, 3)],
    )
    matches = 3 + 2  # the first title and the two with a backslash; then the pattern with "%" and the last title
    assert [r.lucky_day for r in reports.lucky_days(t, matches).collect()] == [DAY]
    assert reports.lucky_days(t, matches + 1).count() == 0


def test_greatest_title_is_in_text_order(spark):
    t = make(
        spark, peers=people("ann", "bob"), tasks=[("C9_x", None, 100), ("C10_x", "C9_x", 100)],
        checks=[(1, "ann", "C9_x", DAY)], p2p=[(1, 1, "bob", "Success", H)],
    )
    assert [r.peer for r in reports.block_finishers(t, "C").collect()] == ["ann"]
    assert variants.block_finishers_spec(t, "C").count() == 0


def test_one_way_friendship(spark):
    t = make(
        spark, peers=people("ann", "bob", "cid"),
        friends=[(1, "ann", "bob")], recommendations=[(1, "ann", "cid"), (2, "bob", "cid")],
    )
    assert [tuple(r) for r in reports.recommended_reviewer(t).collect()] == [("bob", "cid")]
    assert [tuple(r) for r in variants.recommended_reviewer_spec(t).collect()] == [("ann", "cid"), ("bob", "cid")]


def test_noon_boundary_and_exit_window(spark):
    peers = [("ann", dt.date(2000, 1, 20))]
    visits = [
        (1, "ann", DAY, 11 * H + 59 * 60 * 10**6 + 59 * 10**6, 1), (2, "ann", DAY, 12 * H, 1),
        (3, "ann", dt.date(2024, 1, 8), H, 2), (4, "ann", dt.date(2024, 1, 7), H, 2),
    ]
    t = make(spark, peers=peers, time_tracking=visits)
    assert [tuple(r) for r in reports.early_entry_share(t).collect()] == [("January  ", 50)]
    assert [r.peer for r in reports.frequent_leavers(t, 1, 7, DAY).collect()] == ["ann"]
    assert reports.frequent_leavers(t, 2, 7, DAY).count() == 0


def test_no_birthday_checks_and_tied_top_xp(spark):
    t = make(
        spark, peers=people("ann", "bob"), tasks=[("C1_a", None, 100)],
        checks=[(1, "ann", "C1_a", DAY), (2, "bob", "C1_a", DAY)], xp=[(1, 1, 70), (2, 2, 70)],
    )
    assert [tuple(r) for r in reports.birthday_checks(t).collect()] == [(None, None)]
    assert sorted(tuple(r) for r in reports.top_xp_peer(t).collect()) == [("ann", 70), ("bob", 70)]


def test_block_name_is_literal_and_case_free(spark):
    t = make(spark, tasks=[("C.1_x", None, 1), ("CC1_x", None, 1), ("cpp2_y", None, 1), ("CPP_1", None, 1)])
    assert [r.title for r in block_tasks(t, "C.").collect()] == ["C.1_x"]
    assert [r.title for r in block_tasks(t, "CPP").collect()] == ["cpp2_y"]
    assert sorted(r.title for r in block_tasks(t, "cpp").collect()) == ["cpp2_y"]
    assert block_tasks(t, "C").count() == 0


def test_runs_stitch_across_slices(spark):
    """Tiny Arrow batches force runs to cross slice boundaries."""
    import random

    from peerflow.operators.runs import days_with_run

    rng = random.Random(7)
    rows = []
    for d in range(6):
        for i in range(rng.randint(1, 40)):
            rows.append((dt.date(2024, 1, 1 + d), rng.randint(0, 5) * H, d * 1000 + i, rng.random() < 0.8))
    flags = spark.createDataFrame(rows, "date date, start_us long, id long, lucky boolean")

    def brute(n):
        days = set()
        for d in {r[0] for r in rows}:
            run = best = 0
            for r in sorted((r for r in rows if r[0] == d), key=lambda r: (r[1], r[2])):
                run = run + 1 if r[3] else 0
                best = max(best, run)
            if best >= n:
                days.add(d)
        return days

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        for n in (1, 2, 4, 7, 12):
            assert {r.date for r in days_with_run(flags, n).collect()} == brute(n), n
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

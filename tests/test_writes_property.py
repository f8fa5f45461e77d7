"""Random small schools and command batches: the batch job equals the sequential model."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from peerflow.operators import sequences, writes
from peerflow.schema import COMMAND_SCHEMAS, SCHEMAS, TABLE_NAMES
from peerflow.tables import Tables
from tests.model import School, run_commands

AS_OF = dt.date(2024, 9, 1)
PEERS = ["ann", "bob", "cid"]
TASKS = ["C1_x", "C2_y"]
NAMES = PEERS + ["zed"]
STATES = ["Start", "Start", "Success", "Failure", None, "success"]

stored_review = st.tuples(st.sampled_from(PEERS), st.sampled_from(TASKS), st.sampled_from(PEERS),
                          st.sampled_from(["Start", "Success", "Failure"]))
command = st.tuples(
    st.sampled_from(["p2p", "p2p", "verter", "other"]), st.sampled_from(NAMES), st.sampled_from(NAMES),
    st.sampled_from(TASKS + ["X9_none"]), st.sampled_from(STATES),
)


def school_rows(reviews, tests):
    checks, p2p, verter = [], [], []
    for i, (peer, task, reviewer, state) in enumerate(reviews, start=1):
        checks.append((i, peer, task, AS_OF))
        p2p.append((2 * i - 1, i, reviewer, "Start", 1))
        if state != "Start":
            p2p.append((2 * i, i, reviewer, state, 2))
    for k, (check, state) in enumerate(tests, start=1):
        if check <= len(checks):
            verter.append((k, check, state, 3))
    return dict(
        peers=[(p, dt.date(2000, 1, 1)) for p in PEERS], tasks=[(t, None, 100) for t in TASKS],
        checks=checks, p2p=p2p, verter=verter,
    )


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    reviews=st.lists(stored_review, max_size=5),
    tests=st.lists(st.tuples(st.integers(1, 5), st.sampled_from(["Start", "Success"])), max_size=3),
    commands=st.lists(command, min_size=1, max_size=14),
    gaps=st.lists(st.integers(1, 3), min_size=14, max_size=14),
)
def test_mixed_batches_match_the_model(spark, reviews, tests, commands, gaps):
    rows = school_rows(reviews, tests)
    t = Tables(**{n: spark.createDataFrame(rows.get(n, []), SCHEMAS[n]) for n in TABLE_NAMES})
    seq, cmds = 0, []
    for (kind, checked, checking, task, state), gap in zip(commands, gaps):
        seq += gap
        cmds.append((seq, kind, checked, checking if kind == "p2p" else None, task, state, 10 * seq))
    frame = spark.createDataFrame(cmds, COMMAND_SCHEMAS["check_commands"])
    previous = sequences.BUCKET_WIDTH
    sequences.BUCKET_WIDTH = 2
    try:
        got = {r.seq: r.accepted for r in writes.apply_check_commands(t, frame, AS_OF).decisions.collect()}
    finally:
        sequences.BUCKET_WIDTH = previous
    model_rows = {n: [dict(zip(SCHEMAS[n].fieldNames(), r)) for r in rows.get(n, [])] for n in TABLE_NAMES}
    model_rows["transferred_points"] = []
    names = COMMAND_SCHEMAS["check_commands"].fieldNames()
    want = run_commands(School(model_rows, AS_OF), [dict(zip(names, c)) for c in cmds])
    assert got == want

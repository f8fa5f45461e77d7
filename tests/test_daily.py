"""A day's commands and awards against the one-at-a-time model, and all-or-nothing storing."""

import datetime as dt
import os

import pytest

from peerflow.operators.writes import CommandsRefused
from peerflow.plans import daily
from peerflow.schema import COMMAND_SCHEMAS
from peerflow.streaming.batchlog import Batch
from peerflow.tables import load_tables
from tests.helpers import data_root
from tests.model import School, run_commands
from tests.school import HOUR, school
from tests.test_writes_model import python_tables

AS_OF = dt.date(2024, 9, 1)


def decided(rows) -> dict:
    return {(r.source, r.seq): r.accepted for r in rows.collect()}


def frames(spark, commands: list[tuple], requests: list[tuple]):
    return (spark.createDataFrame(commands, COMMAND_SCHEMAS["check_commands"]), spark.createDataFrame(requests, COMMAND_SCHEMAS["xp_requests"]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_the_model(spark, folder, tmp_path):
    root = os.path.join(data_root(), folder)
    t, py = load_tables(spark, root), python_tables(root)
    known = {r["id"] for r in py["checks"]}
    model = School(py, AS_OF)
    want = {("check_commands", seq): accepted for seq, accepted in run_commands(model, py["check_commands"]).items()}
    want |= {("xp_requests", r["seq"]): r["check_id"] in known and model.award(r) for r in py["xp_requests"]}
    assert decided(daily.apply_daily_batch(spark, root, AS_OF, store=f"{tmp_path}/store")) == want
    after = daily.current_tables(spark, t, f"{tmp_path}/store")
    ledger = sorted((r.checking_peer, r.checked_peer, r.points_amount) for r in after.transferred_points.collect())
    assert ledger == sorted((r["checking_peer"], r["checked_peer"], r["points_amount"]) for r in model.ledger)
    assert after.xp.count() == len(py["xp"]) + sum(accepted for (source, _), accepted in want.items() if source == "xp_requests")


def test_awards_follow_the_days_reviews_and_days_follow_each_other(spark, tmp_path):
    t, store = school(spark), f"{tmp_path}/store"
    # Check 6 waits for the result of ada's review; 12 is the id that the second command's check gets.
    reviews = [(1, "p2p", "ada", "dee", "C3_sockets", "Failure", HOUR), (2, "p2p", "eli", "dee", "C1_hello", "Start", HOUR)]
    first = daily.store_day(spark, t, *frames(spark, reviews, [(1, 6, 200), (2, 12, 50)]), AS_OF, store)
    assert decided(first) == {("check_commands", 1): True, ("check_commands", 2): True, ("xp_requests", 1): False, ("xp_requests", 2): False}
    second = frames(spark, [(1, "p2p", "eli", "dee", "C1_hello", "Success", HOUR)], [(1, 12, 50)])
    assert decided(daily.store_day(spark, t, *second, AS_OF, store)) == {("check_commands", 1): True, ("xp_requests", 1): True}
    after = daily.current_tables(spark, t, store)
    assert [r.state for r in after.p2p.where("check_id = 12").orderBy("id").collect()] == ["Start", "Success"]


def test_a_refusal_stores_nothing_on_request(spark, tmp_path):
    t, store = school(spark), f"{tmp_path}/store"
    good, bad = (1, "p2p", "eli", "dee", "C1_hello", "Start", HOUR), (2, "p2p", "eli", "dee", "C1_hello", "Start", HOUR)
    with pytest.raises(CommandsRefused) as refused:
        daily.store_day(spark, t, *frames(spark, [good, bad], []), AS_OF, store, on_error="raise")
    assert refused.value.refused == 1 and refused.value.sample == [("check_commands", 2, "already_open")]
    assert not os.path.exists(store)
    daily.store_day(spark, t, *frames(spark, [good], []), AS_OF, store, on_error="raise")
    assert daily.current_tables(spark, t, store).checks.count() == t.checks.count() + 1


def test_an_unfinished_day_is_not_seen(spark, tmp_path, monkeypatch):
    t, store = school(spark), f"{tmp_path}/store"
    day = frames(spark, [(1, "p2p", "eli", "dee", "C1_hello", "Start", HOUR)], [])

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patched:
        patched.setattr(Batch, "commit", fail)
        with pytest.raises(OSError):
            daily.store_day(spark, t, *day, AS_OF, store)
    count = lambda: daily.current_tables(spark, t, store).p2p.count() - t.p2p.count()
    assert count() == 0
    daily.store_day(spark, t, *day, AS_OF, store)
    assert count() == 1

"""Batch write rules equal the one-command-at-a-time model, on stored and built inputs."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from peerflow.operators import writes
from peerflow.operators.ledger import transfer_points
from peerflow.schema import COMMAND_SCHEMAS, SCHEMAS
from peerflow.tables import load_tables
from tests.helpers import data_root
from tests.model import School, run_commands

AS_OF = dt.date(2024, 9, 1)
FOLDERS = ["sf0.001", "odd", "sf0.01"]


def python_tables(root):
    names = list(SCHEMAS) + list(COMMAND_SCHEMAS)
    return {n: pq.read_table(os.path.join(root, f"{n}.parquet")).to_pylist() for n in names}


def decisions(result):
    return {r["seq"]: r["accepted"] for r in result.decisions.collect()}


@pytest.fixture(scope="module", params=FOLDERS)
def stored(request, spark):
    root = os.path.join(data_root(), request.param)
    return load_tables(spark, root), python_tables(root), root


def test_add_p2p_matches_model(spark, stored):
    t, py, root = stored
    cmds = spark.read.parquet(os.path.join(root, "check_commands.parquet"))
    result = writes.add_p2p(t, cmds.where(F.col("kind") == "p2p").drop("kind"), AS_OF)
    school = School(py, AS_OF)
    want = run_commands(school, [c for c in py["check_commands"] if c["kind"] == "p2p"], kinds=("p2p",))
    assert decisions(result) == want
    got_rows = sorted(tuple(r) for r in result.added["p2p"].collect())
    assert got_rows == sorted(tuple(r.values()) for r in school.new_p2p)
    got_checks = sorted(tuple(r) for r in result.added["checks"].collect())
    assert got_checks == sorted(tuple(r.values()) for r in school.new_checks)
    got_ledger = sorted((r.checking_peer, r.checked_peer, r.points_amount) for r in result.ledger.collect())
    assert got_ledger == sorted((r["checking_peer"], r["checked_peer"], r["points_amount"]) for r in school.ledger)


@pytest.mark.parametrize("semantics", [writes.CODE, writes.SPEC])
def test_add_verter_matches_model(spark, stored, semantics):
    t, py, root = stored
    cmds = spark.read.parquet(os.path.join(root, "check_commands.parquet"))
    verter_cmds = cmds.where(F.col("kind") == "verter").select("seq", "checked_peer", "task", "state", "time_us")
    result = writes.add_verter(t, verter_cmds, semantics=semantics)
    school = School(py, AS_OF)
    want = run_commands(
        school, [c for c in py["check_commands"] if c["kind"] == "verter"], kinds=("verter",),
        spec=semantics == writes.SPEC,
    )
    assert decisions(result) == want
    assert sorted(tuple(r) for r in result.added["verter"].collect()) == sorted(
        tuple(r.values()) for r in school.new_verter
    )


def test_apply_check_commands_matches_model(spark, stored):
    t, py, root = stored
    cmds = spark.read.parquet(os.path.join(root, "check_commands.parquet"))
    result = writes.apply_check_commands(t, cmds, AS_OF)
    school = School(py, AS_OF)
    want = run_commands(school, py["check_commands"])
    assert decisions(result) == want
    assert sorted(tuple(r) for r in result.added["verter"].collect()) == sorted(
        tuple(r.values()) for r in school.new_verter
    )


@pytest.mark.parametrize("semantics", [writes.CODE, writes.SPEC])
def test_add_xp_matches_model(spark, stored, semantics):
    t, py, root = stored
    requests = spark.read.parquet(os.path.join(root, "xp_requests.parquet"))
    result = writes.add_xp(t, requests, semantics=semantics)
    school = School(py, AS_OF)
    want = {r["seq"]: school.award(r, spec=semantics == writes.SPEC) for r in py["xp_requests"]}
    assert decisions(result) == want
    base = max([r["id"] for r in py["xp"]] or [0])
    accepted = sorted((base + r["seq"], r["check_id"], r["xp_amount"]) for r in py["xp_requests"] if want[r["seq"]])
    assert sorted(tuple(r) for r in result.added["xp"].collect()) == accepted


def test_assign_ids_laws(spark, stored):
    t, py, root = stored
    requests = spark.read.parquet(os.path.join(root, "xp_requests.parquet"))
    rows = sorted(writes.assign_ids(t.xp, requests).collect())
    top = max([r["id"] for r in py["xp"] if r["id"] is not None] or [0])
    assert len(rows) == len(py["xp_requests"])
    assert all(r.id > top for r in rows)
    assert [r.id for r in rows] == sorted({r.id for r in rows})


def test_transfer_points_matches_model(spark, stored):
    t, py, root = stored
    ledger = {r.id: r for r in transfer_points(t, t.p2p).collect()}
    owner = {r["id"]: r["peer"] for r in py["checks"]}
    seen, pays = set(), {}
    for r in py["p2p"]:
        key = tuple(r.values())
        if r["state"] != "Start" or r["check_id"] not in owner or key in seen:
            continue
        seen.add(key)
        pair = (r["checking_peer"], owner[r["check_id"]])
        pays[pair] = pays.get(pair, 0) + 1
    stored_pairs = {(r["checking_peer"], r["checked_peer"]) for r in py["transferred_points"]}
    top = max(r["id"] for r in py["transferred_points"])
    for r in py["transferred_points"]:
        want = r["points_amount"] + pays.get((r["checking_peer"], r["checked_peer"]), 0)
        assert ledger[r["id"]].points_amount == want
    fresh = [r for i, r in ledger.items() if i > top]
    assert sorted((r.checking_peer, r.checked_peer, r.points_amount) for r in fresh) == sorted(
        (a, b, n) for (a, b), n in pays.items() if (a, b) not in stored_pairs
    )
    assert len(ledger) == len(py["transferred_points"]) + len(fresh)


@pytest.mark.parametrize("width", [1, 3])
def test_write_rules_with_narrow_seq_buckets(spark, stored, width, monkeypatch):
    """Running values that cross many seq buckets give the same decisions."""
    from peerflow.operators import sequences

    monkeypatch.setattr(sequences, "BUCKET_WIDTH", width)
    test_apply_check_commands_matches_model(spark, stored)

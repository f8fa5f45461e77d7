"""Repaired deliveries against a plain Python search through all candidates."""

import os

import pytest

from peerflow.operators.repair import REPAIRED, all_corrections, corrections, repaired, replaced_values
from peerflow.plans import quality
from peerflow.schema import KEYS
from peerflow.tables import load_tables
from tests.helpers import data_root
from tests.test_writes_model import python_tables


def one_off(a: str, b: str) -> bool:
    """Whether one added, missing or different character turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def correction(value, candidates, near):
    if value is None or value in candidates:
        return None
    form = lambda text: text.strip().lower()
    fitting = [c for c in candidates if form(c) == form(value)]
    if not fitting and near:
        fitting = [c for c in candidates if one_off(form(c), form(value))]
    return fitting[0] if len(fitting) == 1 else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_plain_search(spark, folder, tmp_path):
    root = os.path.join(data_root(), folder)
    tables = python_tables(root)
    candidates = {"peers": {r["nickname"] for r in tables["peers"]}, "tasks": {r["title"] for r in tables["tasks"]}, "state": {"Start", "Success", "Failure"}}
    want, known = set(), {}
    for table, column, kind in REPAIRED:
        for row in tables[table]:
            case = (kind, row[column])
            if case not in known:
                known[case] = correction(row[column], candidates[kind], kind != "peers")
            if known[case]:
                want.add((table, column, str(row[KEYS[table]]), row[column], known[case]))
    got = quality.repair_deliveries(spark, root, f"{tmp_path}/first").collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want
    before, after = load_tables(spark, root), load_tables(spark, f"{tmp_path}/first")
    assert [before.get(n).count() for n in KEYS] == [after.get(n).count() for n in KEYS]
    assert quality.repair_deliveries(spark, f"{tmp_path}/first", f"{tmp_path}/second").isEmpty()


def test_only_one_possible_meaning_counts(spark):
    frame = lambda *values: spark.createDataFrame([(v,) for v in values], "value string")
    titles = frame("A1_cat", "a2_dog", "A2_dog", "B1_hat", "B1_bat", "")
    broken = frame(" a1_CAT ", "A2_DOG", "B1_cat", "A1_at", "A1_caat", "1A_cat", "x", "xy", "")
    found = {tuple(r) for r in corrections(broken, titles, one_off=True).collect()}
    # A2_DOG has two meanings, B1_cat three; 1A_cat is two characters off.  "x" is one off the empty title.
    assert found == {(" a1_CAT ", "A1_cat"), ("A1_at", "A1_cat"), ("A1_caat", "A1_cat"), ("x", ""), ("", "")}
    assert {r.old_value for r in corrections(broken, titles, one_off=False).collect()} == {" a1_CAT ", ""}


def test_tables_are_not_shuffled_to_look_corrections_up(spark, capsys):
    tables = load_tables(spark, os.path.join(data_root(), "sf0.001"))
    found = all_corrections(tables)
    for rows in (repaired(tables, found).p2p, replaced_values(tables, found)):
        rows.explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

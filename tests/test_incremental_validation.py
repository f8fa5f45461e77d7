"""Checking new rows alone finds what checking the whole merged tables finds."""

import os

import pytest
from pyspark.sql import functions as F

from peerflow.operators.cleaning import split_deliveries
from peerflow.operators.quality import validate_added, validate_all
from peerflow.plans.imports import import_table
from peerflow.schema import KEYS, TABLE_NAMES
from peerflow.sources.delimited import write_delimited
from peerflow.sources.loading import ImportRejected
from peerflow.tables import load_tables
from tests.helpers import data_root
from tests.school import school


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_violations_as_a_full_validation(spark, folder):
    """A random half of the clean rows is stored; a random half of all raw rows is added."""
    raw = load_tables(spark, os.path.join(data_root(), folder))
    clean = split_deliveries(raw).kept
    half = lambda rows, key, seed: rows.where(F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(2)) == 0)
    children = ("p2p", "verter", "xp", "time_tracking", "friends")
    stored = clean.with_tables(**{n: half(clean.get(n), KEYS[n], 1) for n in children})
    for tables in (TABLE_NAMES, ("p2p",)):
        added = {n: half(raw.get(n), KEYS[n], 2) for n in tables}
        merged = stored.with_tables(**{n: stored.get(n).unionByName(rows) for n, rows in added.items()})
        found = sorted(tuple(map(str, r)) for r in validate_added(stored, added).collect())
        assert found and found == sorted(tuple(map(str, r)) for r in validate_all(merged, tables).collect())


def test_trusted_imports_refuse_new_rows_only(spark, tmp_path):
    t = school(spark)
    write_delimited(spark.createDataFrame([(900, 1, 10)], t.xp.schema), f"{tmp_path}/good.csv", "xp", ",")
    write_delimited(spark.createDataFrame([(901, 777, 10), (902, 1, None)], t.xp.schema), f"{tmp_path}/bad.csv", "xp", ",")
    merged = import_table(spark, t, "xp", f"{tmp_path}/good.csv", trusted=True)
    assert merged.count() == t.xp.count() + 1
    with pytest.raises(ImportRejected) as refused:
        import_table(spark, t.with_tables(xp=merged), "xp", f"{tmp_path}/bad.csv", trusted=True)
    assert ("xp", "foreign_key", "check_id", "901") in refused.value.sample
    with pytest.raises(ImportRejected):  # its key is taken
        import_table(spark, t.with_tables(xp=merged), "xp", f"{tmp_path}/good.csv", trusted=True)

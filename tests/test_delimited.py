"""Delimited export and import: exact round trips and all-or-nothing loads."""

import datetime as dt
import os
import tempfile

import pytest

from peerflow.schema import SCHEMAS, TABLE_NAMES
from peerflow.sources import loading
from peerflow.sources.delimited import read_delimited, write_delimited
from peerflow.tables import Tables

# Names invented for the test: quotes, delimiters, outer blanks, an empty
# string, a line break and non-ASCII letters.
ODD_NAMES = ['plain', 'with "quote"', "semi;colon", "comma,here", "  outer  ", "", "two\nlines", "Ünïcödé", "tab\there"]


def scratch():
    return tempfile.mkdtemp(prefix="delimited-", dir="/tmp")


def empty_tables(spark):
    return Tables(**{n: spark.createDataFrame([], SCHEMAS[n]) for n in TABLE_NAMES})


@pytest.mark.parametrize("delimiter", [",", ";", "\t", "|"])
def test_odd_values_survive_export_and_import(spark, delimiter):
    rows = [(name, dt.date(2000, 1, 1 + i)) for i, name in enumerate(ODD_NAMES)] + [("no birthday", None)]
    peers = spark.createDataFrame(rows, SCHEMAS["peers"])
    path = os.path.join(scratch(), "peers.csv")
    write_delimited(peers, path, "peers", delimiter)
    back = read_delimited(spark, path, "peers", delimiter)
    assert sorted(back.collect(), key=repr) == sorted(peers.collect(), key=repr)


def test_times_keep_fractions_and_nulls(spark):
    rows = [(1, 1, "p", "Start", 0), (2, 1, "p", "Success", 86399_999999), (3, 1, "p", None, None),
            (4, 1, "p", "Failure", 45296_000001), (5, 1, "p", "Start", 3_600_000_000)]
    p2p = spark.createDataFrame(rows, SCHEMAS["p2p"])
    path = os.path.join(scratch(), "p2p.csv")
    write_delimited(p2p, path, "p2p", ",")
    texts = sorted(r.time_us for r in spark.read.csv(path, header=True).collect() if r.time_us)
    assert texts == ["00:00:00", "01:00:00", "12:34:56.000001", "23:59:59.999999"]
    assert sorted(read_delimited(spark, path, "p2p", ",").collect()) == sorted(p2p.collect())


def test_export_all_then_import_all_is_identity(spark):
    small = Tables(
        peers=spark.createDataFrame([("ann", dt.date(1999, 2, 1)), ("bob", dt.date(2000, 5, 16))], SCHEMAS["peers"]),
        tasks=spark.createDataFrame([("C1_a", None, 250), ("C2_b", "C1_a", 500)], SCHEMAS["tasks"]),
        checks=spark.createDataFrame([(1, "ann", "C1_a", dt.date(2023, 2, 1))], SCHEMAS["checks"]),
        p2p=spark.createDataFrame([(1, 1, "bob", "Start", 38_000_000_000), (2, 1, "bob", "Success", 39_000_000_000)], SCHEMAS["p2p"]),
        verter=spark.createDataFrame([(1, 1, "Start", 39_100_000_000)], SCHEMAS["verter"]),
        transferred_points=spark.createDataFrame([(1, "bob", "ann", 1)], SCHEMAS["transferred_points"]),
        friends=spark.createDataFrame([(1, "ann", "bob")], SCHEMAS["friends"]),
        recommendations=spark.createDataFrame([(1, "ann", "bob")], SCHEMAS["recommendations"]),
        xp=spark.createDataFrame([(1, 1, 250)], SCHEMAS["xp"]),
        time_tracking=spark.createDataFrame([(1, "ann", dt.date(2023, 2, 1), 36_000_000_000, 1)], SCHEMAS["time_tracking"]),
    )
    folder = scratch()
    for delimiter in (",", ";"):
        target = os.path.join(folder, "sep" + str(ord(delimiter)))
        loading.export_all(small, target + "/", delimiter)
        done = loading.import_all(spark, empty_tables(spark), target, delimiter)
        for name in TABLE_NAMES:
            assert sorted(done.tables.get(name).collect()) == sorted(small.get(name).collect()), name


def test_import_appends_to_stored_rows(spark):
    stored = empty_tables(spark).with_tables(
        peers=spark.createDataFrame([("ann", dt.date(1999, 2, 1))], SCHEMAS["peers"])
    )
    path = os.path.join(scratch(), "peers.csv")
    write_delimited(spark.createDataFrame([("bob", dt.date(2000, 5, 16))], SCHEMAS["peers"]), path, "peers", ",")
    merged = loading.import_table(spark, stored, "peers", path, ",")
    assert sorted(r.nickname for r in merged.collect()) == ["ann", "bob"]


def test_import_refuses_a_file_that_breaks_a_rule(spark):
    stored = empty_tables(spark).with_tables(
        peers=spark.createDataFrame([("ann", dt.date(1999, 2, 1))], SCHEMAS["peers"]),
        tasks=spark.createDataFrame([("C1_a", None, 250)], SCHEMAS["tasks"]),
    )
    bad = spark.createDataFrame(
        [(1, "ann", "C1_a", dt.date(2023, 1, 1)), (1, "ann", "C1_a", dt.date(2023, 1, 2)), (2, "zed", "C1_a", None)],
        SCHEMAS["checks"],
    )
    path = os.path.join(scratch(), "checks.csv")
    write_delimited(bad, path, "checks", ",")
    with pytest.raises(loading.ImportRejected) as caught:
        loading.import_table(spark, stored, "checks", path, ",")
    rules = {(r.rule, r.column_name, r.key) for r in spark.read.parquet(caught.value.path).collect()}
    assert ("primary_key", "id", "1") in rules
    assert ("foreign_key", "peer", "2") in rules
    assert ("not_null", "date", "2") in rules


def test_import_refuses_malformed_time(spark):
    stored = empty_tables(spark)
    path = os.path.join(scratch(), "verter.csv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("id,Check,state,time\n1,1,Start,25:61:00\n")
    with pytest.raises(loading.ImportRejected):
        loading.import_table(spark, stored, "verter", path, ",")


def test_tasks_may_reference_rows_of_the_same_file(spark):
    path = os.path.join(scratch(), "tasks.csv")
    with open(path, "w") as f:
        f.write("title,parenttask,maxxp\nC2_b,C1_a,500\nC1_a,,250\n")
    merged = loading.import_table(spark, empty_tables(spark), "tasks", path, ",")
    assert sorted(tuple(r) for r in merged.collect()) == [("C1_a", None, 250), ("C2_b", "C1_a", 500)]


def test_import_xp_checked_refuses_the_whole_file(spark):
    stored = empty_tables(spark).with_tables(
        peers=spark.createDataFrame([("ann", dt.date(1999, 2, 1)), ("bob", dt.date(2000, 1, 1))], SCHEMAS["peers"]),
        tasks=spark.createDataFrame([("C1_a", None, 250)], SCHEMAS["tasks"]),
        checks=spark.createDataFrame([(1, "ann", "C1_a", dt.date(2023, 1, 1))], SCHEMAS["checks"]),
        p2p=spark.createDataFrame([(1, 1, "bob", "Start", 1), (2, 1, "bob", "Success", 2)], SCHEMAS["p2p"]),
    )
    folder = scratch()
    good = os.path.join(folder, "good.csv")
    write_delimited(spark.createDataFrame([(1, 1, 250)], SCHEMAS["xp"]), good, "xp", ",")
    assert [tuple(r) for r in loading.import_xp_checked(spark, stored, good, ",").collect()] == [(1, 1, 250)]
    bad = os.path.join(folder, "bad.csv")
    write_delimited(spark.createDataFrame([(1, 1, 250), (2, 1, 251)], SCHEMAS["xp"]), bad, "xp", ",")
    with pytest.raises(loading.ImportRejected):
        loading.import_xp_checked(spark, stored, bad, ",")

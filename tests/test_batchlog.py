"""The batch log: batches appear whole and once, and old ones don't make new ones slower."""

import pytest

from peerflow.streaming.batchlog import Batch, BatchLog, MissingBatch
from peerflow.streaming.streams import id_ranges, summed_payments

SCHEMA = "n long"


def add(log, number):
    batch = log.open(number)
    batch.write("rows", log.spark.range(number, number + 1).toDF("n"))
    batch.commit(number)


def rows(frame):
    return sorted(r.n for r in frame.collect())


def test_batches_open_few_folders(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), fan_in=2)
    for number in range(9):
        add(log, number)
        assert rows(log.read("rows", SCHEMA)) == list(range(number + 1))
    batch = log.open_next()
    assert batch.batch_id == 9 and batch.before.last_seq == 8
    assert sorted(part.level for part in batch.parts) == [0, 3]  # nine batches: one folder of eight, one of one
    assert rows(batch.read("rows", SCHEMA)) == list(range(9))


def test_a_stop_while_merging_changes_nothing(spark, tmp_path, monkeypatch):
    log = BatchLog(spark, str(tmp_path), fan_in=2)
    add(log, 0)
    store = Batch._store

    def stop_after_merging(batch, name, merged, level):
        stored = store(batch, name, merged, level)
        if level:
            raise OSError("stopped")
        return stored

    with monkeypatch.context() as patched:
        patched.setattr(Batch, "_store", stop_after_merging)
        with pytest.raises(OSError):
            add(log, 1)
    assert rows(BatchLog(spark, str(tmp_path)).read("rows", SCHEMA)) == [0]
    add(BatchLog(spark, str(tmp_path), fan_in=2), 1)
    assert rows(log.read("rows", SCHEMA)) == [0, 1]
    assert log.open(1) is None


def test_merging_condenses_and_replacing_drops_earlier_rows(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), {"paid": summed_payments}, fan_in=3)
    paid = "checking_peer string, checked_peer string, n long, first_id long"
    for number in range(3):
        batch = log.open(number)
        batch.write("paid", spark.createDataFrame([("ada", "bo", 2, 10 - number)], paid))
        batch.write("whole", spark.range(number).toDF("n"), replace=True)
        batch.commit()
    assert [tuple(r) for r in log.read("paid", spark.createDataFrame([], paid).schema).collect()] == [("ada", "bo", 6, 8)]
    assert rows(log.read("whole", SCHEMA)) == [0, 1]


def test_a_gap_is_refused(spark, tmp_path):
    with pytest.raises(MissingBatch):
        BatchLog(spark, str(tmp_path)).open(3)


def test_id_ranges_hold_the_ids_and_little_else(spark):
    ids = [5, 1_000_000, 1_000_001, 1_000_400]  # one late row among new ones
    found = spark.range(0, 1_100_000).where(id_ranges(spark.createDataFrame([(i,) for i in ids], "id long")))
    kept = {r.id for r in found.collect()}
    assert kept >= set(ids) and len(kept) <= 402
    assert spark.range(10).where(id_ranges(spark.range(0))).count() == 0
    assert spark.range(10).where(id_ranges(spark.createDataFrame([(3,), (3,)], "id long"))).count() == 1

"""Streams equal their batch jobs over several micro-batches and a restart."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from peerflow.operators import writes
from peerflow.operators.ledger import rebuild_ledger
from peerflow.plans.sql import reference_sql
from peerflow.schema import SCHEMAS
from peerflow.streaming import streams
from peerflow.tables import load_tables, read_table
from tests.helpers import assert_same_rows, data_root, duckdb_rows

AS_OF = dt.date(2024, 9, 1)
ONE_FILE_PER_BATCH = {"maxFilesPerTrigger": "1"}


def split_into_files(root, name, parts, by_seq=False):
    """Write the rows of a table as several Parquet files in a new folder."""
    table = pq.read_table(os.path.join(root, f"{name}.parquet"))
    if by_seq:
        table = table.sort_by("seq")
        size = -(-table.num_rows // parts)
        chunks = [table.slice(i * size, size) for i in range(parts)]
    else:
        idx = list(range(table.num_rows))
        chunks = [table.take([i for i in idx if i % parts == k]) for k in range(parts)]
    folder = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    return folder, chunks


def write_chunks(folder, chunks, start, stop):
    """Write chunks with rising modification times: the file source takes files in that order."""
    for k in range(start, stop):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(chunks[k], path)
        os.utime(path, (1_700_000_000 + 10 * k, 1_700_000_000 + 10 * k))


def run_twice(spark, start_query, folder, chunks):
    """Process the first half of the files, stop, add the rest, restart from the checkpoint."""
    half = len(chunks) // 2
    write_chunks(folder, chunks, 0, half)
    start_query().awaitTermination()
    write_chunks(folder, chunks, half, len(chunks))
    start_query().awaitTermination()


@pytest.fixture(params=["sf0.001", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def out_dir():
    return tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")


def test_stream_transfer_points_equals_rebuild(spark, root):
    t = load_tables(spark, root)
    folder, chunks = split_into_files(root, "p2p", 4)
    out = out_dir()
    run_twice(
        spark, lambda: streams.stream_transfer_points(spark, folder, t.checks, out, ONE_FILE_PER_BATCH), folder, chunks
    )
    got = sorted(tuple(r) for r in streams.current_ledger(spark, out).collect())
    want = sorted(tuple(r) for r in rebuild_ledger(t).collect())
    assert got == want


def test_a_late_copy_of_a_review_pays_nothing(spark):
    """Made-up reviews: the first one is delivered again after newer ones."""
    checks = spark.createDataFrame([(1, "bo", "C1_hello", None)], SCHEMAS["checks"])
    old, new = (7, 1, "ada", "Start", 1), [(n, 1, "ada", "Start", 1) for n in (900, 901)]
    folder, out = out_dir(), out_dir()
    chunks = [spark.createDataFrame(rows, SCHEMAS["p2p"]).toArrow() for rows in ([old], new, [old, old], [old, new[1], (902, 1, "ada", "Start", 1)])]
    run_twice(spark, lambda: streams.stream_transfer_points(spark, folder, checks, out, ONE_FILE_PER_BATCH), folder, chunks)
    assert [tuple(r) for r in streams.current_ledger(spark, out).collect()] == [("ada", "bo", 4)]


def test_stream_presence_equals_sql(spark, root):
    folder, chunks = split_into_files(root, "time_tracking", 4)
    out = out_dir()
    run_twice(spark, lambda: streams.stream_presence(spark, folder, out, ONE_FILE_PER_BATCH), folder, chunks[::-1] + chunks[:1])
    assert_same_rows(streams.current_presence(spark, out).collect(), duckdb_rows(root, reference_sql("stream_presence")))


def test_stream_xp_equals_batch(spark, root):
    folder, chunks = split_into_files(root, "xp_requests", 3, by_seq=True)
    out = out_dir()
    run_twice(
        spark, lambda: streams.stream_xp(spark, folder, lambda: load_tables(spark, root), out, ONE_FILE_PER_BATCH),
        folder, chunks,
    )
    t = load_tables(spark, root)
    want = writes.add_xp(t, read_table(spark, root, "xp_requests"))
    assert sorted(tuple(r) for r in streams.decisions(spark, out).collect()) == sorted(
        tuple(r) for r in want.decisions.collect()
    )


def test_stream_commands_equals_batch(spark, root):
    t = load_tables(spark, root)
    folder, chunks = split_into_files(root, "check_commands", 4, by_seq=True)
    out = out_dir()
    run_twice(
        spark, lambda: streams.stream_commands(spark, folder, t, AS_OF, out, ONE_FILE_PER_BATCH), folder, chunks
    )
    batch = writes.apply_check_commands(t, read_table(spark, root, "check_commands"), AS_OF)
    assert sorted(tuple(r) for r in streams.decisions(spark, out).collect()) == sorted(
        tuple(r) for r in batch.decisions.collect()
    )
    final = streams.commands_tables(spark, t, out)
    for name in ("checks", "p2p", "verter"):
        added = final.get(name).subtract(t.get(name))
        assert sorted(added.collect()) == sorted(batch.added[name].collect())
    ledger = sorted(tuple(r) for r in final.transferred_points.collect())
    assert ledger == sorted(tuple(r) for r in batch.ledger.collect())


def test_replayed_batch_is_not_applied_twice(spark, root):
    folder, chunks = split_into_files(root, "xp_requests", 2, by_seq=True)
    write_chunks(folder, chunks, 0, 2)
    out = out_dir()
    streams.stream_xp(spark, folder, lambda: load_tables(spark, root), out).awaitTermination()
    first = sorted(streams.decisions(spark, out).collect())
    streams.stream_xp(spark, folder, lambda: load_tables(spark, root), out).awaitTermination()
    assert sorted(streams.decisions(spark, out).collect()) == first


def test_commands_out_of_seq_order_are_refused(spark, root):
    t = load_tables(spark, root)
    folder, chunks = split_into_files(root, "check_commands", 2, by_seq=True)
    write_chunks(folder, chunks[::-1], 0, 2)
    out = out_dir()
    query = streams.stream_commands(spark, folder, t, AS_OF, out, ONE_FILE_PER_BATCH)
    with pytest.raises(Exception):
        query.awaitTermination()

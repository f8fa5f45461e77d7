"""Stream jobs read a table alike whether it is one file or a folder of part files."""

import os
import tempfile

import pytest

from peerflow.plans import streams
from peerflow.schema import COMMAND_SCHEMAS, SCHEMAS
from tests.helpers import data_root

JOBS = {
    "p2p": streams.stream_transfer_points,
    "xp_requests": streams.stream_xp,
    "check_commands": streams.stream_commands,
    "time_tracking": streams.stream_presence,
}


@pytest.fixture(scope="module")
def folders(spark):
    """A copy of the smallest tables in which the streamed ones are folders; commands keep their order in one part."""
    root = tempfile.mkdtemp(prefix="peerflow-test-")
    for name in [*SCHEMAS, *COMMAND_SCHEMAS]:
        rows = spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{name}.parquet"))
        rows.repartition(3 if name in ("p2p", "xp_requests") else 1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", JOBS)
def test_folder_and_file_give_the_same(spark, folders, name):
    from_file = sorted(tuple(r) for r in JOBS[name](spark, os.path.join(data_root(), "sf0.001")).collect())
    from_folder = sorted(tuple(r) for r in JOBS[name](spark, folders).collect())
    assert from_file and from_file == from_folder

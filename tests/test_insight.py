"""Cohorts, reviewers' reliability and profiles against SQL; shared tables against their law."""

import hashlib
import hmac
import os

import pytest

from peerflow.plans import reports, sharing
from peerflow.plans.sql import reference_sql
from peerflow.tables import load_tables
from tests.helpers import assert_same_rows, data_root, duckdb_rows

SECRET = "made up for this test"


@pytest.fixture(params=["sf0.001", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("job", [reports.cohort_activity, sharing.peer_profiles])
def test_matches_sql(spark, root, job):
    assert_same_rows(job(spark, root).collect(), duckdb_rows(root, reference_sql(job.__name__)))


def test_review_reliability(spark, root):
    rounded = lambda rows: sorted((*r[:3], round(r[3], 9)) for r in rows)
    rows = reports.review_reliability(spark, root).collect()
    assert rounded(rows) == rounded(duckdb_rows(root, reference_sql("review_reliability")))
    assert sum(r.overturned for r in rows) == pytest.approx(sum(r.expected_overturned for r in rows))


def test_shared_tables_join_as_before(spark, root, tmp_path):
    shared, names = f"{tmp_path}/shared", f"{tmp_path}/names"
    given = {r.name: r.pseudonym for r in sharing.pseudonymise_tables(spark, root, SECRET, shared, names).collect()}
    assert given == {n: hmac.new(SECRET.encode(), n.encode(), hashlib.sha256).hexdigest()[:30] for n in given}
    before, after = load_tables(spark, root), load_tables(spark, shared)
    assert sorted((given[r.nickname], str(r.birthday and r.birthday.replace(day=1))) for r in before.peers.collect()) == sorted(
        (r.nickname, str(r.birthday)) for r in after.peers.collect()
    )
    renamed = lambda rows, names: sorted(tuple(names.get(v, v) for v in r) for r in rows.collect())
    for table in ("friends", "recommendations", "transferred_points"):
        assert renamed(before.get(table), given) == renamed(after.get(table), {})
    assert before.tasks.exceptAll(after.tasks).isEmpty() and before.xp.exceptAll(after.xp).isEmpty()
    profiles = lambda folder, names: renamed(reports.review_reliability(spark, folder).drop("expected_overturned"), names)
    assert profiles(root, given) == profiles(shared, {})

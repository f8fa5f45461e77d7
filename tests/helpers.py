"""Comparison helpers: run reference SQL in DuckDB and compare multisets of rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from peerflow.schema import COMMAND_SCHEMAS, SCHEMAS

ALL_TABLES = tuple(SCHEMAS) + tuple(COMMAND_SCHEMAS)


def data_root() -> str:
    """The folder of test tables; tests that need it are skipped where none is named."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with sf0.001, sf0.01, sf0.1 and odd", allow_module_level=True)
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01")) if v.as_tuple().exponent < 0 else v
    if isinstance(v, dt.datetime):
        return v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, sql_rows) -> None:
    got, want = normalise(spark_rows), normalise(sql_rows)
    if got != want:
        extra = list((got - want).elements())[:10]
        missing = list((want - got).elements())[:10]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())}; extra {extra}; missing {missing}")

"""Bucketed running values equal a plain scan, for any bucket width."""

import random

import pytest
from pyspark.sql import functions as F

from peerflow.operators import sequences


def brute(rows, inclusive):
    out, last = {}, {}
    for key, seq, value in sorted(rows, key=lambda r: r[1]):
        if not inclusive:
            out[seq] = last.get(key)
        if value is not None:
            last[key] = value
        if inclusive:
            out[seq] = last.get(key)
    return out


@pytest.mark.parametrize("width", [1, 2, 5, 1 << 16])
@pytest.mark.parametrize("inclusive", [False, True])
def test_last_value(spark, width, inclusive):
    rng = random.Random(width)
    seqs = rng.sample(range(1, 400), 120)
    rows = [(rng.choice("ab"), s, rng.choice([None, None, rng.randint(0, 9)])) for s in seqs]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    got = sequences.last_value(df, ["k"], F.col("v"), "last", inclusive, width)
    assert {r.seq: r["last"] for r in got.collect()} == brute(rows, inclusive)

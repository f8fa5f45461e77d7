"""Longest run of consecutive lucky checks per day, split across many tasks.

A run is a maximal stretch of lucky checks between breakers in a day's
(start_us, id) order.  Instead of ordering each day inside one window
partition, the checks are range-partitioned on (date, start_us, id), so a
busy day spreads over many tasks.  Each Arrow batch of a sorted partition
is a contiguous slice of one or more days and is summarised by the run
monoid: the lucky run before its first breaker (prefix), after its last
breaker (suffix), the best run inside, whether it holds a breaker, and its
length.  Slices of one day are then stitched in order: a run crossing
slices is a suffix, whole lucky slices, and the next prefix.  The stitching
window holds one row per slice, not per check.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The slice summariser runs in Python workers; shipping this module by value
# means executors need numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_SCHEMA = (
    "date date, first_us long, first_id long, prefix long, suffix long, "
    "has_breaker boolean, inner long, total long"
)


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        if pdf.empty:
            continue
        dates = pdf["date"].to_numpy()
        lucky = pdf["lucky"].to_numpy(dtype=bool)
        starts = np.flatnonzero(np.r_[True, dates[1:] != dates[:-1]])
        ends = np.r_[starts[1:], len(pdf)]
        out = []
        for a, b in zip(starts, ends):
            flags = lucky[a:b]
            n = b - a
            breaks = np.flatnonzero(~flags)
            if breaks.size == 0:
                prefix = suffix = inner = n
            else:
                prefix, suffix = breaks[0], n - 1 - breaks[-1]
                between = np.diff(breaks) - 1
                inner = max(prefix, suffix, between.max() if between.size else 0)
            out.append(
                (dates[a], int(pdf["start_us"].iat[a]), int(pdf["id"].iat[a]), int(prefix), int(suffix),
                 bool(breaks.size), int(inner), int(n))
            )
        yield pd.DataFrame(out, columns=["date", "first_us", "first_id", "prefix", "suffix", "has_breaker", "inner", "total"])


def days_with_run(flags: DataFrame, n: int) -> DataFrame:
    """Dates having at least ``n`` consecutive lucky rows.

    ``flags`` has ``date``, ``start_us``, ``id`` and a boolean ``lucky``;
    (start_us, id) orders a day and must be unique within it.
    """
    order = ["date", "start_us", "id"]
    slices = (
        flags.select(*order, "lucky")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(_summaries, SLICE_SCHEMA)
    )
    ordered = Window.partitionBy("date").orderBy("first_us", "first_id").rowsBetween(Window.unboundedPreceding, 0)
    islands = slices.withColumn("island", F.sum(F.col("has_breaker").cast("long")).over(ordered))
    b = F.col("has_breaker")
    parts = F.array(
        F.struct(F.col("island").alias("k"), F.when(b, F.col("suffix")).otherwise(F.col("total")).alias("v")),
        F.when(b, F.struct((F.col("island") - 1).alias("k"), F.col("prefix").alias("v"))),
    )
    # The runs inside a slice travel with its parts: the slices then have one
    # consumer, and the range boundaries are drawn once.
    return (
        islands.select("date", "inner", F.explode(F.array_compact(parts)).alias("c"))
        .groupBy("date", "c.k")
        .agg(F.sum("c.v").alias("crossing"), F.max("inner").alias("inside"))
        .where(F.greatest("crossing", "inside") >= n)
        .select("date")
        .distinct()
    )

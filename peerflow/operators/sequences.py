"""Running "last value so far" over rows ordered by a unique integer ``seq``.

A window over a whole key would put a hot key's rows in one task.  Because
``seq`` values are distinct integers, the rows of one key inside a range of
``width`` consecutive seq values are at most ``width``; so the rows are
windowed per (key, seq bucket), each bucket is summarised by its last
value, and a second window per key runs over the bucket summaries only,
whose number is bounded by the seq range divided by ``width``.  Joining
the carried value back gives the exact running result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerflow.functions import int_div

BUCKET_WIDTH = 1 << 16


def last_value(
    df: DataFrame, keys: list[str], value: Column, out: str, inclusive: bool, width: int | None = None
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` among rows of the same key with a smaller
    ``seq`` (or an equal one too, if ``inclusive``).  ``width`` defaults to
    :data:`BUCKET_WIDTH`."""
    width = width or BUCKET_WIDTH
    bucketed = df.withColumn("_bucket", int_div(F.col("seq"), F.lit(width))).withColumn("_value", value)
    upto = 0 if inclusive else -1
    local = Window.partitionBy(*keys, "_bucket").orderBy("seq").rowsBetween(Window.unboundedPreceding, upto)
    bucketed = bucketed.withColumn("_local", F.last("_value", ignorenulls=True).over(local))
    summary = bucketed.groupBy(*keys, "_bucket").agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("seq"))).alias("_last")
    )
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier)).drop("_last")
    return (
        bucketed.join(carried, [*keys, "_bucket"], "left")
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_carried")))
        .drop("_bucket", "_value", "_local", "_carried")
    )

"""Ordered scans within groups that may be very large (one log file, one station...).

A window partitioned only by the group puts the whole group into one task. These
helpers cut each group into buckets of the ordering column, do the ordered work inside
each bucket with a window, and stitch buckets together through a small table with one
row per bucket. A hot group therefore spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(df: DataFrame, groups: Sequence[str], order: str, value: str, out: str,
                  bucket: Column) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row, by ``order`` within ``groups``.

    ``bucket`` must be a non-decreasing function of ``order`` (for example
    ``floor(line_number / 65536)``); it bounds the size of each window partition. The
    per-bucket tails are aggregated from the windowed rows, which are already
    partitioned by (groups, bucket), so the input is read and shuffled once.
    """
    keys = list(groups)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    b = df.withColumn("_bucket", bucket).withColumn("_fill", F.last(value, ignorenulls=True).over(inside))
    tails = b.groupBy(*keys, "_bucket").agg(F.max_by("_fill", order).alias("_tail"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*keys, "_bucket", F.last("_tail", ignorenulls=True).over(earlier).alias("_carry"))
    return (b.join(carry, [*keys, "_bucket"], "left")
            .withColumn(out, F.coalesce(F.col("_fill"), F.col("_carry")))
            .drop("_bucket", "_fill", "_carry"))


def running_max_before(df: DataFrame, order: str, value: str, out: str, bucket: Column) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows strictly earlier in ``order`` (global).

    ``order`` must be unique per row (aggregate ties first) and ``bucket`` a
    non-decreasing function of it. Inside each bucket a window takes the running
    maximum of earlier rows; the maxima of earlier buckets come from a table with one
    row per bucket.
    """
    b = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_within", F.max(value).over(inside))
    per_bucket = b.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_carry"))
    return (b.join(carry, "_bucket", "left")
            .withColumn(out, F.greatest("_within", "_carry"))
            .drop("_bucket", "_within", "_carry"))

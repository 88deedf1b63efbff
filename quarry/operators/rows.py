"""Ordering, top-k, fixed-size sampling and bag union."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column] | str | Column) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sort_by_value(df: DataFrame, value: str, key: str | Sequence[str], k: int | None = None,
                  rank: str | None = None) -> DataFrame:
    """Rows by ``value`` descending, ties by ``key`` ascending; the top ``k`` when given.

    With ``k`` Spark plans ``TakeOrderedAndProject``: each task keeps its own k best rows
    and only those are merged, so no global sort of the data happens. ``rank`` adds a
    1-based position column.
    """
    order = [F.col(value).desc(), *[c.asc() for c in _cols(key)]]
    out = df.orderBy(*order)
    if k is not None:
        out = out.limit(k)
    if rank:
        # Numbering the k survivors needs one ordered pass over at most k rows.
        out = out.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
        out = out.select(rank, *[c for c in df.columns])
    return out


def take_rows(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` they are the first in that order."""
    return (df.orderBy(*_cols(order_by)) if order_by else df).limit(n)


def sample_exact(df: DataFrame, n: int, key: Sequence[str] | str, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, repeatable for a seed.

    Each row gets a pseudo-random priority from a hash of the seed and its unique
    ``key``; the ``n`` rows with the smallest priority win (ties by key). Every row has
    the same chance, the result does not depend on partitioning, and the plan is a
    distributed top-n rather than a sort of the whole input.
    """
    keys = _cols(key)
    priority = F.xxhash64(F.lit(f"sample:{seed}"), *keys)
    return df.orderBy(priority, *keys).limit(n)


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The ``k`` first rows of each group in ``order``, numbered 1..k in ``rank``.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most k rows per group even for a very large group.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Number all rows 1..N in ``order`` (which must be a total order) without one-task sorts.

    A window without ``partitionBy`` would pull every row into one task. Instead the
    rows are range-partitioned and sorted in parallel; each partition's row count gives
    its offset (a table with one row per partition), and a row's number is its offset
    plus its position inside the partition. The sorted rows are checkpointed to the
    shared folder first, so the counts and the numbering see the same partitioning
    even if a task is retried.
    """
    from quarry.session import cut_lineage

    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + local + 1)
            .drop("_pid", "_mid", "_offset"))


def ntile_from_row_number(row_number: Column, total: Column, buckets: int) -> Column:
    """The ``ntile(buckets)`` group (1-based) of a 1-based row number among ``total`` rows:
    consecutive groups whose sizes differ by at most one, earlier groups larger."""
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    return F.when(row_number <= big, F.floor((row_number - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((row_number - big - 1) / q) + 1).cast("int")

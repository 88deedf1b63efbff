"""Aggregations by key and over whole datasets.

All of them are hash aggregates with a partial phase before the shuffle, so a key that
holds a large share of the rows is reduced inside each task and never travels as one
unbounded group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_sum(df: DataFrame, column: str, alias: str = "total",
               type_name: str | None = None) -> DataFrame:
    """One row with the sum of ``column``; integers are summed in 64 bits, NULL when empty."""
    value = F.col(column) if type_name is None else F.col(column).cast(type_name)
    return df.agg(F.sum(value).alias(alias))


def sum_by_key(df: DataFrame, key: str | list[str], value: str | Column,
               alias: str = "total") -> DataFrame:
    """Sum of ``value`` per key."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(key).agg(F.sum(v).alias(alias))


def count_by_key(df: DataFrame, key: str | list[str], alias: str = "n") -> DataFrame:
    """Number of rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def collect_by_key(df: DataFrame, key: str, value: str, alias: str = "values",
                   total: str | None = None) -> DataFrame:
    """Every value of each key in one ascending array, duplicates kept.

    Values are first counted per (key, value) with a partial aggregate, so the shuffle
    carries each distinct value once per task rather than every occurrence; the sorted
    (value, count) pairs are then expanded back into the full list. A hot key therefore
    costs one long output array but no oversized shuffle. With ``total`` the sum of the
    values is added from the same pairs.
    """
    pairs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"),
                                                 F.col("_copies").alias("c")))).alias("_runs")]
    if total:
        aggs.append(F.sum(F.col(value) * F.col("_copies")).alias(total))
    runs = pairs.groupBy(key).agg(*aggs)
    expanded = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["v"], r["c"].cast("int"))))
    return runs.select(key, expanded.alias(alias), *([total] if total else []))


def sum_collected(values: Column | str, type_name: str = "decimal(38,2)") -> Column:
    """Sum of an array column, accumulated in ``type_name`` (cast back at every step)."""
    arr = F.col(values) if isinstance(values, str) else values
    return F.aggregate(arr, F.lit(0).cast(type_name), lambda acc, x: (acc + x).cast(type_name))


def latest_by_key(df: DataFrame, key: str | list[str], order_column: str,
                  columns: list[str] | None = None) -> DataFrame:
    """For each key, the row with the greatest ``order_column`` (first wins among equal rows).

    A ``max`` over a struct that leads with the ordering column: a partial aggregate
    that works for hot keys and needs no window sort.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = columns or [c for c in df.columns if c not in keys and c != order_column]
    best = F.max(F.struct(F.col(order_column).alias("_order"), *[F.col(c) for c in cols]))
    picked = df.groupBy(*keys).agg(best.alias("_best"))
    return picked.select(*keys, F.col("_best._order").alias(order_column),
                         *[F.col(f"_best.{c}").alias(c) for c in cols])

"""Join helpers that keep broadcasts bounded and joins off hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side that is shipped whole to every task, in rows and in bytes of its rows as JSON.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
               max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it is measured to have at most ``max_rows`` rows and
    ``max_bytes`` bytes.

    Meant for lookup tables (catalog, staff, offices) joined to large fact tables, which are
    cheap to measure. Beyond the bounds the DataFrame is returned unmarked and Spark's adaptive
    planner picks the join from measured sizes, splitting skewed partitions of a sort-merge
    join if needed. The joined rows are the same either way.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(row_bytes)).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def as_of_join(events: DataFrame, versions: DataFrame, key: str, at: Column, valid_from: str,
               columns: list[str]) -> DataFrame:
    """Every event with the ``columns`` of the version of its ``key`` that was valid at the time
    ``at``: the last one that began by then. NULL in ``valid_from`` means always valid before the
    next version. Events without such a version get NULL; none is dropped or repeated.

    The versions of a key become one row with a sorted history, so this is a plain equality join
    on the key, and a key with very many events is broadcast or split like in any other join.
    There is no range join and no sort of the events. The history of one key must fit in a row.
    """
    history = versions.groupBy(key).agg(F.sort_array(F.collect_list(
        F.struct(F.col(valid_from).alias("_from"), *columns))).alias("_history"))
    joined = events.join(small_side(history), key, "left")
    begun = F.filter("_history", lambda v: v["_from"].isNull() | (v["_from"] <= at))
    # Reading past the start of an empty list gives NULL.
    valid = F.get(begun, F.size(begun) - 1)
    return (joined.withColumn("_valid", valid)
            .select(*events.columns, *(F.col("_valid")[c].alias(c) for c in columns)))

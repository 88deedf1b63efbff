"""Sinks: plain text and CSV folders, and a per-row callback run on the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def write_text(df: DataFrame, uri: str, column: str = "value", *, num_files: int | None = None,
               order_by: Sequence[str | Column] | None = None) -> None:
    """Write one line per row of ``column`` to a new folder at ``uri``; fail if it exists.

    ``num_files`` sets the number of part files (default: one per partition, written in
    parallel). With ``order_by`` the lines follow that ordering across the part files, which
    are sorted in parallel. For a single file the sorted ranges are written to the shared
    checkpoint folder first, so that the one writing task only joins them in order. A NULL
    value becomes an empty line.
    """
    if order_by and num_files == 1:
        out = cut_lineage(df.orderBy(*order_by).select(column)).coalesce(1)
    elif order_by and num_files:
        out = df.repartitionByRange(num_files, *order_by).sortWithinPartitions(*order_by)
    elif order_by:
        out = df.orderBy(*order_by)
    elif num_files is not None:
        # A shuffle rather than coalesce keeps the upstream scan parallel.
        out = df.repartition(num_files)
    else:
        out = df
    out.select(F.col(column).alias("value")).write.mode("errorifexists").text(uri)


def write_csv(df: DataFrame, uri: str, *, header: bool = True, num_files: int | None = None,
              options: dict | None = None) -> None:
    """Write a headed CSV folder; fields are quoted only where they hold a comma, quote or
    line break, with quotes doubled inside quotes; NULL is written as an empty field."""
    out = df.repartition(num_files) if num_files else df
    writer = (out.write.mode("errorifexists")
              .option("header", str(header).lower())
              .option("quote", '"')
              .option("escape", '"')
              .option("escapeQuotes", "true")
              .option("quoteAll", "false")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    if options:
        writer = writer.options(**options)
    writer.csv(uri)


def foreach_rows(df: DataFrame, callback: Callable[[dict], None],
                 accumulator=None) -> None:
    """Call ``callback`` with each row (as a dict) on the executors.

    Delivery is at least once: a retried task calls the callback again for its rows,
    so receivers must tolerate repeats. When ``accumulator`` is given, each successful
    call adds one to it.
    """

    def run_partition(rows):
        for row in rows:
            callback(row.asDict())
            if accumulator is not None:
                accumulator.add(1)

    df.foreachPartition(run_partition)

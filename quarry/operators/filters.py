"""Row filters. Each takes and returns a DataFrame so they chain with ``df.transform``.

All predicates are built-in expressions, so Catalyst can push them toward the scan
(``StartsWith``, ``Contains`` and ``In`` reach Parquet as pushed filters).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import is_not_blank
from quarry.operators.joins import small_side


def drop_header_lines(df: DataFrame, headers: Iterable[str] | DataFrame,
                      column: str = "value") -> DataFrame:
    """Drop every row whose ``column`` equals a header text, wherever it occurs.

    Headers are matched by value, so a header repeated in the middle of a file goes too.
    ``headers`` is either the literal header texts or a DataFrame of them, in its
    column named ``column`` (for example :func:`first_lines`), or else in its first
    column; the distinct header texts (a handful) are broadcast to an anti-join once a
    count has confirmed they are few.
    """
    if isinstance(headers, DataFrame):
        source = column if column in headers.columns else headers.columns[0]
        texts = headers.select(F.col(source).alias("_header")).distinct()
        return df.join(small_side(texts), F.col(column) == F.col("_header"), "left_anti")
    texts = list(headers)
    return df.filter(~F.coalesce(F.col(column).isin(texts), F.lit(False)))


def first_lines(df: DataFrame, file_column: str = "file_name", order_column: str = "line_number",
                column: str = "value") -> DataFrame:
    """The first line of each file: the value at the smallest position.

    A partial aggregate (``min_by``), so a file holding most of the rows still reduces
    inside each task before the shuffle.
    """
    return df.groupBy(file_column).agg(F.min_by(column, order_column).alias(column))


def filter_contains(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose ``column`` contains ``needle`` as literal, case-sensitive text."""
    return df.filter(F.col(column).contains(F.lit(needle)))


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix`` exactly (case-sensitive, untrimmed)."""
    return df.filter(F.col(column).startswith(F.lit(prefix)))


def filter_non_blank(df: DataFrame, column: str = "value") -> DataFrame:
    """Rows whose ``column`` holds at least one character that is not white space."""
    return df.filter(is_not_blank(column))


def filter_parity(df: DataFrame, column: str, odd: bool) -> DataFrame:
    """Even rows (``c % 2 == 0``) or odd rows (``c % 2 == 1``).

    The remainder keeps the sign of the dividend, so with ``odd=True`` negative odd
    numbers (remainder -1) are not selected; this matches the classic ``n % 2 == 1`` test.
    """
    return df.filter(F.col(column) % 2 == (1 if odd else 0))


def filter_stop_words(df: DataFrame, column: str, words=None, case_sensitive: bool = True) -> DataFrame:
    """Rows whose ``column`` is not a stop word (the English list by default)."""
    from quarry.functions.text import STOP_WORDS, is_stop_word

    return df.filter(~is_stop_word(column, words or STOP_WORDS, case_sensitive))


def filter_non_numeric(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is not made only of decimal digits; the empty string counts as
    digits (and is dropped), as a classic ``isNumeric`` test does."""
    return df.filter(~F.col(column).rlike(r"\A\p{Nd}*\z"))

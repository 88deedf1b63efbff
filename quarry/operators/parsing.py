"""Positional parsing of delimited text lines and splitting text into tokens."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited_fields(column: Column | str, fields: Mapping[str, tuple[int, str]], sep: str = ",",
                     strict: bool = False) -> dict[str, Column]:
    """Typed field expressions picked by position from one split of ``column``.

    ``fields`` maps an output name to a 0-based position and a Spark type name. Quotes are
    not special. Lenient (default): a missing field or a value that does not convert gives
    NULL. Strict: a missing field or a bad value fails the job, as a hand-written parser
    that indexes and converts each field would.
    """
    col = F.col(column) if isinstance(column, str) else column
    parts = F.split(col, sep, -1)
    out = {}
    for name, (index, type_name) in fields.items():
        if strict:
            value = F.element_at(parts, index + 1)
            out[name] = value if type_name == "string" else F.trim(value).cast(type_name)
        else:
            value = F.get(parts, index)
            out[name] = value if type_name == "string" else value.try_cast(type_name)
    return out


def parse_delimited(df: DataFrame, column: str, fields: Mapping[str, tuple[int, str]], sep: str = ",",
                    strict: bool = False, keep: bool = True) -> DataFrame:
    """Add the typed fields of :func:`delimited_fields` as columns (keeping the others)."""
    parsed = delimited_fields(column, fields, sep, strict)
    base = [F.col(c) for c in df.columns] if keep else []
    return df.select(*base, *[e.alias(n) for n, e in parsed.items()])


def tokenize(df: DataFrame, column: str, output: str = "token", position: str | None = None) -> DataFrame:
    """One row per piece of ``column`` between single spaces (runs of spaces give empty
    pieces, tabs stay inside pieces), other columns kept; optionally the 1-based position."""
    pieces = F.split(F.col(column), " ", -1)
    if position:
        return df.select("*", F.posexplode(pieces).alias("_pos", output)) \
            .withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos")
    return df.select("*", F.explode(pieces).alias(output))

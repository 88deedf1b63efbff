"""Text files whose fields have fixed widths, counted in characters (code points)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_END = "\r\n"


def write_fixed_width(df: DataFrame, uri: str, widths: Mapping[str, int]) -> None:
    """Write the columns named in ``widths`` to a new folder, one line per row, without a header.

    Fields are left-aligned, padded with spaces and cut to their width. A carriage return or line
    feed inside a text becomes a space, and NULL an empty field. Nothing separates full fields.
    """
    fields = [F.rpad(F.translate(F.coalesce(F.col(c).cast("string"), F.lit("")), LINE_END, "  "), w, " ")
              for c, w in widths.items()]
    (df.select(F.concat(*fields).alias("value")).write.mode("errorifexists")
     .option("lineSep", LINE_END).text(uri))


def read_fixed_width(spark: SparkSession, uri: str, fields: Mapping[str, tuple[int, str]]) -> DataFrame:
    """One row per line, cut by position into ``fields`` (name: width and type).

    Spaces at both ends of a field are removed; an empty field, and one that doesn't convert to
    its type, is NULL. Lines may be shorter than all fields together.
    """
    columns, start = [], 1
    for name, (width, type_name) in fields.items():
        text = F.nullif(F.btrim(F.substring("value", start, width), F.lit(" ")), F.lit(""))
        columns.append((text if type_name == "string" else text.try_cast(type_name)).alias(name))
        start += width
    return spark.read.option("lineSep", LINE_END).text(uri).select(*columns)

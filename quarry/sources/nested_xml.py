"""Nested records in XML files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What XML 1.0 can't hold: control characters but tab, line feed and carriage return, halves of
# surrogate pairs, U+FFFE and U+FFFF.
FORBIDDEN = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def xml_text(text: Column) -> Column:
    """The text without characters that XML can't hold; NULL becomes an empty element."""
    return F.coalesce(F.regexp_replace(text, FORBIDDEN, ""), F.lit(""))


def write_xml(df: DataFrame, uri: str, root: str, row: str) -> None:
    """Write a new folder of XML files with one ``row`` element per row. Columns whose name starts
    with an underscore become attributes, arrays repeated elements."""
    (df.write.format("xml").mode("errorifexists").option("rootTag", root).option("rowTag", row)
     .save(uri))


def read_xml(spark: SparkSession, uri: str, row: str, schema: str) -> DataFrame:
    """One row per ``row`` element. Texts are read as written; see :func:`trimmed_text`."""
    return (spark.read.format("xml").option("rowTag", row).option("ignoreSurroundingSpaces", "false")
            .schema(schema).load(uri))


def trimmed_text(text: Column) -> Column:
    """The text without white space at both ends; an empty one is NULL."""
    return F.nullif(F.btrim(text, F.lit(" \t\r\n")), F.lit(""))

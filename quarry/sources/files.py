"""Readers: Parquet tables, plain text, headed CSV and generated integer inputs.

Readers only declare scans; nothing is read until an action runs, so Catalyst can push
the caller's filters and column choices into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_text(spark: SparkSession, uri: str, *, with_file: bool = False) -> DataFrame:
    """One row per line of the text file or folder at ``uri``, blank lines included.

    The URI scheme (``file://``, ``hdfs://``, ``s3a://``...) picks the file system. With
    ``with_file`` the source file of each line is added as ``file_name``. Only a line feed ends
    a line, so carriage returns in a value stay.
    """
    df = spark.read.option("lineSep", "\n").text(uri)
    if with_file:
        df = df.select(F.col("_metadata.file_path").alias("file_name"), "value")
    return df


def read_csv_inferred(
    spark: SparkSession,
    uri: str,
    options: Mapping[str, str] | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Headed CSV with inferred column types; extra reader options pass through unchanged.

    No null marker is set, so a field spelled ``null`` stays text unless the caller
    passes ``nullValue``. Giving ``schema`` skips the extra inference pass over the data.
    """
    reader = spark.read.option("header", "true")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**{k: str(v) for k, v in options.items()})
    return reader.csv(uri)


def values_source(spark: SparkSession, values: Iterable, column: str = "n",
                  type_name: str = "bigint") -> DataFrame:
    """A one-column DataFrame holding the given literal values, for small caller-side inputs."""
    schema = T.StructType([T.StructField(column, T._parse_datatype_string(type_name), True)])
    return spark.createDataFrame([(v,) for v in values], schema)


def range_source(spark: SparkSession, start: int, end: int, column: str = "n",
                 num_partitions: int | None = None) -> DataFrame:
    """Integers of the half-open range [start, end), generated on the executors."""
    return spark.range(start, end, 1, num_partitions).withColumnRenamed("id", column)

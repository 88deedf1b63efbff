"""Split documents into shards of limited size by extendible hashing.

A directory maps leading bits of a row's hash to shards. It starts as one shard; only shards
above the byte limit are split on one more bit, until every shard fits. The hash covers the
whole row and numbers identical rows, so no id, source or repeated text keeps rows together. A
single text above the limit gets a shard of its own. Null texts have no bytes.

The directory is made from hashes and sizes alone. Each row then finds its shard from its own hash,
so texts are moved once. All columns are kept, whatever their names; an empty table has no shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import small_side
from quarry.session import cut_lineage

#: Bits that are looked at in one pass over the rows of oversized shards.
STEP = 12
HASH_BITS = 60
#: Shards that one task writes where there are more shards than shuffle partitions.
SHARDS_A_TASK = 4


def _bits(code: str, bits: int) -> Column:
    """The first ``bits`` (0 to 63) of a 64-bit code as a number."""
    return F.expr(f"shiftrightunsigned(shiftrightunsigned({code}, 1), {63 - bits})")


def _keyed(docs: DataFrame) -> DataFrame:
    """Each ``row`` with ``row_key``, a hash of all its values and of which of them are null."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return docs.select(F.struct("*").alias("row"),
                       F.xxhash64(*columns, *(c.isNull() for c in columns)).alias("row_key"))


def _copy_code(copy: Column) -> Column:
    """The hash that deals rows out; identical rows share the key but not the code."""
    return F.xxhash64("row_key", copy)


def row_codes(docs: DataFrame) -> DataFrame:
    """``row_key``, ``bytes``, ``copy`` and ``code`` of every row."""
    rows = (_keyed(docs).select("row_key", F.coalesce(F.octet_length("row.text"), F.lit(0)).alias("bytes"))
            .groupBy("row_key", "bytes").agg(F.count("*").cast("int").alias("copies")))
    return (rows.select("row_key", "bytes", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .withColumn("code", _copy_code(F.col("copy"))))


def shard_directory(rows: DataFrame, limit: int) -> pd.DataFrame:
    """``depth``, ``prefix`` and ``start`` (its least hash) of every shard, in the order of the
    hash: three numbers for each ``limit`` bytes or so of text, few enough for the driver."""
    open_rows, found, depth = rows.select("code", "bytes"), [], 0
    while True:
        deepest = depth + STEP
        cells = open_rows.groupBy(_bits("code", deepest).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
        # A cell's rows are in one shard of each depth; at most 2**STEP cells share a shard.
        levels = cells.select("cell", "bytes", "n", F.explode(
            F.sequence(F.lit(depth), F.lit(deepest))).alias("depth"))
        levels = levels.withColumn("prefix", F.expr(
            f"shiftrightunsigned(cell, cast({deepest} - depth AS INT))"))
        shard = Window.partitionBy("depth", "prefix")
        sized = levels.select("cell", "depth", "prefix",
                              F.sum("bytes").over(shard).alias("shard_bytes"),
                              F.sum("n").over(shard).alias("shard_rows"))
        fits = ((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1)
                | (F.col("depth") >= HASH_BITS))
        placed = cut_lineage(sized.where(fits).groupBy("cell").agg(
            F.min(F.struct("depth", "prefix")).alias("shard")))
        found.append(placed.select("shard.*").distinct().toPandas())
        rest = open_rows.join(placed, _bits("code", deepest) == F.col("cell"), "left_anti")
        if deepest >= HASH_BITS or rest.isEmpty():
            break
        open_rows, depth = cut_lineage(rest), deepest
    shards = pd.concat(found, ignore_index=True).astype("int64")
    shards["start"] = shards["prefix"].to_numpy() << 63 - shards["depth"].to_numpy()
    return shards.sort_values("start")


def _shard_of(code: Column, directory: pd.DataFrame) -> Column:
    """The name of a code's shard: ``b`` and the leading bits that its rows share."""
    starts = directory["start"].to_numpy()
    names = np.array([f"b{prefix:0{depth}b}" if depth else "b" for depth, prefix in
                      zip(directory["depth"].tolist(), directory["prefix"].tolist())], object)

    @F.pandas_udf("string")
    def look_up(start: pd.Series) -> pd.Series:
        return pd.Series(names[np.searchsorted(starts, start.to_numpy(), side="right") - 1])
    return look_up(F.shiftrightunsigned(code, 1))


def write_shards(docs: DataFrame, path: str, limit: int) -> DataFrame:
    """Write all rows as Parquet with one folder, ``shard_bits=...``, per shard (the name gets
    underscores where ``docs`` has such a column). Returns the shard of every row as read from the
    files: ``doc_id``, ``shard``, ``depth``, and sizes of the row and its shard."""
    spark = docs.sparkSession
    codes = cut_lineage(row_codes(docs))
    directory = shard_directory(codes, limit)
    repeated = cut_lineage(codes.where("copy > 1").select("row_key").distinct())
    rows = _keyed(docs)
    single = rows.join(small_side(repeated), "row_key", "left_anti").select(
        "row", _copy_code(F.lit(1)).alias("code"))
    # Identical rows meet as one row and its number, and are copied once they know their shards.
    copies = (rows.join(small_side(repeated), "row_key", "left_semi").groupBy("row_key", "row")
              .agg(F.count("*").cast("int").alias("copies"))
              .select("row", "row_key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
              .select("row", _copy_code(F.col("copy")).alias("code")))
    name = "shard_bits"
    while name in map(str.lower, docs.columns):
        name += "_"
    tasks = min(len(directory), max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                    len(directory) // SHARDS_A_TASK))
    (single.unionByName(copies).select("row", _shard_of(F.col("code"), directory).alias("shard"))
     .repartition(max(tasks, 1), "shard").select("row.*", F.col("shard").alias(name))
     .write.partitionBy(name).parquet(path))
    schema = docs.select("*", F.lit("").alias(name)).schema
    return _written_shards(spark.read.schema(schema).parquet(path), name)


def _written_shards(written: DataFrame, name: str) -> DataFrame:
    rows = cut_lineage(written.select(
        "doc_id", F.substring(name, 2, HASH_BITS).alias("shard"),
        (F.length(name) - 1).alias("depth"),
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")))
    sizes = rows.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"),
                                      F.count("*").alias("shard_rows"))
    return rows.join(sizes, "shard")

"""Count the members that large sets share, for all pairs of sets.

The sets come as bitmaps. They are dealt into blocks, and each pair of blocks is one group that
multiplies the bits of its sets. So a pair costs no rows of its own until its count is known, and
a group holds two blocks at most, however many sets there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: Sets and bitmaps of 4 kB in a block.
BLOCK_SETS, BLOCK_BITMAPS = 512, 16384


def similar_set_pairs(members: DataFrame, sizes: DataFrame, threshold: float) -> DataFrame:
    """``set_a`` < ``set_b``, ``jaccard`` and ``common`` of the sets whose Jaccard similarity is at
    least ``threshold``, which must be above 0.

    ``members`` has one row per ``set_id`` and ``member``, a number from 1; members of one set only
    may be left out. ``sizes`` has the full ``size`` of each ``set_id``.
    """
    maps = cut_lineage(members.groupBy("set_id", F.bitmap_bucket_number("member").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("member")).alias("bits")))
    total = maps.agg(F.count_distinct("set_id").alias("sets"), F.count("*").alias("maps")).first()
    blocks = max(-(-total["sets"] // BLOCK_SETS), -(-total["maps"] // BLOCK_BITMAPS), 1)
    dealt = maps.join(sizes, "set_id").withColumn("block", F.pmod(F.xxhash64("set_id"), F.lit(blocks)))
    grouped = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy(
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def pairs(group: pa.Table) -> pa.Table:
        return _pairs_of_blocks(group, threshold)
    return grouped.applyInArrow(pairs, "set_a bigint, set_b bigint, jaccard double, common bigint")


def _pairs_of_blocks(group: pa.Table, threshold: float) -> pa.Table:
    column = lambda name: group.column(name).to_numpy()
    ids, at, row = np.unique(column("set_id"), return_index=True, return_inverse=True)
    sizes, block, bucket = column("size")[at], column("block"), column("bucket")
    bits = np.frombuffer(b"".join(group.column("bits").to_pylist()), np.uint8).reshape(len(row), -1)
    low, high = block.min(), block.max()
    common = np.zeros((len(ids), len(ids)), np.float32)
    for k in np.unique(bucket):
        a, b = (np.flatnonzero((bucket == k) & (block == side)) for side in (low, high))
        if len(a) and len(b):
            both = np.bitwise_or.reduce(bits[a]) & np.bitwise_or.reduce(bits[b])
            seen = np.flatnonzero(np.unpackbits(both))
            unpacked = lambda rows: np.unpackbits(bits[rows], axis=1)[:, seen].astype(np.float32)
            common[np.ix_(row[a], row[b])] += unpacked(a) @ unpacked(b).T
    a, b = np.nonzero(common)
    if low == high:
        a, b = a[a < b], b[a < b]
    shared = common[a, b].astype(np.int64)
    jaccard = shared / (sizes[a] + sizes[b] - shared)
    kept = jaccard >= threshold
    a, b = ids[a[kept]], ids[b[kept]]
    return pa.table({"set_a": np.minimum(a, b), "set_b": np.maximum(a, b),
                     "jaccard": jaccard[kept], "common": shared[kept]})

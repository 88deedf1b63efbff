"""Near-duplicate documents by 64-bit fingerprints that differ in few bits.

A fingerprint bit is set if it is set in over half the hashes of a text's word shingles, so
similar texts get fingerprints that are close in Hamming distance.

Close fingerprints are found by their distances to reference fingerprints. Each fingerprint is
cut into six blocks, and within each block its distances to the references are tabulated. Two
fingerprints that differ in at most three bits agree in at least three whole blocks, and so in
all coordinates of these: only rows that share the coordinates of three blocks are compared.
There, pairs are discarded if any full distance to a reference differs by more than the allowed
number of bits (the triangle inequality), and the actual distance of the rest is verified.

Null and empty texts have the fingerprint zero, and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import strings, text_slices
from quarry.llm.components import connected_components
from quarry.session import cut_lineage

BLOCKS = (11, 11, 11, 11, 10, 10)
REFERENCES = np.random.default_rng(64).integers(0, 1 << 64, 12, dtype=np.uint64)
MOST_BITS = 3
#: Rows that share three blocks are compared in groups of at most about twice this number.
GROUP = 1024


def fingerprint(text: str, shingle: int = 3) -> int:
    """The fingerprint of a text; ``A`` to ``Z`` count as small letters, words end at ASCII
    white space, and a text of fewer words than a shingle is one shingle."""
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes)
    width = min(shingle, len(words))
    starts = (ends - sizes)[:len(words) - width + 1].tolist()
    hashed = xxhash.xxh64_intdigest
    codes = np.array([hashed(joined[a:b], 42) for a, b in
                      zip(starts, (ends[width - 1:] - 1).tolist())], "<u8")
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(codes), 4096):
        part = codes[at:at + 4096].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * set_in > len(codes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_code`` (a hash of the text) and ``fingerprint`` as a signed number."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            codes = np.array([fingerprint(t, shingle) for t in strings(part.column("text"))],
                             np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_code"), pa.array(codes.view(np.int64))],
                ["doc_id", "text_code", "fingerprint"])
    return (docs.select("doc_id", "text", F.xxhash64("text").alias("text_code"))
            .mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                             "text_code bigint, fingerprint bigint"))


def _coordinates() -> list[str]:
    """For each block, an expression that holds its distances to all references, four bits
    each."""
    out, at = [], 0
    for size in BLOCKS:
        mask = ((1 << size) - 1) << at
        at += size
        parts = []
        for k, reference in enumerate(REFERENCES.tolist()):
            signed = [x - (1 << 64) if x >> 63 else x for x in (reference & mask, mask)]
            own, of = (f"{x}L" if x > -(1 << 63) else "(-9223372036854775807L - 1L)"
                       for x in signed)
            parts.append(f"shiftleft(CAST(bit_count((fingerprint & {of}) ^ {own}) AS BIGINT), "
                         f"{4 * k})")
        out.append(" | ".join(parts))
    return out


def _compare(batches: Iterable[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    """Link close fingerprints among rows of one group; rows come sorted by group. Each linked
    row is tied to one row of its cluster in the group, not to all of them."""
    def links(group: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        distance = np.bitwise_count(code[:, None] ^ REFERENCES).astype(np.int8)
        end = np.searchsorted(group, group, side="right")
        root = np.arange(len(code))
        row, lag = np.flatnonzero(end - root > 1), 1
        while len(row):
            other = row + lag
            near = np.abs(distance[row] - distance[other]).max(1) <= most_bits
            a, b = row[near], other[near]
            near = ((np.bitwise_count(code[a] ^ code[b]) <= most_bits) & (root[a] != root[b]))
            if near.any():
                for x, y in zip(a[near].tolist(), b[near].tolist()):
                    while root[x] != x:
                        x = root[x]
                    while root[y] != y:
                        y = root[y]
                    root[max(x, y)] = min(x, y)
                while (root != root[root]).any():
                    root = root[root]
            lag += 1
            row = row[end[row] - row > lag]
        tied = np.flatnonzero(root != np.arange(len(code)))
        return pa.RecordBatch.from_arrays(
            [pa.array(code[tied].view(np.int64)), pa.array(code[root[tied]].view(np.int64))],
            ["a", "b"])

    held_group, held_code = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        group = np.concatenate([held_group, batch.column("group").to_numpy()])
        code = np.concatenate([held_code, batch.column("fingerprint").to_numpy().view(np.uint64)])
        if len(group):
            whole = np.searchsorted(group, group[-1])  # the last group may go on
            held_group, held_code = group[whole:], code[whole:]
            yield links(group[:whole], code[:whole])
    yield links(held_group, held_code)


def close_fingerprints(codes: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a``-``b`` between distinct values of ``fingerprint`` that connect exactly those
    within ``most_bits`` (at most three) of each other, directly or through others."""
    if not 0 <= most_bits <= len(BLOCKS) // 2:
        raise ValueError(f"fingerprints are compared up to {len(BLOCKS) // 2} bits")
    for k, expression in enumerate(_coordinates()):
        codes = codes.withColumn(f"block_{k}", F.expr(expression))
    agreeing = combinations(range(len(BLOCKS)), len(BLOCKS) - MOST_BITS)
    keys = F.array(*(F.xxhash64(F.lit(n), *(f"block_{k}" for k in blocks))
                     for n, blocks in enumerate(agreeing)))
    keyed = codes.select("fingerprint", F.explode(keys).alias("key"))
    # Most keys occur once. Of a key with many rows, every pair of parts forms a group.
    sizes = cut_lineage(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    shared = (keyed.join(sizes, "key")
              .withColumn("parts", F.expr(f"CAST(ceil(n / {GROUP}) AS INT)"))
              .withColumn("part", F.expr("CAST(pmod(xxhash64(fingerprint), parts) AS INT)")))
    grouped = (shared.select("fingerprint", "key", "part", F.explode(
        F.expr("sequence(0, parts - 1)")).alias("other"))
        .select("fingerprint", F.xxhash64("key", F.least("part", "other"),
                                          F.greatest("part", "other")).alias("group")))
    return (grouped.repartition("group").sortWithinPartitions("group", "fingerprint")
            .mapInArrow(lambda batches: _compare(batches, most_bits), "a bigint, b bigint"))


def group_similar(rows: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``rows`` (``doc_id``, ``fingerprint``) with ``component_id``, the smallest id that can be
    reached over links between close fingerprints, and ``root``, a fingerprint that stands for
    the group. Ids may be missing or used again elsewhere; a root belongs to one group."""
    nodes = cut_lineage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    found = connected_components(close_fingerprints(nodes.select("fingerprint"), most_bits))
    placed = cut_lineage(nodes.join(found, nodes.fingerprint == found.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    least = cut_lineage(placed.groupBy("root").agg(F.min("first_id").alias("component_id")))
    # Written down, so that the join can split the rows of a fingerprint with very many copies.
    named = cut_lineage(placed.join(least, "root").select("fingerprint", "root", "component_id"))
    return rows.join(named, "fingerprint")


def keep_one_per_group(docs: DataFrame, shingle: int = 3,
                       most_bits: int = MOST_BITS) -> DataFrame:
    """One row of each group of similar documents, the one with the smallest id, with all its
    columns. Rows without an id stay only in groups without any id."""
    rows = group_similar(cut_lineage(fingerprints(docs, shingle)), most_bits)
    # Equal texts are in one group, so an id and a text together never name rows of two groups.
    kept = rows.groupBy("root").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_code")).alias("kept")).select(
        F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_code").alias("kept_code"))
    coded = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("code"))
    return (coded.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id"))
                       & (F.col("code") == F.col("kept_code")), "left_semi")
            .dropDuplicates(["doc_id", "code"]).select("row.*"))

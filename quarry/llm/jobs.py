"""The training-data jobs over the ``documents`` and ``labels`` tables.

Each takes a session and the folder that holds the tables as Parquet. Tokenizer files are read
from the folder that the environment variable ``TOKENIZER_DIR`` names on Spark's driver.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (exact_dedup, fill_middle, line_dedup, packing, pieces, pivot_search,
                        quality_model, quality_rules, secret_scan, sharding, simhash,
                        token_alignment, toxicity)
from quarry.llm.labelled import fold
from quarry.session import cut_lineage, scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document under the 32,000-piece model, and the text they decode to."""
    return pieces.piece_digests(_table(spark, data_dir, "documents"),
                                tokenizer_file("piece_bpe_32k.model"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, by known form and by randomness."""
    return secret_scan.scan_secrets(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out for measuring."""
    # The statistics are small beside the texts and are used twice.
    statistics = cut_lineage(quality_model.with_statistics(_table(spark, data_dir, "documents")))
    model = quality_model.fit_quality(statistics, _table(spark, data_dir, "labels"))
    return quality_model.score_statistics(statistics, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based verdict on every document, with the counts behind it."""
    counts = cut_lineage(quality_rules.document_counts(_table(spark, data_dir, "documents")))
    return quality_rules.judge_documents(counts).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in shards of at most 64 MiB of text to the shared checkpoint folder;
    the shard of every document, as read from there."""
    written = sharding.write_shards(_table(spark, data_dir, "documents"),
                                    scratch_path(spark, "shards"), 64 << 20)
    return written.select("doc_id", "shard", "depth", "bytes", "shard_bytes", "shard_rows")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents stay when equal texts are dropped, starting from an empty index."""
    docs = _table(spark, data_dir, "documents")
    index = exact_dedup.DigestIndex(
        spark, scratch_path(spark, "digest-index"),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        docs.schema["doc_id"].dataType.simpleString())
    return exact_dedup.drop_seen_texts(docs, index)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with ``ids_crc32``, the CRC-32 of their ids as four little-endian bytes
    each, instead of the ids."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            bounds = ids.offsets.to_numpy().tolist()
            values = ids.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield batch.drop_columns("ids").append_column("ids_crc32", pa.array(sums, pa.int64()))
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name != "ids"]
    return pieces.select(*(c for c in pieces.columns if c != "ids"), "ids").mapInArrow(
        run, ", ".join([*kept, "ids_crc32 bigint"]))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 2,048 ids under the 50,000-entry vocabulary, with
    a checksum of each piece's ids."""
    packed = packing.pack_sequences(_table(spark, data_dir, "documents"),
                                    tokenizer_file("byte_bpe_50k.json"))
    return with_checksums(packed).select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                         "sequence_id", "offset")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, at most three differing bits."""
    rows = cut_lineage(simhash.fingerprints(_table(spark, data_dir, "documents")))
    return simhash.group_similar(rows).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier line of the corpus."""
    return line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out for measuring."""
    docs = _table(spark, data_dir, "documents")
    network = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, network).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth embedding, from a
    search of all others; components count in whole 256ths."""
    vectors = _table(spark, data_dir, "embeddings")
    index = pivot_search.build_index(vectors, scratch_path(spark, "vector-index"), scale=256)
    return index.search(vectors.where("vec_id % 50 = 0"), 5)


@lru_cache(maxsize=1)
def _numerals(size: int) -> pa.Array:
    """All numbers below ``size`` in decimal, followed by a comma, a bar or a semicolon."""
    return pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], pa.large_string())


def _group_digests(batch: pa.RecordBatch, size: int = 1 << 16) -> list[str]:
    """SHA-256 of each row's groups of aligned tokens, spelled like ``1,2|1;3|2,3``; rows without
    tokens have an empty one."""
    (a_ids, a_ends), (b_ids, b_ends), (a_n, _), (b_n, _) = (
        token_alignment.unpack(batch.column(c)) for c in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
    a_last, b_last = np.cumsum(a_n, dtype=np.int64), np.cumsum(b_n, dtype=np.int64)
    a_codes, b_codes = a_ids.astype(np.int64), b_ids.astype(np.int64)
    a_codes[a_last - 1] += size
    b_codes[b_last - 1] += 2 * size
    # Within a group, the tokens of the first side come before those of the second.
    codes = np.zeros(len(a_ids) + len(b_ids), np.int64)
    codes[np.arange(len(a_ids)) + np.repeat(b_last - b_n, a_n)] = a_codes
    codes[np.arange(len(b_ids)) + np.repeat(a_last, b_n)] = b_codes
    spelled = _numerals(size).take(pa.array(codes))
    places = np.frombuffer(spelled.buffers()[1], np.int64)[np.append(0, a_ends + b_ends)].tolist()
    text = memoryview(spelled.buffers()[2] or b"")
    return [hashlib.sha256(text[a:b - 1]).hexdigest() if b > a else ""
            for a, b in zip(places, places[1:])]


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the 50,000-entry vocabulary and the 32,000-piece model cut every document: tokens and
    common groups, a digest of the groups, and how usual their linked tokens are in the corpus."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in token_alignment.aligned_batches(batches, *files):
            n_a, n_b, groups = (pa.array(np.diff(token_alignment.unpack(batch.column(c))[1],
                                                 prepend=0)) for c in ("a_ids", "b_ids", "a_sizes"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), n_a, n_b, groups, pa.array(_group_digests(batch), pa.string()),
                 token_alignment.linked_ids(batch)],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    # Only the links and the digests of the aligned tokens are kept for the second pass.
    path = scratch_path(spark, "aligned-tokens")
    docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a bigint, "
                         "n_b bigint, n_groups bigint, groups_sha256 string, links binary"
                    ).write.parquet(path)
    linked = spark.read.parquet(path)
    counts = cut_lineage(token_alignment.count_links(linked))
    return token_alignment.score_links(linked, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best",
        "count_sum", "groups_sha256")


def middles_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged for learning to fill in the middle, with digests of the new text
    and of the original as rebuilt from it."""
    moved = fill_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("text", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restored_text(), 256).alias("restored_sha256"))

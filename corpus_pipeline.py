"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it kept, and the folder of the
input tables. All stages but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import line_dedup, packing, quality_model, secret_scan, simhash
from quarry.llm.jobs import tokenizer_file
from quarry.session import scratch_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn quality from the labelled documents and keep those that look good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality_model.fit_quality(quality_model.with_statistics(docs), labels)
    return quality_model.keep_good_documents(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier line of any document."""
    return line_dedup.remove_repeated_lines(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with close fingerprints."""
    return simhash.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_scan.mask_documents(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of 2,048."""
    return packing.pack_sequences(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_poor_documents),
    ("lines", drop_repeated_lines),
    ("similar", drop_similar_documents),
    ("secrets", mask_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. What a stage keeps is written to the shared
    checkpoint folder before the next one starts, so a lost executor costs one stage at most."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

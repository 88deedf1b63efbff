"""Labels of documents, split into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; a null id counts
    as an empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(folds))


def label_table(labels: DataFrame, column: str) -> DataFrame:
    """One ``label`` (0 or 1) per ``doc_id``: the larger where a document has several; null
    ids and null labels are left out."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
            .groupBy("doc_id").agg(F.max(F.col(column).cast("int")).alias("label")))

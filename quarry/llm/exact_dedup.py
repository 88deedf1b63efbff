"""Drop documents whose text was seen before, by a lasting index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to one row per
digest, an anti-join in which neither side is gathered in one place finds the digests that the
index lacks, and these are appended with the batch's name. A job that runs again after a failure
gives its batch the same name, and gets the same verdicts.

Texts are equal if they are identical without white space (space, tab, line feed, vertical tab,
form feed, carriage return); null counts as empty. Of equal texts in a batch the longest stays,
then the smallest id; a text that an earlier batch brought stays there, whatever the ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage


class DigestIndex:
    """The digests of all texts seen so far, with the document kept for each.

    ``path`` is a folder that all executors share. An index is always opened with the number of
    ``buckets`` that it was made with.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int, id_type: str = "bigint"):
        self.spark, self.buckets, self.id_type = spark, buckets, id_type
        self.name = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.name} (digest STRING, keep_id {id_type}, batch STRING) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def compacted(self, path: str) -> DigestIndex:
        """A copy of the index under a new ``path``, with one sorted file a bucket. Every batch adds
        files to each bucket, which joins then have to sort again."""
        index = DigestIndex(self.spark, path, self.buckets, self.id_type)
        self.rows().repartition(self.buckets, "digest").write.insertInto(index.name)
        self.spark.catalog.refreshTable(index.name)
        return index

    def add(self, groups: DataFrame, batch: str) -> None:
        """Append the digests that are new; each comes once in ``groups``."""
        new = groups.select("digest", "keep_id", F.lit(batch).alias("batch")).hint("merge").join(
            self.rows().select("digest"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def text_digests(docs: DataFrame) -> DataFrame:
    """Per row: SHA-256 of the text without white space, and the text's length."""
    text = F.coalesce("text", F.lit(""))
    bare = text
    for white in (" ", "\t", "\n", "\x0b", "\f", "\r"):
        bare = F.replace(bare, F.lit(white), F.lit(""))
    return docs.select("doc_id", F.sha2(bare, 256).alias("digest"),
                       F.char_length(text).alias("n_chars"))


def drop_seen_texts(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """Verdict on every row, after adding the batch to the index: ``keep_id`` is the document
    that stays for its text, ``group_size`` the rows of the batch with that text. Of rows that
    repeat with the same id, one is kept. Without a name the ``batch`` is a new one."""
    batch = batch or uuid.uuid4().hex
    rows = cut_lineage(text_digests(docs).groupBy("digest", "doc_id", "n_chars")
                       .agg(F.count("*").alias("copies")))
    groups = rows.groupBy("digest").agg(
        F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id")).alias("best"),
        F.sum("copies").alias("group_size"))
    groups = cut_lineage(groups.select(
        "digest", F.col("best.doc_id").alias("keep_id"), (-F.col("best.col1")).alias("keep_chars"),
        "group_size"))
    index.add(groups, batch)
    # Written down, so that the next join deals out both sides anew and can split the rows of a
    # text that has very many copies.
    kept = cut_lineage(groups.drop("keep_id").hint("merge").join(index.rows(), "digest"))
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    stays = ((F.col("batch") == batch) & F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
             & (F.col("n_chars") == F.col("keep_chars")))
    return (rows.join(kept, "digest")
            .select("*", copy)
            .select("doc_id", "keep_id", "group_size", stays.alias("kept"),
                    F.col("digest").alias("text_sha256")))

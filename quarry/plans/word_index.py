"""A search index of the books: for every word, the books and lines in which it stands.

Very common words stand in most lines of a book, so the lines of a word and book are first
gathered in runs of neighbouring lines. A task thus never holds more than the finished row, and
the work on a common word is spread over many tasks. The table is sorted by word: a search reads
only the parts of the files that can hold its words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.books import load_books, tokens
from quarry.session import scratch_path

#: Lines of a book that are gathered together before all lines of a word are.
RUN_LINES = 1 << 12


def postings(words: DataFrame) -> DataFrame:
    """One row per ``word`` and ``book_id``: ``occurrences`` and the ascending ``lines``."""
    per_line = words.groupBy("word", "book_id", "line_number").agg(F.count(F.lit(1)).alias("n"))
    runs = per_line.groupBy("word", "book_id", F.floor(F.col("line_number") / RUN_LINES).alias("run")).agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list("line_number")).alias("lines"))
    return runs.groupBy("word", "book_id").agg(
        F.sum("n").alias("occurrences"),
        F.sort_array(F.collect_list(F.struct("run", "lines"))).alias("runs")).select(
        "word", "book_id", "occurrences", F.flatten("runs.lines").alias("lines"))


def write_index(words: DataFrame, path: str) -> None:
    """Write the index of ``words`` (``book_id``, ``line_number``, ``word``) to a new folder."""
    (postings(words).repartitionByRange("word", "book_id").sortWithinPartitions("word", "book_id")
     .write.mode("errorifexists").parquet(path))


def lines_with_all(index: DataFrame, words: list[str]) -> DataFrame:
    """``book_id`` and ``line_number`` of every line that holds all of the ``words``, given in the
    form that the index has them. No words give no lines."""
    found = [index.where(F.col("word") == word).select("book_id", F.explode("lines").alias("line_number"))
             for word in sorted(set(words))]
    if not found:
        return index.limit(0).select("book_id", F.explode("lines").alias("line_number"))
    return reduce(lambda a, b: a.join(b, ["book_id", "line_number"], "left_semi"), found)


def book_word_index(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the index of all books (under ``target``, or a new folder in the shared checkpoint
    folder) and return it as written."""
    path = target or scratch_path(spark, "word_index")
    write_index(tokens(load_books(spark, data_dir)), path)
    return spark.read.parquet(path)

"""Book text jobs: the word-count pipeline and the reports built on cleaned words.

Cleaning follows one fixed order per line: strip U+0000..U+0020 from both ends; drop
the line if it is blank; split on each single space; delete ASCII punctuation, em
dashes and curly quotes; drop empty or blank tokens; drop the English stop words
(case-sensitively, before lower-casing, so ``The`` survives as ``the``); drop tokens of
only decimal digits; lower-case. Each line becomes an array of surviving tokens with
their 1-based piece position, computed with higher-order functions in the JVM, so
every job below reads the lines once and shuffles only its final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import (code_points, is_blank, is_not_blank, is_stop_word, lowercase,
                                   strip_punctuation, trim_control)
from quarry.operators.aggregates import count_by_key
from quarry.operators.filters import filter_non_blank
from quarry.operators.rows import global_row_number, sample_exact, sort_by_value, top_k_per_group
from quarry.operators.set_overlap import similar_set_pairs
from quarry.session import scratch_path
from quarry.sources.files import read_table, read_text
from quarry.sources.sinks import write_text

# Normal forms shorter than this many code points are too trivial to report as duplicates.
MIN_DUPLICATE_LENGTH = 20
LONG_LINE = 1000


def load_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")


# A token survives when it holds a non-white-space character and is not only decimal
# digits: the blank and digit tests of the cleaning order as one pattern.
KEEP_TOKEN = r"\A(?!\p{Nd}+\z)(?s:.)*?\P{javaWhitespace}"


def cleaned_tokens(value: Column) -> Column:
    """``array<struct<position int, word string>>``: the surviving tokens of one line,
    kept together for jobs that pair neighbouring words.

    Punctuation is deleted from the whole trimmed line before splitting: no punctuation
    character is a space, so the pieces are exactly the stripped tokens, and one
    replacement per line replaces one per token.
    """
    trimmed = trim_control(value)
    pieces = F.split(strip_punctuation(trimmed), " ", -1)
    numbered = F.transform(pieces, lambda p, i: F.struct((i + 1).alias("position"), p.alias("token")))
    kept = F.filter(numbered, lambda t: t["token"].rlike(KEEP_TOKEN) & ~is_stop_word(t["token"]))
    words = F.transform(kept, lambda t: F.struct(t["position"].alias("position"),
                                                 lowercase(t["token"]).alias("word")))
    return F.when(is_blank(trimmed), F.array().cast("array<struct<position:int,word:string>>")) \
        .otherwise(words)


def tokens(lines: DataFrame) -> DataFrame:
    """One row per surviving token: book_id, line_number, position, word.

    The same cleaning as :func:`cleaned_tokens`, written as a filter, an explode and
    filters over the exploded pieces, which whole-stage code generation compiles into
    one loop (higher-order functions are interpreted, so this form is faster where the
    words of a line need not stay together).
    """
    trimmed = lines.select("book_id", "line_number", trim_control(F.col("value")).alias("_t")) \
        .filter(is_not_blank("_t"))
    pieces = trimmed.select("book_id", "line_number",
                            F.posexplode(F.split(strip_punctuation("_t"), " ", -1)).alias("_pos", "_tok"))
    kept = pieces.filter(F.col("_tok").rlike(KEEP_TOKEN) & ~is_stop_word("_tok"))
    return kept.select("book_id", "line_number", (F.col("_pos") + 1).cast("int").alias("position"),
                       lowercase("_tok").alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """(word, n) over all lines; the partial aggregate merges hot words inside each task."""
    return count_by_key(tokens(lines).select("word"), "word", "n")


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, lower-cased word counts over all book lines."""
    return word_counts(load_books(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` most frequent words, ties by word; ranked 1..k."""
    return sort_by_value(word_counts(load_books(spark, data_dir)), "n", "word", k=k, rank="rank") \
        .select("rank", "word", "n")


def word_sample(spark: SparkSession, data_dir: str, k: int = 30, seed: int = 7) -> DataFrame:
    """``k`` distinct words drawn uniformly without replacement, with their counts."""
    return sample_exact(word_counts(load_books(spark, data_dir)), k, "word", seed)


def total_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving token occurrences and distinct words."""
    counts = word_counts(load_books(spark, data_dir))
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
                      F.count(F.lit(1)).alias("distinct_words"))


def book_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned token stream with book, line and 1-based piece position."""
    return tokens(load_books(spark, data_dir))


def non_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book lines holding at least one non-white-space character, unchanged."""
    return filter_non_blank(load_books(spark, data_dir)).select("book_id", "line_number", "value")


def trimmed_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book lines without spaces and control characters at both ends; blank lines go."""
    return filter_non_blank(load_books(spark, data_dir).select(
        "book_id", "line_number", trim_control("value").alias("value")))


def compact_text(spark: SparkSession, data_dir: str, target: str | None = None,
                 num_files: int = 1) -> DataFrame:
    """Copy the non-blank book lines to a new text folder (one part file by default), in
    book and line order, and return the lines read back. Fails if the folder exists."""
    path = target or scratch_path(spark, "compact_text")
    lines = filter_non_blank(load_books(spark, data_dir))
    write_text(lines, path, num_files=num_files, order_by=["book_id", "line_number"])
    return read_text(spark, path)


def book_text(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Hand all book lines over as plain text files (under ``target``, or a new folder in the
    shared checkpoint folder), and return them as read back, one row per line."""
    path = target or scratch_path(spark, "book_text")
    write_text(load_books(spark, data_dir), path)
    return read_text(spark, path)


def word_frequencies_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned word counts per book."""
    return count_by_key(tokens(load_books(spark, data_dir)), ["book_id", "word"], "n")


def distinctive_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each book's ``k`` words with the highest tf-idf, ties by word.

    tf = n / words in the book, idf = ln(books with words / books containing the word).
    The per-word document frequency is joined back on the word; a very common word is a
    skewed join key, which adaptive execution splits.
    """
    counts = count_by_key(tokens(load_books(spark, data_dir)), ["book_id", "word"], "n")
    per_book = counts.groupBy("book_id").agg(F.sum("n").alias("_total"))
    df = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    n_books = per_book.agg(F.count(F.lit(1))).scalar()
    scored = (counts.join(per_book, "book_id").join(df, "word")
              .withColumn("score", (F.col("n") / F.col("_total")) * F.log(n_books / F.col("_df"))))
    ranked = top_k_per_group(scored, "book_id", [F.col("score").desc(), F.col("word").asc()], k)
    return ranked.select("book_id", "rank", "word", "score")


def word_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of adjacent surviving words within a line (dropped tokens do not break pairs)."""
    words = F.transform(cleaned_tokens(F.col("value")), lambda t: t["word"])
    lines = load_books(spark, data_dir).select(words.alias("w"))
    pairs = F.filter(F.transform("w", lambda x, i: F.struct(x.alias("first"),
                                                             F.get(F.col("w"), i + 1).alias("second"))),
                     lambda p: p["second"].isNotNull())
    exploded = lines.select(F.explode(pairs).alias("p")).select("p.first", "p.second")
    return count_by_key(exploded, ["first", "second"], "n")


def approx_distinct_words(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct words per book and over all books (book_id NULL).

    One HyperLogLog sketch per book is built with partial merges; the overall estimate is
    the union of the per-book sketches, so the words are read once. With lgConfigK 14
    the relative standard error is about 0.8%, and small sets are counted exactly.
    """
    words = tokens(load_books(spark, data_dir)).select("book_id", "word")
    sketches = words.groupBy("book_id").agg(F.hll_sketch_agg("word", lg_config_k).alias("_s"))
    per_book = sketches.select("book_id", F.hll_sketch_estimate("_s").alias("distinct_words"))
    overall = sketches.agg(F.hll_union_agg("_s").alias("_s")).select(
        F.lit(None).cast("long").alias("book_id"), F.hll_sketch_estimate("_s").alias("distinct_words"))
    return per_book.unionByName(overall)


def duplicate_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed lines of at least 20 code points occurring on two or more book lines."""
    lines = load_books(spark, data_dir).select(
        "book_id", "line_number", trim_control(F.col("value")).alias("line_text"))
    lines = lines.filter(code_points("line_text") >= MIN_DUPLICATE_LENGTH)
    return (lines.groupBy("line_text").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("book_id").alias("books"),
        F.min(F.struct("book_id", "line_number")).alias("_first"))
        .filter(F.col("occurrences") >= 2)
        .select("line_text", "occurrences", "books", F.col("_first.book_id").alias("first_book"),
                F.col("_first.line_number").alias("first_line")))


def similar_book_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Book pairs whose word sets have Jaccard similarity of at least ``threshold``.

    Books share most of their common words, so nearly all pairs need an exact count. Words are
    numbered, the most common first, and each book's words become a few bitmaps; shared words are
    counted from these, without a row per pair and word.
    """
    path = scratch_path(spark, "book-words")
    tokens(load_books(spark, data_dir)).select("book_id", "word").distinct().write.parquet(path)
    words = spark.read.parquet(path).select(F.col("book_id").alias("set_id"), "word")
    shared = words.groupBy("word").agg(F.count("*").alias("books")).filter(F.col("books") > 1)
    numbered = global_row_number(shared, [F.col("books").desc(), F.col("word")], "member")
    pairs = similar_set_pairs(words.join(numbered, "word").select("set_id", "member"),
                              words.groupBy("set_id").agg(F.count("*").alias("size")), threshold)
    return pairs.withColumnsRenamed({"set_a": "book_a", "set_b": "book_b"})


def line_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: lines, blank lines, and max, mean and long-line counts over non-blank lines."""
    lines = load_books(spark, data_dir)
    length = code_points("value")
    non_blank = is_not_blank("value")
    return lines.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~non_blank, True)).alias("blank_lines"),
        F.max(F.when(non_blank, length)).cast("int").alias("max_length"),
        F.avg(F.when(non_blank, length)).alias("avg_length"),
        F.count(F.when(non_blank & (length > LONG_LINE), True)).alias("long_lines"))


"""Filter documents by rules whose thresholds follow the data.

Fixed rules drop texts of under 20 words and texts of which over 30 % of the words lie in runs
of eight that occur twice or more. For the other measures there are no fixed limits: mergeable
quantile sketches describe how each measure is distributed within a language and source, and a
document fails where it lies far outside its group's usual range, or that of its language. Groups
with few documents use the merged sketch of their language, or of all documents.

A range is as wide as the narrower side of the middle half of the values. Junk lies mostly on one
side, so much of it in a group doesn't widen the range; where it is the larger part, the range of
the language still holds.

Null texts have no words. Null languages and sources are groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrow_text import WHITE, FlatTexts, repeated_window_words, repeats, text_slices

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
INK = ((np.arange(256) & 0xC0) != 0x80) & ~WHITE

#: Each measure with the least spread it is given: documents within a few spreads of the middle
#: pass even where most of their group have exactly the same value.
MEASURES = {"word_length": 0.15, "symbol_share": 0.01, "repeated_line_share": 0.03}
SPREADS = 8.0
LEAST_DOCUMENTS = 200


def document_counts(docs: DataFrame) -> DataFrame:
    """Per row: words, characters in words, symbols, repeated lines and words in repeated runs
    of eight; ``lang`` and ``source`` come along."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            flat = FlatTexts(part.column("text"))
            start, end, owner = flat.lines()
            _, again = repeats(owner, flat.hashes(start, end))
            counts = (flat.per_text(flat.word_text), flat.count(INK), flat.count(SYMBOL),
                      flat.per_text(owner[again]), repeated_window_words(flat),
                      flat.per_text(owner))
            yield pa.RecordBatch.from_arrays(
                [*part.drop_columns("text").columns, *(pa.array(c, pa.int64()) for c in counts)],
                ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                 "n_repeat_words", "n_lines"])
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(
        run, f"doc_id {kinds['doc_id']}, lang {kinds['lang']}, source {kinds['source']}, "
             "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
             "n_repeat_words bigint, n_lines bigint")


def group_limits(rows: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure per ``lang`` and ``source``.

    Rows are sketched once; the sketches of languages and of the whole are merged from those of
    their groups, so no group's rows meet in one task.
    """
    groups = rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    languages, whole = groups.groupBy("lang").agg(*merged), groups.agg(*merged)
    levels = (groups.alias("g")
              .join(languages.alias("l"), F.expr("g.lang <=> l.lang"), "left")
              .join(F.broadcast(whole).alias("w")))
    limits = []
    for name, least in MEASURES.items():
        outer = (F.when(F.col("l.n") >= LEAST_DOCUMENTS, F.col(f"l.{name}"))
                 .otherwise(F.col(f"w.{name}")))
        own = F.when(F.col("g.n") >= LEAST_DOCUMENTS, F.col(f"g.{name}")).otherwise(outer)
        lows, highs = [], []
        for sketch in (own, outer):
            low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q))
                                 for q in (0.25, 0.5, 0.75))
            spread = SPREADS * F.greatest(F.least(middle - low, high - middle), F.lit(least))
            lows.append(middle - spread)
            highs.append(middle + spread)
        limits += [F.greatest(*lows).alias(f"{name}_low"), F.least(*highs).alias(f"{name}_high")]
    return levels.select("g.lang", "g.source", *limits)


def judge_documents(counts: DataFrame) -> DataFrame:
    """``counts`` with ``base_failed`` (a fixed rule is broken) and ``kept`` (no rule is)."""
    n_words = F.greatest("n_words", F.lit(1))
    rows = (counts
            .withColumn("word_length", F.col("word_chars") / n_words)
            .withColumn("symbol_share", F.col("n_symbols") / (n_words + 20))
            .withColumn("repeated_line_share", F.col("n_dup_lines") / (F.col("n_lines") + 3))
            .withColumn("base_failed", (F.col("n_words") < 20)
                        | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))
    # Documents that break a fixed rule say nothing about the usual range of the others.
    limits = group_limits(rows.where(~F.col("base_failed")))
    within = reduce(lambda a, b: a & b, (F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
                                         for m in MEASURES))
    return (rows.alias("r")
            .join(limits.alias("t"), F.expr("r.lang <=> t.lang AND r.source <=> t.source"), "left")
            .select("r.*", (~F.col("base_failed") & F.coalesce(within, F.lit(True)))
                    .alias("kept")))

"""Remove lines that nearly repeat an earlier line, with DataFrame operations only.

A line is the set of its words. Two lines match if the sets' Jaccard similarity is 0.8 or more; the
later one, by document id and place, is removed. So a line of twenty words goes if one of them
differs from an earlier line. All matches are found:

- The words of a line are dealt to parts by their hash. Similar lines differ in few words, so some of
  their parts are the same. Only lines that share such a part, of several words mostly, are paired.
- The parts with the rarest words are looked at, just as many as it takes to miss no similar line.
- Each word of a line also flips one of up to 256 bits. Lines differ in at least as many words as
  bits, so nearly all pairs that are not similar are dropped before their words are looked up.
- The similarity of the rest is computed from the whole sets.
- In a group of near copies, most lines are first found to repeat the earliest one. They are known to
  go, so they are not compared with other lines before them; all other pairs still are.

Words are compared by 32-bit codes. There are about as many codes as a huge corpus has different
words, so few lines meet for a shared code alone, and two lines hardly ever seem one word closer.

A document that loses all its words goes; documents and lines without words stay as they are.
Null texts stay null. Rows that repeat with the same id and text count as one document. Other
columns keep their values whatever their names.
"""

from __future__ import annotations

import gc
import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path

#: Similarity of 4/5, in whole numbers so that no pair is lost to rounding.
PART, WHOLE = 4, 5
#: Rarity is counted in groups of words, 2 to this power, however large the corpus is. A frequent
#: word stands out in its group.
GROUP_BITS = 16
#: Lines of at most 13 words (``SCALE`` / 2) have scale 1, of at most 26 words scale 2, and so on.
#: Up to scale 4 they have one section, of 16 parts at most.
SCALE, PARTS = 27, 16
#: The words of a section flip bits in so many numbers of 64 bits, and those of the rest in as many.
OUTLINES = 2
#: Signatures are compared in so many rounds, a power of two.
ROUNDS = 4


def _lines(docs: DataFrame) -> DataFrame:
    """``doc`` (id and text hash), ``place``, ``line`` and ``code`` (a hash of the line)."""
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("code")).alias("doc"), "text")
    lines = texts.select("doc", F.posexplode_outer(F.split("text", "\n")).alias("place", "line"))
    return lines.select("*", F.xxhash64("line").alias("code"))


def _pieces() -> Column:
    """The words of a ``line``, and empty texts around them. Splitting at one character is fastest."""
    spaced = F.when(F.col("line").rlike("[\\t\\x0b\\f\\r]"), F.translate("line", "\t\x0b\f\r", "    "))
    return F.split(spaced.otherwise(F.col("line")), " ")


def _words() -> Column:
    """The codes of the words in a ``line``, each once."""
    return F.array_distinct(F.transform(F.array_remove(_pieces(), ""), lambda word: F.hash(word)))


def _free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, which it does once the driver's garbage
    is collected; the later steps need the disk."""
    for _ in range(2):  # what the first round frees may hold more
        gc.collect()
        spark.sparkContext._jvm.System.gc()


def _finished(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a table of this run, and free the disk behind it."""
    spark = df.sparkSession
    path = path or scratch_path(spark, "lines")
    df.write.parquet(path)
    del df
    _free_shuffles(spark)
    return spark.read.parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a table that this run has written and no longer needs."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def _table_name(path: str) -> str:
    return path.rsplit("/", 1)[-1].replace("-", "_")


def _distinct_lines(lines: DataFrame, path: str | None = None) -> DataFrame:
    """Each line that has words once: its ``code``, its ``first`` place, its number of ``copies`` and
    its ``words``. They are kept in buckets by ``code``, so that later steps need not shuffle them."""
    spark = lines.sparkSession
    path = path or scratch_path(spark, "lines")
    worded = lines.where(F.btrim("line", F.lit(" \t\x0b\f\r")) != "")
    once = worded.groupBy("code").agg(F.min(F.struct("doc", "place")).alias("first"),
                                      F.count("*").alias("copies"), F.any_value("line").alias("line"))
    rows = once.select("code", "first", "copies", _words().alias("words"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(buckets, "code").option("path", path).saveAsTable(_table_name(path))
    del once, rows
    _free_shuffles(spark)
    return spark.table(_table_name(path))


def _rarity(distinct: DataFrame) -> Column:
    """An array that gives the rarity of each group of words, in bits. Its size is fixed."""
    groups = 1 << GROUP_BITS
    counts = (distinct.select(F.explode("words").alias("word"))
              .groupBy(F.col("word").bitwiseAND(groups - 1).alias("group")).count().toArrow())
    found = dict(zip(counts["group"].to_pylist(), counts["count"].to_pylist()))
    most = max(found.values(), default=1)
    bits = [(most // found.get(group, 1)).bit_length() for group in range(groups)]
    return F.from_json(F.lit(json.dumps(bits)), "array<int>")


def _signatures(distinct: DataFrame, path: str) -> DataFrame:
    """Each section of every line with its ``signatures``: two similar lines have one in common.

    Words are dealt by their hash to parts, and long lines have several sections of parts. Each word
    in which two lines differ changes one part, so in one section at least, no more parts differ
    than that section's share. The parts with the rarest words, one more than that, are taken.

    The number of parts follows from the ``scale``, which doubles with the size of the lines. Lines
    that may be similar to some of the next scale are dealt in both ways.
    """
    size, scale = F.col("size"), F.col("scale")
    largest = F.floor(size * WHOLE / PART).cast("int")  # line that may be similar
    lines = distinct.select("code", F.col("first.doc.doc_id").alias("doc_id"), "words",
                            F.size("words").alias("size"))
    steps = F.floor(2 * size / SCALE).cast("int")
    lines = lines.withColumn("own", F.when(steps == 0, 1).otherwise(
        F.pow(F.lit(2), F.length(F.bin(steps)))).cast("int"))
    scales = F.when(2 * largest >= SCALE * F.col("own"), F.array("own", 2 * F.col("own"))).otherwise(F.array("own"))
    lines = lines.withColumn("scale", F.explode(scales))
    words = lines.select("code", "doc_id", "size", "scale", F.explode("words").alias("word"))
    words = words.withColumn("hash", F.xxhash64("word", "scale"))
    rarity = F.get(_rarity(distinct), F.col("word").bitwiseAND((1 << GROUP_BITS) - 1))
    sections, parts = F.greatest(F.lit(1), F.floor(scale / 4).cast("int")), F.least(F.lit(PARTS), 4 * scale + 1)
    # Short lines need fewer bits to be told apart.
    outlines = F.when(scale <= 2, 1).otherwise(OUTLINES)
    # The rarity leads in the sum of a part, so that greater sums are of rarer words.
    dealt = words.select("code", "doc_id", "size", "scale",
                         F.shiftright("hash", 10).bitwiseAND(sections - 1).alias("section"),
                         F.shiftright(F.col("hash").bitwiseAND(1023) * parts, 10).alias("part"),
                         (F.shiftleft(rarity.cast("bigint"), 44) + F.shiftrightunsigned("hash", 20)).alias("value"),
                         F.shiftrightunsigned("hash", 50).bitwiseAND(outlines - 1).alias("outline"),
                         F.expr("shiftleft(1L, cast(shiftrightunsigned(hash, 58) as int))").alias("bit"))
    sums = dealt.groupBy("code", "doc_id", "size", "scale", "section").agg(
        *(F.bit_xor(F.when(F.col("outline") == k, F.col("bit")).otherwise(0)).alias(f"own_{k}")
          for k in range(OUTLINES)),
        *(F.sum(F.when(F.col("part") == k, F.col("value")).otherwise(0)).alias(f"part_{k}") for k in range(PARTS)))
    # Similar lines of these sizes differ in so many words at most, and each section in its share.
    apart = F.floor((size + F.least(largest, F.floor((SCALE * scale - 1) / 2))) / (PART + WHOLE))
    share = F.floor(apart / sections).cast("int")
    columns = [F.col(f"part_{k}") for k in range(PARTS)]
    rarest = F.slice(F.sort_array(F.array(*columns), asc=False), 1, share + 1)
    whole = Window.partitionBy("code", "scale")
    rest = (F.bit_xor(f"own_{k}").over(whole).bitwiseXOR(F.col(f"own_{k}")) for k in range(OUTLINES))
    return _finished(sums.select("code", "doc_id", "size", sections.alias("sections"), rarest.alias("signatures"),
                                 *(f"own_{k}" for k in range(OUTLINES)),
                                 *(bits.alias(f"rest_{k}") for k, bits in enumerate(rest))), path)


def _may_match(a: str, b: str) -> Column:
    """Whether two lines may differ in no more words than similar lines of these sizes, and their
    sections in no more than their share. Each bit that differs is a word at least."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    own, rest = (sum(F.bit_count(F.col(f"{a}.{part}_{k}").bitwiseXOR(F.col(f"{b}.{part}_{k}")))
                     for k in range(OUTLINES)) for part in ("own", "rest"))
    apart = F.greatest(F.abs(size_a - size_b), own + rest, own * F.col(f"{a}.sections"))
    return (PART + WHOLE) * apart <= (WHOLE - PART) * (size_a + size_b)


def _meetings(distinct: DataFrame) -> DataFrame:
    """The lines that share a ``signature`` with an earlier one, each as ``line``. ``match`` is the code
    of one in the earliest document, if it may be similar. They are found in several rounds, each for its own
    signatures, so that less is on disk at once."""
    group = Window.partitionBy("signature").orderBy("doc_id", "code").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    line = F.struct("code", "size", "sections", *(f"{part}_{k}" for part in ("own", "rest") for k in range(OUTLINES)))
    path = scratch_path(distinct.sparkSession, "lines")
    sections = _signatures(distinct, path)
    found = []
    for turn in range(ROUNDS):
        rows = (sections.withColumn("signature", F.explode("signatures")).drop("signatures")
                .where(F.col("signature").bitwiseAND(ROUNDS - 1) == turn))
        met = rows.select("signature", F.struct("doc_id").alias("at"), line.alias("line"),
                          F.count("*").over(group).alias("n"), F.first(line).over(group).alias("earliest"))
        later = met.where((F.col("line.code") != F.col("earliest.code"))
                          & ((F.col("n") > 2) | _may_match("line", "earliest")))
        found.append(_finished(later.select("signature", "at", "line", F.when(
            _may_match("line", "earliest"), F.col("earliest.code")).alias("match"))))
    _remove(distinct.sparkSession, path)
    return reduce(DataFrame.union, found)


def _pairs_with_earliest(meetings: DataFrame) -> DataFrame:
    """``code_a`` and ``code_b`` of each line and the earliest ones that it shares a signature with."""
    pairs = meetings.where("match is not null")
    return _finished(pairs.select(F.col("match").alias("code_a"), F.col("line.code").alias("code_b")).distinct())


def _other_pairs(meetings: DataFrame, gone: DataFrame) -> DataFrame:
    """``code_a`` and ``code_b`` of all other lines that share a signature, where the later one is
    not in ``gone``."""
    a = meetings.select("signature", F.col("at").alias("at_a"), F.col("line").alias("a"))
    b = meetings.join(gone, F.col("line.code") == F.col("code"), "left_anti").select(
        "signature", F.col("at").alias("at_b"), F.col("line").alias("b"))
    pairs = a.join(b, (a["signature"] == b["signature"]) & (F.col("at_a") <= F.col("at_b"))
                   & (F.col("a.code") != F.col("b.code")) & _may_match("a", "b"))
    return _finished(pairs.select(F.col("a.code").alias("code_a"), F.col("b.code").alias("code_b")).distinct())


def _later_of(pairs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``code`` of the later line of each of the ``pairs`` that is similar."""
    wanted = pairs.select(F.explode(F.array("code_a", "code_b")).alias("code")).distinct()
    paired = _finished(distinct.join(wanted.hint("shuffle_hash"), "code", "left_semi"))
    side = lambda s: paired.select(F.col("code").alias(f"code_{s}"),
                                   F.col("words").alias(f"words_{s}"),
                                   F.col("first").alias(f"first_{s}"))
    shared = F.size(F.array_intersect("words_a", "words_b"))
    similar = (pairs.join(side("a"), "code_a").join(side("b"), "code_b")
               .where((PART + WHOLE) * shared >= PART * (F.size("words_a") + F.size("words_b"))))
    return _finished(similar.select(F.when(F.col("first_a") > F.col("first_b"), F.col("code_a"))
                                    .otherwise(F.col("code_b")).alias("code")).distinct())


def _line_states(lines: DataFrame) -> DataFrame:
    """``first`` place of each line with copies, and ``gone`` for each that repeats an earlier one.
    Other lines are left out."""
    path = scratch_path(lines.sparkSession, "lines")
    distinct = _distinct_lines(lines, path)
    meetings = _meetings(distinct)
    near = _later_of(_pairs_with_earliest(meetings), distinct)
    rest = _later_of(_other_pairs(meetings, near), distinct)
    gone = near.union(rest).distinct().withColumn("gone", F.lit(True))
    copied = distinct.where("copies > 1").select("code", "first")
    state = _finished(copied.join(gone, "code", "full"))
    lines.sparkSession.sql(f"DROP TABLE {_table_name(path)}")
    _remove(lines.sparkSession, path)
    return state


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc`` and ``places``, the lines to remove from each document."""
    lines = _lines(docs)
    state = _line_states(lines)
    # Of equal lines that stay, all but the first go. Lines without a state stay.
    return (lines.select("code", "doc", "place").join(state, "code")
            .where(F.col("gone").isNotNull() | (F.struct("doc", "place") != F.col("first")))
            .groupBy("doc").agg(F.collect_set("place").alias("places")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows and columns without their repeated lines; ``n_chars``, where there is one, is
    counted anew for changed texts."""
    gone = repeated_lines(docs)
    own = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("code"))
    rows = own.join(gone, F.col("row.doc_id").eqNullSafe(F.col("doc.doc_id"))
                    & (F.col("code") == F.col("doc.code")), "left")
    left = F.array_join(F.filter(F.split("row.text", "\n"), lambda line, place:
                                 ~F.array_contains("places", place)), "\n")
    changed = F.col("places").isNotNull()
    rows = rows.select("row", changed.alias("changed"),
                       F.when(changed, left).otherwise(F.col("row.text")).alias("text"))
    rows = rows.where(~F.col("changed") | F.col("text").rlike("[^\\x20\\x09-\\x0D]"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new["n_chars"] = F.when(F.col("changed"), F.char_length("text").cast(kind)).otherwise(
            F.col("row.n_chars"))
    return rows.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))

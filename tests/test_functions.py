"""Column functions: text cleaning rules and money rounding."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions import (STOP_WORDS, is_all_digits, is_blank, is_stop_word, parse_decimal,
                              parse_integer, round_cents, strip_punctuation, trim_control)


def _one(spark, expr, value, type_name="string"):
    return spark.createDataFrame([(value,)], f"v {type_name}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_trim_strips_control_characters_but_not_unicode_spaces(spark):
    assert _one(spark, trim_control, "\t\r  word \x00\n") == "word"
    assert _one(spark, trim_control, " word ") == " word "
    assert _one(spark, trim_control, "a\nb") == "a\nb"


def test_blank_follows_java_white_space(spark):
    rows = spark.createDataFrame([("",), ("\t",), (" ",), (" ",), (" x ",)], "v string")
    blank = [r["b"] for r in rows.select(is_blank("v").alias("b")).collect()]
    assert blank == [True, True, True, False, False]


def test_punctuation_is_deleted_not_replaced(spark):
    assert _one(spark, strip_punctuation, "don’t") == "dont"
    assert _one(spark, strip_punctuation, "stop—now") == "stopnow"
    assert _one(spark, strip_punctuation, "3.50") == "350"
    assert _one(spark, strip_punctuation, "«en–dash»") == "«en–dash»"


def test_digits_test_counts_unicode_digits(spark):
    rows = spark.createDataFrame([("350",), ("4th",), ("٣٤",), ("",)], "v string")
    assert [r["d"] for r in rows.select(is_all_digits("v").alias("d")).collect()] == [True, False, True, False]


def test_stop_words_are_case_sensitive(spark):
    assert len(STOP_WORDS) == 33
    rows = spark.createDataFrame([("the",), ("The",)], "v string")
    assert [r["s"] for r in rows.select(is_stop_word("v").alias("s")).collect()] == [True, False]
    assert [r["s"] for r in rows.select(is_stop_word("v", case_sensitive=False).alias("s")).collect()] == [True, True]


def test_round_cents_rounds_halves_toward_positive_infinity(spark):
    rows = spark.createDataFrame([(54024.87000000001,), (0.125,), (-0.125,), (1.005,)], "v double")
    got = [r["r"] for r in rows.select(round_cents("v").alias("r")).collect()]
    assert got == [54024.87, 0.13, -0.12, 1.0]


def test_round_cents_on_decimals_is_exact(spark):
    rows = spark.createDataFrame([("0.125",), ("-0.125",), ("1.005",)], "v string")
    got = [r["r"] for r in rows.select(round_cents(F.col("v").cast("decimal(18,3)")).alias("r")).collect()]
    assert got == [0.13, -0.12, 1.01]


def test_number_parsing_rejects_non_numbers(spark):
    rows = spark.createDataFrame([(" 7 ",), ("+7",), ("n/a",), ("",), ("7.5",), ("99999999999",)], "v string")
    ints = [r["i"] for r in rows.select(parse_integer("v", "int").alias("i")).collect()]
    assert ints == [7, 7, None, None, None, None]
    decs = [r["d"] for r in rows.select(parse_decimal("v").alias("d")).collect()]
    assert [None if d is None else float(d) for d in decs] == [7.0, 7.0, None, None, 7.5, 99999999999.0]

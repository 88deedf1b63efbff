"""Operators on small inputs built here, with known answers and brute-force checks."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.aggregates import (collect_by_key, count_by_key, global_sum, latest_by_key,
                                         sum_by_key, sum_collected)
from quarry.operators.filters import (drop_header_lines, filter_contains, filter_non_blank,
                                      filter_parity, filter_prefix, first_lines)
from quarry.operators.joins import small_side
from quarry.operators.rows import (global_row_number, ntile_from_row_number, sample_exact,
                                   sort_by_value, take_rows, top_k_per_group, union_all)
from quarry.operators.sequences import carry_forward, running_max_before
from quarry.operators.user_functions import (aggregate_by_key, filter_by_function, map_by_function,
                                             reduce_by_function)
from quarry.sources.files import range_source, values_source


def test_sum_of_literals_and_empty_input(spark):
    assert global_sum(values_source(spark, [1, 2, 3, 4, 5]), "n").first()["total"] == 15
    assert global_sum(values_source(spark, []), "n").first()["total"] is None


def test_even_and_odd_numbers_of_a_range(spark):
    numbers = range_source(spark, 1, 41)
    evens = [r["n"] for r in filter_parity(numbers, "n", odd=False).orderBy("n").collect()]
    assert evens == list(range(2, 41, 2))
    assert global_sum(filter_parity(numbers, "n", odd=True), "n").first()["total"] == 400


def test_odd_test_keeps_sign_of_remainder(spark):
    numbers = values_source(spark, [-3, -2, 3])
    assert [r["n"] for r in filter_parity(numbers, "n", odd=True).collect()] == [3]


def test_headers_are_dropped_wherever_they_repeat(spark):
    lines = spark.createDataFrame(
        [("f", 1, "h"), ("f", 2, "row1"), ("f", 3, "h"), ("f", 4, "row2"), ("g", 1, None)],
        "file_name string, line_number long, value string")
    assert sorted(r["value"] or "" for r in drop_header_lines(lines, ["h"]).collect()) == ["", "row1", "row2"]
    headers = first_lines(lines.filter(F.col("file_name") == "f"))
    assert sorted(r["value"] for r in drop_header_lines(lines, headers).collect() if r["value"]) == ["row1", "row2"]


def test_contains_is_literal_and_prefix_is_case_sensitive(spark):
    rows = spark.createDataFrame([("[ERROR] x",), ("E R R O R",), ("Sam",), ("sam",), (" Sam",)], "value string")
    assert filter_contains(rows, "value", "[ERROR]").count() == 1
    assert [r["value"] for r in filter_prefix(rows, "value", "S").collect()] == ["Sam"]


def test_non_blank_keeps_no_break_space(spark):
    rows = spark.createDataFrame([("",), ("\t",), (" ",), (" ",)], "value string")
    assert [r["value"] for r in filter_non_blank(rows).collect()] == [" "]


AMOUNT_ROWS = [("p1", 10, 100.0), ("p2", 20, 10.0), ("p1", 9, 100.0), ("p1", 20, 100.0), ("p2", 100, 10.0)]


def test_three_revenue_routes_agree(spark):
    df = spark.createDataFrame(AMOUNT_ROWS, "product string, quantity int, price double") \
        .withColumn("amount", (F.col("quantity") * F.col("price")).cast("decimal(18,2)"))
    by_sum = {r["product"]: float(r["total"]) for r in sum_by_key(df, "product", "amount").collect()}
    lists = collect_by_key(df, "product", "amount", "amounts")
    by_lists = {r["product"]: float(r["t"]) for r in lists.select("product", sum_collected("amounts").alias("t")).collect()}
    folded = aggregate_by_key(df, "product", "amount", (0,), lambda acc, v: (acc[0] + v,),
                              lambda a, b: (a[0] + b[0],), "total decimal(38,2)")
    by_fold = {r["product"]: float(r["total"]) for r in folded.collect()}
    assert by_sum == by_lists == by_fold == {"p1": 3900.0, "p2": 1200.0}
    sorted_lists = {r["product"]: [float(x) for x in r["amounts"]] for r in lists.collect()}
    assert sorted_lists == {"p1": [900.0, 1000.0, 2000.0], "p2": [200.0, 1000.0]}


def test_keyed_fold_of_quantity_times_price(spark):
    df = spark.createDataFrame([("A", 2, 10), ("B", 1, 20), ("A", 3, 15), ("B", 4, 25)],
                               "k string, q int, p int").withColumn("v", F.col("q") * F.col("p"))
    out = aggregate_by_key(df.repartition(3), "k", "v", (0,), lambda a, v: (a[0] + v,),
                           lambda a, b: (a[0] + b[0],), "total long")
    assert {r["k"]: r["total"] for r in out.collect()} == {"A": 65, "B": 120}


def test_keyed_fold_is_independent_of_partitioning_and_flushes(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(-50, 50)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, v int")
    expected = df.groupBy("k").agg(F.count("v").alias("c"), F.sum("v").alias("s"), F.min("v").alias("lo"))
    want = {r["k"]: (r["c"], r["s"], r["lo"]) for r in expected.collect()}
    for parts, cap in ((1, 100_000), (7, 2)):
        got = aggregate_by_key(df.repartition(parts), "k", "v", (0, 0, None),
                               lambda a, v: (a[0] + 1, a[1] + v, v if a[2] is None else min(a[2], v)),
                               lambda a, b: (a[0] + b[0], a[1] + b[1],
                                             b[2] if a[2] is None else a[2] if b[2] is None else min(a[2], b[2])),
                               "c long, s long, lo int", max_keys_in_memory=cap)
        assert {r["k"]: (r["c"], r["s"], r["lo"]) for r in got.collect()} == want


def test_word_count_of_a_sentence(spark):
    words = spark.createDataFrame([(w,) for w in "this is my code i love to code".split(" ")], "w string")
    counts = {r["w"]: r["n"] for r in count_by_key(words, "w").collect()}
    assert counts["code"] == 2 and sum(counts.values()) == 8 and len(counts) == 7


def test_reduce_with_a_python_function(spark):
    numbers = filter_parity(range_source(spark, 1, 41, num_partitions=5), "n", odd=True)
    assert reduce_by_function(numbers, "n", lambda a, b: a + b).first()["n"] == 400
    assert reduce_by_function(numbers, "n", max).first()["n"] == 39
    assert reduce_by_function(numbers.filter("n > 100"), "n", max).first()["n"] is None


def test_predicate_and_map_functions(spark):
    orders = range_source(spark, 1, 41)
    evens = filter_by_function(orders, lambda b: b["n"] % 2 == 0)
    assert sorted(r["n"] for r in evens.collect()) == list(range(2, 41, 2))
    nullish = filter_by_function(orders, lambda b: pd.Series([None] * len(b), dtype="boolean"))
    assert nullish.count() == 0
    names = spark.createDataFrame([(1, "straße"), (2, None)], "id long, name string")
    upper = {r["id"]: r["u"] for r in map_by_function(names, "name", str.upper, "u").collect()}
    assert upper == {1: "STRASSE", 2: None}
    split = map_by_function(names, "name", lambda s: list(s), "ch", many=True)
    assert split.count() == 6


def test_top_k_with_ties_and_rank(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "key string, v long")
    top = sort_by_value(df, "v", "key", k=3, rank="rank").collect()
    assert [(r["rank"], r["key"]) for r in top] == [(1, "c"), (2, "a"), (3, "b")]
    assert take_rows(df, 2, ["key"]).collect()[1]["key"] == "b"


def test_sample_is_exact_size_subset_and_repeatable(spark):
    df = range_source(spark, 0, 500, num_partitions=6)
    s1 = [r["n"] for r in sample_exact(df, 30, "n", seed=1).collect()]
    s2 = [r["n"] for r in sample_exact(df.repartition(3), 30, "n", seed=1).collect()]
    s3 = [r["n"] for r in sample_exact(df, 30, "n", seed=2).collect()]
    assert len(set(s1)) == 30 and set(s1) == set(s2) and set(s1) != set(s3)
    assert set(s1) <= set(range(500))
    assert sample_exact(df, 1000, "n").count() == 500


def test_union_keeps_lines_with_both_markers_twice(spark):
    lines = spark.createDataFrame([("[DEBUG] x [ERROR]",), ("[INFO ] y",)], "value string")
    both = union_all(filter_contains(lines, "value", "[DEBUG]"), filter_contains(lines, "value", "[ERROR]"))
    assert both.count() == 2


def test_global_row_number_and_ntile_match_windows(spark):
    rnd = random.Random(5)
    df = spark.createDataFrame([(i, rnd.randint(0, 20)) for i in range(103)], "id long, v long")
    order = [F.col("v").desc(), F.col("id")]
    ours = global_row_number(df.repartition(4), order, "rn")
    n = df.count()
    ours = ours.withColumn("tile", ntile_from_row_number(F.col("rn"), F.lit(n), 5))
    w = Window.orderBy(*order)
    theirs = df.withColumn("rn2", F.row_number().over(w)).withColumn("tile2", F.ntile(5).over(w))
    joined = ours.join(theirs, "id").collect()
    assert all(r["rn"] == r["rn2"] and r["tile"] == r["tile2"] for r in joined) and len(joined) == 103


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("x", 1), ("x", 3), ("x", 2), ("y", 5)], "g string, v long")
    out = top_k_per_group(df, "g", [F.col("v").desc()], 2).collect()
    assert sorted((r["g"], r["rank"], r["v"]) for r in out) == [("x", 1, 3), ("x", 2, 2), ("y", 1, 5)]


def test_carry_forward_matches_a_plain_window(spark):
    rnd = random.Random(11)
    rows = [(f, i, i if rnd.random() < 0.2 else None) for f in ("a", "b") for i in range(1, 400)]
    df = spark.createDataFrame(rows, "g string, pos long, v long")
    ours = carry_forward(df, ["g"], "pos", "v", "filled", F.floor(F.col("pos") / 16))
    w = Window.partitionBy("g").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    theirs = df.withColumn("filled2", F.last("v", ignorenulls=True).over(w))
    joined = ours.join(theirs, ["g", "pos"]).collect()
    assert len(joined) == len(rows) and all(r["filled"] == r["filled2"] for r in joined)


def test_running_max_before_is_strict(spark):
    rnd = random.Random(2)
    rows = [(t, rnd.randint(0, 1000)) for t in range(300)]
    df = spark.createDataFrame(rows, "t long, v long")
    got = {r["t"]: r["m"] for r in running_max_before(df, "t", "v", "m", F.floor(F.col("t") / 32)).collect()}
    best = None
    for t, v in rows:
        assert got[t] == best
        best = v if best is None else max(best, v)


def test_latest_by_key_takes_greatest_version(spark):
    df = spark.createDataFrame([(1, 1, "old"), (1, 2, "new"), (2, 5, "only")], "k long, t long, s string")
    assert {r["k"]: r["s"] for r in latest_by_key(df, "k", "t").collect()} == {1: "new", 2: "only"}


@pytest.mark.parametrize("rows,bound,broadcast", [(10, 100, True), (10, 5, False)])
def test_small_side_broadcasts_only_below_the_bound(spark, rows, bound, broadcast):
    small = range_source(spark, 0, rows)
    big = range_source(spark, 0, 1000)
    plan = big.join(small_side(small, bound), "n")._jdf.queryExecution().analyzed().toString()
    assert ("broadcast" in plan.lower()) == broadcast


@pytest.mark.parametrize("max_bytes,broadcast", [(10_000, True), (500, False)])
def test_small_side_measures_bytes_and_joins_alike(spark, max_bytes, broadcast):
    small = range_source(spark, 0, 10).withColumn("text", F.repeat(F.lit("x"), 100))
    joined = range_source(spark, 0, 1000).join(small_side(small, 100, max_bytes), "n")
    assert ("broadcast" in joined._jdf.queryExecution().analyzed().toString().lower()) == broadcast
    assert sorted(r["n"] for r in joined.collect()) == list(range(10))


def test_token_filters_and_tokenizer(spark):
    from quarry.operators.filters import filter_non_numeric, filter_stop_words
    from quarry.operators.parsing import tokenize

    lines = spark.createDataFrame([("The  cat\tsat 42 ٣ the",)], "value string")
    toks = tokenize(lines, "value", "tok", position="pos")
    assert [(r["pos"], r["tok"]) for r in toks.collect()] == \
        [(1, "The"), (2, ""), (3, "cat\tsat"), (4, "42"), (5, "٣"), (6, "the")]
    kept = filter_non_numeric(filter_stop_words(toks, "tok"), "tok")
    assert [r["tok"] for r in kept.collect()] == ["The", "cat\tsat"]


def test_parse_delimited_lenient_and_strict(spark):
    from pyspark.errors import PySparkException

    from quarry.operators.parsing import parse_delimited

    rows = spark.createDataFrame([("10100,S10_1,2,10.50",), ("10101,S10_2,n/a,1.00",), ("10102,S1",)], "value string")
    spec = {"order": (0, "bigint"), "code": (1, "string"), "qty": (2, "int"), "price": (3, "decimal(18,2)")}
    lenient = [(r["order"], r["code"], r["qty"]) for r in parse_delimited(rows, "value", spec).collect()]
    assert lenient == [(10100, "S10_1", 2), (10101, "S10_2", None), (10102, "S1", None)]
    with pytest.raises(PySparkException):
        parse_delimited(rows, "value", spec, strict=True).collect()
    good = parse_delimited(rows.limit(1), "value", spec, strict=True).first()
    assert (good["qty"], float(good["price"])) == (2, 10.5)


def test_caller_functions_see_exact_integers_beside_nulls(spark):
    big = 2 ** 53
    rows = spark.createDataFrame([(big + 1,), (big,), (None,)], "n bigint").coalesce(1)
    odd = filter_by_function(rows, lambda b: b["n"] % 2 == 1)
    assert [r["n"] for r in odd.collect()] == [big + 1]
    texts = map_by_function(rows, "n", str, "t").collect()
    assert {r["t"] for r in texts} == {str(big + 1), str(big), None}
    assert reduce_by_function(rows, "n", max).first()["n"] == big + 1
    counts = aggregate_by_key(rows.withColumn("v", F.lit(1)), "n", "v", (0,),
                              lambda a, v: (a[0] + v,), lambda a, b: (a[0] + b[0],), "c int")
    assert {(r["n"], r["c"]) for r in counts.collect()} == {(big + 1, 1), (big, 1), (None, 1)}


def test_reduce_accepts_arrays(spark):
    rows = spark.createDataFrame([([1, 2],), ([3],), (None,)], "a array<int>")
    assert sorted(reduce_by_function(rows, "a", lambda a, b: a + b).first()["a"]) == [1, 2, 3]

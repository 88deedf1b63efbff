"""Sales, recommendations, the word index and the file layouts on small rows made up here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators.joins import as_of_join
from quarry.plans import customers, recommendations, sales, staff, word_index
from quarry.plans.order_lines import HEADER
from quarry.sources.fixed_width import read_fixed_width, write_fixed_width
from quarry.sources.sinks import write_text

LINES = "file_name string, line_number bigint, value string"


def _lines(*values):
    return [("a.csv", i + 1, v) for i, v in enumerate([HEADER, *values])]


def test_as_of_join_takes_the_last_version_that_has_begun(spark):
    day = lambda d: dt.date(2024, 1, d)
    events = spark.createDataFrame(
        [(1, "a", day(1)), (2, "a", day(5)), (3, "a", day(9)), (4, "b", day(1)), (5, "b", day(6)),
         (6, "none", day(1)), (7, None, day(1))], "id int, code string, day date")
    versions = spark.createDataFrame(
        [("a", None, 1), ("a", day(5), 2), ("a", day(7), 3), ("b", day(6), 4), ("c", None, 5)],
        "code string, start date, price int")
    rows = as_of_join(events, versions, "code", F.col("day"), "start", ["price"])
    assert rows.columns == ["id", "code", "day", "price"]
    assert {r["id"]: r["price"] for r in rows.collect()} == {1: 1, 2: 2, 3: 3, 4: None, 5: 4, 6: None, 7: None}


def test_subtotals_keep_unknown_values_apart_and_count_orders_once(spark):
    day = lambda y: dt.date(y, 3, 1)
    rows = spark.createDataFrame(
        [(1, 7, "cars", "EMEA", day(2023), Decimal(1)), (1, 7, "cars", "EMEA", day(2023), Decimal(2)),
         (1, 7, "ships", "EMEA", day(2023), Decimal(4)), (2, 7, "cars", "EMEA", day(2024), Decimal(8)),
         (3, 8, None, None, day(2024), Decimal(16)), (4, 9, "cars", None, day(2024), Decimal(32))],
        "order_number bigint, customer_number bigint, product_line string, territory string, "
        "order_date date, gross decimal(33,6)")
    cube = {tuple(r)[:6]: tuple(r)[6:] for r in sales.cube_of_sales(rows).collect()}
    assert cube[None, None, None, True, True, True] == (63.0, 4, 3)
    assert cube[None, None, None, False, True, True] == (16.0, 1, 1)
    assert cube[None, None, None, True, False, True] == (48.0, 2, 2)
    assert cube[None, "EMEA", None, True, False, True] == (15.0, 2, 1)
    assert cube["cars", None, None, False, True, True] == (43.0, 3, 2)
    assert cube[None, None, 2023, True, True, False] == (7.0, 1, 1)
    assert cube["cars", "EMEA", 2023, False, False, False] == (3.0, 1, 1)
    assert len(cube) == 5 + 4 + 4 + 3 + 3 + 2 + 2 + 1


@pytest.mark.parametrize("pairs, at_once", [(1 << 22, 256), (3, 2)])
def test_recommendations_equal_plain_counting(spark, monkeypatch, pairs, at_once):
    monkeypatch.setattr(recommendations, "PAIRS", pairs)
    monkeypatch.setattr(recommendations, "PAIRED_AT_ONCE", at_once)
    baskets = {1: "abcdefg", 2: "ab", 3: "abc", 4: "cd", 5: "z", 6: "fg", 7: "a", 8: "bz"}
    buyers = {p: {c for c, items in baskets.items() if p in items} for p in "abcdefgz"}
    expected = set()
    for customer, items in baskets.items():
        scores = {p: sum(len(buyers[p] & buyers[q]) / (len(buyers[p]) * len(buyers[q])) ** 0.5 for q in items)
                  for p in buyers if p not in items}
        ranked = sorted((p for p in scores if scores[p] > 0), key=lambda p: (-round(scores[p], 6), p))[:3]
        expected |= {(customer, i + 1, p, round(scores[p], 9)) for i, p in enumerate(ranked)}
    bought = spark.createDataFrame([(c, p) for c, items in baskets.items() for p in items],
                                   "customer_number bigint, product_code string")
    rows = recommendations.recommend(bought, 3).collect()
    assert {(r[0], r[1], r[2], round(r[3], 9)) for r in rows} == expected and len(rows) == len(expected)
    assert recommendations.recommend(bought.limit(0)).count() == 0


def test_word_index_finds_lines_with_all_words(spark, workdir, monkeypatch):
    monkeypatch.setattr(word_index, "RUN_LINES", 4)
    words = [(b, n, w) for b in (1, 2) for n in range(1, 30) for w in ["sea"] + ["ship"] * (n % 5 == b)]
    word_index.write_index(spark.createDataFrame(words + [(1, 3, "sea")],
                                                 "book_id bigint, line_number bigint, word string"),
                           f"{workdir}/index")
    index = spark.read.parquet(f"{workdir}/index")
    rows = {(r["word"], r["book_id"]): (r["occurrences"], r["lines"]) for r in index.collect()}
    assert rows["sea", 1] == (30, list(range(1, 30))) and rows["ship", 2] == (6, [2, 7, 12, 17, 22, 27])
    found = word_index.lines_with_all(index, ["ship", "sea"]).collect()
    assert {tuple(r) for r in found} == {(b, n) for b in (1, 2) for n in range(1, 30) if n % 5 == b}
    assert word_index.lines_with_all(index, ["ship", "sand"]).count() == 0
    assert word_index.lines_with_all(index, []).count() == 0


def test_odd_texts_survive_xml(spark, workdir):
    texts = ["a & b < c > \"d\" 'e' \\", " 007 ", "null", None, "", "Ünï \U0001F642", "bell\x07", "]]>&amp;", "\t"]
    rows = [(i, t, "L", "street", t, "city", "null") for i, t in enumerate(texts)]
    sheet = spark.createDataFrame(rows + rows[:1], "customer_number bigint, contact_first_name string, contact_last_name string, "
                                        "address_line1 string, address_line2 string, city string, state string")
    customers.write_persons(sheet, f"{workdir}/persons")
    back = customers.read_person_addresses(spark, f"{workdir}/persons").collect()
    names = [texts[0], "007", None, None, None, texts[5], "bell", texts[7], None]
    assert {r["id"]: r["firstname"] for r in back} == dict(enumerate(names))
    second = {r["id"]: (r["street"], r["city"], r["state"]) for r in back if r["address_no"] == 2}
    assert second == {i: (n, "city", None) for i, n in enumerate(names) if texts[i] not in ("null", None, "")}


def test_fixed_width_fields_touch_and_long_numbers_are_set_aside(spark, workdir):
    rows = [(12345678, "Pattersson", "Ünï-\U0001F642-Name-abcde", "x@y", "VP"), (123456789, "Too", "Long", "n@y", "VP"),
            (5, " a\r\nb ", None, "", "a title that is much too long")]
    people = spark.createDataFrame(rows, "employee_number bigint, last_name string, first_name string, "
                                         "email string, job_title string")
    written = staff.write_staff_file(people, f"{workdir}/out")
    back = read_fixed_width(spark, written["staff"], staff.STAFF_FILE).orderBy("employee_number").collect()
    assert [tuple(r) for r in back] == [
        (5, "a  b", None, None, "a title that is much"),
        (12345678, "Pattersson", "Ünï-\U0001F642-Name-abc", "x@y", "VP")]
    assert [r[0] for r in spark.read.parquet(written["quarantine"]).collect()] == [123456789]
    write_fixed_width(people.limit(0), f"{workdir}/none", {"last_name": 3})
    assert read_fixed_width(spark, f"{workdir}/none", {"last_name": (3, "string")}).count() == 0


@pytest.mark.parametrize("files", [1, 3])
def test_ordered_text_is_sorted_across_its_files(spark, workdir, files):
    lines = spark.range(1000).select(F.format_string("%04d", (F.col("id") * 7919 + 5) % 1000).alias("value"))
    write_text(lines.repartition(7), f"{workdir}/text", num_files=files, order_by=["value"])
    parts = sorted(p for p, in spark.read.text(f"{workdir}/text").select(F.input_file_name()).distinct().collect())
    assert len(parts) == files
    read = [line for p in parts for line in open(p.removeprefix("file:").replace("///", "/")).read().split()]
    assert read == [f"{i:04d}" for i in range(1000)]

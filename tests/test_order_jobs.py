"""Order-line, order and staff jobs on small tables built here, including dirty rows."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

import pytest

from quarry.plans import order_lines, orders, products, staff
from tests.conftest import write_tables

H5 = order_lines.HEADER
H6 = order_lines.HEADER_WITH_DISCOUNT
LINES_SCHEMA = "file_name string, line_number long, value string"

# Lines of two files, one per layout, with the kinds of damage the real files carry.
LINES = [
    ("old.csv", 1, H5),
    ("old.csv", 2, "10100,S10_1,2,10.50,1"),
    ("old.csv", 3, "10100,S10_2, 3 , 1.25 ,2"),
    ("old.csv", 4, H5),
    ("old.csv", 5, ""),
    ("old.csv", 6, " \t "),
    ("old.csv", 7, "10101,S10_1,"),
    ("old.csv", 8, "10101,S10_1,n/a,3.00,1"),
    ("old.csv", 9, "10101,S10_1,4,,1"),
    ("old.csv", 10, "10100,S10_1,2,10.50,1"),
    ("old.csv", 11, "10102,s10_1,1,136,1,0.5"),
    ("new.csv", 1, H6),
    ("new.csv", 2, "10103,S10_1,10,2.00,1,0.15"),
    ("new.csv", 3, "10103,S10_3,1,0.05,2,"),
    ("new.csv", 4, "10104,S10_3,1,0.05,1,abc"),
    ("new.csv", 5, H5),
]


def _lines_dir(spark, workdir):
    return write_tables(spark, workdir, order_detail_lines=(LINES, LINES_SCHEMA))


def test_revenue_counts_repeats_and_skips_headers_blanks_and_bad_lines(spark, workdir):
    data = _lines_dir(spark, workdir)
    revenue = {r["product"]: r["revenue"] for r in order_lines.product_revenue(spark, data).collect()}
    assert revenue == {"S10_1": 62.0, "S10_2": 3.75, "s10_1": 136.0, "S10_3": 0.1}


def test_layout_comes_from_each_files_first_line(spark, workdir):
    data = _lines_dir(spark, workdir)
    parsed = {(r["file_name"], r["line_number"]): r for r in order_lines.parsed_order_lines(spark, data).collect()}
    assert parsed[("old.csv", 11)]["discount"] is None
    assert parsed[("new.csv", 2)]["discount"] == 0.15
    assert parsed[("new.csv", 3)]["discount"] is None
    assert parsed[("new.csv", 4)]["discount"] is None
    assert parsed[("old.csv", 3)]["quantity"] == 3


def test_every_line_is_valid_quarantined_header_or_blank(spark, workdir):
    data = _lines_dir(spark, workdir)
    lines = order_lines.load_lines(spark, data)
    kinds = Counter(r["kind"] for r in order_lines.classify_lines(lines).collect())
    assert kinds == {"valid": 7, "bad": 3, "header": 4, "blank": 2}
    target = f"{workdir}/parsed"
    paths = order_lines.write_parsed_order_lines(spark, lines, target)
    valid = spark.read.parquet(paths["order_lines"]).count()
    bad = order_lines.read_quarantine(spark, paths["quarantine"]).count()
    assert valid + bad + kinds["header"] + kinds["blank"] == len(LINES)


def test_top_products_ranks_and_breaks_ties_by_code(spark, workdir):
    rows = [("f", 1, H5)] + [("f", i + 2, f"1,{code},1,5.00,1") for i, code in enumerate("BCA")]
    data = write_tables(spark, workdir, order_detail_lines=(rows, LINES_SCHEMA))
    top = order_lines.top_products(spark, data).collect()
    assert [(r["rank"], r["product"], r["revenue"]) for r in top] == [(1, "A", 5.0), (2, "B", 5.0), (3, "C", 5.0)]


def test_discounts_and_order_totals(spark, workdir):
    data = _lines_dir(spark, workdir)
    disc = {r["product"]: r for r in order_lines.discounted_product_revenue(spark, data).collect()}
    assert disc["S10_1"]["gross"] == 62.0 and disc["S10_1"]["net"] == 59.0
    assert disc["S10_1"]["discounted_lines"] == 1
    totals = {r["order_number"]: r for r in order_lines.order_totals(spark, data).collect()}
    assert float(totals[10103]["net"]) == 17.05 and totals[10100]["quantity"] == 7


def test_largest_line_amount_and_empty_input(spark, workdir):
    data = _lines_dir(spark, workdir)
    row = order_lines.largest_line_amount(spark, data).first()
    assert float(row["max_amount"]) == 136.0 and row["lines"] == 7
    empty = write_tables(spark, f"{workdir}/empty", order_detail_lines=([("f", 1, H5)], LINES_SCHEMA))
    row = order_lines.largest_line_amount(spark, empty).first()
    assert row["max_amount"] is None and row["lines"] == 0


def test_order_line_sample_is_exact_and_repeatable(spark, workdir):
    data = _lines_dir(spark, workdir)
    a = order_lines.order_line_sample(spark, data, n=5, seed=3).collect()
    b = order_lines.order_line_sample(spark, data, n=5, seed=3).collect()
    assert len(a) == 5 and sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert order_lines.order_line_sample(spark, data, n=100).count() == 7


STAFF_SCHEMA = ("employee_number long, last_name string, first_name string, extension string, "
                "email string, office_code int, reports_to long, job_title string")


def _person(n, boss):
    return (n, f"L{n}", f"F{n}", "x1", f"{n}@example.test", 1, boss, "Rep")


def test_reporting_chains_with_cycle_and_broken_link(spark, workdir):
    people = [_person(1, None), _person(2, 1), _person(3, 2), _person(4, 99), _person(5, 6), _person(6, 5)]
    data = write_tables(spark, workdir, staff=(people, STAFF_SCHEMA))
    levels = {r["employee_number"]: r for r in staff.reporting_levels(spark, data).collect()}
    assert (levels[1]["level"], list(levels[1]["chain"]), levels[1]["top"], levels[1]["broken"]) == (0, [], 1, False)
    assert (levels[3]["level"], list(levels[3]["chain"]), levels[3]["top"]) == (2, [2, 1], 1)
    assert (levels[4]["level"], levels[4]["top"], levels[4]["broken"]) == (0, 4, True)
    assert (list(levels[5]["chain"]), levels[5]["broken"]) == ([6], True)
    span = {r["employee_number"]: (r["direct"], r["total"], r["depth"])
            for r in staff.management_span(spark, data).collect()}
    assert span[1] == (1, 2, 2) and span[2] == (1, 1, 1) and span[3] == (0, 0, 0)


def test_frequent_product_sets_match_brute_force(spark, workdir):
    baskets = {1: "ABC", 2: "ABC", 3: "AB", 4: "BC", 5: "ABCD", 6: "D", 7: "AD", 8: "ABD"}
    rows = [("f", 1, H5)]
    for order, items in baskets.items():
        for item in items + items[0]:  # the repeated product counts once per basket
            rows.append(("f", len(rows) + 1, f"{order},{item},1,1.00,1"))
    data = write_tables(spark, workdir, order_detail_lines=(rows, LINES_SCHEMA))
    got = {tuple(r["items"]): r["orders"] for r in products.frequent_product_sets(spark, data, 0.3).collect()}
    threshold = max(2, 0.3 * len(baskets))
    expected = {}
    for size in range(1, 5):
        for combo in itertools.combinations("ABCD", size):
            n = sum(all(c in items for c in combo) for items in baskets.values())
            if n >= threshold:
                expected[combo] = n
    assert got == expected
    pairs = {(r["product_a"], r["product_b"]): r for r in products.product_pairs_bought_together(spark, data, 3).collect()}
    assert set(pairs) == {k for k, v in expected.items() if len(k) == 2 and v >= 3}
    ab = pairs[("A", "B")]
    assert ab["orders"] == 5 and ab["support"] == 5 / 8 and ab["confidence_ab"] == 5 / 6


@pytest.mark.parametrize("largest, longest", [(3, 3), (6, 5)])
def test_product_sets_of_any_size_match_brute_force(spark, workdir, monkeypatch, largest, longest):
    from pyspark.ml.fpm import FPGrowth

    if largest == 3:  # such sets are counted without building trees of all baskets
        monkeypatch.setattr(FPGrowth, "fit", None)
    groups = ["ABCDEF"[:largest], "CDEGHI"[:largest]]
    baskets = {n: set(groups[n % 2]) - {"ABCDEFGHI"[n % 9]} | {"XYZ"[n % 3]} for n in range(60)}
    rows = [("f", i, f"{order},{item},1,1.00,1") for i, (order, item) in
            enumerate((n, item) for n, items in baskets.items() for item in sorted(items))]
    data = write_tables(spark, workdir, order_detail_lines=(rows, LINES_SCHEMA))
    got = {tuple(r["items"]): (r["size"], r["orders"])
           for r in products.frequent_product_sets(spark, data, 0.2).collect()}
    expected = {combo: (size, n) for size in range(1, 8) for combo in itertools.combinations("ABCDEFGHIXYZ", size)
                if (n := sum(items >= set(combo) for items in baskets.values())) >= 12}
    assert got == expected and max(map(len, got)) == longest


WEATHER_SCHEMA = ("source_file string, obs_date string, actual_mean_temp int, actual_min_temp int, "
                  "actual_max_temp int, average_min_temp int, average_max_temp int, record_min_temp int, "
                  "record_max_temp int, record_min_temp_year int, record_max_temp_year int, "
                  "actual_precipitation double, average_precipitation double, record_precipitation double")


def _day(day, mean=60, lo=50, hi=70, rain=0.0, file="WS1.csv"):
    return (file, day, mean, lo, hi, 45, 75, 10, 100, 1900, 1990, rain, 0.1, 2.0)


def test_order_number_gaps_and_reject_reasons(spark, workdir):
    headers = [(n, dt.date(2024, 1, 1), dt.date(2024, 1, 9), None, "In Process", None, 1,
                dt.datetime(2024, 1, 1)) for n in (10100, 10101, 10104)]
    schema = ("order_number long, order_date date, required_date date, shipped_date date, status string, "
              "comments string, customer_number long, updated_at timestamp_ntz")
    data = write_tables(spark, workdir, order_headers=(headers, schema),
                        order_detail_lines=(LINES + [("x.csv", 1, "10103,S1,1,1.00,1")], LINES_SCHEMA))
    gaps = {r["order_number"]: r["referencing_lines"] for r in orders.order_number_gaps(spark, data).collect()}
    assert gaps == {10102: 1, 10103: 3}
    reasons = {(r["file_name"], r["reason"]): r["lines"] for r in order_lines.order_line_rejects(spark, data).collect()}
    assert reasons == {("old.csv", "too_few_fields"): 1, ("old.csv", "bad_quantity"): 1, ("old.csv", "bad_price"): 1}


def test_order_number_gaps_may_be_wide(spark, workdir):
    schema = "order_number long"
    names = [("f", 1, "5,S1,1,1.00,1"), ("f", 2, "9000,S1,1,1.00,1"), ("f", 3, "9001,S1,1,1.00,1")]
    small = write_tables(spark, f"{workdir}/small", order_headers=([(-5000,), (9000,), (9000,)], schema),
                         order_detail_lines=(names, LINES_SCHEMA))
    got = sorted(map(tuple, orders.order_number_gaps(spark, small).collect()))
    assert got == [(n, int(n == 5)) for n in range(-4999, 9000)]
    # The first gaps come without a shuffle of the four thousand million numbers between the two.
    wide = write_tables(spark, f"{workdir}/wide", order_headers=([(1,), (4 * 10 ** 9,)], schema),
                        order_detail_lines=(names, LINES_SCHEMA))
    assert len(orders.order_number_gaps(spark, wide).take(5)) == 5


def test_strict_parsing_fails_on_a_bad_line(spark, workdir):
    from pyspark.errors import PySparkException

    clean = [("f", 1, H5), ("f", 2, "10100,S10_1,2,10.50,1"), ("f", 3, "  ")]
    data = write_tables(spark, f"{workdir}/clean", order_detail_lines=(clean, LINES_SCHEMA))
    lines = order_lines.load_lines(spark, data)
    assert [float(r["amount"]) for r in order_lines.strict_lines(lines).collect()] == [21.0]
    dirty = write_tables(spark, f"{workdir}/dirty", order_detail_lines=(LINES, LINES_SCHEMA))
    with pytest.raises(PySparkException):
        order_lines.strict_lines(order_lines.load_lines(spark, dirty)).collect()


def test_revenue_keeps_fractions_of_a_cent_until_the_sum(spark, workdir):
    rows = [("f.csv", i, f"{i},S1,1,0.125,1") for i in range(1000)]
    write_tables(spark, workdir, order_detail_lines=(
        rows, "file_name string, line_number bigint, value string"))
    assert [tuple(r) for r in order_lines.product_revenue(spark, workdir).collect()] == [("S1", 125.0)]

"""Readers and sinks: text and CSV round trips keep every value."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.plans import customers
from quarry.sources.files import read_text
from quarry.sources.sinks import write_csv, write_text
from tests.conftest import write_tables

# Line text without line breaks (the text reader splits on \n and \r).
line_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n\r"),
                    max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line_text, max_size=30))
def test_text_round_trip_keeps_the_bag_of_lines(spark, lines):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "n long, value string")
    write_text(df, target, num_files=1, order_by=["n"])
    back = [r["value"] for r in read_text(spark, target).collect()]
    assert back == lines
    assert len([f for f in os.listdir(target) if f.startswith("part-")]) <= 1


CUSTOMER_SCHEMA = ("customer_number long, customer_name string, contact_last_name string, "
                   "contact_first_name string, phone string, address_line1 string, address_line2 string, "
                   "city string, state string, postal_code string, country string, "
                   "sales_rep_employee_number string, credit_limit int")


def _customer(n, name, postal, rep="1002", line2="null", state="CA"):
    return (n, name, "Last ", "First", "+1 555", "1 Main St, Suite 2", line2, "Town", state, postal,
            "Land", rep, 1000 * n)


def test_csv_round_trip_keeps_text_and_types(spark, workdir):
    # Made-up customer rows carrying the awkward values the sheet is known to have.
    rows = [_customer(1, "Kavel\\'s Trading", "01234"),
            _customer(2, 'The "Best" Cars, Inc.', "98765", rep="null"),
            _customer(3, "Line\nbreak  ", "00000", line2=""),
            _customer(4, "Ünïcode GmbH", "12345", line2=None, state="null")]
    data = write_tables(spark, workdir, customer_records=(rows, CUSTOMER_SCHEMA))
    back = customers.customer_csv_roundtrip(spark, data, f"{workdir}/csv")
    assert back.schema["customer_number"].dataType.simpleString() == "bigint"
    assert back.schema["postal_code"].dataType.simpleString() == "string"
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_csv_writer_quotes_only_where_needed(spark, workdir):
    df = spark.createDataFrame([("plain", 'has "q"'), ("a,b", None)], "a string, b string")
    target = f"{workdir}/csv"
    write_csv(df.coalesce(1), target)
    part = [f for f in os.listdir(target) if f.startswith("part-")][0]
    with open(os.path.join(target, part), encoding="utf-8") as fh:
        text = fh.read().splitlines()
    assert text == ["a,b", 'plain,"has ""q"""', '"a,b",']
    back = spark.read.options(header="true", escape='"').csv(target).select(F.col("b")).collect()
    assert sorted([r["b"] for r in back], key=str) == [None, 'has "q"'] or \
        sorted([r["b"] for r in back], key=str) == ['has "q"', None]

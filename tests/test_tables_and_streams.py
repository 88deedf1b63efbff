"""Upsert tables, incremental runs and streams: reruns, stops and restarts change nothing."""

from __future__ import annotations

import datetime as dt
import os

from quarry.plans import order_lines, orders
from quarry.streaming import error_counts
from tests.conftest import as_bag

HEADER_COLS = ("order_number long, order_date date, required_date date, shipped_date date, status string, "
               "comments string, customer_number long, updated_at timestamp_ntz")


def _version(order, day, status, shipped=None, comment=None):
    return (order, dt.date(2024, 1, 1), dt.date(2024, 1, 10), shipped, status, comment, 7,
            dt.datetime(2024, 1, day))


VERSIONS = [_version(1, 1, "In Process"), _version(1, 5, "Shipped", dt.date(2024, 1, 5)),
            _version(1, 5, "Shipped", dt.date(2024, 1, 5)), _version(2, 2, "On Hold", comment="null"),
            _version(2, 3, "Disputed"), _version(3, 4, "In Process")]


def _table(spark, rows):
    return spark.createDataFrame(rows, HEADER_COLS)


def test_current_orders_prefix_then_rest_equals_whole_and_reruns_are_idempotent(spark, workdir):
    whole, parts = f"{workdir}/whole", f"{workdir}/parts"
    orders.merge_order_versions(spark, whole, _table(spark, VERSIONS))
    early = [v for v in VERSIONS if v[-1].day <= 2]
    late = [v for v in VERSIONS if v[-1].day > 2]
    orders.merge_order_versions(spark, parts, _table(spark, early))
    orders.merge_order_versions(spark, parts, _table(spark, late))
    orders.merge_order_versions(spark, parts, _table(spark, late))
    a = orders.read_current_orders(spark, whole).collect()
    b = orders.read_current_orders(spark, parts).collect()
    assert as_bag(a) == as_bag(b)
    current = {r["order_number"]: (r["status"], r["versions"]) for r in a}
    assert current == {1: ("Shipped", 2), 2: ("Disputed", 2), 3: ("In Process", 1)}


CATALOG = ("product_code string, product_name string, product_line string, product_scale string, "
           "product_vendor string, product_description string, quantity_in_stock int, "
           "buy_price decimal(18,2), msrp decimal(18,2)")


LINE_SCHEMA = "file_name string, line_number long, value string"


def _order_files(n_files=4):
    rows = []
    for f in range(n_files):
        name = f"od-{f}.csv"
        rows.append((name, 1, order_lines.HEADER))
        for i in range(2, 30):
            rows.append((name, i, f"{100 + i},P{i % 3},{i % 5 + 1},{f + 1}.25,1"))
        rows.append((name, 30, "bad,line"))
    return rows


def _land(spark, rows, folder, names, schema, t0):
    for k, name in enumerate(names):
        part = [r for r in rows if r[0] == name]
        path = f"{folder}/{name}.parquet"
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (t0 + k, t0 + k))


LOG_SCHEMA = "log_file string, line_number long, received_at timestamp_ntz, value string"


def test_error_count_stream_equals_one_pass_over_the_whole_log(spark, workdir):
    t0 = dt.datetime(2024, 3, 1, 0, 0)
    rows = []
    for i in range(60):
        event = t0 + dt.timedelta(minutes=7 * i)
        arrival = event + dt.timedelta(minutes=(50 if i % 9 == 0 else 1))
        level = "ERROR" if i % 2 == 0 else "INFO "
        rows.append(("h1", i + 1, arrival, f"[{level}] {event:%Y-%m-%d %H:%M:%S}.000 [t] L - m{i}"))
    rows.append(("h1", 1, rows[0][2] + dt.timedelta(hours=1), rows[0][3]))
    rows.sort(key=lambda r: r[2])
    chunks = [rows[i:i + 13] for i in range(0, len(rows), 13)]
    landing = f"{workdir}/logs"
    for k, chunk in enumerate(chunks):
        path = f"{landing}/chunk-{k:02d}.parquet"
        spark.createDataFrame(chunk, LOG_SCHEMA).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_700_000_000 + k, 1_700_000_000 + k))
    streamed = error_counts.error_count_stream(spark, f"{landing}/*/*.parquet", f"{workdir}/state",
                                               f"{workdir}/ckpt", max_files_per_trigger=1)
    whole = error_counts.hourly_counts(error_counts.classify_arrivals(
        error_counts.error_entries(spark.createDataFrame(rows, LOG_SCHEMA)))).filter("errors > 0")
    assert as_bag(streamed.collect()) == as_bag(whole.collect())
    assert sum(r["dropped_late"] for r in whole.collect()) > 0


def test_late_errors_are_judged_by_earlier_errors_only_and_passed_hours_are_final(spark, workdir):
    day = dt.datetime(2024, 3, 1)
    # Level, minute of the event and minute of arrival of made-up log lines.
    lines = [("ERROR", 10, 11), ("INFO ", 100, 101), ("ERROR", 50, 102), ("ERROR", 95, 103),
             ("ERROR", 40, 104), ("ERROR", 155, 156)]
    for k, (level, event, arrival) in enumerate(lines):
        text = f"[{level}] {day + dt.timedelta(minutes=event):%Y-%m-%d %H:%M:%S}.000 [t] L - m"
        path = f"{workdir}/logs/part-{k}.parquet"
        spark.createDataFrame([("h1", k, day + dt.timedelta(minutes=arrival), text)], LOG_SCHEMA) \
            .coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_700_000_000 + k, 1_700_000_000 + k))
    counts = error_counts.error_count_stream(spark, f"{workdir}/logs/*/*.parquet", f"{workdir}/state",
                                             f"{workdir}/ckpt", max_files_per_trigger=1)
    hour = lambda h: day + dt.timedelta(hours=h)
    assert sorted(map(tuple, counts.collect())) == [(hour(0), 2, 1), (hour(1), 1, 0), (hour(2), 1, 0)]
    finished = error_counts.read_finished_hours(spark, f"{workdir}/state")
    # The watermark ends at minute 125, past the first two hours.
    assert sorted(map(tuple, finished.collect())) == [(hour(0), 2), (hour(1), 1)]

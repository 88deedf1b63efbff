"""Approximate jobs stay within their stated error of exact values computed here."""

from __future__ import annotations

import math

from quarry.plans import books, logs, order_lines, orders
from quarry.plans.books_sql import TOKENS_CTE
from quarry.plans.orders_sql import CURRENT_ORDERS_CTE
from tests.conftest import duck


def test_lag_quantiles_within_one_percent_rank(spark, sf_small):
    got = {r["log_file"]: r for r in logs.approx_log_lag_quantiles(spark, sf_small).collect()}
    lags = logs.entry_lags(logs.load_log(spark, sf_small)).select("log_file", "lag_seconds").collect()
    per_file: dict[str, list[float]] = {}
    for r in lags:
        per_file.setdefault(r["log_file"], []).append(r["lag_seconds"])
    for name, values in per_file.items():
        values.sort()
        n = len(values)
        assert got[name]["entries"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = values[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= got[name][col] <= hi


def test_distinct_words_within_five_percent(spark, sf_small):
    got = {r["book_id"]: r["distinct_words"] for r in books.approx_distinct_words(spark, sf_small).collect()}
    con = duck(sf_small)
    exact = dict(con.execute(f"WITH {TOKENS_CTE} SELECT book_id, COUNT(DISTINCT word) FROM toks GROUP BY 1").fetchall())
    exact[None] = con.execute(f"WITH {TOKENS_CTE} SELECT COUNT(DISTINCT word) FROM toks").fetchall()[0][0]
    assert set(got) == set(exact)
    for book, n in exact.items():
        assert abs(got[book] - n) <= 0.05 * n
    assert got[None] >= max(v for k, v in got.items() if k is not None) * 0.95


def test_monthly_active_customers_within_two_percent(spark, sf_small):
    got = {r["month"]: r for r in orders.approx_monthly_active_customers(spark, sf_small).collect()}
    exact = duck(sf_small).execute(f"""
        WITH {CURRENT_ORDERS_CTE}
        SELECT CAST(date_trunc('month', order_date) AS DATE), COUNT(*), COUNT(DISTINCT customer_number)
        FROM current_orders WHERE status <> 'Cancelled' GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for month, n_orders, n_customers in exact:
        assert got[month]["orders"] == n_orders
        assert abs(got[month]["customers"] - n_customers) <= 0.02 * n_customers


def test_heavy_hitters_meet_the_share_rules(spark, sf_small):
    got = {r["product"]: r for r in order_lines.heavy_hitter_products(spark, sf_small).collect()}
    counts = {r["product"]: r["n"] for r in order_lines.valid_lines(order_lines.load_lines(spark, sf_small))
              .groupBy("product_code").count().withColumnRenamed("product_code", "product")
              .withColumnRenamed("count", "n").collect()}
    total = sum(counts.values())
    for product, n in counts.items():
        if n > 0.01 * total:
            assert product in got
        if n <= 0.005 * total:
            assert product not in got
    for product, row in got.items():
        assert abs(row["lines"] - counts[product]) <= 0.005 * total
        assert math.isclose(row["share"], row["lines"] / total)

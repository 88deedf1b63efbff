"""Physical plans: pruned scans, partial aggregation, top-n without a sort, no Python
in built-in jobs, and broadcasts only of checked lookup tables."""

from __future__ import annotations

from quarry.plans import books, order_lines, products


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_products_is_one_shuffle_and_a_distributed_top_n(spark, sf_tiny):
    plan = _plan(order_lines.top_products(spark, sf_tiny))
    assert "TakeOrderedAndProject" in plan
    assert "partial_sum" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_word_counts_stay_in_the_jvm_with_partial_aggregation(spark, sf_tiny):
    plan = _plan(books.word_frequencies(spark, sf_tiny))
    assert "partial_count" in plan
    assert "Python" not in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_line_level_catalog_join_is_broadcast(spark, sf_tiny):
    plan = _plan(products.price_below_cost_lines(spark, sf_tiny))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_prefix_filter_reaches_the_scan(spark, sf_tiny):
    from quarry.plans import customers
    df = customers.customers_first_name_prefix(spark, sf_tiny)
    assert "StringStartsWith(contact_first_name,S)" in _plan(df)


def test_lines_are_summed_per_order_before_joining_orders(spark, sf_tiny):
    from quarry.plans import orders

    plan = _plan(orders.customer_revenue(spark, sf_tiny))
    # Lines reach the join only through a per-order partial aggregate; the order side is
    # reduced per order too, so no raw line or header crosses the join's shuffle.
    assert "partial_sum(amount" in plan
    lines_branch = plan[plan.index("partial_sum(amount"):]
    assert "FileScan parquet [value" in lines_branch

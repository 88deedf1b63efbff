"""Order headers: the current version of each order and the reports built on it.

The order store exports every version of an order; the version with the greatest
``updated_at`` is current, and rows equal in (order_number, updated_at) are copies.
One house customer holds about 8% of all orders, so per-customer work is done with
partial aggregates, and joins on customer_number happen only after the orders have
been reduced to a few rows per customer.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.filters import filter_parity
from quarry.operators.joins import small_side
from quarry.operators.rows import global_row_number, ntile_from_row_number, take_rows, union_all
from quarry.operators.user_functions import filter_by_function
from quarry.plans.order_lines import load_lines, valid_lines
from quarry.sources.committed import commit_version, read_committed
from quarry.sources.files import range_source, read_table
from quarry.session import cut_lineage, scratch_path

ORDER_COLUMNS = ["order_number", "order_date", "required_date", "shipped_date", "status",
                 "comments", "customer_number", "updated_at"]
_VALUE_COLUMNS = [c for c in ORDER_COLUMNS if c not in ("order_number", "updated_at")]
OPEN_STATUSES = ("In Process", "On Hold", "Disputed")


def load_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_headers")


def _latest_struct(columns: list[str] | None = None) -> Column:
    """The greatest version as a struct led by ``updated_at``; equal rows are copies."""
    return F.max(F.struct(F.col("updated_at"), *[F.col(c) for c in (columns or _VALUE_COLUMNS)]))


def current_versions(headers: DataFrame) -> DataFrame:
    """One row per order number: the version with the greatest updated_at, plus
    ``versions``, the number of distinct updated_at values seen for the order."""
    agg = headers.groupBy("order_number").agg(
        _latest_struct().alias("_v"),
        F.count_distinct("updated_at").alias("versions"))
    return agg.select("order_number", *[F.col(f"_v.{c}").alias(c) for c in _VALUE_COLUMNS],
                      F.col("_v.updated_at").alias("updated_at"), "versions").select(
        *ORDER_COLUMNS, "versions")


def current_orders_of(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current orders computed from the whole order-header export.

    With ``columns`` only those order columns travel through the shuffle (reports need
    the customer, dates and status, not the sometimes very long comments).
    """
    cols = [c for c in (columns or _VALUE_COLUMNS) if c not in ("order_number", "updated_at")]
    agg = load_order_headers(spark, data_dir).groupBy("order_number").agg(_latest_struct(cols).alias("_v"))
    out = agg.select("order_number", *[F.col(f"_v.{c}").alias(c) for c in cols],
                     F.col("_v.updated_at").alias("updated_at"))
    return out.select("order_number", *cols, "updated_at") if columns else out.select(*ORDER_COLUMNS)


# ------------------------------------------------------------------ upsert table


def merge_order_versions(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch of order versions into the current-orders table at ``table``.

    Per order the stored latest version and the batch's versions are compared and the
    greatest ``updated_at`` wins, so older versions never replace newer ones. The table
    keeps the distinct update times seen per order, which makes the merge idempotent:
    re-applying a batch, or applying any prefix and then the rest, gives the same table.
    Each merge writes a complete new committed version (see ``quarry.sources.committed``),
    so a run stopped midway leaves the previous version intact. Returns the new table.
    """
    incoming = batch.groupBy("order_number").agg(
        _latest_struct().alias("_v"),
        F.collect_set("updated_at").alias("_times"))
    stored = read_committed(spark, table)
    if stored is not None:
        previous = stored.select(
            "order_number",
            F.struct(F.col("updated_at"), *[F.col(c) for c in _VALUE_COLUMNS]).alias("_v"),
            F.col("version_times").alias("_times"))
        incoming = incoming.unionByName(previous)
    merged = incoming.groupBy("order_number").agg(
        F.max("_v").alias("_v"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_times")))).alias("version_times"))
    out = merged.select("order_number", *[F.col(f"_v.{c}").alias(c) for c in _VALUE_COLUMNS],
                        F.col("_v.updated_at").alias("updated_at"), "version_times")
    commit_version(out.select(*ORDER_COLUMNS, "version_times"), table)
    return read_current_orders(spark, table)


def read_current_orders(spark: SparkSession, table: str) -> DataFrame:
    """The committed current-orders table with its ``versions`` count."""
    stored = read_committed(spark, table)
    return stored.select(*ORDER_COLUMNS, F.size("version_times").cast("long").alias("versions"))


def current_orders(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the order-header export into the current-orders table and return the table.

    ``table`` defaults to a new folder under the cluster's shared checkpoint folder.
    """
    target = table or scratch_path(spark, "current_orders")
    return merge_order_versions(spark, target, load_order_headers(spark, data_dir))


# ------------------------------------------------------------------ reports


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: current orders, cancelled ones, first and last order date."""
    orders = current_orders_of(spark, data_dir, ["customer_number", "order_date", "status"])
    return orders.groupBy("customer_number").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("status") == "Cancelled", True)).alias("cancelled"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))


def order_values(spark: SparkSession, data_dir: str, by_product: bool = False) -> DataFrame:
    """Valid lines reduced to one row per order (or per order and product): exact value,
    line count and units. A partial aggregate, so orders leave each task already summed."""
    keys = ["order_number", "product_code"] if by_product else ["order_number"]
    return valid_lines(load_lines(spark, data_dir)).groupBy(*keys).agg(
        F.sum("amount").alias("value"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("units"))


def orders_with_values(spark: SparkSession, data_dir: str, by_product: bool = False) -> DataFrame:
    """Per-order (or per order and product) line totals joined to their current order.

    Lines are summed per order before the join, so the join moves one row per order
    rather than every line, and the per-order aggregate is already partitioned by order
    number. Orders with no valid line, and lines of orders with no header, drop out.
    """
    orders = current_orders_of(spark, data_dir, ["customer_number", "order_date", "status"]).drop("updated_at")
    return order_values(spark, data_dir, by_product).join(orders, "order_number")


def revenue_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with joined lines: exact revenue (decimal), lines and distinct orders."""
    return orders_with_values(spark, data_dir).groupBy("customer_number").agg(
        F.sum("value").alias("revenue_exact"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"))


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines and orders per customer from valid lines joined to current orders."""
    return revenue_per_customer(spark, data_dir).select(
        "customer_number", F.col("revenue_exact").cast("double").alias("revenue"), "lines", "orders")


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer with quintile scores 1..5.

    Each score cuts the customers, sorted from worst to best with ties by customer
    number, into five consecutive groups. Orders and lines are read once, into one written
    row per customer; the sorts of these rows are distributed (see
    :func:`global_row_number`), not one-task windows.
    """
    orders = current_orders_of(spark, data_dir, ["customer_number", "order_date"])
    customers = cut_lineage(
        orders.join(order_values(spark, data_dir), "order_number", "left")
        .groupBy("customer_number").agg(F.max("order_date").alias("_last_order"),
                                        F.count("value").alias("frequency"),
                                        F.sum("value").alias("_money")))
    as_of = F.date_add(F.lit(customers.agg(F.max("_last_order")).first()[0]), 1)
    scored = (customers.filter((F.col("frequency") > 0) & F.col("customer_number").isNotNull())
              .select("customer_number", F.datediff(as_of, "_last_order").alias("recency_days"),
                      "frequency", "_money"))
    total = F.lit(scored.count())
    for score, order in (("r_score", [F.col("recency_days").desc(), F.col("customer_number")]),
                         ("f_score", [F.col("frequency").asc(), F.col("customer_number")]),
                         ("m_score", [F.col("_money").asc(), F.col("customer_number")])):
        numbered = global_row_number(scored, order, "_rn")
        scored = numbered.withColumn(score, ntile_from_row_number(F.col("_rn"), total, 5)).drop("_rn")
    return scored.select("customer_number", F.col("recency_days").cast("int"), "frequency",
                         F.col("_money").cast("double").alias("monetary"),
                         "r_score", "f_score", "m_score")


def customers_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_records with repeated rows collapsed: one row per customer number."""
    records = read_table(spark, data_dir, "customer_records")
    return records.dropDuplicates(["customer_number"])


def credit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose open (unshipped) order value exceeds their credit limit."""
    open_orders = orders_with_values(spark, data_dir).filter(F.col("status").isin(list(OPEN_STATUSES)))
    open_value = open_orders.groupBy("customer_number").agg(F.sum("value").alias("_open"))
    customers = customers_deduplicated(spark, data_dir).select("customer_number", "credit_limit")
    return (open_value.join(customers, "customer_number")
            .filter((F.col("credit_limit") > 0) & (F.col("_open") > F.col("credit_limit")))
            .select("customer_number", F.col("_open").cast("double").alias("open_value"),
                    "credit_limit",
                    (F.col("_open") - F.col("credit_limit")).cast("double").alias("excess")))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly cohort ordering again 0, 1, 2... months after its first order.

    Orders are first reduced to distinct (customer, month) pairs, so the house customer
    contributes one row per month rather than one per order to the later joins.
    """
    orders = current_orders_of(spark, data_dir, ["customer_number", "order_date", "status"])
    orders = orders.filter(F.col("status") != "Cancelled")
    active = orders.select("customer_number", F.trunc("order_date", "month").alias("month")).distinct()
    cohorts = active.groupBy("customer_number").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_after = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    counts = (active.join(cohorts, "customer_number")
              .groupBy("cohort_month", months_after.alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_after", "active", "cohort_size",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per month of order date, with the running total.

    The running total is a window over the monthly rows only (one row per month).
    """
    joined = orders_with_values(spark, data_dir)
    monthly = joined.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum("value").alias("_revenue"), F.count(F.lit(1)).alias("orders"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("month", F.col("_revenue").cast("double").alias("revenue"), "orders",
                          F.sum("_revenue").over(running).cast("double").alias("running_revenue"))


def revenue_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product line and year, with the previous year's revenue and growth."""
    joined = orders_with_values(spark, data_dir, by_product=True)
    catalog = small_side(read_table(spark, data_dir, "product_catalog").select("product_code", "product_line"))
    yearly = (joined.join(catalog, "product_code")
              .groupBy("product_line", F.year("order_date").alias("year"))
              .agg(F.sum("value").alias("_revenue"))
              .filter(F.col("_revenue") > 0))
    w = Window.partitionBy("product_line").orderBy("year")
    prev_row = F.lag("_revenue").over(w)
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, prev_row)
    out = yearly.select("product_line", "year", F.col("_revenue").cast("double").alias("revenue"),
                        prev.cast("double").alias("prev_revenue"))
    return out.withColumn("growth", F.col("revenue") / F.col("prev_revenue") - 1)


def late_shipments(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Current orders shipped after their required date, or unshipped and overdue at ``as_of``
    (default: the latest order date)."""
    orders = current_orders_of(spark, data_dir, ["customer_number", "order_date", "required_date",
                                                 "shipped_date", "status"])
    as_of_col = F.lit(as_of).cast("date") if as_of else orders.agg(F.max("order_date")).scalar()
    shipped_late = F.col("shipped_date") > F.col("required_date")
    overdue = (F.col("shipped_date").isNull() & (F.col("status") != "Cancelled")
               & (F.col("required_date") < as_of_col))
    days = F.when(F.col("shipped_date").isNotNull(), F.datediff("shipped_date", "required_date")) \
        .otherwise(F.datediff(as_of_col, F.col("required_date")))
    return orders.filter(shipped_late | overdue).select(
        "order_number", "customer_number", "required_date", "shipped_date",
        days.cast("int").alias("days_late"), F.col("shipped_date").isNotNull().alias("shipped"))


def shipping_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order year: shipped orders, mean/min/max/lower-median delay, and invalid dates.

    The lower median is ``percentile_disc(0.5)``, whose buffer holds one count per
    distinct delay, so it stays small however many orders a year has.
    """
    orders = current_orders_of(spark, data_dir, ["order_date", "shipped_date"])
    orders = orders.filter(F.col("shipped_date").isNotNull())
    delay = F.datediff("shipped_date", "order_date")
    d = orders.select(F.year("order_date").alias("year"), delay.alias("delay"))
    good = F.when(F.col("delay") >= 0, F.col("delay"))
    return d.groupBy("year").agg(
        F.count(good).alias("shipped"),
        F.avg(good).alias("avg_delay"),
        F.min(good).cast("int").alias("min_delay"),
        F.max(good).cast("int").alias("max_delay"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN delay >= 0 THEN delay END)")
        .cast("int").alias("median_delay"),
        F.count(F.when(F.col("delay") < 0, True)).alias("invalid"))


def order_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders per month of order date and status."""
    orders = current_orders_of(spark, data_dir, ["order_date", "status"])
    return orders.groupBy(F.trunc("order_date", "month").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders"))


def latest_orders(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most recently placed current orders, ties by order number descending."""
    orders = current_orders_of(spark, data_dir, ["order_date", "customer_number", "status"])
    order = [F.col("order_date").desc(), F.col("order_number").desc()]
    top = take_rows(orders, n, order)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "order_number", "order_date", "customer_number", "status")


def even_numbered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders whose number is even, with the built-in parity filter (JVM-side)."""
    orders = current_orders_of(spark, data_dir, ["order_date", "status"])
    return filter_parity(orders, "order_number", odd=False).select("order_number", "order_date", "status")


def even_order_number(batch: pd.DataFrame) -> pd.Series:
    """Default caller predicate: the order number is even."""
    return batch["order_number"] % 2 == 0


def orders_by_user_predicate(spark: SparkSession, data_dir: str,
                             predicate: Callable[[pd.DataFrame], pd.Series] | Column = even_order_number,
                             ) -> DataFrame:
    """Current orders kept by the caller's predicate (a Column, or a Python function over
    pandas batches); a NULL result drops the row."""
    orders = current_orders_of(spark, data_dir, ["order_date", "status"])
    orders = orders.select("order_number", "order_date", "status")
    return filter_by_function(orders, predicate)


def approx_monthly_active_customers(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Per month: exact non-cancelled orders and an estimate of distinct ordering customers.

    One HyperLogLog sketch per month (DataSketches, ``lg_config_k`` 16: relative standard
    error about 0.4%, so a 2% bound is five standard errors). Small months are counted
    exactly by the sketch's list mode. Sketches merge map-side, so no per-customer
    shuffle is needed.
    """
    orders = current_orders_of(spark, data_dir, ["customer_number", "order_date", "status"])
    orders = orders.filter(F.col("status") != "Cancelled")
    return orders.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_number", lg_config_k)).alias("customers"))


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines whose order number has no header or whose product code is not in the catalog.

    Existence is tested with outer-join flags: the distinct order numbers are joined by
    order number (not skewed), and the catalog, a lookup table, is broadcast after a
    size check so the lines are not shuffled by their hot product code.
    """
    lines = valid_lines(load_lines(spark, data_dir)).select(
        "file_name", "line_number", "order_number", "product_code")
    known_orders = load_order_headers(spark, data_dir).select(
        "order_number", F.lit(True).alias("_has_order")).distinct()
    known_products = small_side(read_table(spark, data_dir, "product_catalog").select(
        "product_code", F.lit(True).alias("_has_product")))
    flagged = (lines.join(known_orders, "order_number", "left")
               .join(known_products, "product_code", "left")
               .select("file_name", "line_number", "order_number", "product_code",
                       F.col("_has_order").isNull().alias("missing_order"),
                       F.col("_has_product").isNull().alias("missing_product")))
    return flagged.filter(F.col("missing_order") | F.col("missing_product"))


def stock_cover_days(spark: SparkSession, data_dir: str, window_days: int = 90) -> DataFrame:
    """Days of stock left per catalog product at the rate of the last ``window_days`` days."""
    joined = orders_with_values(spark, data_dir, by_product=True)
    end = current_orders_of(spark, data_dir, ["order_date"]).agg(F.max("order_date")).scalar()
    start = F.date_sub(end, window_days - 1)
    recent = (joined.filter((F.col("order_date") >= start) & (F.col("order_date") <= end))
              .groupBy("product_code").agg(F.sum("units").alias("_units")))
    catalog = read_table(spark, data_dir, "product_catalog").select("product_code", "quantity_in_stock")
    rate = F.coalesce(F.col("_units"), F.lit(0)) / F.lit(float(window_days))
    out = catalog.join(recent, "product_code", "left").select(
        "product_code", "quantity_in_stock", rate.alias("daily_rate"))
    return out.withColumn("cover_days", F.when(F.col("daily_rate") > 0,
                                               F.col("quantity_in_stock") / F.col("daily_rate")))


#: Missing order numbers are listed in blocks of 2 ** 14.
GAP_BLOCK_BITS = 14


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order numbers missing from the order store between its smallest and largest number,
    with how many valid order lines name each missing number.

    Each number in use, and the first of each block of numbers, lists the numbers up to the next
    one. So only numbers in use and blocks are shuffled, however wide the gaps are.
    """
    known = load_order_headers(spark, data_dir).select("order_number")
    bounds = known.agg(F.min("order_number").alias("lo"), F.max("order_number").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return spark.createDataFrame([], "order_number long, referencing_lines long")
    lines = valid_lines(load_lines(spark, data_dir)).select("order_number")
    starts = range_source(spark, lo >> GAP_BLOCK_BITS, (hi >> GAP_BLOCK_BITS) + 1, "block").select(
        F.shiftleft("block", GAP_BLOCK_BITS).alias("order_number"))
    marked = union_all(*(numbers.withColumns({"known": F.lit(numbers is known), "line": F.lit(numbers is lines)})
                         for numbers in (known, lines, starts)))
    used = (marked.filter(F.col("order_number").between(lo, hi))
            .groupBy("order_number").agg(F.max("known").alias("known"),
                                         F.count_if("line").alias("lines"))
            .withColumn("block", F.shiftright("order_number", GAP_BLOCK_BITS))
            # A fixed number keeps Spark from merging these few rows, which may list very many, into one task.
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "block"))
    end = F.least(F.shiftleft(F.col("block") + 1, GAP_BLOCK_BITS), F.lit(hi + 1))
    following = F.lead("order_number").over(Window.partitionBy("block").orderBy("order_number"))
    gaps = used.select(F.col("order_number").alias("number"), "lines",
                       (F.col("order_number") + F.col("known").cast("int")).alias("first"),
                       (F.coalesce(following, end) - 1).alias("last")).filter("first <= last")
    return (gaps.select("number", "lines", F.explode(F.sequence("first", "last")).alias("order_number"))
            .select("order_number", F.when(F.col("order_number") == F.col("number"), F.col("lines"))
                    .otherwise(0).alias("referencing_lines")))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, ordering customers and orders per customer country.

    Revenue per customer comes first (one row per customer), so the join to the
    customer sheet and the grouping by country see one row per customer, never the
    lines of the house customer. Countries are compared as written with trailing spaces
    removed; revenue of customers missing from the sheet is reported under a NULL country.
    """
    revenue = revenue_per_customer(spark, data_dir)
    countries = customers_deduplicated(spark, data_dir).select(
        "customer_number", F.regexp_replace(F.col("country"), r" +\z", "").alias("country"))
    return (revenue.join(countries, "customer_number", "left")
            .groupBy("country").agg(
                F.count(F.lit(1)).alias("customers"),
                F.sum("revenue_exact").cast("double").alias("revenue"),
                F.sum("orders").alias("orders")))

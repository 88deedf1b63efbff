"""The sales table for reporting, and the revenue report with all its subtotals.

A sale is a valid order line of a known order, with what was true of its order, customer, sales
office and product. All lookups are left joins on tables with one row per key, so they never drop
or repeat a line, and lines meet the lookup tables by broadcast while these are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import as_of_join, small_side
from quarry.plans.customers import cleaned_customers
from quarry.plans.order_lines import load_lines, net_amount, valid_lines, with_discount
from quarry.plans.orders import current_orders_of
from quarry.plans.products import load_catalog, merge_catalog, product_price_history
from quarry.plans.staff import cleaned_offices, load_staff
from quarry.session import scratch_path
from quarry.sources.files import read_table

SALES_COLUMNS = ["file_name", "line_number", "order_number", "order_date", "status",
                 "customer_number", "customer_name", "country", "office_code", "territory",
                 "product_code", "product_line", "quantity", "gross", "net", "unit_cost"]


def customer_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer: cleaned name and country, and the office and territory of the sales
    rep, NULL where the rep or the office is unknown."""
    staff = load_staff(spark, data_dir).select(
        F.col("employee_number").alias("sales_rep_employee_number"), "office_code")
    offices = cleaned_offices(spark, data_dir).select("office_code", "territory")
    return (cleaned_customers(spark, data_dir)
            .select("customer_number", "customer_name", "country", "sales_rep_employee_number")
            .join(small_side(staff), "sales_rep_employee_number", "left")
            .join(small_side(offices), "office_code", "left")
            .select("customer_number", "customer_name", "country", "office_code", "territory"))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sales, with ``gross`` and ``net`` as exact decimals."""
    lines = load_lines(spark, data_dir)
    sold = with_discount(valid_lines(lines), lines).select(
        "file_name", "line_number", "order_number", "product_code", "quantity",
        F.col("amount").alias("gross"), net_amount().alias("net"))
    orders = current_orders_of(spark, data_dir, ["order_date", "status", "customer_number"])
    catalog = merge_catalog(load_catalog(spark, data_dir),
                            read_table(spark, data_dir, "product_updates"))
    placed = (sold.join(orders.drop("updated_at"), "order_number")
              .join(small_side(customer_offices(spark, data_dir)), "customer_number", "left")
              .join(small_side(catalog.select("product_code", "product_line")), "product_code", "left"))
    costed = as_of_join(placed, product_price_history(spark, data_dir), "product_code",
                        F.col("order_date").cast("timestamp_ntz"), "valid_from", ["buy_price"])
    return costed.withColumnRenamed("buy_price", "unit_cost").select(*SALES_COLUMNS)


def sales_fact(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the sales table as Parquet (under ``target``, or a new folder in the shared
    checkpoint folder) and return it as written."""
    path = target or scratch_path(spark, "sales")
    rows = sales(spark, data_dir)
    (rows.withColumns({c: F.col(c).cast("double") for c in ("gross", "net")})
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and customers for every combination of product line, territory and year,
    with all subtotals and the grand total."""
    return cube_of_sales(sales(spark, data_dir))


def cube_of_sales(rows: DataFrame) -> DataFrame:
    """The report on any sales rows. In a total over a column the column is NULL and its flag is
    true; a NULL with a false flag is the group of sales where the value isn't known.

    Distinct counts can't be added up from detailed rows, and counting them in each of the eight
    groupings would repeat every sale eight times. An order has one date and one customer, and a
    customer one territory, though. So it is enough to mark one row of an order, and one of a
    customer within each product line, within each year and overall: sums of these marks are
    distinct counts. Sales shrink to one row per order and product line, then to one per group of
    the finest report, and only those few are added up to subtotals.
    """
    per_order = rows.groupBy("order_number", "product_line").agg(
        F.first("customer_number").alias("customer_number"), F.first("territory").alias("territory"),
        F.first(F.year("order_date")).alias("year"), F.sum("gross").alias("revenue"))
    first = lambda order, *keys: (F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order)) == 1).cast("bigint")
    groups = ["product_line", "territory", "year"]
    orders = per_order.withColumn("any_line", first(["product_line"], "order_number")).groupBy(*groups).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders_of_line"),
        F.sum("any_line").alias("orders"))
    customers = (per_order.where("customer_number IS NOT NULL")
                 .select("customer_number", *groups).distinct()
                 .withColumn("customers", first(["product_line", "year"], "customer_number"))
                 .withColumn("of_line", first(["year"], "customer_number", "product_line"))
                 .withColumn("of_year", first(["product_line"], "customer_number", "year"))
                 .groupBy(*groups).agg(
                     F.count(F.lit(1)).alias("customers_of_both"),
                     F.sum("of_line").alias("customers_of_line"),
                     F.sum("of_year").alias("customers_of_year"),
                     F.sum("customers").alias("customers")))
    finest = orders.unionByName(customers, allowMissingColumns=True)
    measures = [c for c in finest.columns if c not in groups]
    total = finest.cube(*groups).agg(
        *(F.grouping(g).cast("boolean").alias(f"all_{g}") for g in groups),
        *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures))
    every_line, every_year = F.col("all_product_line"), F.col("all_year")
    return total.select(
        *groups, every_line.alias("all_lines"), F.col("all_territory").alias("all_territories"),
        every_year.alias("all_years"), F.col("revenue").cast("double").alias("revenue"),
        F.when(every_line, F.col("orders")).otherwise(F.col("orders_of_line")).alias("orders"),
        F.when(every_line & every_year, F.col("customers")).when(every_line, F.col("customers_of_year"))
        .when(every_year, F.col("customers_of_line")).otherwise(F.col("customers_of_both"))
        .alias("customers"))

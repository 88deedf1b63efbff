"""Product catalog jobs: the change-feed merge, price history and product-level revenue.

Order lines are reduced to one row per product code (a partial aggregate) before they
meet the catalog, so the hot product is never joined row by row; joins that must keep
line-level rows broadcast the catalog only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import small_side
from quarry.operators.rows import top_k_per_group, union_all
from quarry.plans.order_lines import MONEY, load_lines, revenue_by_product, valid_lines
from quarry.session import cut_lineage, scratch_path
from quarry.sources.committed import commit_version, read_committed
from quarry.sources.files import read_table

CATALOG_COLUMNS = ["product_code", "product_name", "product_line", "product_scale", "product_vendor",
                   "product_description", "quantity_in_stock", "buy_price", "msrp"]
_ATTRIBUTES = CATALOG_COLUMNS[1:]


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def normalise_scale(c: str = "product_scale"):
    """Drop leading zeros of the left number of a scale: ``01:18`` becomes ``1:18``."""
    return F.regexp_replace(F.col(c), r"^0+([0-9]+:)", "$1")


def chosen_updates(updates: DataFrame, per_time: bool = False) -> DataFrame:
    """The winning update per product (per product and change time with ``per_time``).

    The greatest ``changed_at`` wins; among differing rows at the same time the greatest
    remaining columns in column order win, NULL lowest. A ``max`` over a struct does
    exactly that ordering as a partial aggregate.
    """
    keys = ["product_code", "changed_at"] if per_time else ["product_code"]
    fields = [c for c in ["changed_at", *_ATTRIBUTES] if c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_u")
    return updates.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_u.{c}").alias(c) for c in fields])


def merge_catalog(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the change feed: latest change wins, NULL keeps the old value, new codes added."""
    chosen = chosen_updates(updates).select(
        "product_code", *[F.col(c).alias(f"_n_{c}") for c in _ATTRIBUTES],
        F.col("changed_at").alias("_changed"))
    base = catalog.select(*CATALOG_COLUMNS, "last_changed_at") if "last_changed_at" in catalog.columns \
        else catalog.select(*CATALOG_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("last_changed_at"))
    merged = base.join(chosen, "product_code", "full")
    newer = F.col("_changed").isNotNull() & (F.col("last_changed_at").isNull()
                                             | (F.col("_changed") >= F.col("last_changed_at")))
    cols = []
    for c in _ATTRIBUTES:
        value = F.when(newer, F.coalesce(F.col(f"_n_{c}"), F.col(c))).otherwise(F.col(c))
        cols.append(value.alias(c))
    last = F.when(newer, F.col("_changed")).otherwise(F.col("last_changed_at"))
    out = merged.select("product_code", *cols, last.alias("last_changed_at"))
    return out.withColumn("product_scale", normalise_scale("product_scale"))


def upsert_catalog(spark: SparkSession, table: str, catalog: DataFrame | None,
                   updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the committed catalog table at ``table``.

    The first run seeds the table from ``catalog``. Each run commits a complete new
    version, so a stopped run changes nothing, and re-running with the same feed gives
    the same table (an update already applied is applied again to the same values).
    """
    stored = read_committed(spark, table)
    base = stored if stored is not None else catalog
    merged = merge_catalog(base, updates)
    commit_version(merged, table)
    return read_committed(spark, table)


def product_catalog_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the product change feed into a catalog table and return the table."""
    target = table or scratch_path(spark, "product_catalog")
    return upsert_catalog(spark, target, load_catalog(spark, data_dir),
                          read_table(spark, data_dir, "product_updates"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each product's buy price and MSRP.

    Versions are the catalog row (valid from NULL) and each distinct change time; a NULL
    price carries the previous version's price forward. Windows run per product over
    its few versions.
    """
    catalog = load_catalog(spark, data_dir).select(
        "product_code", F.lit(None).cast("timestamp_ntz").alias("valid_from"), "buy_price", "msrp",
        F.lit(0).alias("_src"))
    updates = chosen_updates(read_table(spark, data_dir, "product_updates"), per_time=True).select(
        "product_code", F.col("changed_at").alias("valid_from"), "buy_price", "msrp",
        F.lit(1).alias("_src"))
    versions = catalog.unionByName(updates)
    order = Window.partitionBy("product_code").orderBy(F.col("_src"), F.col("valid_from").asc_nulls_first())
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    return versions.select(
        "product_code", "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
        F.last("buy_price", ignorenulls=True).over(upto).alias("buy_price"),
        F.last("msrp", ignorenulls=True).over(upto).alias("msrp"),
        F.lead("_src").over(order).isNull().alias("is_current"))


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product code on valid lines: exact revenue, units and line count."""
    return valid_lines(load_lines(spark, data_dir)).groupBy("product_code").agg(
        F.sum("amount").alias("revenue_exact"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.count(F.lit(1)).alias("lines"))


def revenue_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, quantity and products per product line; unknown codes under a NULL line."""
    totals = product_totals(spark, data_dir)
    catalog = load_catalog(spark, data_dir).select("product_code", "product_line")
    return (totals.join(catalog, "product_code", "left")
            .groupBy("product_line").agg(
                F.sum("revenue_exact").cast("double").alias("revenue"),
                F.sum("units").alias("quantity"),
                F.count(F.lit(1)).alias("products")))


def top_products_per_line(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` products with most revenue in each product line (unknown codes left out)."""
    revenue = revenue_by_product(load_lines(spark, data_dir)).withColumnRenamed("product", "product_code")
    catalog = load_catalog(spark, data_dir).select("product_code", "product_line")
    ranked = top_k_per_group(revenue.join(catalog, "product_code"), "product_line",
                             [F.col("revenue").desc(), F.col("product_code").asc()], k)
    return ranked.select("product_line", "rank", "product_code", "revenue")


def products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog products that no valid order line names."""
    ordered = valid_lines(load_lines(spark, data_dir)).select("product_code").distinct()
    return (load_catalog(spark, data_dir).join(ordered, "product_code", "left_anti")
            .select("product_code", "product_name", "product_line", "quantity_in_stock"))


def price_below_cost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines sold below the product's buy price, with the loss.

    Line-level output, so the catalog is broadcast to the lines (after a size check)
    instead of shuffling the lines and their hot product by product code.
    """
    lines = valid_lines(load_lines(spark, data_dir)).select(
        "file_name", "line_number", "product_code", "quantity", "price_each")
    catalog = small_side(load_catalog(spark, data_dir).select("product_code", "buy_price"))
    return (lines.join(catalog, "product_code")
            .filter(F.col("price_each") < F.col("buy_price"))
            .select("file_name", "line_number", "product_code", "price_each", "buy_price",
                    ((F.col("buy_price") - F.col("price_each")) * F.col("quantity")).try_cast(MONEY)
                    .alias("loss")))


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """List margin and realised average price and margin per catalog product."""
    totals = product_totals(spark, data_dir)
    catalog = load_catalog(spark, data_dir)
    units = F.coalesce(F.col("units"), F.lit(0))
    avg_price = F.when(units > 0, F.col("revenue_exact").cast("double") / units)
    return (catalog.join(totals, "product_code", "left")
            .select("product_code", (F.col("msrp") - F.col("buy_price")).cast(MONEY).alias("list_margin"),
                    units.cast("long").alias("units"), avg_price.alias("avg_price"),
                    (avg_price - F.col("buy_price").cast("double")).alias("realised_margin")))


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order number: the set of distinct product codes on its valid lines.

    FP-growth passes over the baskets several times, so they are materialised once in
    the shared checkpoint folder instead of being re-derived from the lines each time.
    """
    pairs = valid_lines(load_lines(spark, data_dir)).select("order_number", "product_code").distinct()
    return cut_lineage(pairs.groupBy("order_number").agg(
        F.array_sort(F.collect_list("product_code")).alias("items")))


def _frequent_itemsets(basket_df: DataFrame, min_count: int) -> DataFrame:
    """Item sets contained in at least ``min_count`` baskets.

    Sets of up to three items are counted directly, each size from the frequent sets of the size
    before. Larger sets have frequent triples only, so parallel FP-growth gets just the baskets with
    four items or more in such triples, and only these items.
    The number of frequent sets depends on the wanted share of baskets, not on how many baskets
    there are; so they are small enough to be broadcast.
    """
    from pyspark.ml.fpm import FPGrowth

    def frequent(rows: DataFrame) -> DataFrame:
        return cut_lineage(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("freq"))
                           .filter(F.col("freq") >= min_count))

    def only(rows: DataFrame, sets: DataFrame, *names: str) -> DataFrame:
        """The rows whose items of these names are one of the frequent sets."""
        return rows.join(F.broadcast(sets.drop("freq").toDF(*names)), list(names), "left_semi")

    def with_next(rows: DataFrame, name: str) -> DataFrame:
        """Each row with each of its later items."""
        return rows.select("*", F.posexplode("rest").alias("_at", name)).withColumn(
            "rest", F.expr("slice(rest, _at + 2, size(rest))")).drop("_at")

    def baskets_of(rows: DataFrame, *names: str) -> DataFrame:
        """Baskets of the items in these rows, if there are more of them than in one row."""
        items = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array(*names)))))
        return cut_lineage(rows.groupBy("order_number").agg(items.alias("rest"))
                           .filter(F.size("rest") > len(names)))
    singles = frequent(basket_df.select(F.explode("items").alias("a")))
    firsts = only(with_next(basket_df.select("order_number", F.col("items").alias("rest")), "a"), singles, "a")
    pairs = only(with_next(firsts, "b"), singles, "b")
    doubles = frequent(pairs.select("a", "b"))
    left = baskets_of(only(pairs, doubles, "a", "b"), "a", "b")
    pairs = only(with_next(with_next(left, "a"), "b"), doubles, "a", "b")
    threes = only(only(with_next(pairs, "c"), doubles, "a", "c"), doubles, "b", "c")
    triples = frequent(threes.select("a", "b", "c"))
    left = baskets_of(only(threes, triples, "a", "b", "c"), "a", "b", "c")
    found = union_all(*(sets.select(F.array(*sets.columns[:-1]).alias("items"), "freq")
                        for sets in (singles, doubles, triples)))
    n = left.count()
    if n < min_count:
        return found
    # FP-growth keeps sets with freq >= ceil(minSupport * n); half a basket below the
    # wanted count avoids rounding up past it.
    model = FPGrowth(itemsCol="rest", minSupport=(min_count - 0.5) / n, minConfidence=1.0).fit(left)
    return found.union(model.freqItemsets.filter(F.size("items") > 3))


def frequent_product_sets(spark: SparkSession, data_dir: str, min_support: float = 0.002) -> DataFrame:
    """All product sets bought together in at least max(2, min_support × baskets) orders."""
    import math

    b = baskets(spark, data_dir)
    n = b.count()
    threshold = max(2.0, min_support * n)
    sets = _frequent_itemsets(b, math.ceil(threshold - 1e-9))
    return sets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("long").alias("orders"))


def product_pairs_bought_together(spark: SparkSession, data_dir: str, min_orders: int = 5) -> DataFrame:
    """Product pairs in at least ``min_orders`` baskets, with support and both confidences.

    Each basket gives the pairs of its few distinct products, which are counted inside each
    task before they are shuffled. Products in fewer baskets than that can't be in such a
    pair, but are counted too, since few pairs come from them.
    """
    b = baskets(spark, data_dir)
    n = b.count()
    singles = b.select(F.explode("items").alias("_item")).groupBy("_item").agg(
        F.count(F.lit(1)).alias("_baskets"))
    firsts = b.select("items", F.posexplode("items").alias("_at", "product_a"))
    pairs = (firsts.select("product_a", F.explode(F.expr("slice(items, _at + 2, size(items))"))
                           .alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
             .filter(F.col("orders") >= min_orders))
    a = singles.select(F.col("_item").alias("product_a"), F.col("_baskets").alias("_a"))
    bb = singles.select(F.col("_item").alias("product_b"), F.col("_baskets").alias("_b"))
    return (pairs.join(a, "product_a").join(bb, "product_b")
            .select("product_a", "product_b", "orders",
                    (F.col("orders") / F.lit(n)).alias("support"),
                    (F.col("orders") / F.col("_a")).alias("confidence_ab"),
                    (F.col("orders") / F.col("_b")).alias("confidence_ba")))

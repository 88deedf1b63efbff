"""Product recommendations from what customers with the same purchases also bought.

Two products are similar if many of their buyers are the same people. A customer's score for a
product is the sum of its similarities to everything that the customer has bought, which makes
the scores of all customers the product of two sparse matrices: purchases and similarities.

Joining them would write one row per customer, purchase and similar product. Instead each task
adds up the similarities of its customers' purchases in memory. The similarities are sent to the
tasks in parts of limited size, split by the recommended product, so a catalogue of any size works.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.rows import global_row_number
from quarry.plans.orders import orders_with_values
from quarry.session import cut_lineage

#: Similar pairs that are sent to the tasks at a time, 16 bytes each.
PAIRS = 1 << 22
#: Purchases of a customer that one task pairs with all others of that customer.
PAIRED_AT_ONCE = 256


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer and product that meet on a line of a current order, once."""
    return (orders_with_values(spark, data_dir, by_product=True)
            .select("customer_number", "product_code").dropna().distinct())


def _baskets(bought: DataFrame, products: DataFrame) -> DataFrame:
    """One row per customer with the numbers of all products bought, ascending."""
    return bought.join(products, "product_code").groupBy("customer_number").agg(
        F.sort_array(F.collect_list("item")).alias("items"))


def similarities(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``similarity`` for all products with a common buyer, both ways round:
    common buyers / √(buyers of the one × buyers of the other).

    A customer's products are paired part by part. The parts of customers who bought very many
    products are dealt out first, so that no task has to make all pairs of such a customer.
    """
    parts = baskets.select("items", F.explode(F.expr(
        f"sequence(0, size(items) - 1, {PAIRED_AT_ONCE})")).alias("at"))
    large = F.size("items") > PAIRED_AT_ONCE
    dealt = parts.where(~large).unionByName(parts.where(large).repartition("at", "items"))
    pairs = (dealt.select("items", F.explode(F.expr(f"slice(items, at + 1, {PAIRED_AT_ONCE})")).alias("a"))
             .select("a", F.explode("items").alias("b")).where("a <> b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common")))
    side = lambda c: products.select(F.col("item").alias(c), F.col("buyers").alias(f"buyers_{c}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", (F.col("common") / F.sqrt(F.col("buyers_a").cast("double")
                                                        * F.col("buyers_b"))).alias("similarity")))


def _scorer(similar: pa.Table, k: int):
    """Adds up the similarities in ``similar``, which is sorted by ``a``, for each customer and
    keeps the ``k`` best products that the customer hasn't bought."""
    a, b, value = (similar[c].to_numpy() for c in ("a", "b", "similarity"))
    offered, place = np.unique(b, return_inverse=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, items in enumerate(batch.column("items")):
                items = items.values.to_numpy()
                start, end = np.searchsorted(a, items), np.searchsorted(a, items, side="right")
                size = end - start
                at = np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)
                score = np.bincount(place[at], value[at], len(offered))
                score[np.isin(offered, items)] = 0
                ranked = np.round(score, 6)
                best = np.flatnonzero(score > 0)
                if len(best) > k:  # all that reach the k-th highest score, as ties may follow
                    best = best[ranked[best] >= np.partition(ranked[best], -k)[-k]]
                best = best[np.lexsort((offered[best], -ranked[best]))][:k]
                found.append((np.full(len(best), row), offered[best], score[best], ranked[best]))
            row, item, score, ranked = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("customer_number").take(pa.array(row)), pa.array(item),
                 pa.array(score), pa.array(ranked)], ["customer_number", "item", "score", "ranked"])
    return run


def recommend(bought: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest scores for each customer of ``bought``
    (``customer_number``, ``product_code``, no row twice), without those already bought. Scores
    equal to six decimals rank by product code."""
    bought = cut_lineage(bought)
    counted = bought.groupBy("product_code").agg(F.count(F.lit(1)).alias("buyers"))
    products = cut_lineage(global_row_number(counted, [F.col("product_code")], "item"))
    baskets = cut_lineage(_baskets(bought, products))
    similar = cut_lineage(similarities(baskets, products))
    parts = -(-similar.count() // PAIRS)
    schema = (f"customer_number {bought.schema['customer_number'].dataType.simpleString()}, "
              "item bigint, score double, ranked double")
    scored = [bought.sparkSession.createDataFrame([], schema)]
    for part in range(parts):
        own = similar.where(F.expr(f"pmod(xxhash64(b), {parts}) = {part}")).sort("a").toArrow()
        scored.append(baskets.mapInArrow(_scorer(own, k), schema))
    best = Window.partitionBy("customer_number").orderBy(F.desc("ranked"), "item")
    return (reduce(DataFrame.union, scored).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).join(products, "item")
            .select("customer_number", "rank", "product_code", "score"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products to offer each customer."""
    return recommend(purchases(spark, data_dir))

"""Market baskets: products bought together in the same order.

A basket is the set of distinct products of one order id over all run
dates. Pair counting is a self-join of basket items on the order id, after
dropping products that occur in fewer baskets than the support needed
(exact pruning: such a product cannot be in a qualifying pair). Adaptive
execution splits a skewed join partition (a very large basket) across tasks,
and the pair counts are combined map-side before the shuffle. The number of
pairs a basket of k items yields is k(k-1)/2: that is the size of the answer,
not an intermediate cost.

Frequent sets of any size use Spark ML's parallel FP-growth.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_items(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) with both present."""
    return (orders.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct())


def product_pair_counts(orders: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Pairs of different products found together in at least ``min_baskets`` baskets."""
    items = basket_items(orders)
    support = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("s"))
    kept = items.join(support.where(F.col("s") >= min_baskets).select("product_id"), "product_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
            .where(F.col("baskets") >= min_baskets))


def min_baskets_for(n_baskets: int, share: float = 0.0001, floor: int = 3) -> int:
    return max(floor, math.ceil(share * n_baskets))


def frequent_product_sets(orders: DataFrame, share: float = 0.0001, floor: int = 3) -> DataFrame:
    """Every set of two or more products contained in at least the minimum number of baskets."""
    items = basket_items(orders)
    baskets = items.groupBy("order_id").agg(F.collect_list("product_id").alias("items"))
    n = baskets.count()
    need = min_baskets_for(n, share, floor)
    if n == 0:
        return baskets.where(F.lit(False)).select(
            "items", F.lit(0).alias("size"), F.lit(0).cast("long").alias("baskets"))
    # FP-growth keeps sets whose count reaches ceil(minSupport * n); half a basket
    # below the target keeps that ceiling at exactly ``need``.
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.where(F.size("items") >= 2)
    return sets.select(F.array_sort("items").alias("items"), F.size("items").alias("size"),
                       F.col("freq").alias("baskets"))


PRODUCT_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_log
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS baskets
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

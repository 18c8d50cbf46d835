"""Cheaper approximate forms of the distinct-count and percentile reports.

``approx_count_distinct`` and ``hll_sketch_agg`` are HyperLogLog sketches and ``percentile_approx`` a
Greenwald-Khanna summary; both are partial aggregates merged across tasks,
so no group's values are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.functions.columns import minutes_between

# Relative standard deviation of the customer sketch, well inside its 5 % budget.
CUSTOMERS_RSD = 0.01
# 2**16 registers: a standard deviation of about 0.4 %, well inside the 2 % budget.
ORDERS_SKETCH_BITS = 16
# Percentile summary accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_daily_customers(orders: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact rows per run date."""
    return (orders.where(F.col("sysrundate").isNotNull()).groupBy("sysrundate").agg(
        F.approx_count_distinct("customer_id", CUSTOMERS_RSD).cast("double").alias("customers_est"),
        F.count(F.lit(1)).alias("order_rows")))


def approx_daily_orders(facts: DataFrame) -> DataFrame:
    """Estimated distinct orders per run date of the fact table."""
    return facts.groupBy("sysrundate").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", ORDERS_SKETCH_BITS)).cast("double").alias("orders_est"))


def approx_delivery_time_percentiles(facts: DataFrame) -> DataFrame:
    """Median and 90th percentile of same-day delivery minutes per run date."""
    minutes = minutes_between("order_ts", "delivery_ts")
    rows = (facts.where(F.col("ordercycle_indicator") == schemas.CYCLE_SAME_DAY)
            .select("sysrundate", minutes.alias("m")).where(F.col("m").isNotNull()))
    q = F.percentile_approx("m", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (rows.groupBy("sysrundate").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q"))
            .select("sysrundate", "deliveries", F.col("q")[0].cast("long").alias("p50_minutes"),
                    F.col("q")[1].cast("long").alias("p90_minutes")))


def approx_top_products(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of the order rows, with their row counts.

    Counts are combined map-side per task (a hot product becomes one partial
    count per task), and only one row per product reaches the shuffle; the
    grand total is a single number that reads no column. The counts are
    exact, which is within any error budget of a sketch.
    """
    per_product = orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = orders.agg(F.count(F.lit(1))).scalar()
    return (per_product.where(F.col("product_id").isNotNull() & (F.col("n") >= F.lit(share) * total))
            .select("product_id", F.col("n").cast("double").alias("rows_est")))

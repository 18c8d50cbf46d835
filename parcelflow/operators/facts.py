"""The fact table: order rows joined to their delivery rows, then classified.

The join is an inner equi-join on (sysrundate, order_id, customer_id). Both
sides shuffle on those keys once; every key includes the order id, so a hot
product or customer does not make a hot join partition. NULL keys never match,
which is Spark's equi-join semantics as well. Repeated rows multiply.

Classification applies four rules in one projection. The rules are mutually
exclusive and none reads a column another writes, so one ``when`` chain equals
applying them one after another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.functions.columns import date_of

JOIN_KEYS = ["sysrundate", "order_id", "customer_id"]
STATUS_COLUMNS = ["final_order_status", "final_delivery_status", "ordercycle_indicator"]


def join_orders_deliveries(orders: DataFrame, delivery: DataFrame,
                           run_date: dt.date | None = None) -> DataFrame:
    """Fact rows with empty derived statuses, for one run date or for all of them.

    Without a run date every date is processed in one plan, each order row meeting
    the delivery rows of its own run date. With one, both sides are cut to that
    date first, so only that date's partitions are read, and joined on
    (order_id, customer_id).
    """
    keys = JOIN_KEYS
    if run_date is not None:
        orders = orders.where(F.col("sysrundate") == F.lit(run_date))
        delivery = delivery.where(F.col("sysrundate") == F.lit(run_date)).drop("sysrundate")
        keys = ["order_id", "customer_id"]
    o = orders.select("sysrundate", "order_id", "product_id",
                      F.col("inventory_source").alias("warehouse_id"), "quantity", "price",
                      "customer_id", "order_ts", "sameday_order_status")
    d = delivery.select(*[c for c in ("sysrundate", "order_id", "customer_id") if c in delivery.columns],
                        "lat", "lon", "courier_id", "gps_ts", "delivery_ts", "sameday_delivery_status")
    joined = o.join(d, keys, "inner")
    empty = F.lit("")
    return joined.select(
        "sysrundate", "order_id", "lat", "lon", "product_id", "warehouse_id", "quantity",
        "price", "customer_id", "courier_id", "order_ts", "gps_ts", "delivery_ts",
        "sameday_order_status", "sameday_delivery_status",
        empty.alias("final_order_status"), empty.alias("final_delivery_status"),
        empty.alias("ordercycle_indicator"),
    )


def cycle_statuses(order_ts: Column, run_date: Column, order_status: Column,
                   delivery_status: Column, current: tuple[Column, Column, Column]) -> Column:
    """The (final order, final delivery, cycle label) struct by the four cycle rules.

    - placed before the run date, Complete and Delivered: the cycle ends;
    - placed on the run date, Cancelled and Cancelled: delivery cancelled;
    - placed on the run date, Complete and Delivered: same-day delivery complete;
    - placed on the run date, Processing or Shipped: the cycle starts, statuses copied.
    Any other row keeps its current values. Comparisons are exact.
    """
    day = date_of(order_ts)
    earlier = day < run_date
    same = day == run_date

    def triple(a: Column, b: Column, c: Column) -> Column:
        return F.struct(a.alias("final_order_status"), b.alias("final_delivery_status"),
                        c.alias("ordercycle_indicator"))

    lit = F.lit
    return (
        F.when(earlier & (order_status == "Complete") & (delivery_status == "Delivered"),
               triple(lit("Complete"), lit("Complete"), lit(schemas.CYCLE_END)))
        .when(same & (order_status == "Cancelled") & (delivery_status == "Cancelled"),
              triple(lit("Cancelled"), lit("Cancelled"), lit(schemas.CYCLE_CANCELLED)))
        .when(same & (order_status == "Complete") & (delivery_status == "Delivered"),
              triple(lit("Complete"), lit("Delivered"), lit(schemas.CYCLE_SAME_DAY)))
        .when(same & order_status.isin("Processing", "Shipped"),
              triple(order_status, delivery_status, lit(schemas.CYCLE_START)))
        .otherwise(triple(*current))
    )


def classify(facts: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Set the three derived statuses of fact rows by the cycle rules.

    With a run date only rows of that date are touched; other rows pass unchanged.
    Without one each row is judged against its own sysrundate.
    """
    rd = F.col("sysrundate")
    current = (F.col("final_order_status"), F.col("final_delivery_status"),
               F.col("ordercycle_indicator"))
    rules = cycle_statuses(F.col("order_ts"), rd, F.col("sameday_order_status"),
                           F.col("sameday_delivery_status"), current)
    if run_date is not None:
        rules = F.when(rd == F.lit(run_date), rules).otherwise(F.struct(*current))
    out = facts.withColumn("_cycle", rules)
    return out.select(*[F.col(f"_cycle.{c}").alias(c) if c in STATUS_COLUMNS else F.col(c)
                        for c in facts.columns])


def trace_orders(orders: DataFrame, delivery: DataFrame, run_date: dt.date) -> DataFrame:
    """Where each order message of a run date's feed ended up.

    Takes the judged messages of both topics. A message is rejected, of another
    date, without a delivery, or in the fact table; then ``fact_rows`` and
    ``labels`` tell how many fact rows it gave and their cycle labels.
    Deliveries meet the messages as one row for each order, so no message multiplies.
    """
    today = F.col("sysrundate") == F.lit(run_date)
    reached = (delivery.where(F.col("accepted") & today).groupBy("order_id", "customer_id")
               .agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.struct("sameday_delivery_status")).alias("statuses")))
    traced = (orders.withColumns({"trace_order": F.when(today, F.col("order_id")), "trace_customer": F.col("customer_id")})
              .join(reached.withColumnsRenamed({"order_id": "trace_order", "customer_id": "trace_customer"}),
                    ["trace_order", "trace_customer"], "left"))
    empty = (F.lit(""), F.lit(""), F.lit(""))
    label = lambda s: cycle_statuses(F.col("order_ts"), F.col("sysrundate"), F.col("sameday_order_status"),
                                     s["sameday_delivery_status"], empty)["ordercycle_indicator"]
    outcome = (F.when(~F.col("accepted"), "rejected").when(~F.coalesce(today, F.lit(False)), "other date")
               .when(F.col("n").isNull(), "no delivery").otherwise("fact"))
    return traced.select(
        "partition", "offset", "order_id", outcome.alias("outcome"), F.coalesce("n", F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.array_sort(F.array_distinct(F.transform("statuses", label))), F.array().cast("array<string>")).alias("labels"))


def build_facts(orders: DataFrame, delivery: DataFrame,
                run_date: dt.date | None = None) -> DataFrame:
    """Joined and classified fact rows: the table every dashboard reads."""
    return classify(join_orders_deliveries(orders, delivery, run_date), run_date)


# Reference SQL of the classified fact table over all run dates.
FACTS_SQL = """
SELECT o.sysrundate, o.order_id, d.lat, d.lon, o.product_id, o.inventory_source AS warehouse_id,
       o.quantity, o.price, o.customer_id, d.courier_id, o.order_ts, d.gps_ts, d.delivery_ts,
       o.sameday_order_status, d.sameday_delivery_status,
       CASE WHEN CAST(o.order_ts AS DATE) < o.sysrundate AND o.sameday_order_status = 'Complete'
                 AND d.sameday_delivery_status = 'Delivered' THEN 'Complete'
            WHEN CAST(o.order_ts AS DATE) = o.sysrundate AND o.sameday_order_status = 'Cancelled'
                 AND d.sameday_delivery_status = 'Cancelled' THEN 'Cancelled'
            WHEN CAST(o.order_ts AS DATE) = o.sysrundate AND o.sameday_order_status = 'Complete'
                 AND d.sameday_delivery_status = 'Delivered' THEN 'Complete'
            WHEN CAST(o.order_ts AS DATE) = o.sysrundate
                 AND o.sameday_order_status IN ('Processing', 'Shipped') THEN o.sameday_order_status
            ELSE '' END AS final_order_status,
       CASE WHEN CAST(o.order_ts AS DATE) < o.sysrundate AND o.sameday_order_status = 'Complete'
                 AND d.sameday_delivery_status = 'Delivered' THEN 'Complete'
            WHEN CAST(o.order_ts AS DATE) = o.sysrundate AND o.sameday_order_status = 'Cancelled'
                 AND d.sameday_delivery_status = 'Cancelled' THEN 'Cancelled'
            WHEN CAST(o.order_ts AS DATE) = o.sysrundate AND o.sameday_order_status = 'Complete'
                 AND d.sameday_delivery_status = 'Delivered' THEN 'Delivered'
            WHEN CAST(o.order_ts AS DATE) = o.sysrundate
                 AND o.sameday_order_status IN ('Processing', 'Shipped') THEN d.sameday_delivery_status
            ELSE '' END AS final_delivery_status,
       CASE WHEN CAST(o.order_ts AS DATE) < o.sysrundate AND o.sameday_order_status = 'Complete'
                 AND d.sameday_delivery_status = 'Delivered' THEN 'Order Cycle End'
            WHEN CAST(o.order_ts AS DATE) = o.sysrundate AND o.sameday_order_status = 'Cancelled'
                 AND d.sameday_delivery_status = 'Cancelled' THEN 'Delivery Cancelled'
            WHEN CAST(o.order_ts AS DATE) = o.sysrundate AND o.sameday_order_status = 'Complete'
                 AND d.sameday_delivery_status = 'Delivered' THEN 'Same Day Delivery Complete'
            WHEN CAST(o.order_ts AS DATE) = o.sysrundate
                 AND o.sameday_order_status IN ('Processing', 'Shipped') THEN 'Order Cycle Start'
            ELSE '' END AS ordercycle_indicator
FROM order_log o
JOIN delivery_log d
  ON o.sysrundate = d.sysrundate AND o.order_id = d.order_id AND o.customer_id = d.customer_id
"""


def with_facts(sql_body: str) -> str:
    """Reference SQL over the fact table, given as a ``facts`` CTE."""
    return f"WITH facts AS ({FACTS_SQL})\n{sql_body}"


# Reference SQL of one run date's joined fact rows (run date 2026-03-30), before classification.
BUILD_DAILY_FACTS_SQL = """
SELECT o.sysrundate, o.order_id, d.lat, d.lon, o.product_id, o.inventory_source AS warehouse_id,
       o.quantity, o.price, o.customer_id, d.courier_id, o.order_ts, d.gps_ts, d.delivery_ts,
       o.sameday_order_status, d.sameday_delivery_status, '' AS final_order_status,
       '' AS final_delivery_status, '' AS ordercycle_indicator
FROM order_log o
JOIN delivery_log d
  ON o.sysrundate = d.sysrundate AND o.order_id = d.order_id AND o.customer_id = d.customer_id
WHERE o.sysrundate = DATE '2026-03-30'
"""

# Reference SQL of one run date's classified fact rows (run date 2026-03-30).
CLASSIFY_ORDER_CYCLE_SQL = with_facts("SELECT * FROM facts WHERE sysrundate = DATE '2026-03-30'")

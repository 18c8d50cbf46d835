"""Read-only reports over the landed tables in one folder.

Every function takes ``(spark, folder)``, where the folder holds the landed
tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.operators import dashboards, facts, inventory
from parcelflow.operators import baskets, customers, models, positions, sketches, zones
from parcelflow.operators import reports as ops
from parcelflow.sources import landed
from parcelflow.streaming.ingest import conform_messages


def landed_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The classified fact table over every run date of the landed orders."""
    return facts.build_facts(landed.order_log(spark, folder), landed.delivery_log(spark, folder))


def build_facts_all_dates(spark: SparkSession, folder: str) -> DataFrame:
    return landed_facts(spark, folder)


def daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.daily_orders(landed_facts(spark, folder))


def daily_avg_cart_value(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.daily_avg_cart_value(landed_facts(spark, folder))


def daily_avg_delivery_time(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.daily_avg_delivery_time(landed_facts(spark, folder))


def low_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.low_inventory(landed.stock_snapshot(spark, folder))


def low_inventory_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.low_inventory_distinct(landed.stock_snapshot(spark, folder))


def top_product_per_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.top_product_per_warehouse(landed_facts(spark, folder),
                                                landed.stock_snapshot(spark, folder))


def delivery_type_share(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.delivery_type_share(landed_facts(spark, folder))


def courier_last_location(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.courier_last_location(landed.delivery_log(spark, folder))



def daily_demand_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_demand_by_product(landed.order_log(spark, folder))


def unclassified_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ops.unclassified_fact_rows(landed_facts(spark, folder))


def stockout_days(spark: SparkSession, folder: str) -> DataFrame:
    return ops.stockout_days(landed.stock_snapshot(spark, folder), landed.order_log(spark, folder))


def daily_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_status_mix(landed.order_log(spark, folder))


def orders_without_stock_row(spark: SparkSession, folder: str) -> DataFrame:
    return ops.orders_without_stock_row(landed.order_log(spark, folder), landed.stock_snapshot(spark, folder))


def courier_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    return ops.courier_daily_distance(landed.delivery_log(spark, folder))


def courier_daily_last_location(spark: SparkSession, folder: str) -> DataFrame:
    return ops.courier_daily_last_location(landed.delivery_log(spark, folder))


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return ops.order_lifecycle(landed.order_log(spark, folder))


def carry_over_orders_daily(spark: SparkSession, folder: str) -> DataFrame:
    return ops.carry_over_orders_daily(landed.order_log(spark, folder))


def unmatched_orders(spark: SparkSession, folder: str) -> DataFrame:
    return ops.unmatched_orders(landed.order_log(spark, folder), landed.delivery_log(spark, folder))


def delivery_customer_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return ops.delivery_customer_mismatch(landed.order_log(spark, folder), landed.delivery_log(spark, folder))


def duplicate_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ops.duplicate_landed_rows(landed.order_log(spark, folder), landed.delivery_log(spark, folder))


def daily_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_order_value(landed_facts(spark, folder))


def courier_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    return ops.courier_daily_load(landed.delivery_log(spark, folder))


def courier_avg_delivery_time(spark: SparkSession, folder: str) -> DataFrame:
    return ops.courier_avg_delivery_time(landed_facts(spark, folder))


def hourly_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    return ops.hourly_order_volume(landed.order_log(spark, folder))


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    return ops.repeat_customers(landed.order_log(spark, folder))


def cancellation_rate_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cancellation_rate_by_warehouse(landed.order_log(spark, folder))


def category_daily_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return ops.category_daily_quantity(landed.order_log(spark, folder), landed.catalogue(spark, folder))


def status_vocabulary_report(spark: SparkSession, folder: str) -> DataFrame:
    return ops.status_vocabulary_report(landed.order_log(spark, folder), landed.delivery_log(spark, folder))


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.data_quality_profile(landed.order_log(spark, folder), landed.delivery_log(spark, folder))


def product_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    return ops.product_sales_rank(landed.order_log(spark, folder))


def catalogue_stock_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return ops.catalogue_stock_mismatch(landed.catalogue(spark, folder), landed.stock_snapshot(spark, folder))


def warehouse_stock_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.warehouse_stock_summary(landed.stock_snapshot(spark, folder))


def duplicate_catalogue_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ops.duplicate_catalogue_documents(landed.catalogue(spark, folder))


def feed_backlog_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    return ops.feed_backlog_by_partition(landed.feed_messages(spark, folder))


def courier_gps_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.courier_gps_sessions(landed.delivery_log(spark, folder))


def product_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_pair_counts(landed.order_log(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_product_sets(landed.order_log(spark, folder))


def approx_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_daily_customers(landed.order_log(spark, folder))


def approx_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_daily_orders(landed_facts(spark, folder))


def approx_delivery_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_delivery_time_percentiles(landed_facts(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_products(landed.order_log(spark, folder))


def delivery_time_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.delivery_time_model(landed_facts(spark, folder))


def cancellation_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.cancellation_model(landed.order_log(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.demand_forecast(landed.order_log(spark, folder))


def delivery_zone_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return zones.delivery_zone_clusters(landed.delivery_log(spark, folder))


def late_landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    return ops.late_landed_orders(landed.order_log(spark, folder))


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days of stock left per inventory row at the mean daily demand of the last 28 run dates."""
    return inventory.stock_cover_days(landed.stock_snapshot(spark, folder), landed.order_log(spark, folder),
                                      dt.date(2026, 3, 30))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return ops.open_order_backlog(landed.order_log(spark, folder))


def order_cycle_length(spark: SparkSession, folder: str) -> DataFrame:
    return ops.order_cycle_length(landed_facts(spark, folder))


def delivery_distance_from_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return positions.delivery_distance(landed_facts(spark, folder), landed.read_table(spark, folder, "warehouses"))


def courier_position_at_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return positions.position_at_delivery(landed.delivery_log(spark, folder))


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.value_scores(landed.order_log(spark, folder))


def stock_runout_time(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.stock_runout(landed.stock_snapshot(spark, folder), landed.order_log(spark, folder))


def weekly_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.weekly_retention(landed.order_log(spark, folder))


def delivery_zone_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    return zones.zone_warehouses(landed.delivery_log(spark, folder), landed.read_table(spark, folder, "warehouses"))


def trace_orders_to_facts(spark: SparkSession, folder: str, run_date: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Per order message: rejected, of another date, without a delivery, or in the run date's facts."""
    messages = landed.feed_messages(spark, folder)
    orders, delivery = (conform_messages(messages.where(F.col("topic") == topic), feed) for feed, topic in schemas.TOPICS.items())
    return facts.trace_orders(orders, delivery, run_date)

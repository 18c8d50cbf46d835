"""Table schemas, text limits and status vocabularies of the fulfilment tables."""

from __future__ import annotations

from pyspark.sql import types as T

ORDERS = T.StructType([
    T.StructField("sysrundate", T.DateType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("inventory_source", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("sameday_order_status", T.StringType()),
])

DELIVERY = T.StructType([
    T.StructField("sysrundate", T.DateType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("courier_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("gps_ts", T.TimestampNTZType()),
    T.StructField("delivery_ts", T.TimestampNTZType()),
    T.StructField("sameday_delivery_status", T.StringType()),
])

INVENTORY = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("stock_level", T.IntegerType()),
    T.StructField("last_order_qty", T.IntegerType()),
    T.StructField("remain_inventory", T.IntegerType()),
    T.StructField("Last_updatetime", T.TimestampNTZType()),
])

MASTERDATA = T.StructType([
    T.StructField("sysrundate", T.DateType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("courier_id", T.StringType()),
    T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("gps_ts", T.TimestampNTZType()),
    T.StructField("delivery_ts", T.TimestampNTZType()),
    T.StructField("sameday_order_status", T.StringType()),
    T.StructField("sameday_delivery_status", T.StringType()),
    T.StructField("final_order_status", T.StringType()),
    T.StructField("final_delivery_status", T.StringType()),
    T.StructField("ordercycle_indicator", T.StringType()),
])

# The five fields of a catalogue document / CSV line.
CATALOGUE = T.StructType(INVENTORY.fields[:5])

TABLE_SCHEMAS = {
    "orders": ORDERS,
    "delivery": DELIVERY,
    "inventory": INVENTORY,
    "masterdata": MASTERDATA,
}

# Text columns hold at most 50 characters, product names 80.
TEXT_LIMIT = 50
TEXT_LIMITS = {"product_name": 80}

# Known status words.
ORDER_STATUSES = ("Processing", "Shipped", "Complete", "Cancelled")
DELIVERY_STATUSES = ("Delivered", "Cancelled", "In Transit", "Out for Delivery", "Pending Pickup")

# Order-cycle labels written by the classification rules.
CYCLE_END = "Order Cycle End"
CYCLE_CANCELLED = "Delivery Cancelled"
CYCLE_SAME_DAY = "Same Day Delivery Complete"
CYCLE_START = "Order Cycle Start"
CYCLE_LABELS = (CYCLE_END, CYCLE_START, CYCLE_SAME_DAY, CYCLE_CANCELLED)
NEXT_DAY = "Next Day Delivery"

LOW_STOCK_THRESHOLD = 30

TOPICS = {"orders": "orders_topic", "delivery": "delivery_topic"}

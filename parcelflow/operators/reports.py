"""Operational reports over the landed order, delivery, stock and catalogue tables.

Group keys are compared exactly (case, spaces and Unicode matter) and NULL
keys form their own group unless a report says otherwise. Where a report
joins a large table to a small one, the large side is aggregated first, so a
hot product or customer is collapsed map-side before any shuffle or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.functions.columns import (cart_value, date_of, minutes_between,
                                          null_safe_max_struct, plain_decimal, rounded_avg)
from parcelflow.operators.dashboards import sql_minutes, sql_plain_decimal, sql_rounded_avg
from parcelflow.operators.facts import with_facts

WHITESPACE = "\\s"


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def daily_demand_by_product(orders: DataFrame) -> DataFrame:
    """Ordered quantity per run date, product and warehouse, every status included."""
    return (orders.groupBy("sysrundate", "product_id", "inventory_source")
            .agg(F.sum("quantity").alias("total_qty"), F.count(F.lit(1)).alias("order_rows")))


def unclassified_fact_rows(facts: DataFrame) -> DataFrame:
    """Per run date, fact rows no cycle rule classified, beside the classified ones."""
    label = F.col("ordercycle_indicator")
    open_ = label == ""
    return facts.groupBy("sysrundate").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        count_if(label.isin(*schemas.CYCLE_LABELS)).alias("classified_rows"),
        count_if(open_).alias("unclassified_rows"),
        count_if(open_ & F.col("order_ts").isNull()).alias("no_order_time"),
        count_if(open_ & (date_of("order_ts") < F.col("sysrundate"))).alias("carried_open"),
    )


def demand_per_day(orders: DataFrame) -> DataFrame:
    """Demand per (run date, product, warehouse) over rows with all three keys; all-NULL quantity is 0."""
    keyed = orders.where(F.col("sysrundate").isNotNull() & F.col("product_id").isNotNull()
                         & F.col("inventory_source").isNotNull())
    return (keyed.groupBy("sysrundate", "product_id", "inventory_source")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("demand")))


def stockout_days(stock: DataFrame, orders: DataFrame) -> DataFrame:
    """Stock rows whose demand on a run date exceeded their (unchanging) stock level.

    Daily demand is aggregated before it meets the stock rows. A row with a
    negative stock level is short even on a date without orders; those rows
    are paired with every run date through a date range bounded by scalar
    subqueries and a semi-join on the dates present, not a cross join.
    """
    rows = stock.where(F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull()
                       & F.col("stock_level").isNotNull())
    demand = demand_per_day(orders).withColumnRenamed("inventory_source", "warehouse_id")
    keys = ["product_id", "warehouse_id"]
    with_orders = (rows.where(F.col("stock_level") >= 0).join(demand, keys)
                   .where(F.col("demand") > F.col("stock_level")))
    dates = orders.where(F.col("sysrundate").isNotNull()).select("sysrundate").distinct()
    first, last = dates.agg(F.min("sysrundate")).scalar(), dates.agg(F.max("sysrundate")).scalar()
    negative = (rows.where(F.col("stock_level") < 0)
                .withColumn("sysrundate", F.explode(F.sequence(first, last)))
                .join(dates, "sysrundate", "left_semi")
                .join(demand, ["sysrundate", *keys], "left")
                .withColumn("demand", F.coalesce("demand", F.lit(0).cast("long"))))
    cols = ["sysrundate", "product_id", "warehouse_id", "stock_level", "demand"]
    both = with_orders.select(*cols).unionByName(negative.select(*cols))
    return both.withColumn("shortfall", F.col("demand") - F.col("stock_level"))


def daily_status_mix(orders: DataFrame) -> DataFrame:
    """Per run date and landed status: rows, distinct orders and quantity."""
    return orders.groupBy("sysrundate", "sameday_order_status").agg(
        F.count(F.lit(1)).alias("order_rows"), F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("quantity"))


def orders_without_stock_row(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """(product, warehouse) pairs ordered but absent from inventory, so never deducted."""
    pairs = (orders.where(F.col("product_id").isNotNull() & F.col("inventory_source").isNotNull())
             .groupBy("product_id", "inventory_source")
             .agg(F.count(F.lit(1)).alias("order_rows"), F.sum("quantity").alias("quantity"),
                  F.min("sysrundate").alias("first_rundate"),
                  F.max("sysrundate").alias("last_rundate")))
    known = stock.select("product_id", F.col("warehouse_id").alias("inventory_source"))
    return pairs.join(known, ["product_id", "inventory_source"], "left_anti")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi, dlmb = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Clamp rounding error above 1; a NULL input stays NULL (``least`` would skip it).
    root = F.sqrt(a)
    return F.lit(2 * 6371.0) * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))


def courier_daily_distance(delivery: DataFrame) -> DataFrame:
    """Kilometres along each courier's fixes per run date, in time order.

    Fixes are ordered by gps_ts, then order_id, lat and lon. The walk is cut
    into one-minute buckets: consecutive fixes are paired inside a bucket
    (window over that bucket only), and each bucket's first fix is joined to
    the previous bucket's last fix over the per-bucket table. No task ever
    sorts a whole courier-day, however many fixes one courier has.
    """
    fixes = (delivery.select("sysrundate", "courier_id", "gps_ts", "order_id", "lat", "lon",
                             plain_decimal("lat").alias("y"), plain_decimal("lon").alias("x"))
             .where(F.col("sysrundate").isNotNull() & F.col("courier_id").isNotNull()
                    & F.col("gps_ts").isNotNull() & F.col("y").isNotNull() & F.col("x").isNotNull())
             .withColumn("bucket", F.date_trunc("minute", "gps_ts")))
    group = ["sysrundate", "courier_id"]
    order = [F.asc_nulls_first(c) for c in ("gps_ts", "order_id", "lat", "lon")]
    inside = Window.partitionBy(*group, "bucket").orderBy(*order)
    step = haversine_km(F.lag("y").over(inside), F.lag("x").over(inside), F.col("y"), F.col("x"))
    rank_key = F.struct("gps_ts", "order_id", "lat", "lon")
    buckets = (fixes.withColumn("step", step).groupBy(*group, "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("step").alias("km"),
        F.min_by(F.struct("y", "x"), rank_key).alias("first"),
        F.max_by(F.struct("y", "x"), rank_key).alias("last")))
    across = Window.partitionBy(*group).orderBy("bucket")
    bridge = haversine_km(F.lag("last.y").over(across), F.lag("last.x").over(across),
                          F.col("first.y"), F.col("first.x"))
    return (buckets.withColumn("bridge", bridge).groupBy(*group).agg(
        F.sum("n").alias("fixes"),
        (F.coalesce(F.sum("km"), F.lit(0.0)) + F.coalesce(F.sum("bridge"), F.lit(0.0))).alias("distance_km")))


def courier_daily_last_location(delivery: DataFrame) -> DataFrame:
    """Each courier's last GPS position per run date."""
    latest = (delivery.groupBy("sysrundate", "courier_id")
              .agg(null_safe_max_struct("gps_ts", "order_id", "lat", "lon").alias("last")))
    return latest.select("sysrundate", "courier_id", F.col("last.gps_ts").alias("gps_ts"),
                         plain_decimal("last.lat").alias("latitude"),
                         plain_decimal("last.lon").alias("longitude"))


def order_lifecycle(orders: DataFrame) -> DataFrame:
    """Each order across run dates: first and last date, dates, rows, products, final statuses.

    Two aggregation levels: per (order, date) first, which keeps the status set
    of each date small, then per order.
    """
    per_day = (orders.where(F.col("order_id").isNotNull() & F.col("sysrundate").isNotNull())
               .groupBy("order_id", "sysrundate")
               .agg(F.count(F.lit(1)).alias("n"), F.collect_set("sameday_order_status").alias("st"),
                    F.collect_set("product_id").alias("ps")))
    return per_day.groupBy("order_id").agg(
        F.min("sysrundate").alias("first_rundate"), F.max("sysrundate").alias("last_rundate"),
        F.count(F.lit(1)).alias("run_dates"), F.sum("n").alias("order_rows"),
        F.size(F.array_distinct(F.flatten(F.collect_list("ps")))).cast("long").alias("products"),
        F.sort_array(F.max_by("st", "sysrundate")).alias("last_statuses"))


def carry_over_orders_daily(orders: DataFrame) -> DataFrame:
    """Per run date, rows placed on an earlier day versus that day (and later ones)."""
    day, run = date_of("order_ts"), F.col("sysrundate")
    carried = day < run
    return (orders.where(run.isNotNull()).groupBy("sysrundate").agg(
        count_if(day == run).alias("same_day_rows"),
        count_if(carried).alias("carried_rows"),
        F.count_distinct(F.when(carried, F.col("order_id"))).alias("carried_orders"),
        count_if(carried & (F.col("sameday_order_status") == "Complete")).alias("carried_complete"),
        count_if(day > run).alias("future_rows")))


def unmatched_orders(orders: DataFrame, delivery: DataFrame) -> DataFrame:
    """Order rows without a delivery on (run date, order, customer); the fact join drops them."""
    keys = delivery.select("sysrundate", "order_id", "customer_id")
    return (orders.join(keys, ["sysrundate", "order_id", "customer_id"], "left_anti")
            .select(*orders.columns))


def delivery_customer_mismatch(orders: DataFrame, delivery: DataFrame) -> DataFrame:
    """Delivery rows whose order exists that day, but never under the delivery's customer."""
    ids = ["sysrundate", "order_id"]
    customers = (orders.where(F.col("sysrundate").isNotNull() & F.col("order_id").isNotNull())
                 .groupBy(*ids).agg(F.sort_array(F.collect_set("customer_id")).alias("order_customers")))
    d = delivery.where(F.col("sysrundate").isNotNull() & F.col("order_id").isNotNull())
    hit = F.coalesce(F.array_contains("order_customers", F.col("customer_id")), F.lit(False))
    return (d.join(customers, ids).where(~hit)
            .select("sysrundate", "order_id", "courier_id",
                    F.col("customer_id").alias("delivery_customer"), "order_customers"))


def repeated_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows and repeated groups of one table, comparing whole rows."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    return copies.agg(
        F.lit(name).alias("table_name"), F.sum("c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"), count_if(F.col("c") > 1).alias("repeated_groups"),
    ).withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))


def duplicate_landed_rows(orders: DataFrame, delivery: DataFrame) -> DataFrame:
    """Exact repeated rows in the landed orders and delivery tables."""
    return repeated_rows(orders, "order_log").unionByName(repeated_rows(delivery, "delivery_log"))


def daily_order_value(facts: DataFrame) -> DataFrame:
    """Fact value per run date and warehouse, in total and for cancelled rows."""
    value = cart_value()
    return facts.groupBy("sysrundate", "warehouse_id").agg(
        F.sum(value).alias("order_value"),
        F.coalesce(F.sum(F.when(F.col("final_order_status") == "Cancelled", value)),
                   F.lit(0).cast("long")).alias("cancelled_value"),
        F.count(F.lit(1)).alias("fact_rows"))


def courier_daily_load(delivery: DataFrame) -> DataFrame:
    """Per run date and courier: delivery rows, distinct orders, deliveries completed."""
    return delivery.groupBy("sysrundate", "courier_id").agg(
        F.count(F.lit(1)).alias("delivery_rows"), F.count_distinct("order_id").alias("orders"),
        count_if(F.col("sameday_delivery_status") == "Delivered").alias("delivered"))


def courier_avg_delivery_time(facts: DataFrame) -> DataFrame:
    """Per courier, mean and greatest whole minutes of same-day completed deliveries."""
    minutes = minutes_between("order_ts", "delivery_ts")
    return (facts.where(F.col("ordercycle_indicator") == schemas.CYCLE_SAME_DAY)
            .groupBy("courier_id").agg(
                F.count(F.lit(1)).alias("deliveries"), rounded_avg(minutes, 4).alias("avg_minutes"),
                F.max(minutes).alias("max_minutes")))


def hourly_order_volume(orders: DataFrame) -> DataFrame:
    """Orders per calendar day and hour, counted on the run date they first landed."""
    fresh = orders.where(F.col("order_ts").isNotNull()
                         & (date_of("order_ts") == F.col("sysrundate")))
    return fresh.groupBy(date_of("order_ts").alias("order_date"),
                         F.hour("order_ts").alias("hour")).agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("order_rows"),
        F.coalesce(F.sum("quantity"), F.lit(0).cast("long")).alias("quantity"))


def repeat_customers(orders: DataFrame) -> DataFrame:
    """Customers with two or more distinct orders."""
    complete_qty = F.when(F.col("sameday_order_status") == "Complete", F.col("quantity"))
    per = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(date_of("order_ts")).alias("order_days"),
        F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts"),
        F.coalesce(F.sum(complete_qty), F.lit(0).cast("long")).alias("units")))
    return per.where(F.col("orders") >= 2)


def cancellation_rate_by_warehouse(orders: DataFrame) -> DataFrame:
    """Share of landed rows cancelled on their run date, per warehouse as landed."""
    return (orders.groupBy("inventory_source").agg(
        F.count(F.lit(1)).alias("order_rows"),
        count_if(F.col("sameday_order_status") == "Cancelled").alias("cancelled_rows"))
        .withColumn("cancel_rate", F.col("cancelled_rows") / F.col("order_rows")))


def category_daily_quantity(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Ordered quantity per run date and product category (least category of the product).

    Orders are first reduced to (date, product); only that meets the
    per-product category, so each order row counts once and a hot product is
    collapsed before the join.
    """
    category = (catalogue.where(F.col("product_id").isNotNull()).groupBy("product_id")
                .agg(F.min("product_category").alias("category")))
    per_product = orders.groupBy("sysrundate", "product_id").agg(
        F.sum("quantity").alias("q"), F.count(F.lit(1)).alias("n"))
    return (per_product.join(category, "product_id", "left")
            .groupBy("sysrundate", "category")
            .agg(F.sum("q").alias("quantity"), F.sum("n").alias("order_rows")))


def status_vocabulary_report(orders: DataFrame, delivery: DataFrame) -> DataFrame:
    """Every distinct landed status with its count and whether it is a known word."""
    def one(df: DataFrame, column: str, known: tuple[str, ...]) -> DataFrame:
        return (df.groupBy(F.col(column).alias("status")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(column).alias("column_name"), "status", "rows",
                        F.coalesce(F.col("status").isin(*known), F.lit(False)).alias("known")))
    return one(orders, "sameday_order_status", schemas.ORDER_STATUSES).unionByName(
        one(delivery, "sameday_delivery_status", schemas.DELIVERY_STATUSES))


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """NULLs, empty and padded texts and distinct values of every column, one row per column."""
    aggs, entries = [F.count(F.lit(1)).alias("rows")], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        aggs += [count_if(c.isNull()).alias(f"n{i}"), F.count_distinct(c).alias(f"d{i}")]
        text = field.dataType.simpleString() == "string"
        if text:
            blank = (c != "") & c.rlike(f"(^{WHITESPACE})|({WHITESPACE}$)")
            aggs += [count_if(c == "").alias(f"e{i}"), count_if(blank).alias(f"b{i}")]
        none = F.lit(None).cast("long")
        entries.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
            F.col("rows"), F.col(f"n{i}").alias("nulls"),
            (F.col(f"e{i}") if text else none).alias("empty_texts"),
            (F.col(f"b{i}") if text else none).alias("blank_texts"),
            F.col(f"d{i}").alias("distinct_values")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def data_quality_profile(orders: DataFrame, delivery: DataFrame) -> DataFrame:
    """Column profile of the landed orders and delivery tables."""
    return column_profile(orders, "order_log").unionByName(column_profile(delivery, "delivery_log"))


def product_sales_rank(orders: DataFrame, top: int = 10) -> DataFrame:
    """Top products per warehouse by total quantity; ties share a rank and the next skips."""
    totals = (orders.where(F.col("inventory_source").isNotNull() & F.col("product_id").isNotNull())
              .groupBy("inventory_source", "product_id").agg(F.sum("quantity").alias("total_qty"))
              .where(F.col("total_qty").isNotNull()))
    w = Window.partitionBy("inventory_source").orderBy(F.desc("total_qty"))
    return (totals.withColumn("sales_rank", F.rank().over(w).cast("int"))
            .where(F.col("sales_rank") <= top))


def catalogue_stock(value: Column) -> Column:
    """A document's stock as an integer: rounded half away from zero; NaN is NULL."""
    return F.when(~F.isnan(value), F.round(value, 0)).cast("long")


def catalogue_stock_mismatch(catalogue: DataFrame, stock: DataFrame) -> DataFrame:
    """Keys missing on one side, repeated, or with different stock between catalogue and inventory."""
    keys = ["product_id", "warehouse_id"]
    has_key = F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull()
    docs = (catalogue.where(has_key).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("catalogue_docs"),
        F.max(catalogue_stock(F.col("stock_level"))).alias("catalogue_stock")))
    rows = (stock.where(has_key).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("stock_rows"),
        F.max("stock_level").cast("long").alias("snapshot_stock")))
    both = docs.join(rows, keys, "full_outer").select(
        *keys, F.coalesce("catalogue_docs", F.lit(0).cast("long")).alias("catalogue_docs"),
        F.coalesce("stock_rows", F.lit(0).cast("long")).alias("stock_rows"),
        "catalogue_stock", "snapshot_stock")
    differs = ((F.col("catalogue_docs") != F.col("stock_rows"))
               | ~F.col("catalogue_stock").eqNullSafe(F.col("snapshot_stock")))
    return both.where(differs)


def warehouse_stock_summary(stock: DataFrame) -> DataFrame:
    """Per warehouse: rows, products, total and remaining stock, low and negative rows."""
    remain = F.col("remain_inventory")
    return stock.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("inventory_rows"), F.count_distinct("product_id").alias("products"),
        F.sum("stock_level").alias("total_stock"), F.sum("remain_inventory").alias("total_remaining"),
        count_if(remain < schemas.LOW_STOCK_THRESHOLD).alias("low_rows"),
        count_if(remain < 0).alias("negative_rows"))


def duplicate_catalogue_documents(catalogue: DataFrame) -> DataFrame:
    """Products held in several documents for one warehouse, and whether the copies agree."""
    content = F.struct("product_name", "product_category", "stock_level")
    return (catalogue.groupBy("product_id", "warehouse_id").agg(
        F.count(F.lit(1)).alias("documents"), F.sort_array(F.collect_list("doc_id")).alias("doc_ids"),
        (F.count_distinct(content) == 1).alias("same_content"))
        .where(F.col("documents") >= 2))


def feed_backlog_by_partition(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset and publish-time range, undecodable messages."""
    undecodable = F.col("value").isNull() | F.try_parse_json("value").isNull()
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.min("msg_ts").alias("first_msg_ts"),
        F.max("msg_ts").alias("last_msg_ts"), count_if(undecodable).alias("undecodable"))


def courier_gps_sessions(delivery: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per courier: a gap of more than ``gap_minutes`` starts a new one.

    A break cannot fall inside one minute, so fixes are first folded into one
    row per courier and minute. Windows run over those rows only, whose number
    is bounded by the minutes of the history even for the busiest courier.
    """
    minutes = (delivery.where(F.col("courier_id").isNotNull() & F.col("gps_ts").isNotNull())
               .groupBy("courier_id", F.date_trunc("minute", "gps_ts").alias("minute"))
               .agg(F.min("gps_ts").alias("first"), F.max("gps_ts").alias("last"),
                    F.count(F.lit(1)).alias("n"), F.collect_set("order_id").alias("ids")))
    in_time = Window.partitionBy("courier_id").orderBy("minute")
    before = F.lag("last").over(in_time)
    breaks = F.when(before.isNull() | (F.col("first") - before > F.expr(f"INTERVAL {gap_minutes} MINUTES")), 1).otherwise(0)
    numbered = minutes.withColumn("breaks", breaks).withColumn("session", F.sum("breaks").over(in_time))
    # One row per order of a minute; the first one carries the minute's fixes.
    spread = numbered.select("courier_id", "session", "first", "last", "n", F.posexplode_outer("ids").alias("place", "order_id"))
    return (spread.groupBy("courier_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col("n"))).alias("fixes"),
        F.count_distinct("order_id").alias("orders"))
        .drop("session"))


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Orders still open at the end of each run date, by days since they first landed.

    An order is open from a run date on which it landed as Processing or
    Shipped until the next one on which it lands. These spans are counted per
    (first date, from, until) before they are spread over the days, so the
    spread rows depend on the number of dates, not of orders.
    """
    rows = orders.where(F.col("sysrundate").isNotNull() & F.col("order_id").isNotNull())
    waiting = F.coalesce(F.col("sameday_order_status").isin("Processing", "Shipped"), F.lit(False))
    landings = rows.groupBy("order_id", "sysrundate").agg(F.bool_or(waiting).alias("waiting"))
    by_date = Window.partitionBy("order_id").orderBy("sysrundate")
    spans = (landings.withColumns({"first": F.min("sysrundate").over(by_date), "until": F.lead("sysrundate").over(by_date)})
             .where("waiting").groupBy("first", "sysrundate", "until").agg(F.count(F.lit(1)).alias("n")))
    last = F.coalesce(F.date_sub("until", 1), rows.agg(F.max("sysrundate")).scalar())
    days = spans.select("first", "n", F.explode(F.sequence("sysrundate", last)).alias("sysrundate"))
    return (days.join(rows.select("sysrundate").distinct(), "sysrundate", "left_semi")
            .groupBy("sysrundate", F.date_diff("sysrundate", "first").alias("age_days"))
            .agg(F.sum("n").alias("open_orders")))


def order_cycle_length(facts: DataFrame) -> DataFrame:
    """Days from the start of an order cycle to its end, per starting date; NULL while it has not ended."""
    on = lambda label: F.when(F.col("ordercycle_indicator") == label, F.col("sysrundate"))
    per_order = facts.groupBy("order_id").agg(
        F.min(on(schemas.CYCLE_START)).alias("start_date"),
        F.collect_set(on(schemas.CYCLE_END)).alias("ends"))  # at most one entry per run date
    end = F.array_min(F.filter("ends", lambda day: day > F.col("start_date")))
    return (per_order.where(F.col("start_date").isNotNull())
            .groupBy("start_date", F.date_diff(end, "start_date").alias("days_to_end"))
            .agg(F.count(F.lit(1)).alias("orders")))


# ---------------------------------------------------------------- reference SQL


DAILY_DEMAND_BY_PRODUCT_SQL = """
SELECT sysrundate, product_id, inventory_source, SUM(quantity)::BIGINT AS total_qty, COUNT(*) AS order_rows
FROM order_log GROUP BY 1, 2, 3
"""

UNCLASSIFIED_FACT_ROWS_SQL = with_facts("""
SELECT sysrundate, COUNT(*) AS fact_rows,
       COUNT(*) FILTER (WHERE ordercycle_indicator IN ('Order Cycle End', 'Order Cycle Start',
                        'Same Day Delivery Complete', 'Delivery Cancelled')) AS classified_rows,
       COUNT(*) FILTER (WHERE ordercycle_indicator = '') AS unclassified_rows,
       COUNT(*) FILTER (WHERE ordercycle_indicator = '' AND order_ts IS NULL) AS no_order_time,
       COUNT(*) FILTER (WHERE ordercycle_indicator = '' AND CAST(order_ts AS DATE) < sysrundate) AS carried_open
FROM facts GROUP BY sysrundate
""")

STOCKOUT_DAYS_SQL = """
WITH dd AS (SELECT sysrundate, product_id, inventory_source, COALESCE(SUM(quantity), 0)::BIGINT AS demand
            FROM order_log WHERE sysrundate IS NOT NULL AND product_id IS NOT NULL
              AND inventory_source IS NOT NULL GROUP BY 1, 2, 3),
     dates AS (SELECT DISTINCT sysrundate FROM order_log WHERE sysrundate IS NOT NULL),
     s AS (SELECT * FROM stock_snapshot WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL
             AND stock_level IS NOT NULL)
SELECT dates.sysrundate, s.product_id, s.warehouse_id, s.stock_level,
       COALESCE(dd.demand, 0) AS demand, COALESCE(dd.demand, 0) - s.stock_level AS shortfall
FROM s CROSS JOIN dates
LEFT JOIN dd ON dd.sysrundate = dates.sysrundate AND dd.product_id = s.product_id
            AND dd.inventory_source = s.warehouse_id
WHERE COALESCE(dd.demand, 0) > s.stock_level
"""

DAILY_STATUS_MIX_SQL = """
SELECT sysrundate, sameday_order_status, COUNT(*) AS order_rows, COUNT(DISTINCT order_id) AS orders,
       SUM(quantity)::BIGINT AS quantity
FROM order_log GROUP BY 1, 2
"""

ORDERS_WITHOUT_STOCK_ROW_SQL = """
SELECT product_id, inventory_source, COUNT(*) AS order_rows, SUM(quantity)::BIGINT AS quantity,
       MIN(sysrundate) AS first_rundate, MAX(sysrundate) AS last_rundate
FROM order_log o
WHERE product_id IS NOT NULL AND inventory_source IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stock_snapshot s WHERE s.product_id = o.product_id
                  AND s.warehouse_id = o.inventory_source)
GROUP BY 1, 2
"""

COURIER_DAILY_DISTANCE_SQL = f"""
WITH f AS (SELECT sysrundate, courier_id, gps_ts, order_id, lat, lon,
                  {sql_plain_decimal('lat')} AS y, {sql_plain_decimal('lon')} AS x FROM delivery_log),
     g AS (SELECT * FROM f WHERE sysrundate IS NOT NULL AND courier_id IS NOT NULL
             AND gps_ts IS NOT NULL AND y IS NOT NULL AND x IS NOT NULL),
     s AS (SELECT *, lag(y) OVER w AS py, lag(x) OVER w AS px FROM g
           WINDOW w AS (PARTITION BY sysrundate, courier_id ORDER BY gps_ts ASC NULLS FIRST,
                        order_id ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST))
SELECT sysrundate, courier_id, COUNT(*) AS fixes,
       COALESCE(SUM(CASE WHEN py IS NOT NULL THEN 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(y) - radians(py)) / 2), 2)
           + cos(radians(py)) * cos(radians(y)) * pow(sin((radians(x) - radians(px)) / 2), 2)))) END), 0.0)
         AS distance_km
FROM s GROUP BY 1, 2
"""

COURIER_DAILY_LAST_LOCATION_SQL = f"""
SELECT sysrundate, courier_id, gps_ts, {sql_plain_decimal('lat')} AS latitude,
       {sql_plain_decimal('lon')} AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY sysrundate, courier_id ORDER BY gps_ts DESC NULLS LAST,
        order_id DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) rn FROM delivery_log)
WHERE rn = 1
"""

ORDER_LIFECYCLE_SQL = """
WITH r AS (SELECT * FROM order_log WHERE order_id IS NOT NULL AND sysrundate IS NOT NULL),
     a AS (SELECT order_id, MIN(sysrundate) AS first_rundate, MAX(sysrundate) AS last_rundate,
                  COUNT(DISTINCT sysrundate) AS run_dates, COUNT(*) AS order_rows,
                  COUNT(DISTINCT product_id) AS products FROM r GROUP BY order_id),
     l AS (SELECT r.order_id, list_sort(list_distinct(list(r.sameday_order_status))) AS last_statuses
           FROM r JOIN a ON r.order_id = a.order_id AND r.sysrundate = a.last_rundate GROUP BY 1)
SELECT a.*, l.last_statuses FROM a JOIN l USING (order_id)
"""

CARRY_OVER_ORDERS_DAILY_SQL = """
SELECT sysrundate,
       COUNT(*) FILTER (WHERE CAST(order_ts AS DATE) = sysrundate) AS same_day_rows,
       COUNT(*) FILTER (WHERE CAST(order_ts AS DATE) < sysrundate) AS carried_rows,
       COUNT(DISTINCT CASE WHEN CAST(order_ts AS DATE) < sysrundate THEN order_id END) AS carried_orders,
       COUNT(*) FILTER (WHERE CAST(order_ts AS DATE) < sysrundate
                        AND sameday_order_status = 'Complete') AS carried_complete,
       COUNT(*) FILTER (WHERE CAST(order_ts AS DATE) > sysrundate) AS future_rows
FROM order_log WHERE sysrundate IS NOT NULL GROUP BY sysrundate
"""

UNMATCHED_ORDERS_SQL = """
SELECT * FROM order_log o WHERE NOT EXISTS (
  SELECT 1 FROM delivery_log d WHERE d.sysrundate = o.sysrundate AND d.order_id = o.order_id
    AND d.customer_id = o.customer_id)
"""

DELIVERY_CUSTOMER_MISMATCH_SQL = """
WITH c AS (SELECT sysrundate, order_id, list_sort(list_distinct(list(customer_id))) AS oc
           FROM order_log WHERE sysrundate IS NOT NULL AND order_id IS NOT NULL GROUP BY 1, 2)
SELECT d.sysrundate, d.order_id, d.courier_id, d.customer_id AS delivery_customer, c.oc AS order_customers
FROM delivery_log d JOIN c ON d.sysrundate = c.sysrundate AND d.order_id = c.order_id
WHERE d.customer_id IS NULL OR NOT list_contains(c.oc, d.customer_id)
"""


def _repeated_sql(table: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return (f"SELECT '{table}' AS table_name, SUM(c)::BIGINT AS rows, COUNT(*) AS distinct_rows, "
            f"COUNT(*) FILTER (WHERE c > 1) AS repeated_groups, (SUM(c) - COUNT(*))::BIGINT AS extra_copies "
            f"FROM (SELECT COUNT(*) AS c FROM {table} GROUP BY {cols})")


DUPLICATE_LANDED_ROWS_SQL = (
    _repeated_sql("order_log", [f.name for f in schemas.ORDERS.fields]) + "\nUNION ALL\n"
    + _repeated_sql("delivery_log", [f.name for f in schemas.DELIVERY.fields]))

DAILY_ORDER_VALUE_SQL = with_facts("""
SELECT sysrundate, warehouse_id, SUM(quantity::BIGINT * price)::BIGINT AS order_value,
       COALESCE(SUM(quantity::BIGINT * price) FILTER (WHERE final_order_status = 'Cancelled'), 0)::BIGINT
         AS cancelled_value,
       COUNT(*) AS fact_rows
FROM facts GROUP BY 1, 2
""")

COURIER_DAILY_LOAD_SQL = """
SELECT sysrundate, courier_id, COUNT(*) AS delivery_rows, COUNT(DISTINCT order_id) AS orders,
       COUNT(*) FILTER (WHERE sameday_delivery_status = 'Delivered') AS delivered
FROM delivery_log GROUP BY 1, 2
"""

COURIER_AVG_DELIVERY_TIME_SQL = with_facts(f"""
SELECT courier_id, COUNT(*) AS deliveries, {sql_rounded_avg('SUM(m)', 'COUNT(m)', 4)} AS avg_minutes,
       MAX(m) AS max_minutes
FROM (SELECT courier_id, {sql_minutes('order_ts', 'delivery_ts')} AS m FROM facts
      WHERE ordercycle_indicator = 'Same Day Delivery Complete')
GROUP BY courier_id
""")

HOURLY_ORDER_VOLUME_SQL = """
SELECT CAST(order_ts AS DATE) AS order_date, hour(order_ts) AS hour, COUNT(DISTINCT order_id) AS orders,
       COUNT(*) AS order_rows, COALESCE(SUM(quantity), 0)::BIGINT AS quantity
FROM order_log WHERE order_ts IS NOT NULL AND CAST(order_ts AS DATE) = sysrundate GROUP BY 1, 2
"""

REPEAT_CUSTOMERS_SQL = """
SELECT * FROM (
  SELECT customer_id, COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT CAST(order_ts AS DATE)) AS order_days,
         MIN(order_ts) AS first_order_ts, MAX(order_ts) AS last_order_ts,
         COALESCE(SUM(quantity) FILTER (WHERE sameday_order_status = 'Complete'), 0)::BIGINT AS units
  FROM order_log WHERE customer_id IS NOT NULL GROUP BY customer_id)
WHERE orders >= 2
"""

CANCELLATION_RATE_BY_WAREHOUSE_SQL = """
SELECT inventory_source, COUNT(*) AS order_rows,
       COUNT(*) FILTER (WHERE sameday_order_status = 'Cancelled') AS cancelled_rows,
       (COUNT(*) FILTER (WHERE sameday_order_status = 'Cancelled'))::DOUBLE / COUNT(*) AS cancel_rate
FROM order_log GROUP BY 1
"""

CATEGORY_DAILY_QUANTITY_SQL = """
WITH cat AS (SELECT product_id, MIN(product_category) AS category FROM catalogue
             WHERE product_id IS NOT NULL GROUP BY 1)
SELECT o.sysrundate, cat.category, SUM(o.quantity)::BIGINT AS quantity, COUNT(*) AS order_rows
FROM order_log o LEFT JOIN cat ON o.product_id = cat.product_id GROUP BY 1, 2
"""

STATUS_VOCABULARY_REPORT_SQL = """
SELECT 'sameday_order_status' AS column_name, sameday_order_status AS status, COUNT(*) AS rows,
       COALESCE(sameday_order_status IN ('Processing', 'Shipped', 'Complete', 'Cancelled'), false) AS known
FROM order_log GROUP BY 2
UNION ALL
SELECT 'sameday_delivery_status', sameday_delivery_status, COUNT(*),
       COALESCE(sameday_delivery_status IN ('Delivered', 'Cancelled', 'In Transit', 'Out for Delivery',
                'Pending Pickup'), false)
FROM delivery_log GROUP BY 2
"""


def _profile_sql(table: str, schema) -> str:
    parts = []
    for f in schema.fields:
        c = f.name
        text = f.dataType.simpleString() == "string"
        empty = f"COUNT(*) FILTER (WHERE {c} = '')" if text else "NULL::BIGINT"
        blank = (f"COUNT(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, '(^[[:space:]])|([[:space:]]$)'))"
                 if text else "NULL::BIGINT")
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
                     f"COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, {empty} AS empty_texts, "
                     f"{blank} AS blank_texts, COUNT(DISTINCT {c}) AS distinct_values FROM {table}")
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_PROFILE_SQL = (_profile_sql("order_log", schemas.ORDERS) + "\nUNION ALL\n"
                            + _profile_sql("delivery_log", schemas.DELIVERY))

PRODUCT_SALES_RANK_SQL = """
SELECT * FROM (
  SELECT inventory_source, product_id, total_qty,
         (rank() OVER (PARTITION BY inventory_source ORDER BY total_qty DESC))::INTEGER AS sales_rank
  FROM (SELECT inventory_source, product_id, SUM(quantity)::BIGINT AS total_qty FROM order_log
        WHERE inventory_source IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
  WHERE total_qty IS NOT NULL)
WHERE sales_rank <= 10
"""

CATALOGUE_STOCK_MISMATCH_SQL = """
WITH d AS (SELECT product_id, warehouse_id, COUNT(*) AS n,
                  MAX(CASE WHEN isnan(stock_level) THEN NULL ELSE round(stock_level)::BIGINT END) AS st
           FROM catalogue WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL GROUP BY 1, 2),
     s AS (SELECT product_id, warehouse_id, COUNT(*) AS n, MAX(stock_level)::BIGINT AS st
           FROM stock_snapshot WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(d.product_id, s.product_id) AS product_id,
       COALESCE(d.warehouse_id, s.warehouse_id) AS warehouse_id,
       COALESCE(d.n, 0) AS catalogue_docs, COALESCE(s.n, 0) AS stock_rows,
       d.st AS catalogue_stock, s.st AS snapshot_stock
FROM d FULL OUTER JOIN s ON d.product_id = s.product_id AND d.warehouse_id = s.warehouse_id
WHERE COALESCE(d.n, 0) <> COALESCE(s.n, 0) OR d.st IS DISTINCT FROM s.st
"""

WAREHOUSE_STOCK_SUMMARY_SQL = """
SELECT warehouse_id, COUNT(*) AS inventory_rows, COUNT(DISTINCT product_id) AS products,
       SUM(stock_level)::BIGINT AS total_stock, SUM(remain_inventory)::BIGINT AS total_remaining,
       COUNT(*) FILTER (WHERE remain_inventory < 30) AS low_rows,
       COUNT(*) FILTER (WHERE remain_inventory < 0) AS negative_rows
FROM stock_snapshot GROUP BY 1
"""

DUPLICATE_CATALOGUE_DOCUMENTS_SQL = """
SELECT product_id, warehouse_id, COUNT(*) AS documents, list_sort(list(doc_id)) AS doc_ids,
       COUNT(DISTINCT (product_name, product_category, stock_level)) = 1 AS same_content
FROM catalogue GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

FEED_BACKLOG_BY_PARTITION_SQL = """
SELECT topic, partition, COUNT(*) AS messages, MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       MIN(msg_ts) AS first_msg_ts, MAX(msg_ts) AS last_msg_ts,
       COUNT(*) FILTER (WHERE value IS NULL OR NOT json_valid(value)) AS undecodable
FROM feed_messages GROUP BY 1, 2
"""

COURIER_GPS_SESSIONS_SQL = """
WITH f AS (SELECT courier_id, gps_ts, order_id FROM delivery_log
           WHERE courier_id IS NOT NULL AND gps_ts IS NOT NULL),
     g AS (SELECT *, CASE WHEN gps_ts - lag(gps_ts) OVER (PARTITION BY courier_id ORDER BY gps_ts)
                          > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk FROM f),
     s AS (SELECT *, SUM(brk) OVER (PARTITION BY courier_id ORDER BY gps_ts
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT courier_id, MIN(gps_ts) AS session_start, MAX(gps_ts) AS session_end, COUNT(*) AS fixes,
       COUNT(DISTINCT order_id) AS orders
FROM s GROUP BY courier_id, session
"""


def late_landed_orders(orders: DataFrame) -> DataFrame:
    """Orders that first landed on the run date after the day they were placed.

    An order's first run date is the least sysrundate of its rows; a late row
    is one on that first date whose order_ts falls on the previous calendar
    day (placed shortly before midnight). Per run date and warehouse: late
    rows, distinct late orders, and their mean minutes before midnight.
    """
    keyed = orders.where(F.col("order_id").isNotNull() & F.col("sysrundate").isNotNull())
    first = keyed.groupBy("order_id").agg(F.min("sysrundate").alias("first_rundate"))
    late = (keyed.join(first, "order_id")
            .where((F.col("sysrundate") == F.col("first_rundate"))
                   & (date_of("order_ts") == F.date_sub("sysrundate", 1))))
    to_midnight = F.timestamp_diff("MINUTE", F.col("order_ts"), F.col("sysrundate").cast("timestamp_ntz"))
    return late.groupBy("sysrundate", "inventory_source").agg(
        F.count(F.lit(1)).alias("late_rows"), F.count_distinct("order_id").alias("late_orders"),
        rounded_avg(to_midnight, 4).alias("avg_minutes_before_midnight"))


LATE_LANDED_ORDERS_SQL = f"""
WITH k AS (SELECT * FROM order_log WHERE order_id IS NOT NULL AND sysrundate IS NOT NULL),
     f AS (SELECT order_id, MIN(sysrundate) AS first_rundate FROM k GROUP BY 1),
     l AS (SELECT k.*, date_sub('minute', k.order_ts, CAST(k.sysrundate AS TIMESTAMP)) AS m
           FROM k JOIN f ON k.order_id = f.order_id
           WHERE k.sysrundate = f.first_rundate AND CAST(k.order_ts AS DATE) = k.sysrundate - INTERVAL 1 DAY)
SELECT sysrundate, inventory_source, COUNT(*) AS late_rows, COUNT(DISTINCT order_id) AS late_orders,
       {sql_rounded_avg('SUM(m)', 'COUNT(m)', 4)} AS avg_minutes_before_midnight
FROM l GROUP BY 1, 2
"""

OPEN_ORDER_BACKLOG_SQL = """
WITH landings AS (
  SELECT sysrundate, order_id, bool_or(COALESCE(sameday_order_status IN ('Processing', 'Shipped'), FALSE)) AS waiting
  FROM order_log WHERE sysrundate IS NOT NULL AND order_id IS NOT NULL GROUP BY 1, 2),
states AS (
  SELECT d.sysrundate, l.order_id, arg_max(l.waiting, l.sysrundate) AS waiting, MIN(l.sysrundate) AS first_date
  FROM (SELECT DISTINCT sysrundate FROM landings) d JOIN landings l ON l.sysrundate <= d.sysrundate GROUP BY 1, 2)
SELECT sysrundate, CAST(sysrundate - first_date AS INT) AS age_days, COUNT(*) AS open_orders
FROM states WHERE waiting GROUP BY 1, 2
"""

ORDER_CYCLE_LENGTH_SQL = with_facts("""
SELECT start_date, CAST(end_date - start_date AS INT) AS days_to_end, COUNT(*) AS orders
FROM (SELECT s.order_id, s.start_date, MIN(e.sysrundate) AS end_date
      FROM (SELECT order_id, MIN(sysrundate) AS start_date FROM facts
            WHERE ordercycle_indicator = 'Order Cycle Start' GROUP BY 1) s
      LEFT JOIN facts e ON e.order_id = s.order_id AND e.sysrundate > s.start_date
                        AND e.ordercycle_indicator = 'Order Cycle End'
      GROUP BY 1, 2)
GROUP BY 1, 2
""")

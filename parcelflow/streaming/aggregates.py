"""Running aggregates over the topics, kept up to date as messages arrive.

Every query keeps its state in Spark's state store and its position beside
its table in the database, so a restart over the same tables goes on where the
last run stopped and reads only new messages. It emits changed groups in ``update`` mode. The sink is a
changelog table partitioned by micro-batch: a replayed batch overwrites its
own partition. The current result is the newest changelog row per key, which
is independent of how the messages were split into micro-batches or of their
arrival order, because every aggregate here is order-insensitive.

Distinct counts, which Spark does not support as a streaming aggregate, are a
streaming de-duplication on (group, order) followed by a count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelflow import schemas
from parcelflow.functions.columns import plain_decimal
from parcelflow.operators.facts import join_orders_deliveries
from parcelflow.plans.tables import Tables, ddl
from parcelflow.streaming.ingest import conform_messages


STORES_PER_CORE = 1  # a join keeps four state stores for each partition, and every store commits its own files
READS_PER_CORE = 4  # so that no core waits long for the last task


@contextmanager
def sized_for_cores(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in STORES_PER_CORE partitions for each core, or fewer if the session says so.

    Every micro-batch commits a file for each partition of each state, however
    few keys changed. A stream keeps its number of partitions across restarts.
    The topic's files are dealt into at least READS_PER_CORE tasks for each core, unless the session sets a number.
    """
    cores = spark.sparkContext.defaultParallelism
    stores, reads = "spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"
    before, own_reads = spark.conf.get(stores), spark.conf.get(reads, None)
    spark.conf.set(stores, min(int(before), STORES_PER_CORE * cores))
    if own_reads is None:
        spark.conf.set(reads, READS_PER_CORE * cores)
    try:
        yield
    finally:
        spark.conf.set(stores, before)
        if own_reads is None:
            spark.conf.unset(reads)


def finish(*queries: StreamingQuery) -> None:
    """Wait until every query has ended; the failure of one is raised and stops the others."""
    try:
        for query in queries:
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
    finally:
        for query in queries:
            query.stop()


@dataclass
class Changelog:
    """A streaming query's output table: rows per micro-batch, replay-safe."""

    tables: Tables
    name: str

    def run(self, stream: DataFrame, output_mode: str = "update", trigger: dict | None = None,
            on_batch=None) -> None:
        """Run the query until the sources are drained (``availableNow`` by default)."""
        finish(self.start(stream, output_mode, trigger, on_batch))

    def start(self, stream: DataFrame, output_mode: str = "update", trigger: dict | None = None,
              on_batch=None) -> StreamingQuery:
        """Start the query and return it while it runs."""
        self.tables._create(self.name, ddl(stream.schema) + ", load_id BIGINT", "load_id")
        position = self.tables.position(self.name)

        def write(batch: DataFrame, batch_id: int) -> None:
            if on_batch is None:
                self.tables.write_batch(batch, self.name, batch_id)
                return
            batch = batch.persist()  # used twice, aggregated once
            try:
                self.tables.write_batch(batch, self.name, batch_id)
                on_batch(batch, batch_id)
            finally:
                batch.unpersist()

        with sized_for_cores(stream.sparkSession):
            return (stream.writeStream.outputMode(output_mode).foreachBatch(write)
                    .option("checkpointLocation", position)
                    .trigger(**(trigger or {"availableNow": True})).start())

    def rows(self) -> DataFrame:
        return self.tables.table(self.name).drop("load_id")

    def last_complete(self) -> DataFrame:
        """For a ``complete``-mode query: the full result written by the newest micro-batch."""
        table = self.tables.table(self.name)
        newest = table.agg(F.max("load_id")).scalar()
        return table.where(F.col("load_id") == newest).drop("load_id")

    def latest(self, keys: list[str]) -> DataFrame:
        """Newest row per key (NULL keys form their own group)."""
        table = self.tables.table(self.name)
        values = [c for c in table.columns if c not in keys and c != "load_id"]
        newest = table.groupBy(*keys).agg(F.max_by(F.struct(*values), "load_id").alias("v"))
        return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def accepted(messages: DataFrame, feed: str) -> DataFrame:
    """Typed rows of the messages that the ingest accepts."""
    rows = conform_messages(messages.where(F.col("topic") == schemas.TOPICS[feed]), feed)
    return rows.where("accepted").select(
        "topic", "partition", "offset", *[f.name for f in schemas.TABLE_SCHEMAS[feed].fields])


def daily_orders(tables: Tables, orders_stream: DataFrame) -> DataFrame:
    """Running distinct orders, order rows and quantity per run date."""
    rows = accepted(orders_stream, "orders")
    distinct = Changelog(tables, "daily_distinct")
    distinct.run(rows.dropDuplicates(["sysrundate", "order_id"]).groupBy("sysrundate")
                 .agg(F.count("order_id").alias("orders")))
    totals = Changelog(tables, "daily_totals")
    totals.run(rows.groupBy("sysrundate").agg(F.count(F.lit(1)).alias("order_rows"),
                                              F.sum("quantity").alias("quantity")))
    return (distinct.latest(["sysrundate"]).join(totals.latest(["sysrundate"]), "sysrundate")
            .where(F.col("sysrundate").isNotNull())
            .select("sysrundate", "orders", "order_rows", "quantity"))


def demand_per_product(tables: Tables, orders_stream: DataFrame) -> DataFrame:
    """Running demand per run date, product and warehouse, every status."""
    keys = ["sysrundate", "product_id", "inventory_source"]
    sink = Changelog(tables, "demand")
    sink.run(accepted(orders_stream, "orders").groupBy(*keys)
             .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("demand")))
    return sink.latest(keys)


def hourly_orders(tables: Tables, orders_stream: DataFrame) -> DataFrame:
    """Distinct orders and rows per one-hour window of order time; nothing is dropped as late."""
    rows = accepted(orders_stream, "orders").where(F.col("order_ts").isNotNull())
    hour = F.window("order_ts", "1 hour")
    flat = [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]
    distinct, totals = Changelog(tables, "hourly_distinct"), Changelog(tables, "hourly_totals")
    finish(
        distinct.start(rows.withColumn("hour_start", F.date_trunc("hour", "order_ts"))
                       .dropDuplicates(["hour_start", "order_id"])
                       .groupBy(hour.alias("w")).agg(F.count("order_id").alias("orders"))
                       .select(*flat, "orders")),
        totals.start(rows.groupBy(hour.alias("w")).agg(F.count(F.lit(1)).alias("order_rows"))
                     .select(*flat, "order_rows")))
    keys = ["window_start", "window_end"]
    return distinct.latest(keys).join(totals.latest(keys), keys).select(
        "window_start", "window_end", "orders", "order_rows")


def courier_last_location(tables: Tables, delivery_stream: DataFrame) -> DataFrame:
    """Each courier's latest fix (greatest gps_ts, then order_id, lat, lon; NULLs last)."""
    sink = Changelog(tables, "courier_last")
    sink.run(accepted(delivery_stream, "delivery").groupBy("courier_id")
             .agg(F.max(F.struct("gps_ts", "order_id", "lat", "lon")).alias("last"))
             .select("courier_id", F.col("last.gps_ts").alias("gps_ts"),
                     F.col("last.order_id").alias("order_id"), F.col("last.lat").alias("lat"),
                     F.col("last.lon").alias("lon")))
    return sink.latest(["courier_id"]).select(
        "courier_id", "gps_ts", plain_decimal("lat").alias("latitude"),
        plain_decimal("lon").alias("longitude"))


def dedup_messages(tables: Tables, messages: DataFrame) -> DataFrame:
    """One row per distinct (topic, text): its first copy (msg_ts, partition, offset) and copies."""
    sink = Changelog(tables, "dedup")
    sink.run(messages.where(F.col("value").isNotNull()).groupBy("topic", "value")
             .agg(F.min(F.struct("msg_ts", "partition", "offset")).alias("first"),
                  F.count(F.lit(1)).alias("copies"))
             .select("topic", "value", F.col("first.partition").alias("partition"),
                     F.col("first.offset").alias("offset"), "copies"))
    return sink.latest(["topic", "value"]).select("topic", "partition", "offset", "value", "copies")


def order_delivery_join(tables: Tables, orders_stream: DataFrame, delivery_stream: DataFrame) -> DataFrame:
    """Unclassified fact rows from joining the two topic streams (either side may arrive first)."""
    o = accepted(orders_stream, "orders").drop("topic", "partition", "offset")
    d = accepted(delivery_stream, "delivery").drop("topic", "partition", "offset")
    sink = Changelog(tables, "stream_facts")
    sink.run(join_orders_deliveries(o, d), output_mode="append")
    return sink.rows().select(*[f.name for f in schemas.MASTERDATA.fields])


def stock_alerts(tables: Tables, orders_stream: DataFrame, stock: DataFrame, run_date: dt.date,
                 threshold: int = schemas.LOW_STOCK_THRESHOLD) -> DataFrame:
    """Stock rows whose streamed demand of ``run_date`` leaves fewer than ``threshold`` units.

    Each micro-batch's changed demand is checked against the stock table and
    raised alerts are appended; the returned result is evaluated on the final
    demand, so it does not depend on micro-batch boundaries.
    """
    rows = stock.where(F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull()
                       & F.col("stock_level").isNotNull()).select(
        "product_id", "warehouse_id", "stock_level")

    def alerts(demand: DataFrame) -> DataFrame:
        d = demand.select("product_id", F.col("inventory_source").alias("warehouse_id"), "demand")
        hit = rows.join(d, ["product_id", "warehouse_id"]).withColumn(
            "remaining", F.col("stock_level").cast("long") - F.col("demand"))
        return hit.where((F.col("demand") > 0) & (F.col("remaining") < threshold))

    raised = "stock_alerts_raised"
    tables._create(raised, "product_id STRING, warehouse_id STRING, stock_level INT, demand BIGINT, "
                   "remaining BIGINT, load_id BIGINT", "load_id")
    keys = ["product_id", "inventory_source"]
    day = accepted(orders_stream, "orders").where(
        (F.col("sysrundate") == F.lit(run_date)) & F.col("product_id").isNotNull()
        & F.col("inventory_source").isNotNull())
    sink = Changelog(tables, "stock_demand")
    sink.run(day.groupBy(*keys).agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("demand")),
             on_batch=lambda batch, batch_id: tables.write_batch(alerts(batch), raised, batch_id))
    # With its size known, a small demand is sent to the stock rows instead of shuffling them.
    tables.spark.sql(f"ANALYZE TABLE {tables.name(sink.name)} COMPUTE STATISTICS NOSCAN")
    return alerts(sink.latest(keys)).select("product_id", "warehouse_id", "stock_level", "demand",
                                            "remaining")


def courier_sessions(tables: Tables, delivery_stream: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per courier kept up to date from the delivery topic.

    Session windows close after more than ``gap_minutes`` without a fix (a
    fix exactly ``gap_minutes`` after the previous one stays in the session,
    hence the extra microsecond). Late fixes merge sessions in the state
    store, so the query runs in ``complete`` mode and the current result is
    the newest batch's output.
    """
    fixes = accepted(delivery_stream, "delivery").where(
        F.col("courier_id").isNotNull() & F.col("gps_ts").isNotNull())
    window = F.session_window("gps_ts", f"{gap_minutes * 60} seconds 1 microsecond")
    sink = Changelog(tables, "courier_sessions")
    sink.run(fixes.groupBy("courier_id", window.alias("w")).agg(
        F.min("gps_ts").alias("session_start"), F.max("gps_ts").alias("session_end"),
        F.count(F.lit(1)).alias("fixes"),
        F.size(F.collect_set("order_id")).cast("long").alias("orders"))
        .drop("w"), output_mode="complete")
    return sink.last_complete()

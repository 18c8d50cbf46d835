"""The table-writing jobs run over the landed tables of one folder.

Each function takes ``(spark, folder)``, creates a fresh database under the
session's shared folder (``spark.checkpoint.dir``), runs the job there and
returns the rows it wrote, read back from the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.operators import dashboards, facts
from parcelflow.plans import jobs
from parcelflow.plans.tables import Tables
from parcelflow.session import fresh_folder
from parcelflow.sources import files as landing
from parcelflow.sources import landed, topics
from parcelflow.streaming.ingest import ingest, ingest_outcome, ingest_topics

# Run date of the single-day jobs over the landed history, and of the topics' feed day.
HISTORY_RUN_DATE = dt.date(2026, 3, 30)
FEED_RUN_DATE = dt.date(2026, 3, 31)
MESSAGES_PER_BATCH = 500
MESSAGES_PER_FILE = 25_000  # of the running aggregates' topics: enough work for a task


def fact_rows(tables: Tables, run_date: dt.date) -> DataFrame:
    """Masterdata rows of one run date, in the table's column order."""
    return (tables.table("masterdata").where(F.col("sysrundate") == F.lit(run_date))
            .select(*[f.name for f in schemas.MASTERDATA.fields]))


def build_facts_all_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Build and classify facts for every run date and write them to masterdata."""
    tables = Tables.create(spark)
    jobs.build_all_facts(tables, landed.order_log(spark, folder), landed.delivery_log(spark, folder))
    return tables.table("masterdata").select(*[f.name for f in schemas.MASTERDATA.fields])


def build_daily_facts(spark: SparkSession, folder: str, run_date: dt.date = HISTORY_RUN_DATE) -> DataFrame:
    tables = Tables.create(spark)
    jobs.build_daily_facts(tables, landed.order_log(spark, folder), landed.delivery_log(spark, folder),
                           run_date)
    return fact_rows(tables, run_date)


def classify_order_cycle(spark: SparkSession, folder: str, run_date: dt.date = HISTORY_RUN_DATE) -> DataFrame:
    tables = Tables.create(spark)
    jobs.build_daily_facts(tables, landed.order_log(spark, folder), landed.delivery_log(spark, folder),
                           run_date)
    jobs.classify_order_cycle(tables, run_date)
    return fact_rows(tables, run_date)


def _stock_tables(spark: SparkSession, folder: str) -> Tables:
    tables = Tables.create(spark)
    tables.replace_table(landed.stock_snapshot(spark, folder), "inventory")
    return tables


def update_inventory_stock(spark: SparkSession, folder: str,
                           run_date: dt.date = HISTORY_RUN_DATE) -> DataFrame:
    tables = _stock_tables(spark, folder)
    jobs.update_inventory_stock(tables, landed.order_log(spark, folder), run_date)
    return tables.table("inventory")


def low_inventory_after_update(spark: SparkSession, folder: str,
                               run_date: dt.date = HISTORY_RUN_DATE) -> DataFrame:
    return dashboards.low_inventory(update_inventory_stock(spark, folder, run_date))


def seed_inventory(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables.create(spark)
    jobs.seed_inventory(tables, landed.catalogue(spark, folder))
    return tables.table("inventory")


def load_catalogue_csv(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables.create(spark)
    jobs.replace_documents(tables, landing.parse_catalogue_csv(landed.source_files(spark, folder)))
    return tables.table("catalogue_documents")


def backfill_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables.create(spark)
    return jobs.backfill_tables(tables, landed.source_files(spark, folder))


def check_migrated_facts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.check_migrated_facts(Tables.create(spark), landed.source_files(spark, folder))


def daily_orders_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distinct orders over backfilled fact dumps plus the facts built from the landed tables."""
    tables = Tables.create(spark)
    jobs.backfill_tables(tables, landed.source_files(spark, folder))
    built = facts.build_facts(landed.order_log(spark, folder), landed.delivery_log(spark, folder))
    cols = tables.table("masterdata").columns
    both = tables.table("masterdata").unionByName(built.select(*cols))
    return dashboards.daily_orders(both.where(F.col("sysrundate").isNotNull()))


def publish_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    tables, root = Tables.create(spark), fresh_folder(spark, "topics")
    _, skipped = jobs.publish_feed_files(landed.source_files(spark, folder), root)
    jobs.report_skipped_files(tables, skipped)
    published = spark.read.parquet(*[topics.topic_path(root, t) for t in schemas.TOPICS.values()])
    return published.select("topic", F.col("source_file").alias("file_name"),
                            F.col("source_position").alias("position"), "value")


def publish_and_ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the day files, consume those messages, and tell for each what became of it."""
    tables, root = Tables.create(spark), fresh_folder(spark, "topics")
    _, skipped = jobs.publish_feed_files(landed.source_files(spark, folder), root)
    jobs.report_skipped_files(tables, skipped)
    parts = []
    for feed, topic in schemas.TOPICS.items():
        ingest(tables, feed, topics.read_folder_stream(spark, root, topic))
        published = spark.read.parquet(topics.topic_path(root, topic))
        outcome = ingest_outcome(tables, feed).select(
            "partition", "offset", "accepted", "sysrundate", "order_id", "customer_id")
        parts.append(published.join(outcome, ["partition", "offset"]).select(
            "topic", F.col("source_file").alias("file_name"), F.col("source_position").alias("position"),
            "accepted", "sysrundate", "order_id", "customer_id"))
    return parts[0].unionByName(parts[1])


def dashboards_from_stored_facts(spark: SparkSession, folder: str, run_date: dt.date = FEED_RUN_DATE) -> DataFrame:
    """Store history, landed facts and one daily run, then refresh the dashboards from the stored tables alone.

    Returns the three daily dashboards side by side.
    """
    tables = Tables.create(spark)
    jobs.backfill_tables(tables, landed.source_files(spark, folder))
    orders, delivery = landed.order_log(spark, folder), landed.delivery_log(spark, folder)
    tables.append(delivery, "delivery")
    tables.append(facts.build_facts(orders, delivery), "masterdata")
    root = _feed_topics(spark, folder)
    jobs.daily_run(tables, landed.catalogue(spark, folder),
                   lambda topic: topics.read_folder(spark, root, topic), run_date)
    shown = jobs.refresh_dashboards(tables)
    return (shown["daily_orders"].join(shown["daily_avg_cart_value"], "sysrundate", "left")
            .join(shown["daily_avg_delivery_time"], "sysrundate", "left").orderBy("sysrundate"))


def reset_run_date(spark: SparkSession, folder: str, run_date: dt.date = HISTORY_RUN_DATE) -> DataFrame:
    tables = Tables.create(spark)
    orders, delivery = landed.order_log(spark, folder), landed.delivery_log(spark, folder)
    tables.append(orders, "orders")
    tables.append(delivery, "delivery")
    tables.append(facts.build_facts(orders, delivery), "masterdata")
    tables.replace_table(landed.stock_snapshot(spark, folder), "inventory")
    names = {"orders": "orders", "delivery": "delivery", "masterdata": "masterdata",
             "inventory": "inventory"}
    before = {t: tables.table(t).count() for t in names}
    jobs.reset_run_date(tables, run_date)
    after = {t: tables.table(t).count() for t in names}
    rows = [(t, before[t] - after[t], after[t]) for t in names]
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_kept bigint")


def _feed_topics(spark: SparkSession, folder: str, per_file: int | None = None) -> str:
    """The broker's messages (the landed feed table) as topic folders for the stream source."""
    root = fresh_folder(spark, "topics")
    topics.write_to_folder(landed.feed_messages(spark, folder), root, per_file)
    return root


def daily_run(spark: SparkSession, folder: str, run_date: dt.date = FEED_RUN_DATE) -> DataFrame:
    tables = Tables.create(spark)
    root = _feed_topics(spark, folder)
    jobs.daily_run(tables, landed.catalogue(spark, folder),
                   lambda topic: topics.read_folder(spark, root, topic), run_date)
    return fact_rows(tables, run_date)


def catch_up_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run every missed day of the landing folder, oldest first; returns the stored fact rows."""
    tables = Tables.create(spark)
    jobs.catch_up_daily_runs(tables, landed.source_files(spark, folder), landed.catalogue(spark, folder), fresh_folder(spark, "topics"))
    return tables.table("masterdata").select(*[f.name for f in schemas.MASTERDATA.fields])


def _ingest_one(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    tables = Tables.create(spark)
    root = _feed_topics(spark, folder)
    ingest(tables, feed, topics.read_folder_stream(spark, root, schemas.TOPICS[feed]))
    return ingest_outcome(tables, feed)


def ingest_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_one(spark, folder, "orders")


def ingest_delivery_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_one(spark, folder, "delivery")


def _landed_messages(tables: Tables) -> DataFrame:
    return tables.table("orders_feed").select("topic", "partition", "offset", "load_id").unionByName(
        tables.table("delivery_feed").select("topic", "partition", "offset", "load_id"))


def bounded_ingest_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Drain both topics in micro-batches of at most 500 messages, stopping when nothing is left."""
    tables = Tables.create(spark)
    root = _feed_topics(spark, folder, MESSAGES_PER_BATCH)
    ingest_topics(tables, lambda topic: topics.read_folder_stream(spark, root, topic, 1))
    return _landed_messages(tables).withColumnRenamed("load_id", "batch_id")


def resume_ingest_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Break off in the second micro-batch, restart from the saved position, restart once more."""
    tables = Tables.create(spark)
    root = _feed_topics(spark, folder, MESSAGES_PER_BATCH)
    for stop_at in (1, None, None):
        ingest_topics(tables, lambda topic: topics.read_folder_stream(spark, root, topic, 1), stop_at)
    return _landed_messages(tables).drop("load_id")


def feed_acceptance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and message run date: messages, accepted and quarantined."""
    from parcelflow.streaming.ingest import conform_messages
    messages = landed.feed_messages(spark, folder)
    judged = None
    for feed, topic in schemas.TOPICS.items():
        part = conform_messages(messages.where(F.col("topic") == topic), feed).select(
            "topic", "sysrundate", "accepted")
        judged = part if judged is None else judged.unionByName(part)
    return judged.groupBy("topic", "sysrundate").agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"))


# ---------------------------------------------------------------- running aggregates over the topics

def _topic_streams(spark: SparkSession, folder: str):
    """Tables, and a factory of topic streams that take all waiting messages as one micro-batch.

    Its files are read in parallel on all cores, and its state is committed once, however long the backlog.
    """
    tables = Tables.create(spark)
    root = _feed_topics(spark, folder, MESSAGES_PER_FILE)

    def stream(feed: str | None = None) -> DataFrame:
        return topics.read_folder_stream(spark, root, schemas.TOPICS[feed] if feed else "*")
    return tables, stream


def stream_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    from parcelflow.streaming import aggregates
    tables, stream = _topic_streams(spark, folder)
    return aggregates.daily_orders(tables, stream("orders"))


def stream_demand_per_product(spark: SparkSession, folder: str) -> DataFrame:
    from parcelflow.streaming import aggregates
    tables, stream = _topic_streams(spark, folder)
    return aggregates.demand_per_product(tables, stream("orders"))


def stream_hourly_orders(spark: SparkSession, folder: str) -> DataFrame:
    from parcelflow.streaming import aggregates
    tables, stream = _topic_streams(spark, folder)
    return aggregates.hourly_orders(tables, stream("orders"))


def stream_courier_last_location(spark: SparkSession, folder: str) -> DataFrame:
    from parcelflow.streaming import aggregates
    tables, stream = _topic_streams(spark, folder)
    return aggregates.courier_last_location(tables, stream("delivery"))


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    from parcelflow.streaming import aggregates
    tables, stream = _topic_streams(spark, folder)
    return aggregates.dedup_messages(tables, stream())


def stream_order_delivery_join(spark: SparkSession, folder: str) -> DataFrame:
    from parcelflow.streaming import aggregates
    tables, stream = _topic_streams(spark, folder)
    return aggregates.order_delivery_join(tables, stream("orders"), stream("delivery"))


def stream_stock_alerts(spark: SparkSession, folder: str, run_date: dt.date = FEED_RUN_DATE) -> DataFrame:
    from parcelflow.streaming import aggregates
    tables, stream = _topic_streams(spark, folder)
    return aggregates.stock_alerts(tables, stream("orders"), landed.stock_snapshot(spark, folder), run_date)


def stream_courier_sessions(spark: SparkSession, folder: str) -> DataFrame:
    from parcelflow.streaming import aggregates
    tables, stream = _topic_streams(spark, folder)
    return aggregates.courier_sessions(tables, stream("delivery"))


def rolling_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.rolling_distinct_customers(Tables.create(spark), landed.order_log(spark, folder))


def clean_order_history(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = jobs.clean_order_history(Tables.create(spark), landed.order_log(spark, folder))
    return cleaned.select(*[f.name for f in schemas.ORDERS.fields], "copies")


def merge_catalogue_export(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.merge_catalogue_export(Tables.create(spark), landed.catalogue(spark, folder), landed.source_files(spark, folder))


def reprocess_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both topics, then recover the rejected messages whose only fault is an unknown key."""
    tables = Tables.create(spark)
    root = _feed_topics(spark, folder)
    parts = []
    for feed, topic in schemas.TOPICS.items():
        ingest(tables, feed, topics.read_folder_stream(spark, root, topic))
        parts.append(jobs.reprocess_rejected(tables, feed).select(
            "topic", "partition", "offset", F.col("accepted").alias("recovered"), "ignored_keys", "sysrundate", "order_id", "customer_id"))
    return parts[0].unionByName(parts[1])

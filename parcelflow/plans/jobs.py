"""Jobs that write the fulfilment tables: seed, backfill, publish, ingest, facts, stock, reset,
and the whole daily run.

Each job works on a :class:`~parcelflow.plans.tables.Tables` handle and
returns row counts per stage. Errors propagate: a failed stage stops the run,
and rerunning the job repairs it (every job either replaces what it owns or
is preceded by the reset of the run date).
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.functions.conform import (
    BACKFILL_RULES, QUARANTINE_RULES, RESTORE_RULES, conform_json, is_strict_json, unknown_keys,
)
from parcelflow.operators import catalogue, customers, dashboards, facts, history, inventory
from parcelflow.plans.tables import Tables
from parcelflow.session import fresh_folder
from parcelflow.sources import files as landing
from parcelflow.sources import topics
from parcelflow.sources.json_arrays import read_json_arrays
from parcelflow.streaming.ingest import conform_messages, land_batch

log = logging.getLogger(__name__)

FIRST_DAY = "date'0001-01-01'"


# ---------------------------------------------------------------- seed and catalogue

def seed_inventory(tables: Tables, documents: DataFrame) -> dict[str, int]:
    """Empty the inventory, then load every catalogue document that passes the table rules.

    Rejected documents go to ``inventory_rejects`` with their reason.
    Returns documents read, inserted and rejected (read = inserted + rejected).
    """
    tables.truncate("inventory")
    rows = inventory.seed_rows(documents).checkpoint(eager=True)
    inserted = tables.append(rows.where("accepted"), "inventory")
    rejected = tables.append(rows.where("NOT accepted"), "inventory_rejects")
    counts = {"read": inserted + rejected, "inserted": inserted, "rejected": rejected}
    log.info("seed_inventory %s", counts)
    return counts


def seed_inventory_from_dump(tables: Tables, path: str) -> dict[str, int]:
    """Seed the inventory from a file dump of product documents, one JSON object on each line.

    Lines that are no documents go to ``document_rejects`` with their reason.
    """
    documents = inventory.parse_documents(tables.spark.read.text(path))
    documents.where("problem is not null").select("value", "problem").write.mode("overwrite").saveAsTable(tables.name("document_rejects"))
    return seed_inventory(tables, documents.where("problem is null"))


def replace_documents(tables: Tables, documents: DataFrame) -> int:
    """Empty the product document collection, then write one document per row; returns the count.

    The collection is the ``catalogue_documents`` table here, or a document
    store through :func:`parcelflow.sources.connectors.replace_collection`.
    """
    return tables.overwrite(documents, "catalogue_documents")


def merge_catalogue_export(tables: Tables, documents: DataFrame, files: DataFrame) -> DataFrame:
    """Bring the product documents up to date with the catalogue export and store them as ``merged_documents``.

    Export rows without a full key go to ``export_rejects``. Returns the stored
    documents with what changed.
    """
    export = landing.numbered_catalogue_csv(files)
    export.where(f"not ({catalogue.HAS_KEY})").write.mode("overwrite").saveAsTable(tables.name("export_rejects"))
    catalogue.merge_export(documents, export).write.mode("overwrite").saveAsTable(tables.name("merged_documents"))
    merged = tables.table("merged_documents")
    log.info("merge_catalogue_export %s", {r.change: r["count"] for r in merged.groupBy("change").count().collect()})
    return merged


# ---------------------------------------------------------------- backfill

def parse_history_files(files: DataFrame) -> DataFrame:
    """One row per record of every history file: file, target table, position, raw record, shape."""
    per_file = landing.json_array_elements(
        files.select("file_name", landing.history_target(F.col("file_name")).alias("target_table"), "body")
        .where(F.col("target_table").isNotNull()))
    return per_file.select("file_name", "target_table", "shape",
                           F.posexplode_outer("elements").alias("position", "record"))


def backfill_records(records: DataFrame, target: str) -> DataFrame:
    """Records of one target table, conformed by the backfill rules ('' is NULL, extra keys ignored)."""
    rows = records.where(F.col("target_table") == target)
    return conform_json(rows, "record", schemas.TABLE_SCHEMAS[target], BACKFILL_RULES)


def backfill_outcomes(records: DataFrame) -> DataFrame:
    """Per history file: empty, invalid, failed or loaded, and the rows it loads."""
    judged = None
    for target in schemas.TABLE_SCHEMAS:
        part = backfill_records(records, target).select(
            "file_name", "target_table", "shape", "position", "record",
            landing.is_json_object(F.col("record")).alias("is_object"), "accepted")
        judged = part if judged is None else judged.unionByName(part)
    per_file = judged.groupBy("file_name", "target_table").agg(
        F.first("shape").alias("shape"), F.count("record").alias("n"),
        F.count(F.when(F.col("record").isNotNull() & ~F.col("is_object"), 1)).alias("non_objects"),
        F.count(F.when(F.col("record").isNull() & F.col("position").isNotNull(), 1))
        .alias("null_elements"),
        F.count(F.when(~F.col("accepted"), 1)).alias("failed"))
    outcome = (F.when(F.col("shape") == "empty", "empty").when(F.col("shape") == "invalid", "invalid")
               .when((F.col("n") == 0) & (F.col("null_elements") == 0), "empty")
               .when((F.col("non_objects") > 0) | (F.col("null_elements") > 0), "invalid")
               .when(F.col("failed") > 0, "failed").otherwise("loaded"))
    return per_file.select("file_name", "target_table", outcome.alias("outcome"),
                           F.when(outcome == "loaded", F.col("n")).otherwise(0).cast("long")
                           .alias("rows_loaded"))


def stored_outcomes(tables: Tables, records: DataFrame) -> DataFrame:
    """The outcome of every history file, worked out once.

    It is read back from a file: that tells the planner its size, which a checkpoint does not. So the
    planner sends a small one to the records, instead of shuffling the records to meet it.
    """
    outcomes, path = backfill_outcomes(records), fresh_folder(tables.spark, "outcomes")
    outcomes.write.parquet(path)
    return tables.spark.read.schema(outcomes.schema).parquet(path)


def loaded_rows(records: DataFrame, outcomes: DataFrame, target: str) -> DataFrame:
    """Typed rows of the files of one target that loaded in full."""
    ok = outcomes.where((F.col("outcome") == "loaded") & (F.col("target_table") == target)).select("file_name")
    cols = [f.name for f in schemas.TABLE_SCHEMAS[target].fields]
    return backfill_records(records, target).join(ok, "file_name", "left_semi").select(*cols)


def backfill_tables(tables: Tables, files: DataFrame) -> DataFrame:
    """Load history dumps into their tables; empty, invalid and failed files write nothing.

    Returns the per-file report; skipped and failed files are also kept in
    ``file_rejects``. The parsed records are checkpointed once, so parsing,
    judging and appending read the file bodies a single time.
    """
    records = parse_history_files(files).checkpoint(eager=True)
    outcomes = stored_outcomes(tables, records)
    for target in schemas.TABLE_SCHEMAS:
        n = tables.append(loaded_rows(records, outcomes, target), target)
        log.info("backfill %s: %d rows", target, n)
    tables.append(outcomes.where(F.col("outcome") != "loaded"), "file_rejects")
    return outcomes


def restore_orders(tables: Tables, path: str) -> int:
    """Append the orders of dump files, each one JSON array of any size, to the orders table; returns the rows.

    Many tasks share the reading of a file. A file that is not one valid array of
    order records loads nothing and is kept in ``file_rejects``.
    """
    elements, files = read_json_arrays(tables.spark, path)
    rows = conform_json(elements, "record", schemas.ORDERS, RESTORE_RULES).checkpoint()
    failed = rows.where("not accepted").select("file").distinct()
    good = files.where("valid").join(failed, "file", "left_anti").select("file").checkpoint()
    tables.append(files.join(good, "file", "left_anti").select(
        F.col("file").alias("file_name"), F.lit("orders").alias("target_table"), F.lit("failed").alias("outcome")), "file_rejects")
    return tables.append(rows.join(F.broadcast(good), "file", "left_semi"), "orders")  # one row for each file


def check_migrated_facts(tables: Tables, files: DataFrame) -> DataFrame:
    """Compare the labels and statuses of the history fact dumps with what the cycle rules give.

    Returns records and differing records per run date, stored and expected
    label; NULL reads as ''. The differing records go to ``facts_review``, with
    the expected values beside the stored ones.
    """
    dumps = files.where(landing.history_target(F.col("file_name")) == "masterdata")
    records = parse_history_files(dumps).checkpoint(eager=True)
    outcomes = stored_outcomes(tables, records)
    stored = loaded_rows(records, outcomes, "masterdata").checkpoint(eager=True)  # converts each record once
    text = lambda c: F.coalesce(c, F.lit(""))
    kept = stored.withColumns({f"stored_{c}": text(F.col(c)) for c in facts.STATUS_COLUMNS})
    judged = facts.classify(kept.withColumns({c: F.lit("") for c in facts.STATUS_COLUMNS}))
    differs = F.lit(False)
    for c in facts.STATUS_COLUMNS:
        differs = differs | (text(F.col(c)) != F.col(f"stored_{c}"))
    judged = judged.withColumn("differs", differs).withColumnsRenamed({c: f"expected_{c}" for c in facts.STATUS_COLUMNS})
    judged.where("differs").drop("differs").write.mode("overwrite").saveAsTable(tables.name("facts_review"))
    return judged.groupBy("sysrundate", F.col("stored_ordercycle_indicator").alias("stored_indicator"),
                          F.col("expected_ordercycle_indicator").alias("expected_indicator")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("differs").alias("differing"))


# ---------------------------------------------------------------- publish

def feed_file_elements(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages, skipped) of the orders and delivery day files.

    Every element of a file holding a JSON array becomes one message, whatever
    it holds, re-encoded as JSON with null fields kept. Files that are not a
    JSON array are skipped.
    """
    topic = (F.when(F.col("file_name").startswith("history/orders/"), F.lit("orders_topic"))
             .when(F.col("file_name").startswith("history/delivery/"), F.lit("delivery_topic")))
    body = F.col("body")
    parsed = (files.select("file_name", topic.alias("topic"), feed_file_date(F.col("file_name")).alias("run_date"),
                           F.when(is_strict_json(body), F.try_parse_json(body).try_cast("array<variant>")).alias("elements"))
              .where(F.col("topic").isNotNull()))
    skipped = parsed.where(F.col("elements").isNull()).select("file_name", "topic")
    # Messages of one date stand together, so that its offsets are a range of their own.
    elements = (parsed.repartitionByRange("run_date", "file_name").sortWithinPartitions("run_date", "file_name")
                .select("topic", "file_name", F.posexplode("elements").alias("position", "element")))
    messages = elements.select("topic", "file_name", F.col("position").cast("int").alias("position"),
                               F.coalesce(F.to_json("element"), F.lit("null")).alias("value"))
    return messages, skipped


def report_skipped_files(tables: Tables, skipped: DataFrame) -> int:
    """Keep files that could not be published in ``file_rejects``."""
    return tables.append(skipped.select("file_name", F.col("topic").alias("target_table"), F.lit("skipped").alias("outcome")),
                         "file_rejects")


def publish_feed_files(files: DataFrame, topic_root: str) -> tuple[dict[str, int], DataFrame]:
    """Publish the day files' elements to their topic folders, keyless and unvalidated.

    Offsets go on after those of earlier publishes, so each message keeps its own.
    Returns the message count and the skipped files (those not holding a JSON array).
    """
    messages, skipped = feed_file_elements(files)
    obs = Observation("published")
    first = topics.next_offset(files.sparkSession, topic_root)
    out = messages.select(
        "topic", F.lit(0).alias("partition"), (F.monotonically_increasing_id() + first).alias("offset"),
        F.localtimestamp().alias("msg_ts"), "value",
        F.col("file_name").alias("source_file"), F.col("position").alias("source_position"))
    topics.write_to_folder(out.observe(obs, F.count(F.lit(1)).alias("n")), topic_root)
    return {"published": int(obs.get["n"])}, skipped


# ---------------------------------------------------------------- facts and stock

def build_daily_facts(tables: Tables, orders: DataFrame, delivery: DataFrame, run_date: dt.date) -> int:
    """Replace run date ``run_date`` of masterdata with that day's joined, unclassified rows."""
    rows = facts.join_orders_deliveries(orders, delivery, run_date)
    return tables.replace_run_date(rows, "masterdata", run_date)


def build_all_facts(tables: Tables, orders: DataFrame, delivery: DataFrame) -> int:
    """Write the classified fact rows of every run date into masterdata, one partition per date."""
    return tables.replace_run_dates(facts.build_facts(orders, delivery), "masterdata")


def classify_order_cycle(tables: Tables, run_date: dt.date) -> int:
    """Rewrite run date ``run_date`` of masterdata with the cycle rules applied; other dates untouched."""
    day = tables.table("masterdata").where(F.col("sysrundate") == F.lit(run_date))
    return tables.replace_run_date(facts.classify(day, run_date), "masterdata", run_date,
                                   reads_target=True)


def update_inventory_stock(tables: Tables, orders: DataFrame, run_date: dt.date,
                           as_of: dt.datetime | None = None) -> int:
    """Record the run date's demand in the inventory and recompute every remainder."""
    updated = inventory.update_stock(tables.table("inventory"), orders, run_date, as_of)
    return tables.replace_table(updated, "inventory")


def reset_run_date(tables: Tables, run_date: dt.date) -> None:
    """Delete one run date from orders, delivery (rows landed by the ingest too) and masterdata; empty the inventory."""
    for feed in ("orders", "delivery"):
        tables.drop_landed_date(feed, run_date)
    for table in ("orders", "delivery", "masterdata"):
        tables.drop_run_date(table, run_date)
    tables.truncate("inventory")


def add_late_rows(tables: Tables, orders: DataFrame, delivery: DataFrame) -> DataFrame:
    """Store orders and deliveries that arrived late, and bring the stored facts up to date.

    Only facts of the orders that got new rows are built again, and only their run dates are
    rewritten. Returns the fact rows of each of these dates.
    """
    keys = facts.JOIN_KEYS
    late = orders.select(*keys).unionByName(delivery.select(*keys)).where(
        " and ".join(f"{k} is not null" for k in keys)).distinct().checkpoint()
    dates = [r[0] for r in late.select("sysrundate").distinct().collect()]
    tables.append(orders, "orders")
    tables.append(delivery, "delivery")
    of_dates = F.col("sysrundate").isin(dates)
    stored_orders, stored_delivery = (tables.table(t).where(of_dates).join(late, keys, "left_semi") for t in ("orders", "delivery"))
    kept = tables.table("masterdata").where(of_dates).join(late, keys, "left_anti")
    rows = kept.unionByName(facts.build_facts(stored_orders, stored_delivery)).checkpoint()
    tables.replace_run_dates(rows, "masterdata")
    return rows.groupBy("sysrundate").agg(F.count(F.lit(1)).alias("row_count"))


def clean_order_history(tables: Tables, orders: DataFrame) -> DataFrame:
    """Write the cleaned orders by run date, and rows without run date or order id, as they landed, to a quarantine."""
    orders.where(history.UNUSABLE).write.mode("overwrite").saveAsTable(tables.name("orders_quarantine"))
    (history.clean_orders(orders).hint("rebalance", "sysrundate").write.mode("overwrite").partitionBy("sysrundate")
     .saveAsTable(tables.name("orders_clean")))
    return tables.table("orders_clean")


# ---------------------------------------------------------------- dashboards

def refresh_dashboards(tables: Tables) -> dict[str, DataFrame]:
    """Compute the seven dashboards from the stored tables and store each as ``dashboard_<name>``."""
    stored = tables.table("masterdata").where(F.col("sysrundate").isNotNull())
    stock = tables.table("inventory")
    results = {
        "daily_orders": dashboards.daily_orders(stored),
        "daily_avg_cart_value": dashboards.daily_avg_cart_value(stored),
        "daily_avg_delivery_time": dashboards.daily_avg_delivery_time(stored),
        "low_inventory": dashboards.low_inventory(stock),
        "top_product_per_warehouse": dashboards.top_product_per_warehouse(tables.table("masterdata"), stock),
        "delivery_type_share": dashboards.delivery_type_share(tables.table("masterdata")),
        "courier_last_location": dashboards.courier_last_location(tables.table("delivery_all")),
    }
    for name, rows in results.items():
        rows.write.mode("overwrite").saveAsTable(tables.name(f"dashboard_{name}"))
    return {name: tables.table(f"dashboard_{name}") for name in results}


# ---------------------------------------------------------------- daily run

def run_offsets(tables: Tables, read_topic: Callable[[str], DataFrame], run_date: dt.date) -> list[Row]:
    """The messages of a run date, as (topic, partition, first_offset, last_offset), from the ledger of runs.

    A date that has not run yet takes all messages after those of earlier
    runs, and the ledger keeps that choice, so a rerun reads the same ones.
    """
    ledger = tables.table("run_offsets")
    own = ledger.where(F.col("sysrundate") == F.lit(run_date)).drop("sysrundate").collect()
    if own:
        return own
    taken = ledger.groupBy("topic", "partition").agg(F.max("last_offset").alias("last")).collect()
    found = []
    for topic in schemas.TOPICS.values():
        known = [r for r in taken if r.topic == topic]
        new = ~F.col("partition").isin([r.partition for r in known]) if known else F.lit(True)
        for r in known:
            new = new | ((F.col("partition") == r.partition) & (F.col("offset") > r.last))
        found.append(read_topic(topic).where((F.col("topic") == topic) & new).groupBy("topic", "partition").agg(
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")))
    rows = found[0].unionByName(found[1]).collect()
    save_run_offsets(tables, tables.spark.createDataFrame(
        [(*r, run_date) for r in rows], tables.table("run_offsets").schema))
    return rows


def save_run_offsets(tables: Tables, ranges: DataFrame) -> None:
    """Write which messages belong to the run dates of ``ranges``, in place of what the ledger said."""
    tables.replace_run_dates(ranges, "run_offsets")


def land_run(tables: Tables, read_topic: Callable[[str], DataFrame], run_date: dt.date) -> dict[str, int]:
    """Land the messages of one run date in place of those that an earlier run of it landed; returns row counts.

    Each run date is one load. Loads of runs count down from zero, those of streams up.
    """
    load_id, counts = -run_date.toordinal(), {}
    ranges = run_offsets(tables, read_topic, run_date)
    for feed, topic in schemas.TOPICS.items():
        own = F.lit(False)
        for r in ranges:
            if r.topic == topic:
                own = own | ((F.col("partition") == r.partition) & F.col("offset").between(r.first_offset, r.last_offset))
        tables.drop_load(feed, load_id)
        own_messages = read_topic(topic).where((F.col("topic") == topic) & own)
        counts[f"{feed}_landed"], counts[f"{feed}_rejected"] = land_batch(tables, feed, own_messages, load_id)
    return counts


def daily_run(tables: Tables, documents: DataFrame, read_topic: Callable[[str], DataFrame],
              run_date: dt.date) -> dict[str, int]:
    """One day end to end: reset, ingest both topics, classified facts, seeded inventory with the day's demand.

    ``read_topic`` gives the messages of a topic by name, e.g. :func:`parcelflow.sources.topics.read_folder`.

    A run reads only its own messages (:func:`run_offsets`), so a day costs
    the same after a month as after a year. The reset removes only the run date;
    a rerun lands the same messages again, and rows of earlier days stay, also
    when the broker no longer holds their messages. A failing stage raises.
    The day's fact rows are joined and classified in one projection and
    written once (the cycle rules only read columns the join produced).
    """
    reset_run_date(tables, run_date)
    counts = land_run(tables, read_topic, run_date)
    orders, delivery = tables.table("orders_all"), tables.table("delivery_all")
    classified = Observation(f"classified_{run_date}")
    day = facts.build_facts(orders, delivery, run_date).observe(
        classified, F.count_if(F.col("ordercycle_indicator") != "").alias("rows"))
    counts["facts_inserted"] = tables.replace_run_date(day, "masterdata", run_date)
    counts["facts_classified"] = int(classified.get["rows"])
    # Every run starts from the documents' stock, so seeding and the day's demand are one write.
    seeds = inventory.seed_rows(documents)
    counts["inventory_rejected"] = tables.append(seeds.where("NOT accepted"), "inventory_rejects")
    counts["inventory_updated"] = tables.overwrite(inventory.update_stock(seeds.where("accepted"), orders, run_date), "inventory")
    log.info("daily_run %s %s", run_date, counts)
    return counts


def reprocess_rejected(tables: Tables, feed: str) -> DataFrame:
    """Judge a feed's quarantined messages again, ignoring unknown keys, and land those that now pass.

    Recovered messages move from the rejects to the feed table, under the load that
    rejected them; the others stay with their reason. A run that broke off
    between the two steps is finished by the next one without landing a row twice.
    Returns the judged messages.
    """
    schema, rejects = schemas.TABLE_SCHEMAS[feed], f"{feed}_rejects"
    stored = tables.table(rejects).withColumnRenamed("reject_reason", "stored_reason")
    judged = conform_json(stored, "value", schema, QUARANTINE_RULES).withColumn(
        "ignored_keys", F.when(F.col("accepted"), unknown_keys(F.col("value"), schema))).checkpoint()
    recovered = judged.where("accepted")
    loads = {r[0] for r in recovered.select("load_id").distinct().collect()}
    if loads:
        of_loads = F.col("load_id").isin(list(loads))
        landed = tables.table(f"{feed}_feed").where(of_loads)
        tables.append(recovered.join(landed, ["topic", "partition", "offset"], "left_anti"), f"{feed}_feed")
        left = judged.where(~F.col("accepted") & of_loads).withColumn("reject_reason", F.col("stored_reason"))
        tables.replace_run_dates(left, rejects, ("load_id",))
        for load_id in loads - {r[0] for r in left.select("load_id").distinct().collect()}:
            tables.drop_rejects(feed, load_id)
    return judged


def feed_file_date(file_name: Column) -> Column:
    """The real date that names a day file's folder under history/orders/ or history/delivery/, else NULL."""
    return F.regexp_extract(file_name, r"^history/(?:orders|delivery)/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")


def land_runs(tables: Tables, messages: DataFrame, run_dates: list[dt.date]) -> None:
    """Land messages of several run dates (column ``run_date``) at once, in place of what earlier runs of them landed.

    A run resets its date, so a row dated after its own run goes when that date runs too.
    """
    marked = messages.withColumn("load_id", run_load(F.col("run_date")))
    for feed, topic in schemas.TOPICS.items():
        for run_date in run_dates:
            tables.drop_load(feed, -run_date.toordinal())
        conformed = conform_messages(marked.where(F.col("topic") == topic), feed).checkpoint(eager=True)
        removed = F.col("sysrundate").isin(run_dates) & (F.col("sysrundate") > F.col("run_date"))
        tables.replace_run_dates(conformed.where(F.col("accepted") & ~F.coalesce(removed, F.lit(False))), f"{feed}_feed", ("load_id", "sysrundate"))
        tables.replace_run_dates(conformed.where("NOT accepted"), f"{feed}_rejects", ("load_id",))


def run_load(run_date: Column) -> Column:
    """The load that holds what the run of a date landed."""
    return -(F.datediff(run_date, F.expr(FIRST_DAY)) + 1).cast("bigint")


def catch_up_daily_runs(tables: Tables, files: DataFrame, documents: DataFrame, topic_root: str) -> DataFrame:
    """Do what the daily job would do for every run date that has day files, oldest first.

    All dates go through one plan for each step, instead of one job after the other: their
    files are published, landed, and built into facts together. The ledger keeps which messages
    belong to which date, so each date can be run again on its own. The inventory is left with the
    last date's demand. Running the job again publishes the files again and replaces what each
    date landed. Returns row counts by date and stage, which the ``run_counts`` table keeps.
    """
    spark = tables.spark
    dated = files.where(feed_file_date(F.col("file_name")).isNotNull())
    run_dates = [r[0] for r in dated.select(feed_file_date(F.col("file_name"))).distinct().orderBy(1).collect()]
    first = topics.next_offset(spark, topic_root)
    _, skipped = publish_feed_files(dated, topic_root)
    report_skipped_files(tables, skipped)
    published = (spark.read.schema(f"{topics.MESSAGE_SCHEMA}, source_file STRING").parquet(f"{topic_root}/*")
                 .where(F.col("offset") >= first).withColumn("run_date", feed_file_date(F.col("source_file"))))
    ranges = published.groupBy("topic", "partition", F.col("run_date").alias("sysrundate")).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    # A date without messages, such as one with empty files only, gets an empty range.
    without = spark.createDataFrame([(t, 0, 0, -1, d) for d in run_dates for t in schemas.TOPICS.values()],
                                    tables.table("run_offsets").schema)
    save_run_offsets(tables, ranges.unionByName(without))

    for run_date in run_dates:
        reset_run_date(tables, run_date)
    land_runs(tables, published, run_dates)
    own = (F.col("load_id") == run_load(F.col("sysrundate"))) & F.col("sysrundate").isin(run_dates)
    orders, delivery = (tables.table(f"{feed}_feed").where(own) for feed in ("orders", "delivery"))
    tables.replace_run_dates(facts.build_facts(orders, delivery), "masterdata")
    if run_dates:
        seeds = inventory.seed_rows(documents)
        tables.append(seeds.where("NOT accepted"), "inventory_rejects")
        tables.overwrite(inventory.update_stock(seeds.where("accepted"), orders, run_dates[-1]), "inventory")

    load_date = F.date_add(F.expr(FIRST_DAY), (-F.col("load_id") - 1).cast("int"))
    counts = tables.table("masterdata").where(F.col("sysrundate").isin(run_dates)).groupBy("sysrundate").agg(
        F.lit("facts_inserted").alias("stage"), F.count(F.lit(1)).alias("row_count"))
    for feed in schemas.TOPICS:
        for table, stage in ((f"{feed}_feed", f"{feed}_landed"), (f"{feed}_rejects", f"{feed}_rejected")):
            counts = counts.unionByName(tables.table(table).where("load_id < 0").groupBy(load_date.alias("sysrundate")).agg(
                F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("row_count")))
    counts.coalesce(1).write.mode("overwrite").saveAsTable(tables.name("run_counts"))
    return tables.table("run_counts")


# ---------------------------------------------------------------- rolling summaries

def rolling_distinct_customers(tables: Tables, orders: DataFrame) -> DataFrame:
    """Estimated distinct customers of the last 7 and 28 days, for every run date.

    Each run date's sketch is stored once in ``customer_sketches``. Later runs
    read the orders of new run dates only, and earlier estimates stay as they are.
    """
    known = [r[0] for r in tables.table("customer_sketches").select("sysrundate").distinct().collect()]
    new = orders.where(~F.col("sysrundate").isin(known)) if known else orders
    tables.replace_run_dates(customers.customer_sketches(new), "customer_sketches")
    return customers.rolling_customers(tables.table("customer_sketches"))

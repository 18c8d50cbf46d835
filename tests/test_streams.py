"""Topic ingest and running aggregates: stream equals batch, replays add nothing, daily run reruns."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.operators import facts
from parcelflow.plans import jobs, reports, runs
from parcelflow.plans.tables import Tables
from parcelflow.session import fresh_folder
from parcelflow.sources import landed, topics
from parcelflow.streaming import aggregates
from parcelflow.streaming import ingest as ingest_mod
from parcelflow.streaming.ingest import conform_messages, ingest
from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck

FEED_DAY = dt.date(2026, 3, 31)


def folder_reader(spark, root):
    return lambda topic: topics.read_folder(spark, root, topic)


def accepted_batch(spark, folder, feed):
    """The accepted rows of one topic, conformed in a single batch."""
    msgs = landed.feed_messages(spark, folder).where(F.col("topic") == schemas.TOPICS[feed])
    cols = [f.name for f in schemas.TABLE_SCHEMAS[feed].fields]
    return conform_messages(msgs, feed).where("accepted").select("topic", "partition", "offset", *cols)


def accepted_keys(spark, folder):
    return sorted((r.topic, r.partition, r.offset) for feed in ("orders", "delivery")
                  for r in accepted_batch(spark, folder, feed).collect())


def test_bounded_batches(spark, sf001):
    rows = runs.bounded_ingest_per_batch(spark, sf001).collect()
    assert sorted((r.topic, r.partition, r.offset) for r in rows) == accepted_keys(spark, sf001)
    per_batch = {}
    for r in rows:
        per_batch[(r.topic, r.batch_id)] = per_batch.get((r.topic, r.batch_id), 0) + 1
    assert max(per_batch.values()) <= 500
    assert len({b for _, b in per_batch}) > 1


def test_stopped_ingest_leaves_messages_for_the_restart(spark, sf001):
    tables, root = Tables.create(spark), fresh_folder(spark, "topics")
    topics.write_to_folder(landed.feed_messages(spark, sf001), root, 500)
    stream = lambda: topics.read_folder_stream(spark, root, "orders_topic", 1)
    total = accepted_batch(spark, sf001, "orders").count()
    ingest_mod.ingest_until(tables, "orders", stream(), 1)
    assert 0 < tables.table("orders_feed").count() < total
    ingest(tables, "orders", stream())
    assert tables.table("orders_feed").count() == total


def test_running_aggregates_go_on_after_a_restart(spark, sf001):
    tables, root = Tables.create(spark), fresh_folder(spark, "topics")
    messages = landed.feed_messages(spark, sf001)
    stream = lambda: topics.read_folder_stream(spark, root, "orders_topic")
    topics.write_to_folder(messages.where("offset % 2 = 0"), root)
    aggregates.demand_per_product(tables, stream())
    topics.write_to_folder(messages.where("offset % 2 = 1"), root)
    got = rows_of(aggregates.demand_per_product(tables, stream()))
    want = accepted_batch(spark, sf001, "orders").groupBy("sysrundate", "product_id", "inventory_source").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long"))
    assert_same_rows(got, rows_of(want))
    assert tables.table("demand").select("load_id").distinct().count() == 2


def test_published_files_are_ingested(spark, sf001):
    got = runs.publish_and_ingest_files(spark, sf001).collect()
    published = {(r.file_name, r.position): json.loads(r.value) for r in runs.publish_feed_files(spark, sf001).collect()}
    assert {(r.file_name, r.position) for r in got} == set(published) and len(got) == len(published)
    for r in got:
        if r.accepted:
            own = {k.lower(): v for k, v in published[r.file_name, r.position].items()}
            assert (None if own.get("order_id") is None else int(own["order_id"])) == r.order_id
            assert own.get("customer_id") == r.customer_id
        else:
            assert (r.sysrundate, r.order_id, r.customer_id) == (None, None, None)
    assert any(r.accepted for r in got)


def test_second_publish_has_offsets_of_its_own(spark, sf001):
    root, files = fresh_folder(spark, "topics"), landed.source_files(spark, sf001)
    jobs.publish_feed_files(files, root)
    jobs.publish_feed_files(files, root)
    published = spark.read.parquet(root + "/*")
    assert published.select("topic", "partition", "offset").distinct().count() == published.count()


def test_dashboards_read_what_is_stored(spark, sf001):
    rows = runs.dashboards_from_stored_facts(spark, sf001).collect()
    dates = [r.sysrundate for r in rows]
    assert dates == sorted(set(dates)) and dates[0] < dt.date(2026, 2, 1) and dates[-1] == FEED_DAY
    landed_days = {r.sysrundate: r.Total_Orders for r in reports.daily_orders(spark, sf001).collect()}
    assert all(r.Total_Orders == landed_days[r.sysrundate] for r in rows if dt.date(2026, 3, 1) <= r.sysrundate < FEED_DAY)


def test_resume_lands_each_message_once(spark, sf001):
    rows = runs.resume_ingest_after_stop(spark, sf001).collect()
    assert sorted((r.topic, r.partition, r.offset) for r in rows) == accepted_keys(spark, sf001)


def test_crash_inside_a_batch_is_replayed_once(spark, sf001, monkeypatch):
    tables = Tables.create(spark)
    root = fresh_folder(spark, "topics")
    topics.write_to_folder(landed.feed_messages(spark, sf001), root, 500)
    real = ingest_mod.land_batch
    calls = {"n": 0}

    def crash_after_feed_write(tables_, feed, batch, batch_id):
        calls["n"] += 1
        if batch_id == 1 and calls["n"] == 2:
            # Simulated crash: the feed rows of batch 1 are written, the rejects and commit are not.
            conformed = conform_messages(batch, feed)
            cols = [f.name for f in schemas.TABLE_SCHEMAS[feed].fields]
            tables_.write_batch(conformed.where("accepted").select("topic", "partition", "offset", *cols),
                                f"{feed}_feed", batch_id)
            raise RuntimeError("simulated crash")
        real(tables_, feed, batch, batch_id)

    monkeypatch.setattr(ingest_mod, "land_batch", crash_after_feed_write)
    stream = lambda: topics.read_folder_stream(spark, root, "orders_topic", 1)
    with pytest.raises(Exception):
        ingest(tables, "orders", stream())
    monkeypatch.setattr(ingest_mod, "land_batch", real)
    ingest(tables, "orders", stream())
    ingest(tables, "orders", stream())
    got = sorted((r.partition, r.offset) for r in tables.table("orders_feed").collect())
    want = sorted((r.partition, r.offset) for r in accepted_batch(spark, sf001, "orders").collect())
    assert got == want


def test_daily_run_matches_batch_and_reruns(spark, sf001):
    tables = Tables.create(spark)
    root = fresh_folder(spark, "topics")
    topics.write_to_folder(landed.feed_messages(spark, sf001), root)
    catalogue = landed.catalogue(spark, sf001)
    counts = jobs.daily_run(tables, catalogue, folder_reader(spark, root), FEED_DAY)
    cols = [f.name for f in schemas.MASTERDATA.fields]
    first = {t: sorted(map(tuple, tables.table(t).collect()), key=str)
             for t in ("orders_all", "delivery_all", "masterdata", "inventory")}
    orders = accepted_batch(spark, sf001, "orders").drop("topic", "partition", "offset")
    delivery = accepted_batch(spark, sf001, "delivery").drop("topic", "partition", "offset")
    want = rows_of(facts.build_facts(orders, delivery, FEED_DAY).select(*cols))
    assert_same_rows(rows_of(runs.fact_rows(tables, FEED_DAY)), want)
    assert counts["facts_inserted"] == len(want)
    assert counts["inventory_updated"] + counts["inventory_rejected"] == catalogue.count()
    jobs.daily_run(tables, catalogue, folder_reader(spark, root), FEED_DAY)
    second = {t: sorted(map(tuple, tables.table(t).collect()), key=str) for t in first}
    assert first == second
    # An empty feed leaves the run date empty and other dates intact.
    tables.append(landed.order_log(spark, sf001), "orders")
    history = tables.table("orders").where(F.col("sysrundate") != FEED_DAY).count()
    empty_root = fresh_folder(spark, "topics")
    topics.write_to_folder(landed.feed_messages(spark, sf001).limit(0), empty_root)
    jobs.daily_run(tables, catalogue, folder_reader(spark, empty_root), FEED_DAY)
    for t in ("orders_all", "delivery_all", "masterdata"):
        assert tables.table(t).where(F.col("sysrundate") == FEED_DAY).count() == 0
    assert tables.table("orders").where(F.col("sysrundate") != FEED_DAY).count() == history


def test_acceptance_summary(spark, sf001):
    got = rows_of(runs.feed_acceptance_summary(spark, sf001))
    want = []
    for feed, topic in schemas.TOPICS.items():
        outcome = runs.ingest_order_feed if feed == "orders" else runs.ingest_delivery_feed
        df = outcome(spark, sf001).groupBy("sysrundate").agg(
            F.count(F.lit(1)), F.count(F.when(F.col("accepted"), 1)), F.count(F.when(~F.col("accepted"), 1)))
        want += [(topic, *r) for r in df.collect()]
    assert_same_rows(got, want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_daily_orders_equals_batch(spark, request, which):
    sf001 = request.getfixturevalue(which)
    o = accepted_batch(spark, sf001, "orders")
    want = (o.where(F.col("sysrundate").isNotNull()).groupBy("sysrundate")
            .agg(F.count_distinct("order_id"), F.count(F.lit(1)), F.sum("quantity")))
    assert_same_rows(rows_of(runs.stream_daily_orders(spark, sf001)), rows_of(want))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_demand_equals_batch(spark, request, which):
    sf001 = request.getfixturevalue(which)
    o = accepted_batch(spark, sf001, "orders")
    want = o.groupBy("sysrundate", "product_id", "inventory_source").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long"))
    assert_same_rows(rows_of(runs.stream_demand_per_product(spark, sf001)), rows_of(want))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_hourly_equals_batch(spark, request, which):
    sf001 = request.getfixturevalue(which)
    o = accepted_batch(spark, sf001, "orders").where(F.col("order_ts").isNotNull())
    h = F.date_trunc("hour", "order_ts").cast("timestamp_ntz")
    want = o.groupBy(h.alias("s")).agg(F.count_distinct("order_id").alias("n"), F.count(F.lit(1)).alias("r")) \
        .select("s", (F.col("s") + F.expr("INTERVAL 1 HOUR")).alias("e"), "n", "r")
    assert_same_rows(rows_of(runs.stream_hourly_orders(spark, sf001)), rows_of(want))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_courier_last_location_equals_batch(spark, request, which):
    sf001 = request.getfixturevalue(which)
    from parcelflow.functions.columns import plain_decimal
    d = accepted_batch(spark, sf001, "delivery")
    last = d.groupBy("courier_id").agg(F.max(F.struct("gps_ts", "order_id", "lat", "lon")).alias("m"))
    want = rows_of(last.select("courier_id", "m.gps_ts", plain_decimal("m.lat"), plain_decimal("m.lon")))
    assert_same_rows(rows_of(runs.stream_courier_last_location(spark, sf001)), want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_dedup_matches_sql(spark, request, which):
    sf001 = request.getfixturevalue(which)
    sql = """
    SELECT topic, partition, "offset", value, copies FROM (
      SELECT *, row_number() OVER (PARTITION BY topic, value ORDER BY msg_ts, partition, "offset") rn,
             COUNT(*) OVER (PARTITION BY topic, value) copies
      FROM feed_messages WHERE value IS NOT NULL) WHERE rn = 1"""
    assert_same_rows(rows_of(runs.stream_dedup_messages(spark, sf001)), duck(sf001).execute(sql).fetchall())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_join_equals_batch(spark, request, which):
    sf001 = request.getfixturevalue(which)
    o = accepted_batch(spark, sf001, "orders").drop("topic", "partition", "offset")
    d = accepted_batch(spark, sf001, "delivery").drop("topic", "partition", "offset")
    want = rows_of(facts.join_orders_deliveries(o, d))
    assert_same_rows(rows_of(runs.stream_order_delivery_join(spark, sf001)), want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_stock_alerts_equals_batch(spark, request, which):
    sf001 = request.getfixturevalue(which)
    o = accepted_batch(spark, sf001, "orders").where(
        (F.col("sysrundate") == FEED_DAY) & F.col("product_id").isNotNull() & F.col("inventory_source").isNotNull())
    demand = o.groupBy("product_id", F.col("inventory_source").alias("warehouse_id")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("demand"))
    stock = landed.stock_snapshot(spark, sf001).where(
        "product_id IS NOT NULL AND warehouse_id IS NOT NULL AND stock_level IS NOT NULL")
    want = (stock.join(demand, ["product_id", "warehouse_id"])
            .select("product_id", "warehouse_id", "stock_level", "demand",
                    (F.col("stock_level") - F.col("demand")).alias("remaining"))
            .where("demand > 0 AND remaining < 30"))
    assert_same_rows(rows_of(runs.stream_stock_alerts(spark, sf001)), rows_of(want))


def test_stream_courier_sessions_equals_batch(spark, sf001):
    from parcelflow.operators.reports import courier_gps_sessions
    d = accepted_batch(spark, sf001, "delivery")
    want = rows_of(courier_gps_sessions(d))
    assert_same_rows(rows_of(runs.stream_courier_sessions(spark, sf001)), want)


def made_up_messages(spark, orders=6):
    """Orders and deliveries invented for the test, one order in each pair of messages."""
    rows = []
    for i in range(orders):
        own = {"sysrundate": "2026-03-31", "order_id": i, "customer_id": f"C{i}"}
        rows += [("orders_topic", 0, i, dt.datetime(2026, 3, 31), json.dumps(own | {"quantity": 1})),
                 ("delivery_topic", 0, i, dt.datetime(2026, 3, 31), json.dumps(own | {"courier_id": "K"}))]
    return spark.createDataFrame(rows, topics.MESSAGE_SCHEMA).coalesce(1)


@pytest.fixture
def made_up_folder(spark):
    folder = fresh_folder(spark, "landed")
    made_up_messages(spark).write.parquet(f"{folder}/feed_messages.parquet")
    return folder


@pytest.fixture
def conformed(monkeypatch):
    """Feeds whose messages the ingest planned to conform, one entry for each plan."""
    feeds = []
    monkeypatch.setattr(ingest_mod, "conform_messages", lambda df, feed: feeds.append(feed) or conform_messages(df, feed))
    return feeds


def test_bounded_ingest_plans_each_topic_once(spark, made_up_folder, conformed, monkeypatch):
    monkeypatch.setattr(runs, "MESSAGES_PER_BATCH", 2)
    rows = runs.bounded_ingest_per_batch(spark, made_up_folder).collect()
    assert len(rows) == 12 and len({(r.topic, r.batch_id) for r in rows}) == 6
    assert sorted(conformed) == ["delivery", "orders"]


def test_resumed_ingest_plans_each_topic_once_a_run(spark, made_up_folder, conformed, monkeypatch):
    monkeypatch.setattr(runs, "MESSAGES_PER_BATCH", 1)
    rows = runs.resume_ingest_after_stop(spark, made_up_folder).collect()
    assert sorted((r.topic, r.offset) for r in rows) == [(t, i) for t in ("delivery_topic", "orders_topic") for i in range(6)]
    assert sorted(conformed) == ["delivery"] * 3 + ["orders"] * 3


def test_filter_on_accepted_messages_parses_each_once(made_up_folder, spark):
    rows = accepted_batch(spark, made_up_folder, "orders")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_each_value_of_a_message_is_converted_once(made_up_folder, spark):
    rows = accepted_batch(spark, made_up_folder, "orders")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as decimal(38,0)") == 3  # order_id, quantity, price


def test_keys_of_a_message_are_put_in_lower_case_once(made_up_folder, spark):
    rows = accepted_batch(spark, made_up_folder, "orders")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count(" transform(") == 1


@pytest.fixture(scope="module")
def busy_folder(spark):
    """A feed of 4,100 made-up messages for each topic, and no stock."""
    folder = fresh_folder(spark, "landed")
    made_up_messages(spark, 4100).write.parquet(f"{folder}/feed_messages.parquet")
    spark.createDataFrame([], schemas.INVENTORY).write.parquet(f"{folder}/stock_snapshot.parquet")
    return folder


@pytest.mark.parametrize("name", [
    "stream_courier_last_location",
    "stream_hourly_orders",
    "stream_courier_sessions",
    "stream_dedup_messages",
    "stream_daily_orders",
    "stream_order_delivery_join",
    "stream_stock_alerts",
    "stream_demand_per_product",
])
def test_running_aggregates_take_a_busy_feed_in_one_batch(spark, busy_folder, monkeypatch, name):
    loads, write = set(), Tables.write_batch
    monkeypatch.setattr(Tables, "write_batch", lambda self, df, table, load: loads.add(load) or write(self, df, table, load))
    getattr(runs, name)(spark, busy_folder)
    assert loads == {0}


@pytest.mark.parametrize("name", ["stream_demand_per_product", "stream_dedup_messages", "stream_stock_alerts", "stream_hourly_orders", "stream_order_delivery_join"])
def test_running_aggregates_take_a_backlog_of_many_files_in_one_batch(spark, busy_folder, monkeypatch, name):
    monkeypatch.setattr(runs, "MESSAGES_PER_FILE", 200)
    test_running_aggregates_take_a_busy_feed_in_one_batch(spark, busy_folder, monkeypatch, name)


@pytest.mark.parametrize("name", ["daily_orders", "demand_per_product", "dedup_messages", "stock_alerts", "hourly_orders", "order_delivery_join"])
def test_state_is_kept_in_as_many_stores_as_the_cores_need(spark, made_up_folder, monkeypatch, name):
    """Every micro-batch commits each store, so their number must not follow the session's shuffles."""
    made, create = [], Tables.create
    monkeypatch.setattr(runs.Tables, "create", lambda session: made.append(create(session)) or made[-1])
    spark.createDataFrame([], schemas.INVENTORY).write.parquet(f"{made_up_folder}/stock_snapshot.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        getattr(runs, f"stream_{name}")(spark, made_up_folder)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = [len([p for p in state.iterdir() if p.name.isdigit()]) for state in Path(made[0].location).glob("*/_position/state/*")]
    assert stores and max(stores) == aggregates.STORES_PER_CORE * spark.sparkContext.defaultParallelism


def test_stream_join_commits_four_stores_for_each_core(spark, made_up_folder, monkeypatch):
    made, create = [], Tables.create
    monkeypatch.setattr(runs.Tables, "create", lambda session: made.append(create(session)) or made[-1])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        runs.stream_order_delivery_join(spark, made_up_folder)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in Path(made[0].location).glob("*/_position/state/*/*") if p.name.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism
    assert all(len([s for s in p.iterdir() if s.is_dir() and s.name != "_metadata"]) == 4 for p in parts)


def test_stock_alerts_send_a_small_demand_to_many_stock_rows(spark, made_up_folder):
    """The stock, too large to be sent, is made up for the test."""
    root = fresh_folder(spark, "topics")
    topics.write_to_folder(landed.feed_messages(spark, made_up_folder), root)
    stock = spark.range(1_000_000).selectExpr("concat('P', id) AS product_id", "'WH1' AS warehouse_id", "40 AS stock_level")
    rows = aggregates.stock_alerts(Tables.create(spark), topics.read_folder_stream(spark, root, "orders_topic"), stock, FEED_DAY)
    assert "BroadcastHashJoin" in rows._jdf.queryExecution().executedPlan().toString()

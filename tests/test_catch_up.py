"""Catching up on missed days: each day's facts from its own files, reruns, and what a run reads."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.plans import jobs
from parcelflow.plans.tables import Tables
from parcelflow.session import fresh_folder
from parcelflow.sources import topics

DAYS = [dt.date(2026, 2, 1), dt.date(2026, 2, 2), dt.date(2026, 2, 3)]
CATALOGUE = "doc_id string, product_id string, warehouse_id string, product_name string, product_category string, stock_level double"


def record(day, order_id: int, feed: str) -> dict:
    """An invented order or delivery record."""
    own = {"quantity": 2, "price": 3, "product_id": "P1", "inventory_source": "WH1", "sameday_order_status": "Complete"}
    other = {"courier_id": "C1", "sameday_delivery_status": "Delivered"}
    return {"sysrundate": str(day), "order_id": order_id, "customer_id": "U1"} | (own if feed == "orders" else other)


def made_files(spark):
    rows = []
    for n, day in enumerate(DAYS):
        for feed in ("orders", "delivery"):
            # Besides its own records, each file holds one of every other day, which must not become a fact.
            records = [record(day, 10 * n + i, feed) for i in range(n + 1)] + [record(d, 900 + n, feed) for d in DAYS if d != day]
            rows.append((f"history/{feed}/{day}/{feed}.json", json.dumps(records, indent=1)))
    rows += [("history/orders/2026-02-30/no_such_day.json", json.dumps([record(DAYS[0], 77, "orders")])),
             ("history/orders/2026-02-04/empty.json", "[]"), (f"history/orders/{DAYS[1]}/broken.json", '[{"order_id": 1}] x'),
             ("history/masterdata/2026-02-01/facts.json", "[]")]
    return spark.createDataFrame(rows, "file_name string, body string")


def stored(tables: Tables) -> dict:
    return {t: sorted(map(str, tables.table(t).collect())) for t in ("masterdata", "orders_all", "delivery_all", "inventory")}


def test_catch_up(spark):
    tables, root = Tables.create(spark), fresh_folder(spark, "topics")
    catalogue = spark.createDataFrame([("d1", "P1", "WH1", "Pen", "Office", 10.0)], CATALOGUE)
    counts = {(r.sysrundate, r.stage): r.row_count for r in jobs.catch_up_daily_runs(tables, made_files(spark), catalogue, root).collect()}
    got = {(r.sysrundate, r.order_id) for r in tables.table("masterdata").collect()}
    assert got == {(day, 10 * n + i) for n, day in enumerate(DAYS) for i in range(n + 1)}
    assert [counts.get((day, "orders_landed")) for day in [*DAYS, dt.date(2026, 2, 4)]] == [1, 3, 5, None]  # later dates were reset
    assert tables.table("inventory").first().remain_inventory == 10  # the last day had no orders
    assert [r.file_name.split("/")[-1] for r in tables.table("file_rejects").collect()] == ["broken.json"]
    before = stored(tables)
    # The ledger lets every date run again on its own; one after the other they end in the same tables.
    for day in [*DAYS, dt.date(2026, 2, 4)]:
        jobs.daily_run(tables, catalogue, lambda topic: topics.read_folder(spark, root, topic), day)
        if day == DAYS[2]:
            assert tables.table("inventory").first().remain_inventory == 10 - 2 * 3
    assert stored(tables) == before
    jobs.catch_up_daily_runs(tables, made_files(spark), catalogue, root)
    assert stored(tables) == before


def test_a_run_reads_only_its_own_messages(spark):
    tables, root = Tables.create(spark), fresh_folder(spark, "topics")
    catalogue, reader = spark.createDataFrame([], CATALOGUE), lambda topic: topics.read_folder(spark, root, topic)
    for n, day in enumerate(DAYS):
        rows = [(topic, p, 100 * n + i, json.dumps(record(day, i, feed))) for feed, topic in schemas.TOPICS.items() for p in range(n + 1) for i in range(4)]
        messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string")
        topics.write_to_folder(messages.withColumn("msg_ts", F.lit(None).cast("timestamp_ntz")), root)
        assert jobs.daily_run(tables, catalogue, reader, day)["orders_landed"] == 4 * (n + 1)
        assert {(r.partition, r.first_offset, r.last_offset) for r in jobs.run_offsets(tables, reader, day)} == {
            (p, 100 * n, 100 * n + 3) for p in range(n + 1)}
    assert jobs.daily_run(tables, catalogue, reader, DAYS[1])["orders_landed"] == 8


def test_only_strict_json_arrays_are_published(spark):
    # Made-up file bodies; all but the first two are not JSON arrays.
    bodies = ['[{"order_id": null}, 1, "a"]', " [] ", '[{"order_id":1}] x', "[1] [2]", "[{'a':1}]", '[{"order_id":NaN}]', '{"a": [1]}', "", '"[1]"']
    files = spark.createDataFrame([(f"history/orders/2026-02-01/{i}.json", b) for i, b in enumerate(bodies)], "file_name string, body string")
    messages, skipped = jobs.feed_file_elements(files)
    assert {(r.position, r.value) for r in messages.collect()} == {(0, '{"order_id":null}'), (1, "1"), (2, '"a"')}
    assert sorted(r.file_name[-6] for r in skipped.collect()) == list("2345678")


def test_strings_that_hold_json_are_no_records(spark):
    # Made-up file bodies.
    bodies = {'["{\\"order_id\\": 1}"]': "invalid", '{"orders": "[{\\"order_id\\": 1}]"}': "invalid", '{"orders": [{"order_id": 1}]}': "loaded",
              '[{"order_id": 1}, null]': "invalid", '{"a": [], "b": []}': "invalid", '{"a": []}': "empty", '[{"order_id": "x"}]': "failed"}
    files = spark.createDataFrame([(f"history/orders/{i}.json", b) for i, b in enumerate(bodies)], "file_name string, body string")
    got = {r.file_name: r.outcome for r in jobs.backfill_tables(Tables.create(spark), files).collect()}
    assert list(bodies.values()) == [got[f"history/orders/{i}.json"] for i in range(len(bodies))]

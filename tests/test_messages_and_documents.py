"""Merged documents, recovered and traced messages, zones with warehouses, and retention."""

from __future__ import annotations

import json
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelflow.operators import catalogue, zones
from parcelflow.plans import jobs, reports, runs
from parcelflow.plans.tables import Tables
from parcelflow.sources import landed
from parcelflow.streaming.ingest import land_batch

BOTH = pytest.mark.parametrize("which", ["sf001", "odd"])


def test_merge_takes_nulls_and_the_last_line(spark):
    documents = spark.createDataFrame(
        [("1", "P", "W", "old", "c", 1.0, ["t"]), ("2", "P", "W", None, None, float("nan"), None), ("3", None, "W", "x", "c", 2.0, None)],
        "doc_id string, product_id string, warehouse_id string, product_name string, product_category string, stock_level double, tags array<string>")
    export = spark.createDataFrame(
        [(9, "P", "W", None, None, None), (10, "P", "V", "new", "c", 5), (2, "P", "W", "early", "c", 7), (3, None, "W", "y", "c", 1)],
        "line_number int, product_id string, warehouse_id string, product_name string, product_category string, stock_level bigint")
    got = {r.doc_id: (r.product_name, r.stock_level, r.tags, r.change) for r in catalogue.merge_export(documents, export).collect()}
    assert got == {"1": (None, None, ["t"], "updated"), "2": (None, None, None, "updated"), "3": ("x", 2.0, None, "kept"),
                   None: ("new", 5.0, None, "inserted")}


# Made-up order messages: what is wrong with each, and whether ignoring unknown keys mends it.
MESSAGES = [
    ({"order_id": 1, "customer_id": "a"}, None),
    ({"order_id": 2, "Note": "x", "note": "y", "b": None}, ["Note", "b", "note"]),
    ({"order_id": "two", "note": "x"}, []),
    ({"ORDER_ID": 3, "zeta": {"order_id": 4}}, ["zeta"]),
    ({"order_id": 5, "Order_ID": 6, "note": 1}, []),
    ({"order_id": "x"}, []),
    ([1], []),
]


def test_recovered_messages_land_once(spark):
    tables = Tables.create(spark)
    rows = [("orders_topic", 0, i, None, json.dumps(value)) for i, (value, _) in enumerate(MESSAGES)]
    messages = spark.createDataFrame([*rows, ("orders_topic", 0, 90, None, "{"), ("orders_topic", 0, 91, None, None)],
                                     "topic string, partition int, offset bigint, msg_ts timestamp_ntz, value string")
    land_batch(tables, "orders", messages.where("offset <> 3"), 4)
    land_batch(tables, "orders", messages.where("offset = 3"), 5)  # a load that recovers whole
    reasons = {r.offset: r.reject_reason for r in tables.table("orders_rejects").collect()}
    got = {r.offset: r.ignored_keys if r.accepted else [] for r in jobs.reprocess_rejected(tables, "orders").collect()}
    assert got == {i: keys for i, (_, keys) in enumerate(MESSAGES) if keys is not None} | {90: [], 91: []}
    for _ in range(2):
        landed_rows = {r.offset: r.order_id for r in tables.table("orders_feed").collect()}
        assert landed_rows == {0: 1, 1: 2, 3: 3} and tables.table("orders_feed").count() == 3
        assert {r.offset: r.reject_reason for r in tables.table("orders_rejects").collect()} == {
            k: v for k, v in reasons.items() if k not in (1, 3)}
        assert not jobs.reprocess_rejected(tables, "orders").where("accepted").count()


@BOTH
def test_every_rejected_message_is_judged_again(spark, request, which):
    folder = request.getfixturevalue(which)
    got = runs.reprocess_rejected_messages(spark, folder).collect()
    rejected = Counter({"orders_topic": runs.ingest_order_feed(spark, folder).where("not accepted").count(),
                        "delivery_topic": runs.ingest_delivery_feed(spark, folder).where("not accepted").count()})
    assert Counter(r.topic for r in got) == +rejected
    assert all(bool(r.ignored_keys) == r.recovered and (r.recovered or r.order_id is None) for r in got)


@BOTH
def test_traced_orders_add_up_to_the_daily_facts(spark, request, which):
    folder = request.getfixturevalue(which)
    orders = {(r.partition, r.offset): r for r in runs.ingest_order_feed(spark, folder).collect()}
    made = Counter((r.order_id, r.customer_id, r.ordercycle_indicator) for r in runs.daily_run(spark, folder).collect())
    traced = reports.trace_orders_to_facts(spark, folder).collect()
    assert len(traced) == len(orders)
    assert sum(r.fact_rows for r in traced) == sum(made.values())
    labels = {}
    for order, customer, label in made:
        labels.setdefault((order, customer), set()).add(label)
    seen = {}
    for r in traced:
        order = orders[r.partition, r.offset]
        if not order.accepted:
            want = "rejected"
        elif order.sysrundate != runs.FEED_RUN_DATE:
            want = "other date"
        else:
            want = "fact" if (order.order_id, order.customer_id) in labels else "no delivery"
        assert (r.outcome, r.order_id) == (want, order.order_id)
        assert (want == "fact") == (r.fact_rows > 0) == bool(r.labels) and r.labels == sorted(r.labels)
        if want == "fact":
            seen.setdefault((order.order_id, order.customer_id), set()).update(r.labels)
    assert seen == labels


@BOTH
def test_zones_and_their_warehouses(spark, request, which):
    folder = request.getfixturevalue(which)
    got = sorted(reports.delivery_zone_warehouses(spark, folder).collect(), key=lambda r: r.zone)
    rows = zones.delivery_positions(landed.delivery_log(spark, folder)).where("abs(latitude) <= 90 and abs(longitude) <= 180").collect()
    points = np.array([(r.latitude, r.longitude) for r in rows])
    centres = np.array([(r.centre_lat, r.centre_lon) for r in got])
    assert len(got) == min(8, len(np.unique(points, axis=0))) and centres.tolist() == sorted(centres.tolist())
    gaps = ((points[:, None] - centres) ** 2).sum(-1)
    own = gaps.argmin(1)
    assert sum(r.deliveries for r in got) == len(points)
    for i in range(len(got)):
        assert np.abs(points[own == i].mean(0) - centres[i]).max() < 0.01
    best = min(lloyd(points, len(got), np.random.default_rng(seed)) for seed in range(20))
    assert gaps.min(1).sum() <= 1.25 * best + 1e-9
    stands = [r for r in landed.read_table(spark, folder, "warehouses").collect()
              if r.warehouse_id is not None and r.lat is not None and r.lon is not None and abs(r.lat) <= 90 and abs(r.lon) <= 180]
    for r in got:
        km, name = min((km_between((r.centre_lat, r.centre_lon), (w.lat, w.lon)), w.warehouse_id) for w in stands)
        assert r.warehouse_id == name and math.isclose(r.distance_km, km, rel_tol=1e-9, abs_tol=1e-9)


def lloyd(points: np.ndarray, k: int, rng: np.random.Generator) -> float:
    """Squared distances left by plain k-means from random starts."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(50):
        own = ((points[:, None] - centres) ** 2).sum(-1).argmin(1)
        centres = np.array([points[own == i].mean(0) if (own == i).any() else centres[i] for i in range(k)])
    return ((points[:, None] - centres) ** 2).sum(-1).min(1).sum()


def km_between(a, b) -> float:
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_few_positions_and_no_warehouses(spark):
    drops = spark.createDataFrame([("1", "2"), ("1", "2"), ("0.5", "3"), ("x", "1"), ("95", "1")], "lat string, lon string").select(
        "*", F.lit(None).cast("date").alias("sysrundate"), F.lit(1).alias("order_id"), F.lit("c").alias("courier_id"))
    none = spark.createDataFrame([("W", None, 1.0)], "warehouse_id string, lat double, lon double")
    assert sorted(map(tuple, zones.zone_warehouses(drops, none).collect())) == [(1, 0.5, 3.0, 1, None, None), (2, 1.0, 2.0, 2, None, None)]
    assert zones.zone_warehouses(drops.limit(0), none).collect() == []

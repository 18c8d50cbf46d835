"""Table-writing jobs: reference SQL where it exists, brute force and invariants elsewhere."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.operators import facts
from parcelflow.plans import jobs, runs
from parcelflow.plans.tables import Tables
from parcelflow.sources import landed
from tests import brute
from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck

D = dt.date(2026, 3, 30)

SQL_CASES = {
    "build_daily_facts": facts.BUILD_DAILY_FACTS_SQL,
    "classify_order_cycle": facts.CLASSIFY_ORDER_CYCLE_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    got = rows_of(getattr(runs, name)(spark, folder))
    assert_same_rows(got, duck(folder).execute(SQL_CASES[name]).fetchall())


def test_low_inventory_after_update_is_sorted(spark, sf001):
    values = [r.remain_inventory for r in runs.low_inventory_after_update(spark, sf001).collect()]
    assert values == sorted(values)


def test_cycle_decision_table(spark):
    day = dt.date(2026, 3, 10)
    order_days = {"earlier": dt.datetime(2026, 3, 9, 10), "same": dt.datetime(2026, 3, 10, 10),
                  "later": dt.datetime(2026, 3, 11, 10), "null": None}
    rows = []
    for (name, ts), os_, ds in itertools.product(
            order_days.items(), ["Processing", "Shipped", "Complete", "Cancelled", None],
            ["Delivered", "Cancelled", "In Transit", None]):
        rows.append((day, 1, "1", "2", "P1", "WH1", 1, 10, "U1", "C1", ts, ts, ts, os_, ds, "", "", ""))
    df = spark.createDataFrame(rows, schemas.MASTERDATA)
    labels = [r.ordercycle_indicator for r in facts.classify(df, day).collect()]
    assert len(labels) == 80
    assert labels.count(schemas.CYCLE_END) == 1
    assert labels.count(schemas.CYCLE_CANCELLED) == 1
    assert labels.count(schemas.CYCLE_SAME_DAY) == 1
    assert labels.count(schemas.CYCLE_START) == 8
    assert labels.count("") == 69
    end = [r for r in facts.classify(df, day).collect() if r.ordercycle_indicator == schemas.CYCLE_END][0]
    assert (end.final_order_status, end.final_delivery_status) == ("Complete", "Complete")
    # Another run date's row and a lower-case status stay as they are.
    other = spark.createDataFrame([(day, 1, None, None, "P1", "WH1", 1, 1, "U1", "C1",
                                    order_days["same"], None, None, "complete", "Delivered", "x", "y", "z")],
                                  schemas.MASTERDATA)
    kept = facts.classify(other, day).collect()[0]
    assert (kept.final_order_status, kept.ordercycle_indicator) == ("x", "z")
    assert facts.classify(df, dt.date(2026, 3, 11)).where("ordercycle_indicator <> ''").count() == 0


def test_classify_leaves_other_dates(spark, sf001):
    tables = Tables.create(spark)
    orders, delivery = landed.order_log(spark, sf001), landed.delivery_log(spark, sf001)
    other = dt.date(2026, 3, 29)
    jobs.build_daily_facts(tables, orders, delivery, other)
    jobs.build_daily_facts(tables, orders, delivery, D)
    before = sorted(map(tuple, tables.table("masterdata").where(F.col("sysrundate") == other).collect()), key=str)
    jobs.classify_order_cycle(tables, D)
    after = sorted(map(tuple, tables.table("masterdata").where(F.col("sysrundate") == other).collect()), key=str)
    assert before == after
    assert tables.table("masterdata").where((F.col("sysrundate") == D)
                                            & (F.col("ordercycle_indicator") != "")).count() > 0
    # Replacing a date with no rows empties it.
    jobs.build_daily_facts(tables, orders.limit(0), delivery, D)
    assert tables.table("masterdata").where(F.col("sysrundate") == D).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("feed", ["orders", "delivery"])
def test_ingest_matches_brute_force(spark, request, which, feed):
    folder = request.getfixturevalue(which)
    name = "ingest_order_feed" if feed == "orders" else "ingest_delivery_feed"
    got = {(r.partition, r.offset): r for r in getattr(runs, name)(spark, folder).collect()}
    schema = schemas.TABLE_SCHEMAS[feed]
    messages = duck(folder).execute(
        "SELECT partition, \"offset\", value FROM feed_messages WHERE topic = ?",
        [schemas.TOPICS[feed]]).fetchall()
    assert len(got) == len(messages)
    for partition, offset, value in messages:
        ok, values = brute.conform(value, schema)
        row = got[(partition, offset)]
        assert row.accepted == ok, (value, row.reject_reason)
        assert (row.reject_reason is None) == ok
        data = tuple(row[f.name] for f in schema.fields)
        assert data == (values if ok else (None,) * len(schema.fields)), value


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backfill_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    tables = Tables.create(spark)
    files = landed.source_files(spark, folder)
    report = {r.file_name: r for r in jobs.backfill_tables(tables, files).collect()}
    expected, loaded = {}, {t: [] for t in schemas.TABLE_SCHEMAS}
    for name, body in duck(folder).execute("SELECT file_name, body FROM source_files").fetchall():
        judged = brute.backfill_file(name, body)
        if judged is None:
            continue
        target, outcome, rows = judged
        expected[name] = (target, outcome, len(rows))
        loaded[target] += rows
    assert {k: (r.target_table, r.outcome, r.rows_loaded) for k, r in report.items()} == expected
    for target, rows in loaded.items():
        cols = [f.name for f in schemas.TABLE_SCHEMAS[target].fields]
        assert_same_rows(rows_of(tables.table(target).select(*cols)), rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_catalogue_csv_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    body = duck(folder).execute(
        "SELECT body FROM source_files WHERE file_name = 'catalogue/catalogue_export.csv'").fetchone()[0]
    assert_same_rows(rows_of(runs.load_catalogue_csv(spark, folder)), brute.catalogue_csv_rows(body))


def test_migrated_facts_are_compared_with_the_rules(spark):
    """The fact dump is made up for the test."""
    import json
    record = {"sysrundate": "2026-01-05", "order_id": 1, "order_ts": "2026-01-05 10:00:00",
              "sameday_order_status": "Complete", "sameday_delivery_status": "Delivered",
              "final_order_status": "Complete", "final_delivery_status": "Delivered",
              "ordercycle_indicator": "Same Day Delivery Complete"}
    dump = [record, record, record | {"final_order_status": None}, record | {"ordercycle_indicator": ""},
            record | {"sysrundate": None, "final_order_status": "", "final_delivery_status": None, "ordercycle_indicator": None}]
    files = spark.createDataFrame([("history/masterdata/a.json", json.dumps({"masterdata": dump}))], "file_name string, body string")
    tables, day, same = Tables.create(spark), dt.date(2026, 1, 5), "Same Day Delivery Complete"
    got = {tuple(r) for r in jobs.check_migrated_facts(tables, files).collect()}
    assert got == {(day, same, same, 3, 1), (day, "", same, 1, 1), (None, "", "", 1, 0)}
    assert tables.table("facts_review").count() == 2


def test_publish_matches_files(spark, sf001):
    import json
    got = {(r.file_name, r.position): (r.topic, json.loads(r.value))
           for r in runs.publish_feed_files(spark, sf001).collect()}
    want = {}
    for name, body in duck(sf001).execute("SELECT file_name, body FROM source_files").fetchall():
        topic = ("orders_topic" if name.startswith("history/orders/") else
                 "delivery_topic" if name.startswith("history/delivery/") else None)
        if topic is None:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, list):
            for i, element in enumerate(doc):
                want[(name, i)] = (topic, element)
    assert got == want


def test_reset_run_date_counts(spark, sf001):
    rows = {r.table_name: r for r in runs.reset_run_date(spark, sf001).collect()}
    con = duck(sf001)
    n = lambda sql: con.execute(sql).fetchone()[0]
    assert rows["orders"].rows_removed == n("SELECT COUNT(*) FROM order_log WHERE sysrundate = DATE '2026-03-30'")
    assert rows["orders"].rows_kept == n("SELECT COUNT(*) FROM order_log WHERE sysrundate IS DISTINCT FROM DATE '2026-03-30'")
    assert rows["delivery"].rows_removed == n("SELECT COUNT(*) FROM delivery_log WHERE sysrundate = DATE '2026-03-30'")
    assert rows["masterdata"].rows_removed == n(f"SELECT COUNT(*) FROM ({facts.FACTS_SQL}) WHERE sysrundate = DATE '2026-03-30'")
    assert rows["inventory"].rows_kept == 0
    assert rows["inventory"].rows_removed == n("SELECT COUNT(*) FROM stock_snapshot")


def test_reset_twice_removes_nothing_more(spark, sf001):
    tables = Tables.create(spark)
    tables.append(landed.order_log(spark, sf001), "orders")
    jobs.reset_run_date(tables, D)
    kept = tables.table("orders").count()
    jobs.reset_run_date(tables, D)
    assert tables.table("orders").count() == kept
    jobs.reset_run_date(tables, dt.date(1999, 1, 1))
    assert tables.table("orders").count() == kept


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_orders_with_history_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    orders_by_day = {}
    for name, body in con.execute("SELECT file_name, body FROM source_files").fetchall():
        judged = brute.backfill_file(name, body)
        if judged and judged[0] == "masterdata" and judged[1] == "loaded":
            for row in judged[2]:
                if row[0] is not None:
                    orders_by_day.setdefault(row[0], set())
                    if row[1] is not None:
                        orders_by_day[row[0]].add(row[1])
    for day, order_id in con.execute(f"SELECT sysrundate, order_id FROM ({facts.FACTS_SQL})").fetchall():
        orders_by_day.setdefault(day, set())
        if order_id is not None:
            orders_by_day[day].add(order_id)
    got = [(r.sysrundate, r.Total_Orders) for r in runs.daily_orders_with_history(spark, folder).collect()]
    assert got == sorted((d, len(o)) for d, o in orders_by_day.items())


def test_all_dates_written_and_replaced_per_date(spark, sf001):
    got = rows_of(runs.build_facts_all_dates(spark, sf001))
    assert_same_rows(got, duck(sf001).execute(facts.FACTS_SQL).fetchall())
    tables = Tables.create(spark)
    orders, delivery = landed.order_log(spark, sf001), landed.delivery_log(spark, sf001)
    jobs.build_all_facts(tables, orders, delivery)
    total = tables.table("masterdata").count()
    # Rewriting only one date replaces that date and leaves the others.
    jobs.build_all_facts(tables, orders.where(F.col("sysrundate") == D), delivery)
    assert tables.table("masterdata").count() == total

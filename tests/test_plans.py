"""Physical plans: partition pruning, files per date, pushdown, no Python in the plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import facts
from parcelflow.plans import jobs
from parcelflow.plans import reports as r
from parcelflow.plans.tables import Tables
from parcelflow.sources import landed

D = dt.date(2026, 3, 30)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def filled(spark, sf001):
    tables = Tables.create(spark)
    orders, delivery = landed.order_log(spark, sf001), landed.delivery_log(spark, sf001)
    tables.append(orders, "orders")
    tables.append(delivery, "delivery")
    jobs.build_all_facts(tables, orders, delivery)
    return tables


def test_a_run_date_is_written_as_few_files(filled):
    for table in ("orders", "masterdata"):
        rows = filled.table(table)
        assert len(rows.inputFiles()) == rows.select("sysrundate").distinct().count()


def test_run_date_filter_prunes_partitions(spark, filled):
    day = filled.table("masterdata").where(F.col("sysrundate") == F.lit(D))
    plan = plan_of(day)
    assert "PartitionFilters: [isnotnull(sysrundate" in plan and "= 2026-03-30" in plan


REPORTS = ["daily_orders", "daily_avg_cart_value", "top_product_per_warehouse", "delivery_type_share",
           "courier_last_location", "stockout_days", "data_quality_profile", "product_pair_counts",
           "courier_gps_sessions", "category_daily_quantity", "order_lifecycle"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plans(spark, sf001, name):
    plan = plan_of(getattr(r, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_best_seller_reads_orders_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(r.top_product_per_warehouse(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("order_log.parquet") == 1


def test_scans_are_pruned(spark, sf001):
    plan = plan_of(r.courier_last_location(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,lat:string,lon:string,courier_id:string,gps_ts:timestamp_ntz>" in plan
    plan = plan_of(r.daily_orders(spark, sf001))
    assert "PushedFilters: [IsNotNull(sysrundate), IsNotNull(order_id), IsNotNull(customer_id)]" in plan


def test_baskets_and_top_products_read_order_columns_once(spark, sf001):
    assert plan_of(r.courier_gps_sessions(spark, sf001)).count("Location:") == 1
    assert "Window" not in plan_of(r.approx_top_products(spark, sf001))


def test_backfill_sends_file_outcomes_to_the_records(spark):
    """The records of a file need not meet in one task to learn whether the file loads."""
    files = spark.createDataFrame([
        # Made-up dumps: repeated records and nulls load, a broken file does not.
        ("history/orders/2026-02-01/a.json", '[{"order_id": 1}, {"order_id": 1}, {"order_id": null}]'),
        ("history/orders/2026-02-01/b.json", '[{"order_id": 2}, {"order'),
        ("history/orders/2026-02-02/c.json", None), (None, '[{"order_id": 3}]')], "file_name string, body string")
    tables = Tables.create(spark)
    outcomes = jobs.backfill_tables(tables, files)
    assert {r.file_name[-6:]: (r.outcome, r.rows_loaded) for r in outcomes.collect()} == {
        "a.json": ("loaded", 3), "b.json": ("invalid", 0), "c.json": ("empty", 0)}
    assert sorted([r.order_id for r in tables.table("orders").collect()], key=str) == [1, 1, None]
    rows = jobs.loaded_rows(jobs.parse_history_files(files).checkpoint(), outcomes, "orders")
    assert "BroadcastHashJoin" in plan_of(rows) and "SortMergeJoin" not in plan_of(rows)
    assert jobs.backfill_tables(tables, files.limit(0)).count() == 0


def test_history_files_are_parsed_once_and_only_where_needed(spark, monkeypatch):
    record = '{"sysrundate": %s, "order_id": 1, "ordercycle_indicator": "%s"}'
    # Made-up dumps: a repeated record, one without a run date, and files of other tables.
    files = spark.createDataFrame([
        ("history/masterdata/a.json", "[" + ", ".join([record % ('"2026-02-01"', "x")] * 2 + [record % ("null", "")]) + "]"),
        ("history/masterdata/b.json", ""), ("history/orders/2026-02-01/a.json", '[{"order_id": 1}]'), (None, "[{}]")],
        "file_name string, body string")
    assert plan_of(jobs.parse_history_files(files)).count("lambdafunction(") == 1
    parse, parsed = jobs.parse_history_files, []
    monkeypatch.setattr(jobs, "parse_history_files", lambda rows: parsed.append(rows) or parse(rows))
    got = {tuple(r) for r in jobs.check_migrated_facts(Tables.create(spark), files).collect()}
    assert got == {(dt.date(2026, 2, 1), "x", "", 2, 2), (None, "", "", 1, 0)}
    assert sorted(r.file_name for r in parsed[0].collect()) == ["history/masterdata/a.json", "history/masterdata/b.json"]

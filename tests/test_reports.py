"""Operational reports against their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from parcelflow.operators import facts as f
from parcelflow.operators import reports as o
from parcelflow.plans import reports as r
from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck

NAMES = [
    "daily_demand_by_product", "unclassified_fact_rows", "stockout_days", "daily_status_mix",
    "orders_without_stock_row", "courier_daily_distance", "courier_daily_last_location",
    "order_lifecycle", "carry_over_orders_daily", "unmatched_orders", "delivery_customer_mismatch",
    "duplicate_landed_rows", "daily_order_value", "courier_daily_load", "courier_avg_delivery_time",
    "hourly_order_volume", "repeat_customers", "cancellation_rate_by_warehouse",
    "category_daily_quantity", "status_vocabulary_report", "data_quality_profile",
    "product_sales_rank", "catalogue_stock_mismatch", "warehouse_stock_summary",
    "duplicate_catalogue_documents", "feed_backlog_by_partition", "courier_gps_sessions",
    "late_landed_orders", "open_order_backlog", "order_cycle_length",
]
TOLERANCE = {"courier_daily_distance": 1e-6}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    got = rows_of(getattr(r, name)(spark, folder))
    want = duck(folder).execute(getattr(o, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, want, TOLERANCE.get(name, 1e-9))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fact_table_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = rows_of(r.build_facts_all_dates(spark, folder))
    want = duck(folder).execute(f.FACTS_SQL).fetchall()
    assert_same_rows(got, want)


def test_courier_distance_hand_computed(spark):
    import datetime as dt
    from parcelflow import schemas
    day, t = dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 10, 0, 0)
    rows = [
        # Made-up fixes: one degree of latitude apart, then back, then an unreadable one.
        (day, 1, "10.0", "20.0", "C1", "U1", t, None, "In Transit"),
        (day, 2, "11.0", "20.0", "C1", "U1", t + dt.timedelta(minutes=5), None, "In Transit"),
        (day, 3, "10.0", "20.0", "C1", "U1", t + dt.timedelta(hours=2), None, "In Transit"),
        (day, 4, "abc", "20.0", "C1", "U1", t + dt.timedelta(hours=3), None, "In Transit"),
        (day, 5, "12,5", "20.0", "C2", "U1", t, None, "In Transit"),
        (day, 6, "12.0", "20.0", "C3", "U1", t, None, "In Transit"),
    ]
    out = {r.courier_id: r for r in o.courier_daily_distance(spark.createDataFrame(rows, schemas.DELIVERY)).collect()}
    one_degree = 6371.0 * 3.141592653589793 / 180
    assert out["C1"].fixes == 3 and abs(out["C1"].distance_km - 2 * one_degree) < 1e-6
    assert "C2" not in out
    assert out["C3"].fixes == 1 and out["C3"].distance_km == 0.0


def test_gps_sessions_hand_computed(spark):
    import datetime as dt
    from parcelflow import schemas
    day, t = dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 23, 50, 0)
    gaps = [0, 30, 30, 31, 0]  # minutes after the previous fix; 30 stays, 31 splits
    rows, ts = [], t
    for i, g in enumerate(gaps):
        ts = ts + dt.timedelta(minutes=g)
        rows.append((day, i % 2, "1.0", "1.0", "C1", "U1", ts, None, "In Transit"))
    rows.append((day, 9, "1.0", "1.0", None, "U1", t, None, "In Transit"))
    got = sorted((r.session_start, r.session_end, r.fixes, r.orders)
                 for r in o.courier_gps_sessions(spark.createDataFrame(rows, schemas.DELIVERY)).collect())
    assert got == [(t, t + dt.timedelta(minutes=60), 3, 2),
                   (t + dt.timedelta(minutes=91), t + dt.timedelta(minutes=91), 2, 2)]


def test_stock_cover_days(spark, sf001):
    rows = r.stock_cover_days(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(sf001 + "/stock_snapshot.parquet").count()
    for row in rows:
        if row.cover_days is not None:
            assert abs(row.cover_days * row.daily_demand - row.stock_level) < 1e-6
        else:
            assert row.daily_demand <= 0 or row.stock_level is None
    want = duck(sf001).execute("""
        SELECT s.product_id, s.warehouse_id, s.stock_level / d.mean FROM stock_snapshot s
        JOIN (SELECT product_id, inventory_source, SUM(quantity) / 28.0 AS mean FROM order_log
              WHERE sysrundate BETWEEN DATE '2026-03-03' AND DATE '2026-03-30' GROUP BY 1, 2) d
          ON s.product_id = d.product_id AND s.warehouse_id = d.inventory_source
        WHERE d.mean > 0 AND s.stock_level IS NOT NULL""").fetchall()
    assert len(want) > 100
    assert_same_rows([(x.product_id, x.warehouse_id, x.cover_days) for x in rows if x.cover_days is not None], want)

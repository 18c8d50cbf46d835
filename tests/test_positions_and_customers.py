"""Distances, courier positions, customer scores and rolling customers against reference SQL."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from parcelflow.operators import positions
from parcelflow.plans import reports, runs
from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck

SQL_CASES = {
    "delivery_distance_from_warehouse": positions.DELIVERY_DISTANCE_SQL,
    "courier_position_at_delivery": positions.POSITION_AT_DELIVERY_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    con.execute(f"CREATE VIEW warehouses AS SELECT * FROM read_parquet('{os.path.join(folder, 'warehouses.parquet')}')")
    assert_same_rows(rows_of(getattr(reports, name)(spark, folder)), con.execute(SQL_CASES[name]).fetchall(), 1e-6)


def test_nearest_warehouse_anywhere_on_the_sphere(spark):
    spots = [("A", 0.0, 179.9), ("B", 0.0, -179.9), ("C", 89.9, 0.0), ("D", -45.0, 10.0), ("E", -45.0, 10.0), ("F", None, 1.0), ("G", 95.0, 1.0)]
    stands = spark.createDataFrame(spots, "warehouse_id string, lat double, lon double")
    drops = [(w, str(lat), str(lon)) for w in "ABCDEFG" for lat in (0, 0.05, 89.95, -45, -89) for lon in (-180, 180, 10, 179.95, -90)]
    facts = spark.createDataFrame(drops, "warehouse_id string, lat string, lon string").select(
        "*", F.lit(None).cast("date").alias("sysrundate"), F.lit("Delivered").alias("sameday_delivery_status"))
    good = {w: (lat, lon) for w, lat, lon in spots[:5]}

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, h)))

    for row in positions.delivery_distance(facts, stands).collect():
        own = [(float(lat), float(lon)) for w, lat, lon in drops if w == row.warehouse_id]
        gaps = [km(d, good[row.warehouse_id]) for d in own]
        nearer = sum(any(km(d, o) < gap - 0.001 for o in good.values()) for d, gap in zip(own, gaps))
        assert (row.deliveries, row.nearer_elsewhere) == (len(own), nearer)
        assert math.isclose(row.max_km, max(gaps)) and math.isclose(row.mean_km, sum(gaps) / len(gaps))

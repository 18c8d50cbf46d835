"""Delivery zones: k-means over delivery positions, for courier planning.

Positions are the delivery rows whose lat and lon read as plain decimal
numbers. Spark ML's k-means (k-means|| initialisation, then Lloyd
iterations) refines the zone centres; each iteration is one distributed
pass, and only the k centres travel to the driver. Distances are Euclidean
in degrees, adequate at city scale.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.columns import plain_decimal
from parcelflow.operators.positions import great_circle_km, valid_position

ZONES = 8
STARTS = 3  # k-means runs from different starts, of which the best counts


def delivery_positions(delivery: DataFrame) -> DataFrame:
    pos = delivery.select("sysrundate", "order_id", "courier_id", plain_decimal("lat").alias("latitude"),
                          plain_decimal("lon").alias("longitude"))
    return pos.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def assign_zones(delivery: DataFrame, zones: int = ZONES, seed: int = 11) -> DataFrame:
    """Every located delivery row with its zone and the zone centre."""
    pos = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(
        delivery_positions(delivery))
    model = KMeans(k=zones, seed=seed, maxIter=50, tol=1e-7, featuresCol="features",
                   predictionCol="zone").fit(pos)
    centres = model.clusterCenters()
    centre_df = pos.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "zone int, centre_lat double, centre_lon double")
    return model.transform(pos).drop("features").join(F.broadcast(centre_df), "zone")


def delivery_zone_clusters(delivery: DataFrame, zones: int = ZONES, seed: int = 11) -> DataFrame:
    """One row per zone: centre, located delivery rows, distinct couriers and orders, spread."""
    rows = assign_zones(delivery, zones, seed)
    dist = F.sqrt(F.pow(F.col("latitude") - F.col("centre_lat"), 2)
                  + F.pow(F.col("longitude") - F.col("centre_lon"), 2))
    return rows.groupBy("zone", "centre_lat", "centre_lon").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("courier_id").alias("couriers"),
        F.count_distinct("order_id").alias("orders"), F.max(dist).alias("radius_deg"))


def zone_warehouses(delivery: DataFrame, warehouses: DataFrame, zones: int = ZONES) -> DataFrame:
    """Zones of all valid delivery positions, numbered from south to north, each with its nearest warehouse.

    Equal positions weigh as one point, so a busy address costs one row. With no
    more distinct positions than zones, each position is a zone.
    """
    spark = delivery.sparkSession
    schema = "zone int, centre_lat double, centre_lon double, deliveries bigint"
    places = (delivery_positions(delivery).where(valid_position(F.col("latitude"), F.col("longitude")))
              .groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    found = places.limit(zones + 1).collect()
    if len(found) > zones:
        points = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(places)
        fits = [KMeans(k=zones, seed=seed, maxIter=100, tol=1e-7, weightCol="n").fit(points) for seed in range(STARTS)]
        best = min(fits, key=lambda model: model.summary.trainingCost)
        sums = best.transform(points).groupBy("prediction").agg(F.sum("n").alias("n")).collect()  # one row for each zone
        centres = best.clusterCenters()
        found = [(*map(float, centres[r.prediction]), r.n) for r in sums]
    rows = [(i, *row) for i, row in enumerate(sorted(map(tuple, found)), 1)]
    numbered = spark.createDataFrame(rows, schema)
    if not rows:
        return numbered.select("*", F.lit(None).cast("string").alias("warehouse_id"), F.lit(None).cast("double").alias("distance_km"))
    centre = F.explode(F.array(*[F.struct(F.lit(z).alias("zone"), F.lit(lat).alias("lat"), F.lit(lon).alias("lon")) for z, lat, lon, _ in rows]))
    km = great_circle_km(F.col("centre.lat"), F.col("centre.lon"), F.col("lat"), F.col("lon"))
    nearest = (warehouses.where(F.col("warehouse_id").isNotNull() & valid_position(F.col("lat"), F.col("lon")))
               .select("warehouse_id", "lat", "lon", centre.alias("centre"))
               .groupBy("centre.zone").agg(F.min(F.struct(km.alias("distance_km"), "warehouse_id")).alias("nearest")))
    return numbered.join(nearest, "zone", "left").select(*numbered.columns, "nearest.warehouse_id", "nearest.distance_km")

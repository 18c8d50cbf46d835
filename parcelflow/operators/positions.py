"""Where deliveries and couriers are: distance from the warehouse, and position at delivery time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.columns import plain_decimal

EARTH_KM = 6371.0
NEARER_KM = 0.001  # least difference that counts as nearer
FIX_BUCKET = "hour"  # stretch of time whose fixes and deliveries of one courier are sorted together


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on the sphere between two positions in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def valid_position(lat: Column, lon: Column) -> Column:
    return lat.between(-90, 90) & lon.between(-180, 180)


def _in_space(lat: Column, lon: Column) -> list[Column]:
    """The position as three coordinates in km, in which no distance is longer than on the sphere."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [EARTH_KM * F.cos(lat) * F.cos(lon), EARTH_KM * F.cos(lat) * F.sin(lon), EARTH_KM * F.sin(lat)]


def delivery_distance(facts: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per run date and warehouse: deliveries, mean and greatest distance, and how many lie nearer to another warehouse.

    Takes delivered fact rows whose position and warehouse position are valid.
    Another warehouse can only be nearer if it stands within the distance to
    the own one. So space is cut into cubes as wide as that distance, rounded up to a
    power of two, and a delivery looks at the few cubes around it. Warehouses
    are in one cube of every width.
    """
    stands = warehouses.select("warehouse_id", F.col("lat").alias("w_lat"), F.col("lon").alias("w_lon")).where(
        valid_position(F.col("w_lat"), F.col("w_lon")))
    places = (facts.where("sameday_delivery_status = 'Delivered'")
              .select("sysrundate", "warehouse_id", plain_decimal("lat").alias("lat"), plain_decimal("lon").alias("lon"))
              .where(valid_position(F.col("lat"), F.col("lon")))
              .groupBy("sysrundate", "warehouse_id", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
              .join(stands, "warehouse_id")
              .withColumn("km", great_circle_km(F.col("lat"), F.col("lon"), F.col("w_lat"), F.col("w_lon"))))

    reach = F.greatest(F.col("km"), F.lit(1.0))
    looking = places.withColumn("width", F.ceil(F.log2(reach))).withColumn("reach", reach)
    for name, place in zip("xyz", _in_space(F.col("lat"), F.col("lon"))):
        cell = lambda edge: F.floor(edge / F.pow(F.lit(2.0), F.col("width")))
        looking = looking.withColumn(name, F.explode(F.sequence(cell(place - F.col("reach")), cell(place + F.col("reach")))))
    standing = stands.select(F.col("w_lat").alias("o_lat"), F.col("w_lon").alias("o_lon"), F.explode(F.expr("sequence(0L, 15L)")).alias("width"))
    standing = standing.select("*", *[F.floor(c / F.pow(F.lit(2.0), F.col("width"))).alias(name)
                                      for name, c in zip("xyz", _in_space(F.col("o_lat"), F.col("o_lon")))])
    other_km = great_circle_km(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon"))
    judged = (looking.join(standing, ["width", "x", "y", "z"], "left")
              .groupBy("sysrundate", "warehouse_id", "lat", "lon", "n", "km")
              .agg(F.coalesce(F.bool_or(other_km < F.col("km") - NEARER_KM), F.lit(False)).alias("elsewhere")))
    return judged.groupBy("sysrundate", "warehouse_id").agg(
        F.sum("n").alias("deliveries"), (F.sum(F.col("km") * F.col("n")) / F.sum("n")).alias("mean_km"), F.max("km").alias("max_km"),
        F.coalesce(F.sum(F.when(F.col("elsewhere"), F.col("n"))), F.lit(0)).alias("nearer_elsewhere"))


def position_at_delivery(delivery: DataFrame) -> DataFrame:
    """For each completed delivery, its courier's last fix up to that moment, from all delivery rows.

    Of fixes at the same time, the one with the greater order id, latitude text
    and longitude text counts. Rows of one courier are sorted by the hour only; the last fix of
    each hour is carried on to the later ones, so a busy courier is shared among tasks.
    """
    bucket = lambda ts: F.date_trunc(FIX_BUCKET, ts.cast("timestamp")).alias("bucket")
    fix = F.struct(F.col("gps_ts").alias("ts"), "order_id", "lat", "lon")
    fixes = (delivery.where(F.col("courier_id").isNotNull() & F.col("gps_ts").isNotNull()
                            & plain_decimal("lat").isNotNull() & plain_decimal("lon").isNotNull())
             .groupBy("courier_id", bucket(F.col("gps_ts")), F.col("gps_ts").alias("at")).agg(F.max(fix).alias("fix")))
    done = (delivery.where((F.col("sameday_delivery_status") == "Delivered") & F.col("courier_id").isNotNull() & F.col("delivery_ts").isNotNull())
            .select("courier_id", bucket(F.col("delivery_ts")), F.col("delivery_ts").alias("at"), "sysrundate", "order_id", "delivery_ts"))

    # A window up to the row's own time takes in the fixes of that very second.
    within = Window.partitionBy("courier_id", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = done.unionByName(fixes, allowMissingColumns=True).withColumn("found", F.max("fix").over(within))
    before = Window.partitionBy("courier_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    hours = (fixes.groupBy("courier_id", "bucket").agg(F.max("fix").alias("last"))
             .unionByName(done.select("courier_id", "bucket").distinct(), allowMissingColumns=True)
             .groupBy("courier_id", "bucket").agg(F.max("last").alias("last"))
             .select("courier_id", "bucket", F.max("last").over(before).alias("carried")))
    found = rows.where("delivery_ts is not null").join(hours, ["courier_id", "bucket"]).withColumn("found", F.coalesce("found", "carried"))
    seconds = F.timestamp_diff("SECOND", F.col("found.ts"), F.col("delivery_ts"))
    return found.select(
        "sysrundate", "order_id", "courier_id", "delivery_ts", F.col("found.ts").alias("fix_ts"), plain_decimal("found.lat").alias("latitude"),
        plain_decimal("found.lon").alias("longitude"), seconds.alias("fix_age_seconds"))


PLAIN = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371 * asin(sqrt(least(1, pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
            f" * pow(sin(radians({lon2} - {lon1}) / 2), 2))))")


# Reference SQL that compares every delivery with every warehouse.
DELIVERY_DISTANCE_SQL = f"""
WITH w AS (SELECT * FROM warehouses WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
d AS (SELECT o.sysrundate, o.inventory_source AS warehouse_id, row_number() OVER () AS id,
             CASE WHEN regexp_full_match(l.lat, {PLAIN}) THEN l.lat::DOUBLE END AS lat,
             CASE WHEN regexp_full_match(l.lon, {PLAIN}) THEN l.lon::DOUBLE END AS lon
      FROM order_log o JOIN delivery_log l
        ON o.sysrundate = l.sysrundate AND o.order_id = l.order_id AND o.customer_id = l.customer_id
      WHERE l.sameday_delivery_status = 'Delivered'),
k AS (SELECT d.*, {_km('d.lat', 'd.lon', 'w.lat', 'w.lon')} AS km FROM d JOIN w USING (warehouse_id)
      WHERE d.lat BETWEEN -90 AND 90 AND d.lon BETWEEN -180 AND 180),
n AS (SELECT k.id, min({_km('k.lat', 'k.lon', 'w.lat', 'w.lon')}) AS nearest FROM k CROSS JOIN w GROUP BY k.id)
SELECT sysrundate, warehouse_id, count(*) AS deliveries, avg(km) AS mean_km, max(km) AS max_km,
       count(*) FILTER (nearest < km - 0.001) AS nearer_elsewhere
FROM k JOIN n USING (id) GROUP BY ALL
"""

# Reference SQL that looks at every fix of the courier for each delivery.
POSITION_AT_DELIVERY_SQL = f"""
WITH f AS (SELECT courier_id, gps_ts, order_id, lat, lon FROM delivery_log
           WHERE gps_ts IS NOT NULL AND regexp_full_match(lat, {PLAIN}) AND regexp_full_match(lon, {PLAIN})),
d AS (SELECT row_number() OVER () AS id, * FROM delivery_log
      WHERE sameday_delivery_status = 'Delivered' AND courier_id IS NOT NULL AND delivery_ts IS NOT NULL)
SELECT d.sysrundate, d.order_id, d.courier_id, d.delivery_ts, f.gps_ts AS fix_ts, f.lat::DOUBLE AS latitude,
       f.lon::DOUBLE AS longitude, floor(epoch(d.delivery_ts) - epoch(f.gps_ts))::BIGINT AS fix_age_seconds
FROM d LEFT JOIN f ON f.courier_id = d.courier_id AND f.gps_ts <= d.delivery_ts
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY f.gps_ts DESC NULLS LAST, f.order_id DESC NULLS LAST, f.lat DESC, f.lon DESC) = 1
"""

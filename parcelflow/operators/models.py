"""Learned estimates: delivery minutes, cancellation risk, next-day demand.

The two predictors are ``pyspark.ml`` pipelines (JVM gradient-boosted trees,
trained distributed over the examples); no row leaves the cluster. Features
come from order time (hour, minute of day, weekday), warehouse, quantity,
price and the delivery position; missing values are imputed with -1 so
every row is scored. The demand forecast is the median of the recent daily
demand per (product, warehouse), days without orders counting as zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.functions.columns import date_of, minutes_between, plain_decimal

TRAIN_END = dt.date(2026, 3, 23)
TEST_START, TEST_END = dt.date(2026, 3, 24), dt.date(2026, 3, 30)


def _filled(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(-1.0))


def order_time_features(df: DataFrame) -> DataFrame:
    """Numeric features of an order row, NULLs imputed."""
    ts = F.col("order_ts")
    return df.withColumns({
        "f_hour": _filled(F.hour(ts)),
        "f_minute_of_day": _filled(F.hour(ts) * 60 + F.minute(ts)),
        "f_weekday": _filled(F.dayofweek(ts)),
        "f_quantity": _filled(F.col("quantity")),
        "f_price": _filled(F.col("price")),
    })


NUMERIC = ["f_hour", "f_minute_of_day", "f_weekday", "f_quantity", "f_price"]


def _pipeline(train: DataFrame, warehouse: str, numeric: list[str], model) -> Pipeline:
    """Trees need one bin for each warehouse spelling, one for NULL and one for spellings not seen before."""
    model.setMaxBins(max(32, train.select(warehouse).distinct().count() + 2))
    indexer = StringIndexer(inputCol=warehouse, outputCol="f_warehouse", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + ["f_warehouse"], outputCol="features")
    return Pipeline(stages=[indexer, assembler, model])


def delivery_minutes_examples(facts: DataFrame) -> DataFrame:
    """Same-day completed deliveries with known minutes, with features."""
    rows = (facts.where(F.col("ordercycle_indicator") == schemas.CYCLE_SAME_DAY)
            .withColumn("minutes", minutes_between("order_ts", "delivery_ts").cast("double"))
            .where(F.col("minutes").isNotNull()))
    return order_time_features(rows).withColumns({
        "f_lat": _filled(plain_decimal("lat")), "f_lon": _filled(plain_decimal("lon"))})


def delivery_time_model(facts: DataFrame, train_end: dt.date = TRAIN_END,
                        test_start: dt.date = TEST_START, test_end: dt.date = TEST_END) -> DataFrame:
    """Predicted minutes for the test dates' same-day deliveries, learned from earlier dates.

    Gradient-boosted trees with absolute loss (the error measure), so the
    prediction tracks the conditional median; test minutes are never read.
    Order time of day and warehouse carry the signal; quantity, price and the
    courier position only added variance on held-out dates.
    """
    examples = delivery_minutes_examples(facts)
    train = examples.where(F.col("sysrundate") <= F.lit(train_end))
    test = examples.where(F.col("sysrundate").between(F.lit(test_start), F.lit(test_end))).drop("minutes")
    model = _pipeline(train, "warehouse_id", ["f_hour", "f_minute_of_day"],
                      GBTRegressor(labelCol="minutes", lossType="absolute", maxIter=60, maxDepth=4,
                                   stepSize=0.3, seed=7)).fit(train)
    return model.transform(test).select("sysrundate", "order_id", "product_id", "warehouse_id",
                                        F.col("prediction").alias("predicted_minutes"))


def cancellation_examples(orders: DataFrame) -> DataFrame:
    """New order rows (placed on their run date) with the cancelled label and features."""
    rows = orders.where(F.col("order_ts").isNotNull() & (date_of("order_ts") == F.col("sysrundate")))
    label = F.coalesce((F.col("sameday_order_status") == "Cancelled").cast("double"), F.lit(0.0))
    return order_time_features(rows.withColumn("label", label))


def cancellation_model(orders: DataFrame, train_end: dt.date = TRAIN_END,
                       test_start: dt.date = TEST_START, test_end: dt.date = TEST_END) -> DataFrame:
    """Probability that each test-date new order row is cancelled, learned from earlier dates."""
    examples = cancellation_examples(orders)
    train = examples.where(F.col("sysrundate") <= F.lit(train_end))
    test = examples.where(F.col("sysrundate").between(F.lit(test_start), F.lit(test_end))).drop("label")
    model = _pipeline(train, "inventory_source", NUMERIC,
                      GBTClassifier(labelCol="label", maxIter=30, maxDepth=4, seed=7)).fit(train)
    return model.transform(test).select(
        "sysrundate", "order_id", "product_id",
        vector_to_array("probability")[1].alias("p_cancel"))


def demand_forecast(orders: DataFrame, train_start: dt.date = dt.date(2026, 3, 1),
                    train_end: dt.date = dt.date(2026, 3, 29), window_days: int = 28) -> DataFrame:
    """Next-day demand per (product, warehouse): median daily demand of the last ``window_days``.

    Daily demand sums every status; a day without orders is zero. Each
    series holds at most ``window_days`` values, so the per-key array is
    bounded by the window, not by the order volume.
    """
    first = max(train_start, train_end - dt.timedelta(days=window_days - 1))
    keyed = orders.where(F.col("product_id").isNotNull() & F.col("inventory_source").isNotNull())
    train = keyed.where(F.col("sysrundate").between(F.lit(train_start), F.lit(train_end)))
    daily = train.groupBy("product_id", "inventory_source", "sysrundate").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("q"))
    days = (train_end - first).days + 1
    recent = F.when(F.col("sysrundate") >= F.lit(first), F.col("q"))
    series = daily.groupBy("product_id", "inventory_source").agg(
        F.max("q").alias("peak"), F.collect_list(recent).alias("nonzero"))
    padded = F.array_sort(F.concat(F.col("nonzero").cast("array<long>"),
                                   F.array_repeat(F.lit(0).cast("long"), F.lit(days) - F.size("nonzero"))))
    lo, hi = (days - 1) // 2, days // 2
    median = (F.element_at(padded, lo + 1) + F.element_at(padded, hi + 1)) / 2.0
    return (series.where(F.col("peak") > 0)
            .select("product_id", "inventory_source", F.greatest(median, F.lit(0.0)).alias("forecast")))

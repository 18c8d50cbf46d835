"""Rounding happens once, and only strict JSON objects are accepted."""

import datetime as dt
import json

from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.functions.columns import plain_decimal, rounded_avg, rounded_ratio
from parcelflow.functions.conform import STREAM_RULES, conform_json
from parcelflow.operators.models import cancellation_model
from parcelflow.plans import jobs
from parcelflow.plans.tables import Tables
from parcelflow.session import fresh_folder
from parcelflow.sources import topics


def test_ratios_round_once(spark):
    rows = spark.range(101).select(F.when(F.col("id") < 50, 1).otherwise(0).alias("x"))
    assert rows.agg(rounded_avg(F.col("x"), 4)).first()[0] == 0.495
    one = spark.range(1)
    assert one.select(rounded_ratio(F.lit(600), F.lit(11), 5)).first()[0] == 54.54545
    assert one.select(rounded_ratio(F.lit(-1), F.lit(8), 2)).first()[0] == -0.13
    assert one.select(rounded_ratio(F.lit(1), F.lit(0), 2)).first()[0] is None


def test_a_final_newline_is_not_part_of_a_number(spark):
    assert spark.createDataFrame([("12.5\n",), ("12.5",)], "c string").select(plain_decimal("c")).collect() == [(None,), (12.5,)]


def test_only_strict_json_objects_are_accepted(spark):
    # Made-up messages, most of them deliberately broken.
    texts = ['{"order_id": 1}', "{'order_id': 1}", '{"order_id": 1} junk', '{"order_id": 1}, 2', '[1]', '\n{"order_id": 1}\t',
             '{"sysrundate": "2026-03-31\\n"}']
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    got = {r.value: r.accepted for r in conform_json(rows, "value", schemas.ORDERS, STREAM_RULES).collect()}
    assert [got[t] for t in texts] == [True, False, False, False, False, True, False]
    number = spark.createDataFrame([('{"quantity": 4.4999999}',), ('{"quantity": 4.5}',)], "value string")
    assert sorted(r.quantity for r in conform_json(number, "value", schemas.ORDERS, STREAM_RULES).collect()) == [4, 5]


def test_rows_of_earlier_days_stay_when_the_topic_lost_them(spark):
    tables, catalogue = Tables.create(spark), spark.createDataFrame(
        [], "doc_id string, product_id string, warehouse_id string, product_name string, product_category string, stock_level double")
    days = [dt.date(2026, 4, 1), dt.date(2026, 4, 2)]
    for number, day in enumerate(days):
        root = fresh_folder(spark, "topics")
        rows = [(topic, 0, 10 * number + i, json.dumps({"sysrundate": str(day), "order_id": i, "customer_id": "U1"}))
                for topic in schemas.TOPICS.values() for i in range(3)]
        messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string")
        topics.write_to_folder(messages.withColumn("msg_ts", F.lit(dt.datetime(2026, 4, 1)).cast("timestamp_ntz")), root)
        for _ in range(2):  # a rerun changes nothing
            jobs.daily_run(tables, catalogue, lambda topic, root=root: topics.read_folder(spark, root, topic), day)
            counts = {r.sysrundate: r["count"] for r in tables.table("orders_all").groupBy("sysrundate").count().collect()}
            assert counts == {d: 3 for d in days[: number + 1]}
    jobs.reset_run_date(tables, days[0])
    assert tables.table("orders_all").where(F.col("sysrundate") == days[0]).count() == 0


def test_models_take_any_number_of_warehouses(spark):
    orders = spark.range(800).select(
        F.expr("date_add(date'2026-03-20', cast(id % 8 as int))").alias("sysrundate"), F.col("id").alias("order_id"),
        F.lit("P1").alias("product_id"), F.concat(F.lit("WH"), F.col("id") % 40).alias("inventory_source"), F.lit(1).alias("quantity"),
        F.lit(2).alias("price"), F.when(F.col("id") % 3 == 0, "Cancelled").otherwise("Shipped").alias("sameday_order_status"),
    ).withColumn("order_ts", F.col("sysrundate").cast("timestamp_ntz"))
    assert cancellation_model(orders).count() == orders.where("sysrundate >= '2026-03-24'").count()

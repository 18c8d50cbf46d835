"""Landed tables stored as Parquet under one folder, ``<folder>/<name>.parquet``.

Reads are lazy: filters and column selections of the callers reach the Parquet
scan (``PushedFilters`` / ``ReadSchema``), so a report that needs three columns
reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table by name."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def order_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_log")


def delivery_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delivery_log")


def stock_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_snapshot")


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalogue")


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_messages")


def source_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_files")

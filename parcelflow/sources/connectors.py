"""Relational tables and document collections through Spark connectors.

These need the JDBC driver or the MongoDB Spark connector on the cluster's
classpath; they are plain ``spark.read`` / ``df.write`` calls with the
options that keep them parallel at scale. The offline stand-in for the
product collection is the ``catalogue_documents`` table (see
:mod:`parcelflow.plans.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    columns: list[str] | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """A relational table, read in ``num_partitions`` parallel ranges of a numeric column.

    Without a partition column the read is one connection; give one for large tables.
    Selected columns and filters applied afterwards are pushed into the query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    return df.select(*columns) if columns else df


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 10_000) -> None:
    """Append rows to a relational table by column name, in batched inserts from every task."""
    writer = (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()


def read_collection(spark: SparkSession, uri: str, database: str, collection: str,
                    schema: T.StructType) -> DataFrame:
    """A document collection with an explicit schema: missing fields are NULL, extra ones ignored."""
    return (spark.read.format("mongodb").schema(schema).option("connection.uri", uri)
            .option("database", database).option("collection", collection).load())


def replace_collection(df: DataFrame, uri: str, database: str, collection: str) -> None:
    """Empty a document collection, then write one document per row."""
    (df.write.format("mongodb").mode("overwrite").option("connection.uri", uri)
     .option("database", database).option("collection", collection).save())

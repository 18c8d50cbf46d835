"""Topics: the orders and delivery message feeds.

A message is one record as UTF-8 JSON text with no key. Two transports give
the same columns ``(topic, partition, offset, msg_ts, value)``:

- Kafka (``format("kafka")``), read from the earliest offset with an optional
  cap of offsets per micro-batch; needs the Kafka connector on the classpath.
- A topic folder: Parquet files of messages under ``<root>/<topic>/``, read
  with the file stream source. A publish appends new files; the cap per
  micro-batch is the number of messages per file times ``maxFilesPerTrigger``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "topic STRING, partition INT, offset BIGINT, msg_ts TIMESTAMP_NTZ, value STRING"
MESSAGE_COLUMNS = ["topic", "partition", "offset", "msg_ts", "value"]


def topic_path(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/{topic}"


def write_to_folder(messages: DataFrame, root: str, messages_per_file: int | None = None) -> None:
    """Append messages to their topic folders (one folder per topic), keyless.

    Columns beyond the message columns are kept as message headers.
    """
    headers = [c for c in messages.columns if c not in MESSAGE_COLUMNS]

    def write(topic: str) -> None:
        part = messages.where(F.col("topic") == topic).select(*MESSAGE_COLUMNS, *headers)
        writer = part.write.mode("append")
        if messages_per_file:
            writer = writer.option("maxRecordsPerFile", messages_per_file)
        writer.parquet(topic_path(root, topic))

    with ThreadPoolExecutor(1) as beside:  # the topics share the cores
        delivery = beside.submit(inheritable_thread_target(messages.sparkSession)(write), "delivery_topic")
        write("orders_topic")
        delivery.result()


def next_offset(spark: SparkSession, root: str) -> int:
    """An offset above those of every message in the topic folders; 0 before the first publish."""
    try:
        messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{root.rstrip('/')}/*")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    last = messages.agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def read_folder(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """All messages of a topic folder. A filter on offsets reads only the files that hold them."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic_path(root, topic))


def read_folder_stream(spark: SparkSession, root: str, topic: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream of a topic folder from its first file."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(topic_path(root, topic))


def read_kafka_stream(spark: SparkSession, bootstrap: str, topic: str,
                      max_messages: int | None = None) -> DataFrame:
    """Stream of a Kafka topic from the earliest offset, as message rows."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_messages:
        reader = reader.option("maxOffsetsPerTrigger", max_messages)
    return reader.load().select(
        "topic", "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("msg_ts"),
        F.col("value").cast("string").alias("value"))


def write_kafka(messages: DataFrame, bootstrap: str) -> None:
    """Publish message rows to Kafka, keyless, each to the topic named in its row."""
    (messages.select("topic", F.encode("value", "UTF-8").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap).save())

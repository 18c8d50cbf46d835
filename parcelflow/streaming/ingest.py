"""Topic ingest: conform each message, land accepted rows, quarantine the rest.

Each micro-batch is conformed with the column expressions of
:mod:`parcelflow.functions.conform` and written with ``foreachBatch`` into
the feed and rejects tables, replacing that batch's partition. Spark replays
a batch whose commit was not recorded with the same messages, so a replay
overwrites what the interrupted attempt wrote: every accepted message lands
exactly once. The saved position (the streaming checkpoint) is named by the
feed table, one per table; recreating the table starts a new position.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelflow import schemas
from parcelflow.functions.conform import STREAM_RULES, conform_json
from parcelflow.plans.tables import Tables


def conform_messages(messages: DataFrame, feed: str) -> DataFrame:
    """Messages of one feed with ``accepted``, ``reject_reason`` and the typed table columns."""
    return conform_json(messages, "value", schemas.TABLE_SCHEMAS[feed], STREAM_RULES)


def land_batch(tables: Tables, feed: str, batch: DataFrame, batch_id: int) -> tuple[int, int]:
    """Write one batch of messages: accepted rows to the feed table, the rest to rejects; returns both counts.

    Messages that are conformed already are not conformed again.
    """
    conformed = (batch if "accepted" in batch.columns else conform_messages(batch, feed)).persist()
    try:
        data = [f.name for f in schemas.TABLE_SCHEMAS[feed].fields]
        good = conformed.where("accepted").select("topic", "partition", "offset", *data)
        bad = conformed.where("NOT accepted").select("topic", "partition", "offset", "msg_ts", "value", "reject_reason")
        # Small batches spend their time on starting and committing writes, so the two overlap.
        with ThreadPoolExecutor(1) as beside:
            rejected = beside.submit(inheritable_thread_target(batch.sparkSession)(tables.write_batch), bad, f"{feed}_rejects", batch_id)
            landed = tables.write_batch(good, f"{feed}_feed", batch_id)
        return landed, rejected.result()
    finally:
        conformed.unpersist()


def start_ingest(tables: Tables, feed: str, messages: DataFrame,
                 trigger: dict | None = None, stop_at: int | None = None) -> StreamingQuery:
    """Start ingesting a topic stream into a feed's tables from its saved position.

    The stream itself conforms the messages: their plan is built once, not in each micro-batch.

    With ``stop_at``, the query breaks off when it reaches that micro-batch,
    which then stays unwritten.

    ``trigger`` defaults to ``availableNow``: drain everything new, in
    micro-batches bounded by the source's cap, then stop by itself.
    """
    topic = schemas.TOPICS[feed]
    stream = conform_messages(messages.where(F.col("topic") == topic), feed)

    def land(batch: DataFrame, batch_id: int) -> None:
        if batch_id == stop_at:
            raise InterruptedError(f"stopped at micro-batch {batch_id}")
        land_batch(tables, feed, batch, batch_id)

    writer = (stream.writeStream.queryName(f"ingest_{feed}_{tables.database}")
              .foreachBatch(land)
              .option("checkpointLocation", tables.feed_position(feed)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def ingest(tables: Tables, feed: str, messages: DataFrame, trigger: dict | None = None) -> None:
    """Run :func:`start_ingest` to completion; a failure in any batch is raised."""
    query = start_ingest(tables, feed, messages, trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_topics(tables: Tables, stream_of: Callable[[str], DataFrame], stop_at: int | None = None) -> None:
    """Ingest both topics side by side; ``stream_of`` gives the stream of a topic.

    With ``stop_at``, both break off at that micro-batch, and the next run goes on from there.
    """
    queries = []
    try:
        for feed, topic in schemas.TOPICS.items():
            queries.append(start_ingest(tables, feed, stream_of(topic), stop_at=stop_at))
        for query in queries:
            _finish(query, stop_at)
    finally:
        for query in queries:  # one that failed does not leave the other running
            query.stop()


def _finish(query: StreamingQuery, stop_at: int | None) -> None:
    """Wait for a query to end; a failure is raised, unless it is the stop at micro-batch ``stop_at``."""
    try:
        query.awaitTermination()
    except StreamingQueryException as stopped:
        if stop_at is None or f"stopped at micro-batch {stop_at}" not in str(stopped):
            raise


def ingest_until(tables: Tables, feed: str, messages: DataFrame, stop_at: int) -> None:
    """Ingest the micro-batches before ``stop_at``, then break off as a crash would; the next run goes on from there."""
    _finish(start_ingest(tables, feed, messages, stop_at=stop_at), stop_at)


def ingest_outcome(tables: Tables, feed: str) -> DataFrame:
    """Per consumed message: accepted or not, the reason, and the converted columns."""
    data = [f.name for f in schemas.TABLE_SCHEMAS[feed].fields]
    landed = tables.table(f"{feed}_feed").select(
        "partition", "offset", F.lit(True).alias("accepted"),
        F.lit(None).cast("string").alias("reject_reason"), *data)
    rejected = tables.table(f"{feed}_rejects").select(
        "partition", "offset", F.lit(False).alias("accepted"), "reject_reason",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.TABLE_SCHEMAS[feed].fields])
    return landed.unionByName(rejected)

"""The fulfilment tables as catalog tables in one database.

- ``orders``, ``delivery`` and ``masterdata`` are partitioned by ``sysrundate``:
  replacing or deleting a run date is a partition operation, and a date
  filter prunes partitions. Writes gather the rows of a date first and split
  large dates by size, so files are neither many nor huge.
- ``inventory`` is one snapshot, replaced whole (staged first).
- ``orders_feed`` / ``delivery_feed`` hold rows landed from the topics, with
  the message they came from, partitioned by micro-batch id (``load_id``). A
  replayed micro-batch overwrites its own partition, so it never adds rows
  twice. Each feed table keeps its saved topic position (the streaming
  checkpoint) in a hidden ``_position`` folder inside the table's own folder:
  dropping the table drops its position, and a recreated table starts over.
- ``orders_all`` / ``delivery_all`` are views: history rows plus feed rows,
  in the nine table columns. Readers use these.
- ``run_offsets`` is the ledger of daily runs: which messages belong to which run date.
- ``customer_sketches`` holds one summary of the customers of each run date.
- ``*_rejects`` keep quarantined records with their reason.
- ``catalogue_documents`` is the offline product document collection.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow import schemas
from parcelflow.session import fresh_folder

LINEAGE = "topic STRING, partition INT, offset BIGINT"
REJECT_COLUMNS = "topic STRING, partition INT, offset BIGINT, msg_ts TIMESTAMP_NTZ, value STRING, reject_reason STRING"
RUN_OFFSET_COLUMNS = "topic STRING, partition INT, first_offset BIGINT, last_offset BIGINT, sysrundate DATE"
FILE_REJECT_COLUMNS = "file_name STRING, target_table STRING, outcome STRING"
HISTORY_TABLES = ("orders", "delivery", "masterdata")
FEEDS = ("orders", "delivery")


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def sql_date(d: dt.date) -> str:
    return f"DATE'{d.isoformat()}'"


@dataclass
class Tables:
    """Handle on the fulfilment tables of one database."""

    spark: SparkSession
    database: str
    location: str

    @classmethod
    def create(cls, spark: SparkSession, location: str | None = None,
               database: str | None = None) -> "Tables":
        """Create the database (at ``location``) and every table in it, if absent."""
        database = database or f"parcelflow_{uuid.uuid4().hex[:12]}"
        location = location or fresh_folder(spark, database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
        tables = cls(spark, database, location)
        for name in HISTORY_TABLES:
            tables._create(name, ddl(schemas.TABLE_SCHEMAS[name]), "sysrundate")
        tables._create("inventory", ddl(schemas.INVENTORY))
        tables._create("inventory_rejects", ddl(schemas.CATALOGUE) + ", doc_id STRING, reject_reason STRING")
        tables._create("file_rejects", FILE_REJECT_COLUMNS)
        tables._create("catalogue_documents", ddl(schemas.CATALOGUE).replace("`stock_level` INT", "`stock_level` BIGINT"))
        for feed in FEEDS:
            tables.create_feed(feed)
        tables._create("run_offsets", RUN_OFFSET_COLUMNS, "sysrundate")
        tables._create("customer_sketches", "customers BINARY, sysrundate DATE", "sysrundate")
        return tables

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def _create(self, table: str, columns: str, partition: str | None = None) -> None:
        part = f" PARTITIONED BY ({partition})" if partition else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet{part}")

    def position(self, table: str) -> str:
        """Streaming checkpoint of a table that a stream writes, inside the table's folder."""
        return f"{self.location}/{table.lower()}/_position"

    # ---------------------------------------------------------------- feeds

    def create_feed(self, feed: str) -> None:
        """Feed and rejects tables of one topic, and the reader view."""
        self._create(f"{feed}_feed", f"{LINEAGE}, {ddl(schemas.TABLE_SCHEMAS[feed])}, load_id BIGINT",
                     "load_id, sysrundate")
        self._create(f"{feed}_rejects", f"{REJECT_COLUMNS}, load_id BIGINT", "load_id")
        cols = ", ".join(f"`{f.name}`" for f in schemas.TABLE_SCHEMAS[feed].fields)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(feed + '_all')} AS "
                       f"SELECT {cols} FROM {self.name(feed)} UNION ALL "
                       f"SELECT {cols} FROM {self.name(feed + '_feed')}")

    def drop_feed(self, feed: str) -> None:
        """Drop a feed's landed rows, rejects and saved position together (a recreate starts over)."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(feed + '_feed')}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(feed + '_rejects')}")
        self.create_feed(feed)

    def feed_position(self, feed: str) -> str:
        return self.position(f"{feed}_feed")

    def write_batch(self, df: DataFrame, table: str, load_id: int) -> int:
        """Replace micro-batch ``load_id`` of a feed or rejects table (idempotent on replay); returns rows written."""
        target = self.table(table)
        cols = [c for c in target.columns if c != "load_id"]
        view = f"batch_{uuid.uuid4().hex[:12]}"
        # A micro-batch belongs to the streaming query's own session; its view lives there.
        session, obs = df.sparkSession, Observation(view)
        df.select(*cols).observe(obs, F.count(F.lit(1)).alias("rows")).createOrReplaceTempView(view)
        dates = ", sysrundate" if table in [f"{feed}_feed" for feed in FEEDS] else ""
        session.sql(f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION (load_id = {int(load_id)}{dates}) "
                    f"SELECT * FROM {view}")
        session.catalog.dropTempView(view)
        return int(obs.get["rows"])

    # ---------------------------------------------------------------- history tables

    def append(self, df: DataFrame, table: str) -> int:
        """Append rows (by column name, no de-duplication); returns the number written."""
        obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
        cols = self.table(table).columns
        rows = df.select(*cols)
        if table in HISTORY_TABLES:
            rows = rows.hint("rebalance", "sysrundate")
        rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(self.name(table))
        return int(obs.get["rows"])

    def replace_run_date(self, df: DataFrame, table: str, run_date: dt.date,
                         reads_target: bool = False) -> int:
        """Make run date ``run_date`` of a history table hold exactly ``df``'s rows of that date.

        An empty result empties the partition. When ``df`` reads the partition
        it replaces, pass ``reads_target``: the rows are then checkpointed to
        the shared folder first, cutting the plan from the files the
        overwrite removes.
        """
        cols = [c for c in self.table(table).columns if c != "sysrundate"]
        rows = df.where(F.col("sysrundate") == F.lit(run_date)).select(*cols)
        if reads_target:
            rows = rows.checkpoint(eager=True)
        obs = Observation(f"replace_{uuid.uuid4().hex[:8]}")
        view = f"rows_{uuid.uuid4().hex[:12]}"
        rows.observe(obs, F.count(F.lit(1)).alias("rows")).createOrReplaceTempView(view)
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} "
                       f"PARTITION (sysrundate = {sql_date(run_date)}) SELECT * FROM {view}")
        self.spark.catalog.dropTempView(view)
        return int(obs.get["rows"])

    def replace_run_dates(self, df: DataFrame, table: str, parts: tuple[str, ...] = ("sysrundate",)) -> int:
        """Replace every run date, or other partition, present in ``df`` (dynamic partition overwrite); others stay."""
        obs = Observation(f"replace_all_{uuid.uuid4().hex[:8]}")
        cols = self.table(table).columns
        rows = df.select(*cols).hint("rebalance", *parts).observe(obs, F.count(F.lit(1)).alias("rows"))
        (rows.write.option("partitionOverwriteMode", "dynamic")
         .insertInto(self.name(table), overwrite=True))
        return int(obs.get["rows"])

    def drop_run_date(self, table: str, run_date: dt.date) -> None:
        """Delete one run date; deleting an absent date is no error."""
        self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS "
                       f"PARTITION (sysrundate = {sql_date(run_date)})")

    def drop_landed_date(self, feed: str, run_date: dt.date) -> None:
        """Delete one run date from the rows that a feed's ingest landed."""
        self._drop_partitions(f"{feed}_feed", f"sysrundate = {sql_date(run_date)}")

    def drop_load(self, feed: str, load_id: int) -> None:
        """Delete everything that one load landed or rejected."""
        for table in (f"{feed}_feed", f"{feed}_rejects"):
            self._drop_partitions(table, f"load_id = {int(load_id)}")

    def drop_rejects(self, feed: str, load_id: int) -> None:
        """Delete everything that one load rejected."""
        self._drop_partitions(f"{feed}_rejects", f"load_id = {int(load_id)}")

    def _drop_partitions(self, table: str, part: str) -> None:
        """Drop all partitions that match part of the partition columns, in one statement."""
        found = self.spark.sql(f"SHOW PARTITIONS {self.name(table)} PARTITION ({part})").collect()
        if found:
            specs = [", ".join("{} = '{}'".format(*column.split("=", 1)) for column in row.partition.split("/")) for row in found]
            specs = [spec.replace("'__HIVE_DEFAULT_PARTITION__'", "NULL") for spec in specs]
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS " + ", ".join(f"PARTITION ({spec})" for spec in specs))

    def truncate(self, table: str) -> None:
        """Remove every row, keeping the schema."""
        self.spark.sql(f"TRUNCATE TABLE {self.name(table)}")

    def overwrite(self, df: DataFrame, table: str) -> int:
        """Replace every row of a table whose new rows do not read it; returns rows written."""
        obs = Observation(f"overwrite_{uuid.uuid4().hex[:8]}")
        cols = self.table(table).columns
        df.select(*cols).observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(
            self.name(table), overwrite=True)
        return int(obs.get["rows"])

    def replace_table(self, df: DataFrame, table: str) -> int:
        """Replace a whole unpartitioned table, staging the new rows before the old ones go."""
        staged = self.name(f"{table}_staged_{uuid.uuid4().hex[:8]}")
        cols = self.table(table).columns
        df.select(*cols).write.saveAsTable(staged)
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} SELECT * FROM {staged}")
        self.spark.sql(f"DROP TABLE {staged}")
        return self.table(table).count()

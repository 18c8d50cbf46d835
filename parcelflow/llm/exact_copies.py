"""Exact de-duplication through an extendible-hash index on shared files.

Every distinct text has a 64-bit hash. The index directory maps the first bits of a
hash, its cell, to a bucket. It doubles, that is reads one more bit, while a cell holds
more distinct hashes than a bucket may; cells that fit into one bucket share it, so only
overfull buckets split. Tasks own ranges of buckets. Inside a bucket, different texts of
one hash form a chain and stay apart. Rows find their text in the same way: directory,
bucket, hash, then along the chain.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.session import fresh_folder

BUCKET_CAPACITY = 1_000_000
MAX_DEPTH = 62
BROADCAST_CELLS = 1 << 20  # larger directories (over 24 MB) are joined by a shuffle
CHAIN = ["bucket", "text_hash", "text_sha256"]


def _text() -> F.Column:
    return F.coalesce("text", F.lit(""))


def _prefix(depth: int) -> F.Column:
    """The first `depth` bits of the hash, as a number from 0."""
    return F.expr(f"shiftrightunsigned(text_hash, 1) div {1 << (63 - depth)}L") if depth else F.lit(0).cast("long")


def text_groups(docs: DataFrame, text_hash: Callable = F.xxhash64) -> DataFrame:
    """One row per distinct text: text_hash, text_sha256, keep_id, group_size.

    Texts are compared byte for byte. Copies fold into one row inside each scan task before
    anything moves, so a text that fills a third of the corpus adds one row per task. A null
    text counts as empty; keep_id is the largest doc_id, null if no copy has one.
    """
    return (
        docs.select("doc_id", _text().alias("text"))
        .withColumn("text_hash", text_hash("text"))
        .groupBy("text_hash", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("text_hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )


def _cells(groups: DataFrame, depth: int) -> DataFrame:
    """Distinct hashes of each cell in use."""
    return groups.groupBy(_prefix(depth).alias("cell")).agg(F.countDistinct("text_hash").alias("hashes"))


def directory_depth(groups: DataFrame, capacity: int) -> int:
    """Bits that the directory reads, so that no cell holds more hashes than a bucket may.

    It starts where an even spread would fill a quarter of each bucket. From there it doubles, four
    times for each look at the cells.
    """
    depth = min(max(math.ceil(math.log2(max(groups.count(), 1) / capacity)) + 2, 0), MAX_DEPTH)
    while depth < MAX_DEPTH and not _cells(groups, depth).where(F.col("hashes") > capacity).isEmpty():
        depth = min(depth + 4, MAX_DEPTH)
    return depth


def directory(groups: DataFrame, depth: int, capacity: int) -> DataFrame:
    """The bucket of each cell in use: cell, local_depth, bucket (the smallest cell number it covers).

    A cell belongs to the largest bucket around it that still fits the capacity.
    """
    levels = _cells(groups, depth).select("cell", "hashes", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("local_depth"))
    first = F.expr(f"shiftleft(shiftright(cell, {depth} - local_depth), {depth} - local_depth)")
    levels = levels.withColumn("bucket", first)
    filled = levels.groupBy("local_depth", "bucket").agg(F.sum("hashes").alias("filled"))
    fits = (F.col("filled") <= capacity) | (F.col("local_depth") == depth)
    return (
        levels.join(filled.where(fits), ["local_depth", "bucket"])
        .groupBy("cell")
        .agg(F.min(F.struct("local_depth", "bucket")).alias("place"))
        .select("cell", "place.local_depth", "place.bucket")
    )


@dataclass
class TextIndex:
    """The written index.

    directory: cell, local_depth, bucket. entries: bucket, text_hash, chain (0 for the first
    text of a hash, 1, 2, ... for texts that collide with it), text_sha256, keep_id, group_size.
    """

    depth: int
    directory: DataFrame
    entries: DataFrame
    text_hash: Callable

    def place(self, rows: DataFrame) -> DataFrame:
        """Add the bucket of each row's text_hash."""
        return _place(rows, self.directory, self.depth)

    def keyed(self, docs: DataFrame, *columns) -> DataFrame:
        """The columns of every document with the CHAIN columns that lead to its text."""
        keys = [self.text_hash(_text()).alias("text_hash"), F.sha2(_text(), 256).alias("text_sha256")]
        return self.place(docs.select(*columns, *keys))


def _place(rows: DataFrame, cells: DataFrame, depth: int) -> DataFrame:
    cells = cells.select("cell", "bucket")
    cells = F.broadcast(cells) if 1 << depth <= BROADCAST_CELLS else cells
    return rows.withColumn("cell", _prefix(depth)).join(cells, "cell").drop("cell")


def build_index(spark: SparkSession, docs: DataFrame, capacity: int = BUCKET_CAPACITY, text_hash: Callable = F.xxhash64) -> TextIndex:
    """Write directory and entries to the shared folder; text_hash gives the 64-bit hash of a column."""
    folder = fresh_folder(spark, "text-index")
    text_groups(docs, text_hash).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    depth = directory_depth(groups, capacity)
    directory(groups, depth, capacity).write.parquet(f"{folder}/directory")
    cells = spark.read.parquet(f"{folder}/directory")
    chain = F.row_number().over(Window.partitionBy("bucket", "text_hash").orderBy("text_sha256")) - 1
    (
        _place(groups, cells, depth)
        .repartitionByRange("bucket", "text_hash")  # the owner of a range numbers its chains
        .select("bucket", "text_hash", chain.alias("chain"), "text_sha256", "keep_id", "group_size")
        .write.parquet(f"{folder}/entries")
    )
    return TextIndex(depth, cells, spark.read.parquet(f"{folder}/entries"), text_hash)


def exact_copies(spark: SparkSession, docs: DataFrame, capacity: int = BUCKET_CAPACITY, text_hash: Callable = F.xxhash64) -> DataFrame:
    """The fate of every row: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts exactly one row stays: one with the largest doc_id, also if
    rows repeat it, and one without doc_id if no copy has any. An empty table
    gives no rows; other columns are ignored.
    """
    index = build_index(spark, docs, capacity, text_hash)
    repeat = F.row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy("text_sha256"))
    rows = index.keyed(docs, "doc_id").withColumn("repeat", repeat)
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
    return rows.join(index.entries, CHAIN).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(spark: SparkSession, docs: DataFrame, capacity: int = BUCKET_CAPACITY, text_hash: Callable = F.xxhash64) -> DataFrame:
    """One input row of each text, with all its columns: one that exact_copies keeps.

    Rows without doc_id fold inside each scan task before they move, so a text
    that many of them share adds one row per task.
    """
    index = build_index(spark, docs, capacity, text_hash)
    kept = index.entries.select(*CHAIN, F.col("keep_id").alias("doc_id"))
    rows = index.keyed(docs, F.struct("*").alias("row"), "doc_id")
    named = rows.where("doc_id is not null").join(kept.hint("shuffle_hash"), [*CHAIN, "doc_id"], "left_semi")
    unnamed = rows.where("doc_id is null").dropDuplicates(CHAIN)
    unnamed = unnamed.join(kept.where("doc_id is null").hint("shuffle_hash"), CHAIN, "left_semi")
    return named.dropDuplicates([*CHAIN, "doc_id"]).unionByName(unnamed).select("row.*")

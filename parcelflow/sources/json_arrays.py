"""Read one huge JSON array with many tasks.

A file is cut wherever a ``}`` stands, so Spark splits it among tasks however
its lines are laid out. A cut may fall into a string or a nested object. Two running
totals over the cuts tell which: the quotes so far (odd inside a string), and
the brackets opened and not yet closed. Every task sums up its own split, and
only one total for each split is summed over the file. An element ends where
the depth returns to that of the array; its cuts are joined again.

Each text is searched once, while it is read, for both cases: that it begins outside
a string or inside one. From then on the totals are sums of stored numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions.conform import is_strict_json

CUT = "}"
JSON_SPACE = r"[ \t\r\n]*"
SPLIT = ["file", "split"]


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def _depth_change(text: Column) -> Column:
    """Brackets opened less brackets closed in a text without ``}``."""
    return _count(text, "[") + _count(text, "{") - _count(text, "]")


def _running(value: str, keys: list[str], order: str) -> Column:
    """The sum of ``value`` over all earlier rows with the same keys."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(earlier), F.lit(0))


def _measured(raw: DataFrame) -> DataFrame:
    """Add to each cut its quotes, and how it changes the depth if it begins ``outside`` or ``inside`` a string."""
    # Escaped characters are neither quotes nor brackets that count.
    out = raw.withColumn("plain", F.regexp_replace("value", r"(?s)\\.", ""))
    # A string that does not end here takes all that follows.
    out = out.withColumns({"quotes": _count(F.col("plain"), '"'), "all": _depth_change(F.col("plain")),
                           "bare": F.regexp_replace("plain", r'"[^"]*+(?:"|\z)', "")})
    # Beginning inside a string swaps what is in strings and what is not. The cut closes a bracket unless it is in a string.
    out = out.withColumns({"odd": F.col("quotes") % 2, "opened": _depth_change(F.col("bare"))})
    return out.withColumns({"outside": F.col("opened") - 1 + F.col("odd"), "inside": F.col("all") - F.col("opened") - F.col("odd")}
                           ).drop("plain", "all", "bare", "odd", "opened")


def _change(quotes_before: Column) -> Column:
    return F.when(quotes_before % 2 == 1, F.col("inside")).otherwise(F.col("outside"))


def _split_starts(cuts: DataFrame) -> DataFrame:
    """One row for each split: the quotes and the depth before it."""
    quotes = cuts.withColumn("before", _running("quotes", SPLIT, "row"))
    totals = quotes.groupBy(*SPLIT).agg(F.sum("quotes").alias("quotes"), F.sum(_change(F.col("before"))).alias("outside"),
                                        F.sum(_change(F.col("before") + 1)).alias("inside"))
    totals = totals.withColumn("split_quotes", _running("quotes", ["file"], "split"))
    totals = totals.withColumn("change", _change(F.col("split_quotes")))
    return totals.select(*SPLIT, "split_quotes", _running("change", ["file"], "split").alias("split_depth"))


def _with_ends(cuts: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``closes`` to each cut: 1 if an element of the array ends there, else 0."""
    out = cuts.join(splits, SPLIT).withColumn("quotes_before", F.col("split_quotes") + _running("quotes", SPLIT, "row"))
    out = out.withColumn("change", _change(F.col("quotes_before")))
    depth = F.col("split_depth") + _running("change", SPLIT, "row") + F.col("change")
    return out.withColumn("closes", ((depth == 1) & ((F.col("quotes_before") + F.col("quotes")) % 2 == 0)).cast("int"))


def read_json_arrays(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(elements, files) of the JSON arrays of objects under a path.

    elements: file, position (ascending, with gaps) and record, the text of each
    object. files: file and ``valid``, whether the file is one JSON array of
    objects and nothing else; elements of other files must not be used. Strings may hold
    brackets, quotes, line breaks and anything else. An array of zero objects is valid.
    """
    raw = spark.read.option("lineSep", CUT).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("size"), F.monotonically_increasing_id().alias("row"))
    cuts = _measured(raw).checkpoint()
    splits = _split_starts(cuts).checkpoint()
    ends = _with_ends(cuts, splits).groupBy(*SPLIT).agg(F.sum("closes").alias("closes"))
    splits = splits.join(ends.select(*SPLIT, _running("closes", ["file"], "split").alias("split_position")), SPLIT).checkpoint()
    placed = _with_ends(cuts, splits).withColumn("position", F.col("split_position") + _running("closes", SPLIT, "row"))

    joined = placed.groupBy("file", "position").agg(
        F.sort_array(F.collect_list(F.struct("split", "row", "value"))).alias("parts"), F.max("closes").alias("complete"),
        F.first("size").alias("size"))
    text = F.array_join(F.transform("parts", lambda p: p["value"]), CUT)
    joined = joined.select("file", "position", "complete", "size", text.alias("text"))
    # Before the first object stands the array's bracket, before each other one a comma, after the last one the end.
    lead = F.when(F.col("position") == 0, F.lit(rf"^{JSON_SPACE}\[{JSON_SPACE}")).otherwise(F.lit(rf"^{JSON_SPACE},{JSON_SPACE}"))
    record = F.concat(F.regexp_replace("text", lead, F.lit("")), F.lit(CUT))
    closing = F.when(F.col("position") == 0, F.lit(rf"^{JSON_SPACE}\[{JSON_SPACE}\]{JSON_SPACE}\z")).otherwise(F.lit(rf"^{JSON_SPACE}\]{JSON_SPACE}\z"))
    elements = joined.withColumn("record", F.when(F.col("complete") == 1, record))
    good = F.when(F.col("complete") == 1, F.regexp_like("text", lead) & F.col("record").startswith("{") & is_strict_json(F.col("record"))
                  ).otherwise(F.regexp_like("text", closing))
    elements = elements.select("file", "position", "complete", "size", "record", good.alias("good"),
                               (F.octet_length("text") + 1).alias("read")).checkpoint()
    # Only a file that ends with a cut has no text after its last one.
    files = elements.groupBy("file").agg(F.bool_and("good").alias("good"), F.min("complete").alias("ended"), F.sum("read").alias("read"),
                                         F.first("size").alias("size"))
    files = files.select("file", (F.col("good") & (F.col("ended") == 0) & (F.col("read") == F.col("size") + 1)).alias("valid")).checkpoint()
    return elements.where("complete = 1").select("file", "position", "record"), files

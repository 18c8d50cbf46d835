"""Mix sources by temperature and realise the weights as block permutations.

A source's weight is its token share raised to an exponent and normalised:
exponent 1 keeps the shares, 0 makes them equal. The exponent is bisected until
the mixture meets an entropy or a limit on how often a source is repeated.
Documents are dealt to blocks; every pass over a source takes its blocks in a
new order, and the last pass stops where the source's token budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.session import fresh_folder

BLOCKS = 1024  # per source
MAX_REPEATS = 2.0
SECTIONS, ROUNDS = 32, 5  # each round keeps one of the sections: 25 halvings in all


def text_tokens() -> Column:
    """Estimated tokens of a text: a quarter of its bytes, at least one."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4)).cast("long")


def _weights(totals: DataFrame, exponent: Column) -> DataFrame:
    """Share of the mixture per source and exponent; totals has one row for each pair."""
    power = F.exp(exponent * F.log("tokens"))
    sums = totals.groupBy("exponent").agg(F.sum(power).alias("sum"))
    return totals.join(sums, "exponent").withColumn("weight", power / F.col("sum"))


def _block_rank(pass_no: Column, seed: int) -> Column:
    """Place of a block in the order of one pass."""
    return F.xxhash64("_source", "block_no", pass_no.cast("long"), F.lit(seed))


def fit_exponent(totals: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None,
                 budget: int | None = None) -> float:
    """The exponent for source totals (source, tokens).

    With `entropy` (nats), the largest exponent whose weights have at least that
    entropy; otherwise the smallest one that repeats no source more than
    max_repeats times within the budget. Without a solution, 0 or 1.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        grid = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        tried = totals.withColumn("exponent", F.explode(F.array(*map(F.lit, grid))))
        weighted = _weights(tried, F.col("exponent")).groupBy("exponent")
        if entropy is not None:
            good = weighted.agg((-F.sum(F.col("weight") * F.log("weight")) >= entropy).alias("good"))
        else:
            whole = F.lit(budget) if budget else F.max(F.col("tokens") / F.col("weight"))
            good = weighted.agg((F.max(F.col("weight") / F.col("tokens")) * whole <= max_repeats + 1e-9).alias("good"))
        fits = {row.exponent: row.good for row in good.collect()}  # one row for each section
        if entropy is not None:
            kept = max([i for i, x in enumerate(grid) if fits.get(x)], default=0)
            low, high = grid[kept], grid[min(kept + 1, SECTIONS)]
        else:
            kept = min([i for i, x in enumerate(grid) if fits.get(x)], default=SECTIONS)
            low, high = grid[max(kept - 1, 0)], grid[kept]
    return low if entropy is not None else high


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None,
                budget: int | None = None, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """The input rows of the mixture, repeated as often as their source is, with pass_no and block_no.

    Without a budget (in tokens) the mixture is the smallest one that takes
    every document at least once. Rows with a null source form a source of
    their own; repeated rows count and are taken each by itself. An empty table
    gives an empty mixture. Sorting by (pass_no, block_rank) gives the order of
    the permutations. The columns pass_no, block_no and block_rank replace
    input columns of these names. `tokens` tells the length of a row.
    """
    own = ["pass_no", "block_no", "block_rank"]
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))  # a null source is a key too
    placed = docs.select(
        F.struct(*[c for c in docs.columns if c.lower() not in own]).alias("row"), key.alias("_source"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int").alias("block_no"),
        (text_tokens() if tokens is None else tokens).alias("_tokens"))
    folder = fresh_folder(docs.sparkSession, "mixture-blocks")
    placed.groupBy("_source", "block_no").agg(F.sum("_tokens").alias("tokens")).write.parquet(folder)
    blocks = docs.sparkSession.read.parquet(folder)
    totals = blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens"))
    exponent = fit_exponent(totals, max_repeats, entropy, budget)
    shares = _weights(totals.withColumn("exponent", F.lit(exponent)), F.lit(exponent))
    if not budget:
        budget = shares.agg(F.max(F.col("tokens") / F.col("weight"))).first()[0] or 0.0
    # A share within half a token of whole passes is whole passes.
    shares = shares.withColumn("share", F.col("weight") * budget).select(
        "_source", "share", F.col("tokens").alias("total"), F.floor((F.col("share") + 0.5) / F.col("tokens")).alias("passes")
    )
    before = F.sum("tokens").over(Window.partitionBy("_source").orderBy("_order", "block_no")) - F.col("tokens")
    left = F.col("share") - F.col("passes") * F.col("total") - before
    plan = (
        blocks.join(shares, "_source")
        .withColumn("_order", _block_rank(F.col("passes") + 1, seed))
        .select("_source", "block_no", "passes", (left / F.col("tokens")).alias("_part"))
    )
    # The block in which the budget ends gives the documents with the lowest draws.
    draw = (F.pmod(F.xxhash64("row.doc_id", F.lit(seed + 1)), F.lit(1_000_000)) + 0.5) / 1_000_000
    times = F.col("passes") + F.when(draw < F.col("_part"), 1).otherwise(0)
    return (
        placed.drop("_tokens")
        .join(plan.hint("shuffle_hash"), ["_source", "block_no"])
        .where(times > 0)
        .withColumn("pass_no", F.explode(F.sequence(F.lit(1).cast("long"), times)))
        .withColumn("block_rank", _block_rank(F.col("pass_no"), seed))
        .select("row.*", *own)
    )

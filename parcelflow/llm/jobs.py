"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import (
    exact_copies, language, licenses, mixing, near_copies, periodic_runs, pieces, quality, repeated_passages,
    secret_scan, suffix_tree, web_archives,
)

HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, folder)
    network = language.fit(docs.where(f"not {HELD_OUT}").select("doc_id", "text", "lang"))
    return language.identify_languages(docs, network).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licenses.scan_licenses(_documents(spark, folder))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each text stays."""
    return exact_copies.exact_copies(spark, _documents(spark, folder))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's piece ids, and digest of the decoded text."""
    encoded = pieces.encode_documents(_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return quality.verdicts(quality.ledger(_documents(spark, folder).select("doc_id", "text")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the pattern matches, and all spans as kind:start:end."""
    found = secret_scan.scan_secrets(_documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*secret_scan.PATTERNS))), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of the mixed sources: one row for each time a document is read."""
    return mixing.mix_sources(_documents(spark, folder).select("doc_id", "source", "text")).drop("text")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all web pages, written to archives and read back."""
    return web_archives.read_archives(web_archives.write_archives(spark, spark.read.parquet(f"{folder}/pages.parquet")))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    left = repeated_passages.remove_repeated(_documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return near_copies.near_copies(spark, _documents(spark, folder))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    held_out = F.expr("crc32(cast(doc_id as string)) % 10 = 0")
    scored = suffix_tree.score_texts(spark, _documents(spark, folder).select("doc_id", "text", (~held_out).alias("train")))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), *scored.columns[2:])


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document (ties: first start, then period), and digests of all runs and of what is left."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

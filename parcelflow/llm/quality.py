"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores the measurements
and one failure bit per rule; a policy is a versioned set of rules, so a new
policy, or the effect of leaving one rule out, is bit arithmetic over the ledger
and never reads the texts again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = "\t\n\x0b\x0c\r"  # with the space, the characters that end a word

# name: failing condition over the measurements. The position is the rule's bit;
# append new rules at the end so that stored ledgers keep their meaning.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

# Versioned policies: the rules whose failure rejects a document.
POLICIES = {
    "base": ["too_few_words", "repeated_words"],
    "2026-01": ["too_few_words", "repeated_words", "many_symbols", "repeated_lines", "odd_word_length"],
}
CURRENT_POLICY = "2026-01"


def policy_mask(policy: str) -> int:
    """The failure bits that reject a document under the policy."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that the text holds twice or more.

    Windows are sorted by hash so that equal ones are neighbours; each repeated
    window then covers three words, less what the next repeated one covers.
    """
    def repeated(sorted_windows: Column) -> Column:
        hash_at = lambda i: F.get(sorted_windows, i)["h"]
        same = lambda w, i: (hash_at(i - 1) == w["h"]) | (hash_at(i + 1) == w["h"])
        return F.transform(F.filter(sorted_windows, lambda w, i: F.coalesce(same(w, i), F.lit(False))), lambda w: w["i"])

    def covered(places: Column) -> Column:
        step = lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))
        return F.aggregate(F.transform(places, step), F.lit(0), lambda total, n: total + n)

    def windows(given: Column) -> Column:
        hashed = lambda w, i: F.struct(F.xxhash64(w, F.get(given, i + 1), F.get(given, i + 2)).alias("h"), i.alias("i"))
        return F.transform(F.slice(given, 1, F.greatest(F.size(given) - 2, F.lit(0))), hashed)

    return _with(F.sort_array(_with(words, windows)), lambda s: _with(F.sort_array(repeated(s)), covered))


def _with(value: Column, use) -> Column:
    """Evaluate `value` once and hand it to `use` as a bound variable."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def ledger(docs: DataFrame) -> DataFrame:
    """The input rows with a column `ledger`: the measurements, and `failures` with bit i set if rule i fails.

    Every row stays, repeated ones too. Null and empty texts have no words and
    fail too_few_words alone. An input column named ledger is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    plain = text
    for blank in BLANKS:
        plain = F.replace(plain, F.lit(blank), F.lit(" "))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" " + BLANKS)) != "")
    words = F.array_remove(F.split(plain, " "), "")
    measured = F.struct(
        F.size("ledger_words").cast("long").alias("n_words"),
        F.length(F.array_join("ledger_words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.size("ledger_lines").cast("long").alias("n_lines"),
        (F.size("ledger_lines") - F.size(F.array_distinct("ledger_lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("ledger_words")).cast("long").alias("n_repeat_words"),
    )
    rules = [re.sub(r"\b(n_\w+|word_chars)", r"ledger.\1", failing) for failing in RULES.values()]
    failures = F.lit(0)
    for bit, failing in enumerate(rules):
        failures = failures.bitwiseOR(F.when(F.expr(failing), F.lit(1 << bit)).otherwise(F.lit(0)))
    others = [c for c in docs.columns if c.lower() != "ledger"]
    return (
        docs.select(F.struct(*others).alias("row"), words.alias("ledger_words"), lines.alias("ledger_lines"),
                    F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"))
        .select("row", measured.alias("ledger"))
        .select("row.*", F.col("ledger").withField("failures", failures).alias("ledger"))
    )


def _rejected(policy: str) -> Column:
    return F.col("ledger.failures").bitwiseAND(F.lit(policy_mask(policy))) != 0


def kept(policy: str = CURRENT_POLICY) -> Column:
    """Whether a row of the ledger passes the base rules and the policy."""
    return ~(_rejected("base") | _rejected(policy))


def verdicts(rows: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """doc_id, the measurements, failures, base_failed and kept of every row of the ledger."""
    return rows.select("doc_id", "ledger.*", _rejected("base").alias("base_failed"), kept(policy).alias("kept"))


def ablation(rows: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents kept again without it."""
    mask, names = policy_mask(policy), list(RULES)
    failed = F.col("ledger.failures").bitwiseAND(F.lit(mask))
    counted = rows.groupBy(failed.alias("failed")).agg(F.count(F.lit(1)).alias("documents"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in POLICIES[policy]]))
    return (
        counted.select("failed", "documents", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("documents")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("documents")).otherwise(0)).alias("kept_without_rule"),
        )
    )

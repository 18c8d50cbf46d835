"""Suffix-tree scores, conversation repair and periodic runs against brute force, on small made-up rows."""

import collections
import hashlib
import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from parcelflow.llm import conversations, jobs, periodic_runs


def brute_runs(words: list) -> list:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])]
        place = 0
        for equal, stretch in itertools.groupby(same):
            size = len(list(stretch))
            if equal and size + period >= max(12, 2 * period):
                found.setdefault((place, size + period), period)
            place += size
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repeating_words(draw: random.Random) -> list:
    kinds, words = draw.choice([1, 2, 3, 40]), []
    while len(words) < draw.randrange(120):
        block = [f"w{draw.randrange(kinds)}" for _ in range(draw.randrange(1, 14))]
        words += block * draw.randrange(1, 6) + block[: draw.randrange(len(block) + 1)]
    return words


def test_runs(spark):
    draw = random.Random(4)
    texts = [None, "", " \t\n", "a b " * 13, "long " * 5000, "one two three"] + [" ".join(repeating_words(draw)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    digests = {r.doc_id: r for r in jobs.run_digests(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = brute_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        again = {k for s, n, p in runs for k in range(s + p, s + n)}
        left = b" ".join(w for k, w in enumerate(words) if k not in again).decode()
        assert [tuple(r) for r in got[i].runs] == runs
        assert (got[i].n_words, got[i].collapsed) == (len(words), left)
        start, size, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(digests[i]) == (i, len(runs), start, size, period, size and 1000 * size // period,
                                     hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest())
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def brute_repair(turns: list) -> tuple:
    """(cost, edits, repaired turns) by trying all edits that cost no more than the best found so far."""
    best = (4 * len(turns), "D" * len(turns), [])

    def go(i: int, cost: int, edits: str, kept: list) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns):
            roles = "".join(role[:1] for role, _ in kept)
            pairs = roles.removeprefix("s")
            if not roles or pairs and pairs == "ua" * (len(pairs) // 2):
                best = min(best, (cost, edits, kept))
        else:
            role, text, fault = turns[i]
            go(i + 1, cost + 4, edits + "D", kept)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                go(i + 1, cost + extra, edits + "K", [*kept, (role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, cost + 3 + extra, edits + "R", [*kept, (new, text)])
        for new in ("user", "assistant"):
            go(i, cost + 3, edits + "I", [*kept, (new, "")])

    go(0, 0, "", [])
    return best


def judged(turns: list) -> list:
    """Turns (role, text, fault) in their order."""
    out, seen = [], set()
    for _, role, text in sorted(((t is not None, t or 0), r or " ", x or " ") for t, r, x in turns):
        bare = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def made_conversations() -> dict:
    """Invented turns with every kind of damage."""
    draw, found = random.Random(9), {}
    for i in range(250):
        found[i] = [(draw.choice([None, *range(6)]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                     draw.choice(["Yes.", "No!", "Why?\n", "and so", "", None, f"Fine {draw.random()}.", "é…"])) for _ in range(draw.randrange(1, 6))]
    return found


@pytest.mark.parametrize("piece", [4096, 2])
def test_repair_is_the_cheapest(spark, monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    made = made_conversations()
    rows = [(None if i == 7 else i, *turn, "x") for i, turns in made.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(4)
    named = spark.createDataFrame([(i,) for i in [*made, 999, 999]], "conv_id long")
    got = {r.conv_id: r for r in conversations.repair_report(spark, turns, named).collect()}
    fixed = collections.defaultdict(list)
    for r in conversations.repair_conversations(spark, turns).orderBy("conv_id", "position").collect():
        fixed[r.conv_id].append((r.role, r.text))
    for i, turns in made.items():
        given, row = judged(turns), got[None if i == 7 else i]
        cost, edits, kept = brute_repair(given)
        assert (row.cost, row.audit) == (cost, edits), given
        assert fixed[row.conv_id] == kept
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [sum(f == k for *_, f in given) for k in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(given))
        numbers = {t for t, *_ in turns if t is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
    assert tuple(got[999]) == (999, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert len(got) == len(made) + 2


def test_repair_of_nothing_and_of_a_long_conversation(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE", 64)
    schema = "conv_id long, turn long, role string, text string"
    assert conversations.repair_report(spark, spark.createDataFrame([], schema)).count() == 0
    long = spark.range(3000).selectExpr("1L", "id", "if(id % 2 = 0, 'user', 'assistant')", "concat('Turn ', id, '.')").toDF(*schema.replace("long", "").replace("string", "").replace(" ", "").split(","))
    row = conversations.repair_report(spark, long.where("turn <> 1001")).first()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (1, 1, 3, "K" * 1001 + "I" + "K" * 1998)

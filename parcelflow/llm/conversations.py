"""Repair the turns of damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Every turn is kept (K), gets another role (R) or is
deleted (D), and empty turns can be inserted (I). Only four states matter along
the way: nothing kept yet, or the role kept last.

The best edits are found by divide and conquer: costs from the front and costs
from the back, one for each state, meet in the middle of a conversation; the best
state there splits it into two smaller problems. So no table of all turns and
states is kept. Long conversations are cut into pieces of PIECE turns first. Each
piece is reduced to its costs from state to state, the crossings between pieces are
chosen by the same search, and the pieces are then repaired on their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from parcelflow.session import fresh_folder

PIECE = 4096  # turns
STATES = range(4)  # nothing kept, then system, user or assistant kept last
START, SYSTEM, USER, ASSISTANT = STATES
FOLLOWS = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs
CLOSING = {START: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}  # inserted after the last turn
INITIALS = " sua"
FAULTS = ["", "blank", "duplicate", "truncated"]
NEVER = float("inf")

# A step from state to state: {(from, to): (cost, edits)}. For a piece, the edits are
# replaced by their rank among those that begin in the same state.
Step = dict[tuple[int, int], tuple[float, object]]


def turn_step(role: int, fault: int) -> Step:
    """Cheapest edits of one turn between any two states; of equally cheap ones, the first in ASCII order."""
    step: Step = {}

    def offer(begin: int, end: int, cost: int, edits: str) -> None:
        step[begin, end] = min(step.get((begin, end), (NEVER, "")), (cost, edits))

    for begin in STATES:
        offer(begin, begin, DELETE, "D")
        if FAULTS[fault] in ("blank", "duplicate"):
            continue
        extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
        inserted = ASSISTANT if begin == USER else USER
        for before, cost, edits in ((begin, 0, ""), (inserted, INSERT, "I")):
            if (before, role) in FOLLOWS:
                offer(begin, role, cost + extra, edits + "K")
            for new in (USER, ASSISTANT):
                if (before, new) in FOLLOWS:
                    offer(begin, new, cost + REROLE + extra, edits + "R")
    return step


TURNS = [turn_step(role, fault) for role in STATES for fault in range(len(FAULTS))]


def forward(steps: list[Step], begin: int) -> dict[int, tuple[float, int]]:
    """Cost of reaching each state from `begin`, and its rank by the ASCII order of the edits.

    No edits are the beginning of others here: all hold as many K, R and D and end
    with one. So ranks decide, whatever follows.
    """
    reached = {begin: (0, 0)}
    for step in steps:
        best: dict[int, tuple] = {}
        for (a, b), (cost, edits) in step.items():
            if a in reached:
                so_far, rank = reached[a]
                way = (so_far + cost, rank, edits)
                if b not in best or way < best[b]:
                    best[b] = way
        order = sorted(best, key=lambda state: best[state][1:])
        reached = {state: (best[state][0], rank) for rank, state in enumerate(order)}
    return reached


def backward(steps: list[Step], end: int) -> dict[int, float]:
    """Cost of reaching `end` from each state."""
    left = {end: 0.0}
    for step in reversed(steps):
        before: dict[int, float] = {}
        for (a, b), (cost, _) in step.items():
            if b in left:
                before[a] = min(before.get(a, NEVER), cost + left[b])
        left = before
    return left


def crossings(steps: list[Step], begin: int, end: int) -> list[int]:
    """The state after each step on the cheapest way from begin to end, the first in ASCII order of its edits."""
    if len(steps) < 2:
        return [end] * len(steps)
    middle = len(steps) // 2
    ahead, back = forward(steps[:middle], begin), backward(steps[middle:], end)
    meet = min(ahead.keys() & back.keys(), key=lambda state: (ahead[state][0] + back[state], ahead[state][1]))
    return crossings(steps[:middle], begin, meet) + crossings(steps[middle:], meet, end)


@lru_cache(100_000)
def piece_step(turns: bytes) -> Step:
    """Costs and ranks of a piece of turns, each given by its number in TURNS."""
    steps = [TURNS[t] for t in turns]
    return {(begin, end): found for begin in STATES for end, found in forward(steps, begin).items()}


@lru_cache(100_000)
def piece_edits(turns: bytes, begin: int, end: int) -> list[str]:
    """Edits of every turn of a piece."""
    steps = [TURNS[t] for t in turns]
    states = [begin, *crossings(steps, begin, end)]
    return [step[a, b][1] for step, a, b in zip(steps, states, states[1:])]


def piece_states(pieces: list[Step]) -> list[int]:
    """The state before the first piece of a whole conversation, and after each one."""
    reached = forward(pieces, START)
    end = min(reached, key=lambda state: (reached[state][0] + INSERT * len(CLOSING[state]), reached[state][1]))
    return [START, *crossings(pieces, START, end)]


def _mapped(rows: DataFrame, change: Callable[[dict], dict], columns: dict[str, pa.DataType], schema: str) -> DataFrame:
    """Every row through a function of dictionaries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([change(row) for row in batch.to_pylist()], pa.schema(list(columns.items())))

    return rows.mapInArrow(run, schema)


def _solved(kinds: DataFrame, folder: str) -> DataFrame:
    """place, kind and edits of turns (conv_id, place, kind)."""
    spark, ints = kinds.sparkSession, pa.list_(pa.int64())
    piece = F.floor(F.col("place") / PIECE).alias("piece")
    pieces = kinds.groupBy("conv_id", piece).agg(F.sort_array(F.collect_list(F.struct("place", "kind"))).alias("turns"))
    pieces = pieces.select("conv_id", F.col("turns")[0]["place"].alias("first"), "turns")

    def reduce(row: dict) -> dict:
        ways = piece_step(bytes(t["kind"] for t in row["turns"]))
        return {"first": row["first"], "ways": [n for (a, b), (cost, rank) in ways.items() for n in (a, b, int(cost), rank)]}

    def choose(row: dict) -> dict:
        steps = [{(a, b): (cost, rank) for a, b, cost, rank in zip(*[iter(p["ways"])] * 4)} for p in row["pieces"]]
        return {"firsts": [p["first"] for p in row["pieces"]], "states": piece_states(steps)}

    def repair(row: dict) -> dict:
        edits = list(piece_edits(bytes(t["kind"] for t in row["turns"]), row["begin"], row["end"]))
        if row["last"]:
            edits[-1] += CLOSING[row["end"]]
        return {"places": [t["place"] for t in row["turns"]], "kinds": [t["kind"] for t in row["turns"]], "edits": edits}

    pieces.write.parquet(f"{folder}/pieces")
    pieces = spark.read.schema(pieces.schema).parquet(f"{folder}/pieces")
    # Only costs from state to state meet here: a few numbers for each piece of a conversation.
    reduced = _mapped(pieces.select("first", "turns"), reduce, {"first": pa.int64(), "ways": ints}, "first long, ways array<long>")
    whole = (pieces.select("conv_id", "first").join(reduced, "first").groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("first", "ways"))).alias("pieces")).select("pieces"))
    states = _mapped(whole, choose, {"firsts": ints, "states": ints}, "firsts array<long>, states array<long>")
    states = states.select("states", F.posexplode("firsts").alias("n", "first")).select(
        "first", F.expr("states[n]").alias("begin"), F.expr("states[n + 1]").alias("end"), F.expr("n + 2 = size(states)").alias("last"))
    solved = _mapped(pieces.select("first", "turns").join(states, "first"), repair,
                     {"places": ints, "kinds": ints, "edits": pa.list_(pa.string())}, "places array<long>, kinds array<long>, edits array<string>")
    return solved.select(F.explode(F.arrays_zip("places", "kinds", "edits")).alias("t")).select("t.places", "t.kinds", "t.edits").toDF("place", "kind", "edits")


def _edited(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Turns in order, each after a row with its edits; a task streams whole conversations, however long."""
    folder = fresh_folder(spark, "conversations")
    order = ["conv_id", "turn", "role", "text"]
    filled = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    # The last key deals out rows that are equal in all others.
    dealt = filled.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order, "row")
    placed = dealt.sortWithinPartitions(*order).drop("row").withColumn("place", F.monotonically_increasing_id())
    placed.write.parquet(f"{folder}/turns")
    placed = spark.read.schema(placed.schema).parquet(f"{folder}/turns")

    firsts = placed.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest")).agg(F.min("place").alias("place"))
    ending = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    judged = placed.select("conv_id", "place", F.substring("role", 1, 1).alias("initial"), ending.alias("ending")).join(
        firsts.select("place", F.lit(True).alias("is_new")), "place", "left")
    fault = F.expr("case when ending = '' then 1 when is_new is null then 2 when ending not in ('.', '!', '?') then 3 else 0 end")
    role = F.expr(f"case when initial in ('s', 'u', 'a') then instr('{INITIALS}', initial) - 1 else 0 end")
    edits = _solved(judged.select("conv_id", "place", (role * len(FAULTS) + fault).alias("kind")), folder)
    edits = placed.select("conv_id", "place").join(edits, "place")

    rows = placed.unionByName(edits, allowMissingColumns=True)
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", F.col("edits").isNull())


def _repaired(rows: Iterator[dict], report: dict) -> Iterator[tuple[str, str]]:
    """(role, text) of the repaired turns of one conversation; the report is filled on the way."""
    marked, kept, before, low, high, distinct = {}, "", None, None, None, 0
    for row in rows:
        if row["edits"] is not None:
            marked = row
            continue
        if row["place"] is None:  # names the conversation only
            continue
        turn, role, fault = row["turn"], row["role"], FAULTS[marked["kind"] % len(FAULTS)]
        if turn is not None:  # turns come in ascending order
            low, distinct, high = turn if low is None else low, distinct + (turn != high), turn
        if fault:
            report[fault] += 1
        report["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        for edit in marked["edits"]:
            report["audit"].append(edit)
            report["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            if edit in "KR" and fault == "truncated":
                report["cost"] += TRUNCATED
            if edit != "D":
                name = role if edit == "K" else "assistant" if kept == "u" else "user"
                kept = name[:1]
                yield name, "" if edit == "I" else row["text"]
    report["gaps"] = 0 if low is None else high - low + 1 - distinct


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"])


def _new_report() -> dict:
    return dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0) | {"audit": []}


def repair_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, position from 0, role, text) of turns (conv_id, turn, role, text).

    Turns are taken by turn, nulls first, then role and text. Null roles and texts
    count as one space, a null conv_id as one more conversation. A turn's fault is the
    first of: blank (nothing but ASCII white space), duplicate (role and text seen
    earlier), truncated (the last other character is none of .!?). Blank and duplicate
    turns are deleted. Of equally cheap repairs the first in ASCII order of its edits is taken.
    Conversations of which nothing is left have no rows; other columns are ignored.
    """
    id_type = turns.schema["conv_id"].dataType

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in _by_conversation(batches):
            numbered = enumerate(_repaired(rows, _new_report()))
            while chunk := [(conv_id, n, role, text) for n, (role, text) in islice(numbered, 1000)]:
                types = [to_arrow_type(id_type), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk), types)], ["conv_id", "position", "role", "text"])

    return _edited(spark, turns, None).mapInArrow(stream, f"conv_id {id_type.simpleString()}, position long, role string, text string")


def repair_report(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What :func:`repair_conversations` finds and does, one row for each conversation.

    gaps (numbers missing between the least and greatest turn), blank, duplicate,
    truncated, illegal (neighbouring roles that may not follow each other), cost,
    audit (the edits K, R, D and I in order) and repaired_sha256 (of the repaired
    turns as role:text lines). Conversations named in the second table but without
    turns have zeros, an empty audit and the digest of nothing.
    """
    id_type = turns.schema["conv_id"].dataType
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", *counts, "audit", "repaired_sha256"]
        types = [to_arrow_type(id_type), *[pa.int64()] * len(counts), pa.string(), pa.string()]

        def told() -> Iterator[tuple]:
            for conv_id, rows in _by_conversation(batches):
                report, digest = _new_report(), hashlib.sha256()
                for n, (role, text) in enumerate(_repaired(rows, report)):
                    digest.update(f"{chr(10) if n else ''}{role}:{text}".encode())
                yield conv_id, *[report[c] for c in counts], "".join(report["audit"]), digest.hexdigest()

        found = told()
        while chunk := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk), types)], names)

    schema = f"conv_id {id_type.simpleString()}, {' long, '.join(counts)} long, audit string, repaired_sha256 string"
    return _edited(spark, turns, conversations).mapInArrow(stream, schema)

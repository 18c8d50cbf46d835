"""Find passages that occur more than once in a corpus by the hashes of their word windows.

Every window of WINDOW words is hashed and meets its equals in a block, the
range of windows that one task indexes. A window found elsewhere is a copy of the
earliest such place; neighbouring copies whose sources go on alike are joined into
a factor. A factor is at least one window long, so its words are a duplicate span.

Windows are dealt to blocks by the smallest hash among the short word runs they
contain. Equal windows share it, and so do neighbouring windows, which therefore
travel together in runs. A window that repeats inside one scan task is settled
there and sent once, so windows inside a frequent passage add one entry per task
to their block. Windows across its edges differ from copy to copy, yet share a
short run. So all windows are counted by run first, and a run with more windows than
a block should hold is dealt to several blocks by the window hash, which equal
windows share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.hashing import grouped, in_small_batches, mix, words_of

WINDOW = 35
RUN = 8  # words whose smallest hash in a window picks its block
BLOCKS_PER_PARTITION = 4  # a task holds one block at a time
CELLS = 1 << 16  # ranges of run hashes whose windows are counted
TASK_WINDOWS = 250_000  # windows held by a scan task before it sends them
FACTOR = "doc_id bigint, start bigint, windows bigint, from_doc bigint, from_start bigint"


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every `size` neighbours, in log2(size) passes."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _windows(texts: pa.Array, ids: np.ndarray, size: int) -> np.ndarray:
    """Rows (hash, smallest run hash, doc_id, first word) of all windows of the texts."""
    words = words_of(texts)
    run = min(RUN, size)
    hashes, text, place = words.windows(size)
    runs, _, _ = words.windows(run)
    # Runs of a text are as many as its windows and size - run more.
    first_run = np.cumsum(np.maximum(words.counts() - run + 1, 0)) - np.maximum(words.counts() - run + 1, 0)
    smallest = _sliding_min(runs, size - run + 1) if len(runs) > size - run else runs[:0]
    # Smallest hashes crowd near zero; mixed again, they spread over all blocks.
    return np.stack([hashes, mix(smallest[first_run[text] + place]), ids[text].view(np.uint64), place.astype(np.uint64)])


def _cell(smallest: np.ndarray) -> np.ndarray:
    """Which of the CELLS a run hash is counted in."""
    return (smallest >> np.uint64(48)).astype(np.int64)


def _parts(windows: DataFrame, size: int, blocks: int) -> np.ndarray:
    """Per cell: among how many blocks its windows are dealt, so that none gets much more than its share."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in grouped(batches):
            cells += np.bincount(_cell(_windows(batch.column("text"), batch.column("doc_id").to_numpy(), size)[1]), minlength=CELLS)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], ["cell", "windows"])

    counted = in_small_batches(windows).mapInArrow(count, "cell long, windows long").groupBy("cell").agg(F.sum("windows").alias("windows"))
    counts = np.zeros(CELLS, np.int64)
    for cell, n in counted.collect():  # at most CELLS rows
        counts[cell] = n
    # A cell of average size stays whole: neighbouring windows that travel together take less room.
    share = max(counts.sum() // min(blocks, CELLS), 1) * 2
    return (1 + counts // share).astype(np.uint64)


def _copies(hashes: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows with an equal one elsewhere, in hash order; for each the earliest other one; and the first of each hash."""
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]]) if len(order) else order
    sizes = np.diff(np.r_[starts, len(order)])
    order = order[np.repeat(sizes > 1, sizes)]
    order = order[np.lexsort((place[order], doc[order], hashes[order]))]
    sizes = sizes[sizes > 1]
    first = np.cumsum(sizes) - sizes
    other = np.repeat(order[first], sizes)
    other[first] = order[first + 1]
    return order, other, order[first]


def _factors(doc: np.ndarray, place: np.ndarray, from_doc: np.ndarray, from_place: np.ndarray) -> np.ndarray:
    """Join copied windows into factors: rows of FACTOR, as long as both sides go on alike."""
    order = np.lexsort((place, doc))
    rows = np.stack([doc[order], place[order], from_doc[order], from_place[order]])
    if not len(order):
        return np.zeros((5, 0), np.int64)
    goes_on = (np.diff(rows) == np.array([[0], [1], [0], [1]])).all(axis=0)
    starts = np.flatnonzero(np.r_[True, ~goes_on])
    windows = np.diff(np.r_[starts, len(order)])
    return np.stack([rows[0, starts], rows[1, starts], windows, rows[2, starts], rows[3, starts]])


def _deal(windows: np.ndarray, blocks: int, parts: np.ndarray) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Settle repeats inside the task; yield (block, window hashes, runs, settled factors)."""
    hashes, smallest = windows[:2]
    doc, place = windows[2].view(np.int64), windows[3].view(np.int64)
    copied, other, firsts = _copies(hashes, doc, place)
    settled = _factors(doc[copied], place[copied], doc[other], place[other])
    sent = np.ones(len(hashes), bool)
    sent[copied] = False
    sent[firsts] = True
    asks = np.ones(len(hashes), np.int64)
    asks[firsts] = 0
    split = parts[_cell(smallest)]
    key = np.where(split > 1, mix(smallest + hashes % split), smallest)
    block = (key >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    order = np.flatnonzero(sent)
    order = order[np.argsort(block[order].astype(np.int32), kind="stable")]
    if not len(order):
        return
    runs = np.stack([block[order].view(np.int64), doc[order], place[order], asks[order]])
    goes_on = (np.diff(runs) == np.array([[0], [0], [1], [0]])).all(axis=0)
    starts = np.flatnonzero(np.r_[True, ~goes_on])
    runs = np.concatenate([runs[:, starts], np.diff(np.r_[starts, len(order)])[None]])
    cuts = np.flatnonzero(np.r_[True, np.diff(runs[0]) > 0, True])
    for begin, end in zip(cuts, cuts[1:]):
        last = starts[end] if end < len(starts) else len(order)
        yield int(runs[0, begin]), hashes[order[starts[begin] : last]].tobytes(), runs[1:, begin:end].tobytes(), settled.tobytes()
        settled = settled[:, :0]


def find_factors(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Factors of every document: its words from `start` on repeat those of from_doc from from_start on.

    A factor covers `windows` + window - 1 words. Windows are compared by 64-bit
    hashes. Rows without doc_id are left out; rows that repeat a doc_id are
    read as further copies of its text.
    """
    blocks = BLOCKS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    windows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    parts = _parts(windows, window, blocks)
    names = ["block", "hashes", "runs", "settled"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def sent() -> pa.RecordBatch:
            rows = list(_deal(np.concatenate(held, axis=1), blocks, parts))
            types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in grouped(batches):
            held.append(_windows(batch.column("text"), batch.column("doc_id").to_numpy(), window))
            count += held[-1].shape[1]
            if count >= TASK_WINDOWS:
                yield sent()
                held, count = [], 0
        if count:
            yield sent()

    def factor(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        runs = np.concatenate([np.frombuffer(r, np.int64).reshape(4, -1) for r in table.column("runs").to_pylist()], axis=1)
        settled = [np.frombuffer(r, np.int64).reshape(5, -1) for r in table.column("settled").to_pylist()]
        doc, start, asks, count = runs
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        doc, place, asks = np.repeat(doc, count), np.repeat(start, count) + within, np.repeat(asks, count)
        copied, other, _ = _copies(join("hashes", np.uint64), doc, place)
        asking = asks[copied] == 1
        copied, other = copied[asking], other[asking]
        rows = np.concatenate([_factors(doc[copied], place[copied], doc[other], place[other]), *settled], axis=1)
        return pa.table([pa.array(r) for r in rows], ["doc_id", "start", "windows", "from_doc", "from_start"])

    return in_small_batches(windows).mapInArrow(deal, "block int, hashes binary, runs binary, settled binary").groupBy("block").applyInArrow(factor, FACTOR)


def remove_repeated(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed, kept_text: every row without the words of its factors.

    The kept words are joined by single spaces. Every copy of a repeated passage
    goes, the first one too. Null and empty texts have no words; rows without
    doc_id keep all of theirs. An empty table gives no rows.
    """
    span = F.struct("start", (F.col("start") + F.col("windows") + (window - 1)).alias("end"))
    spans = find_factors(docs, window).groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    joined = docs.select(F.col("doc_id").cast("long"), "text").join(spans.hint("shuffle_hash"), "doc_id", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in grouped(batches):
            total, removed, kept = [], [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                words = (text or b"").split()  # bytes split at exactly the six white-space characters
                total.append(len(words))
                if spans:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, [s["start"] for s in spans], 1)
                    np.add.at(edges, [s["end"] for s in spans], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    return in_small_batches(joined).mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string")

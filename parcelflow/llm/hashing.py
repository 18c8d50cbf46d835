"""Vectorised word and word-window hashes over Arrow string columns.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Hashes are 64-bit polynomial
sums over wrapping integers, finished by a bit mixer; equal word sequences
always get equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

GROUP_BYTES = 1 << 18
BATCH_ROWS = 1000
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64."""
    made = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        power = np.full(n + 1, factor, np.uint64)
        power[0] = 1
        made.append(np.cumprod(power))
    return made[0], made[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span values[start:end], independent of where it stands."""
    up, down = _powers(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of a group of texts: hash of each word, and where each text's words begin."""

    hashes: np.ndarray
    first: np.ndarray  # one more entry than texts

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text number and first word (within its text) of every full window."""
        count = np.maximum(self.counts() - size + 1, 0)
        text = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        start = self.first[text] + place
        return _span_hashes(self.hashes, start, start + size), text, place

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of every window; a shorter text is one window by itself."""
        hashes, text, _ = self.windows(size)
        short = np.flatnonzero((self.counts() > 0) & (self.counts() < size))
        whole = _span_hashes(self.hashes, self.first[short], self.first[short + 1])
        text = np.concatenate([text, short])
        order = np.argsort(text, kind="stable")
        return np.concatenate([hashes, whole])[order], text[order]


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Hash the words of an Arrow string array; null texts have no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    values = _BYTE_VALUES[_LOWER[data] if lower else data]
    return Words(_span_hashes(values, start, end), np.searchsorted(start, offsets))


def in_small_batches(texts: DataFrame) -> DataFrame:
    """The same rows, sent to Python BATCH_ROWS at a time: the session's default suits narrow rows, not long texts."""
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return texts


def grouped(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slice batches into groups of about GROUP_BYTES of text; a longer text is a group of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)

"""Find stretches of words that repeat with a period, by internal pattern matching.

A run is a stretch of consecutive words whose smallest period fits at least
twice into it, and which no neighbouring word extends. Two words a period
apart in a run are equal, so a short block near its start occurs again one
period later:

1. The text is cut into dyadic blocks: 4, 8, 16, ... words at multiples of their length.
2. Suffixes that share a block stand together in the suffix array. A wavelet
   matrix over it answers range successor queries: where does this block occur
   next, from a given word on?
3. The occurrences of a block in a window no longer than itself form an
   arithmetic progression, so the first, the second and the last one give all.
   Their distances are candidate periods.
4. Each candidate is extended to both sides by comparing blocks from long to short.

The work for a text of n words is n log n in the worst case, and close to n in
texts that repeat little.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelflow.llm.hashing import grouped

LEAST_LENGTH = 12  # words of the shortest run
BLOCK = 4  # words of the shortest block; with blocks at every second word it finds all periods below 2 * BLOCK


class WaveletMatrix:
    """Order statistics of any range of a permutation of 0..n-1."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, len(values).bit_length()))):
            ones = (values >> bit) & 1
            zeros = np.r_[0, np.cumsum(1 - ones)]
            self.levels.append((bit, zeros))
            values = np.r_[values[ones == 0], values[ones == 1]]

    def below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in [low, high) are less than the bound."""
        less = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            one = ((bound >> bit) & 1).astype(bool)
            left, right = zeros[low], zeros[high]
            less += np.where(one, right - left, 0)
            low, high = np.where(one, zeros[-1] + low - left, left), np.where(one, zeros[-1] + high - right, right)
        return less

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of each rank (from 0) in [low, high)."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            left, right = zeros[low], zeros[high]
            one = rank >= right - left
            value |= one.astype(np.int64) << bit
            rank = np.where(one, rank - (right - left), rank)
            low, high = np.where(one, zeros[-1] + low - left, left), np.where(one, zeros[-1] + high - right, right)
        return value


class Blocks:
    """Names for the stretches of 4, 8, 16, ... words, and the suffix array of those that occur again."""

    def __init__(self, words: np.ndarray):
        self.words, names = words, words
        for step in (1, 2):  # stretches of 2, then of 4 words
            pairs = names[:-step] * (len(words) + 1) + names[step:]
            names = np.unique(pairs, return_inverse=True)[1]
        again = np.bincount(names)[names] > 1
        self.places = np.flatnonzero(again)  # words where a repeated block begins
        suffixes = self.places[np.argsort(names[self.places], kind="stable")]
        self.names, self.sizes, keys = [], [], names[suffixes]
        while True:
            head = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
            sizes = np.diff(np.r_[head, len(keys)])
            named = -1 - np.arange(len(words))  # a block that occurs once equals no other
            named[suffixes] = np.where(np.repeat(sizes, sizes) > 1, np.repeat(head, sizes), named[suffixes])
            self.names.append(named)
            self.sizes.append(np.bincount(head, sizes, minlength=len(keys)).astype(np.int64))
            if not (sizes > 1).any():
                break
            length = BLOCK << (len(self.names) - 1)
            after = np.where(suffixes + length < len(words), named[np.minimum(suffixes + length, len(words) - 1)], -1 - len(words) - suffixes)
            keys = np.repeat(head, sizes) * (4 * len(words) + 1) + after + 2 * len(words)
            order = np.argsort(keys, kind="stable")
            suffixes, keys = suffixes[order], keys[order]
        self.matrix = WaveletMatrix(np.searchsorted(self.places, suffixes))

    def occurrences(self, level: int, at: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word, distance) of blocks at the given words and their occurrences `low` to `high` - 1 words later."""
        head = self.names[level][at]
        at, head = at[head >= 0], head[head >= 0]
        end = head + self.sizes[level][head]
        before = self.matrix.below(head, end, np.searchsorted(self.places, at + low))
        found = self.matrix.below(head, end, np.searchsorted(self.places, at + high)) - before
        at, head, end, before, found = (a[found > 0] for a in (at, head, end, before, found))
        occurrence = lambda rank: self.places[self.matrix.ranked(head, end, rank)]
        first, last = occurrence(before), occurrence(before + found - 1)
        step = (last - first) // np.maximum(found - 1, 1)
        # A block that occurs three times here repeats with that step itself. If the stretch goes on
        # from the block to its occurrences, their distances are multiples of the step, a period found elsewhere.
        many = np.flatnonzero(found > 2)
        same = step[many] + self.extend(at[many], at[many] + step[many])[1] >= first[many] - at[many] + (BLOCK << level)
        new = np.ones(len(at), bool)
        new[many[same]] = False
        at, first, step, found = at[new], first[new], step[new], found[new]
        nth = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
        return np.repeat(at, found), np.repeat(first - at, found) + nth * np.repeat(step, found)

    def extend(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words before, and from, the two positions are pairwise equal."""
        count = len(self.words)
        back, ahead = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
        steps = [(BLOCK << level, self.names[level]) for level in reversed(range(len(self.names)))]
        for length, names in [*steps, *[(1, self.words)] * (BLOCK - 1)]:
            a, b = left - back - length, right - back - length
            back += np.where((a >= 0) & (names[np.maximum(a, 0)] == names[np.maximum(b, 0)]), length, 0)
            a, b = left + ahead, np.minimum(right + ahead, count - 1)
            ahead += np.where((right + ahead < count) & (names[a] == names[b]), length, 0)
        return back, ahead


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of numbered words (each below its length), by start, then period."""
    none = np.zeros((0, 3), np.int64)
    if len(words) < LEAST_LENGTH:
        return none
    blocks, found = Blocks(words.astype(np.int64)), [none]
    if not len(blocks.places):
        return none
    for level in range(len(blocks.names)):
        length = BLOCK << level
        windows = [(length, 2 * length, 3 * length), (length, 3 * length, 4 * length)]
        if not level:
            windows += [(2, 1, 1 + length), (2, 1 + length, 2 * length)]
        for grid, low, high in windows:
            at, period = blocks.occurrences(level, blocks.places[blocks.places % grid == 0], low, high)
            back, ahead = blocks.extend(at, at + period)
            size = back + ahead + period
            good = size >= np.maximum(LEAST_LENGTH, 2 * period)
            found.append(np.stack([at - back, size, period], axis=1)[good])
    runs = np.unique(np.concatenate(found), axis=0)
    smallest = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]
    runs = runs[smallest]  # a stretch has the multiples of its period as well
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs (start, length, period) and collapsed: the words without what runs repeat.

    Words are separated by ASCII white space and compared exactly. A word goes
    when it lies in a run beyond that run's first period; the others are joined
    by one space. Null and empty texts have no words. Rows that repeat a doc_id
    are handled one by one; other columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in grouped(batches):
            texts = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
            fresh, numbers = count(), []
            for words in texts:  # numbers are not shared between texts, so no run crosses their border
                own: dict[bytes, int] = {}
                numbers += [own[w] if w in own else own.setdefault(w, next(fresh)) for w in words]
            runs = find_runs(np.array(numbers, np.int64))
            first = np.r_[0, np.cumsum([len(words) for words in texts])]
            cuts = np.searchsorted(runs[:, 0], first)
            change = np.zeros(first[-1] + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change) == 0
            rows = []
            for i, words in enumerate(texts):
                own = runs[cuts[i] : cuts[i + 1]] - [first[i], 0, 0]
                if len(own):
                    words = [w for w, k in zip(words, kept[first[i] :]) if k]
                rows.append({"n_words": len(texts[i]), "runs": [dict(zip(("start", "length", "period"), r)) for r in own.tolist()],
                             "collapsed": b" ".join(words).decode()})
            run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            made = pa.Table.from_pylist(rows, pa.schema([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())]))
            yield from pa.table([batch.column("doc_id"), *made.columns], ["doc_id", *made.column_names]).combine_chunks().to_batches()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")

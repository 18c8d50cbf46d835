"""Identify languages with a bidirectional gated recurrent network over bytes.

The network reads texts as runs of WINDOW bytes, gives every byte a probability
for each language, and a document gets the mean over its bytes. It is trained on
the Spark driver in numpy, by backpropagation through time, on a bounded sample
of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.hashing import grouped, in_small_batches

WINDOW = 96
HIDDEN = 8  # units for each direction
CACHED_WINDOWS = 1024  # windows read at once, so that their states stay in the processor's cache
SAMPLE_TEXTS, SAMPLE_BYTES = 4000, 960  # bound of the training sample
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_network(languages: list[str], seed: int = 0) -> dict:
    """Random weights; index 0 of the first axis reads forwards, 1 backwards."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    return {
        "languages": languages,
        "bytes": draw(2, 3 * HIDDEN, 257),  # input part of the update, reset and candidate gates; 256 pads
        "gates": draw(2, 2 * HIDDEN, HIDDEN),
        "state": draw(2, HIDDEN, HIDDEN),
        "out": draw(len(languages), 2 * HIDDEN),
        "bias": np.zeros((len(languages), 1), np.float32),
    }


def _read(network: dict, way: int, codes: np.ndarray, hidden: np.ndarray, keep: list | None = None) -> None:
    """Write the state after every byte into hidden (time, HIDDEN, window). `keep` collects what training needs."""
    inputs, gates, state = network["bytes"][way], network["gates"][way], network["state"][way]
    h = np.zeros((HIDDEN, codes.shape[1]), np.float32)
    for t in range(len(codes))[:: -1 if way else 1]:
        x = np.take(inputs, codes[t], axis=1, mode="wrap")
        zr = _sigmoid(x[: 2 * HIDDEN] + gates @ h)
        z, r = zr[:HIDDEN], zr[HIDDEN:]
        candidate = np.tanh(x[2 * HIDDEN :] + state @ (r * h))
        if keep is not None:
            keep.append((t, h, z, r, candidate))
        h = h + z * (candidate - h)
        hidden[t] = h


def label_bytes(network: dict, codes: np.ndarray, kept: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language at every byte (time, language, window), and the hidden states."""
    hidden = np.empty((len(codes), 2 * HIDDEN, codes.shape[1]), np.float32)
    for way in (0, 1):
        _read(network, way, codes, hidden[:, way * HIDDEN : (way + 1) * HIDDEN], kept[way])
    scores = np.stack([network["out"] @ states for states in hidden]) + network["bias"]
    power = np.exp(scores - scores.max(axis=1, keepdims=True))
    return power / power.sum(axis=1, keepdims=True), hidden


def gradients(network: dict, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
    """Mean loss per byte and its gradients by backpropagation through time."""
    kept: tuple[list, list] = ([], [])
    probability, hidden = label_bytes(network, codes, kept)
    real = codes < 256
    each = np.arange(codes.shape[1])
    loss = -(np.log(probability[:, labels, each] + 1e-9) * real).sum() / real.sum()
    error = probability
    error[:, labels, each] -= 1
    error *= (real / np.float32(real.sum()))[:, None, :]
    grads = {name: np.zeros_like(value) for name, value in network.items() if name != "languages"}
    grads["out"] = np.einsum("tlb,thb->lh", error, hidden, optimize=True)
    grads["bias"] = error.sum(axis=(0, 2))[:, None]
    back = np.stack([network["out"].T @ e for e in error])
    for way in (0, 1):
        gates, state = network["gates"][way], network["state"][way]
        carry = np.zeros((HIDDEN, codes.shape[1]), np.float32)
        at_input = np.empty((len(codes), 3 * HIDDEN, codes.shape[1]), np.float32)
        for t, h, z, r, candidate in reversed(kept[way]):
            dh = carry + back[t, way * HIDDEN : (way + 1) * HIDDEN]
            d_candidate = dh * z * (1 - candidate**2)
            d_reset_h = state.T @ d_candidate
            d_zr = np.concatenate([dh * (candidate - h) * z * (1 - z), d_reset_h * h * r * (1 - r)])
            grads["state"][way] += d_candidate @ (r * h).T
            grads["gates"][way] += d_zr @ h.T
            at_input[t] = np.concatenate([d_zr, d_candidate])
            carry = dh * (1 - z) + d_reset_h * r + gates.T @ d_zr
        for unit in range(3 * HIDDEN):
            grads["bytes"][way, unit] = np.bincount(codes.ravel(), at_input[:, unit].ravel(), 257)
    return float(loss), grads


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte codes (WINDOW, windows), padded with 256, and the text number of each window."""
    sizes = np.array([len(t) for t in texts])
    count = -(-sizes // WINDOW)
    codes = np.full(count.sum() * WINDOW, 256, np.int64)
    start = np.repeat((np.cumsum(count) - count) * WINDOW - (np.cumsum(sizes) - sizes), sizes)
    codes[np.arange(sizes.sum()) + start] = np.frombuffer(b"".join(texts), np.uint8)
    return codes.reshape(-1, WINDOW).T, np.repeat(np.arange(len(texts)), count)


def train(texts: list[str], labels: list[str], steps: int = 500, batch: int = 256, rate: float = 0.01, seed: int = 0) -> dict:
    """Fit a network with Adam on windows of the texts, languages drawn equally often."""
    languages = sorted(set(labels))
    network = new_network(languages, seed)
    codes, text = windows_of([t.encode() for t in texts])
    label = np.array([languages.index(x) for x in labels])[text]
    by_label = [np.flatnonzero(label == i) for i in range(len(languages))]
    rng = np.random.default_rng(seed)
    moments = {name: [np.zeros_like(v), np.zeros_like(v)] for name, v in network.items() if name != "languages"}
    for step in range(1, steps + 1):
        drawn = np.concatenate([rng.choice(own, batch // len(languages) + 1) for own in by_label])
        _, grads = gradients(network, codes[:, drawn], label[drawn])
        size = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
        for name, g in grads.items():
            g = g * min(1.0, 1.0 / (size + 1e-9))
            first, second = moments[name]
            first += 0.1 * (g - first)
            second += 0.01 * (g**2 - second)
            step_rate = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            network[name] = (network[name] - step_rate * first / (np.sqrt(second) + 1e-8)).astype(np.float32)
    return network


def _quota(counts: list[int]) -> int:
    """The most texts a language may give so that all together stay within SAMPLE_TEXTS; at least one."""
    left = SAMPLE_TEXTS
    for place, count in enumerate(sorted(counts)):
        quota = left // (len(counts) - place)
        if count > quota:
            return max(quota, 1)
        left -= count
    return max(counts)


def fit(labelled: DataFrame) -> dict | None:
    """Train on a sample of rows with text and lang: the lowest hashes of each language.

    Languages share SAMPLE_TEXTS evenly, and what small ones leave goes to the
    others, so every language is in the sample however rare it is. The number of
    its rows sets how low a hash must be to be looked at, so tasks pass on
    a few samples' worth of texts however many they are. None when no row has both.
    """
    start = F.substring("text", 1, SAMPLE_BYTES // 2)  # at most SAMPLE_BYTES bytes in most alphabets
    texts = (
        labelled.where("lang is not null").where("text rlike '[\\\\p{L}]'")
        .select("lang", start.alias("text"), F.xxhash64("doc_id", start).alias("h"))
    )
    languages = texts.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"), F.min("h").alias("lowest")).collect()
    if not languages:
        return None
    quota = _quota([x.rows for x in languages])
    lowest, highest = -(1 << 63), (1 << 63) - 1
    limits = [(x.lang, max(x.lowest, min(lowest + int(min(1.0, 4 * quota / x.rows) * 2**64), highest))) for x in languages]
    limits = labelled.sparkSession.createDataFrame(limits, "lang string, highest long")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("h", "text"))
    rows = (
        texts.join(F.broadcast(limits), "lang").where("h <= highest")
        .withColumn("place", place).where(F.col("place") <= quota)
        .select("h", "text", "lang").collect()
    )
    rows.sort()
    return train([r.text for r in rows], [r.lang for r in rows])


def document_probabilities(network: dict, texts: list[bytes]) -> np.ndarray:
    """Mean over all bytes of each text of the byte probabilities: (text, language)."""
    codes, text = windows_of(texts)
    sums = np.concatenate([
        (label_bytes(network, part)[0] * (part < 256)[:, None, :]).sum(axis=0)
        for part in np.array_split(codes, codes.shape[1] // CACHED_WINDOWS + 1, axis=1)
    ], axis=1)
    pooled = np.stack([np.bincount(text, own, len(texts)) for own in sums], axis=1)
    return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)


def identify_languages(docs: DataFrame, network: dict | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row, from the whole text.

    A text that is null or has no letter is `und` with score 0, and so is every
    text without a network. Repeated rows repeat in the result; columns other
    than doc_id and text are ignored.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in grouped(batches):
            texts = pc.fill_null(batch.column("text"), "")
            letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            known = np.flatnonzero(letters) if network else []
            if len(known):
                pooled = document_probabilities(network, texts.take(pa.array(known)).cast(pa.binary()).to_pylist())
                best = pooled.argmax(axis=1)
                scores[known] = np.minimum(pooled[np.arange(len(known)), best], 1.0)
                for row, i in zip(known, best):
                    names[row] = network["languages"][i]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(identify, schema)

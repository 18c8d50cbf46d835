"""SentencePiece encoding and decoding through a table of distinct chunks.

In a vocabulary where no piece continues past a white-space marker, the pieces
of a text are those of its chunks, a chunk being a run of markers and what
follows it up to the next marker. Each task segments every distinct chunk once
and joins ids and decoded text back in the order of the text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelflow.llm.hashing import grouped, in_small_batches

MARKER = "▁"  # stands for a space inside pieces
CHUNK = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
TABLE_LIMIT = 500_000  # chunks kept by a task before it starts a new table


class ChunkTable:
    """Ids and decoded text of every distinct chunk seen so far."""

    def __init__(self, model_path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        if crossing := [p for p in pieces if re.search(f"[^{MARKER}]{MARKER}", p)]:
            raise ValueError(f"pieces run across white space, so chunks are not independent: {crossing[:5]}")
        if self.model.encode(" a\tb  ", out_type=str)[0][0] != MARKER or self.model.normalize("  a") != MARKER * 3 + "a":
            raise ValueError("the model rewrites white space, so chunks are not independent")
        self.ids: dict[str, bytes] = {}  # packed 32-bit integers
        self.changed: dict[str, str] = {}  # decoded text of the chunks that do not decode to themselves

    def add(self, chunks: set[str]) -> None:
        if len(self.ids) > TABLE_LIMIT:
            self.ids, self.changed = {}, {}
        new = [c for c in chunks if c not in self.ids]
        # The model puts one marker before what it encodes, and drops one when it decodes.
        ids = self.model.encode([c[1:] for c in new], num_threads=1)
        ids = [i or [self.model.piece_to_id(MARKER)] for i in ids]
        self.ids.update((c, array("i", i).tobytes()) for c, i in zip(new, ids))
        decoded = self.model.decode(ids, num_threads=1)
        self.changed.update((c, " " + text) for c, text in zip(new, decoded) if c != " " + text)

    def decode(self, chunks: list[str]) -> str:
        if not self.changed.keys().isdisjoint(chunks):
            chunks = [self.changed.get(c, c) for c in chunks]
        return "".join(chunks)[1:]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids array<int> and decoded string of every row, without begin and end ids.

    A null text counts as empty and has no ids. Repeated rows repeat in the
    result; columns other than doc_id and text are ignored. The model file must
    be readable under the same path by every task.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model_path)
        for batch in grouped(batches):
            chunks = [CHUNK.findall(" " + text) if text else [] for text in batch.column("text").to_pylist()]
            table.add(set(chain.from_iterable(chunks)))
            ids = [b"".join(map(table.ids.__getitem__, c)) for c in chunks]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            flat = np.frombuffer(b"".join(ids), np.int32)
            decoded = [table.decode(c) for c in chunks]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends.astype(np.int32), flat), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string"
    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(encode, schema)

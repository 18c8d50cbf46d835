"""Find credentials in texts: named assignments, access keys, hex keys and random strings.

A random string costs a byte-pair tokenizer far more tokens per character than
words or identifiers do, so strings with few characters per token are reported,
unless they are digests, identifiers, or already reported by a pattern.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from parcelflow.llm.hashing import grouped, in_small_batches

# kind: pattern, group that must reach a length, that length. Only A-Z and a-z match in either case.
PATTERNS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
KINDS = [*PATTERNS, "random"]
NAMES = re.compile(r"(?ai:passw|secret|token|api_?key)")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
DIGEST = re.compile(r"(?ai)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|(sha\d+-)?([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})")
NUMBERS = re.compile(r"[\d/_=+-]+")
IDENTIFIER = re.compile(r"[A-Za-z/_=+-]+|([A-Za-z]+\d{0,4}[/_=+-]+)+[A-Za-z]*\d{0,4}")
PART = re.compile(r"[A-Za-z0-9]+")
MAX_CHARS_PER_TOKEN = 2.2
NAME_TOKENS = 2  # a string whose parts have at most so many tokens each is an identifier

# Split pattern that belongs to the byte-level vocabulary.
TOKEN_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(ranks_path: str):
    """A tiktoken encoding from a file of base64 tokens and ranks."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_path), pat_str=TOKEN_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _is_random(string: str, tokenizer) -> bool:
    """Whether a string has few characters per token, and not only because it joins words and short names."""
    tokens = lambda part: len(tokenizer.encode_ordinary(part))
    if NUMBERS.fullmatch(string) or len(string) > MAX_CHARS_PER_TOKEN * tokens(string):
        return False
    if not IDENTIFIER.fullmatch(string):
        return True
    # Words in capitals cost more tokens than the same words in small letters.
    parts = [part.lower() if part.isupper() else part for part in PART.findall(string)]
    costs = [tokens(part) for part in parts]
    return max(costs) > NAME_TOKENS and len("".join(parts)) <= MAX_CHARS_PER_TOKEN * sum(costs)


def find_secrets(text: str, tokenizer) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, ordered by start and then by kind; end is exclusive."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind != "assign" or NAMES.search(text):
            found += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    known, passed, reach, random = sorted((s, e) for _, s, e in found), 0, 0, []
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while passed < len(known) and known[passed][0] < end:
            reach = max(reach, known[passed][1])
            passed += 1
        # A known span overlaps if one that begins before this end reaches beyond this start.
        if reach <= start and not DIGEST.fullmatch(m[0]) and _is_random(m[0], tokenizer):
            random.append(("random", start, end))
    found += random
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and spans, an array of (kind, start, end) in code points, of every row.

    Null and empty texts have an empty array. Repeated rows repeat in the
    result; columns other than doc_id and text are ignored. The rank file must
    be readable under the same path by every task.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(ranks_path)
        for batch in grouped(batches):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text or "", tokenizer)] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind:string,start:int,end:int>>"
    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(scan, schema)

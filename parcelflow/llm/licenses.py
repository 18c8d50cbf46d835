"""Recognise licences from the sequence of known licence sentences in a text.

Known licence sentences are found where a sentence or line begins, compared word
by word, so that line breaks, indentation and comment marks do not matter. The
resulting sequence of sentence identifiers is matched against ordered rules, the
most specific first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from parcelflow.llm.hashing import grouped, in_small_batches

# Sentences of public licence texts and notices, by identifier. {v} stands for a version, {name} for any name.
SENTENCES = {
    "mit-name": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "mit-notice": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "mit-grant": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "mit-warranty": ['THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.'],
    "apache-notice-{v}": ["Licensed under the Apache License, Version {v}.", 'Licensed under the Apache License, Version {v} (the "License");', "Released under the Apache License, Version {v}."],
    "apache-use": ["you may not use this file except in compliance with the License."],
    "gpl-notice-{v}": ["This work is licensed under the GNU General Public License, version {v}.", "Licensed under the GNU General Public License, version {v}.", "Released under the GNU General Public License, version {v}."],
    "gpl-redistribute": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "gpl-warranty": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-endorse": ["Neither the name of {name} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    **{f"cc-{kind}-{{v}}": [f"Licensed under CC {kind.upper()} {{v}}.", f"This work is licensed under CC {kind.upper()} {{v}}."] for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")},
}
VERSIONS = ["1", "1.0", "1.1", "2", "2.0", "2.1", "2.5", "3", "3.0", "4.0"]

# Licence: the sentence identifiers that must follow one another. Earlier rules win.
RULES = {
    "MIT": [["mit-grant", "mit-condition", "mit-warranty"], ["mit-grant", "mit-condition"], ["mit-notice"], ["mit-name"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "GPL-3.0-or-later": [["gpl-redistribute", "gpl-warranty"], ["gpl-redistribute"]],
    "Apache-{v}": [["apache-notice-{v}", "apache-use"], ["apache-notice-{v}"]],
    "GPL-{v}": [["gpl-notice-{v}"]],
    **{f"CC-{kind.upper()}-{{v}}": [[f"cc-{kind}-{{v}}"]] for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")},
}

WORDS = re.compile(r"\{\w+\}|[a-z0-9]+(?:\.[0-9]+)*")
VERSION = re.compile(r"[0-9]+(?:\.[0-9]+)*")
# Every known sentence holds one of these, so other texts need no search.
MARKS = re.compile(r"licen[cs]e|permission|copyright|warranty|redistribut|\bcc by", re.IGNORECASE)
BREAK = re.compile(r"\n|[.:;!?]\s")


def _versions(name: str) -> list[str]:
    return VERSIONS if "{v}" in name else [""]


def _pattern(sentence: str) -> str:
    """The words of a sentence with anything but letters and digits between them."""
    free = {"{v}": f"(?:{'|'.join(map(re.escape, VERSIONS))})", "{name}": "[a-z0-9](?s:.{0,200}?)"}
    return "[^a-z0-9]+".join(free.get(word) or re.escape(word) for word in WORDS.findall(sentence.lower()))


NAMES = list(SENTENCES)
# What separates the sentence from the word before it, the sentence (one group for each name), and its closing marks.
KNOWN = re.compile(
    r"(?:\A|(?<=[a-z0-9])(?=[^a-z0-9]))([^a-z0-9]*+)(?:"
    + "|".join(f"({'|'.join(map(_pattern, texts))})" for texts in SENTENCES.values())
    + r")(?=([^a-z0-9\n]*?)(?:(?<=[.:;!?])\s|\n|\Z))",
    re.IGNORECASE | re.ASCII,
)
ORDERED_RULES = [([i.replace("{v}", v) for i in ids], name.replace("{v}", v)) for name, rules in RULES.items() for v in _versions(name) for ids in rules]


def known_sentences(text: str) -> list[tuple[int, int, str]]:
    """(start, end, identifier) of every known sentence that begins and ends with a sentence or line, in the order of the text."""
    found = []
    for m in KNOWN.finditer(text) if MARKS.search(text) else ():
        if m.start() == 0 or BREAK.search(m[1]):
            name = next(name for name, own in zip(NAMES, m.groups()[1:]) if own)
            if "{v}" in name:
                name = name.replace("{v}", VERSION.findall(m[0])[-1])
            found.append((m.end(1), m.end(len(NAMES) + 2), name))
    return found


def match_rules(identifiers: list[str]) -> list[str]:
    """Licences whose rules the sequence satisfies, in its order, each once."""
    licences, at = [], 0
    while at < len(identifiers):
        for ids, licence in ORDERED_RULES:
            if identifiers[at : at + len(ids)] == ids:
                licences.append(licence)
                at += len(ids)
                break
        else:
            at += 1
    return list(dict.fromkeys(licences))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, licenses array<string> and sentences (start, end, id) of every row.

    Texts without a licence, null and empty ones have empty arrays. Repeated
    rows repeat in the result; columns other than doc_id and text are ignored.
    """
    sentence = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("id", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in grouped(batches):
            found = [known_sentences(text or "") for text in batch.column("text").to_pylist()]
            licences = [match_rules([name for _, _, name in f]) for f in found]
            rows = [[{"start": s, "end": e, "id": name} for s, e, name in f] for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(licences, pa.list_(pa.string())), pa.array(rows, pa.list_(sentence))],
                ["doc_id", "licenses", "sentences"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, licenses array<string>, sentences array<struct<start:int,end:int,id:string>>"
    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(scan, schema)

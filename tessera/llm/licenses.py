"""License scans: templates with optional and replaceable regions, matched word by word.

A template is license wording with SPDX-style markup: ``<<beginOptional>>`` ... ``<<endOptional>>`` around words
that a text may leave out, and ``<<var;...>>`` where it may put words of its own. Each template becomes an
automaton over words whose states are the bits of one number. A text matches where all mandatory
words stand in order with nothing else between them. Case, punctuation and white space don't count.

A template starts with a mandatory word. The automaton only runs from the places of that word and
stops as soon as the wording departs, so the work grows with the text, not with the templates.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import byte_texts, sized_batches
from tessera.sources.tables import read_table

REPLACEABLE_WORDS = 40  # at most in a replaceable region
BATCH_BYTES = 16 << 20
TAG = re.compile(r"(<<.*?>>)", re.DOTALL)
#: Digits, letters and bytes above ASCII make words, A-Z in lower case; all else separates them.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = re.compile(rb"[^ ]+")

#: Short mentions of a license, by label.
PHRASES = [("mit", "under the MIT License"), ("apache-2", "Apache License, Version 2"), ("cc-by-nc", "CC BY-NC")]
#: Notices and license texts, by label.
TEMPLATES = [
    ("mit", "released under the <<beginOptional>>terms of the<<endOptional>> MIT License"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
        NO EVENT SHALL <<var;name="holders">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2.<<endOptional>> Redistributions
        in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution."""),
    ("apache-2", """Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License"); you may not use
        <<var;name="work">> except in compliance with the License<<endOptional>>"""),
    ("gpl-3", """licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License
        <<beginOptional>>(GPL)<<endOptional>> <<beginOptional>>as published by the Free Software Foundation<<endOptional>>
        version 3"""),
    ("gpl-3", """free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"""),
    ("cc-by", """Creative Commons Attribution <<beginOptional>>4.0<<endOptional>> <<beginOptional>>3.0<<endOptional>>
        <<beginOptional>>International<<endOptional>> <<beginOptional>>Unported<<endOptional>> License"""),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> CC BY-NC"),
    ("all-rights-reserved", "All rights reserved"),
]
PLACES = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("n_words", pa.int64())]))


class Template:
    """The automaton of one template. Bit i is set while the words so far lead to position i."""

    def __init__(self, label: str, markup: str):
        self.label = label
        self.expected: defaultdict[bytes, int] = defaultdict(int)  # positions that a word may fill
        self.free = 0  # positions that any word may fill
        skips: list[tuple[int, int, int]] = []  # start, positions that may skip, where they get
        opened: list[int] = []
        at, self.first = 0, b""
        for piece in TAG.split(markup):
            if piece.startswith("<<beginOptional"):
                opened.append(at)
            elif piece.startswith("<<endOptional"):
                start = opened.pop()
                skips.append((start, 1 << start, 1 << at))
            elif piece.startswith("<<var"):
                region = ((1 << REPLACEABLE_WORDS) - 1) << at
                self.free |= region
                skips.append((at, region, 1 << at + REPLACEABLE_WORDS))
                at += REPLACEABLE_WORDS
            else:
                for word in piece.encode().translate(FOLDED).split():
                    if not at and not opened:
                        self.first = word
                    self.expected[word] |= 1 << at
                    at += 1
        if not self.first or opened:
            raise ValueError(f"a template needs a mandatory first word and closed regions: {markup[:60]!r}")
        self.skips = [(mask, to) for _, mask, to in sorted(skips)]
        self.final = 1 << at

    def end(self, text: bytes, start: int) -> int:
        """Where the longest match from ``start`` ends, or -1."""
        state, end = 1, -1
        for word in WORD.finditer(text, start):
            state = (state & (self.expected.get(word[0], 0) | self.free)) << 1
            if not state:
                break
            for mask, to in self.skips:
                if state & mask:
                    state |= to
            if state & self.final:
                end = word.end()
        return end

    def matches(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Start and end of the match from every place that has one; ``text`` is folded, with a space at both ends."""
        first = b" " + self.first + b" "
        at = text.find(first)
        while at >= 0:
            end = self.end(text, at + 1)
            if end >= 0:
                yield at + 1, end
            at = text.find(first, at + 1)


def find_wording(text: bytes, *sets: Sequence[Template]) -> tuple[int, int, list[list[tuple[str, int, int]]]]:
    """Number of words, how many of them lie in a match, and for each set of templates (label, first word, words)."""
    folded = b" " + text.translate(FOLDED) + b" "
    in_word = np.frombuffer(folded, np.uint8) != 32
    found = [[(t.label, *match) for t in templates for match in t.matches(folded)] for templates in sets]
    if not any(found):
        return int(np.count_nonzero(in_word[1:] > in_word[:-1])), 0, found
    starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
    places = [[(label, int(a), int(b - a)) for (label, *_), (a, b) in zip(matches, np.searchsorted(starts, [m[1:] for m in matches]))]
              if matches else [] for matches in found]
    covered = reached = 0
    for _, word, length in sorted((p for matches in places for p in matches), key=lambda p: p[1]):
        covered += max(0, word + length - max(word, reached))
        reached = max(reached, word + length)
    return len(starts), covered, places


def scan_licenses(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``row, n_words, n_covered, phrases, notices`` for every row of ``docs``.

    ``row`` holds the columns other than ``text``. ``phrases`` and ``notices`` list every place where a phrase
    or a template matches, as (label, word, n_words) with words counted from 0. ``n_covered`` words lie in
    one of them. Null and empty texts have no words and no places; repeated rows are scanned one
    by one; texts are scanned whole, however long. An empty table gives no rows.
    """
    compiled = [Template(*p) for p in phrases], [Template(*t) for t in templates]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sized_batches(batches, BATCH_BYTES):
            found = [find_wording(text, *compiled) for text in byte_texts(batch)]
            places = ([[dict(zip(("label", "word", "n_words"), p)) for p in f[2][i]] for f in found] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
                                              *(pa.array(p, PLACES) for p in places)], names=["row", "n_words", "n_covered", "phrases", "notices"])

    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns if c != "text")).alias("row"), "text")
    place = "array<struct<label:string,word:bigint,n_words:bigint>>"
    return rows.mapInArrow(scan, f"row {rows.schema['row'].dataType.simpleString()}, n_words bigint, n_covered bigint, phrases {place}, notices {place}")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, and the share of its words that is license wording."""

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    found = scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"), F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"), joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("n_covered") / F.col("n_words")).otherwise(0.0).alias("score"))

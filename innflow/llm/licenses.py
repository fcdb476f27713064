"""Licence notices in documents, recognised by how well a known notice compresses them.

Paragraphs that speak of licences form candidate blocks. Each block is compressed with the known
notices whose words it has as raw Zstandard dictionaries: the more bytes a notice saves, the more
of its wording is in the block. In this order the notices are compared word for word, and each is
reported at its own place.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

from innflow.llm.words import pieces
from innflow.sources.tables import read_table

# Words that speak of licences; between them may be a line break and comment marks.
CUES = r"licen[cs]e|copyright|all rights reserved|public domain|without warrant|permission is hereby|redistribution and use|neither the name".replace(" ", r"[\W_]+") + r"|\bcc0?[ -]by\b|\bcc0\b"
_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_2 = (
    _BSD + ": Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_3 = (
    _BSD_2 + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
# Notices by which common licences are declared, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", _GRANT),
    ("BSD-3-Clause", _BSD),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "This work has been dedicated to the public domain under CC0 1.0."),
    ("Proprietary", "Copyright. All rights reserved."),
    ("Proprietary", "All rights reserved."),
    ("Apache-2.0", "or the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "or MIT license"),
    (
        "MIT",
        _GRANT + " (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in "
        "all copies or substantial portions of the Software.",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        "documentation covered by this license",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.",
    ),
    # The BSD texts usually begin with words that alone would grant nothing.
    *((name, start + text) for name, text in (("BSD-2-Clause", _BSD_2), ("BSD-3-Clause", _BSD_3)) for start in ("", "All rights reserved. ")),
    ("BSD-3-Clause", "All rights reserved. " + _BSD),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
]
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NOTICES} - {"Proprietary"})]
NOTICES += [
    (name, f"SPDX-License-Identifier: {name}-{scope}")
    for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
    for scope in ("only", "or-later")
]
LEAST_SHARED = 0.8
MISSING = 4
# Words of a block that are compared at once, which bounds the memory for very long lines.
PART = 4096

_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _key(word: str) -> str:
    """The form in which words are compared: v2.0, 2.0 and 2 are equal."""
    return re.sub(r"^v(?=\d)|(?<=\d)\.0$", "", word)


class Found(NamedTuple):
    """A notice in a block: its words there (places in the block) and how the wording differs."""

    license: str
    places: list[int]
    saved: int
    missing: list[str]
    added: list[str]

    @property
    def changes(self) -> int:
        return len(self.missing) + len(self.added)


class Scanner:
    """Finds the notices in blocks of words; made once for each task."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.notices = []
        self.plain = zstandard.ZstdCompressor(level=3)
        for name, text in notices:
            words = _words(text)
            keys = [_key(w) for w in words]
            spelled = "-".join(["", *map(_key, name.lower().split("-")), ""])
            naming = {k for k in keys if f"-{k}-" in spelled}
            raw = zstandard.ZstdCompressionDict(" ".join(words).ljust(8).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.notices.append((name, words, keys, Counter(keys), naming, zstandard.ZstdCompressor(level=3, dict_data=raw)))
        self.longest = max((len(n[1]) for n in self.notices), default=0)

    def search(self, words: list[str]) -> list[Found]:
        """All notices in a block, in the order of their places.

        Of notices that rest mostly on the same words, the one that explains most of them stays.
        """
        found = []
        for at in range(0, len(words), PART):
            found += self._compare(words[at : at + PART + 2 * self.longest], at)
        found.sort(key=lambda f: (f.changes - len(f.places), -f.saved))
        used: set[int] = set()
        out = []
        for f in found:
            if 2 * len(used.intersection(f.places)) <= len(f.places):
                used.update(f.places)
                out.append(f)
        return sorted(out, key=lambda f: f.places)

    def _compare(self, words: list[str], offset: int) -> Iterator[Found]:
        """Every place where a notice's wording is, the notices that save most bytes first."""
        keys = [_key(w) for w in words]
        held = Counter(keys)
        possible = [n for n in self.notices if n[4] <= held.keys() and (n[3] & held).total() >= LEAST_SHARED * len(n[1])]
        if not possible:
            return
        data = " ".join(words).encode()
        size = len(self.plain.compress(data))
        ranked = sorted(((size - len(n[5].compress(data)), k) for k, n in enumerate(possible)), reverse=True)
        codes = {k: i for i, k in enumerate(held)}
        block = np.array([codes[k] for k in keys])
        for saved, k in ranked:
            name, notice, wanted, _, naming, _ = possible[k]
            for pairs in alignments(np.array([codes.get(w, -1) for w in wanted]), block):
                kept = {i for i, _ in pairs}
                places = [j for _, j in pairs]
                missing = [i for i in range(len(notice)) if i not in kept]
                added = [words[j] for j in range(places[0], places[-1]) if j not in set(places)]
                if len(places) >= max(LEAST_SHARED * len(notice), len(added)) and not naming.intersection(wanted[i] for i in missing):
                    yield Found(name, [offset + j for j in places], saved, [notice[i] for i in missing], added)


def alignments(notice: np.ndarray, block: np.ndarray) -> Iterator[list[tuple[int, int]]]:
    """For each place where a notice may end in a block, the words that both share, in order.

    A missing word costs as much as MISSING words put in between.
    """
    steps = np.arange(len(block) + 1)
    costs = np.zeros((len(notice) + 1, len(block) + 1), np.int32)
    for i, word in enumerate(notice):
        row = costs[i] + MISSING
        row[1:] = np.where(block == word, np.minimum(row[1:], costs[i, :-1]), row[1:])
        costs[i + 1] = np.minimum.accumulate(row - steps) + steps
    last = costs[-1]
    most = MISSING * (len(notice) - LEAST_SHARED * len(notice)) + len(notice)
    for end in np.flatnonzero((last[1:] <= most) & (last[1:] <= last[:-1])) + 1:
        i, j, pairs = len(notice), int(end), []
        while i and j:
            if notice[i - 1] == block[j - 1] and costs[i, j] == costs[i - 1, j - 1]:
                i, j = i - 1, j - 1
                pairs.append((i, j))
            elif costs[i, j] == costs[i - 1, j] + MISSING:
                i -= 1
            else:
                j -= 1
        if pairs:
            yield pairs[::-1]


def blocks(text: str, cues: re.Pattern) -> Iterator[tuple[int, list[str]]]:
    """Runs of paragraphs with a cue, each with the number of its first line (from 0).

    A line without a word, such as a lone comment mark, ends a paragraph. Licence texts have
    several paragraphs, so those that follow each other stay together.
    """
    lines = text.split("\n")
    start = end = at = 0
    for worded, group in groupby(lines, lambda line: bool(_WORD.search(line))):
        upto = at + sum(1 for _ in group)
        if worded and cues.search("\n".join(lines[at:upto])):
            start, end = (start if end else at), upto
        elif worded and end:
            yield start, lines[start:end]
            end = 0
        at = upto
    if end:
        yield start, lines[start:end]


def notices_in(text: str, scanner: Scanner, cues: re.Pattern) -> Iterator[tuple]:
    """Each notice of a text: line, license, bytes saved, changes, missing, added, the lines that hold it."""
    for first, lines in blocks(text, cues):
        words = [(w, k) for k, line in enumerate(lines) for w in _words(line)]
        for f in scanner.search([w for w, _ in words]):
            start, end = words[f.places[0]][1], words[f.places[-1]][1]
            yield first + start, f.license, f.saved, f.changes, f.missing, f.added, "\n".join(lines[start : end + 1])


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Each licence notice found: doc_id, line, license, bytes_saved, changes, missing, added, block.

    ``changes`` counts the words by which the wording differs: those of the notice that are
    missing and those put in between. A notice counts from 80 % of its words, if those that name
    the licence are among them. ``block`` has the lines that hold it. Documents without a notice
    (null and empty texts too) give no row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, cues = Scanner(notices), re.compile(CUES, re.IGNORECASE)
        names = ["doc_id", "line", "license", "bytes_saved", "changes", "missing", "added", "block"]
        for batch in pieces(batches, "text"):
            hits = pc.match_substring_regex(batch.column("text"), cues.pattern, ignore_case=True)
            batch = batch.filter(pc.fill_null(hits, False))
            rows = [
                (doc_id, *found)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                for found in notices_in(text, scanner, cues)
            ]
            kinds = [batch.schema.field("doc_id").type, pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind}, line int, license string, bytes_saved int, changes int, missing array<string>, added array<string>, block string",
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents of a table folder."""
    return find_licenses(read_table(spark, tables_dir, "documents"))

"""Finding licence notices in documents by conditional compression.

A block of text that repeats a known notice compresses far better when the
notice serves as the compressor's dictionary.  Each candidate block is
compressed with every template; the templates that save enough are then compared
with the block word by word, and a match needs nearly equal wording.  Short
notices may differ in function words only.  SPDX tags are read as they stand.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# SPDX identifiers and the names under which notices cite the licences.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "ISC": ["ISC License"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "EPL 2.0"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "EUPL-1.2": ["European Union Public Licence, version 1.2", "EUPL 1.2"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}
PHRASES = ["Licensed under the {}.", "Released under the {}.", "Distributed under the {}.", "This work is licensed under the {}."]

# Notices with a wording of their own.
NOTICES = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "Apache-2.0": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software."],
    "BSL-1.0": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
                "distribute, execute, and transmit the Software"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

# Every template holds one of these, so a block without any cannot match.
_ANCHORS = re.compile(r"licen[sc]e|permission|redistribution|free software|public domain|rights reserved|(?:released|distributed)\s+under|as-is",
                      re.IGNORECASE)
_SPDX_ID = r"\(*[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?\)*"
_SPDX_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)", re.IGNORECASE)
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
BLOCK_CHARS = 720  # on each side of an anchor; more where a template is longer
MIN_SAVING = 0.2  # of the block's compressed size within the template's reach
MAX_DIFFERENCE = 0.1  # of the template's words
# Templates too short for a differing word may still lack or add these.
FUNCTION_WORDS = frozenset(["the", "a", "an", "of", "and", "terms", "conditions"])


def templates() -> list[tuple[str, str]]:
    """Pairs of licence and notice text."""
    short = [(key, phrase.format(name)) for key, names in NAMES.items() for name in names for phrase in PHRASES]
    short = [(key, text.replace("the CC", "CC")) for key, text in short]
    return short + [(key, text) for key, texts in NOTICES.items() for text in texts]


def _words(text: str) -> list[tuple[str, int, int]]:
    return [(m.group().lower(), m.start(), m.end()) for m in _WORD.finditer(text)]


def _differing(words: list[str], notice: list[str]) -> int:
    codes = SequenceMatcher(None, words, notice, autojunk=False).get_opcodes()
    return sum(max(b - a, d - c) for tag, a, b, c, d in codes if tag != "equal")


def _short_spans(words: list[str], content: list[int], notice: list[str]) -> Iterator[tuple[int, int, int]]:
    """Where a notice stands if function words are passed over: first word, end and differing words.

    ``content`` holds the places of the other words.
    """
    wanted = [w for w in notice if w not in FUNCTION_WORDS]
    for k in range(len(content) - len(wanted) + 1):
        if all(words[i] == w for i, w in zip(content[k:], wanted, strict=False)):
            first, end = content[k], content[k + len(wanted) - 1] + 1
            yield first, end, _differing(words[first:end], notice)


def _long_spans(words: list[str], notice: list[str]) -> Iterator[tuple[int, int, int]]:
    """Where a notice stands with few differing words; what is left beside each place is searched again."""
    versions, slack = {w for w in notice if any(c.isdigit() for c in w)}, int(MAX_DIFFERENCE * len(notice))
    ranges = [(0, len(words))]
    while ranges:
        low, high = ranges.pop()
        core = SequenceMatcher(None, words[low:high], notice, autojunk=False).find_longest_match()
        if not core.size:
            continue
        start = low + core.a - core.b
        a, b = max(low, start - slack), min(high, start + len(notice) + slack)
        same = [m for m in SequenceMatcher(None, words[a:b], notice, autojunk=False).get_matching_blocks() if m.size]
        first = max(a, a + same[0].a - same[0].b)
        end = min(b, a + same[-1].a + len(notice) - same[-1].b)
        wrong = _differing(words[first:end], notice)
        if wrong <= slack and versions <= set(words[first:end]):
            yield first, end, wrong
            ranges += [(low, first), (end, high)]


class LicenseScanner:
    """Scans texts for SPDX tags and the notices of :func:`templates`, or for the caller's own notices."""

    def __init__(self, notices: list[tuple[str, str]] | None = None):
        import zstandard

        self._notices = [(key, [w for w, _, _ in _words(text)], text.lower().encode()) for key, text in notices or templates()]
        self._reads_tags = notices is None
        longest = max((len(text) for _, _, text in self._notices), default=0)
        self._reach = max(BLOCK_CHARS, longest * 3 // 2)  # wider spacing and added words take room
        self._spans_paragraphs = any(re.search(rb"\n\s*\n", text) for _, _, text in self._notices)
        self._plain = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False)
        self._primed = [zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
            text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for _, _, text in self._notices]
        self._match = functools.lru_cache(maxsize=10_000)(self._match_block)  # the same notice is in many documents

    def _match_block(self, block: str) -> list[tuple[int, int, str, float, int]]:
        """Notices in a block: start, end, licence, saving and number of differing words."""
        data = block.lower().encode("utf-8", "replace")
        plain, places = len(self._plain.compress(data)), _words(block)
        words, found = [w for w, _, _ in places], []
        content = [i for i, w in enumerate(words) if w not in FUNCTION_WORDS]
        for (key, notice, text), primed in zip(self._notices, self._primed, strict=True):
            saving = (plain - len(primed.compress(data))) / max(1, min(plain, len(text)))
            if saving < MIN_SAVING:
                continue
            is_short = len(notice) * MAX_DIFFERENCE < 1 and not FUNCTION_WORDS & {*notice[:1], *notice[-1:]}
            spans = _short_spans(words, content, notice) if is_short else _long_spans(words, notice)
            found += [(places[a][1], places[b - 1][2], key, round(saving, 3), wrong) for a, b, wrong in spans]
        return self._closest(found)

    @staticmethod
    def _closest(found: list[tuple]) -> list[tuple]:
        """Of notices that overlap, those with the closest, then the longest wording."""
        best: list[tuple] = []
        for f in sorted(found, key=lambda f: (f[4], f[0] - f[1], -f[3])):
            if all(f[1] <= b[0] or f[0] >= b[1] for b in best):
                best.append(f)
        return sorted(best)

    def scan(self, text: str) -> list[tuple[int, int, str, float, int]]:
        """All notices in a text, with character offsets."""
        found: list[tuple] = []
        for m in _SPDX_TAG.finditer(text) if self._reads_tags else ():
            name = m.group(1)
            while name.endswith(")") and name.count(")") > name.count("("):
                name = name[:-1]
            found.append((m.start(), m.start(1) + len(name), name, 1.0, 0))
        for m in _ANCHORS.finditer(text):
            # the words around the anchor, within its paragraph unless a template has several
            before, after = text[max(0, m.start() - self._reach): m.start()], text[m.end(): m.end() + self._reach]
            if not self._spans_paragraphs:
                before, after = before[before.rfind("\n\n") + 1:], after.split("\n\n", 1)[0]
            line_start = before.rfind("\n") + 1
            line_end = after.find("\n")
            for a, b in {(line_start, line_end if line_end >= 0 else len(after)), (0, len(after))}:
                start = m.start() - len(before) + a
                found += [(start + s, start + e, *rest) for s, e, *rest in self._match(text[start: m.end() + b])]
        return self._closest(found)


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """A row for each licence notice in a document.

    Columns: the id, ``license``, ``start`` and ``end`` (character offsets),
    ``matched`` text, ``saving`` (compressed size saved, relative to what the
    template could save) and ``differing_words``.  Documents without a notice,
    null texts among them, have no row.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(notices)
        for batch in batches:
            rows = []
            for i, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                rows += [(i, key, a, b, text[a:b], saving, wrong) for a, b, key, saving, wrong in scanner.scan(text)]
            which, *columns = zip(*rows, strict=True) if rows else [()] * 7
            types = [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(which, pa.int64())), *map(pa.array, columns, types)],
                                             [id_col, "license", "start", "end", "matched", "saving", "differing_words"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"`{id_col}` {kind}, license string, start int, end int, matched string, saving double, differing_words int")

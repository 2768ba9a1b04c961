"""Finding licence notices by how well known wordings help to compress them.

1. Passages that share three words in a row with a known wording are candidates, whatever stands between
   the words: line ends, comment signs, quotes.
2. Each candidate is compressed with every wording as dictionary. The wordings are ranked by how much
   smaller they make it, and only those near the top go on.
3. These are compared with the passage word by word. The one with the fewest differences is the notice,
   if these are few enough; what is left and right of it is looked at again.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from functools import lru_cache

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.llm.arrow import map_rows

# Wordings that notices use, by SPDX identifier where there is one.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
)

WORD = re.compile(r"\w+(?:\.\d+)*")
CLOSING = re.compile(r"[.!?]*")
RUN = 3  # words in a row that make a passage a candidate
GAP = 12  # words between two such runs that still belong to one passage
MARGIN = 3  # words taken in on either side of a passage


@lru_cache(maxsize=4)
def _known(templates: tuple[tuple[str, str], ...]) -> tuple:
    """A plain compressor; per template its name, words and a compressor primed with it; all runs of words."""
    plain = {"level": 3, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    primed, runs = [], set()
    for name, wording in templates:
        words = WORD.findall(wording.lower())
        dictionary = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed.append((name, words, zstandard.ZstdCompressor(dict_data=dictionary, **plain)))
        runs.update(_runs(words))
    return zstandard.ZstdCompressor(**plain), primed, runs


def _runs(words: list[str]) -> zip:
    """The runs of `RUN` words; shorter sequences have none."""
    return zip(*(words[i:] for i in range(RUN)), strict=False)


def _passages(words: list[str], runs: set) -> list[tuple[int, int]]:
    """(start, end) of the passages of `words` that share runs with the wordings."""
    out = []
    for i, run in enumerate(_runs(words)):
        if run in runs:
            if out and i - out[-1][1] <= GAP:
                out[-1][1] = i + RUN
            else:
                out.append([i, i + RUN])
    return [(max(0, a - MARGIN), min(len(words), b + MARGIN)) for a, b in out]


def savings(words: list[str], templates: tuple[tuple[str, str], ...]) -> list[float]:
    """For each template the share of the compressed size that its wording takes off."""
    plain, primed, _ = _known(templates)
    raw = " ".join(words).encode("utf-8", "surrogatepass")
    alone = len(plain.compress(raw))
    return [1 - len(compressor.compress(raw)) / alone for _, _, compressor in primed]


def differences(wording: list[str], words: list[str], differing: float) -> tuple[int, int, list[str], list[str]] | None:
    """(start, end, missing, added): where in `words` the wording stands, and its differing words; None if
    these are more than a share of `differing` of the wording."""
    anchor = SequenceMatcher(None, wording, words, autojunk=False).find_longest_match()
    room = int(differing * len(wording))
    start = max(0, anchor.b - anchor.a - room)
    part = words[start : anchor.b - anchor.a + len(wording) + room]
    changes = SequenceMatcher(None, wording, part, autojunk=False).get_opcodes()
    if changes[0][0] == "insert":
        start, part = start + changes[0][4], part[changes[0][4] :]
    if changes[-1][0] == "insert":
        part = part[: len(part) - (changes[-1][4] - changes[-1][3])]
    changes = [c for c in SequenceMatcher(None, wording, part, autojunk=False).get_opcodes() if c[0] != "equal"]
    missing = [w for _, a, b, _, _ in changes for w in wording[a:b]]
    added = [w for _, _, _, a, b in changes for w in part[a:b]]
    return (start, start + len(part), missing, added) if max(len(missing), len(added)) <= room else None


def identify(words: list[str], templates: tuple[tuple[str, str], ...] = TEMPLATES, differing: float = 0.25, near: float = 0.8) -> tuple | None:
    """(start, end, licence, saving, missing, added) of the clearest notice in lower-case `words`, or None.

    Only wordings that save at least a share of `near` of what the best one saves are compared.
    """
    saved, known = savings(words, templates), _known(templates)[1]
    best, found = max(saved, default=0), []
    for saving, (name, wording, _) in zip(saved, known, strict=True):
        if saving > 0 and saving >= near * best and (match := differences(wording, words, differing)):
            start, end, missing, added = match
            found.append((len(missing) + len(added) - len(wording), -saving, start, end, name, missing, added))
    if not found:
        return None
    _, saving, start, end, name, missing, added = min(found)
    return start, end, name, -saving, missing, added


def notices(text: str, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> list[tuple]:
    """(start, length, licence, saving, missing, added) of the text's notices in order."""
    runs, lower = _known(templates)[2], text.lower()
    words = WORD.findall(lower)
    if runs.isdisjoint(_runs(words)):
        return []
    if len(lower) != len(text):  # a few letters grow when lower-cased; places are those of `text`
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        words = WORD.findall(lower)
    spans, out = [m.span() for m in WORD.finditer(lower)], []
    left = _passages(words, runs)
    while left:
        first, last = left.pop()
        match = identify(words[first:last], templates)
        if match:
            start, end = first + match[0], first + match[1]
            begin, stop = spans[start][0], CLOSING.match(text, spans[end - 1][1]).end()
            out.append((begin, stop - begin, *match[2:]))
            for a, b in ((first, start), (end, last)):
                left += [(a + x, a + y) for x, y in _passages(words[a:b], runs)]
    return sorted(out)


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of all texts, one row each.

    `templates` are pairs of a licence's name and a wording of three words or more, in any language.
    Returns `doc_id`, `license`, `start` and `length` (characters), `saving`, `missing` and `added`
    words against the template's wording; both are empty for an exact notice. Texts without a
    notice, NULL and empty texts give no row.
    """

    def scan(ids: list, texts: list) -> list[list]:
        rows = [(doc, name, start, length, *rest) for doc, text in zip(ids, texts, strict=True) for start, length, name, *rest in notices(text, templates)]
        return [list(c) for c in zip(*rows, strict=True)] if rows else [[] for _ in range(7)]

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("text != ''")
    schema = "doc_id long, license string, start int, length int, saving double, missing array<string>, added array<string>"
    return map_rows(rows, schema, scan)

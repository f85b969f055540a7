"""License notices in documents, found by how well known wordings compress them.

Parts of a text that speak of licensing are compressed twice: plainly, and with
a license's wording as a raw dictionary.  The wording that saves most bytes names
the license, if the exact words in which the two differ confirm it; else the next
one is tried.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from lexiflow.llm.common import slices
from lexiflow.session import read_table

MAX_CHANGED_SHARE = 0.1

#: Wordings by which texts name their license: identifier and notice. "*" stands for any words.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    (
        "AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright to the public domain worldwide under CC0 1.0"),
)
#: Words without which a text names no license.
_HINTS = re.compile(r"licen|permission\W+is|hereby\W+granted|redistribut|free\W+software|public\W+domain", re.IGNORECASE)
_WORDS = re.compile(r"\w+(?:\.\w+)*")
#: Words of a wording that may be missing or different without changing which license is meant.
_LOOSE = frozenset("a an the this work is are program software file released licensed under license by of or and to in".split())
#: Words that tell licenses apart, or turn a notice into its opposite: none may be missing or added.
_TELLING = frozenset("lesser library affero sharealike noncommercial noderivatives sa nc nd not no never neither nor".split())
#: A notice is denied if its sentence says so in the words before it.
_DENIED = re.compile(r"(?:\b(?:not|never|neither|nor|no longer)|n['’]t)(?:\s+\w+){0,2}\s*$", re.IGNORECASE)


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORDS.findall(text)]


class _Wording(NamedTuple):
    """A wording's words, the places of its hints among them, and a compressor that knows it."""

    license: str
    words: list[str]
    distinct: frozenset[str]
    hints: list[int]
    primed: zstandard.ZstdCompressor


@lru_cache(maxsize=4)
def _prepared(notices: tuple[tuple[str, str], ...]) -> tuple[zstandard.ZstdCompressor, list[_Wording], int]:
    """The plain compressor, the wordings, and how far from a hint a notice may reach."""
    options = {"level": 3, "write_content_size": False, "write_checksum": False}
    wordings = []
    for name, wording in notices:
        known = zstandard.ZstdCompressionDict(wording.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed = zstandard.ZstdCompressor(dict_data=known, write_dict_id=False, **options)
        words = _words(wording)
        hints = sorted({len(_words(wording[: hint.end()])) - 1 for hint in _HINTS.finditer(wording)})
        wordings.append(_Wording(name, words, frozenset(words), hints, primed))
    return zstandard.ZstdCompressor(**options), wordings, 3 * max((len(wording) for _, wording in notices), default=0)


def find_notices(text: str | None, notices: tuple[tuple[str, str], ...] = NOTICES, max_changed: float = MAX_CHANGED_SHARE) -> list[tuple]:
    """Notices in one text: license, begin, end, bytes saved, missing words and added words.

    Every hint at a license is laid over each hint of each wording, so a notice
    may begin before the hint and anywhere in a line; the search goes on right
    after it.  A wording is confirmed if at most ``max_changed`` of its words are
    missing or replaced, and none that tells licenses apart (names and version
    numbers).  Of those confirmed, the one that saves most bytes counts.  A notice
    that is denied, as in "not released under", is passed over.
    """
    found: list[tuple] = []
    done = 0
    plain, wordings, reach = _prepared(notices)
    for hint in _HINTS.finditer(text or ""):
        if hint.start() < done:
            continue
        spans = list(_WORDS.finditer(text, max(done, hint.start() - reach), min(len(text), hint.end() + reach)))
        words = [span[0].lower() for span in spans]
        near = frozenset(words)
        here = next((place for place, span in enumerate(spans) if span.end() >= hint.end()), len(spans))
        ranked = []
        for number, wording in enumerate(wordings):
            allowed = int(max(1, max_changed * len(wording.words)))
            if len(wording.distinct - near) > allowed:
                continue
            for place in wording.hints:
                first, last = max(0, here - place - allowed), min(len(spans), here - place + len(wording.words) + allowed)
                if last <= first or len(wording.distinct.difference(words[first:last])) > allowed:
                    continue
                block = text[spans[first].start() : spans[last - 1].end()].lower().encode("utf-8", "replace")
                gain = len(plain.compress(block)) - len(wording.primed.compress(block))
                ranked.append((gain, number, first, last))
        for gain, number, first, last in sorted(ranked, reverse=True):
            match = _differences(spans[first:last], words[first:last], wordings[number].words, max_changed)
            if match and match[0] <= hint.start() < match[1]:
                if not _DENIED.search(text, max(done, match[0] - 60), match[0]):
                    found.append((wordings[number].license, match[0], match[1], gain, match[2], match[3]))
                done = match[1]
                break
    return found


def _differences(spans: list[re.Match], words: list[str], wording: list[str], max_changed: float) -> tuple | None:
    """Place of ``wording`` among the words, with the words missing from and added to it; None if it differs too much."""
    runs = [run for run in SequenceMatcher(None, wording, words, autojunk=False).get_matching_blocks() if run.size]
    if not runs:
        return None
    first, last = runs[0].b, runs[-1].b + runs[-1].size
    kept = {place for run in runs for place in range(run.a, run.a + run.size)}
    used = {place for run in runs for place in range(run.b, run.b + run.size)}
    missing = [word for place, word in enumerate(wording) if place not in kept]
    added = [words[place] for place in range(first, last) if place not in used]
    changed = max(len(missing), len(added))
    if changed > max(1, max_changed * len(wording)) or len(wording) < 12 and not set(missing) | set(added) <= _LOOSE:
        return None
    if any(word in _TELLING or any(char.isdigit() for char in word) for word in missing + added):
        return None
    return spans[first].start(), spans[last - 1].end(), missing, added


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """License notices in every text of ``docs``, one row per notice.

    Returns ``doc_id``, ``license``, the character range ``begin``, ``end``,
    ``saved_bytes``, and the words ``missing`` from and ``added`` to the known
    wording.  Null and empty texts and texts without a notice give no row.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("license", pa.string()), ("begin", pa.int32()), ("end", pa.int32()), ("saved_bytes", pa.int32())]
        + [(name, pa.list_(pa.string())) for name in ("missing", "added")]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(doc, *notice) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]) for notice in find_notices(text.as_py(), notices)]
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id bigint, license string, begin int, end int, saved_bytes int, missing array<string>, added array<string>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the whole ``documents`` table."""
    return scan_licenses(read_table(spark, data_dir, "documents"))

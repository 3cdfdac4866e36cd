"""License notices in documents, recognised by conditional compression.

A text that shares its wording with a template shrinks when the template is the
compressor's dictionary. Passages that hold a piece of a template unchanged are
compressed with it, templates are ranked by the bytes they save and compared
word by word. The differences decide: with another clause such as ``NC`` it is
another license, and another version number takes the place of the template's
in the license's name. A notice may run over several lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakescope.llm.words import pieces

#: The template of tags that name their license themselves.
TAG = "SPDX"
_GNU = (
    "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} License"
    " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: Usual notices of public licenses, by SPDX identifier, and of reserved rights.
TEMPLATES = {
    TAG: "SPDX-License-Identifier:",
    "All-rights-reserved": "All rights reserved.",
    "GPL-2.0-or-later": _GNU.format("program", ";", "General Public", "2"),
    "GPL-3.0-or-later": _GNU.format("program", ":", "General Public", "3"),
    "LGPL-2.1-or-later": _GNU.format("library", ";", "Lesser General Public", "2.1"),
    "LGPL-3.0-or-later": _GNU.format("library", ":", "Lesser General Public", "3"),
    "AGPL-3.0-or-later": _GNU.format("program", ":", "Affero General Public", "3"),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met:",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD": "Released under the BSD License.",
    "ISC-name": "Released under the ISC License.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0.",
}
#: Words that tell licenses of one family apart.
CLAUSES = {"nc", "nd", "sa", "lesser", "affero", "clause"}
#: Word differences allowed, as a share of the template's words.
MOST_DIFFERENT = 0.2

#: The license expression behind a tag.
_EXPRESSION = re.compile(r"[:\s]*(\(*[\w.+-]+\)*(?: (?:AND|OR|WITH) \(*[\w.+-]+\)*)*)")
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+\d*")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _version(name: str, said: str | None) -> str:
    """The license's name with the version that a notice states, or with none."""
    if said is None:
        return re.sub(r"-\d+(\.\d+)*", "", name, count=1)
    return re.sub(r"\d+(\.\d+)*", said if "." in said else f"{said}.0", name, count=1)


def cue_of(template: str) -> str:
    """A pattern that every accepted wording of the template matches.

    Cut into one piece more than the differences allowed, the template has a
    piece that stands in the wording unchanged.
    """
    own = _words(template)
    n = int(MOST_DIFFERENT * len(own)) + 1
    cuts = [len(own) * k // n for k in range(n + 1)]
    return "|".join(r"[\W_]*".join(map(re.escape, own[a:b])) for a, b in zip(cuts[:-1], cuts[1:], strict=True))


def cue(templates: dict[str, str]) -> str:
    """A pattern that every text with a notice matches, for Python and Java."""
    return rf"(?iu)(?<![a-z])(?:{'|'.join(map(cue_of, templates.values()))})"


class Templates:
    """Templates as compression dictionaries."""

    def __init__(self, templates: dict[str, str]):
        self.plain = zstd.ZstdCompressor(level=3)
        self.cue = re.compile(cue(templates))
        self.templates = [
            (name, _words(text), re.compile(cue({name: text})), zstd.ZstdCompressor(level=3, dict_data=zstd.ZstdCompressionDict(
                text.lower().encode(), dict_type=zstd.DICT_TYPE_RAWCONTENT)))
            for name, text in templates.items()
        ]
        self.reach = 2 * max(map(len, templates.values()), default=0)

    def notices(self, text: str) -> Iterator[tuple]:
        """(position, license, bytes saved, missing words, other words) of each notice.

        A line with a cue is looked at first; of a very long line, the stretch
        around the cue that a template could cover. If it holds no notice by
        itself, it is read together with the lines around it, as far as a
        template could reach. The search goes on right behind the last notice.
        """
        upto = 0
        for cue in self.cue.finditer(text) if self.templates else ():
            if cue.start() < upto:
                continue
            low, high = max(cue.start() - self.reach, upto), min(len(text), cue.end() + self.reach)
            start, end = max(text.rfind("\n", 0, cue.start()) + 1, low), text.find("\n", cue.end(), high)
            end = high if end < 0 else end
            for first, last in ((start, end), (low, high)):
                if hits := list(self.within(text, first, last)):
                    upto = hits[-1][-1]
                    yield from (hit[:-1] for hit in hits)
                    break

    def within(self, text: str, low: int, high: int) -> Iterator[tuple]:
        """All notices in a stretch of text in order, each with its end: the closest wording, and those before and behind it."""
        if hit := self.recognise(text[low:high]):
            name, gain, missing, added, start, end = hit
            start, end = low + start, low + end
            yield from self.within(text, low, start)
            behind = end
            if name == TAG and (named := _EXPRESSION.match(text, end)):
                name, behind = named[1], named.end()
            yield start, name, gain, missing, added, behind
            yield from self.within(text, behind, high)

    def recognise(self, passage: str) -> tuple | None:
        """(template, bytes saved, missing words, other words within, start, end) of the closest wording, if close enough."""
        likely = [(name, own, packer) for name, own, cue, packer in self.templates if cue.search(passage)]
        if not likely:
            return None
        raw, found = passage.lower().encode(), list(_WORD.finditer(passage))
        size = len(self.plain.compress(raw))
        saved = sorted(((size - len(packer.compress(raw)), name, own) for name, own, packer in likely), reverse=True)
        best = None
        for gain, name, own in saved:
            most = MOST_DIFFERENT * len(own)
            words = [w.group().lower() for w in found]
            core = SequenceMatcher(None, own, words, autojunk=False).find_longest_match()
            if gain <= 0 or not core.size:
                continue
            # Words farther away than the template reaches belong to other text.
            first = max(0, core.b - core.a - int(most))
            words = words[first : core.b - core.a + len(own) + int(most)]
            same = [b for b in SequenceMatcher(None, own, words, autojunk=False).get_matching_blocks() if b.size]
            covered, low, high = set(), same[0].b, same[-1].b + same[-1].size
            missing = list(own)
            for block in reversed(same):
                covered.update(range(block.b, block.b + block.size))
                del missing[block.a : block.a + block.size]
            added = [w for i, w in enumerate(words[low:high], low) if i not in covered]
            different = len(missing) + len(added)
            if different > most or CLAUSES & {*missing, *added} or (best and different >= best[0]):
                continue
            if any(w[0].isdigit() for w in missing):  # the version stands within the wording or right behind it
                if high < len(words) and words[high][0].isdigit() and found[first + high].start() - found[first + high - 1].end() < 3:
                    added, high = [*added, words[high]], high + 1
                name = _version(name, next((w for w in added if w[0].isdigit()), None))
            best = (different, name, gain, missing, added, found[first + low].start(), found[first + high - 1].end())
        return best and best[1:]


def _scan(templates: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates)
        schema = pa.schema([("row", pa.int64()), ("start", pa.int64()), ("license", pa.string()), ("saved_bytes", pa.int64()),
                            ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))])
        for batch in pieces(batches, "text"):
            found = []
            for i, text in enumerate(batch.column("text")):
                found += [dict(zip(schema.names, (i, *notice), strict=True)) for notice in known.notices(text.as_py() or "")]
            table = pa.RecordBatch.from_pylist(found, schema)
            ids = batch.column("id").take(table.column("row"))
            yield pa.RecordBatch.from_arrays([ids, *table.columns[1:]], ["id", *schema.names[1:]])

    return run


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """License notices in documents, one row for each.

    Returns ``id``, ``start`` (character position of the wording), ``license``,
    ``saved_bytes`` (by its template), and the wording differences: ``missing``
    words of the template and ``added`` words among those found. Texts without
    a notice, empty and null texts give no row. Rows that repeat an id are
    scanned each by itself. Other columns are ignored.
    """
    templates = TEMPLATES if templates is None else templates
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.col("text").rlike(cue(templates)))
    schema = "id long, start long, license string, saved_bytes long, missing array<string>, added array<string>"
    return rows.mapInArrow(_scan(templates), schema).withColumnRenamed("id", id)

"""Finding licence notices: fixed phrases, and templates with optional and replaceable wording.

A template is written in the markup of licence lists: ``<<beginOptional>>`` and
``<<endOptional>>`` enclose words that may be missing, and ``<<var;most=N>>`` stands for up to
N words of any kind. It is compiled to an automaton over words; all other wording must match.
"""

from __future__ import annotations

import pkgutil
import re
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyframe.llm.text import Words, blocks, prepare, words

PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "<<var;most=1>> Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "<<var;most=1>> Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY <<var;most=12>> \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var;most=12>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; "
    "OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_GNU_NOTICE = (
    "is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software "
    "Foundation<<beginOptional>>, either<<endOptional>> version {version}<<beginOptional>> of the License<<endOptional>><<beginOptional>>, or (at your option) any later version<<endOptional>>"
)
_GNU_LICENSES = {
    "gpl-2-terms": ("General Public License", "2"),
    "gpl-3-terms": ("General Public License", "3"),
    "agpl-3-terms": ("Affero General Public License", "3"),
    "lgpl-2-terms": ("Lesser General Public License", "2 of the License"),
    "lgpl-2.1-terms": ("Lesser General Public License", "2.1"),
    "lgpl-3-terms": ("Lesser General Public License", "3"),
}
TEMPLATES = {
    "apache-2-notice": "Licensed under the Apache License, Version 2.0 <<beginOptional>>(the \"License\"); you may not use this file except in compliance with the License<<endOptional>>",
    "apache-2-text": pkgutil.get_data(__package__, "apache_2_terms.txt").decode(),
    **{label: _GNU_NOTICE.format(name=name, version=version) for label, (name, version) in _GNU_LICENSES.items()},
    "cc-by-nc-notice": "<<beginOptional>>This <<var;most=3>> is<<endOptional>> licensed under <<beginOptional>>a<<endOptional>> CC BY-NC <<var;most=2>>",
    "gpl-3-notice": "This <<var;most=3>> is licensed under the GNU General Public License, version 3 <<beginOptional>>or any later version<<endOptional>>",
    "mit-notice": "<<beginOptional>>This <<var;most=3>> is<<endOptional>> <<var;most=1>> under the MIT License",
    "mit-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this <<var;most=4>> and associated documentation files "
        "<<beginOptional>>(the \"Software\")<<endOptional>>, to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> "
        "shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR "
        "IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        "<<var;most=12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "bsd-2-text": f"{_BSD_TERMS} {_BSD_DISCLAIMER}",
    "bsd-3-text": (
        f"{_BSD_TERMS} <<var;most=1>> Neither the name of <<var;most=12>> nor the names of <<var;most=4>> contributors may be used to endorse or promote products "
        f"derived from this software without specific prior written permission. {_BSD_DISCLAIMER}"
    ),
    "isc-text": (
        "Permission to use, copy, modify, <<beginOptional>>and<<endOptional>> <<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "
        "\"AS IS\" AND <<var;most=12>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. "
        "IN NO EVENT SHALL <<var;most=12>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS "
        "OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
        "PERFORMANCE OF THIS SOFTWARE."
    ),
}


def word_prints(text: str) -> list[int]:
    """The fingerprints of a text's words."""
    found = words(next(blocks([pa.RecordBatch.from_pydict({"text": [text]})])))
    return found.hashes.tolist()


class Automaton(NamedTuple):
    """Steps that each take one word (None: any) and jumps over optional ones.

    ``anchor`` is the longest run of mandatory words, and ``before`` the most words ahead of it.
    """

    steps: list[int | None]
    jumps: dict[int, list[int]]
    anchor: list[int]
    before: int

    def reached(self, places: set[int]) -> set[int]:
        todo = list(places)
        while todo:
            for to in self.jumps.get(todo.pop(), ()):
                if to not in places:
                    places.add(to)
                    todo.append(to)
        return places

    def accept(self, text: list[int]) -> int | None:
        """How many of the first words match the whole template, at most; None if it doesn't match."""
        places, end = self.reached({0}), None
        for at, word in enumerate([*text, None]):
            if len(self.steps) in places:
                end = at
            places = self.reached({p + 1 for p in places if p < len(self.steps) and (self.steps[p] is None or self.steps[p] == word)}) if at < len(text) else set()
        return end


def compile_template(template: str) -> Automaton:
    steps: list[int | None] = []
    jumps: dict[int, list[int]] = {}
    opened: list[int] = []
    anchor, anchor_at, run = [], 0, []
    for i, part in enumerate(re.split(r"<<(.*?)>>", template)):
        if i % 2 == 0:
            own = word_prints(part) if part.strip() else []
            run = run + own if not opened else []
            steps += own
            if len(run) > len(anchor):
                anchor, anchor_at = run, len(steps) - len(run)
            continue
        run = []
        if part == "beginOptional":
            opened.append(len(steps))
        elif part == "endOptional":
            jumps.setdefault(opened.pop(), []).append(len(steps))
        else:
            for _ in range(int(re.fullmatch(r"var;most=(\d+)", part)[1])):
                jumps.setdefault(len(steps), []).append(len(steps) + 1)
                steps.append(None)
    return Automaton(steps, jumps, anchor, anchor_at)


def places_of(found: Words, phrase: list[int]) -> np.ndarray:
    """Numbers of the words at which a phrase's words stand one after another in one text."""
    at = np.flatnonzero(found.hashes == np.uint64(phrase[0]))
    at = at[at + len(phrase) <= found.first[found.row[at] + 1]]
    for i, word in enumerate(phrase[1:], 1):
        at = at[found.hashes[at + i] == np.uint64(word)]
    return at


def find_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Per document: ``doc_id, n_words, phrases, notices``, arrays of ``label, start, end`` in words.

    ``phrases`` has every place where a phrase stands, ``notices`` every template that matches
    with all its mandatory wording, from its first possible start to its last possible end.
    Both are ordered by start, then label. Case and punctuation don't count. Null texts have
    no words. Every row of ``documents`` gives one row.
    """
    prepare(documents.sparkSession)
    fixed = {label: word_prints(text) for label, text in phrases.items()}
    automata = {label: compile_template(text) for label, text in templates.items()}

    def notices(found: Words) -> set[tuple[int, int, int, str]]:
        out = set()
        for label, own in automata.items():
            for at in places_of(found, own.anchor).tolist():
                row = int(found.row[at])
                first, last = int(found.first[row]), int(found.first[row + 1])
                for start in range(max(first, at - own.before), at + 1):
                    size = own.accept(found.hashes[start : min(last, start + len(own.steps))].tolist())
                    if size is not None and start + size > at:
                        out.add((row, start - first, start - first + size, label))
                        break
        return out

    def column(rows: list[tuple[int, int, int, str]], n: int) -> pa.Array:
        each: list[list[dict]] = [[] for _ in range(n)]
        for row, start, end, label in sorted(rows):
            each[row].append({"label": label, "start": start, "end": end})
        return pa.array(each, pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, n = words(block), block.rows.num_rows
            plain = [(int(found.row[at]), int(at - found.first[found.row[at]]), int(at - found.first[found.row[at]]) + len(phrase), label) for label, phrase in fixed.items() for at in places_of(found, phrase)]
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(np.diff(found.first)), column(plain, n), column(list(notices(found)), n)], ["doc_id", "n_words", "phrases", "notices"])

    spans = "array<struct<label:string,start:long,end:long>>"
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id long, n_words long, phrases {spans}, notices {spans}")

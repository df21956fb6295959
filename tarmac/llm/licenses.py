"""Licence notices in documents, found by conditional compression.

A text compresses far better with a licence's own words as dictionary if it
repeats them. Words around each mention of licensing, within a sentence, are
compressed alone and with each template. The template that saves most is compared
word by word, which gives the stretch that repeats it; what else the sentence says
does not count. Neighbouring stretches of one licence make one notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUES = r"(?i)licen[cs]e|copyright|permission is|warrant(y|ies)|redistribut|public domain|spdx|\bcc[ -]by\b|\bcc0\b"
#: Share of a stretch's words that must stand in the template in the same order.
LEAST_COMMON = 0.75
#: Share of its compressed size that a stretch must save with a template.
LEAST_SAVING = 0.15
#: Words looked at on either side of a cue, and at most in one piece.
REACH = 40
LONGEST = 200
#: Words in common from which a stretch needs no licence's name.
LEAST_WORDING = 8

# Notices in the wording that their licences recommend.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. SPDX-License-Identifier: Apache-2.0"),
    "MIT": (
        "Released under the MIT License. Licensed under the MIT License. Permission is hereby granted, free of "
        "charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom "
        "the Software is furnished to do so, subject to the following conditions: The above copyright notice and this "
        "permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS "
        "PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
        "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE. SPDX-License-Identifier: MIT"),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3. This program is free software: you "
        "can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation, either version 3 of the License, or (at your option) any later version. This "
        "program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY. "
        "SPDX-License-Identifier: GPL-3.0-or-later"),
    "BSD": (
        "Licensed under the BSD License. Redistribution and use in source and binary forms, with or without "
        "modification, are permitted provided that the following conditions are met: 1. Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither "
        "the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY "
        "THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
        "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. "
        "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
        "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES. SPDX-License-Identifier: BSD-3-Clause"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/. "
        "SPDX-License-Identifier: MPL-2.0"),
    "CC-BY": "Licensed under CC BY 4.0. This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA": "Licensed under CC BY-SA 4.0. This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC": "Licensed under CC BY-NC 4.0. This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-ND": "Licensed under CC BY-ND 4.0. This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-NC-SA": "Licensed under CC BY-NC-SA 4.0. This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "CC-BY-NC-ND": "Licensed under CC BY-NC-ND 4.0. This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    "CC0-1.0": (
        "Licensed under CC0 1.0. Released under the Creative Commons CC0 1.0 Universal Public Domain Dedication License. To the extent "
        "possible under law, the author has waived all copyright and related or neighboring rights to this work. "
        "SPDX-License-Identifier: CC0-1.0"),
    "Public domain": (
        "This work is in the public domain. This is free and unencumbered software released into the public domain. "
        "Dedicated to the public domain. Placed in the public domain. Released under the Unlicense License. "
        "SPDX-License-Identifier: Unlicense"),
    "ISC": (
        "Licensed under the ISC License. Permission to use, copy, modify, and/or distribute this software for any "
        "purpose with or without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH "
        "REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL "
        "THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER "
        "RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS "
        "ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE. "
        "SPDX-License-Identifier: ISC"),
    "EPL": (
        "Licensed under the Eclipse Public License. This program and the accompanying materials are made available under the terms of "
        "the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/ "
        "SPDX-License-Identifier: EPL-2.0"),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3. This library is free software; you can redistribute it and/or "
        "modify it under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation. Licensed under the LGPL. SPDX-License-Identifier: LGPL-3.0-or-later"),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3. This program is free software: you can redistribute it and/or "
        "modify it under the terms of the GNU Affero General Public License as published by the Free Software "
        "Foundation. Licensed under the AGPL. SPDX-License-Identifier: AGPL-3.0-or-later"),
    "BSL-1.0": "Licensed under the Boost Software License, Version 1.0. Distributed under the Boost Software License. SPDX-License-Identifier: BSL-1.0",
    "Zlib": (
        "Licensed under the zlib License. This software is provided 'as-is', without any express or implied warranty. In no event will "
        "the authors be held liable for any damages arising from the use of this software. SPDX-License-Identifier: Zlib"),
    "Artistic-2.0": "Licensed under the Artistic License 2.0. SPDX-License-Identifier: Artistic-2.0",
    "CDDL": "Licensed under the Common Development and Distribution License. SPDX-License-Identifier: CDDL-1.0",
    "EUPL": "Licensed under the EUPL. Licensed under the European Union Public License. SPDX-License-Identifier: EUPL-1.2",
    "GFDL": "Licensed under the GNU Free Documentation License, Version 1.3. SPDX-License-Identifier: GFDL-1.3-or-later",
    "ODbL": "Licensed under the Open Database License. Licensed under the Open Data Commons Open Database License. SPDX-License-Identifier: ODbL-1.0",
    "OFL": "Licensed under the SIL Open Font License, Version 1.1. SPDX-License-Identifier: OFL-1.1",
}
#: What a notice of a licence without a template is reported as.
UNKNOWN = "unknown"


_CUE = re.compile(CUES)
_WORD = re.compile(r"[\w./]*\w")
_SENTENCE_END = re.compile(r"[.!?;]\s+|\n\s*\n")
# What a licence is called: the words after "under" or an SPDX tag, or before "License".
_NAMED = re.compile(
    r"(?:\b(?i:under)|SPDX-License-Identifier:)\s+(?i:the\s+terms\s+of\s+)?(?i:the\s+|an?\s+)?"
    r"((?:[A-Z0-9][\w.+-]*[^\S\n]*(?:(?:or|and)\s+(?:the\s+)?(?=[A-Z]))?)+)"
    r"|((?:\b[A-Z][\w.+-]*\s+)+)(?:v?[0-9.]+\s+(?:International\s+)?)?(?i:licen[cs]e)\b"
    r"|\b(?i:under)\s+(?:the\s+|an?\s+)?((?:[\w.+-]+\s+){1,4}?)(?i:licen[cs]e)\b"
    r"|\b(?i:is|released|dedicated|placed|donated)\s+(?:\w+\s+){0,3}?(?i:in|into|to)\s+the\s+((?i:public\s+domain))")
_GRANT = re.compile(
    r"(?i)\b(?:(?:re)?licen[cs]ed|released|(?:re)?distributed|published|available|provided|covered)\s+(?:\w+\s+){0,3}?under\b"
    r"|SPDX-License-Identifier:")
_NO_NAMES = set("license licence licensed version the this that these same your our such a an any each terms of in no under "
                "only or later and with style international software".split())


def _pieces(text: str) -> Iterator[list[re.Match]]:
    """Words around each cue, cut at the ends of sentences."""
    start, ends = 0, [*(m.end() for m in _SENTENCE_END.finditer(text)), len(text)]
    for end in ends:
        if _CUE.search(text, start, end):
            words = list(_WORD.finditer(text, start, end))
            spans: list[list[int]] = []
            for at in (k for k, w in enumerate(words) if _CUE.match(text, w.start(), end) or _CUE.search(w[0])):
                if spans and at - REACH <= spans[-1][1]:
                    spans[-1][1] = at + REACH
                else:
                    spans.append([max(at - REACH, 0), at + REACH])
            for first, last in spans:
                # Pieces overlap, so that no notice is cut in two.
                for k in range(first, max(min(last, len(words)) - REACH, first + 1), LONGEST - REACH):
                    yield words[k:min(k + LONGEST, last)]
        start = end


def _parts(words: list[str]) -> set[str]:
    """The parts of hyphenated words, without versions and words that name nothing."""
    return {p for w in words for p in w.split("-") if not re.fullmatch(r"v?[0-9.]*", p)} - _NO_NAMES


def _names(notice: str) -> list[set[str]]:
    """The words of each licence's name in a text."""
    called = (re.split(r"(?i)licen[cs]e\b|\s(?:or|and)\s", "".join(m)) for m in _NAMED.findall(notice))
    return [names for parts in called for names in [_parts(_words(p)) for p in parts[:3]] if names]


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _stretch(words: list[str], template: list[str]) -> tuple[int, int, list[str]]:
    """First and last word (exclusive) of the stretch most like the template, and its other words."""
    common = [False] * len(words)
    for block in SequenceMatcher(None, words, template, autojunk=False).get_matching_blocks():
        common[block.a:block.a + block.size] = [True] * block.size
    best, begin, end, total, start = 0, 0, 0, 0, 0
    for k, same in enumerate(common):
        total += 1 if same else -2
        if total <= 0:
            total, start = 0, k + 1
        elif total > best:
            best, begin, end = total, start, k + 1
    # A version that follows belongs to the notice, also when it is another one.
    while 0 < end < len(words) and re.fullmatch(r"v?[0-9][0-9.]*", words[end]):
        end += 1
    return begin, end, [w for w, same in zip(words[begin:end], common[begin:end], strict=True) if not same]


def _joined(found: Iterator[tuple[int, int, str, int, list[str]]]) -> Iterator[tuple[int, int, str, int, list[str]]]:
    """Stretches (begin, end, licence, words, other words), those of one licence joined if little stands between them."""
    held = None
    for begin, end, name, size, other in found:
        if held and begin < held[1]:
            continue
        if held and held[2] == name and begin - held[1] < 400 and size + held[3] > 2 * LEAST_WORDING:
            held = held[0], end, name, held[3] + size, held[4] + other
        else:
            if held:
                yield held
            held = begin, end, name, size, other
    if held:
        yield held


def scan(documents: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """doc_id, line, license, saving, common, differences and notice for each licence notice.

    saving is the share of the notice's compressed size that the winning template
    saves; common is the share of its words found in the template in order;
    differences lists its other words, such as another version number. A template
    that lacks a word of the licence's name in the text cannot win, nor can one
    whose own name has words that the text lacks. A notice that names several
    licences ("MIT or Apache-2.0") gives a row for each. Where no template has the name, license is "unknown", saving 0 and differences the name's words.
    Of equal savings the licence first in alphabetical order wins. NULL texts and
    texts without a notice give no rows, repeated rows give repeated ones, and NULL
    ids pass through. Other columns are ignored.
    """
    known = dict(sorted((templates or TEMPLATES).items()))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain = zstandard.ZstdCompressor(level=9, write_content_size=False)
        primed = {name: zstandard.ZstdCompressor(level=9, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
            text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for name, text in known.items()}
        template_words = {name: _words(text) for name, text in known.items()}
        vocabulary = {name: _parts(words) for name, words in template_words.items()}
        titles = {name: _names(text) for name, text in known.items()}

        def fitting(names: set[str], text: str) -> list[str]:
            """Templates that know a licence's name and are not called by words that the text lacks."""
            said = _parts(_words(text)) if names else set()
            return [name for name in known if names <= vocabulary[name]
                    and (not names or not titles[name] or any(title <= said for title in titles[name]))]

        def saving(notice: str, name: str) -> float:
            if name == UNKNOWN:
                return 0.0
            data = notice.lower().encode()
            return 1 - len(primed[name].compress(data)) / len(plain.compress(data))

        def found(text: str) -> Iterator[tuple[int, int, str, int, list[str]]]:
            for piece in _pieces(text):
                whole = text[piece[0].start():piece[-1].end()]
                named, words = _names(whole), [w[0].lower() for w in piece]
                names = next((n for n in named if fitting(n, whole)), set())
                grant = _GRANT.search(whole)
                if named and not names:
                    if grant:
                        begin = piece[0].start() + grant.start()
                        yield begin, piece[-1].end(), UNKNOWN, len(_words(text[begin:piece[-1].end()])), sorted(named[0])
                    continue
                best = max(fitting(names, whole), key=lambda name: saving(whole, name))
                first, last, other = _stretch(words, template_words[best])
                if first == last:
                    continue
                begin, end = piece[first].start(), piece[last - 1].end()
                notice = text[begin:end]
                if (_CUE.search(notice) and (names & _parts(words[first:last]) or last - first - len(other) >= LEAST_WORDING)
                        and 1 - len(other) / (last - first) >= LEAST_COMMON and saving(notice, best) >= LEAST_SAVING):
                    yield begin, end + (text[end:end + 1] in set(".;")), best, last - first, other

        def choices(text: str, begin: int, end: int, name: str) -> list[str]:
            """The licences that a notice offers or adds beside its first, as in "MIT or Apache-2.0"."""
            if name == UNKNOWN:
                return []
            stop = _SENTENCE_END.search(text, end)
            line = text[begin:min(stop.start() if stop else len(text), end + 200)].partition("\n")[0]
            if not re.search(r"(?i)\s(?:or|and)\s", line):
                return []
            also = {max(fits, key=lambda other: saving(line, other)) for names in _names(line) if (fits := [
                other for other in fitting(names, line) if any(title <= names for title in titles[other])])}
            return sorted(also - {name})

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                for begin, end, name, size, other in _joined(found(text)):
                    notice = " ".join(text[begin:end].split())
                    rows.append((doc_id, text.count("\n", 0, begin) + 1, name, saving(notice, name), 1 - len(other) / size, other, notice))
                    rows.extend((doc_id, text.count("\n", 0, begin) + 1, also, saving(notice, also), 1 - len(other) / size, other, notice)
                                for also in choices(text, begin, end, name))
            yield pd.DataFrame(rows, columns=["doc_id", "line", "license", "saving", "common", "differences", "notice"])

    likely = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).where(F.col("text").rlike(CUES))
    return likely.mapInPandas(find, "doc_id string, line int, license string, saving double, common double, "
                                    "differences array<string>, notice string").withColumn("doc_id", F.col("doc_id").cast("long"))

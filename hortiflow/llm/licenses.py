"""Find license notices by conditional compression.

Paragraphs with a line that speaks of licensing form a block, together with those up to
``GAP`` lines away. A block is compressed once alone and once with each license template as
a raw zstandard dictionary; templates that shorten it are candidates. A candidate is
confirmed once its wording stands in one place of the block but for a few words, none of
which may be a number or another word that tells licenses apart. Where the places of two
candidates overlap, the one with more words in common and fewer apart wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import groupby

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from hortiflow.llm.frames import with_text_columns

# Wording of common notices, by SPDX identifier; several notices of one license have a number after a blank.
TEMPLATES = {
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. The software is provided \"as is\" and the author disclaims all warranties",
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "Apache-2.0": "licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "licensed under the BSD 2-Clause License",
    "BSD-3-Clause": "licensed under the BSD 3-Clause License",
    "BSD-3-Clause 2": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "CC-BY-4.0": "licensed under CC BY 4.0",
    "CC-BY-4.0 2": "licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "licensed under CC BY-NC 4.0",
    "CC-BY-NC-4.0 2": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-NC-SA-4.0": "licensed under CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "licensed under CC BY-ND 4.0",
    "CC-BY-SA-4.0": "licensed under CC BY-SA 4.0",
    "CC-BY-SA-4.0 2": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC0-1.0": "dedicated to the public domain under CC0 1.0",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "ISC": "licensed under the ISC License",
    "LGPL-2.1": "licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "MIT": "released under the MIT License",
    "MIT 2": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
PERMISSION = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
DISCLAIMER = """The software is provided "as is" and the author disclaims all warranties with regard to this software including all implied
warranties of merchantability and fitness. In no event shall the author be liable for any special, direct, indirect, or consequential damages
or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or other tortious action,
arising out of or in connection with the use or performance of this software."""
REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission."""
NO_LIABILITY = """This software is provided by the copyright holders and contributors "as is" and any express or implied warranties, including, but
not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited
to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this
software, even if advised of the possibility of such damage."""
GNU = """{program} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free
Software Foundation, either version {version} of the License, or (at your option) any later version."""

# Full license texts and the headers that licenses ask for at the top of files.
TEMPLATES |= {
    "0BSD 2": f"{PERMISSION}. {DISCLAIMER}",
    "ISC 2": f"{PERMISSION}, provided that the above copyright notice and this permission notice appear in all copies. {DISCLAIMER}",
    "BSD-2-Clause 2": f"{REDISTRIBUTION} {NO_LIABILITY}",
    "BSD-3-Clause 3": f"{REDISTRIBUTION} {NO_ENDORSEMENT} {NO_LIABILITY}",
    "Apache-2.0 2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express
or implied. See the License for the specific language governing permissions and limitations under the License.""",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "MPL-2.0 2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any
damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions""",
    "AGPL-3.0 2": GNU.format(program="This program", name="Affero General Public License", version="3"),
    "GPL-2.0 2": GNU.format(program="This program", name="General Public License", version="2"),
    "GPL-3.0 2": GNU.format(program="This program", name="General Public License", version="3"),
    "LGPL-2.1 2": GNU.format(program="This library", name="Lesser General Public License", version="2.1"),
    "LGPL-3.0 2": GNU.format(program="This library", name="Lesser General Public License", version="3"),
}
TEMPLATES |= {f"{name} tag": f"SPDX-License-Identifier: {name}" for name in sorted({name.split(" ")[0] for name in TEMPLATES})}

# Words that mark a line as one about licensing, and words in which licenses with similar wording differ.
CUES = ("licens", "licenc", "copyright", "public domain", "cc0", "creative commons", "unencumbered", "permission", "redistribut",
        "contributors", "warrant")
TELLING = {"affero", "lesser", "nc", "nd", "sa", "noncommercial", "noderivatives", "sharealike", "apache", "mit", "isc", "bsd", "mozilla", "gnu", "gpl", "lgpl", "agpl", "mpl", "bsl", "boost", "zlib", "unlicense", "cc", "cc0", "by", "not"}
GAP = 3
APART = 12  # other words that may stand between two parts of one notice
CLAUSE_NUMBER = re.compile(r"\b(?:[0-9]|[a-d])[.)]\W+(?=redistribution|neither|the name)")
FOUND = "licenses array<struct<license:string,line:int,reduction:double,missing:array<string>,text:string>>"


def words(text: str) -> list[str]:
    return re.findall(r"[a-z]+[0-9]*|[0-9]+(?:\.[0-9]+)*", CLAUSE_NUMBER.sub("", text.lower()))


def blocks(text: str) -> list[tuple[int, str]]:
    """(number of the first line, text) of each stretch of paragraphs about licensing."""
    if not any(cue in text.lower() for cue in CUES):
        return []
    lines, found = text.split("\n"), []
    at = 0
    for worded, paragraph in groupby(lines, lambda line: any(map(str.isalnum, line))):
        last = at + len(paragraph := list(paragraph)) - 1
        if worded and any(cue in line.lower() for line in paragraph for cue in CUES):
            if found and at - found[-1][1] <= GAP:
                found[-1][1] = last
            else:
                found.append([at, last])
        at = last + 1
    return [(a, "\n".join(lines[a:b + 1])) for a, b in found]


@dataclass
class Match:
    """Where a template stands among the words of a block, and how well it fits."""

    first: int
    last: int
    missing: list[str]
    fit: int


class Scanner:
    """Compressors and words of a set of templates."""

    def __init__(self, templates: dict[str, str], differing: float) -> None:
        self.differing = differing
        self.alone = zstandard.ZstdCompressor(level=3)
        self.known = [(name, words(text), zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))) for name, text in templates.items()]

    def match(self, template: list[str], own: list[str], known: set[str]) -> Match | None:
        """The place in ``own``, whose distinct words are ``known``, that fits the template best; None if it differs too much."""
        lacking = [w for w in template if w not in known]
        if len(lacking) > self.differing * len(template) or any(map(tells, lacking)):
            return None
        same = [m for m in SequenceMatcher(None, own, template, autojunk=False).get_matching_blocks() if m.size]
        low = high = max(range(len(same)), key=lambda k: same[k].size)
        while low and same[low].a - same[low - 1].a - same[low - 1].size <= APART:
            low -= 1
        while high + 1 < len(same) and same[high + 1].a - same[high].a - same[high].size <= APART:
            high += 1
        held = same[low:high + 1]
        there = {m.b + k for m in held for k in range(m.size)}
        gone = [w for k, w in enumerate(template) if k not in there]
        first, last = held[0].a, held[-1].a + held[-1].size
        apart = len(gone) + last - first - len(there)
        if apart > self.differing * len(template) or any(map(tells, [*gone, *set(own[first:last]).difference(template)])):
            return None
        return Match(first, last, gone, len(there) - apart)

    def scan(self, text: str) -> list[dict]:
        found = []
        for line, block in blocks(text):
            data, own = block.encode(), words(block)
            size, known = len(self.alone.compress(data)), set(own)
            candidates = []
            for name, template, packed in self.known:
                reduction = 1 - len(packed.compress(data)) / size
                if reduction > 0 and (match := self.match(template, own, known)):
                    candidates.append((match, reduction, name.split(" ")[0]))
            taken: dict[str, tuple[Match, float]] = {}
            places: list[Match] = []
            for match, reduction, license in sorted(candidates, key=lambda x: (-x[0].fit, -x[1], x[2])):
                if all(match.last <= p.first or match.first >= p.last for p in places):
                    places.append(match)
                    taken.setdefault(license, (match, reduction))
            found += [{"license": license, "line": line, "reduction": round(reduction, 4), "missing": match.missing, "text": block}
                      for license, (match, reduction) in sorted(taken.items(), key=lambda x: (-x[1][1], x[0]))]
        return found


def tells(word: str) -> bool:
    """Whether licenses with similar wording may differ in this word."""
    return word in TELLING or word[0].isdigit()


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, differing: float = 0.25, text: str = "text") -> DataFrame:
    """Add ``licenses`` to ``docs``: license, first line, share of size saved, wording missed and text of each notice.

    ``differing`` is the greatest share of a template's words that a notice may leave out or
    put in. A block may hold notices of several licenses. Null and empty texts have none. A
    column named ``licenses`` is replaced.
    """
    def start():
        scanner = Scanner(TEMPLATES if templates is None else templates, differing)
        return lambda texts: [[scanner.scan(t.as_py() or "") for t in texts]]

    return with_text_columns(docs, FOUND, start, text)

"""Find licence notices and texts in documents by the words they share with
templates.

A text is normalised to lower-case words. Every passage of consecutive words is
compared with the templates by the Dice coefficient of their word pairs, so a
notice is found inside a sentence and a licence across many paragraphs. A
passage can only reach the threshold if it has most of a template's pairs;
nearly all documents don't have them anywhere and need no comparison.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderkpi.llm.texts import byte_values

#: Least Dice coefficient of a match.
LEAST = 0.8

_NO_WARRANTY = (
    "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU")


def _gnu_header(work: str, name: str, version: str) -> str:
    """The notice at the top of files under a GNU licence."""
    return (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
            f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
            f"This {work} {_NO_WARRANTY} {name} for more details.")


def _cc_terms(name: str) -> str:
    """The opening of a Creative Commons licence."""
    return ("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
            f"Creative Commons {name} 4.0 International Public License (\"Public License\").")


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission.")
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
    "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
    "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
    "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
    "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
    "furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included "
    "in all copies or substantial portions of the Software.")
_MIT_DISCLAIMER = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES "
    "OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE "
    "LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
    "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")

#: Notices, file headers and licence texts by SPDX identifier. Licences of many
#: pages stand here with the notice that their text ends with, or its opening.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License.",
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
                   "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
                   "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 "
                   "through 9 of this document."),
    "AGPL-3.0": (_gnu_header("program", "Affero General Public License", "3"),),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", _BSD_CONDITIONS, f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", f"{_BSD_CONDITIONS} {_BSD_NAMES}",
                     f"{_BSD_CONDITIONS} {_BSD_NAMES} {_BSD_DISCLAIMER}"),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0.",
                  _cc_terms("Attribution")),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                     _cc_terms("Attribution-NonCommercial")),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                     _cc_terms("Attribution-ShareAlike")),
    "GPL-1.0": (_gnu_header("program", "General Public License", "1"),),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",
                _gnu_header("program", "General Public License", "2")),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                _gnu_header("program", "General Public License", "3")),
    "LGPL-2.0": (_gnu_header("library", "Library General Public License", "2"),),
    "LGPL-2.1": (_gnu_header("library", "Lesser General Public License", "2.1"),),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",
                 _gnu_header("library", "Lesser General Public License", "3"),
                 "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU "
                 "General Public License, supplemented by the additional permissions listed below."),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", _MIT_GRANT, f"{_MIT_GRANT} {_MIT_DISCLAIMER}"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
}

_WORDS = re.compile(r"[^\W_]+")


def word_pairs(text: str) -> list[tuple[str, str]]:
    """The neighbouring words of a text, without case and punctuation."""
    words = " ".join(_WORDS.findall(text)).lower().split()
    return list(zip(words, words[1:]))


class Scanner:
    """Compares all passages of a text with templates."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], least: float = LEAST):
        self.least, self.ratio = least, least / (2 - least)
        self.templates = [(name, set(pairs := word_pairs(text)), int(len(pairs) / self.ratio) + 1)
                          for name, texts in templates.items() for text in texts]
        self.users = defaultdict(list)
        for number, (_, own, _) in enumerate(self.templates):
            for pair in own:
                self.users[pair].append(number)

    def scan(self, text: str) -> dict[str, tuple[float, str]]:
        """For each licence found, the highest coefficient and its passage. Of
        passages that overlap only the one that shares most pairs with its
        template counts, or the most similar of these: a licence that holds
        another one's conditions and more isn't taken for the other."""
        pairs = word_pairs(text)
        shared = Counter(number for pair in set(filter(self.users.__contains__, pairs)) for number in self.users[pair])
        passages = [passage for number, count in shared.items() if count >= self.ratio * len(self.templates[number][1])
                    for passage in self._passages(pairs, number)]
        if not passages:
            return {}
        found, taken, words = {}, bytearray(len(pairs)), list(_WORDS.finditer(text))
        for _, score, start, end, number in sorted(passages, key=lambda p: (-p[0], -p[1], p[4], p[2])):
            if 1 not in taken[start:end]:
                taken[start:end] = b"\1" * (end - start)
                name = self.templates[number][0]
                if score > found.get(name, (0.0,))[0]:
                    found[name] = (score, text[words[start].start():words[end].end()])
        return found

    def _passages(self, pairs: list[tuple[str, str]], number: int) -> list[tuple[int, float, int, int, int]]:
        """For each pair that a template has too, the most similar passage from
        there on, if it is similar enough: shared pairs, coefficient, first
        pair, end and template. A passage is never much longer than the
        template, pairs that repeat included."""
        (_, own, longest), passages = self.templates[number], []
        for start in [place for place, pair in enumerate(pairs) if pair in own]:
            seen, common, best = set(), 0, (0.0, 0, 0)
            for end in range(start, min(start + longest, len(pairs))):
                pair = pairs[end]
                if pair in seen:
                    continue
                seen.add(pair)
                if len(seen) * self.ratio > len(own):
                    break
                if pair in own:
                    common += 1
                    best = max(best, (2 * common / (len(seen) + len(own)), end + 1, common))
            if best[0] >= self.least:
                passages.append((best[2], best[0], start, best[1], number))
        return passages


def find_licences(documents: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """One row per document: ``doc_id``, ``licence`` (the most similar one, or
    null) with its ``dice``, and ``notices``, an array of all licences found.
    A null text has none; other columns are ignored."""

    @F.arrow_udf("array<struct<licence: string, dice: double, sentence: string>>")
    def scan(texts: pa.Array) -> pa.Array:
        scanner = Scanner(templates)
        rows = [[{"licence": name, "dice": score, "sentence": sentence}
                 for name, (score, sentence) in sorted(scanner.scan(text.decode("utf-8", "replace")).items(), key=lambda f: (-f[1][0], f[0]))]
                for text in byte_values(texts)]
        return pa.array(rows, pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("sentence", pa.string())])))

    return (documents.select("doc_id", scan(F.col("text").cast("binary")).alias("notices"))
            .select("doc_id", F.get("notices", F.lit(0))["licence"].alias("licence"), F.get("notices", F.lit(0))["dice"].alias("dice"), "notices"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Finding licence notices in documents.

Texts are reduced to lower-case words, wherever their lines end.  A stretch of
words is compared with a licence template by the Dice coefficient of their word
pairs: twice the pairs they share over the pairs they have.  A stretch can only
reach the threshold if its size is within bounds that follow from the template's
and if it shares enough pairs, which a window of the largest size that slides
over the text tells; nothing else is compared.  Licences of one family differ in
a word or a number, so a stretch must also have the template's version and the
same telling words, such as "lesser" or "nc".
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Licence names and the notices or texts they are recognised by.
TEMPLATES = {
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    ],
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
        DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
        CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "GPL-3.0": [
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
        ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
        the GNU General Public License for more details.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "BSD": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    ],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC0-1.0": [
        """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
        this work.""",
    ],
}
# The notice of the GNU licences, which differ in name and version.
_GNU_NOTICE = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} as
    published by the Free Software Foundation; either version {1} of the License, or (at your option) any later version.
    This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details."""
_GNU = {
    "GPL-2.0": ("General Public License", "GPL", "2"),
    "GPL-3.0": ("General Public License", "GPL", "3"),
    "LGPL-2.0": ("Library General Public License", "LGPL", "2"),
    "LGPL-2.1": ("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "LGPL", "3"),
    "AGPL-3.0": ("Affero General Public License", "AGPL", "3"),
}
_CC = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# How licences are called in a sentence such as "Licensed under the MIT License."
_CALLED = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"],
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD": ["the BSD License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0", "the Eclipse Public License 2.0"],
    "BSL-1.0": ["the Boost Software License, version 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "the Creative Commons CC0 1.0 Universal Public Domain Dedication"],
}
for _name, (_long, _short, _version) in _GNU.items():
    TEMPLATES.setdefault(_name, []).append(_GNU_NOTICE.format(_long, _version))
    _CALLED[_name] = [f"the GNU {_long}, version {_version}", f"the GNU {_short}, version {_version}", f"the {_short} version {_version}", f"{_short} version {_version}"]
for _short, _full in _CC.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _long = _full if _version == "4.0" else _full.replace("NoDerivatives", "NoDerivs")
        _CALLED[f"CC-{_short}-{_version}"] = [
            f"CC {_short} {_version}",
            f"a Creative Commons {_long} {_version} License",
            f"a Creative Commons {_long} {_version} International License",
            f"a Creative Commons {_long} {_version} Unported License",
        ]
for _name, _names in _CALLED.items():
    TEMPLATES.setdefault(_name, []).extend(f"{_verb} under {_n}." for _verb in ("Licensed", "Released", "This work is licensed") for _n in _names)
    TEMPLATES[_name].append(f"SPDX-License-Identifier: {_name}")
# Short forms that name the number of clauses.
for _clauses in ("2-Clause", "3-Clause"):
    TEMPLATES["BSD"] += (f"{_form} BSD {_clauses}" for _form in ("SPDX-License-Identifier:", "License:", "Licensed under the"))

# Words that tell licences of one family apart.
_TELLING = set("""lesser affero lgpl agpl sa nd nc attribution sharealike noderivatives noderivs noncommercial
    mit isc bsd apache mozilla mpl eclipse boost cc0""".split())
_V = re.compile(r"(?:\b|(?<=gpl))v\.? ?(?=\d)")
_VERSION = re.compile(r"(?<= )\d\d?(?: \d\d?)*(?= )")
_WORD = re.compile(r"[^\W_]+")
Pair = tuple[str, str]
Prepared = list[tuple[str, Counter[Pair], int, tuple[set[str], str]]]


def words_of(text: str) -> list[str]:
    """Lower-case words and numbers; the v of "v2.0" and "GPLv3" is read as "version"."""
    return _WORD.findall(_V.sub(" version ", text.lower()))


def prepare(templates: dict[str, list[str]]) -> Prepared:
    made = []
    for name, texts in templates.items():
        for text in texts:
            words = words_of(text)
            version = _VERSION.search(f" {' '.join(words)} ")
            identity = (_TELLING.intersection(words), f" {version[0]} " if version else " ")
            made.append((name, Counter(zip(words, words[1:])), len(words) - 1, identity))
    return made


def _is_named(words: list[str], identity: tuple[set[str], str]) -> bool:
    telling, version = identity
    return _TELLING.intersection(words) == telling and version in f" {' '.join(words)} "


def places_in(templates: Prepared) -> dict[Pair, list[int]]:
    """The numbers of the templates that each word pair occurs in."""
    places = defaultdict(list)
    for k, (_, pairs, *_) in enumerate(templates):
        for pair in pairs:
            places[pair].append(k)
    return dict(places)


def _stretches(pairs: list[Pair], hits: list[int], template: Counter[Pair], n: int, threshold: float) -> list[tuple]:
    """Stretches ``(score, shared pairs, first pair, last pair)`` that reach the
    threshold, the best for each start.  ``hits`` are the places of the
    template's pairs; a best stretch starts and ends with one."""
    least, widest = threshold * n / (2 - threshold), (2 - threshold) / threshold * n
    found = []
    inside: Counter[Pair] = Counter()
    shared = end = 0
    for k, start in enumerate(hits):
        while end < len(hits) and hits[end] - start < widest:
            pair = pairs[hits[end]]
            shared += inside[pair] < template[pair]
            inside[pair] += 1
            end += 1
        if shared >= least - 1e-9:
            seen: Counter[Pair] = Counter()
            common, best = 0, (0.0, 0, 0, 0)
            for i in hits[k:end]:
                if seen[pairs[i]] < template[pairs[i]]:
                    seen[pairs[i]] += 1
                    common += 1
                    best = max(best, (2 * common / (n + i - start + 1), common, start, i))
            if best[0] >= threshold:
                found.append(best)
        inside[pairs[start]] -= 1
        shared -= inside[pairs[start]] < template[pairs[start]]
    return found


def _apart(found: list[tuple], size: int) -> list[tuple]:
    """Of stretches that overlap, the first in the list; the last two fields of
    each are its first and last pair, of ``size`` in the text."""
    taken, kept = bytearray(size), []
    for m in found:
        if taken.find(1, m[-2], m[-1] + 1) < 0:
            taken[m[-2] : m[-1] + 1] = b"\1" * (m[-1] + 1 - m[-2])
            kept.append(m)
    return kept


def find_licenses(text: str | None, templates: Prepared, places: dict[Pair, list[int]], threshold: float) -> list[tuple]:
    """Matches ``(license, score, first line, last line)`` in text order.  Of
    overlapping ones that which shares most with its template stays, then the
    best."""
    words = words_of(text or "")
    pairs = list(zip(words, words[1:]))
    hits = defaultdict(list)
    for i, pair in enumerate(pairs):
        if pair in places:
            for k in places[pair]:
                hits[k].append(i)
    found = []
    for k, at in hits.items():
        name, template, n, identity = templates[k]
        if len(at) >= threshold * n / (2 - threshold) - 1e-9:
            best = [m for m in _stretches(pairs, at, template, n, threshold) if _is_named(words[m[2] : m[3] + 2], identity)]
            best.sort(key=lambda m: (-m[0], m[3] - m[2], m[2]))
            found += [(-common, -score, name, i, j) for score, common, i, j in _apart(best, len(pairs))]
    if not found:
        return []
    line_of = [i for i, line in enumerate(text.split("\n")) for _ in words_of(line)]
    kept = sorted(_apart(sorted(found), len(pairs)), key=lambda m: m[3])
    return [(name, -score, line_of[i], line_of[j + 1]) for _, score, name, i, j in kept]


def licenses_in(text: Column | str, *, templates: dict[str, list[str]] | None = None, threshold: float = 0.8) -> Column:
    """Column with an array of the licence notices in each whole text: structs of
    ``license``, ``score`` (0 to 1), ``first_line`` and ``last_line`` (from 0).
    Null and empty texts have none."""
    made = prepare(templates or TEMPLATES)
    places = places_in(made)

    @F.pandas_udf("array<struct<license:string,score:double,first_line:int,last_line:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("license", "score", "first_line", "last_line")
        for batch in batches:
            yield pd.Series([[dict(zip(names, m)) for m in find_licenses(t, made, places, threshold)] for t in batch], dtype=object)

    return scan(text)

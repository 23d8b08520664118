"""Short licence notices, and matching against a search of every stretch."""

from __future__ import annotations

import random
from collections import Counter

from plover.llm.licenses import TEMPLATES, find_licenses, places_in, prepare, words_of

MADE = prepare(TEMPLATES)
PLACES = places_in(MADE)


def test_short_notices():
    texts = {
        "// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0",
        "SPDX-License-Identifier: BSD-3-Clause": "BSD",
        "Licensed under GPL v2": "GPL-2.0",
        "License: BSD 3-Clause": "BSD",
        "SPDX-License-Identifier: CC-BY-NC-4.0": "CC-BY-NC-4.0",
    }
    assert {t: [m[0] for m in find_licenses(t, MADE, PLACES, 0.8)] for t in texts} == {t: [n] for t, n in texts.items()}
    assert find_licenses("Er kam mit der Lizenz. The license has a clause.", MADE, PLACES, 0.8) == []


def test_equals_a_dice_search_of_every_stretch():
    rng = random.Random(5)
    notice = "one two three four two three five six".split()
    made = prepare({"N": [" ".join(notice)]})
    wanted = Counter(zip(notice, notice[1:]))
    for _ in range(1500):
        words = [w for w in notice * rng.randint(1, 2) if rng.random() < 0.9]
        for _ in range(rng.randint(0, 4)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["x", "two", "six"]))
        pairs = list(zip(words_of(" ".join(words)), words[1:]))
        best = max(
            (2 * (wanted & Counter(pairs[a:b])).total() / (len(notice) - 1 + b - a) for a in range(len(pairs)) for b in range(a + 1, len(pairs) + 1)),
            default=0,
        )
        found = find_licenses(" ".join(words), made, places_in(made), 0.8)
        assert bool(found) == (best >= 0.8), (words, best)
        assert not found or max(m[1] for m in found) <= best + 1e-9

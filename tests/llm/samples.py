"""Texts and rows made up for the tests."""

from __future__ import annotations

import random

DOCS = "doc_id bigint, text string, lang string, source string, _key int, content int, hash int"
WORDS = "the of and stone river walks under bright old green seven lamps quietly over hill".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.randrange(30)}" for _ in range(n))

"""Vocabulary divergence against a count with one Python object per word."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from plover.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def expected(rows: list[tuple], min_docs: int, top: int) -> list[tuple]:
    counts, totals, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((t or "", a or "", s or "") for t, a, s in rows):
        terms = [t.translate(A_TO_Z) for t in TERM.findall(text)]
        counts[lang, source].update(terms)
        totals[lang].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang in totals:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def profile(found: Counter) -> dict[str, int]:
            n = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 5) // (n + 5 * len(kept)) for t in kept}

        groups = {s: profile(c) for (a, s), c in counts.items() if a == lang}
        whole = profile(totals[lang])
        for source, own in groups.items():
            apart = [(-sum(abs(own[t] - other[t]) for t in kept), s.encode()) for s, other in groups.items() if s != source]
            more = [(whole[t] - own[t], t.encode()) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
            for part, found in (("pair", sorted(apart)), ("term", sorted(more)[:top])):
                out += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_divergence_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 5)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    rng = random.Random(3)
    words = ["a", "A", "ab", "eightlet", "ninelette", "sixteenletters_x", "sixteenlettersab", "seventeenlettersa", "é", "漢字", "x" * 70, "y" * 70]
    words += [f"w{chr(97 + i)}" for i in range(20)]
    rows = [
        ("".join(w + rng.choice([" ", "1", "_", "\n"]) for w in rng.choices(words, k=rng.randint(0, 30))), rng.choice(["p", "q", None]), rng.choice(["s", "t", "u", "v", None]))
        for _ in range(200)
    ]
    rows += [(None, "p", "s"), ("", "r", "only"), ("once", "r", "twice")] + rows[:9]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    got = divergence.source_divergence(docs, min_docs=4, top=3).collect()
    assert sorted(map(tuple, got)) == expected(rows, 4, 3)


def test_odd_rows_and_clashing_columns(odd_docs, no_docs):
    rows = [(r.text, r.lang, r.source) for r in odd_docs.collect()]
    got = divergence.source_divergence(odd_docs.withColumnRenamed("_key", "term"), min_docs=1).collect()
    assert sorted(map(tuple, got)) == expected(rows, 1, 50)
    assert divergence.source_divergence(no_docs).collect() == []


def test_radix_order_is_stable():
    rng = np.random.default_rng(1)
    words = [rng.integers(0, 3, 500).astype(np.uint64) << np.uint64(s) for s in (63, 17)]
    assert divergence.radix_order(words).tolist() == np.lexsort(words[::-1]).tolist()

"""Personal data: patterns against plain regular expressions, gradients against
differences, and the trained network on rows it has not seen.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from plover.llm import personal_data as pii
from plover.llm.queries import personal_data
from tests.llm.samples import WORDS

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d // 10 + d % 10
    return total % 10 == 0


def plain(text: str) -> list[tuple]:
    valid = {
        "email": lambda m, d: True,
        "ip": lambda m, d: max(map(int, m.split("."))) <= 255,
        "card": lambda m, d: 16 <= len(d) <= 19 and luhn(d),
        "phone": lambda m, d: 8 <= len(d) <= 15,
    }
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid[k](m[0], re.sub("[^0-9]", "", m[0]))]


def card(rng: random.Random) -> str:
    digits = "".join(rng.choices("0123456789", k=15))
    return next(digits + c for c in "0123456789" if luhn(digits + c))


def datum(kind: str, rng: random.Random) -> str:
    number = "".join(rng.choices("123456789", k=10))
    return {
        "email": f"{rng.choice(['ann', 'bo.li', 'kim'])}{rng.randrange(99)}@{rng.choice(['mail', 'post'])}{rng.randrange(9)}.example.com",
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": card(rng),
        "phone": f"+1 ({number[:3]}) {number[3:6]}-{number[6:]}",
    }[kind]


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(1)
    parts = ["a", "@", ".", "1", "25", "4111111111111111", "+", "-", " ", "(", "a@b.c", "256", "1.2.3.4", "5", "0", "é", "\n"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert list(map(tuple, pii.pattern_spans(text))) == plain(text), text


def test_patterns_take_linear_time():
    for text in ("a" * 10**6, "1" * 10**6, "1." * 10**5 + "@" * 10**5, "+1" + " " * 10**6):
        assert not [s for s in pii.pattern_spans(text) if s.kind != "ip"]


def test_gradients_equal_differences():
    rng = np.random.default_rng(3)
    x, y = rng.integers(0, pii.SYMBOLS, (3, 5)).astype(np.uint8), rng.integers(0, pii.TAGS, (3, 5))
    shapes = ((2, pii.SYMBOLS, 8), (2, 2, 8), (4, pii.TAGS), (pii.TAGS,), (pii.TAGS, pii.TAGS))
    tagger = pii.Tagger(*(rng.normal(0, 0.5, s) for s in shapes))

    def loss() -> float:
        scores = pii._read(tagger, x)[0].astype(float) @ tagger.weights + tagger.offset
        total = 0.0
        for s, tags in zip(scores, y):
            ahead = s[0]
            for t in range(1, 5):
                ahead = s[t] + pii._log_sum(ahead[:, None] + tagger.moves, 0)
            given = s[np.arange(5), tags].sum() + tagger.moves[tags[:-1], tags[1:]].sum()
            total += pii._log_sum(ahead, 0) - given
        return total / 3

    states, steps = pii._read(tagger, x, keep=True)
    error, moves = pii._field_errors(states @ tagger.weights + tagger.offset, tagger.moves, y)
    grads = [*pii._unread(tagger, x, steps, error @ tagger.weights.T), np.tensordot(states, error, ((0, 1), (0, 1))), error.sum((0, 1)), moves]
    for p, g in zip(tagger, grads):
        for at in zip(*np.unravel_index(np.argsort(-np.abs(g), axis=None)[:5], g.shape)):
            old, found = p[at], []
            for step in (1e-2, -1e-2):
                p[at] = old + step
                found.append(loss())
            p[at] = old
            assert (found[0] - found[1]) / 2e-2 == pytest.approx(g[at], rel=0.02, abs=1e-3)


def test_windows_are_reconciled():
    whole = [(5.0, 0, 50, 70, False, False), (4.0, 0, 64, 70, True, False)]
    assert pii.reconcile(whole) == [(0, 50, 70)]
    long = [(5.0, 0, 100, 128, False, True), (5.0, 0, 100, 192, False, True), (4.0, 0, 128, 230, True, False)]
    assert pii.reconcile(long) == [(0, 100, 230)]
    rivals = [(3.0, 0, 0, 10, False, False), (5.0, 1, 8, 20, False, False), (3.0, 2, 18, 30, False, False)]
    assert pii.reconcile(rivals) == [(0, 0, 10), (2, 18, 30)]


def test_network_finds_other_spellings_in_unseen_rows(spark, odd_docs, no_docs):
    rng, spell = random.Random(2), np.random.default_rng(2)
    learn = [(prose(i, 20) + " " + datum(pii.KINDS[i % 4], rng) + " " + prose(-i, 20),) for i in range(1, 801)]
    docs = spark.createDataFrame(learn, "text string").withColumn("spans", pii.labelled_by_patterns("text"))
    tagger = pii.fit_tagger(docs)
    rows, want = [], {}
    for i in range(200):
        kind = pii.KINDS[i % 4]
        before, hidden = prose(5000 + i, 40), pii.respell(kind, datum(kind, rng), spell)
        rows.append((i, f"{before} {hidden} {prose(7000 + i, 40)}"))
        want[i] = (kind, len(before) + 1, len(before) + 1 + len(hidden))
    rows += [(1000 + i, f"{prose(i, 60)} {pii.harmless(spell)} {prose(i, 9)}") for i in range(200)]
    unseen = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.s] for r in unseen.select("doc_id", pii.personal_data_in("text", tagger).alias("s")).collect()}
    right = sum(want[i] in found[i] for i in want)
    wrong = sum(len(s) for i, s in found.items() if i >= 1000)
    assert right >= 170 and wrong <= 4, (right, wrong)
    odd = odd_docs.select("text", pii.personal_data_in("text", tagger).alias("s")).collect()
    assert len(odd) == odd_docs.count() and all(r.s == [] for r in odd if not r.text)
    assert pii.fit_tagger(no_docs.withColumn("spans", pii.labelled_by_patterns("text"))) is None
    assert no_docs.select(pii.personal_data_in("text", None)).collect() == []


def test_registered_columns(spark, sf001):
    got = {r.doc_id: r for r in personal_data(spark, sf001).collect()}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        base = plain(r.text or "")
        row = got[r.doc_id]
        assert [row[f"n_{k}"] for k in pii.KINDS] == [sum(s[0] == k for s in base) for k in pii.KINDS]
        assert {":".join(map(str, s)) for s in base} <= set(row.spans.split(","))

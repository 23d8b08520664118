"""Rearranged texts against an independent construction, and back again."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from plover.llm import fill_in_middle as fim


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(key: int | None, text: str | None) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"7:{'' if key is None else key}")
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text):
        return key, len(lines), "plain", None, None, sha(text), sha(text), text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return key, len(lines), form, len(p), len(m), sha(output), sha(text), output


def test_texts_are_rearranged_and_restored(spark, odd_docs, no_docs, monkeypatch):
    rng = random.Random(5)
    parts = ["line", "é漢😀", "\n", "\n\n", " ", "<", "P>", "\r"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(150)]
    rows += [(200 + i, f"a\n{mark}\nb") for i, mark in enumerate(("<P>", "<S>", "<M>"))] + rows[:5] + [(None, "x\ny\n"), (None, "x\ny\n"), (None, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    monkeypatch.setattr(fim, "PIECE_CHARS", 4)
    assert Counter(map(tuple, fim.fill_in_middle(docs).collect())) == Counter(expected(*r) for r in rows)
    monkeypatch.undo()
    odd = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert Counter(map(tuple, fim.fill_in_middle(odd_docs).collect())) == Counter(expected(*r) for r in odd)
    assert fim.fill_in_middle(no_docs).collect() == []


def test_share_of_rearranged_texts():
    forms = Counter(fim.cut(i, "a\nb\nc", percent=30, suffix_first=0)[0].form for i in range(2000))
    assert set(forms) == {"plain", "psm"} and 500 < forms["psm"] < 700

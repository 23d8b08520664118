"""Repeated passages against a brute-force search for them.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from plover.llm import line_dedup
from tests.llm.samples import prose

SCHEMA = "doc_id bigint, text string"


def cleaned(spark, rows: list[tuple], **options: int) -> dict:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs, **options).collect()}


def repeated_lines(rows: list[tuple], words: int) -> set[tuple[int, int]]:
    """Every line in a run of at least ``words`` words that occurs at an earlier place."""
    texts, found = {i: t.split("\n") for i, t in rows}, set()
    runs: dict[tuple, tuple] = {}
    for i, lines in sorted(texts.items()):
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(x.split()) for x in lines[a:b]) < words:
                    continue
                if runs.setdefault(tuple(lines[a:b]), (i, a)) != (i, a):
                    found.update((i, k) for k in range(a, b))
    return found


def test_equals_a_search_for_all_repeated_runs(spark):
    rng = random.Random(6)
    for trial in range(4):
        pool = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) + f" {trial}{i}" for i in range(60)]
        passages = [rng.sample(pool, rng.randint(2, 9)) for _ in range(6)]
        rows = []
        for i in range(25):
            parts = [[f"{i} {k} own line"] if rng.random() < 0.5 else rng.choice(passages) for k in range(5)]
            lines = [x for part in parts for x in part]
            rows.append((i, "\n".join(dict.fromkeys(lines))))
        got = cleaned(spark, rows, min_words=10)
        gone = set()
        for i, text in rows:
            left = got[i].split("\n")
            gone |= {(i, k) for k, line in enumerate(text.split("\n")) if line not in left}
        # What repeats with twice the words always goes, and nothing that does not repeat.
        assert repeated_lines(rows, 20) <= gone <= repeated_lines(rows, 10)


def test_lines_repeated_with_different_neighbours_stay(spark):
    a, b, c = prose(1, 20), prose(2, 20), prose(3, 20)
    rows = [(1, f"{a}\n{b}"), (2, f"{b}\n{c}"), (3, f"{a}\n{b}\n{c}")]
    assert cleaned(spark, rows, min_words=50) == dict(rows)


def test_spaces_are_no_words(spark):
    rows = [(i, f"{prose(i, 30)}\n{' ' * 50}}}\n{prose(50 + i, 30)}") for i in range(4)]
    assert cleaned(spark, rows) == dict(rows)


def test_text_without_spaces_or_with_tabs(spark):
    rng = random.Random(1)
    japanese = "\n".join("".join(chr(rng.randrange(0x3041, 0x3090)) for _ in range(150)) for _ in range(20))
    table = "\n".join("\t".join(prose(i, 10).split()) for i in range(8))
    for passage in (japanese, table):
        rows = [(i, f"{prose(i, 9)}\n{passage}\n{prose(70 + i, 9)}") for i in range(3)]
        want = {i: f"{prose(i, 9)}\n{prose(70 + i, 9)}" for i in (1, 2)}
        assert cleaned(spark, rows) == {0: rows[0][1]} | want


def test_long_repeated_texts(spark):
    text = "\n".join(prose(i, 3) for i in range(20000))
    got = cleaned(spark, [(1, text), (2, f"own\n{text}\nend"), (3, "x y\n" * 20000)])
    assert got == {1: text, 2: "own\nend", 3: "x y"}


def test_different_lines_with_one_hash(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_hash", lambda line: F.length(line).cast("bigint"))
    passage = [prose(i, 12) for i in range(5)]
    other = [line.replace("s", "z").replace("t", "s") for line in passage]  # as long, line by line
    rows = [(1, "\n".join(passage)), (2, "\n".join(other)), (3, "\n".join(["own", *passage, "end"]))]
    assert cleaned(spark, rows) == {1: rows[0][1], 2: rows[1][1], 3: "own\nend"}

"""Phrases, distinct words and misspellings against plain Python versions."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from plover.operators import wordsearch as ws
from plover.operators.wordcount import clean_lines
from plover.plans import queries as q

LINES = "line_id BIGINT, path STRING, line STRING"


def test_phrases_equal_a_scan_of_all_lines(spark, sf001):
    phrases = ("of the", "All rights reserved.", "the", "the the", " ", "of the")
    patterns = q.skip_patterns(spark, sf001)
    wanted = {p: r.line.split() for p, r in zip(phrases, clean_lines(spark.createDataFrame([(i, "", p) for i, p in enumerate(phrases)], LINES), patterns).orderBy("line_id").collect())}
    want = {}
    for r in clean_lines(q.lines(spark, sf001, "text_lines"), patterns).collect():
        found = [w for w in r.line.replace("\t", " ").replace("\f", " ").split(" ") if w]
        for phrase, words in wanted.items():
            at = [i for i in range(len(found)) if words and found[i : i + len(words)] == words]
            if at:
                want[phrase, r.line_id, r.line_no] = at
    got = q.phrase_search(spark, sf001, phrases).collect()
    assert len(got) == len(want) > 100 and {tuple(r)[:3]: r.positions for r in got} == want


def test_distinct_words_of_files_and_folders(spark, scratch_dir):
    rng = random.Random(1)
    rows = [(i, f"{rng.choice(['a/', 'a/b/', ''])}{i % 12}", " ".join(f"W{rng.randrange(30000)}" for _ in range(800))) for i in range(120)]
    rows += [(900, "a/empty", ""), (901, "c/empty", " ")]
    exact, files = defaultdict(set), defaultdict(set)
    for _, path, line in rows:
        for group in (("file", path), ("folder", path[: path.rfind("/") + 1]), ("corpus", "")):
            exact[group].update(line.lower().split())
            files[group].add(path)
    ws.write_word_sketches(spark.createDataFrame(rows, LINES), [], f"{scratch_dir}/sketches")
    got = {(r.level, r.name): r for r in ws.distinct_words_by_folder(spark.read.parquet(f"{scratch_dir}/sketches")).collect()}
    assert got.keys() == exact.keys()
    for group, r in got.items():
        assert r.files == len(files[group]) and abs(r.distinct_words - len(exact[group])) <= 0.05 * len(exact[group])
    ws.write_word_sketches(spark.createDataFrame([], LINES), [], f"{scratch_dir}/none")
    assert [tuple(r) for r in ws.distinct_words_by_folder(spark.read.parquet(f"{scratch_dir}/none")).collect()] == [("corpus", "", 0, 0.0)]


def test_misspelt_words_equal_comparing_all(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé😀", k=rng.randint(1, 5))) for _ in range(250)} | {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499}
    counts = {w: rng.randint(1, 4) for w in words}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    order = sorted(words, key=lambda w: (counts[w], w.encode()))
    want = {(a, b, counts[a], counts[b]) for i, a in enumerate(order) for b in order[i + 1 :] if near(a, b)}
    got = [tuple(r) for r in ws.misspelt_words(spark.createDataFrame(list(counts.items()), "word STRING, count BIGINT")).collect()]
    assert len(got) == len(want) and set(got) == want


def test_index_has_more_files_for_more_text(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ws, "TEXT_PER_FILE", 1000)
    lines = spark.range(400).selectExpr("id line_id", "'a' path", "'w' || id || ' the the' line")
    ws.write_word_index(lines, [], f"{scratch_dir}/index")
    sizes = [r["count"] for r in spark.read.parquet(f"{scratch_dir}/index").groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 1200 and max(sizes) < 400


def test_index_has_a_row_for_every_occurrence(spark, scratch_dir):
    lines = spark.createDataFrame([(1, "a", "b a b\na"), (2, "a", "")], LINES)
    ws.write_word_index(lines, [], f"{scratch_dir}/index")
    stored = spark.read.schema(ws.INDEX_SCHEMA).parquet(f"{scratch_dir}/index")
    assert sorted(tuple(r) for r in stored.collect()) == [("a", 1, 0, 1), ("a", 1, 1, 0), ("b", 1, 0, 0), ("b", 1, 0, 2)]

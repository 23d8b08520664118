"""The stored word count after deliveries, corrections and crashes."""

from __future__ import annotations

import os
from collections import Counter

from plover.plans.incremental import WordCountStore

LINES = "line_id BIGINT, path STRING, line STRING"


def counted(store: WordCountStore) -> dict:
    return {r.word: r["count"] for r in store.counts().collect()}


def test_corrected_files_replace_their_share(spark, scratch_dir):
    files = {"a": ["x y", "x"], "b": ["y z"], "c": ["z z"]}

    def lines(names):
        return spark.createDataFrame([(i, n, t) for n in names for i, t in enumerate(files[n])], LINES)

    def fresh():
        return dict(Counter(w for f in files.values() for t in f for w in t.split()))

    store = WordCountStore(spark, scratch_dir)
    store.merge(lines("abc"))
    assert counted(store) == fresh()
    files["a"], files["c"] = ["y new"], []
    for _ in range(2):  # a delivery made twice counts once
        store.replace(lines("ac"), spark.createDataFrame([("a",), ("c",)], "path STRING"))
        assert counted(store) == fresh()
    files["c"] = ["back"]
    store.replace(lines("c"))
    store.merge(lines("abc"))  # all known: nothing is added
    assert counted(store) == fresh()


def test_half_written_ledger_is_ignored(spark, scratch_dir):
    store = WordCountStore(spark, scratch_dir)
    lines = spark.createDataFrame([(1, "a", "x x"), (2, "b", "x x")], LINES)
    store.merge(lines.filter("path = 'a'"))
    version = store.merge(lines)
    os.remove(f"{scratch_dir}/files/version={version}/_SUCCESS")  # as if the job had died here
    assert counted(store) == {"x": 2}
    store.merge(lines)
    assert counted(store) == {"x": 4}

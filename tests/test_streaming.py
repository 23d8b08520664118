"""Streaming jobs: final results equal the batch queries, including after a
stop and restart from the saved checkpoint with more files arriving."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from plover.operators import citations as cit
from plover.operators import stars as st
from plover.operators import wordcount as wc
from plover.plans import queries as q
from plover.plans import reference_sql as ref
from plover.plans.incremental import WordCountStore, merge_in_batches
from plover.sources.edges import edges_lenient, edges_strict
from plover.sources.stars import parse_star_lines
from plover.streaming import jobs as sj

from .compare import assert_same_rows, duck, rows_of_spark


@pytest.mark.parametrize(
    "name, sql",
    [
        ("word_count_streaming", ref.WORD_COUNT_SQL),
        ("word_count_cleaned_streaming", ref.WORD_COUNT_CLEANED_SQL),
        ("citation_counts_streaming", ref.CITATION_COUNTS_SQL),
        ("citation_histogram_streaming", ref.CITATION_HISTOGRAM_SQL),
        ("closest_stars_streaming", ref.CLOSEST_STARS_SQL),
        ("word_count_incremental", ref.WORD_COUNT_SQL),
    ],
)
def test_stream_matches_reference_sql(spark, sf01, name, sql):
    assert_same_rows(getattr(q, name)(spark, sf01), duck(sf01), sql)


def _split_files(spark, table_path: str, target: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files, one folder each, so they can be
    moved into the stream's source folder one group at a time."""
    df = spark.read.parquet(table_path)
    bucket = F.pmod(F.col("line_id"), F.lit(parts))
    folders = []
    for i in range(parts):
        folder = os.path.join(target, f"part{i}")
        df.filter(bucket == i).coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _arrive(folders: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for folder in folders:
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(source, f"{os.path.basename(folder)}-{name}"))


def _restart_run(spark, sf01, scratch_dir, table, start, publish, expected):
    parts = _split_files(spark, os.path.join(sf01, f"{table}.parquet"), os.path.join(scratch_dir, "parts"), 4)
    source = os.path.join(scratch_dir, "source")
    paths = sj.StreamPaths.under(os.path.join(scratch_dir, "job"))
    _arrive(parts[:2], source)
    for query in start(sj.line_stream(spark, source, max_files_per_trigger=1), paths):
        query.awaitTermination()
    _arrive(parts[2:], source)
    for query in start(sj.line_stream(spark, source, max_files_per_trigger=1), paths):
        query.awaitTermination()
    assert rows_of_spark(publish(spark, paths)) == rows_of_spark(expected)
    return paths


def test_word_count_stream_resumes(spark, sf01, scratch_dir):
    lines = q.lines(spark, sf01, "text_lines")
    _restart_run(
        spark, sf01, scratch_dir, "text_lines",
        lambda s, p: [sj.word_count_stream(s, p)],
        sj.word_counts_published,
        wc.word_count(lines),
    )


def test_citation_counts_stream_resumes_and_quarantines_once(spark, sf01, scratch_dir):
    lines = q.lines(spark, sf01, "citation_lines")
    paths = _restart_run(
        spark, sf01, scratch_dir, "citation_lines",
        sj.citation_counts_stream,
        sj.citation_counts_published,
        cit.citation_counts(edges_strict(lines)),
    )
    quarantined = spark.read.parquet(paths.quarantine)
    refused = lines.join(edges_strict(lines), "line_id", "left_anti").select("line_id", "line")
    assert rows_of_spark(quarantined) == rows_of_spark(refused)


def test_citation_histogram_stream_resumes(spark, sf01, scratch_dir):
    lines = q.lines(spark, sf01, "citation_lines")
    _restart_run(
        spark, sf01, scratch_dir, "citation_lines",
        lambda s, p: [sj.citation_histogram_stream(s, p)],
        sj.citation_histogram_published,
        cit.citation_histogram(edges_lenient(lines)),
    )


def test_closest_stars_stream_resumes(spark, sf01, scratch_dir):
    lines = q.lines(spark, sf01, "star_lines")
    _restart_run(
        spark, sf01, scratch_dir, "star_lines",
        lambda s, p: [sj.closest_stars_stream(s, p)],
        sj.closest_stars_published,
        st.closest_stars(parse_star_lines(lines)),
    )


def test_incremental_merge_counts_each_file_once(spark, sf01, scratch_dir):
    lines = q.lines(spark, sf01, "text_lines")
    store = WordCountStore(spark, os.path.join(scratch_dir, "store"))
    result = merge_in_batches(store, lines, batches=3, replay=(0, 2))
    assert rows_of_spark(result) == rows_of_spark(wc.word_count(lines))
    # Offering everything again changes nothing.
    store.merge(lines)
    assert rows_of_spark(store.counts()) == rows_of_spark(wc.word_count(lines))


def test_keyed_updates_snapshots_keep_latest_values(spark, scratch_dir):
    from plover.streaming.sinks import KeyedUpdates

    log = KeyedUpdates(os.path.join(scratch_dir, "log"), ["k"], compact_every=2)
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("c", 5)],  # batch 2 also writes a snapshot up to 2
        [("b", 7)],
        [("a", 9)],  # snapshot up to 4 builds on the one up to 2
        [("d", 1)],
    ]
    for batch_id, rows in enumerate(batches):
        log.write(spark.createDataFrame(rows, "k string, v long"), batch_id)
    got = {r.k: r.v for r in log.current(spark, "k string, v long").collect()}
    assert got == {"a": 9, "b": 7, "c": 5, "d": 1}
    assert os.path.isdir(os.path.join(scratch_dir, "log_snapshots", "upto=4"))

"""End-to-end jobs over files: outputs, ordering, reports and round trips."""

from __future__ import annotations

import os

import pytest

from plover.operators import citations as cit
from plover.plans import jobs
from plover.plans import queries as q
from plover.sources.edges import edges_strict
from plover.sources.sequence import read_sequence_lines, write_sequence_file
from plover.sources.stars import parse_star_lines


def _write(path: str, data: bytes) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def _read_lines(folder: str) -> list[str]:
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def test_word_count_job_reads_any_line_ending_and_orders_by_bytes(spark, scratch_dir):
    src = _write(os.path.join(scratch_dir, "in", "a.txt"), "b a\r\nB\rä a\n\n20 3".encode())
    out = os.path.join(scratch_dir, "out")
    report = jobs.word_count_job(spark, os.path.dirname(src), out)
    assert (report.total, report.keys) == (7, 6)
    assert _read_lines(out) == ["20\t1", "3\t1", "B\t1", "a\t2", "b\t1", "ä\t1"]
    with pytest.raises(Exception):
        jobs.word_count_job(spark, os.path.dirname(src), out)


def test_cleaned_job_with_pattern_file(spark, scratch_dir):
    src = _write(os.path.join(scratch_dir, "in", "a.txt"), b"The cat, the hat.\n\n  the\tother  cat \nCAT\n")
    pats = _write(os.path.join(scratch_dir, "pats.txt"), b"[.,]\nthe\n[.,]\n")
    out = os.path.join(scratch_dir, "out")
    report = jobs.word_count_cleaned_job(spark, src, out, skip_patterns=pats)
    assert (report.total, report.keys) == (5, 3)
    assert _read_lines(out) == ["cat\t3", "hat\t1", "or\t1"]
    out2 = os.path.join(scratch_dir, "out2")
    report = jobs.word_count_cleaned_job(spark, src, out2, skip_patterns=pats, case_sensitive=True)
    assert "CAT\t1" in _read_lines(out2)


def test_citation_jobs_quarantine_and_chain(spark, sf01, scratch_dir):
    lines = q.lines(spark, sf01, "citation_lines")
    out = os.path.join(scratch_dir, "counts")
    quarantine = os.path.join(scratch_dir, "quarantine")
    report = jobs.citation_counts_job(spark, lines, out, quarantine)
    total = lines.count()
    assert report.lines.accepted + report.lines.rejected == total
    assert spark.read.parquet(quarantine).count() == report.lines.rejected
    written = _read_lines(out)
    keys = [line.split("\t", 1)[0] for line in written]
    assert keys == sorted(keys, key=lambda s: s.encode())
    assert report.total == report.lines.accepted and report.keys == len(written)

    base = os.path.join(scratch_dir, "two")
    hist = jobs.citation_histogram_two_step_job(spark, lines, f"{base}/c", f"{base}/h", f"{base}/q")
    direct = cit.histogram(cit.citation_counts(edges_strict(lines)))
    assert sorted(hist.collect()) == sorted(direct.collect())
    nums = [int(x.split("\t")[0]) for x in _read_lines(f"{base}/h")]
    assert nums == sorted(nums)


def test_citing_lists_job(spark, sf001, scratch_dir):
    lines = q.lines(spark, sf001, "citation_lines")
    out = os.path.join(scratch_dir, "lists")
    report = jobs.citing_lists_job(spark, lines, out)
    written = _read_lines(out)
    assert report.keys == len(written)
    lists = dict(x.split("\t", 1) for x in written)
    counts = {r.cited: r.num_citations for r in cit.citation_counts(edges_strict(lines)).collect()}
    empties = {r.cited: r.n for r in edges_strict(lines).filter("citing = ''").groupBy("cited").count().withColumnRenamed("count", "n").collect()}
    for cited, joined in lists.items():
        listed = len(joined.split(",")) if joined else 0
        assert listed + empties.get(cited, 0) == counts[cited]


def test_histogram_from_counts_job(spark, sf001, scratch_dir):
    lines = q.lines(spark, sf001, "count_lines")
    out = os.path.join(scratch_dir, "hist")
    report = jobs.histogram_from_counts_job(spark, lines, out)
    assert report.total == report.lines.accepted
    assert report.lines.accepted + report.lines.rejected == lines.count()


def test_histogram_table_rerun_replaces(spark, sf001, scratch_dir):
    lines = q.lines(spark, sf001, "citation_lines")
    loc = os.path.join(scratch_dir, "tables", "hist")
    first = sorted(jobs.citation_histogram_job(spark, lines, table="hist_test", location=loc).collect())
    second = sorted(jobs.citation_histogram_job(spark, lines, table="hist_test", location=loc).collect())
    assert first == second
    assert [f.dataType.simpleString() for f in spark.table("hist_test").schema] == ["int", "int"]


def test_star_tables_and_round_trips(spark, sf001, scratch_dir):
    lines = q.lines(spark, sf001, "star_lines")
    loc = os.path.join(scratch_dir, "tables")
    stars = jobs.convert_table_job(spark, lines, table="stars_test", location=f"{loc}/stars")
    again = jobs.convert_table_job(spark, lines, table="stars_test", location=f"{loc}/stars")
    assert stars.count() == again.count() == lines.count()
    best = jobs.closest_stars_job(spark, source_table="stars_test", table="closest_test", location=f"{loc}/closest")
    assert best.count() == 100

    out = os.path.join(scratch_dir, "export")
    jobs.export_stars_job(spark.table("stars_test"), out)
    back = parse_star_lines(jobs.as_lines(spark, out))
    assert sorted(back.collect(), key=repr) == sorted(spark.table("stars_test").collect(), key=repr)

    seq = os.path.join(scratch_dir, "seq")
    write_sequence_file(spark.table("stars_test"), ["name", "distance"], seq)
    read = parse_star_lines(read_sequence_lines(spark, seq))
    assert sorted(read.collect(), key=repr) == sorted(spark.table("stars_test").collect(), key=repr)


def test_key_value_sink_single_file_and_null_marker(spark, scratch_dir):
    from plover.sources.sinks import write_key_value

    df = spark.createDataFrame([("b", 2), ("a", None), ("20", 1), ("3", 4)], "k string, v long")
    out = os.path.join(scratch_dir, "kv")
    write_key_value(df, "k", "v", out, single_file=True)
    assert len([n for n in os.listdir(out) if n.startswith("part-")]) == 1
    assert _read_lines(out) == ["20\t1", "3\t4", "a\t\\N", "b\t2"]

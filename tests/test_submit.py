"""The submit command: options, totals and outputs."""

from __future__ import annotations

import os

import pytest

from plover import submit
from plover.plans import queries as q

from .test_jobs import _read_lines, _write


def test_cleaned_word_count_with_options(spark, scratch_dir):
    source = _write(os.path.join(scratch_dir, "in", "a.txt"), b"The cat, the hat.\nCAT\n")
    patterns = _write(os.path.join(scratch_dir, "patterns.txt"), b"[.,]\n")
    out = os.path.join(scratch_dir, "out")
    arguments = ["word_count_cleaned", source, out, "--skip-patterns", patterns]
    assert submit.run(spark, arguments) == ("word_count_cleaned", 5, 0, 3)
    assert _read_lines(out) == ["cat\t2", "hat\t1", "the\t2"]
    with pytest.raises(Exception, match="(?i)already exists"):
        submit.run(spark, arguments)
    kept = os.path.join(scratch_dir, "kept")
    submit.run(spark, ["word_count_cleaned", source, kept, "--case-sensitive"])
    assert _read_lines(kept) == ["CAT\t1", "The\t1", "cat,\t1", "hat.\t1", "the\t1"]


def test_citation_jobs_report_refused_lines(spark, scratch_dir):
    source = _write(os.path.join(scratch_dir, "in", "a.txt"), b"1,9\n2,9\n3\n4,8\n")
    refused = os.path.join(scratch_dir, "refused")
    out = os.path.join(scratch_dir, "out")
    assert submit.run(spark, ["citation_counts", source, out, "--quarantine", refused]) == ("citation_counts", 3, 1, 2)
    assert _read_lines(out) == ["8\t1", "9\t2"]
    assert [r.line for r in spark.read.parquet(refused).collect()] == ["3"]


def test_merged_counts_are_summed_and_ordered(spark, scratch_dir):
    source = _write(os.path.join(scratch_dir, "in", "a.txt"), b"9\t2\n20\t1\n9\t5\nx\n")
    out = os.path.join(scratch_dir, "out")
    assert submit.run(spark, ["merge_citation_counts", source, out]) == ("merge_citation_counts", 3, 1, 2)
    assert _read_lines(out) == ["20\t1", "9\t7"]


def test_options_of_other_jobs_are_refused(spark, scratch_dir):
    with pytest.raises(SystemExit) as stop:
        submit.run(spark, ["word_count", scratch_dir, os.path.join(scratch_dir, "out"), "--case-sensitive"])
    assert stop.value.code != 0


def test_all_jobs_over_stored_tables_agree(spark, sf001):
    totals = {r.job: r for r in q.submitted_jobs(spark, sf001).collect()}
    for job, table in (("citing_lists", "citation_lines"), ("citation_counts", "citation_lines"), ("histogram_from_counts", "count_lines")):
        assert totals[job].records + totals[job].rejected == q.lines(spark, sf001, table).count()
    assert totals["citing_lists"][1:] == totals["citation_counts"][1:]
    assert totals["word_count"].written == q.word_count(spark, sf001).count()
    assert totals["word_count_cleaned"].written == q.word_count_cleaned(spark, sf001).count()


def test_table_jobs_store_tables_that_outlast_them(spark, sf001):
    reports = {r.job: r for r in q.submitted_table_jobs(spark, sf001).collect()}
    stars = spark.read.parquet(f"{sf001}/star_lines.parquet").count()
    assert (reports["convert_table"].rows_read, reports["convert_table"].rows_stored) == (stars, stars)
    assert (reports["closest_stars"].rows_read, reports["closest_stars"].rows_stored) == (stars, 100)
    assert reports["citation_histogram"].rows_stored == q.citation_histogram(spark, sf001).count()

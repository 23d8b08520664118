"""Physical plan shapes: work stays in the JVM, scans read only the columns
they need, and top-k never sorts everything."""

from __future__ import annotations

import contextlib
import io

import pytest

from plover.plans import queries as q

JVM_ONLY = [
    "word_count",
    "word_count_cleaned",
    "clean_lines",
    "citation_counts",
    "citing_lists",
    "citation_histogram",
    "histogram_from_counts",
    "most_cited_patents",
    "in_degree_summary",
    "top_k_stars",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, sf001, name):
    text = plan_of(getattr(q, name)(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


@pytest.mark.parametrize("name", ["top_k_stars", "most_cited_patents", "top_words"])
def test_top_k_takes_ordered(spark, sf001, name):
    text = plan_of(getattr(q, name)(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_of(q.citation_counts(spark, sf001))
    assert "ReadSchema: struct<line:string>" in text, text


def test_counting_uses_partial_aggregation(spark, sf001):
    text = plan_of(q.citation_counts(spark, sf001))
    assert "partial_count" in text

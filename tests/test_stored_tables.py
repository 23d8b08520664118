"""Queries on tables stored as one file or as a folder, and on several inputs."""

from __future__ import annotations

import os

import pytest

from plover.plans import queries as q


@pytest.mark.parametrize(
    "name, table",
    [
        ("word_count_streaming", "text_lines"),
        ("citation_counts_streaming", "citation_lines"),
        ("closest_stars_streaming", "star_lines"),
    ],
)
def test_streams_read_files_and_folders_alike(spark, sf001, scratch_dir, name, table):
    spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    query = getattr(q, name)
    whole, parts = sorted(query(spark, sf001).collect()), sorted(query(spark, scratch_dir).collect())
    assert whole == parts and whole


def test_a_later_run_leaves_earlier_results(spark, sf001, sf01):
    first = q.citation_histogram(spark, sf001)
    before = sorted(first.collect())
    q.citation_histogram(spark, sf01)
    assert sorted(first.collect()) == before


def test_stored_tables_are_managed(spark, sf001):
    q.convert_table(spark, sf001)
    database = q._database(spark, sf001)
    kinds = {t.name: t.tableType for t in spark.catalog.listTables(database)}
    assert kinds["stars_data"] == "MANAGED"
    assert os.path.isdir(sf001)


def test_external_tables_outlive_the_session_and_leave_their_files(spark, sf001):
    q.external_tables(spark, sf001)
    name = f"{q._database(spark, sf001)}.patent_citations"
    lines = spark.read.parquet(f"{sf001}/citation_lines.parquet").count()
    other = spark.newSession()
    assert other.table(name).columns == ["citing", "cited"] and other.table(name).count() == lines
    other.sql(f"DROP VIEW {name}")
    assert spark.read.parquet(f"{sf001}/citation_lines.parquet").count() == lines

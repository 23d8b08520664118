"""End-to-end batch jobs: input path (or line table) in, output folder or table out.

Each job takes its input either as a path of text files (a file, folder or
glob on any Hadoop file system) or as a line table DataFrame (``line_id``,
``path``, ``line``), so the same job runs on raw exports and on catalogued
copies of them.  Text outputs go to a new folder and fail if it exists.
Strict parsers never stop a job: refused lines go to a quarantine folder and
are counted in the returned report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plover.operators import citations as cit
from plover.operators import stars as st
from plover.operators import wordcount as wc
from plover.session import run_dir
from plover.sources.counts import parse_counts_strict
from plover.sources.edges import edges_lenient, parse_edges_strict
from plover.sources.lines import read_text_lines
from plover.sources.patterns import collect_patterns, read_pattern_file
from plover.sources.quarantine import LineReport, accepted, quarantine
from plover.sources.sinks import delimited_line, write_delimited
from plover.sources.stars import STAR_SCHEMA, parse_star_lines
from plover.sources.tables import create_table, external_table, insert_overwrite

Source = str | list[str] | DataFrame


def as_lines(spark: SparkSession, source: Source) -> DataFrame:
    """A line table from a path of text files or an existing line table."""
    if isinstance(source, DataFrame):
        return source
    return read_text_lines(spark, source)


@dataclass(frozen=True)
class CountReport:
    """Totals of a counting job: ``total`` (sum of counts) and ``keys``
    (distinct keys written), plus the strict-parse report if there was one."""

    total: int
    keys: int
    lines: LineReport | None = None


def write_counts(
    df: DataFrame,
    key: str,
    value: str,
    path: str,
    order_by: list | None = None,
    sum_value: bool = True,
) -> CountReport:
    """Write ``key TAB value`` lines ordered by ``order_by`` (default ``key``)
    to the new folder ``path`` and return the sum of ``value`` and the number
    of keys written.

    The totals are observed after the sort, in the write's own result stage,
    so they are exact and cost no extra pass.
    """
    obs = Observation("written")
    order = order_by or [key]
    total = F.sum(F.col(value)) if sum_value else F.lit(0)
    ordered = df.orderBy(*order).observe(
        obs,
        F.coalesce(total, F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("keys"),
    )
    ordered.select(delimited_line([key, value], "\t").alias("value")).write.mode(
        "errorifexists"
    ).text(path)
    m = obs.get
    return CountReport(int(m["total"]), int(m["keys"]))


def _quarantine_path(spark: SparkSession, name: str, given: str | None) -> str:
    return given or f"{run_dir(spark, name)}/quarantine"


# --------------------------------------------------------------------- text


def word_count_job(spark: SparkSession, source: Source, output_path: str) -> CountReport:
    """Case-sensitive word count: ``word TAB count`` lines ordered by word bytes.

    Returns the token total and the number of distinct words.
    """
    counts = wc.word_count(as_lines(spark, source))
    return write_counts(counts, "word", "count", output_path)


def word_count_cleaned_job(
    spark: SparkSession,
    source: Source,
    output_path: str,
    *,
    case_sensitive: bool = False,
    skip_patterns: str | DataFrame | None = None,
) -> CountReport:
    """Cleaned word count.

    ``skip_patterns`` is a pattern file path (one Java regex per line, UTF-8)
    or a ``seq``/``pattern`` table.  Patterns are de-duplicated, kept in file
    order and validated before any text is read.  Lines are lower-cased unless
    ``case_sensitive``.  Returns token and distinct-word totals.
    """
    patterns: list[str] = []
    if skip_patterns is not None:
        table = (
            skip_patterns
            if isinstance(skip_patterns, DataFrame)
            else read_pattern_file(spark, skip_patterns)
        )
        patterns = collect_patterns(table)
    counts = wc.word_count_cleaned(as_lines(spark, source), patterns, case_sensitive)
    return write_counts(counts, "word", "count", output_path)


# ---------------------------------------------------------------- citations


def strict_edges(
    spark: SparkSession, source: Source, name: str, quarantine_path: str | None = None
) -> tuple[DataFrame, LineReport]:
    """Parse citation lines strictly, quarantine the refused ones and return
    the accepted edges (``line_id``, ``citing``, ``cited``) and the report."""
    parsed = parse_edges_strict(as_lines(spark, source))
    report = quarantine(parsed, _quarantine_path(spark, name, quarantine_path))
    return accepted(parsed, "line_id", "citing", "cited"), report


def strict_counts(
    spark: SparkSession, source: Source, name: str, quarantine_path: str | None = None
) -> tuple[DataFrame, LineReport]:
    """Parse count lines strictly, quarantine the refused ones and return the
    accepted rows (``line_id``, ``patent``, ``num_citations``) and the report."""
    parsed = parse_counts_strict(as_lines(spark, source))
    report = quarantine(parsed, _quarantine_path(spark, name, quarantine_path))
    return accepted(parsed, "line_id", "patent", "num_citations"), report


def citing_lists_job(
    spark: SparkSession, source: Source, output_path: str, quarantine_path: str | None = None
) -> CountReport:
    """``cited TAB a,b,c`` lines ordered by cited bytes.  Returns edges read
    (``total``) and distinct cited patents (``keys``)."""
    edges, report = strict_edges(spark, source, "citing_lists", quarantine_path)
    lists = cit.citing_lists(edges)
    written = write_counts(lists, "cited", "citing", output_path, sum_value=False)
    return CountReport(report.accepted, written.keys, report)


def citation_counts_job(
    spark: SparkSession, source: Source, output_path: str, quarantine_path: str | None = None
) -> CountReport:
    """``cited TAB count`` lines ordered by cited bytes.  Returns edges read and
    distinct cited patents."""
    edges, report = strict_edges(spark, source, "citation_counts", quarantine_path)
    written = write_counts(cit.citation_counts(edges), "cited", "num_citations", output_path)
    return CountReport(written.total, written.keys, report)


def histogram_from_counts_job(
    spark: SparkSession, source: Source, output_path: str, quarantine_path: str | None = None
) -> CountReport:
    """``count TAB frequency`` lines ascending by count, from saved
    ``patent TAB count`` lines.  Returns accepted lines and buckets."""
    counts, report = strict_counts(spark, source, "histogram_from_counts", quarantine_path)
    hist = cit.histogram_from_counts(counts)
    written = write_counts(hist, "num_citations", "count", output_path)
    return CountReport(written.total, written.keys, report)


def merge_citation_counts_job(
    spark: SparkSession, source: Source, output_path: str, quarantine_path: str | None = None
) -> CountReport:
    """``patent TAB total`` lines: counts saved by several runs summed per
    patent, ordered by patent bytes."""
    counts, report = strict_counts(spark, source, "merge_citation_counts", quarantine_path)
    written = write_counts(cit.merge_counts(counts), "patent", "num_citations", output_path)
    return CountReport(written.total, written.keys, report)


def citation_histogram_two_step_job(
    spark: SparkSession,
    source: Source,
    counts_path: str,
    output_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Two chained jobs: strict per-patent counts written as text to
    ``counts_path``, then read back from there with the strict count reader
    and counted per value into ``output_path``.  Returns the histogram as it was
    written there."""
    citation_counts_job(spark, source, counts_path, quarantine_path)
    counts, _ = strict_counts(spark, counts_path, "citation_histogram_two_step")
    hist = cit.histogram_from_counts(counts)
    write_counts(hist, "num_citations", "count", output_path)
    return spark.read.csv(output_path, sep="\t", schema="num_citations BIGINT, count BIGINT")


def citation_histogram_job(
    spark: SparkSession,
    source: Source,
    *,
    edges_table: str = "patent_citations",
    table: str = "citation_histogram",
    location: str | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """The histogram query over a lenient external edge table.

    Declares ``edges_table`` (``citing``, ``cited``) over the files, creates
    ``table(num_citations INT, count INT)`` if needed and replaces its rows
    with the histogram in ascending ``num_citations``.  Returns the table.
    """
    edges = external_table(edges_lenient(as_lines(spark, source)).select("citing", "cited"), edges_table)
    create_table(spark, table, "num_citations INT, count INT", fmt=fmt, location=location)
    hist = cit.citation_histogram(edges).orderBy("num_citations")
    return insert_overwrite(hist, table)


# -------------------------------------------------------------------- stars


def star_table(spark: SparkSession, source: Source, name: str = "tmp_stars_data") -> DataFrame:
    """Declare the external Ctrl-A star table over the files (a view; nothing
    is copied) and return it."""
    return external_table(parse_star_lines(as_lines(spark, source)), name)


def convert_table_job(
    spark: SparkSession,
    source: Source,
    *,
    external: str = "tmp_stars_data",
    table: str = "stars_data",
    location: str | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """Copy the external star text table into the managed table ``table``
    (``name STRING, distance BIGINT``), replacing its rows.  Returns the table."""
    stars = star_table(spark, source, external)
    create_table(spark, table, STAR_SCHEMA, fmt=fmt, location=location)
    return insert_overwrite(stars, table)


def closest_stars_job(
    spark: SparkSession,
    *,
    source_table: str = "stars_data",
    table: str = "closest_stars",
    k: int = 100,
    location: str | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """Store the ``k`` stars of ``source_table`` with the smallest distance
    (nulls first, ties by name) in ``table``, replacing its rows."""
    create_table(spark, table, STAR_SCHEMA, fmt=fmt, location=location)
    best = st.closest_stars(spark.table(source_table), k)
    return insert_overwrite(best, table)


def export_stars_job(stars: DataFrame, output_path: str) -> None:
    """Write stars as Ctrl-A lines (``\\N`` for null) to ``output_path``,
    replacing its contents."""
    write_delimited(stars, ["name", "distance"], output_path, "\x01", mode="overwrite")

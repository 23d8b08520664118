"""Run one batch job from the command line.

    spark-submit --py-files plover.zip plover/submit.py word_count INPUT OUTPUT

``INPUT`` is a text file, folder or glob, ``OUTPUT`` a folder that does not exist
yet.  The totals are printed as one JSON line.  The exit status is 0 on success
only.

Table jobs (``citation_histogram``, ``convert_table``, ``closest_stars``) store a
table in the folder ``OUTPUT`` and replace the rows of an earlier run there.  The
folder outlasts the program: ``closest_stars`` takes the one that ``convert_table``
stored as its ``INPUT``.
"""

from __future__ import annotations

import argparse
import hashlib
import json
import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from plover.plans import jobs
from plover.sources.lines import read_line_table
from plover.sources.stars import STAR_SCHEMA
from plover.sources.tables import create_table

JOBS = {
    "word_count": jobs.word_count_job,
    "word_count_cleaned": jobs.word_count_cleaned_job,
    "citing_lists": jobs.citing_lists_job,
    "citation_counts": jobs.citation_counts_job,
    "histogram_from_counts": jobs.histogram_from_counts_job,
    "merge_citation_counts": jobs.merge_citation_counts_job,
}


TABLES = {"citation_histogram": "citation_histogram", "convert_table": "stars_data", "closest_stars": "closest_stars"}


class TableTotals(NamedTuple):
    """Rows of the source and of the stored table after the run."""

    job: str
    table_name: str
    rows_read: int
    rows_stored: int


class JobTotals(NamedTuple):
    """``records`` are the tokens counted or the lines accepted, ``rejected`` the
    lines refused, ``written`` the records in the output."""

    job: str
    records: int
    rejected: int
    written: int


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plover", description="Count words or citations in text files.")
    parser.add_argument("job", choices=[*JOBS, *TABLES])
    parser.add_argument("input", help="text file, folder or glob")
    parser.add_argument("output", help="new folder for lines of key, tab and value, or the folder of a stored table")
    parser.add_argument("--table", action="store_true", help="the input is a stored Parquet line table")
    parser.add_argument("--case-sensitive", action="store_true", help="word_count_cleaned: keep upper case")
    parser.add_argument("--skip-patterns", metavar="FILE", help="word_count_cleaned: regular expressions to delete, one a line")
    parser.add_argument("--quarantine", metavar="FOLDER", help="citation jobs: where refused lines go")
    return parser


def _name_of(table: str, folder: str) -> str:
    """The catalog name of the table stored in ``folder``; each folder has its own."""
    return f"{table}_{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def _run_table_job(spark: SparkSession, job: str, source: jobs.Source, output: str) -> TableTotals:
    stored = _name_of(TABLES[job], output)
    if job == "closest_stars":
        stars = _name_of(TABLES["convert_table"], source)
        create_table(spark, stars, STAR_SCHEMA, location=source)
        read = spark.table(stars)
        table = jobs.closest_stars_job(spark, source_table=stars, table=stored, location=output)
    else:
        read = jobs.as_lines(spark, source)
        store = jobs.convert_table_job if job == "convert_table" else jobs.citation_histogram_job
        table = store(spark, read, table=stored, location=output)
    return TableTotals(job, TABLES[job], read.count(), table.count())


def run(spark: SparkSession, arguments: Sequence[str]) -> JobTotals | TableTotals:
    """Run the job that the command-line ``arguments`` describe."""
    parser = _parser()
    given = parser.parse_args(arguments)
    options: dict[str, object] = {}
    if given.job == "word_count_cleaned":
        options = {"case_sensitive": given.case_sensitive, "skip_patterns": given.skip_patterns}
    elif given.case_sensitive or given.skip_patterns:
        parser.error("--case-sensitive and --skip-patterns belong to word_count_cleaned")
    if given.quarantine:
        if given.job.startswith("word_count") or given.job in TABLES:
            parser.error("this job refuses no lines, so it takes no --quarantine")
        options["quarantine_path"] = given.quarantine
    source = read_line_table(spark, given.input) if given.table else given.input
    if given.job in TABLES:
        return _run_table_job(spark, given.job, source, given.output)
    report = JOBS[given.job](spark, source, given.output, **options)
    if report.lines is None:
        return JobTotals(given.job, report.total, 0, report.keys)
    return JobTotals(given.job, report.lines.accepted, report.lines.rejected, report.keys)


def main() -> None:
    spark = SparkSession.builder.appName("plover").getOrCreate()
    try:
        print(json.dumps(run(spark, sys.argv[1:])._asdict()))
    finally:
        spark.stop()


if __name__ == "__main__":
    main()

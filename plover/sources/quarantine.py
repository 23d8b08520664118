"""Quarantine for lines a strict parser refuses.

A strict parse yields every line with an ``ok`` flag.  Accepted rows feed the
job; refused rows are written, with their ``line_id`` and text, to a
quarantine folder so the job can finish and report them instead of failing
on the first bad line.  The accepted and refused counts are gathered by an
``Observation`` on that same write, which runs in a single result stage, so
retried tasks are not counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LineReport:
    """Outcome of a strict parse: accepted and refused line counts, and where
    the refused lines were written."""

    accepted: int
    rejected: int
    quarantine_path: str


def accepted(parsed: DataFrame, *columns: str) -> DataFrame:
    """Rows the strict rule accepted, projected to ``columns``."""
    return parsed.filter(F.col("ok")).select(*columns)


def rejected(parsed: DataFrame) -> DataFrame:
    """Refused lines with their id and text."""
    return parsed.filter(~F.col("ok")).select("line_id", "line")


def quarantine(parsed: DataFrame, path: str) -> LineReport:
    """Write refused lines to ``path`` (which must not exist) as Parquet and
    return the line counts."""
    obs = Observation("strict_parse")
    observed = parsed.observe(
        obs,
        F.count_if(F.col("ok")).alias("accepted"),
        F.count_if(~F.col("ok")).alias("rejected"),
    )
    rejected(observed).write.mode("errorifexists").parquet(path)
    metrics = obs.get
    return LineReport(int(metrics["accepted"]), int(metrics["rejected"]), path)


def read_quarantine(spark, path: str) -> DataFrame:
    """Read back lines written by :func:`quarantine`."""
    return spark.read.parquet(path)

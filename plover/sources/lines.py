"""Line sources.

A *line table* has one row per stored line: ``line_id BIGINT``, ``path
STRING`` and ``line STRING``.  It comes either from text files
(:func:`read_text_lines`) or from a table that already holds lines
(:func:`read_line_table`, e.g. Parquet).  Every job below takes such a
DataFrame, so the same code runs on raw files and on catalogued tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ("line_id", "path", "line")


def read_line_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored line table (``line_id``, ``path``, ``line``)."""
    return spark.read.format(fmt).load(path).select(*LINE_COLUMNS)


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files (a file, folder or glob; local, ``hdfs://`` or ``s3a://``)
    as a line table.

    Spark's line reader splits at LF, CRLF and CR and keeps blank lines.
    Bytes that are not valid UTF-8 are replaced, as Hadoop's ``Text`` does.
    ``line_id`` ascends in file order within a file; it depends only on the
    files and the split size, not on the cluster.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.text(paths)
    return df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("path"),
        F.make_valid_utf8("value").alias("line"),
    )

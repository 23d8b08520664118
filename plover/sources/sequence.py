"""SequenceFile storage for delimited rows.

A Hive text-style SequenceFile table stores each row as a record with an
empty ``BytesWritable`` key and a ``Text`` value holding the fields joined by
Ctrl-A, ``\\N`` for null.  With Hive support the catalog writes and reads
that layout itself (``STORED AS SEQUENCEFILE``).  Without it, this module
bridges through the RDD API: the rows are rendered as lines by Spark
expressions first, so Python only wraps each finished line into a record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plover.functions.worker import ship_by_value

ship_by_value(__name__)

from plover.sources.sinks import delimited_line

KEY_CLASS = "org.apache.hadoop.io.BytesWritable"
VALUE_CLASS = "org.apache.hadoop.io.Text"


def _record(row):
    return (bytearray(), row[0])


def _line(record):
    return (record[1],)


def write_sequence_file(df: DataFrame, columns: Sequence[str], path: str, sep: str = "\x01") -> None:
    """Write ``columns`` of ``df`` as SequenceFile records to the new folder
    ``path``."""
    lines = df.select(delimited_line(columns, sep).alias("value"))
    lines.rdd.map(_record).saveAsSequenceFile(path)


def read_sequence_lines(spark: SparkSession, path: str) -> DataFrame:
    """The ``Text`` values of a SequenceFile folder as a ``line`` column, with
    a ``line_id`` and ``path`` so it is a line table."""
    from pyspark.sql import functions as F

    rdd = spark.sparkContext.sequenceFile(path, KEY_CLASS, VALUE_CLASS).map(_line)
    schema = T.StructType([T.StructField("line", T.StringType(), True)])
    df = spark.createDataFrame(rdd, schema)
    return df.select(
        F.monotonically_increasing_id().alias("line_id"), F.lit(path).alias("path"), "line"
    )

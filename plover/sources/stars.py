"""The star catalogue: ``name`` Ctrl-A ``distance`` lines, as a default
delimited text table reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions.fields import field, null_marker, parse_int64

STAR_SEP = "\x01"
STAR_SCHEMA = "name STRING, distance BIGINT"


def parse_star_lines(lines: DataFrame) -> DataFrame:
    """``name``, ``distance`` for every line, nothing refused.

    ``name`` is field 1 (empty for a blank line, null only for ``\\N``);
    ``distance`` is field 2 when it is an optional sign and ASCII digits within
    the signed 64-bit range, else null.  Extra fields are ignored.
    """
    line = F.col("line")
    distance_text = F.when(F.instr(line, STAR_SEP) > 0, field(line, STAR_SEP, 2))
    return lines.select(
        null_marker(field(line, STAR_SEP, 1)).alias("name"),
        parse_int64(distance_text).alias("distance"),
    )

"""Saved citation counts: ``patent TAB count`` lines written by an earlier run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions.fields import parse_int32, strict_fields

COUNT_SEP = "\t"


def parse_counts_strict(lines: DataFrame) -> DataFrame:
    """Every line with ``ok`` and, when accepted, ``patent`` and
    ``num_citations`` (INT).

    Strict rule: split at every tab, drop trailing empty fields, require two
    fields; the second must be an optional sign and ASCII digits within the
    32-bit signed range (``x``, ``5.0``, ``2147483648`` and `` 5`` are
    refused; ``+7``, ``07`` and ``-3`` are accepted).
    """
    f = strict_fields(F.col("line"), COUNT_SEP)
    value = parse_int32(f.second)
    return lines.select(
        "line_id",
        "line",
        (f.ok & value.isNotNull()).alias("ok"),
        f.first.alias("patent"),
        value.alias("num_citations"),
    )


def counts_strict(lines: DataFrame) -> DataFrame:
    """Accepted count lines only: ``line_id``, ``patent``, ``num_citations``."""
    return (
        parse_counts_strict(lines)
        .filter("ok")
        .select("line_id", "patent", "num_citations")
    )

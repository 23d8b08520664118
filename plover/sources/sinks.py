"""Text sinks.

``key TAB value`` lines are the output format of the counting jobs; Ctrl-A
delimited lines are what a default-delimited text table reads.  Both write a
folder of part files in parallel.  Ordered output is range-partitioned and
sorted, so the part files, taken in name order, hold the lines in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.functions.fields import NULL_MARK


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NULL_MARK))


def delimited_line(columns: Sequence[Column | str], sep: str) -> Column:
    """One text line from ``columns`` joined with ``sep``; null is written as
    ``\\N`` (``concat_ws`` alone would silently skip it)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.concat_ws(sep, *[_text(c) for c in cols])


def write_key_value(
    df: DataFrame,
    key: str,
    value: str,
    path: str,
    *,
    order_by: Sequence[Column | str] | None = None,
    single_file: bool = False,
) -> None:
    """Write ``key TAB value`` lines to the new folder ``path``.

    Fails if ``path`` exists.  Lines are ordered by ``order_by`` (default: the
    key), comparing strings by their UTF-8 bytes and numbers numerically.
    By default the lines are range-partitioned and sorted in parallel, so the
    part files in name order hold them in order.  ``single_file`` writes one
    part file from one task instead; use it only for outputs known to be small.
    """
    order = list(order_by) if order_by is not None else [key]
    ordered = df.repartition(1).sortWithinPartitions(*order) if single_file else df.orderBy(*order)
    (
        ordered.select(delimited_line([key, value], "\t").alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_delimited(
    df: DataFrame, columns: Sequence[str], path: str, sep: str = "\x01", mode: str = "overwrite"
) -> None:
    """Write rows as ``sep``-delimited lines (Ctrl-A by default) to ``path``,
    replacing what is there."""
    df.select(delimited_line(columns, sep).alias("value")).write.mode(mode).text(path)

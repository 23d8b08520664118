"""Citation edge parsing: ``citing,cited`` lines.

Ids stay text: ``07`` and ``7`` are different patents, quotes are data and a
header line is an ordinary edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions.fields import lenient_field, strict_fields

EDGE_SEP = ","


def parse_edges_strict(lines: DataFrame) -> DataFrame:
    """Every line with ``ok`` and, when accepted, ``citing`` and ``cited``.

    Strict rule: split at every comma, drop trailing empty fields, require at
    least two fields; the first two are taken verbatim and extra fields are
    ignored.  ``2,``, ``3`` and a blank line are refused; ``1,,x`` gives
    ``("1", "")`` and ``,9`` gives ``("", "9")``.
    """
    f = strict_fields(F.col("line"), EDGE_SEP)
    return lines.select(
        "line_id",
        "line",
        f.ok.alias("ok"),
        f.first.alias("citing"),
        f.second.alias("cited"),
    )


def edges_strict(lines: DataFrame) -> DataFrame:
    """Accepted edges only: ``line_id``, ``citing``, ``cited``."""
    return parse_edges_strict(lines).filter("ok").select("line_id", "citing", "cited")


def edges_lenient(lines: DataFrame) -> DataFrame:
    """The citation export as a two-column delimited table reads it.

    Every line is a row.  A missing field or ``\\N`` is null, an empty field is
    the empty string; a blank line gives ``("", null)``.
    """
    return lines.select(
        "line_id",
        lenient_field("line", EDGE_SEP, 1).alias("citing"),
        lenient_field("line", EDGE_SEP, 2).alias("cited"),
    )

"""Bounded samples to train models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, size: int, *columns: str) -> DataFrame:
    """About ``size`` rows, or all if there are no more, chosen by a hash of
    ``columns``.  Every task passes on its share only; rows that are equal in
    ``columns`` are chosen together."""
    total = rows.count()
    if total <= size:
        return rows
    limit = int(size / total * 2**64) - 2**63
    return rows.filter(F.xxhash64(*columns) < F.lit(limit))

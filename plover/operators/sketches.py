"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``).
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k_accumulate``),
  whose size depends on the error allowed and not on the data.  Sketches are
  merged in two steps, so no task merges those of all partitions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups in which the partitions' sketches are merged before the last merge.
SKETCH_GROUPS = 256


def approx_distinct(df: DataFrame, col: str, name: str, rsd: float = 0.01) -> DataFrame:
    """One row: the estimated number of distinct non-null ``col`` values as a
    DOUBLE named ``name`` (0 for empty input).  ``rsd`` is the relative
    standard deviation of the estimate."""
    return df.agg(F.approx_count_distinct(col, rsd=rsd).cast("double").alias(name))


def approx_quantiles(
    df: DataFrame, col: str, fractions: Mapping[str, float], accuracy: int = 10_000
) -> DataFrame:
    """One row with one column per entry of ``fractions`` holding an estimated
    quantile of ``col``.  Each estimate is a value of the data whose rank is
    within ``n / accuracy`` of the exact one; null for empty input."""
    names = list(fractions)
    qs = F.percentile_approx(col, [float(fractions[n]) for n in names], accuracy).alias("_q")
    return df.agg(qs).select(
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)]
    )


def heavy_hitters(
    df: DataFrame, col: str, name: str, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Items of string column ``col`` making up at least ``support`` of all
    non-null values, with estimated counts (DOUBLE ``name``).

    Every item with count >= ``support * n`` is returned, none with count <
    ``(support - error) * n``, and each estimate is at least the true count and
    at most ``error * n`` above it.  Empty input gives no rows.
    """
    # A sketch that tracks t items is off by less than 2.7 / t of all values.
    tracked = math.ceil(4 / error)
    most = math.ceil(1 / (support - error))
    items = df.select(F.col(col).cast("string").alias("item")).filter("item is not null")
    parts = items.groupBy(F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(item, {tracked})").alias("sketch"), F.count("item").alias("n")
    )
    # Grouped by a constant, no input gives no row.
    whole = parts.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n")
    )
    found = whole.select("n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("top"))
    return found.filter(F.col("top.count") >= F.lit(support) * F.col("n")).select(
        F.col("top.item").alias(col), F.col("top.count").cast("double").alias(name)
    )

"""Top-k selection and complete rankings, with a 1-based rank.

:func:`top_k` is for reports: each partition keeps its best ``k`` rows and only
those are merged, so nothing is fully sorted and memory stays at ``k`` rows per
task.  :func:`rank_all` is for a rank on every row: the rows are sorted by range,
the sorted partitions are checkpointed (to fix their boundaries), and each row's
rank is its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.session import ensure_checkpoint_dir


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a gap-free ``rank``
    column (1..min(k, rows)) in front.

    Rows that are equal under ``order`` are interchangeable.  ``k`` rows must
    fit one task; see :func:`rank_all` for more.
    """
    if k <= 0:
        raise ValueError("k must be a positive integer")
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row of ``df`` with a gap-free ``rank`` column (bigint, from 1) in front."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    # monotonically_increasing_id is (partition index << 33) + row position.
    tagged = ordered.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
        *df.columns,
    )
    sizes = tagged.groupBy("_part").count()
    offsets = sizes.select(
        "_part",
        (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_offset"),
    )
    # One row per partition of the sorted data: a bounded side.
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + (F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)) + 1)
        .cast("bigint")
        .alias(rank_col),
        *df.columns,
    )

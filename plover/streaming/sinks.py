"""Idempotent per-batch publishing for streaming jobs.

Every micro-batch writes to its own ``batch_id=N`` folder with overwrite, so
a batch that is re-run after a failure (Structured Streaming replays it with
the same id and the same input) replaces its earlier partial output instead
of adding to it.  Two layouts are used:

* :class:`KeyedUpdates` - each batch writes only the keys whose value
  changed; the current table is the value of each key from its latest batch.
* :class:`Snapshots` - each batch writes the complete (small) result; the
  current table is the latest batch's snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F


def _read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The batch log under ``path``, or None before anything was published."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


class KeyedUpdates:
    """Per-batch upserts of ``keys`` -> values under ``path``.

    Every ``compact_every`` batches the current table is also written whole
    as a snapshot (``<path>_snapshots/upto=N``), so reading the current table
    touches one snapshot plus the batches after it, not every batch ever
    written.  Nothing is deleted; old batch folders are simply no longer read.
    """

    def __init__(self, path: str, keys: Sequence[str], compact_every: int = 20):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}_snapshots"
        self.keys = list(keys)
        self.compact_every = compact_every

    def write(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            spark = updates.sparkSession
            table = self._current(spark, upto=batch_id)
            if table is not None:
                table.write.mode("overwrite").parquet(f"{self.snapshots}/upto={batch_id}")

    def _current(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        log = _read_log(spark, self.path)
        if log is None:
            return None
        if upto is not None:
            log = log.filter(F.col("batch_id") <= upto)
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        snaps = _read_log(spark, self.snapshots)
        last = None
        if snaps is not None:
            if upto is not None:
                snaps = snaps.filter(F.col("upto") < upto)
            last = snaps.agg(F.max("upto")).first()[0]
        if last is not None:
            base = snaps.filter(F.col("upto") == last).select(
                *self.keys, *values, F.col("upto").alias("batch_id")
            )
            log = log.filter(F.col("batch_id") > last).select(*self.keys, *values, "batch_id").unionByName(base)
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def current(self, spark: SparkSession, schema: str) -> DataFrame:
        """Latest value of every key; an empty table before the first batch."""
        table = self._current(spark)
        return spark.createDataFrame([], schema) if table is None else table


class Snapshots:
    """A complete small result per batch under ``path``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, snapshot: DataFrame, batch_id: int) -> None:
        snapshot.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def before(self, spark: SparkSession, batch_id: int, schema: str) -> DataFrame:
        """The snapshot of the latest batch older than ``batch_id`` (empty if
        none), ignoring any partial output of ``batch_id`` itself."""
        log = _read_log(spark, self.path)
        if log is None:
            return spark.createDataFrame([], schema)
        log = log.filter(F.col("batch_id") < batch_id)
        last = log.agg(F.max("batch_id")).first()[0]
        if last is None:
            return spark.createDataFrame([], schema)
        return log.filter(F.col("batch_id") == last).drop("batch_id")

    def current(self, spark: SparkSession, schema: str) -> DataFrame:
        return self.before(spark, 1 << 62, schema)

"""Stored word counts that follow the files they came from.

The store is a folder of versions.  Version ``n`` holds the word count table
(``counts/version=n``), the counts of each file delivered then
(``shares/version=n``) and a ledger of all current files with the version that
has their share (``files/version=n``).  A delivery takes away what the earlier
versions of its files added and adds their new counts, so the text of other files
is never read again.

The ledger is written last.  A version counts once its ledger is whole, so a
delivery that dies half way is simply made again, and one made twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.text import tokens
from plover.session import finished_steps

COUNTS_SCHEMA = "word STRING, count BIGINT"
FILES_SCHEMA = "path STRING, share INT"
SHARES_SCHEMA = "path STRING, word STRING, count BIGINT"


class WordCountStore:
    """A versioned word count table that remembers each file's share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest_version(self) -> int | None:
        return max(finished_steps(self.spark, f"{self.path}/files", "version"), default=None)

    def _read(self, part: str, version: int | None, schema: str) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{part}/version={version}")

    def counts(self, version: int | None = None) -> DataFrame:
        return self._read("counts", self.latest_version() if version is None else version, COUNTS_SCHEMA)

    def files(self, version: int | None = None) -> DataFrame:
        return self._read("files", self.latest_version() if version is None else version, FILES_SCHEMA)

    def merge(self, lines: DataFrame) -> int:
        """Add the token counts of every file of ``lines`` (a line table of whole
        files) that is not in the store.  Returns the new version."""
        return self.replace(lines.join(self.files(), "path", "left_anti"))

    def replace(self, lines: DataFrame, paths: DataFrame | None = None) -> int:
        """Store the files of ``lines``, each in place of its earlier version.

        ``paths`` (a column ``path``) names the delivered files if some may have no
        lines left; by default they are those of ``lines``.  Returns the new version.
        """
        current = self.latest_version()
        version = 0 if current is None else current + 1
        words = lines.select("path", F.explode(tokens("line")).alias("word"))
        share = words.groupBy("path", "word").agg(F.count("*").alias("count"))
        share.write.mode("overwrite").parquet(f"{self.path}/shares/version={version}")
        added = self._read("shares", version, SHARES_SCHEMA)

        known = self.files(current)
        delivered = (lines if paths is None else paths).select("path").distinct()
        replaced = known.join(delivered, "path", "left_semi")
        holders = [r.share for r in replaced.select("share").distinct().collect()]  # versions, never more than there are
        changes = added.select("word", "count")
        if holders:
            folders = [f"{self.path}/shares/version={v}" for v in holders]
            stored = self.spark.read.option("basePath", f"{self.path}/shares").schema(f"{SHARES_SCHEMA}, version INT").parquet(*folders)
            old = stored.withColumnRenamed("version", "share").join(replaced, ["path", "share"], "left_semi")
            changes = changes.union(old.select("word", -F.col("count")))
        total = self.counts(current).union(changes).groupBy("word").agg(F.sum("count").alias("count")).filter("count != 0")
        total.write.mode("overwrite").parquet(f"{self.path}/counts/version={version}")

        ledger = known.join(delivered, "path", "left_anti").union(delivered.withColumn("share", F.lit(version)))
        ledger.write.mode("overwrite").parquet(f"{self.path}/files/version={version}")
        return version


def merge_in_batches(store: WordCountStore, lines: DataFrame, batches: int, replay: tuple[int, ...] = ()) -> DataFrame:
    """Merge ``lines`` in ``batches`` groups of whole files; the groups in
    ``replay`` are offered a second time, as after a failed hand-off.  Returns the
    final table.

    The files are listed once, so each batch is picked by their names.
    """
    names = [r.path for r in lines.select("path").distinct().orderBy("path").collect()]
    for b in [*range(batches), *replay]:
        store.merge(lines.filter(F.col("path").isin(names[b::batches])))
    return store.counts()

"""Structured Streaming versions of the counting jobs.

Each job reads a folder of line files as a stream (new files are picked up
as they arrive), keeps its state in the streaming state store (RocksDB, so
state can exceed executor memory) and saves progress in a checkpoint folder
after every micro-batch.  Restarting with the same checkpoint folder resumes
exactly where the last committed batch ended.  Results are published through
idempotent per-batch folders (see :mod:`plover.streaming.sinks`), so a replayed
batch never counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plover.functions.text import clean, physical_lines, tokens
from plover.operators.citations import histogram
from plover.operators.stars import closest_stars
from plover.sources.edges import edges_lenient, parse_edges_strict
from plover.sources.lines import LINE_COLUMNS
from plover.sources.stars import STAR_SCHEMA, parse_star_lines
from plover.streaming.sinks import KeyedUpdates, Snapshots

LINE_SCHEMA = "line_id BIGINT, path STRING, line STRING"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

WORD_COUNT_SCHEMA = "word STRING, count BIGINT"
CITATION_COUNT_SCHEMA = "cited STRING, num_citations BIGINT"
HISTOGRAM_SCHEMA = "num_citations BIGINT, count BIGINT"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless another store was chosen."""
    current = spark.conf.get(_STATE_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def line_stream(
    spark: SparkSession,
    folder: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A stream of line-table rows from the files of ``folder`` (optionally
    only those whose name matches ``file_glob``)."""
    reader = spark.readStream.schema(LINE_SCHEMA).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(*LINE_COLUMNS)


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming job: ``checkpoint`` (progress and state) and
    ``output`` (published results); ``quarantine`` where lines are refused."""

    checkpoint: str
    output: str
    quarantine: str | None = None

    @classmethod
    def under(cls, base: str) -> StreamPaths:
        base = base.rstrip("/")
        return cls(f"{base}/checkpoint", f"{base}/output", f"{base}/quarantine")


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "10 seconds")


# ----------------------------------------------------------------- words


def word_count_stream(
    lines: DataFrame,
    paths: StreamPaths,
    *,
    patterns: Sequence[str] | None = None,
    case_sensitive: bool = True,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain word counts over a line stream.

    Without ``patterns`` and with ``case_sensitive`` this is the plain count;
    otherwise each value is split into physical lines, optionally
    lower-cased, and stripped of the (already validated) patterns first.
    Updated counts are published after every batch.
    """
    use_rocksdb_state(lines.sparkSession)
    if patterns or not case_sensitive:
        text = lines.select(F.explode(physical_lines("line")).alias("line")).select(
            clean("line", list(patterns or ()), case_sensitive).alias("line")
        )
    else:
        text = lines.select("line")
    counts = (
        text.select(F.explode(tokens("line")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    sink = KeyedUpdates(paths.output, ["word"])
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(sink.write)
        .option("checkpointLocation", f"{paths.checkpoint}/counts")
    )
    return _trigger(writer, available_now, processing_time).start()


def word_counts_published(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return KeyedUpdates(paths.output, ["word"]).current(spark, WORD_COUNT_SCHEMA)


# ------------------------------------------------------------- citations


def citation_counts_stream(
    lines: DataFrame,
    paths: StreamPaths,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Maintain per-patent citation counts over a stream of citation lines.

    Two queries share the source: one counts accepted edges (updated counts
    published per batch), the other appends refused lines to the quarantine
    with Spark's exactly-once file sink.  Each has its own checkpoint.
    """
    use_rocksdb_state(lines.sparkSession)
    parsed = parse_edges_strict(lines)
    counts = (
        parsed.filter("ok")
        .groupBy("cited")
        .agg(F.count(F.lit(1)).alias("num_citations"))
    )
    sink = KeyedUpdates(paths.output, ["cited"])
    counting = _trigger(
        counts.writeStream.outputMode("update")
        .foreachBatch(sink.write)
        .option("checkpointLocation", f"{paths.checkpoint}/counts"),
        available_now,
        processing_time,
    ).start()
    refused = parsed.filter(~F.col("ok")).select("line_id", "line")
    quarantining = _trigger(
        refused.writeStream.format("parquet")
        .outputMode("append")
        .option("path", paths.quarantine)
        .option("checkpointLocation", f"{paths.checkpoint}/quarantine"),
        available_now,
        processing_time,
    ).start()
    return [counting, quarantining]


def citation_counts_published(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return KeyedUpdates(paths.output, ["cited"]).current(spark, CITATION_COUNT_SCHEMA)


def citation_histogram_stream(
    lines: DataFrame,
    paths: StreamPaths,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain the in-degree histogram over a stream of citation lines read
    leniently (null targets form one group of in-degree 0).

    The state store keeps each cited group's in-degree.  A batch publishes the
    in-degrees that changed, next to ``paths.output``, and then the histogram of
    all current ones; a patent thereby leaves its old bucket.  The histogram has
    one row per distinct in-degree, so it is small.
    """
    use_rocksdb_state(lines.sparkSession)
    in_degrees = edges_lenient(lines).groupBy("cited").agg(F.count("cited").alias("num_citations"))
    degrees = KeyedUpdates(f"{paths.output}_in_degrees", ["cited"])
    snapshots = Snapshots(paths.output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        degrees.write(batch, batch_id)
        snapshots.write(histogram(degrees.current(batch.sparkSession, CITATION_COUNT_SCHEMA)), batch_id)

    writer = (
        in_degrees.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{paths.checkpoint}/histogram")
    )
    return _trigger(writer, available_now, processing_time).start()


def citation_histogram_published(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return Snapshots(paths.output).current(spark, HISTOGRAM_SCHEMA)


# ----------------------------------------------------------------- stars


def closest_stars_stream(
    lines: DataFrame,
    paths: StreamPaths,
    *,
    k: int = 100,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain the ``k`` closest stars over a stream of Ctrl-A star lines.

    Each batch keeps its own best ``k`` rows (per-partition top-k), merges them
    with the previous best ``k`` and publishes the result; the state is just
    those ``k`` rows.
    """
    stars = parse_star_lines(lines)
    snapshots = Snapshots(paths.output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        previous = snapshots.before(batch.sparkSession, batch_id, STAR_SCHEMA)
        best = closest_stars(batch.select("name", "distance").unionByName(previous), k)
        snapshots.write(best, batch_id)

    writer = (
        stars.writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{paths.checkpoint}/closest")
    )
    return _trigger(writer, available_now, processing_time).start()


def closest_stars_published(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return Snapshots(paths.output).current(spark, STAR_SCHEMA)

"""Skip patterns: the side input of the cleaned word count.

A pattern file holds one Java regular expression per line.  Patterns apply in
file order; a repeated pattern keeps its first position.  The list is
validated before any text is read and travels to every task inside the plan
as literals, so it must stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The list is shipped inside every task's plan; refuse lists beyond this.
MAX_PATTERNS = 10_000
MAX_PATTERN_BYTES = 1 << 20


def distinct_patterns(table: DataFrame) -> DataFrame:
    """``seq``, ``pattern``: each distinct pattern with the smallest ``seq`` it
    occurs at, ordered by ``seq``.  Input columns: ``seq``, ``pattern``."""
    return (
        table.filter(F.col("pattern").isNotNull())
        .groupBy("pattern")
        .agg(F.min("seq").cast("int").alias("seq"))
        .select("seq", "pattern")
        .orderBy("seq")
    )


def read_pattern_file(spark: SparkSession, path: str) -> DataFrame:
    """A pattern file read as UTF-8 text: ``seq`` (1-based line number) and
    ``pattern``.  Each file is read whole so line order is kept; several files
    follow one another by name."""
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(
        F.col("_metadata.file_path").alias("file"),
        F.posexplode(
            F.split(F.regexp_replace("value", "(?:\r\n|\r|\n)\\z", ""), "\r\n|\r|\n", -1)
        ).alias("pos", "pattern")
    )
    # Pattern lists are small, so one task may number them.
    return lines.select(F.row_number().over(Window.orderBy("file", "pos")).alias("seq"), "pattern")


def collect_patterns(table: DataFrame) -> list[str]:
    """The distinct patterns in order, validated, as a Python list.

    Raises ``ValueError`` if the list is too large to ship with each task and
    lets Spark's own error through if a pattern is not a valid Java regular
    expression.
    """
    rows = distinct_patterns(table).limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} skip patterns")
    patterns = [r["pattern"] for r in rows]
    if sum(len(p.encode("utf-8")) for p in patterns) > MAX_PATTERN_BYTES:
        raise ValueError("skip patterns exceed 1 MiB")
    validate_patterns(table.sparkSession, patterns)
    return patterns


def validate_patterns(spark: SparkSession, patterns: list[str]) -> None:
    """Compile every pattern with the JVM's regex engine; an invalid one raises.

    Each pattern is applied to one empty string, which forces compilation.
    """
    active = [p for p in patterns if p != ""]
    if not active:
        return
    probe = spark.range(1).select(
        *[F.regexp_replace(F.lit(""), F.lit(p), F.lit("")).alias(f"p{i}") for i, p in enumerate(active)]
    )
    probe.collect()

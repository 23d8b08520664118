"""Word counting over line tables (a ``line`` column of stored text values).

A token is a maximal run of characters other than space, tab, LF, CR and form
feed.  The plain count keeps case and punctuation; the cleaned count splits
each value into physical lines, lower-cases them (optional) and deletes
skip-pattern matches line by line before tokenizing.  The plan is scan ->
generate -> partial aggregate -> exchange -> final aggregate, all in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions.text import clean, fold_case, physical_lines, tokens
from plover.operators.citations import histogram
from plover.operators.topk import top_k


def split_lines(lines: DataFrame) -> DataFrame:
    """One row per physical line: ``line_id``, ``line_no`` (0-based), ``line``."""
    return lines.select(
        "line_id", F.posexplode(physical_lines("line")).alias("line_no", "line")
    ).select("line_id", F.col("line_no").cast("int"), "line")


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: ``line_id``, ``pos`` (0-based across the
    whole value), ``token``."""
    return lines.select(
        "line_id", F.posexplode(tokens("line")).alias("pos", "token")
    ).select("line_id", F.col("pos").cast("int"), "token")


def count_tokens(text: DataFrame, col: str = "line") -> DataFrame:
    """``word``, ``count``: occurrences of every token of column ``col``."""
    words = text.select(F.explode(tokens(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame) -> DataFrame:
    """Case-sensitive token counts, punctuation kept attached."""
    return count_tokens(lines, "line")


def word_count_fold_only(lines: DataFrame) -> DataFrame:
    """Token counts after lower-casing (no skip patterns)."""
    return count_tokens(lines.select(fold_case("line").alias("line")), "line")


def clean_lines(
    lines: DataFrame, patterns: Sequence[str], case_sensitive: bool = False
) -> DataFrame:
    """Each physical line after optional lower-casing and deletion of every
    skip-pattern match, pattern by pattern: ``line_id``, ``line_no``, ``line``."""
    return split_lines(lines).select(
        "line_id", "line_no", clean("line", patterns, case_sensitive).alias("line")
    )


def word_count_cleaned(
    lines: DataFrame, patterns: Sequence[str] = (), case_sensitive: bool = False
) -> DataFrame:
    """Token counts of the cleaned physical lines.

    ``patterns`` must already be distinct, ordered and validated (see
    :func:`plover.sources.patterns.collect_patterns`).
    """
    if not patterns:
        return word_count(lines) if case_sensitive else word_count_fold_only(lines)
    physical = lines.select(F.explode(physical_lines("line")).alias("line"))
    cleaned = physical.select(clean("line", patterns, case_sensitive).alias("line"))
    return count_tokens(cleaned, "line")


def word_metrics(counts: DataFrame) -> DataFrame:
    """One row: ``tokens`` (sum of counts) and ``distinct_words`` (rows)."""
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_words"),
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``rank``, ``word``, ``count`` of the ``k`` most frequent words, ties
    broken by word bytes."""
    return top_k(counts, k, [F.col("count").desc(), F.col("word").asc()])


def word_frequency_histogram(counts: DataFrame) -> DataFrame:
    """``count``, ``words``: how many distinct words occur exactly ``count``
    times."""
    return histogram(counts, value="count", name="words")


def adjacent_words(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """``first_word``, ``second_word`` and ``count``: how often the second token
    directly follows the first on a cleaned physical line."""
    physical = lines.select(F.explode(physical_lines("line")).alias("line"))
    words = physical.select(tokens(clean("line", patterns)).alias("w"))
    n = F.greatest(F.size("w") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("w", 1, n).alias("first_word"), F.slice("w", 2, n).alias("second_word"))
    found = words.select(F.explode_outer(pairs).alias("p")).filter("p is not null").select("p.*")
    return found.groupBy("first_word", "second_word").agg(F.count("*").alias("count"))


def words_by_file(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """``path``, ``word``, ``count``: occurrences of every cleaned word in every file."""
    physical = lines.select("path", F.explode(physical_lines("line")).alias("line"))
    words = physical.select("path", F.explode(tokens(clean("line", patterns))).alias("word"))
    return words.groupBy("path", "word").agg(F.count("*").alias("count"))


def inverted_index(counts: DataFrame) -> DataFrame:
    """``word`` and ``files``: an array of ``path`` and ``count``, ordered by
    path bytes.  ``counts`` is the result of :func:`words_by_file`."""
    return counts.groupBy("word").agg(F.array_sort(F.collect_list(F.struct("path", "count"))).alias("files"))


def tf_idf(counts: DataFrame, n_files: int) -> DataFrame:
    """``counts`` of :func:`words_by_file` with a ``weight``: the word's share of
    the file's tokens times the logarithm of ``n_files`` over the files that have
    the word."""
    totals = counts.groupBy("path").agg(F.sum("count").alias("_tokens"))
    spread = counts.groupBy("word").agg(F.count("*").alias("_files"))
    weight = F.col("count") / F.col("_tokens") * F.ln(F.lit(n_files) / F.col("_files"))
    return counts.join(totals, "path").join(spread, "word").select("path", "word", "count", weight.alias("weight"))

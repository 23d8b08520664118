"""Looking up words: phrases from a stored index, distinct words of any set of
files from stored sketches, and words one typing error apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.text import clean, physical_lines, tokens
from plover.operators.wordcount import clean_lines

INDEX_SCHEMA = "word STRING, line_id BIGINT, line_no INT, position INT"
TEXT_PER_FILE = 16_000_000  # characters of text whose words one task sorts, about 3 million words
SKETCH_BITS = 14  # 2 to this power cells, for a standard error under 1 %

# ------------------------------------------------------------------- phrases


def write_word_index(lines: DataFrame, patterns: Sequence[str], path: str) -> None:
    """Store where every cleaned word stands: ``word``, ``line_id``, ``line_no``
    and its ``position`` on the line, one row per occurrence.

    Words are sorted across files, so a search reads only the parts that can hold
    its words.  Nothing is collected before the words are dealt out, and there are
    more files for more text, so no task has to hold more words than others.
    """
    placed = clean_lines(lines, patterns).select("line_id", "line_no", F.posexplode(tokens("line")).alias("position", "word"))
    characters = lines.agg(F.sum(F.length("line"))).first()[0] or 0
    sorted_words = placed.repartitionByRange(1 + characters // TEXT_PER_FILE, "word", "line_id").sortWithinPartitions("word", "line_id")
    sorted_words.select("word", "line_id", "line_no", "position").write.mode("errorifexists").parquet(path)


def find_phrases(spark: SparkSession, index: str, phrases: Sequence[str], patterns: Sequence[str]) -> DataFrame:
    """Every line that holds one of ``phrases``: ``phrase``, ``line_id``,
    ``line_no`` and ``positions``, the places of the first word.

    ``index`` is the folder of :func:`write_word_index`, and ``patterns`` are those
    it was made with; phrases are cleaned by them too.  A phrase without words
    finds nothing.
    """
    given = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase STRING")
    wanted = given.select("phrase", tokens(clean("phrase", patterns)).alias("w")).collect()
    terms = [(r.phrase, i, word, len(r.w)) for r in wanted for i, word in enumerate(r.w)]
    looked_up = spark.createDataFrame(terms, "phrase STRING, nth INT, word STRING, n INT")
    stored = spark.read.schema(INDEX_SCHEMA).parquet(index).filter(F.col("word").isin(list({t[2] for t in terms})))
    # The phrases are arguments of the call, so their words are few.
    starts = stored.join(F.broadcast(looked_up), "word").select("phrase", "n", "line_id", "line_no", (F.col("position") - F.col("nth")).alias("start"))
    whole = starts.groupBy("phrase", "n", "line_id", "line_no", "start").agg(F.count("*").alias("found")).filter("found = n")
    return whole.groupBy("phrase", "line_id", "line_no").agg(F.array_sort(F.collect_list("start")).alias("positions"))


# ------------------------------------------------------------ distinct words


def write_word_sketches(lines: DataFrame, patterns: Sequence[str], path: str) -> None:
    """Store a sketch of the distinct cleaned words of every file: ``path`` and
    ``sketch``, null for a file without words."""
    physical = lines.select("path", F.explode(physical_lines("line")).alias("line"))
    words = physical.select("path", F.explode_outer(tokens(clean("line", patterns))).alias("word"))
    words.groupBy("path").agg(F.hll_sketch_agg("word", F.lit(SKETCH_BITS)).alias("sketch")).write.mode("errorifexists").parquet(path)


def distinct_words(sketches: DataFrame, level: str, name: Column) -> DataFrame:
    """``level``, ``name``, ``files`` and the estimated ``distinct_words`` of the
    files that share each ``name``."""
    merged = sketches.groupBy(name.alias("name")).agg(F.count("*").alias("files"), F.hll_union_agg("sketch").alias("all"))
    estimate = F.coalesce(F.hll_sketch_estimate("all"), F.lit(0)).cast("double")
    return merged.select(F.lit(level).alias("level"), "name", "files", estimate.alias("distinct_words"))


def distinct_words_by_folder(sketches: DataFrame) -> DataFrame:
    """Estimates for every file, every folder that holds files, and all of them."""
    folder = F.regexp_extract("path", r"(?s)^(.*/)", 1)
    corpus = sketches.agg(F.count("*").alias("files"), F.hll_union_agg("sketch").alias("all")).select(
        F.lit("corpus").alias("level"), F.lit("").alias("name"), "files", F.coalesce(F.hll_sketch_estimate("all"), F.lit(0)).cast("double").alias("distinct_words")
    )
    return distinct_words(sketches, "file", F.col("path")).union(distinct_words(sketches, "folder", folder)).union(corpus)


# ------------------------------------------------------------------ spelling


def misspelt_words(counts: DataFrame) -> DataFrame:
    """Pairs of words that differ by one character inserted, deleted or replaced:
    ``word``, ``suggestion`` (the more frequent one; of equal ones the larger by
    bytes) and the counts of both.

    No words are compared with all others.  Each is looked up by what is left of
    it without one character: replaced characters leave the same on both sides of
    the same place, and a deleted one leaves the shorter word.  Only hashes are
    exchanged, so long words cost little; the words themselves are compared last.
    """
    words = counts.select(F.xxhash64("word").alias("id"), "word", "count")
    places = F.sequence(F.lit(1), F.length("word"))
    left, right = (lambda i: F.substring(F.col("word"), F.lit(1), i - 1)), (lambda i: F.substring(F.col("word"), i + 1, F.length("word")))
    around = F.transform(places, lambda i: F.xxhash64(i, left(i), right(i)))
    shorter = F.array_distinct(F.transform(places, lambda i: F.xxhash64(F.concat(left(i), right(i)))))
    holes = words.select("id", F.explode(around).alias("rest"))
    replaced = holes.join(holes.withColumnRenamed("id", "other"), "rest").filter("id < other").select("id", "other")
    deleted = words.select("id", F.explode(shorter).alias("other")).join(words.select(F.col("id").alias("other")), "other").select("id", "other")
    pairs = replaced.union(deleted).distinct()
    ends = [words.select(F.col("id").alias(i), F.struct("count", "word").alias(e)) for i, e in (("id", "a"), ("other", "b"))]
    both = pairs.join(ends[0], "id").join(ends[1], "other").filter(F.levenshtein("a.word", "b.word", 1) == 1)
    ordered = both.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    return ordered.select(
        F.col("low.word").alias("word"), F.col("high.word").alias("suggestion"), F.col("low.count").alias("word_count"), F.col("high.count").alias("suggestion_count")
    )

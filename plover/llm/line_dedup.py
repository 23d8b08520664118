"""Removing passages that repeat across documents.

A passage is made of whole lines.  The words of a text are followed from every
line on until there are enough for a passage; these lines are a chunk, named by a
rolling hash over the hashes of its lines.  Within every stretch of as many words
the chunk with the smallest name is chosen.  What is chosen depends on the lines
alone and not on where they stand, so documents that share a passage twice as long
as the shortest one have a chosen chunk in common.

Only documents with such a chunk are compared in full.  There, every chunk that an
earlier place has too goes, forwards from each line and backwards from each line,
so that a passage goes up to its exact edges.  Before all this the bytes of lines with
the same hash are compared, and lines that differ get another hash.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plover.session import run_dir

LETTERS_PER_WORD = 10  # at most; what has longer words counts by letters, as text without spaces does
SALTS = 8  # tasks that share the places of one common chunk


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use``
    needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def chunks_of(text: Column | str) -> Column:
    """The lines of a text in order, each with the blank lines after it.  Only
    the first can be blank."""
    return F.split(text, r"\n(?=[^\S\n]*+\S)")


def _line(chunk: Column) -> Column:
    return F.substring_index(chunk, "\n", 1)


def _hash(line: Column) -> Column:
    return F.xxhash64(line)


def _measured(line: Column, shared: Column) -> Column:
    """The number of ``words`` of a line and the ``hash`` it is known by: another one
    where different lines have a hash in ``shared``."""

    def measure(single: Column) -> Column:
        ends = F.length(single) - F.length(F.replace(single, F.lit(" "), F.lit("")))
        return F.greatest(ends, F.floor((F.length(single) - ends) / LETTERS_PER_WORD)).cast("int")

    # With one space after each word, there are as many spaces as words.
    spaced = F.ltrim(F.regexp_replace(F.concat(line, F.lit(" ")), r"\s+", " "))
    known_by = F.when((F.size(shared) > 0) & F.array_contains(shared, _hash(line)), F.xxhash64(F.lit("line"), line)).otherwise(_hash(line))
    return F.struct(known_by.alias("hash"), _once(spaced, measure).alias("words"))


def _shared_hashes(texts: DataFrame, text: str) -> DataFrame:
    """One row with the array ``shared``: hashes that lines of different bytes have.
    They are so rare that it is tiny."""
    # Copies of a line meet within each task first, so a common line is no burden.
    by_hash = texts.select(F.explode(F.transform(chunks_of(text), _line)).alias("line")).groupBy(_hash(F.col("line")).alias("hash"))
    differ = by_hash.agg((F.min("line") != F.max("line")).alias("differ")).filter("differ")
    return differ.agg(F.collect_set("hash").alias("shared"))


def _spread(places: DataFrame, found: DataFrame, on: str) -> DataFrame:
    """Join ``places`` with ``found``, which has one row for each value of ``on``,
    dealing the places of a common value to several tasks."""
    salted = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return places.withColumn("salt", F.pmod(F.xxhash64("key", "low"), F.lit(SALTS)).cast("int")).join(salted, [on, "salt"]).drop("salt")


def _repeated(places: DataFrame, name: str) -> DataFrame:
    """Values of ``name`` that stand at several places, with the ``first`` one."""
    place = F.struct("key", "content", "low")
    return places.groupBy(name).agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last").drop("last")


def _chunks(lines: DataFrame, words: int) -> DataFrame:
    """All chunks of ``words`` or more words: ``key``, ``content``, the places
    ``low`` and ``high`` of the first and last line, two hashes of all ``lines``,
    and for chunks that run forwards the ``chosen`` name near them."""
    each = Window.partitionBy("key", "content")
    so_far = F.sum("words").over(each.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = lines.withColumn("after", so_far).withColumn("before", F.col("after") - F.col("words"))
    ahead, behind = each.orderBy("before").rangeBetween(0, words - 1), each.orderBy("after").rangeBetween(1 - words, 0)

    def chunk(window: Window) -> Column:
        lines = F.collect_list("hash").over(window).alias("lines")
        ends = F.min("place").over(window).alias("low"), F.max("place").over(window).alias("high")
        return F.struct(*ends, lines, F.sum("words").over(window).alias("words"))

    both = placed.select("key", "content", "before", F.col("words").alias("own"), chunk(ahead).alias("f"), chunk(behind).alias("b"))
    name = F.when(F.col("f.words") >= words, F.struct(F.xxhash64("f.lines").alias("name"), F.col("f.low").alias("low")))
    named = both.withColumn("name", name).withColumn("chosen", F.min("name").over(ahead))

    def found(chunk: str, chosen: Column) -> Column:
        lines = F.struct(F.xxhash64(f"{chunk}.lines").alias("one"), F.xxhash64(F.lit("chunk"), f"{chunk}.lines").alias("two"))
        return F.struct(f"{chunk}.low", f"{chunk}.high", f"{chunk}.words", lines.alias("lines"), chosen.alias("chosen"))

    forwards = F.when((F.col("f.words") >= words) | F.col("chosen").isNotNull(), found("f", F.col("chosen")))
    # With fewer words before its last line, it is also the chunk that runs forwards from its first one.
    unlike = F.col("b.words") - F.col("own") >= words
    backwards = F.when(unlike, found("b", F.lit(None).cast("struct<name:bigint,low:int>")))
    return named.select("key", "content", F.explode(F.array_compact(F.array(forwards, backwards))).alias("c")).select("key", "content", "c.*")


def _without(text: Column, runs: Column) -> Column:
    """A text without the chunks in ``runs``, ascending pairs of ``low`` and ``high``."""

    def keep(chunks: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(runs, lambda r: r["high"] + 1))
        ends = F.concat(F.transform(runs, lambda r: r["low"]), F.array(F.size(chunks)))
        gaps = F.arrays_zip(starts.alias("start"), ends.alias("end"))
        return F.array_join(F.flatten(F.transform(gaps, lambda g: F.slice(chunks, g["start"] + 1, g["end"] - g["start"]))), "\n")

    return _once(chunks_of(text), keep)


def remove_repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_words: int = 25) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and the column
    ``removed_chunks`` added (replaced if there is one): the number of lines
    taken out, not counting blank ones.

    A passage is a run of lines with ``min_words`` or more words that stands as a
    whole at an earlier place, by key and then by place in the text.  Blank lines
    do not matter.  Passages of twice as many words are always found, shorter ones
    where their documents share any chosen chunk.  Words are runs of anything but
    white space; text with longer words than ``LETTERS_PER_WORD`` is measured by
    letters.

    Rows whose key or text is null stay as they are; rows repeated entirely count
    as one row and stay alike; a text made of repeated passages becomes empty.  Of
    a line repeated many times in a row, one remains.
    """
    spark = docs.sparkSession
    work = run_dir(spark, "passages")
    known = docs.filter(F.col(key).isNotNull() & F.col(text).isNotNull())
    own = known.select(F.col(key).alias("key"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    measured = F.transform(chunks_of("text"), lambda c: _measured(_line(c), F.col("shared")))
    texts = own.crossJoin(F.broadcast(_shared_hashes(known, text))).select("key", "content", measured.alias("lines"))
    lines = texts.groupBy("key", "content").agg(F.first("lines").alias("lines")).select("key", "content", F.posexplode("lines").alias("place", "line"))
    _chunks(lines.select("key", "content", "place", "line.*").filter("words > 0"), min_words).write.parquet(f"{work}/chunks")
    chunks = spark.read.parquet(f"{work}/chunks")

    chosen = chunks.filter("chosen is not null").select("key", "content", "chosen.*").distinct()
    sharing = _spread(chosen, _repeated(chosen, "name"), "name").select("key", "content").distinct()
    compared = chunks.filter(F.col("words") >= min_words).join(sharing, ["key", "content"], "left_semi").select("key", "content", "low", "high", "lines")
    _repeated(compared, "lines").write.parquet(f"{work}/repeated")  # it is needed twice
    repeated = spark.read.parquet(f"{work}/repeated")
    later = _spread(compared, repeated, "lines").filter(F.struct("key", "content", "low") != F.col("first"))

    in_order = Window.partitionBy("key", "content").orderBy("low")
    covered = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = later.select("key", "content", "low", "high").withColumn("new", F.coalesce(F.col("low") > covered + 1, F.lit(True)).cast("int"))
    runs = apart.withColumn("run", F.sum("new").over(in_order)).groupBy("key", "content", "run").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    drop = runs.groupBy(F.col("key").alias("_key"), F.col("content").alias("_content")).agg(F.array_sort(F.collect_list(F.struct("low", "high"))).alias("_runs"))
    # The row stands in a struct, so its columns cannot clash with those above.
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    joined = rows.join(drop, (rows["key"] == drop["_key"]) & (F.xxhash64(rows["text"]) == drop["_content"]), "left")
    shorter = F.when(F.col("_runs").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("_runs")))
    removed = F.coalesce(F.aggregate("_runs", F.lit(0), lambda n, r: n + r["high"] - r["low"] + 1), F.lit(0))
    columns = [shorter.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c != "removed_chunks"]
    return joined.select(*columns, removed.alias("removed_chunks"))

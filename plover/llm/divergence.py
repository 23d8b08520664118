"""How far the sources of a language differ in their choice of terms.

Terms are counted per batch of texts in NumPy, without an object for each word.
Terms of up to eight bytes become one 64-bit number and those of up to sixteen
two, zero bytes filling the rest; they are sorted by radix and equal ones lie in
runs.  Longer terms are sorted as bytes, in buckets of similar length.  Spark
adds up the counts of all batches.

A group is one source in one language.  Its profile gives every common term of
the language a smoothed share in parts per billion, in whole numbers, so results
do not depend on the order of any sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plover.session import run_dir

SLICE_BYTES = 8 << 20  # texts counted together, or a single longer one
BLOCK_TERMS, BLOCK_SOURCES = 2048, 256  # size of the tables that sources are compared in
COUNTED = "lang string, source string, term binary, count bigint, docs bigint"

# A to Z become a to z, other bytes of terms stay, and all the rest become 0.
LETTERS = np.zeros(256, dtype=np.uint8)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)
# What keeps the first n bytes of a big-endian number.
FIRST_BYTES = np.array([0] + [(1 << 64) - (1 << (64 - 8 * n)) for n in range(1, 9)], dtype=np.uint64)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable order of rows by 64-bit ``words``, the first one weighing most."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]  # a radix sort for 16-bit numbers
    return order


def _runs(changes: np.ndarray) -> np.ndarray:
    """Where runs start, given at which rows but the first something changes."""
    return np.flatnonzero(np.concatenate([[True], changes]))


def _summed(starts: np.ndarray, group: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences in each run and the number of different texts they are in."""
    counts = np.diff(np.append(starts, len(group)))
    new_text = np.concatenate([[1], (text[1:] != text[:-1]).astype(np.int64)])
    new_text[starts] = 1
    return counts, np.add.reduceat(new_text, starts)


def count_terms(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]]:
    """Count the terms of texts that lie one after another in ``data``.

    ``offsets`` has the texts' borders and ``group`` their groups in ascending
    order.  Yields groups, terms, occurrences and numbers of texts.
    """
    plain = LETTERS[data]
    inside = plain != 0
    borders = np.zeros(len(data) + 1, dtype=bool)
    borders[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    starts = np.flatnonzero(inside & (~before | borders[:-1]))
    lengths = np.flatnonzero(inside & (~after | borders[1:])) + 1 - starts
    text = np.searchsorted(offsets, starts, side="right") - 1
    padded = np.concatenate([plain, np.zeros(16, dtype=np.uint8)])
    eight = np.ndarray(len(padded) - 7, dtype=">u8", buffer=padded.data, strides=(1,))
    for low, high in ((0, 8), (8, 16)):
        chosen = (lengths > low) & (lengths <= high)
        if not chosen.any():
            continue
        at, n, t = starts[chosen], lengths[chosen], text[chosen]
        words = [
            eight[at + 8 * i].astype(np.uint64) & FIRST_BYTES[np.clip(n - 8 * i, 0, 8)]
            for i in range(high // 8)
        ]
        order = radix_order(words)  # stable, so texts and groups stay ascending within a term
        words, t = [w[order] for w in words], t[order]
        g = group[t]
        change = g[1:] != g[:-1]
        for w in words:
            change |= w[1:] != w[:-1]
        first = _runs(change)
        terms = np.stack([w[first] for w in words], axis=1).astype(">u8").tobytes()
        yield g[first], np.frombuffer(terms, dtype=f"S{high}").tolist(), *_summed(first, g, t)
    longer = np.flatnonzero(lengths > 16)
    size = np.frexp(lengths[longer])[1]
    for bucket in np.unique(size):
        found = sorted((plain[starts[i] : starts[i] + lengths[i]].tobytes(), text[i]) for i in longer[size == bucket])
        terms, t = [f[0] for f in found], np.array([f[1] for f in found])
        g = group[t]
        first = _runs(np.fromiter((a != b for a, b in zip(terms[1:], terms)), dtype=bool, count=len(terms) - 1) | (g[1:] != g[:-1]))
        yield g[first], [terms[i] for i in first], *_summed(first, g, t)


def _slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``SLICE_BYTES`` of text, or of a single row."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > SLICE_BYTES:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "term", "count", "docs"]
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(2)).to_numpy(zero_copy_only=False)
        for low, high in _slices(sizes):
            part = pa.Table.from_batches([batch.slice(low, high - low)]).sort_by([("lang", "ascending"), ("source", "ascending")])
            lang, source, text = (part.column(i).combine_chunks() for i in range(3))
            ends = np.concatenate([[0], np.cumsum(pa.compute.binary_length(text).to_numpy(zero_copy_only=False))])
            new = pa.compute.or_(pa.compute.not_equal(lang[1:], lang[:-1]), pa.compute.not_equal(source[1:], source[:-1]))
            first = _runs(new.to_numpy(zero_copy_only=False))
            group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(text))))
            data = np.frombuffer(b"".join(text.to_pylist()), dtype=np.uint8)
            # A row without a term tells that the group occurs.
            mark = (np.arange(len(first)), [b""] * len(first), np.zeros(len(first), dtype=np.int64), np.bincount(group))
            for g, terms, count, docs in (mark, *count_terms(data, ends, group)):
                rows = pa.array(first[g])
                columns = [lang.take(rows), source.take(rows), pa.array(terms, pa.binary()), pa.array(count), pa.array(docs)]
                yield pa.RecordBatch.from_arrays(columns, names)


def term_counts(docs: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term`` (UTF-8 bytes), ``count`` and ``docs``: how
    often each group has each term, and in how many of its rows.

    A term is a run of letters A to Z, lower-cased, and of characters beyond
    ASCII.  Nulls count as empty strings.  Every group also has a row for the empty
    term, with its number of rows as ``docs``.
    """
    given = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"), (text, "text"))))
    given = given.withColumn("text", F.col("text").cast("binary"))
    counted = given.mapInArrow(_count_batches, COUNTED)
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """The smoothed share of a term, exact also for counts in the trillions."""
    part = F.expr(f"(1000000000BD * ({count} + 5)) div ({total} + 5 * greatest(n_terms, 1))")
    return F.when(F.col("n_terms") > 0, 1 + part).otherwise(0)


def _distances(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Distances between the sources of two blocks over one block of terms."""
    sides = []
    terms = pd.Index(rows["term"].dropna().unique())
    for side in (0, 1):
        part = rows[rows["side"] == side]
        base = part[part["term"].isna()]
        table = np.repeat(base["share"].to_numpy()[:, None], len(terms), axis=1)
        found = part[part["term"].notna()]
        table[pd.Index(base["source"]).get_indexer(found["source"]), terms.get_indexer(found["term"])] = found["share"]
        sides.append((base["source"].to_numpy(), table))
    (names, table), (others, other_table) = sides
    sums = [np.abs(other_table - row).sum(axis=1) for row in table]
    pairs = pd.DataFrame(
        {"lang": key[0], "source": np.repeat(names, len(others)), "item": np.tile(others, len(names)), "value": np.concatenate(sums)}
    )
    return pairs[pairs["source"] < pairs["item"]] if key[2] == key[3] else pairs


def source_divergence(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 30, top: int = 50
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` per group.

    Terms in fewer than ``min_docs`` rows of a language are left out.  Part
    ``pair`` has every other source of the language, the one with the most
    different profile first; part ``term`` the ``top`` terms that the source uses
    more than the language as a whole.  Ties go to the smaller item by UTF-8
    bytes.  Null texts, languages and sources count as empty strings.  A language
    without common terms has distances of 0 and no part ``term``; a table without
    rows gives none.
    """
    spark = docs.sparkSession
    work = run_dir(spark, "divergence")
    term_counts(docs, text=text, lang=lang, source=source).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    common = (
        counts.filter("term != x''")
        .groupBy("lang", "term")
        .agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= min_docs)
    )
    sizes = common.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_total"))
    counts.join(common.drop("docs"), ["lang", "term"]).write.parquet(f"{work}/common")
    found = spark.read.parquet(f"{work}/common")
    groups = (
        counts.filter("term = x''")
        .select("lang", "source")
        .join(found.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .na.fill(0, ["total", "n_terms", "lang_total"])
    )
    shares = found.join(groups, ["lang", "source"]).withColumns(
        {"share": _share("count", "total"), "lang_share": _share("lang_count", "lang_total")}
    )

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")

    more = shares.filter("share > lang_share").select(
        "lang", "source", F.col("term").cast("string").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )
    terms = ranked(more, "term").filter(F.col("rank") <= top)

    # Sources are compared block by block; a pair's distance is the sum over all blocks of terms.
    per_lang = groups.groupBy("lang").agg(F.count("*").alias("n_sources"))
    blocks = F.ceil(F.col("n_sources") / BLOCK_SOURCES)
    slots = F.ceil(F.greatest(F.col("n_terms"), F.lit(1)) / BLOCK_TERMS)
    base = groups.withColumn("count", F.lit(0)).select("lang", "source", "n_terms", F.lit(None).cast("binary").alias("term"), _share("count", "total").alias("share"))
    base = base.withColumn("slot", F.explode(F.sequence(F.lit(0), (slots - 1).cast("int"))))
    cells = shares.select("lang", "source", "n_terms", "term", "share", F.pmod(F.xxhash64("term"), slots).cast("int").alias("slot"))
    placed = base.unionByName(cells).join(per_lang, "lang").withColumn("block", F.pmod(F.xxhash64("source"), blocks).cast("int"))
    last = (blocks - 1).cast("int")
    meets = F.concat(
        F.transform(F.sequence("block", last), lambda b: F.struct(F.col("block").alias("a"), b.alias("b"), F.lit(0).alias("side"))),
        F.transform(F.sequence(F.lit(0), "block"), lambda a: F.struct(a.alias("a"), F.col("block").alias("b"), F.lit(1).alias("side"))),
    )
    tables = placed.select("lang", "source", "term", "share", "slot", F.explode(meets).alias("meet")).select("*", "meet.*").drop("meet")
    apart = tables.groupBy("lang", "slot", "a", "b").applyInPandas(_distances, "lang string, source string, item string, value bigint")
    sums = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    return ranked(both, "pair").unionByName(terms)

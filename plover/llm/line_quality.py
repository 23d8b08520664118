"""Rules on text quality: repetition inside a text, and lines shared across texts.

A line that many different documents of one host contain is boilerplate, such
as a menu or a notice.  Such lines are removed, and a document that has little
left without them is rejected.  Exact copies of a document count once, so being
copied does not make a text boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.session import run_dir

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _words_in_repeats(words: list[bytes]) -> int:
    """Words that stand in a window of three words found twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), dtype=np.int64, count=len(words))
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 1 << 20:  # keep three numbers within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    inside = np.zeros(len(words), dtype=bool)
    for i in range(3):
        inside[i : len(words) - 2 + i] |= again
    return int(inside.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one whole text; null counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _words_in_repeats(words),
    )


def text_counts(text: Column | str) -> Column:
    """Column of a struct with the fields ``COUNTS``, all ``bigint``."""

    @F.pandas_udf(", ".join(f"{c} bigint" for c in COUNTS))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([count_text(t) for t in batch], columns=COUNTS, dtype="int64")

    return count(text)


def _lines(text: Column) -> Column:
    """Lines in order as structs of the line, the hash of its normal form
    (lower case, single spaces) and its number of words."""
    plain = F.split(F.lower(F.regexp_replace(text, r"[ \t\x0B\f\r]+", " ")), "\n")
    return F.transform(
        F.arrays_zip(F.split(text, "\n").alias("line"), F.transform(plain, F.trim).alias("plain")),
        lambda x: F.struct(
            x["line"].alias("line"),
            F.xxhash64(x["plain"]).alias("hash"),
            F.when(x["plain"] == "", 0).otherwise(1 + F.length(x["plain"]) - F.length(F.replace(x["plain"], F.lit(" "), F.lit("")))).alias("words"),
        ),
    )


def boilerplate_lines(docs: DataFrame, *, text: str = "text", host: str = "source", max_docs: int = 20) -> DataFrame:
    """The boilerplate in every text that has some.

    A line is boilerplate on a host where more than ``max_docs`` different texts
    contain it, however many texts the host has.  The limit is above the size of
    usual groups of near copies, which share most lines too.  Returns ``host``, ``content`` (hash of the text), ``words`` of the whole text,
    ``removed`` (words in its boilerplate lines) and ``hashes`` of those lines.
    Null hosts are one host.
    """
    each = docs.filter(F.col(text).isNotNull()).select(
        F.col(host).alias("host"), F.xxhash64(text).alias("content"), F.explode(_lines(F.col(text))).alias("line")
    )
    path = f"{run_dir(docs.sparkSession, 'lines')}/distinct"
    counted = each.filter("line.words > 0").groupBy("host", "content", "line.hash")
    counted.agg((F.first("line.words") * F.count("*")).alias("words")).write.parquet(path)
    lines = docs.sparkSession.read.parquet(path)
    texts = lines.groupBy("host", "content").agg(F.sum("words").alias("total"))
    common = lines.groupBy(F.col("host").alias("_host"), F.col("hash").alias("_hash")).agg(F.count("*").alias("found"))
    common = common.filter(F.col("found") > max_docs).select("_host", "_hash")
    hits = lines.join(common, lines["host"].eqNullSafe(common["_host"]) & (lines["hash"] == common["_hash"]))
    marked = hits.groupBy("host", "content").agg(F.sum("words").alias("removed"), F.collect_list("hash").alias("hashes"))
    whole = texts.select(F.col("host").alias("_host"), F.col("content").alias("_content"), F.col("total").alias("words"))
    same = marked["host"].eqNullSafe(whole["_host"]) & (marked["content"] == whole["_content"])
    return marked.join(whole, same).select("host", "content", "words", "removed", "hashes")


def without_lines(text: Column | str, hashes: Column | str) -> Column:
    """A text without the lines that ``hashes`` names; null ``hashes`` names none."""
    text, hashes = (F.col(c) if isinstance(c, str) else c for c in (text, hashes))
    kept = F.filter(_lines(text), lambda x: ~F.array_contains(hashes, x["hash"]))
    return F.when(hashes.isNull(), text).otherwise(F.array_join(F.transform(kept, lambda x: x["line"]), "\n"))


def check_documents(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
    min_words: int = 50,
    max_repeated: int = 50,
    min_left: float = 0.3,
    **limits: float,
) -> DataFrame:
    """``key``, the text counts, ``base_failed`` and ``kept`` for every row.

    A text fails by itself with fewer than ``min_words`` words or more than
    ``max_repeated`` percent of them in repeated three-word windows.  It is also
    rejected if less than the share ``min_left`` of its words remains without
    boilerplate (see :func:`boilerplate_lines` for ``limits``).
    """
    depleted = (
        boilerplate_lines(docs, text=text, host=host, **limits)
        .filter(F.col("words") - F.col("removed") < min_left * F.col("words"))
        .select(F.col("host").alias("_h"), F.col("content").alias("_c"), F.lit(True).alias("_depleted"))
    )
    rows = docs.select(
        F.col(key), F.col(host).alias("_host"), F.xxhash64(text).alias("_content"), text_counts(text).alias("_n")
    )
    same = rows["_host"].eqNullSafe(depleted["_h"]) & (rows["_content"] == depleted["_c"])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        rows.join(depleted, same, "left")
        .select(key, "_n.*", "_depleted")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.col("_depleted").isNull())
        .drop("_depleted")
    )


def shared_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text", host: str = "source", min_documents: int = 2) -> DataFrame:
    """Lines that at least ``min_documents`` documents of one host contain, to review
    what counts as boilerplate there.

    Returns ``host`` and ``line`` as they are written, ``documents`` with the line,
    its ``occurrences`` in them, and ``source_documents``, all documents of the host.
    Lines end at CRLF, LF or CR; those of nothing but spaces, tabs and form feeds are
    left out.  Documents are told apart by ``key``, and rows without one are none.
    Null hosts are one host; documents with a null text count for their host only.
    """
    known = docs.filter(F.col(key).isNotNull()).select(F.col(host).alias("host"), F.col(key).alias("key"), F.col(text).alias("text"))
    lines = known.select("host", "key", F.explode(F.split("text", "\r\n|\r|\n")).alias("line")).filter(F.col("line").rlike("[^ \t\f]"))
    # Counted by document first, so many tasks share the places of a common line.
    within = lines.groupBy("host", "line", "key").agg(F.count("*").alias("n"))
    found = within.groupBy("host", "line").agg(F.count("*").alias("documents"), F.sum("n").alias("occurrences"))
    of_host = known.select("host", "key").distinct().groupBy(F.col("host").alias("_host")).agg(F.count("*").alias("source_documents"))
    common = found.filter(F.col("documents") >= min_documents)
    joined = common.join(of_host, common["host"].eqNullSafe(of_host["_host"]))
    return joined.select(F.col("host").alias(host), "line", "documents", "occurrences", "source_documents")


SHARED_LINES_SQL = r"""
WITH lines AS (
    SELECT source, doc_id, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM documents WHERE doc_id IS NOT NULL
), found AS (
    SELECT source, line, count(DISTINCT doc_id) AS documents, count(*) AS occurrences
    FROM lines WHERE regexp_matches(line, '[^ \t\f]') GROUP BY source, line HAVING count(DISTINCT doc_id) >= 2
), sources AS (
    SELECT source, count(DISTINCT doc_id) AS source_documents FROM documents GROUP BY source
)
SELECT found.*, source_documents FROM found JOIN sources ON found.source IS NOT DISTINCT FROM sources.source
"""

"""Near-duplicate groups by SimHash.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes
of its word shingles.  Texts whose fingerprints differ in a few bits are linked,
and links are followed, so a group may reach further than one link.

Equal fingerprints are one vertex, whatever their number.  Different ones are
compared only if they agree in two of several bit blocks, which any two close
enough must do.  Each carries its distances to many reference fingerprints: by
the triangle inequality two fingerprints are at least as far apart as any of
these distances differ, which discards most pairs before they are verified.

A block value shared by more fingerprints than are compared with each other
marks a dense region.  There every fingerprint names all points within half the
allowed distance; those that name a common point are close enough to each
other, so no pair has to be formed and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plover.operators.graph import smallest_reachable
from plover.session import run_dir

BITS = 64
HASH_SEED = 42
REFERENCES = 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of one text as a signed 64-bit integer.

    A to Z are lower-cased and words are split at ASCII white space.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i : i + (1 << 16)].view(np.uint8)
        ones += np.unpackbits(block, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column | str, shingle: int = 3) -> Column:
    """Column ``bigint``: the fingerprint of each whole text; a null text counts as empty."""

    @F.pandas_udf("bigint")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, shingle) for t in batch], dtype="int64")

    return fingerprint(text)


def _balls(prints: DataFrame, radius: int) -> DataFrame:
    """Every point within ``radius`` bits of each ``fp``: ``point``, ``away``, ``fp``."""
    flips = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(BITS), r)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in flips]
    table = F.array(*(F.struct(F.lit(m).cast("bigint").alias("m"), F.lit(f.bit_count()).alias("d")) for m, f in zip(signed, flips)))
    return prints.select("fp", F.explode(table).alias("f")).select(
        F.col("fp").bitwiseXOR(F.col("f.m")).alias("point"), F.col("f.d").alias("away"), "fp"
    )


def _dense_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect whatever ``max_bits`` or fewer bits connect.

    Two points at most that far apart have a point between them within half the
    distance, rounded down, of one and rounded up of the other.  All that name
    it from the longer way are linked to one that names it from the shorter.
    """
    balls = _balls(prints, (max_bits + 1) // 2)
    centre = balls.filter(F.col("away") <= max_bits // 2).groupBy("point").agg(F.min("fp").alias("a"))
    return balls.join(centre, "point").filter("a != fp").select("a", F.col("fp").alias("b")).distinct()


def close_pairs(prints: DataFrame, max_bits: int, *, compared: int = 32) -> DataFrame:
    """Links ``a``, ``b`` between the distinct fingerprints ``fp``, enough to
    connect all that a chain of steps of at most ``max_bits`` bits connects.

    At most ``compared`` fingerprints that share a block value are compared one
    by one; larger sets are linked as dense regions.
    """
    rng = np.random.default_rng(HASH_SEED)
    references = rng.integers(-(1 << 63), (1 << 63) - 1, REFERENCES).tolist()
    table = F.array(*(F.bit_count(F.col("fp").bitwiseXOR(F.lit(r))).cast("tinyint") for r in references))
    blocks = max_bits + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for i, (x, y) in enumerate(combinations(masks, 2)):
        mask = (x | y) - (1 << BITS) * ((x | y) >> (BITS - 1))
        keys.append(F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(mask).cast("bigint")).alias("v")))
    shared = prints.select("fp", table.alias("far"), F.explode(F.array(*keys)).alias("k"))

    same = Window.partitionBy("k")
    earlier = same.orderBy("fp").rowsBetween(-(compared - 1), -1)
    sized = shared.withColumn("n", F.count("fp").over(same)).filter("n > 1").withColumn(
        "others", F.when(F.col("n") <= compared, F.collect_list(F.struct("fp", "far")).over(earlier))
    )

    def close(other: Column) -> Column:
        apart = F.greatest(*(F.abs(F.col("far")[i] - other["far"][i]) for i in range(REFERENCES)))
        return (apart <= max_bits) & (F.bit_count(F.col("fp").bitwiseXOR(other["fp"])) <= max_bits)

    pairs = sized.select("fp", F.explode(F.filter("others", close)).alias("o")).select("o.fp", F.col("fp").alias("b"))
    dense = sized.filter(F.col("n") > compared).select("fp").distinct()
    return pairs.toDF("a", "b").union(_dense_links(dense, max_bits)).distinct()


def _place(key: Column | str, content: Column | str) -> Column:
    """Where a text stands, in the order of keys with null last, then of text hashes."""
    return F.struct(F.isnull(key).alias("unnamed"), F.col(key).alias("key"), F.col(content).alias("content"))


def _groups(docs: DataFrame, key: str, text: str, shingle: int, max_bits: int, work: str) -> tuple[DataFrame, DataFrame]:
    """The ``place`` and fingerprint ``fp`` of every row; and for every distinct
    fingerprint its number of ``rows`` and the ``first`` place of its group.

    Texts are read once.  From here on only places and fingerprints move.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("content"), fingerprint_of(text, shingle).alias("fp"))
    own.select(_place("key", "content").alias("place"), "fp").write.parquet(f"{work}/prints")
    rows = spark.read.parquet(f"{work}/prints")
    rows.groupBy("fp").agg(F.min("place").alias("place"), F.count("*").alias("rows")).write.parquet(f"{work}/distinct")
    prints = spark.read.parquet(f"{work}/distinct")
    reach = smallest_reachable(close_pairs(prints.select("fp"), max_bits), work)
    placed = prints.join(reach, prints["fp"] == reach["id"], "left").select("fp", "rows", "place", F.coalesce("component", "fp").alias("group"))
    firsts = placed.groupBy("group").agg(F.min("place").alias("first"))
    placed.join(firsts, "group").select("fp", "rows", "first").write.parquet(f"{work}/groups")
    return rows, spark.read.parquet(f"{work}/groups")


def near_duplicate_groups(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """For every row its ``key``, ``fingerprint`` (bigint) and ``component``, the
    smallest key of its group.

    Rows with a null key belong to groups but never name them; a group of such
    rows alone has a null component.  Texts without words form one group.
    """
    rows, groups = _groups(docs, key, text, shingle, max_bits, run_dir(docs.sparkSession, "simhash"))
    # Fingerprints of more than a thousandth of all rows are fewer than a thousand;
    # their rows stay where they are, so no task gets all copies of one text.
    common = F.broadcast(groups.filter(F.col("rows") > rows.count() / 1000))
    others = rows.join(common, "fp", "left_anti").join(groups, "fp")
    columns = F.col("place.key").alias(key), F.col("fp").alias("fingerprint"), F.col("first.key").alias("component")
    return rows.join(common, "fp").select(*columns).union(others.select(*columns))


def keep_first(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with
    the smallest key stays (a null key comes last), with all its columns.  Of rows
    that agree in key and text, any one stays."""
    _, groups = _groups(docs, key, text, shingle, max_bits, run_dir(docs.sparkSession, "simhash"))
    chosen = groups.select(F.col("first").alias("place")).distinct()
    # The row stands in a struct, so its columns cannot clash with those added.
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("content"))
    placed = rows.select("row", _place("key", "content").alias("place")).join(chosen, "place", "left_semi")
    return placed.groupBy("place").agg(F.first("row").alias("row")).select("row.*")

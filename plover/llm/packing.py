"""Packing documents into training sequences of a fixed number of tokens.

Only the number of pieces of each length matters for how they fit together, and
there are at most as many lengths as a sequence has tokens.  So the driver
plans on that small histogram, however large the corpus is, and every piece
then looks up its own place by its length and its rank among equal lengths.

The plan follows Martello and Toth: a set of up to three lengths that is at
least as good as any other way to fill a sequence around its largest member is
fixed for good; what remains is packed best-fit, longest first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plover.llm.word_tokens import WordEncoder, load_merges
from plover.session import run_dir

Bins = list[tuple[int, dict[int, int]]]  # how many sequences hold how many pieces of each length


# ---------------------------------------------------------------------- plan


def dominating_set(largest: int, counts: Counter[int], sizes: list[int], capacity: int) -> list[int] | None:
    """The best companions of one piece of length ``largest``, if it is certain
    that no other choice can lead to fewer sequences; else None.

    Certain cases: nothing else fits; one piece fills the room exactly; only
    one more piece can ever fit; or two can, and a single piece or a pair is at
    least as long, piece by piece, as every other pair that fits.  ``sizes`` are
    the lengths in ``counts``, ascending.
    """
    room = capacity - largest

    def longest(at_most: int, *taken: int) -> int:
        """Longest piece that fits besides those taken; 0 if none does."""
        i = bisect_right(sizes, at_most) - 1
        while i >= 0 and counts[sizes[i]] <= taken.count(sizes[i]):
            i -= 1
        return sizes[i] if i >= 0 else 0

    def shortest(n: int, above: int) -> list[int]:
        """The ``n`` shortest pieces longer than ``above``."""
        found: list[int] = []
        for i in range(bisect_right(sizes, above), len(sizes)):
            found += [sizes[i]] * min(n - len(found), counts[sizes[i]] - (sizes[i] == largest))
            if len(found) == n:
                break
        return found

    first = longest(room, largest)
    if not first:
        return [largest]
    fitting = sum(total <= room for total in accumulate(shortest(3, 0)))
    if fitting == 1 or first == room:
        return [largest, first]
    if fitting > 2:
        return None
    short = sizes[: bisect_right(sizes, room)]
    if first >= max(s + other for s in short if (other := longest(room - s, largest, s))):
        return [largest, first]
    second = longest(room - first, largest, first)
    longer = shortest(2, second)
    if second and (len(longer) < 2 or sum(longer) > room):
        return [largest, first, second]
    return None


def fix_dominating(counts: Counter[int], capacity: int) -> Bins:
    """Take every dominating set out of ``counts``, again and again, since each
    one taken can make others certain.  A set stays certain while pieces only
    disappear, so it is taken as often as its pieces last."""
    fixed: Bins = []
    sizes = sorted(counts)
    while True:
        before = len(fixed)
        for size in sizes[::-1]:
            while counts[size] > 0 and (chosen := dominating_set(size, counts, sizes, capacity)):
                held = Counter(chosen)
                times = min(counts[s] // n for s, n in held.items())
                fixed.append((times, dict(held)))
                for s, n in held.items():
                    counts[s] -= times * n
                    if not counts[s]:
                        del counts[s]
                        sizes.remove(s)
        if len(fixed) == before:
            return fixed


def best_fit(counts: Counter[int], capacity: int) -> Bins:
    """Longest pieces first, each into the fullest sequence it fits; sequences
    that are equally full are filled together."""
    by_room: dict[int, list[tuple[int, dict[int, int]]]] = {}
    rooms: list[int] = []

    def put(room: int, times: int, held: dict[int, int]) -> None:
        if room not in by_room:
            by_room[room] = []
            insort(rooms, room)
        by_room[room].append((times, held))

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            i = bisect_left(rooms, size)
            if i < len(rooms):
                room = rooms[i]
                times, held = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[i]
            else:
                room, times, held = capacity, left, {}
            each = min(room // size, left)
            filled = min(times, left // each)
            put(room - each * size, filled, {**held, size: each})
            left -= filled * each
            if filled < times and held:
                put(room, times - filled, held)
    return [b for group in by_room.values() for b in group]


def plan_sequences(counts: dict[int, int], capacity: int) -> Bins:
    """How to fill sequences with ``counts[length]`` pieces of each length."""
    left = Counter({s: n for s, n in counts.items() if n})
    return fix_dominating(left, capacity) + best_fit(left, capacity)


def _places(bins: Bins) -> np.ndarray:
    """Rows ``length, first rank, first sequence, pieces per sequence, offset``:
    where the pieces of each length go, by their rank."""
    rows, used, sequence = [], Counter(), 0
    for times, held in bins:
        offset = 0
        for size, each in sorted(held.items(), reverse=True):
            rows.append((size, used[size], sequence, each, offset))
            used[size] += times * each
            offset += each * size
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


# -------------------------------------------------------------------- pieces


def token_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    end_id: int,
    capacity: int,
    with_ids: bool = True,
) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut what is longer than
    ``capacity`` into pieces of that length; the last may be shorter.

    ``tokenizer_json`` is the tokenizer file's content.  Returns ``key``,
    ``piece`` (from 0), ``start`` (tokens before it), ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit integers) and, unless ``with_ids`` is
    off, ``ids``, those bytes.  A null text is empty, and an empty text is one piece that holds ``end_id``.
    """
    spark = docs.sparkSession
    tables = spark.sparkContext.broadcast((tokenizer_json, load_merges(tokenizer_json)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(*tables.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                row, piece, start, length, crc, data = [], [], [], [], [], []
                for i, t in enumerate(part.column(1).to_pylist()):
                    ids = np.append(encoder.encode(t or ""), np.uint32(end_id)).astype("<u4")
                    for k in range(0, len(ids), capacity):
                        cut = ids[k : k + capacity].tobytes()
                        row.append(i)
                        piece.append(k // capacity)
                        start.append(k)
                        length.append(len(cut) // 4)
                        crc.append(zlib.crc32(cut))
                        data.append(cut)
                columns = [part.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32())]
                columns += [pa.array(c, pa.int64()) for c in (start, length, crc)]
                columns += [pa.array(data, pa.binary())] * with_ids
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.select(key).schema[0].dataType.simpleString()
    names = [key, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    schema = f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return docs.select(key, text).mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int, *, length: str = "length") -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in that sequence.

    ``length`` is at least 1 and at most ``capacity``.  Pieces of one sequence
    follow each other without gaps from offset 0.  Which of several pieces of
    one length goes where is arbitrary but fixed.  All other columns are kept.
    """
    spark = pieces.sparkSession
    path = f"{run_dir(spark, 'packing')}/pieces"
    given = pieces.drop("sequence_id", "offset")
    given.select(F.struct("*").alias("row"), F.col(length).alias("size")).write.parquet(path)
    # A length may be very common, so its pieces are ranked in shares.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("row"), F.lit(shares)).cast("int")
    kept = spark.read.parquet(path).withColumn("share", share)
    sizes = kept.groupBy("size", "share").agg(F.count(F.lit(1)).alias("n"))
    totals = {r["size"]: r["n"] for r in sizes.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(totals, capacity))

    before = F.sum("n").over(Window.partitionBy("size").orderBy("share")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("size", "share").orderBy("row")) - 1
    joined = kept.withColumn("rank", within).join(sizes.select("size", "share", before.alias("before")), ["size", "share"])

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, rank = size.to_numpy(dtype=np.int64), rank.to_numpy(dtype=np.int64)
        starts = places[:, 0] << 44 | places[:, 1]
        _, first, sequence, each, offset = places[np.searchsorted(starts, size << 44 | rank, side="right") - 1].T
        nth = rank - first
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * size})

    spot = place("size", F.col("rank") + F.col("before"))
    return joined.select("row", spot.alias("spot")).select("row.*", "spot.*")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, the bytes
    of its pieces' ids in order.  A sequence's pieces are bounded by its size."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_, p: F.concat(all_, p["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))

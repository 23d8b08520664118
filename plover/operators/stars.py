"""Star catalogue operators: nearest stars, conflicting entries and a reproducible generator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.topk import top_k


def star_order() -> list[Column]:
    """Distance ascending, then name by UTF-8 bytes; nulls first in both."""
    return [F.col("distance").asc_nulls_first(), F.col("name").asc_nulls_first()]


def top_k_stars(stars: DataFrame, k: int) -> DataFrame:
    """``rank``, ``name``, ``distance`` of the ``k`` stars with the smallest
    distance, nulls first, ties by name."""
    return top_k(stars.select("name", "distance"), k, star_order())


def closest_stars(stars: DataFrame, k: int = 100) -> DataFrame:
    """``name``, ``distance`` of the ``k`` closest stars."""
    return top_k_stars(stars, k).select("name", "distance")


def name_conflicts(stars: DataFrame) -> DataFrame:
    """``name`` and ``distances`` (ascending) of stars listed with more than one
    distance; null names and distances say nothing."""
    known = stars.filter(F.col("name").isNotNull() & F.col("distance").isNotNull())
    found = known.groupBy("name").agg(F.array_sort(F.collect_set("distance")).alias("distances"))
    return found.filter(F.size("distances") > 1)


def _hash_hex(seed: int, tag: str, row_id: Column) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), row_id.cast("string")))


def star_name(row_id: Column, seed: int) -> Column:
    """Ten capital letters then twelve digits, a pure function of
    ``(seed, row_id)``."""
    letters_hex = _hash_hex(seed, "a", row_id)
    digits_hex = _hash_hex(seed, "n", row_id)
    letters = [
        F.char(F.lit(65) + F.pmod(F.conv(F.substring(letters_hex, 3 * i + 1, 3), 16, 10).cast("int"), F.lit(26)))
        for i in range(10)
    ]
    number = F.pmod(F.conv(F.substring(digits_hex, 1, 15), 16, 10).cast("bigint"), F.lit(10**12))
    return F.concat(*letters, F.lpad(number.cast("string"), 12, "0"))


def star_distance(row_id: Column, seed: int) -> Column:
    """A non-negative 64-bit distance: 63 hash bits of ``(seed, row_id)``."""
    bits = F.conv(F.substring(_hash_hex(seed, "d", row_id), 1, 16), 16, -10).cast("bigint")
    return bits.bitwiseAND(F.lit((1 << 63) - 1))


def generate_stars(spark: SparkSession, n: int = 10_000_000, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` synthetic stars (``name``, ``distance``), generated in parallel.

    Each row depends only on ``seed`` and its id, so the result is the same
    for any number of partitions.
    """
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    return ids.select(star_name(F.col("id"), seed).alias("name"), star_distance(F.col("id"), seed).alias("distance"))

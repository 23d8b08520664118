"""Citation graph analytics over edge DataFrames (``citing``, ``cited``).

All groupings are on the cited id.  Counting aggregations are split into a
partial (map-side) and a final step by Spark, so the patent cited by a tenth
of all edges does not overload one task.  Citing lists are sorted in pieces, each
a range of citing ids, so a long one is sorted by many tasks; one task only puts
the pieces of a list together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.operators.topk import rank_all, top_k


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Re-key each edge by its target: ``(cited, citing)``."""
    return edges.select("cited", "citing")


def citation_counts(edges: DataFrame) -> DataFrame:
    """In-degree of each cited id: the number of edges naming it (repeated
    edges count each time).  ``cited``, ``num_citations BIGINT``."""
    return edges.groupBy("cited").agg(F.count(F.lit(1)).alias("num_citations"))


def sorted_pieces(edges: DataFrame) -> DataFrame:
    """``cited``, ``piece`` and ``citing``: the citing ids of each cited id in
    sorted arrays, of which each holds a range of ids and a higher ``piece``
    follows a lower one."""
    ranged = edges.select("cited", "citing").repartitionByRange("cited", "citing")
    pieces = ranged.withColumn("piece", F.spark_partition_id()).groupBy("cited", "piece")
    return pieces.agg(F.sort_array(F.collect_list("citing")).alias("citing"))


def citing_lists_array(edges: DataFrame) -> DataFrame:
    """Every citing id of each cited id, one element per edge, sorted by
    UTF-8 bytes.  ``cited``, ``citing ARRAY<STRING>``."""
    pieces = F.array_sort(F.collect_list(F.struct("piece", "citing")))
    whole = sorted_pieces(edges).groupBy("cited").agg(pieces.alias("pieces"))
    return whole.select("cited", F.flatten("pieces.citing").alias("citing"))


def citing_lists(edges: DataFrame) -> DataFrame:
    """Citing ids of each cited id as one comma-joined string, sorted by bytes,
    with empty ids left out.  ``cited``, ``citing STRING``."""
    lists = citing_lists_array(edges)
    return lists.select(
        "cited", F.array_join(F.array_remove("citing", ""), ",").alias("citing")
    )


def citation_counts_lenient(edges: DataFrame) -> DataFrame:
    """In-degree over a lenient edge table, as ``count(cited) ... group by
    cited`` computes it: all null targets form one group whose count is 0."""
    return edges.groupBy("cited").agg(F.count("cited").alias("num_citations"))


def histogram(counts: DataFrame, value: str = "num_citations", name: str = "count") -> DataFrame:
    """Number of rows having each distinct ``value``: ``value``, ``name``
    (both BIGINT).  Sparse: values no row has are absent."""
    return counts.groupBy(F.col(value).cast("bigint").alias(value)).agg(
        F.count(F.lit(1)).alias(name)
    )


def citation_histogram(edges: DataFrame) -> DataFrame:
    """Histogram of in-degrees over a lenient edge table, null group included
    (it contributes the row ``(0, 1)``)."""
    return histogram(citation_counts_lenient(edges))


def histogram_from_counts(counts: DataFrame) -> DataFrame:
    """Histogram of saved per-patent counts (``num_citations`` column)."""
    return histogram(counts)


def citation_metrics(parsed: DataFrame) -> DataFrame:
    """Totals of a strict parse (``ok``, ``cited``): edges accepted, distinct
    cited ids, and lines refused.  One row; zeros for empty input.

    One shuffle: refused lines collapse into a single group before the final
    one-row aggregate.
    """
    per_key = parsed.groupBy(
        F.col("ok"), F.when(F.col("ok"), F.col("cited")).alias("cited")
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("n"))), F.lit(0)).cast("bigint").alias("total_citations"),
        F.count_if(F.col("ok")).cast("bigint").alias("total_patents"),
        F.coalesce(F.sum(F.when(~F.col("ok"), F.col("n"))), F.lit(0)).cast("bigint").alias("rejected_lines"),
    )


def histogram_metrics(parsed: DataFrame) -> DataFrame:
    """Totals of a strict count parse (``ok``, ``num_citations``): accepted
    lines, distinct accepted values (histogram buckets) and refused lines."""
    per_value = parsed.groupBy(
        F.col("ok"), F.when(F.col("ok"), F.col("num_citations")).alias("num_citations")
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("n"))), F.lit(0)).cast("bigint").alias("input_rows"),
        F.count_if(F.col("ok")).cast("bigint").alias("buckets"),
        F.coalesce(F.sum(F.when(~F.col("ok"), F.col("n"))), F.lit(0)).cast("bigint").alias("rejected_lines"),
    )


def most_cited(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most cited ids: ``rank``, ``cited``, ``num_citations``;
    ties broken by cited id bytes."""
    return top_k(counts, k, [F.col("num_citations").desc(), F.col("cited").asc()])


def merge_counts(counts: DataFrame) -> DataFrame:
    """Total per patent of counts saved by several runs (``patent``,
    ``num_citations``), summed in 64 bits."""
    return counts.groupBy("patent").agg(
        F.sum(F.col("num_citations").cast("bigint")).alias("num_citations")
    )


def in_degree_summary(counts: DataFrame) -> DataFrame:
    """Patents, edges, mean, exact median, exact 99th percentile and maximum of
    ``num_citations``.

    The q-quantile is the smallest value v with at least q * patents rows at
    or below v.  It is read off the in-degree histogram, whose size is the
    number of distinct in-degrees (at most about sqrt(2 * edges)), so the
    cumulative window over it is small even for a huge graph.
    """
    hist = histogram(counts)
    cum = hist.select(
        "num_citations",
        "count",
        F.sum("count")
        .over(Window.orderBy("num_citations").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("cum"),
        F.sum("count").over(Window.partitionBy()).alias("total"),
    )
    patents = F.coalesce(F.sum("count"), F.lit(0)).cast("bigint")
    edges = F.coalesce(F.sum(F.col("num_citations") * F.col("count")), F.lit(0)).cast("bigint")
    return cum.agg(
        patents.alias("patents"),
        edges.alias("edges"),
        F.when(patents > 0, edges.cast("double") / patents).alias("mean"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("num_citations"))).alias("median"),
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * 99, F.col("num_citations"))).alias("p99"),
        F.max("num_citations").cast("bigint").alias("max"),
    )


def ranked_citing_lists(edges: DataFrame) -> DataFrame:
    """``rank``, ``cited``, ``num_citations`` and the sorted array ``citing`` of
    every cited patent, most cited first, ties by id."""
    ranked = rank_all(citation_counts(edges), [F.col("num_citations").desc(), F.col("cited").asc()])
    lists = citing_lists_array(edges)
    return ranked.join(lists, "cited").select("rank", "cited", "num_citations", "citing")


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """One row, ``mutual_pairs``: unordered pairs of different patents that cite
    each other.  Empty ids name no patent.

    Edges meet under their ordered pair, which carries the directions seen, so
    the edge list is never joined to itself.
    """
    named = edges.filter("citing != '' and cited != '' and citing != cited")
    directions = named.groupBy(F.least("citing", "cited").alias("a"), F.greatest("citing", "cited").alias("b")).agg(
        F.bool_or(F.col("citing") < F.col("cited")).alias("up"), F.bool_or(F.col("citing") > F.col("cited")).alias("down")
    )
    return directions.agg(F.count_if(F.col("up") & F.col("down")).alias("mutual_pairs"))


def compare_counts(saved: DataFrame, counted: DataFrame) -> DataFrame:
    """``patent``, ``saved``, ``counted`` and ``difference`` (counted minus saved,
    a missing side taken as 0) for every patent on either side."""
    left = saved.select("patent", F.col("num_citations").alias("saved"))
    right = counted.select(F.col("cited").alias("patent"), F.col("num_citations").alias("counted"))
    difference = F.coalesce("counted", F.lit(0)) - F.coalesce("saved", F.lit(0))
    return left.join(right, "patent", "full").select("patent", "saved", "counted", difference.cast("bigint").alias("difference"))

"""Approximate queries checked against exact answers computed by Spark."""

from __future__ import annotations

from pyspark.sql import functions as F

from plover.operators import sketches as sk
from plover.operators import wordcount as wc
from plover.plans import queries as q


def test_heavy_hitter_words_bounds(spark, sf01):
    got = {r.word: r["count"] for r in q.heavy_hitter_words_approx(spark, sf01).collect()}
    exact = q.word_count_cleaned(spark, sf01)
    n = exact.agg(F.sum("count")).first()[0]
    counts = {r.word: r["count"] for r in exact.collect()}
    for word, c in counts.items():
        if c >= 0.001 * n:
            assert word in got
        if c < 0.0009 * n:
            assert word not in got
    for word, est in got.items():
        assert counts[word] - 0.0001 * n <= est <= counts[word] + 0.0001 * n


def test_heavy_hitter_cited_bounds(spark, sf01):
    got = {r.cited: r.num_citations for r in q.heavy_hitter_cited_approx(spark, sf01).collect()}
    exact = {r.cited: r.num_citations for r in q.citation_counts(spark, sf01).collect()}
    n = sum(exact.values())
    assert "100000001" in got
    for p, c in exact.items():
        if c >= 0.001 * n:
            assert p in got
        if c < 0.0009 * n:
            assert p not in got
    for p, est in got.items():
        assert exact[p] - 0.0001 * n <= est <= exact[p] + 0.0001 * n


def test_heavy_hitters_with_tiny_sketches_keep_their_bound(spark):
    # Made-up skewed items spread over many partitions; 40 are tracked in each.
    items = spark.range(0, 20000, 1, 13).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("x"), (F.col("id") % 997).cast("string"))).alias("w")
    )
    got = {r.w: r.c for r in sk.heavy_hitters(items, "w", "c", support=0.2, error=0.1).collect()}
    hot = items.filter("w = 'hot'").count()
    assert set(got) == {"hot"}
    assert hot <= got["hot"] <= hot + 0.1 * 20000
    assert sk.heavy_hitters(items.filter("false"), "w", "c").collect() == []


def test_distinct_estimates_within_five_percent(spark, sf01):
    words = q.word_count_cleaned(spark, sf01).count()
    est = q.distinct_words_approx(spark, sf01).first()[0]
    assert abs(est - words) <= 0.05 * words
    cited = q.citation_counts(spark, sf01).count()
    est = q.distinct_cited_approx(spark, sf01).first()[0]
    assert abs(est - cited) <= 0.05 * cited


def test_quantile_estimates_within_rank_error(spark, sf01):
    values = sorted(r.num_citations for r in q.citation_counts(spark, sf01).collect())
    n = len(values)
    row = q.in_degree_quantiles_approx(spark, sf01).first()
    for name, frac in {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}.items():
        v = row[name]
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions, name
        assert any(abs(p - frac * n) <= 0.01 * n for p in positions), name


def test_exact_summary_agrees_with_sorted_values(spark, sf01):
    values = sorted(r.num_citations for r in q.citation_counts(spark, sf01).collect())
    n = len(values)
    row = q.in_degree_summary(spark, sf01).first()

    def quantile(frac_num, frac_den):
        for i, v in enumerate(values):
            if (i + 1) * frac_den >= frac_num * n:
                return v

    assert row.patents == n and row.edges == sum(values) and row.max == values[-1]
    assert row.median == quantile(1, 2) and row.p99 == quantile(99, 100)


def test_word_metrics_match_counts(spark, sf01):
    counts = q.word_count_cleaned(spark, sf01)
    m = wc.word_metrics(counts).first()
    assert m.tokens == counts.agg(F.sum("count")).first()[0]
    assert m.distinct_words == counts.count()
    empty = wc.word_metrics(counts.limit(0)).first()
    assert (empty.tokens, empty.distinct_words) == (0, 0)

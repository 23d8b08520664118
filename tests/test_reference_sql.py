"""Each query against its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from plover.plans import queries as q
from plover.plans import reference_sql as ref

from .compare import assert_same_rows, duck

CASES = {
    "read_edges_strict": (q.read_edges_strict, ref.READ_EDGES_STRICT_SQL),
    "read_edges_lenient": (q.read_edges_lenient, ref.READ_EDGES_LENIENT_SQL),
    "external_tables": (q.external_tables, ref.EXTERNAL_TABLES_SQL),
    "citing_lists": (q.citing_lists, ref.CITING_LISTS_SQL),
    "citing_lists_array": (q.citing_lists_array, ref.CITING_LISTS_ARRAY_SQL),
    "citation_counts": (q.citation_counts, ref.CITATION_COUNTS_SQL),
    "citation_counts_lenient": (q.citation_counts_lenient, ref.CITATION_COUNTS_LENIENT_SQL),
    "citation_histogram": (q.citation_histogram, ref.CITATION_HISTOGRAM_SQL),
    "citation_histogram_two_step": (q.citation_histogram_two_step, ref.CITATION_HISTOGRAM_TWO_STEP_SQL),
    "citation_metrics": (q.citation_metrics, ref.CITATION_METRICS_SQL),
    "read_counts_strict": (q.read_counts_strict, ref.READ_COUNTS_STRICT_SQL),
    "histogram_from_counts": (q.histogram_from_counts, ref.HISTOGRAM_FROM_COUNTS_SQL),
    "histogram_metrics": (q.histogram_metrics, ref.HISTOGRAM_METRICS_SQL),
    "merge_citation_counts": (q.merge_citation_counts, ref.MERGE_CITATION_COUNTS_SQL),
    "most_cited_patents": (q.most_cited_patents, ref.MOST_CITED_PATENTS_SQL),
    "in_degree_summary": (q.in_degree_summary, ref.IN_DEGREE_SUMMARY_SQL),
    "word_count": (q.word_count, ref.WORD_COUNT_SQL),
    "word_count_fold_only": (q.word_count_fold_only, ref.WORD_COUNT_FOLD_ONLY_SQL),
    "word_count_cleaned": (q.word_count_cleaned, ref.WORD_COUNT_CLEANED_SQL),
    "word_count_case_sensitive": (q.word_count_case_sensitive, ref.WORD_COUNT_CASE_SENSITIVE_SQL),
    "word_count_punct_digits": (q.word_count_punct_digits, ref.WORD_COUNT_PUNCT_DIGITS_SQL),
    "clean_lines": (q.clean_lines, ref.CLEAN_LINES_SQL),
    "word_metrics": (q.word_metrics, ref.WORD_METRICS_SQL),
    "top_words": (q.top_words, ref.TOP_WORDS_SQL),
    "word_frequency_histogram": (q.word_frequency_histogram, ref.WORD_FREQUENCY_HISTOGRAM_SQL),
    "split_lines": (q.split_lines, ref.SPLIT_LINES_SQL),
    "tokenize_lines": (q.tokenize_lines, ref.TOKENIZE_LINES_SQL),
    "read_skip_patterns": (q.read_skip_patterns, ref.READ_SKIP_PATTERNS_SQL),
    "inverted_index": (q.inverted_index, ref.INVERTED_INDEX_SQL),
    "word_tf_idf": (q.word_tf_idf, ref.WORD_TF_IDF_SQL),
    "star_name_conflicts": (q.star_name_conflicts, ref.STAR_NAME_CONFLICTS_SQL),
    "convert_table": (q.convert_table, ref.CONVERT_TABLE_SQL),
    "closest_stars": (q.closest_stars, ref.CLOSEST_STARS_SQL),
    "top_k_stars": (q.top_k_stars, ref.TOP_K_STARS_SQL),
    "export_stars_delimited": (q.export_stars_delimited, ref.EXPORT_STARS_DELIMITED_SQL),
    "stars_sequence_round_trip": (q.stars_sequence_round_trip, ref.STARS_SEQUENCE_ROUND_TRIP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("name", ["word_count_cleaned", "citation_histogram", "read_edges_strict", "convert_table", "external_tables", "histogram_from_counts"])
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd), duck(odd), sql)

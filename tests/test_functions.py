"""Edge cases of the column functions and parsers on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plover.functions.text import physical_lines, strip_patterns, tokens
from plover.operators import citations as cit
from plover.operators import stars as st
from plover.operators import wordcount as wc
from plover.sources.counts import parse_counts_strict
from plover.sources.edges import edges_lenient, parse_edges_strict
from plover.sources.patterns import collect_patterns
from plover.sources.stars import parse_star_lines


def line_table(spark, lines):
    return spark.createDataFrame([(i, "f", s) for i, s in enumerate(lines)], "line_id long, path string, line string")


def counts(df, key="word", value="count"):
    return {r[key]: r[value] for r in df.collect()}


TEXT = ["The cat, the hat.", "", "  the\tother  cat ", "CAT"]


def test_plain_word_count(spark):
    got = counts(wc.word_count(line_table(spark, TEXT)))
    assert got == {"CAT": 1, "The": 1, "cat": 1, "cat,": 1, "hat.": 1, "other": 1, "the": 2}


@pytest.mark.parametrize(
    "patterns, want",
    [
        ([], {"cat": 2, "cat,": 1, "hat.": 1, "other": 1, "the": 3}),
        (["CAT"], {"cat": 2, "cat,": 1, "hat.": 1, "other": 1, "the": 3}),
        (["[.,]"], {"cat": 3, "hat": 1, "other": 1, "the": 3}),
        (["[.,]", "the"], {"cat": 3, "hat": 1, "or": 1}),
        (["[.,]", r"\bthe\b"], {"cat": 3, "hat": 1, "other": 1}),
    ],
)
def test_cleaned_word_count(spark, patterns, want):
    assert counts(wc.word_count_cleaned(line_table(spark, TEXT), patterns)) == want


def test_token_delimiters(spark):
    df = spark.createDataFrame([(" a\x0bb c\xa0d\te\f ",)], "s string")
    assert df.select(tokens("s")).first()[0] == ["a\x0bb", "c\xa0d", "e"]


def test_pattern_order_matters(spark):
    df = spark.createDataFrame([("abc",), ("a.b",)], "s string")
    first = [r[0] for r in df.select(strip_patterns("s", ["ab", "bc"])).collect()]
    second = [r[0] for r in df.select(strip_patterns("s", ["bc", "ab"])).collect()]
    assert first[0] == "c" and second[0] == "a"
    assert df.select(strip_patterns("s", [r"\.", "ab"])).collect()[1][0] == ""


def test_many_patterns_apply_in_order(spark):
    pats = [f"x{i}y" for i in range(150)] + ["a"]
    df = spark.createDataFrame([("banana x7y x149y",), (None,), ("x1x149yy",)], "s string")
    assert [r[0] for r in df.select(strip_patterns("s", pats)).collect()] == ["bnn  ", None, "x1y"]


def test_thousands_of_patterns(spark):
    pats = [rf"\bw{i}\b" for i in range(5000)]
    df = spark.createDataFrame([("w0 w49 w50 w4999 w5000",)], "s string")
    assert df.select(strip_patterns("s", pats)).first()[0] == "    w5000"


def test_invalid_pattern_fails_before_counting(spark):
    table = spark.createDataFrame([(1, "("), (2, "ok")], "seq int, pattern string")
    with pytest.raises(Exception):
        collect_patterns(table)


def test_patterns_deduplicated_in_first_order(spark):
    table = spark.createDataFrame([(3, "a"), (1, "b"), (2, "a"), (4, "")], "seq int, pattern string")
    assert collect_patterns(table) == ["b", "a", ""]


def test_physical_lines(spark):
    df = spark.createDataFrame([("a\r\nb\rc\n\nd",), ("x\n",), ("",), ("\n",)], "s string")
    got = [r[0] for r in df.select(physical_lines("s")).collect()]
    assert got == [["a", "b", "c", "", "d"], ["x"], [""], [""]]


def test_split_and_tokenize_positions(spark):
    lines = line_table(spark, ["a b\r\nc", "  "])
    assert [(r.line_no, r.line) for r in wc.split_lines(lines).filter("line_id = 0").collect()] == [(0, "a b"), (1, "c")]
    toks = wc.tokenize_lines(lines).orderBy("line_id", "pos").collect()
    assert [(r.line_id, r.pos, r.token) for r in toks] == [(0, 0, "a"), (0, 1, "b"), (0, 2, "c")]


def test_unicode_case_folding(spark):
    df = spark.createDataFrame([("ΟΔΟΣ İstanbul",)], "s string")
    assert df.select(F.lower("s")).first()[0] == "οδος i̇stanbul"


CITATIONS = ['"CITING","CITED"', "10,1", "11,1", "12,1", "10,2", "11,2", "12,3", "12,3", "13,20"]


def test_citation_jobs_on_small_export(spark):
    parsed = parse_edges_strict(line_table(spark, CITATIONS))
    edges = parsed.filter("ok")
    assert counts(cit.citing_lists(edges), "cited", "citing") == {
        '"CITED"': '"CITING"', "1": "10,11,12", "2": "10,11", "20": "13", "3": "12,12"
    }
    assert counts(cit.citation_counts(edges), "cited", "num_citations") == {
        '"CITED"': 1, "1": 3, "2": 2, "20": 1, "3": 2
    }
    hist = counts(cit.citation_histogram(edges_lenient(line_table(spark, CITATIONS))), "num_citations", "count")
    assert hist == {1: 2, 2: 2, 3: 1}
    assert tuple(cit.citation_metrics(parsed).first()) == (9, 5, 0)
    ordered = [r.cited for r in cit.citation_counts(edges).orderBy("cited").collect()]
    assert ordered == ['"CITED"', "1", "2", "20", "3"]


IRREGULAR = ["5,9,x", ",9", "1,,x", "1, 9", "2,", "3", "4,\\N", "", "7,8,,"]


def test_strict_and_lenient_edges_on_irregular_lines(spark):
    lines = line_table(spark, IRREGULAR)
    strict = {r.line_id: (r.citing, r.cited) for r in parse_edges_strict(lines).filter("ok").collect()}
    assert strict == {0: ("5", "9"), 1: ("", "9"), 2: ("1", ""), 3: ("1", " 9"), 6: ("4", "\\N"), 8: ("7", "8")}
    lenient = {r.line_id: (r.citing, r.cited) for r in edges_lenient(lines).collect()}
    assert lenient[4] == ("2", "") and lenient[5] == ("3", None)
    assert lenient[6] == ("4", None) and lenient[7] == ("", None)
    hist = counts(cit.citation_histogram(edges_lenient(lines)), "num_citations", "count")
    assert hist[0] == 1


def test_strict_counts(spark):
    lines = line_table(spark, ["p\t5", "p\tx", "p\t5.0", "p\t2147483648", "p\t 5", "p\t+7", "p\t-3", "p\t07", "p", "\t4", "p 4", "p\t4\tstale", "p\t5 "])
    got = {r.line_id: r.num_citations for r in parse_counts_strict(lines).filter("ok").collect()}
    assert got == {0: 5, 5: 7, 6: -3, 7: 7, 9: 4, 11: 4}


def test_skewed_histogram_round_trip(spark):
    # Made-up skewed graph: floor(20000 / k^2) patents cited k times each.
    rows = [(k, f"p{k}-{j}") for k in range(1, 101) for j in range(20000 // (k * k))]
    patents = spark.createDataFrame(rows, "k int, cited string")
    edges = patents.select("cited", F.explode(F.sequence(F.lit(1), "k")).alias("i")).select(
        F.col("i").cast("string").alias("citing"), "cited"
    )
    hist = counts(cit.citation_histogram(edges), "num_citations", "count")
    assert hist == {k: 20000 // (k * k) for k in range(1, 101) if 20000 // (k * k) > 0}
    assert sum(k * n for k, n in hist.items()) == edges.count() == 101484


def test_star_parsing_and_top_k(spark):
    lines = line_table(spark, ["b\x015", "a\x015", "n\x01\\N", "c\x011", "d\x0110", "e\x01 42", "f", "g\x01-9223372036854775808", "h\x019223372036854775808", "i\x0117\x01x", ""])
    stars = parse_star_lines(lines)
    got = {r.name: r.distance for r in stars.collect()}
    assert got["e"] is None and got["f"] is None and got["h"] is None and got[""] is None
    assert got["g"] == -9223372036854775808 and got["i"] == 17
    top = [(r.rank, r.name, r.distance) for r in st.top_k_stars(stars, 3).collect()]
    assert top[0][2] is None and [t[0] for t in top] == [1, 2, 3]
    small = spark.createDataFrame([("b", 5), ("a", 5), ("n", None), ("c", 1), ("d", 10)], "name string, distance long")
    assert [(r.name, r.distance) for r in st.top_k_stars(small, 3).collect()] == [("n", None), ("c", 1), ("a", 5)]
    assert st.top_k_stars(small, 100).count() == 5


def test_rank_on_every_row(spark):
    from plover.operators.topk import rank_all

    small = spark.range(0, 2000, 1, 7).select(F.format_string("s%04d", (F.col("id") * 7919) % 2000).alias("name"), F.floor(((F.col("id") * 7919) % 2000) / 3).cast("long").alias("distance"))
    want = [(r.rank, r.name, r.distance) for r in st.top_k_stars(small, 2000).collect()]
    got = sorted((r.rank, r.name, r.distance) for r in rank_all(small, st.star_order()).collect())
    assert got == sorted(want)


def test_patents_citing_each_other(spark):
    pairs = [("1", "2"), ("2", "1"), ("2", "1"), ("3", "3"), ("4", "5"), ("", "6"), ("6", ""), ("07", "7"), ("7", "07")]
    edges = spark.createDataFrame(pairs, "citing string, cited string")
    assert cit.mutual_pairs(edges).collect() == [(2,)]
    assert cit.mutual_pairs(edges.limit(0)).collect() == [(0,)]


def test_saved_counts_beside_fresh_ones(spark):
    saved = spark.createDataFrame([("1", 2), ("2", 5)], "patent string, num_citations bigint")
    counted = spark.createDataFrame([("1", 2), ("3", 4)], "cited string, num_citations bigint")
    assert sorted(cit.compare_counts(saved, counted).collect()) == [("1", 2, 2, 0), ("2", 5, None, -5), ("3", None, 4, 4)]


def test_ranked_lists_are_complete(spark):
    edges = spark.createDataFrame([("9", "b"), ("10", "b"), ("9", "b"), ("1", "a"), ("", "c")], "citing string, cited string")
    rows = cit.ranked_citing_lists(edges).orderBy("rank").collect()
    assert rows == [(1, "b", 3, ["10", "9", "9"]), (2, "a", 1, ["1"]), (3, "c", 1, [""])]


def test_adjacent_words(spark):
    from plover.operators.wordcount import adjacent_words

    lines = line_table(spark, ["X x x\nof the", "of -- the", "one", ""])
    got = {(r.first_word, r.second_word): r["count"] for r in adjacent_words(lines, ["--"]).collect()}
    assert got == {("x", "x"): 2, ("of", "the"): 2}


def test_generator_is_reproducible_and_partition_free(spark):
    a = st.generate_stars(spark, 1000, seed=42, partitions=1).collect()
    b = st.generate_stars(spark, 1000, seed=42, partitions=9).collect()
    assert sorted(a) == sorted(b)
    first = st.generate_stars(spark, 2, seed=42).collect()
    assert (first[0].name, first[0].distance) == ("OUEJWMJCIU832132088037", 242285603859730866)
    assert (first[1].name, first[1].distance) == ("EUMLCFPGDD587955468229", 6317793644380381579)
    assert all(r.distance >= 0 for r in a)

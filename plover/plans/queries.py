"""Named queries over a folder of tables.

Every function here takes ``(spark, folder)``, where ``folder`` holds the
line tables as ``<name>.parquet`` (``text_lines``, ``skip_patterns``,
``citation_lines``, ``count_lines``, ``star_lines``), and returns a
DataFrame.  Queries that parse strictly write their refused lines to a
quarantine folder under the session's work folder before returning.
Queries that store tables or files put them under the work folder too.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover import submit
from plover.operators import citations as cit
from plover.operators import graph
from plover.operators import sketches as sk
from plover.operators import stars as st
from plover.operators import wordcount as wc
from plover.operators import wordsearch as ws
from plover.plans import jobs
from plover.plans.incremental import WordCountStore, merge_in_batches
from plover.session import is_folder, run_dir
from plover.sources.counts import parse_counts_strict
from plover.sources.edges import edges_lenient, parse_edges_strict
from plover.sources.lines import read_line_table
from plover.sources.patterns import collect_patterns, distinct_patterns, validate_patterns
from plover.sources.quarantine import accepted, quarantine
from plover.sources.sequence import read_sequence_lines, write_sequence_file
from plover.sources.stars import parse_star_lines
from plover.sources.tables import create_database, declare_external_tables, external_table, null_counts
from plover.streaming import jobs as sj


def lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_line_table(spark, f"{folder.rstrip('/')}/{name}.parquet")


def skip_pattern_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/skip_patterns.parquet").select("seq", "pattern")


def skip_patterns(spark: SparkSession, folder: str) -> list[str]:
    """The ordered, distinct, validated skip patterns of ``folder``."""
    return collect_patterns(skip_pattern_table(spark, folder))


def _database(spark: SparkSession, folder: str) -> str:
    """The database of stored tables made from ``folder``, so that results from
    different inputs stay apart."""
    name = f"plover_{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"
    return create_database(spark, name, run_dir(spark, "tables"))


# ------------------------------------------------------------- citations


def _strict_parsed_edges(spark: SparkSession, folder: str, name: str) -> DataFrame:
    parsed = parse_edges_strict(lines(spark, folder, "citation_lines"))
    quarantine(parsed, f"{run_dir(spark, name)}/quarantine")
    return parsed


def _strict_edges(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return accepted(_strict_parsed_edges(spark, folder, name), "line_id", "citing", "cited")


def _strict_count_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    parsed = parse_counts_strict(lines(spark, folder, "count_lines"))
    quarantine(parsed, f"{run_dir(spark, name)}/quarantine")
    return accepted(parsed, "line_id", "patent", "num_citations")


def read_edges_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted citation edges; refused lines quarantined."""
    return _strict_edges(spark, folder, "read_edges_strict")


def read_edges_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Every citation line as a lenient delimited table row, registered as the
    view ``patent_citations_lenient``."""
    return external_table(edges_lenient(lines(spark, folder, "citation_lines")), "patent_citations_lenient")


def external_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the citation and star files as tables that every session can
    query by name, and count the values that read as null."""
    database, base = _database(spark, folder), folder.rstrip("/")
    names = declare_external_tables(spark, database, f"{base}/citation_lines.parquet", f"{base}/star_lines.parquet")
    citations, stars = (null_counts(spark.table(f"{database}.{name}"), name) for name in names)
    return citations.unionByName(stars)


def citing_lists(spark: SparkSession, folder: str) -> DataFrame:
    return cit.citing_lists(_strict_edges(spark, folder, "citing_lists"))


def citing_lists_array(spark: SparkSession, folder: str) -> DataFrame:
    return cit.citing_lists_array(_strict_edges(spark, folder, "citing_lists_array"))


def citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cit.citation_counts(_strict_edges(spark, folder, "citation_counts"))


def citation_counts_lenient(spark: SparkSession, folder: str) -> DataFrame:
    return cit.citation_counts_lenient(edges_lenient(lines(spark, folder, "citation_lines")))


def citation_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient external table -> histogram stored in the table ``citation_histogram``."""
    table = jobs.citation_histogram_job(
        spark,
        lines(spark, folder, "citation_lines"),
        table=f"{_database(spark, folder)}.citation_histogram",
    )
    return table.select(F.col("num_citations").cast("bigint"), F.col("count").cast("bigint"))


def citation_histogram_two_step(spark: SparkSession, folder: str) -> DataFrame:
    base = run_dir(spark, "citation_histogram_two_step")
    return jobs.citation_histogram_two_step_job(
        spark,
        lines(spark, folder, "citation_lines"),
        f"{base}/counts",
        f"{base}/histogram",
        f"{base}/quarantine",
    )


def citation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return cit.citation_metrics(parse_edges_strict(lines(spark, folder, "citation_lines")))


def read_counts_strict(spark: SparkSession, folder: str) -> DataFrame:
    return _strict_count_lines(spark, folder, "read_counts_strict")


def histogram_from_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cit.histogram_from_counts(_strict_count_lines(spark, folder, "histogram_from_counts"))


def histogram_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return cit.histogram_metrics(parse_counts_strict(lines(spark, folder, "count_lines")))


def merge_citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cit.merge_counts(_strict_count_lines(spark, folder, "merge_citation_counts"))


def most_cited_patents(spark: SparkSession, folder: str) -> DataFrame:
    return cit.most_cited(citation_counts(spark, folder), 100)


def _in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Citations per patent in one scan; refused lines are left out, not stored."""
    parsed = parse_edges_strict(lines(spark, folder, "citation_lines"))
    return cit.citation_counts(accepted(parsed, "line_id", "citing", "cited"))


def in_degree_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cit.in_degree_summary(_in_degrees(spark, folder))


def in_degree_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return sk.approx_quantiles(
        _in_degrees(spark, folder), "num_citations", {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
    )


def distinct_cited_approx(spark: SparkSession, folder: str) -> DataFrame:
    edges = _strict_edges(spark, folder, "distinct_cited_approx")
    return sk.approx_distinct(edges, "cited", "cited_patents")


def heavy_hitter_cited_approx(spark: SparkSession, folder: str) -> DataFrame:
    edges = _strict_edges(spark, folder, "heavy_hitter_cited_approx")
    return sk.heavy_hitters(edges, "cited", "num_citations", support=0.001, error=0.0001)


def citing_lists_top_cited(spark: SparkSession, folder: str) -> DataFrame:
    """Every cited patent, most cited first, with all patents citing it."""
    edges = _strict_edges(spark, folder, "citing_lists_top_cited")
    return cit.ranked_citing_lists(edges)


def citation_reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    """How many pairs of patents cite each other."""
    return cit.mutual_pairs(_strict_edges(spark, folder, "citation_reciprocity"))


def reconcile_citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Saved citation counts beside a fresh count, patent by patent."""
    return cit.compare_counts(merge_citation_counts(spark, folder), citation_counts(spark, folder))


def submitted_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch jobs as the submit command does and report what each read,
    refused and wrote."""
    base = run_dir(spark, "submitted_jobs")
    # The command takes a pattern file; the patterns are stored as a table.
    patterns = skip_pattern_table(spark, folder).coalesce(1).sortWithinPartitions("seq")
    patterns.select("pattern").write.text(f"{base}/skip_patterns")
    inputs = {
        "word_count": ["text_lines"],
        "word_count_cleaned": ["text_lines", "--skip-patterns", f"{base}/skip_patterns"],
        "citing_lists": ["citation_lines"],
        "citation_counts": ["citation_lines"],
        "histogram_from_counts": ["count_lines"],
    }
    reports = [
        submit.run(spark, [job, f"{folder.rstrip('/')}/{name}.parquet", f"{base}/{job}", "--table", *options])
        for job, (name, *options) in inputs.items()
    ]
    return spark.createDataFrame(reports, "job STRING, records BIGINT, rejected BIGINT, written BIGINT")


def submitted_table_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the jobs that store tables as the submit command does, each on what the
    one before stored, and report the rows each read and stored."""
    source, base = folder.rstrip("/"), run_dir(spark, "submitted_table_jobs")
    reports = [
        submit.run(spark, ["citation_histogram", f"{source}/citation_lines.parquet", f"{base}/citation_histogram", "--table"]),
        submit.run(spark, ["convert_table", f"{source}/star_lines.parquet", f"{base}/stars_data", "--table"]),
        submit.run(spark, ["closest_stars", f"{base}/stars_data", f"{base}/closest_stars"]),
    ]
    return spark.createDataFrame(reports, "job STRING, table_name STRING, rows_read BIGINT, rows_stored BIGINT")


# ------------------------------------------------------------------ text


def split_lines(spark: SparkSession, folder: str) -> DataFrame:
    return wc.split_lines(lines(spark, folder, "text_lines"))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    return wc.tokenize_lines(lines(spark, folder, "text_lines"))


def read_skip_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct patterns in file order; fails if one is not a valid regex."""
    table = skip_pattern_table(spark, folder)
    collect_patterns(table)  # size-checked and compiled before returning
    return distinct_patterns(table)


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    patterns = skip_patterns(spark, folder)
    return wc.clean_lines(lines(spark, folder, "text_lines"), patterns)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return wc.word_count(lines(spark, folder, "text_lines"))


def word_count_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    patterns = skip_patterns(spark, folder)
    return wc.word_count_cleaned(lines(spark, folder, "text_lines"), patterns)


def word_count_case_sensitive(spark: SparkSession, folder: str) -> DataFrame:
    patterns = skip_patterns(spark, folder)
    return wc.word_count_cleaned(lines(spark, folder, "text_lines"), patterns, case_sensitive=True)


def word_count_fold_only(spark: SparkSession, folder: str) -> DataFrame:
    return wc.word_count_fold_only(lines(spark, folder, "text_lines"))


# The two literal patterns of the punctuation-and-digits count: sentence
# punctuation, then runs of ASCII digits.
PUNCT_DIGIT_PATTERNS = ("[.,!?]", "[0-9]+")


def word_count_punct_digits(spark: SparkSession, folder: str) -> DataFrame:
    validate_patterns(spark, list(PUNCT_DIGIT_PATTERNS))
    return wc.word_count_cleaned(lines(spark, folder, "text_lines"), PUNCT_DIGIT_PATTERNS)


def word_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return wc.word_metrics(word_count_cleaned(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return wc.top_words(word_count_cleaned(spark, folder), 100)


def word_frequency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return wc.word_frequency_histogram(word_count_cleaned(spark, folder)).orderBy("count")


def distinct_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    patterns = skip_patterns(spark, folder)
    physical = lines(spark, folder, "text_lines").select(F.explode(wc.physical_lines("line")).alias("line"))
    words = physical.select(
        F.explode(wc.tokens(wc.clean("line", patterns))).alias("word")
    )
    return sk.approx_distinct(words, "word", "distinct_words")


def word_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """How often one cleaned word directly follows another on a line."""
    patterns = skip_patterns(spark, folder)
    return wc.adjacent_words(lines(spark, folder, "text_lines"), patterns)


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """For every cleaned word the files it occurs in, with its count in each."""
    patterns = skip_patterns(spark, folder)
    return wc.inverted_index(wc.words_by_file(lines(spark, folder, "text_lines"), patterns))


def word_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """How typical every cleaned word is of every file it occurs in."""
    patterns = skip_patterns(spark, folder)
    text = lines(spark, folder, "text_lines")
    counts = f"{run_dir(spark, 'word_tf_idf')}/counts"
    wc.words_by_file(text, patterns).write.parquet(counts)  # it is read three times
    return wc.tf_idf(spark.read.parquet(counts), text.select("path").distinct().count())


def phrase_search(spark: SparkSession, folder: str, phrases: tuple[str, ...] = ("of the", "All rights reserved.")) -> DataFrame:
    """Every line with one of ``phrases``, from an index of the corpus."""
    patterns = skip_patterns(spark, folder)
    index = f"{run_dir(spark, 'phrase_search')}/index"
    ws.write_word_index(lines(spark, folder, "text_lines"), patterns, index)
    return ws.find_phrases(spark, index, phrases, patterns)


def distinct_words_by_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned words of every file, folder and the corpus, estimated from
    one stored sketch a file."""
    patterns = skip_patterns(spark, folder)
    sketches = f"{run_dir(spark, 'distinct_words_by_folder')}/sketches"
    ws.write_word_sketches(lines(spark, folder, "text_lines"), patterns, sketches)
    return ws.distinct_words_by_folder(spark.read.parquet(sketches))


def misspelt_words(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned words one typing error away from a word at least as frequent."""
    counts = f"{run_dir(spark, 'misspelt_words')}/counts"
    word_count_cleaned(spark, folder).write.parquet(counts)  # it is read several times
    return ws.misspelt_words(spark.read.parquet(counts))


def heavy_hitter_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    patterns = skip_patterns(spark, folder)
    physical = lines(spark, folder, "text_lines").select(F.explode(wc.physical_lines("line")).alias("line"))
    words = physical.select(
        F.explode(wc.tokens(wc.clean("line", patterns))).alias("word")
    )
    return sk.heavy_hitters(words, "word", "count", support=0.001, error=0.0001)


# ----------------------------------------------------------------- stars


def star_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The star lines parsed as the external Ctrl-A table reads them."""
    return parse_star_lines(lines(spark, folder, "star_lines"))


def convert_table(spark: SparkSession, folder: str) -> DataFrame:
    table = f"{_database(spark, folder)}.stars_data"
    return jobs.convert_table_job(spark, lines(spark, folder, "star_lines"), table=table)


def closest_stars(spark: SparkSession, folder: str) -> DataFrame:
    convert_table(spark, folder)
    database = _database(spark, folder)
    return jobs.closest_stars_job(spark, source_table=f"{database}.stars_data", table=f"{database}.closest_stars")


def top_k_stars(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return st.top_k_stars(star_rows(spark, folder), k)


def star_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stars listed with more than one distance."""
    return st.name_conflicts(star_rows(spark, folder))


def export_stars_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stars as Ctrl-A lines and return the written lines."""
    target = f"{run_dir(spark, 'export_stars_delimited')}/stars"
    jobs.export_stars_job(star_rows(spark, folder), target)
    return spark.read.text(target).select(F.col("value").alias("line"))


def stars_sequence_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Store the stars as SequenceFile records and parse them back from disk."""
    target = f"{run_dir(spark, 'stars_sequence_round_trip')}/stars_data"
    write_sequence_file(star_rows(spark, folder), ["name", "distance"], target)
    return parse_star_lines(read_sequence_lines(spark, target))


# ------------------------------------------------------------- streaming


def _stream_paths(spark: SparkSession, name: str, work: str | None) -> sj.StreamPaths:
    """Where a stream keeps its progress: in ``work``, from which a stopped one goes
    on, or in a fresh folder."""
    return sj.StreamPaths.under(work or run_dir(spark, name))


def _table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table as a stream: all files of its folder, or its only file.
    A file cannot be streamed by its own path, so it is picked by name."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return sj.line_stream(spark, path)
    return sj.line_stream(spark, folder, file_glob=f"{name}.parquet")


def word_count_streaming(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the text table through the maintained word count and return the
    published counts once every file is processed."""
    paths = _stream_paths(spark, "word_count_streaming", work)
    sj.word_count_stream(_table_stream(spark, folder, "text_lines"), paths).awaitTermination()
    return sj.word_counts_published(spark, paths)


def word_count_cleaned_streaming(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    patterns = skip_patterns(spark, folder)  # validated before any text is read
    paths = _stream_paths(spark, "word_count_cleaned_streaming", work)
    sj.word_count_stream(
        _table_stream(spark, folder, "text_lines"), paths, patterns=patterns, case_sensitive=False
    ).awaitTermination()
    return sj.word_counts_published(spark, paths)


def citation_counts_streaming(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    paths = _stream_paths(spark, "citation_counts_streaming", work)
    for query in sj.citation_counts_stream(_table_stream(spark, folder, "citation_lines"), paths):
        query.awaitTermination()
    return sj.citation_counts_published(spark, paths)


def citation_histogram_streaming(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    paths = _stream_paths(spark, "citation_histogram_streaming", work)
    sj.citation_histogram_stream(_table_stream(spark, folder, "citation_lines"), paths).awaitTermination()
    return sj.citation_histogram_published(spark, paths)


def closest_stars_streaming(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    paths = _stream_paths(spark, "closest_stars_streaming", work)
    sj.closest_stars_stream(_table_stream(spark, folder, "star_lines"), paths).awaitTermination()
    return sj.closest_stars_published(spark, paths)


def word_count_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the text table into a stored word count four file groups at a
    time, offering one group twice, and return the stored table."""
    store = WordCountStore(spark, f"{run_dir(spark, 'word_count_incremental')}/store")
    return merge_in_batches(store, lines(spark, folder, "text_lines"), batches=4, replay=(1,))


# ------------------------------------------------------------------ graph


def citation_pagerank(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """PageRank over the distinct strict edges.  Rounds are saved in ``work``, from
    which a stopped run goes on, or in a fresh folder."""
    edges = _strict_edges(spark, folder, "citation_pagerank")
    return graph.pagerank(edges, work or f"{run_dir(spark, 'citation_pagerank')}/rounds")


def citation_components(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly connected components of the strict citation graph."""
    edges = _strict_edges(spark, folder, "citation_components")
    return graph.connected_components(edges, f"{run_dir(spark, 'citation_components')}/rounds")


def citation_generations(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """All patents that lead to ``root`` by citations, with the fewest steps;
    by default ``root`` is the most cited patent.  Empty ids name no patent."""
    edges = _strict_edges(spark, folder, "citation_generations").filter("citing != '' and cited != ''")
    if root is None:
        most = cit.most_cited(cit.citation_counts(edges), 1).first()
        if most is None:
            return spark.createDataFrame([], "patent STRING, generation INT")
        root = most["cited"]
    return graph.citing_generations(edges, root, run_dir(spark, "citation_generations"))


def citation_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Patents that cite each other in a circle, which a sound export cannot have."""
    edges = _strict_edges(spark, folder, "citation_cycles")
    return graph.citation_cycles(edges, run_dir(spark, "citation_cycles"))


def citation_cores(spark: SparkSession, folder: str) -> DataFrame:
    """How closely knit the group is that each patent belongs to."""
    edges = _strict_edges(spark, folder, "citation_cores")
    return graph.citation_cores(edges, run_dir(spark, "citation_cores"))

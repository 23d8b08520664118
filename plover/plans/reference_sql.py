"""Reference SQL (DuckDB dialect) for the named queries.

Each constant states, in plain SQL over the tables registered as views under
their own names (``text_lines``, ``skip_patterns``, ``citation_lines``,
``count_lines``, ``star_lines``), what the query of the same name returns.
The tests run them with DuckDB and compare.  DuckDB's regular expressions are
RE2, so Java's ``\\s`` (which includes vertical tab) is spelled out as a
character class, and Java's full-Unicode lower-casing of dotted capital I and
final sigma is written out before ``lower``.
"""

from __future__ import annotations

# ----------------------------------------------------------------- citations

_STRICT_EDGES = r"""
strict AS (
  SELECT line_id, line, t,
         coalesce(strpos(t, ',') > 0, false) AS ok,
         split_part(t, ',', 1) AS citing,
         split_part(t, ',', 2) AS cited
  FROM (SELECT line_id, line, rtrim(line, ',') AS t FROM citation_lines)
),
edges AS (SELECT line_id, citing, cited FROM strict WHERE ok)
"""

_LENIENT_EDGES = r"""
lenient AS (
  SELECT line_id,
         nullif(split_part(line, ',', 1), '\N') AS citing,
         CASE WHEN strpos(line, ',') > 0 THEN nullif(split_part(line, ',', 2), '\N') END AS cited
  FROM citation_lines
)
"""

_STRICT_COUNTS = r"""
counts_parsed AS (
  SELECT line_id, line,
         coalesce(strpos(t, chr(9)) > 0
                  AND regexp_full_match(split_part(t, chr(9), 2), '[+-]?[0-9]+')
                  AND TRY_CAST(split_part(t, chr(9), 2) AS INTEGER) IS NOT NULL, false) AS ok,
         split_part(t, chr(9), 1) AS patent,
         TRY_CAST(split_part(t, chr(9), 2) AS INTEGER) AS num_citations
  FROM (SELECT line_id, line, rtrim(line, chr(9)) AS t FROM count_lines)
),
counts_ok AS (SELECT line_id, patent, num_citations FROM counts_parsed WHERE ok)
"""

READ_EDGES_STRICT_SQL = f"WITH {_STRICT_EDGES} SELECT line_id, citing, cited FROM edges"

READ_EDGES_LENIENT_SQL = f"WITH {_LENIENT_EDGES} SELECT line_id, citing, cited FROM lenient"

CITING_LISTS_SQL = f"""WITH {_STRICT_EDGES}
SELECT cited,
       coalesce(string_agg(citing, ',' ORDER BY citing) FILTER (WHERE citing <> ''), '') AS citing
FROM edges GROUP BY cited"""

CITING_LISTS_ARRAY_SQL = f"""WITH {_STRICT_EDGES}
SELECT cited, list(citing ORDER BY citing) AS citing FROM edges GROUP BY cited"""

CITATION_COUNTS_SQL = f"""WITH {_STRICT_EDGES}
SELECT cited, count(*)::BIGINT AS num_citations FROM edges GROUP BY cited"""

CITATION_COUNTS_LENIENT_SQL = f"""WITH {_LENIENT_EDGES}
SELECT cited, count(cited)::BIGINT AS num_citations FROM lenient GROUP BY cited"""

CITATION_HISTOGRAM_SQL = f"""WITH {_LENIENT_EDGES}
SELECT num_citations, count(*)::BIGINT AS count
FROM (SELECT count(cited)::BIGINT AS num_citations FROM lenient GROUP BY cited)
GROUP BY num_citations"""

CITATION_HISTOGRAM_TWO_STEP_SQL = f"""WITH {_STRICT_EDGES}
SELECT num_citations, count(*)::BIGINT AS count
FROM (SELECT count(*)::BIGINT AS num_citations FROM edges GROUP BY cited)
GROUP BY num_citations"""

CITATION_METRICS_SQL = f"""WITH {_STRICT_EDGES}
SELECT count(*) FILTER (WHERE ok)::BIGINT AS total_citations,
       count(DISTINCT cited) FILTER (WHERE ok)::BIGINT AS total_patents,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS rejected_lines
FROM strict"""

READ_COUNTS_STRICT_SQL = f"WITH {_STRICT_COUNTS} SELECT line_id, patent, num_citations FROM counts_ok"

HISTOGRAM_FROM_COUNTS_SQL = f"""WITH {_STRICT_COUNTS}
SELECT num_citations::BIGINT AS num_citations, count(*)::BIGINT AS count
FROM counts_ok GROUP BY num_citations"""

HISTOGRAM_METRICS_SQL = f"""WITH {_STRICT_COUNTS}
SELECT count(*) FILTER (WHERE ok)::BIGINT AS input_rows,
       count(DISTINCT num_citations) FILTER (WHERE ok)::BIGINT AS buckets,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS rejected_lines
FROM counts_parsed"""

MERGE_CITATION_COUNTS_SQL = f"""WITH {_STRICT_COUNTS}
SELECT patent, sum(num_citations)::BIGINT AS num_citations FROM counts_ok GROUP BY patent"""

MOST_CITED_PATENTS_SQL = f"""WITH {_STRICT_EDGES},
counts AS (SELECT cited, count(*)::BIGINT AS num_citations FROM edges GROUP BY cited)
SELECT (row_number() OVER (ORDER BY num_citations DESC, cited))::INTEGER AS rank, cited, num_citations
FROM counts QUALIFY rank <= 100"""

IN_DEGREE_SUMMARY_SQL = f"""WITH {_STRICT_EDGES},
counts AS (SELECT cited, count(*)::BIGINT AS num_citations FROM edges GROUP BY cited),
hist AS (SELECT num_citations, count(*) AS cnt FROM counts GROUP BY num_citations),
cum AS (SELECT num_citations, cnt,
               sum(cnt) OVER (ORDER BY num_citations) AS cum,
               sum(cnt) OVER () AS total FROM hist)
SELECT coalesce(sum(cnt), 0)::BIGINT AS patents,
       coalesce(sum(num_citations * cnt), 0)::BIGINT AS edges,
       (sum(num_citations * cnt) / sum(cnt))::DOUBLE AS mean,
       min(num_citations) FILTER (WHERE cum * 2 >= total)::BIGINT AS median,
       min(num_citations) FILTER (WHERE cum * 100 >= total * 99)::BIGINT AS p99,
       max(num_citations)::BIGINT AS max
FROM cum"""

# --------------------------------------------------------------------- text

# Physical lines of each stored value: split at CRLF, LF or CR, a final
# break adding no empty line.
_PHYSICAL = r"""
physical AS (
  SELECT line_id, generate_subscripts(parts, 1) - 1 AS line_no, unnest(parts) AS line
  FROM (SELECT line_id,
               regexp_split_to_array(regexp_replace(line, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
        FROM text_lines)
)
"""


def _lower(expr: str) -> str:
    """DuckDB ``lower`` plus the two context rules of full Unicode lower-casing
    that occur in the corpus: dotted capital I and word-final capital sigma."""
    return (
        "lower(regexp_replace(replace(" + expr + ", 'İ', 'i' || chr(775)), "
        "'(\\p{L})Σ(\\P{L}|$)', '\\1ς\\2', 'g'))"
    )


# Skip patterns in order of first occurrence, translated from Java to RE2
# where the two differ (Java's \s includes vertical tab).
_PATTERNS = r"""
pats AS (
  SELECT row_number() OVER (ORDER BY seq) AS i,
         replace(replace(pattern, '\s', '[ \t\n\x0B\f\r]'), '\S', '[^ \t\n\x0B\f\r]') AS re
  FROM (SELECT pattern, min(seq) AS seq FROM skip_patterns GROUP BY pattern)
)
"""


def _cleaned(fold: bool) -> str:
    start = _lower("line") if fold else "line"
    return f"""
cleaned(line_id, line_no, line, i) AS (
  SELECT line_id, line_no, {start}, 0 FROM physical
  UNION ALL
  SELECT c.line_id, c.line_no,
         CASE WHEN p.re = '' THEN c.line ELSE regexp_replace(c.line, p.re, '', 'g') END,
         c.i + 1
  FROM cleaned c JOIN pats p ON p.i = c.i + 1
),
clean AS (SELECT line_id, line_no, line FROM cleaned WHERE i = (SELECT count(*) FROM pats))
"""


def _count(source: str, col: str = "line") -> str:
    return (
        f"SELECT word, count(*)::BIGINT AS count FROM "
        f"(SELECT unnest(regexp_extract_all({col}, '[^ \\t\\n\\r\\f]+')) AS word FROM {source}) "
        f"GROUP BY word"
    )


WORD_COUNT_SQL = _count("text_lines")

WORD_COUNT_FOLD_ONLY_SQL = _count("text_lines", _lower("line"))

WORD_COUNT_CLEANED_SQL = f"WITH RECURSIVE {_PHYSICAL}, {_PATTERNS}, {_cleaned(True)} {_count('clean')}"

WORD_COUNT_CASE_SENSITIVE_SQL = (
    f"WITH RECURSIVE {_PHYSICAL}, {_PATTERNS}, {_cleaned(False)} {_count('clean')}"
)

WORD_COUNT_PUNCT_DIGITS_SQL = f"""WITH {_PHYSICAL}
{_count("physical", "regexp_replace(regexp_replace(" + _lower("line") + ", '[.,!?]', '', 'g'), '[0-9]+', '', 'g')")}"""

CLEAN_LINES_SQL = (
    f"WITH RECURSIVE {_PHYSICAL}, {_PATTERNS}, {_cleaned(True)} "
    "SELECT line_id, line_no::INTEGER AS line_no, line FROM clean"
)

WORD_METRICS_SQL = f"""WITH RECURSIVE {_PHYSICAL}, {_PATTERNS}, {_cleaned(True)},
counts AS ({_count('clean')})
SELECT coalesce(sum(count), 0)::BIGINT AS tokens, count(*)::BIGINT AS distinct_words FROM counts"""

TOP_WORDS_SQL = f"""WITH RECURSIVE {_PHYSICAL}, {_PATTERNS}, {_cleaned(True)},
counts AS ({_count('clean')})
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count
FROM counts QUALIFY rank <= 100"""

WORD_FREQUENCY_HISTOGRAM_SQL = f"""WITH RECURSIVE {_PHYSICAL}, {_PATTERNS}, {_cleaned(True)},
counts AS ({_count('clean')})
SELECT count, count(*)::BIGINT AS words FROM counts GROUP BY count"""

_WORDS_BY_FILE = r"""by_file AS (
  SELECT path, word, count(*)::BIGINT AS count
  FROM (SELECT path, unnest(regexp_extract_all(clean.line, '[^ \t\n\r\f]+')) AS word
        FROM clean JOIN text_lines USING (line_id))
  GROUP BY path, word
)"""

INVERTED_INDEX_SQL = f"""WITH RECURSIVE {_PHYSICAL}, {_PATTERNS}, {_cleaned(True)}, {_WORDS_BY_FILE}
SELECT word, list({{'path': path, 'count': count}} ORDER BY path) AS files FROM by_file GROUP BY word"""

WORD_TF_IDF_SQL = f"""WITH RECURSIVE {_PHYSICAL}, {_PATTERNS}, {_cleaned(True)}, {_WORDS_BY_FILE}
SELECT path, word, count,
       count / sum(count) OVER (PARTITION BY path)
       * ln((SELECT count(DISTINCT path) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM by_file"""

SPLIT_LINES_SQL = f"WITH {_PHYSICAL} SELECT line_id, line_no::INTEGER AS line_no, line FROM physical"

TOKENIZE_LINES_SQL = r"""
SELECT line_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM text_lines)
WHERE len(toks) > 0"""

READ_SKIP_PATTERNS_SQL = """
SELECT min(seq)::INTEGER AS seq, pattern FROM skip_patterns GROUP BY pattern"""

# -------------------------------------------------------------------- stars

_STARS = r"""
stars AS (
  SELECT nullif(split_part(line, chr(1), 1), '\N') AS name,
         CASE WHEN strpos(line, chr(1)) > 0
                   AND regexp_full_match(split_part(line, chr(1), 2), '[+-]?[0-9]+')
              THEN TRY_CAST(split_part(line, chr(1), 2) AS BIGINT) END AS distance
  FROM star_lines
)
"""

CONVERT_TABLE_SQL = f"WITH {_STARS} SELECT name, distance FROM stars"

STARS_SEQUENCE_ROUND_TRIP_SQL = CONVERT_TABLE_SQL

CLOSEST_STARS_SQL = f"""WITH {_STARS}
SELECT name, distance FROM stars ORDER BY distance NULLS FIRST, name NULLS FIRST LIMIT 100"""

TOP_K_STARS_SQL = f"""WITH {_STARS}
SELECT (row_number() OVER (ORDER BY distance NULLS FIRST, name NULLS FIRST))::INTEGER AS rank, name, distance
FROM stars QUALIFY rank <= 100"""

EXPORT_STARS_DELIMITED_SQL = f"""WITH {_STARS}
SELECT coalesce(name, '\\N') || chr(1) || coalesce(distance::VARCHAR, '\\N') AS line FROM stars"""

STAR_NAME_CONFLICTS_SQL = f"""WITH {_STARS}
SELECT name, list(DISTINCT distance ORDER BY distance) AS distances
FROM stars WHERE name IS NOT NULL AND distance IS NOT NULL
GROUP BY name HAVING count(DISTINCT distance) > 1"""

EXTERNAL_TABLES_SQL = f"""WITH {_STARS}, edges AS ({READ_EDGES_LENIENT_SQL})
SELECT 'patent_citations' AS table_name, 'citing' AS column_name, count(*) AS row_count, count(*) - count(citing) AS null_count FROM edges
UNION ALL SELECT 'patent_citations', 'cited', count(*), count(*) - count(cited) FROM edges
UNION ALL SELECT 'tmp_stars_data', 'name', count(*), count(*) - count(name) FROM stars
UNION ALL SELECT 'tmp_stars_data', 'distance', count(*), count(*) - count(distance) FROM stars"""

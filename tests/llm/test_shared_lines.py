"""Lines that documents of one source share, against reference SQL."""

from __future__ import annotations

import duckdb
import pytest

from plover.llm import line_quality
from plover.llm.queries import lines_shared_by_source
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, tables):
    folder = f"{data_root()}/{tables}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert_same_rows(lines_shared_by_source(spark, folder), con, line_quality.SHARED_LINES_SQL)


def test_odd_rows_and_limits(spark, odd_docs, no_docs):
    rows = [(1, "menu\r\nmenu\rown\n \t\f", "a"), (2, "menu\nMenu", "a"), (3, None, "a"), (4, "menu", "b"), (None, "Menu", "a"), (5, "\v", None), (6, "\v\n", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    want = {("a", "menu", 2, 3, 3), (None, "\v", 2, 2, 2)}
    assert {tuple(r) for r in line_quality.shared_lines(docs).collect()} == want
    assert line_quality.shared_lines(docs, min_documents=3).collect() == []
    assert line_quality.shared_lines(no_docs).collect() == []
    assert line_quality.shared_lines(odd_docs).collect() == []

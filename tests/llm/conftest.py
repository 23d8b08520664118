"""Document tables that every operator must cope with."""

from __future__ import annotations

import pytest

from tests.llm.samples import DOCS, prose


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, repeated and long rows, with columns that operators use inside."""
    rows = [(1, "x " * 30, "en"), (2, "", "en"), (3, None, None), (None, "no id", "en"), (4, "ça va\n\n!", None), (4, "ça va\n\n!", None)]
    rows += [(5, prose(1, 30000), "en"), (6, " \n\t ", "de"), (7, "12 34", "de")]
    return spark.createDataFrame([(*r, "h", 1, 2, 3) for r in rows], DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)

"""Each stage of the corpus pipeline on documents that it must drop, change or keep.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as stages

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int, extra int"
SYLLABLES = {"aa": ["ka", "lo", "mi", "ra", "ne"], "bb": ["sch", "ung", "ver", "ach", "est"], "cc": ["qui", "eau", "oix", "ette", "gne"]}


def words(lang: str, seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good documents in two languages, bad ones, and odd rows."""
    path = str(tmp_path_factory.mktemp("corpus"))
    good = [(i, words("aa" if i % 2 else "bb", i, 120), "aa" if i % 2 else "bb") for i in range(80)]
    bad = [(100 + i, "$$ # BUY 99 !!! " * (3 + i % 9), "aa") for i in range(80)]
    odd = [(300, None, None), (301, "", None), (302, words("cc", 1, 300), None), (303, good[3][1], None), (304, words("aa", 999, 20000), None)]
    docs = spark.createDataFrame([(*r, "s", len(r[1] or ""), 7) for r in good + bad + odd], DOCUMENTS)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 100), 0) for r in good + bad], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df) -> set[int]:
    return {r.doc_id for r in df.collect()}


def test_quality_stage(spark, folder, docs):
    kept = stages.good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert len(ids(kept) & set(range(80))) >= 78 and not ids(kept) & {*range(100, 180), 300, 301}


@pytest.mark.parametrize("learned", [["aa"], ["aa", "bb"]])
def test_language_stage_drops_what_it_has_not_learned(spark, folder, docs, learned):
    given = docs.filter("doc_id < 100 or doc_id >= 300")
    known = given.withColumn("lang", given.lang.isin(learned).cast("string")).drop("lang").join(
        given.filter(given.lang.isin(learned)).select("doc_id", "lang"), "doc_id", "left"
    )
    kept = ids(stages.known_language(spark, known.select(docs.columns), folder))
    assert kept >= {i for i in range(80) if ("aa" if i % 2 else "bb") in learned} | {303, 304}
    assert not kept & {300, 301, 302}


def test_passage_stage(spark, folder, docs):
    cleaned = {r.doc_id: r for r in stages.unique_passages(spark, docs, folder).collect()}
    assert len(cleaned) == docs.count() and cleaned[303].text == "" and cleaned[303].n_chars == 0
    assert cleaned[300].text is None and cleaned[301].text == "" and cleaned[3].text and cleaned[304].n_chars > 10**5


def test_duplicates_stage(spark, folder, docs):
    kept = ids(stages.unique_documents(spark, docs, folder))
    assert kept >= {*range(80), 300, 302, 304} and not kept & {301, 303}


def test_packing_stage(spark, folder, docs):
    assert ids(stages.packed(spark, docs, folder)) == ids(docs)


def test_stages_take_an_empty_table(spark, folder, docs):
    for _, stage in stages.STAGES:
        assert stage(spark, docs.limit(0), folder).collect() == []

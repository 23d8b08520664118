"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  All but the
last return the columns of ``documents``.  :func:`run` writes every stage's
result to the session's shared folder and gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm import line_dedup, simhash
from plover.llm.language import UNDETERMINED, fit_language_model, language_of
from plover.llm.quality_classifier import fit_quality_model, quality_of
from plover.llm.queries import GOOD, pack_documents, table
from plover.session import run_dir

# A text is taken for none of the learned languages below this probability.
LEAST_LANGUAGE_SCORE = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score below the quality threshold.  Null texts are
    scored as empty ones."""
    model = fit_quality_model(docs, table(spark, folder, "labels"))
    return docs.filter(quality_of("text", model) >= GOOD)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, null texts too, and those in none of the
    learned languages.  Without any labelled document nothing can be told, and all
    stay."""
    model = fit_language_model(docs, with_others=True)
    if model is None:
        return docs
    found = language_of("text", model)
    return docs.filter((found["lang"] != UNDETERMINED) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def unique_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take repeated passages out of the texts; ``n_chars`` follows the text.  A
    text of nothing else becomes empty; null and empty texts stay."""
    cleaned = line_dedup.remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        length = F.when(F.col("removed_chunks") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group.  Null and empty texts are
    one group."""
    return simhash.keep_first(docs, shingle=3, max_bits=2)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences; null and empty ones take a
    single token, the end mark."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("line dedup", unique_passages),
    ("SimHash near-dedup", unique_documents),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = table(spark, folder, "documents")
    work = run_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs

"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, folder)``, where ``folder`` holds ``documents``,
``labels`` and ``embeddings`` as ``<name>.parquet``, and returns a DataFrame.
Tokenizer files are looked up in ``tokenizers``, by default the folder that the
environment variable ``TOKENIZER_DIR`` names; only the driver reads them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm import byte_bpe, chat, licenses, line_dedup, line_quality, neighbours, packing, simhash
from plover.llm.divergence import source_divergence
from plover.llm.fill_in_middle import fill_in_middle
from plover.llm.language import fit_language_model, language_of
from plover.llm.personal_data import KINDS, fit_tagger, labelled_by_patterns, personal_data_in
from plover.llm.quality_classifier import fit_quality_model, quality_of

SEQUENCE_TOKENS = 4096
END_ID = 1
GOOD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> bytes:
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def held_out(key: str = "doc_id") -> Column:
    """A quarter of all documents, on which no model is trained."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document goes when the corpus is packed into
    training sequences."""
    return pack_documents(table(spark, folder, "documents"), tokenizers)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    file = tokenizer_file("word_bpe_49k.json", tokenizers).decode()
    pieces = packing.token_pieces(docs, file, end_id=END_ID, capacity=SEQUENCE_TOKENS, with_ids=False)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    return docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), language_of("text", model).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licence notices in its text."""
    docs = table(spark, folder, "documents").select("doc_id", licenses.licenses_in("text").alias("notices"))
    return docs.select("doc_id", F.size("notices").alias("n_notices"), "notices")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) and read
    them back from the result: turns and the text to learn, as digests."""
    made = chat.format_conversations(turns.select("conv_id", "turn", "role", chat.text_part("text").alias("parts")))
    read = made.select("conv_id", "formatted", chat.read_turns("formatted").alias("turns"), chat.learned_text("formatted", "spans").alias("learned"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def byte_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = byte_bpe.encode(docs, ranks)
    both = byte_bpe.decode(encoded, ranks)
    return both.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based quality of every document, boilerplate of its source included."""
    return line_quality.check_documents(table(spark, folder, "documents"))


def lines_shared_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that documents of one source share, to review what the quality rules remove."""
    return line_quality.shared_lines(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learned from three quarters of the labels."""
    docs = table(spark, folder, "documents")
    model = fit_quality_model(docs.filter(~held_out()), table(spark, folder, "labels"))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), quality_of("text", model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= GOOD, 1).otherwise(0))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_passages(docs)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def source_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources of a language write differently, and by which terms."""
    return source_divergence(table(spark, folder, "documents"))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for learning to fill in its middle, with
    digests of the new text and of the old one restored from it."""
    return fill_in_middle(table(spark, folder, "documents"), texts=False)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data: how much of each kind the patterns
    find, a digest of it, and all spans with those that the network adds."""
    docs = table(spark, folder, "documents")
    tagger = fit_tagger(docs.select("text", labelled_by_patterns("text").alias("spans")))
    found = docs.select("doc_id", personal_data_in("text", tagger).alias("found"))
    base = F.filter("found", lambda s: ~s["added"])

    def written(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(written(base), 256).alias("base_sha256"), written("found").alias("spans"))

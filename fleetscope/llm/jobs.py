"""The text operators applied to the stored tables, with production settings.

Every job takes a session and the folder that holds the tables as Parquet, and
returns its full result as a DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.alignment import align_tokens
from fleetscope.llm.exact_dedup import exact_duplicates
from fleetscope.llm.language import identify_languages, train_languages
from fleetscope.llm.lattice import near_embeddings
from fleetscope.llm.license_scan import NAMES, find_licenses
from fleetscope.llm.minhash import near_duplicates
from fleetscope.llm.mixing import mix_sources
from fleetscope.llm.packing import pack_documents
from fleetscope.llm.personal_data import find_personal_data
from fleetscope.llm.quality import fit_quality_rules
from fleetscope.llm.secret_scan import find_secrets
from fleetscope.llm.spans import written
from fleetscope.llm.token_counts import count_tokens


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row is kept from training, by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def _span_report(found: DataFrame, base: Sequence[str], *more: str) -> DataFrame:
    """Counts and a digest of the ``base`` kinds of spans, next to all spans."""
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(written([F.col(kind) for kind in base]), 256).alias("base_sha256"), "spans", *more)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents: counts by kind, a digest and every position."""
    return _span_report(find_secrets(table(spark, folder, "documents")),
                        ["assign", "access", "hex"])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts by kind, a digest, every position and its score."""
    return _span_report(find_personal_data(table(spark, folder, "documents")),
                        ["email", "ip", "card", "phone"], "scores")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and which one of it to keep."""
    return near_duplicates(table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the group of every embedding among those with its label."""
    return near_embeddings(table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out("doc_id", 4, 2))
    found = identify_languages(docs, train_languages(docs.where("NOT held_out")))
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated so that small sources gain weight, in a shuffled order."""
    return mix_sources(table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of those with an equal text."""
    return exact_duplicates(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of bytes and tokens of every document."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels."""
    docs = table(spark, folder, "documents")
    rules = fit_quality_rules(
        docs, table(spark, folder, "labels").where(~held_out("doc_id", 3, 1)))
    return rules.score(docs).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named or quoted in all documents, and where they are named."""
    found = find_licenses(table(spark, folder, "documents"))
    names = F.filter("places", lambda p: p["template"].isin([t.text for t in NAMES]))
    return found.withColumn("names", names).select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("names.label")), ",").alias("base_labels"),
        "labels", "score")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return align_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                        tokenizer_file("piece_bpe_32k.model"))[0]

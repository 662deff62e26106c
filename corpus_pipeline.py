"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of the stored tables. Its result is written and read again as the
next stage's documents. All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.exact_dedup import exact_duplicates
from fleetscope.llm.jobs import table, tokenizer_file
from fleetscope.llm.minhash import near_duplicates
from fleetscope.llm.mixing import mix_sources
from fleetscope.llm.packing import pack_documents
from fleetscope.llm.quality import fit_quality_rules
from fleetscope.llm.text import free_prefix, keep_listed
from fleetscope.session import saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that are more likely good than bad."""
    rules = fit_quality_rules(docs, table(spark, folder, "labels"))
    score = f"{free_prefix(docs)}score"
    return rules.score(docs, into=score).where(F.col(score) >= 0.5).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of those with an equal text."""
    return keep_listed(docs, exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates."""
    return keep_listed(docs, near_duplicates(docs).where("kept"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents so that small sources gain weight, in a shuffled order."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every piece of every document in a training sequence."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the stored documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

"""Documents made ready for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps.  Between
two stages the documents are written as Parquet and read again, so a lost
executor costs part of one stage at most.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import bpe, exact_dedup, language_id, mixing, near_duplicates
from fleetlens.llm.common import stored, table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the network knows; it learns from their own
    labels.  Without any usable label, all documents that have a letter."""
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(docs.text.rlike(r"\p{L}"))
    found = language_id.predict(docs, model, keep=True)
    return found.where(found.lang_pred != language_id.UNKNOWN).select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights; documents repeat or go by chance."""
    return mixing.mix(docs, copy_col=None)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids): the token ids of each document."""
    return bpe.encode(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("mix", mixed),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs

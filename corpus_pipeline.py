"""Prepares a corpus for training: from raw documents to mixed and encoded ones.

``STAGES`` lists the steps in order. Each takes the documents that the step before kept,
and the folder with the other tables; ``run`` stores what each leaves and reads it again,
so a lost executor never reaches back further than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneweave.llm import contamination, mixing, near_duplicates, quality_rules
from zoneweave.llm.queries import token_archive_of
from zoneweave.session import materialize, run_dir
from zoneweave.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality_rules.keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without benchmark passages of weight."""
    return contamination.without_contaminated(docs, read_table(spark, tables, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mix_sources(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each document's token ids lie in the corpus's token files."""
    return token_archive_of(spark, docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark contamination", uncontaminated_documents),
    ("source mix", mixed_documents),
    ("token files", encoded_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns what the last one does."""
    docs, folder = read_table(spark, tables, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, tables), f"{folder}/{number}")
    return docs

"""Prepare a document table for training: a chain of stages, each stored before the next one reads it.

Every stage takes (spark, docs, root) and returns a DataFrame. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import contamination, mixing, similar, token_files, toxicity
from quarry.llm.components import stored
from quarry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are rather toxic than not."""
    return toxicity.without_toxic(docs, read_table(spark, root, "labels"))


def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return similar.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark text."""
    return contamination.without_benchmark(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents, some of them repeatedly, until each source has its share of words."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token files and return where each document starts in them, with its checksum."""
    return token_files.encoded_and_checked(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_similar),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

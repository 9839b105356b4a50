"""From raw documents to a training corpus: filter, deduplicate, decontaminate, mix and shard.

Every stage takes (spark, docs, root) and returns a DataFrame, which is stored
before the next one reads it. ``root`` is the folder that holds the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.llm.decontamination import drop_contaminated
from paceline.llm.mixing import mix_documents
from paceline.llm.near_duplicates import drop_near_duplicates
from paceline.llm.quality import fit_quality, keep_good
from paceline.llm.sharding import shard_documents
from paceline.llm.tables import read, stored

SHARDS = 40


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier, fitted to the labelled ones, finds bad."""
    return keep_good(docs, fit_quality(docs, read(spark, root, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold too much benchmark text."""
    return drop_contaminated(docs, read(spark, root, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until every source has its target size, and shuffle them."""
    return mix_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard of each document."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``root``; returns the sharded corpus."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs

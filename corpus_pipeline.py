"""Turns a corpus of documents into packed training data, stage by stage.

Each stage takes the documents that the one before kept. It is a function of
(spark, docs, data_dir), and its result is stored before the next one starts, so
a lost executor never sends the work back to the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import decontamination, jaccard_join, mixing, packing, quality_model
from reelrank.llm.staging import read_table, stored

LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the labels table, does not reject."""
    model = quality_model.fitted(docs, read_table(spark, data_dir, "labels"))
    scored = quality_model.scored(docs, model, "_score")
    return scored.where(F.col("_score") >= LEAST_QUALITY).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.one_per_group(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.decontaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources brought to their target weights by leaving out or repeating documents."""
    return mixing.resampled(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids packed into matrices, one row each."""
    return packing.packed(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("source mixing", mixed_documents),
    ("token packing", packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of a data folder; returns the packed matrices."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)

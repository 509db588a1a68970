"""The corpus pipeline: from raw documents to mixed, segmented training text.

Every stage takes ``(spark, docs, data_dir)``, works on all rows its
predecessor kept and returns what stays. ``run`` stores each stage's result as
Parquet under the shared checkpoint folder and reads it back for the next, so a
lost executor costs one stage's partitions and not the whole run. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickforge.llm import exact_copies, host_quality, mixture, near_copies, pieces
from clickforge.llm.corpus import documents, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that are not rejected as a whole."""
    return host_quality.good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per distinct text."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per group of near copies."""
    return near_copies.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixture.mixed_documents(docs)


def segment(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed documents with their best segmentation into vocabulary pieces."""
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    return pieces.segmented(docs, vocabulary)


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixture", mix_sources),
    ("piece segmentation", segment),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

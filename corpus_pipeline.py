"""Prepare a corpus for training: the stages in order, each written as Parquet and read again for the next.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it
kept. All but the last return the columns of ``documents``; the last returns the
encoded corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm.exact_copies import drop_exact_copies
from basketry.llm.near_copies import drop_near_copies
from basketry.llm.quality_model import keep_good_documents
from basketry.llm.source_mixing import resample_documents
from basketry.llm.token_ids import encode_and_decode
from basketry.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out what the quality classifier, trained on ``labels``, rejects."""
    return keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def different_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by four fifths or more."""
    return drop_near_copies(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once; those of small sources up to twice."""
    return resample_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and decoded bytes."""
    return encode_and_decode(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", different_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("source mixing", mixed_documents),
    ("byte BPE", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

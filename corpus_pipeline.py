"""Prepare a document corpus for training: filter, deduplicate, decontaminate, redact, pack.

Each stage takes the documents its predecessor kept. Its result is written as Parquet and
read back as the next stage's input, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontaminate, packing, pii, quality, simhash
from tidemark.llm.common import stored, table
from tidemark.llm.tokens import default_tokenizer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality, as learned from the labels."""
    return quality.keep_good(docs, table(spark, sf_dir, "labels"), threshold=0.7)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs, shingle=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any 10-word window of a benchmark item."""
    return decontaminate.keep_clean(docs, table(spark, sf_dir, "benchmark"), length=10)


def redact_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their personal identifiers replaced."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in training sequences of 2048 tokens."""
    return packing.pack(docs, default_tokenizer(), capacity=2048, end_id=0)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("personal data", redact_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

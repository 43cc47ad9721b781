"""From raw documents to packed training sequences.

Five stages, each over all that the one before has kept: documents in no language
go, one of each group of near copies stays, documents with benchmark passages go,
personal data is replaced by labels, and the rest is packed into token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from telcolens.llm import contamination, language, near_copies, packing, personal_data
from telcolens.llm.tables import read_table, saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.keep_identified(docs)


def one_of_each_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_copies.drop_near_copies(docs)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return personal_data.redact_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", known_language),
    ("near_copies", one_of_each_copy),
    ("decontamination", no_benchmark_passages),
    ("personal_data", no_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each result is written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs

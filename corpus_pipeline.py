"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. Stages are
written as Parquet and read again, so a lost executor costs no more than the stage
that was running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forgeline.llm.exact_dedup import drop_copies
from forgeline.llm.language_id import drop_unidentified, fit_on_documents
from forgeline.llm.minhash import drop_near_duplicates
from forgeline.llm.mixing import mixed_documents
from forgeline.llm.packing import RANKS_FILE, pack_documents
from forgeline.llm.tables import read_table
from forgeline.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language."""
    return drop_unidentified(docs, fit_on_documents(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or sample documents so that each source reaches its share, with good documents likelier to be sampled."""
    return mixed_documents(docs, read_table(spark, data_dir, "labels"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", remove_copies),
    ("near deduplication", remove_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

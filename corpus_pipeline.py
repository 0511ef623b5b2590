"""From raw documents to packed training sequences, stage by stage.

``run(spark, tables)`` applies the stages to the ``documents`` table. Each
stage gets all that the one before it kept, and is written as Parquet under the
cluster's checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankwatch.llm import exact_dedup, mixing, packing, queries, simhash, toxicity
from bankwatch.session import fresh_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir, docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly the same shingles."""
    return simhash.drop_near_copies(docs, words_per_shingle=3, distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight allows, at most twice."""
    return mixing.mixed_documents(docs, queries.SOURCE_WEIGHTS, share=1.5, passes=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_path(), queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

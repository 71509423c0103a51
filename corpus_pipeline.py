"""Prepare a text corpus for training: from raw documents to packed token sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes what a
stage returns as Parquet in the shared work folder and reads it back for the next,
so a lost executor or a failed stage never repeats the stages before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from casefeed.llm import decontamination, packing, quality_rules, secrets, similar_sets
from casefeed.session import work_folder


def reject_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return similar_sets.one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences; the tokenizer lies in the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.place_pieces(packing.token_pieces(docs, tokenizer))


STAGES = [
    ("quality rules", reject_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("secrets", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; returns where each document's tokens lie."""
    work = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

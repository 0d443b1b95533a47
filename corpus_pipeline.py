"""From raw documents to token ids: the training-data pipeline.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns their tokens. Between
stages the documents are stored as Parquet, so a lost executor or a restart
costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formdigest.llm import exact_copies, mixing, near_copies, quality
from formdigest.llm.byte_pairs import BytePairs
from formdigest.llm.words import count_words
from formdigest.session import fresh_location


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_copies.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.mixed_documents(docs, size=count_words(F.col("text")), key=F.col("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids and byte offsets of every document of the mix."""
    coder = BytePairs(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = coder.encode(docs.select("doc_id", "source", "text"))
    return tokens.select("doc.doc_id", "doc.source", F.size("ids").alias("n_tokens"), "ids", "offsets")


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("byte pairs", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    place = fresh_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs

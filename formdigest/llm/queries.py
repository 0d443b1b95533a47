"""The corpus operators as named jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formdigest.llm import (
    exact_copies, licences, lm_scoring, mixing, near_copies, page_extraction, private_data, quality, quality_scores, sharding, token_alignment,
)
from formdigest.llm.byte_pairs import BytePairs
from formdigest.llm.words import count_words


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its measures and whether the quality rules keep it."""
    rated = quality.rate(_table(spark, tables_dir, "documents"))
    failed = F.arrays_overlap("broken_rules", F.lit(list(quality.BASE_RULES)))
    return rated.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "kept", "broken_rules",
    )


def _listed(spans) -> Column:
    """Spans as comma-joined kind:start:end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts and positions of personal data."""
    base = [kind.name for kind in private_data.BASE_KINDS]
    found = private_data.scan(_table(spark, tables_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    listed = _listed(F.filter("spans", lambda s: s["kind"].isin(base)))
    return found.select("doc.doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), _listed("spans").alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that the weighted mix takes from it."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("words"))
    mixed = mixing.mix(documents, size=F.col("words"), key=F.col("doc_id"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard out of 24, its slot there, and its shard out of 25."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.assign(documents, key=F.col("doc_id"), shards=24)
    return placed.select("doc.*", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the text decoded from them."""
    coder = BytePairs(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    encoded = coder.encode(_table(spark, tables_dir, "documents").select("doc_id", "text"), decoded=True)
    return encoded.select(
        "doc.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stands for its exact copies."""
    decided = exact_copies.decide(_table(spark, tables_dir, "documents"))
    return decided.select("doc_id", "keep_id", F.col("group_size").cast("long").alias("group_size"), "kept", "text_sha256")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class that it shares with its near duplicates."""
    found = near_copies.classes(_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's cross-entropy difference to the documents labelled good and harmless."""
    good = _table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0")
    return lm_scoring.score(_table(spark, tables_dir, "documents"), good)


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    text = page_extraction.extractor(spark)
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def licence_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence statement in the documents, with its licence family."""
    documents = _table(spark, tables_dir, "documents")
    return licences.scan(documents, licences.train(spark, documents))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token groups under two public vocabularies, and how well its linked tokens correspond."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align(_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    weighed = token_alignment.weigh(aligned.withColumn("groups_sha256", digest))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def quality_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's trained quality score; a third of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_scores.score(_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")

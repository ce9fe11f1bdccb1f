"""Ready-to-run corpus jobs over a table folder with ``documents``, ``labels``
and ``benchmark``, each with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import fresh_path, read_table
from . import (
    alignment, decontamination, importance, language_id, line_dedup, mixing, passages, quality_factors, quality_trees,
    sharding, simhash, tokens,
)

#: Label classes as mixing domains, and the share of tokens that each is to have.
DOMAIN_WEIGHTS = {"good": 0.96, "low": 0.03, "toxic": 0.01}
END_ID = 2
SHARDS = 40


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Automata fitted on labelled documents outside the held-out fifth."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    return language_id.train(docs.where(fold != 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    found = language_id.identify(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def domain_labels(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)``: toxic, low (quality) or good; unlabelled rows are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def domain_model(spark: SparkSession, folder: str) -> mixing.DomainModel:
    return mixing.train(read_table(spark, folder, "documents"), domain_labels(read_table(spark, folder, "labels")),
                        list(DOMAIN_WEIGHTS))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is to appear so that domain weights are met."""
    return mixing.document_rates(read_table(spark, folder, "documents"), domain_model(spark, folder),
                                 DOMAIN_WEIGHTS, keep="good")


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def tokenizer_definition() -> str:
    """The byte-level BPE definition."""
    return tokenizer_file("byte_bpe_50k.json").decode()


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Token folder of all documents, described as read back."""
    return tokens.token_digests(read_table(spark, folder, "documents"), tokenizer_definition(), END_ID)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by the factorisation machine, fitted outside the held-out third."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    machine = quality_factors.train(docs, labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1))
    return docs.select("doc_id", quality_factors.quality(machine).alias("score")).select(
        "doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents")
    return quality_trees.judge(docs, quality_trees.train(docs, read_table(spark, folder, "labels")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that repeat an earlier line, exactly or nearly."""
    return line_dedup.repeated_lines(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document already has."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every document for a corpus that reads like the benchmark, and the tenth that is drawn."""
    return importance.importance(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into shards of equal weight and describe what the
    files hold, with the shard that each document would have if there were one more."""
    docs, path = read_table(spark, folder, "documents"), fresh_path(spark, "shards")
    sharding.write_shards(docs, path, [1] * SHARDS)
    text = F.coalesce("text", F.lit(""))
    return sharding.read_shards(spark, path, docs.schema).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(sharding.record_key("doc_id", "text"), [1] * (SHARDS + 1)).alias("grown_shard"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return alignment.align_documents(read_table(spark, folder, "documents"), tokenizer_definition(),
                                     tokenizer_file("piece_bpe_32k.model"))

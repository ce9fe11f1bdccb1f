"""From raw documents to token ids: language identification, near-duplicate
removal, benchmark decontamination, mixing to target weights, tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwright.llm import decontamination, jobs, language_id, mixing, simhash, tokens
from rankwright.llm.common import store
from rankwright.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language (no text or no letter) and set ``lang`` of the rest."""
    found = language_id.identify(docs, jobs.language_model(docs), into=("__lang", "__score"))
    return found.where(F.col("__lang") != language_id.UNKNOWN).withColumn("lang", F.col("__lang")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.
    Rows without id are dropped; rows that repeat an id stay once."""
    return simhash.keep_first(docs)


def drop_leaked_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that domain weights are met; the good
    domain keeps its size."""
    labels = jobs.domain_labels(read_table(spark, folder, "labels"))
    model = mixing.train(docs, labels, list(jobs.DOMAIN_WEIGHTS))
    return mixing.mix(docs, model, jobs.DOMAIN_WEIGHTS, keep="good")


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token folder and return what it holds per document."""
    return tokens.token_digests(docs, jobs.tokenizer_definition(), jobs.END_ID)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_leaked_benchmark),
    ("mixing to target weights", mix_to_weights),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

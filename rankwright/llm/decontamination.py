"""Benchmark decontamination by size-partitioned MinHash containment search.

A short test item inside a long document has a tiny Jaccard similarity with
it, so plain MinHash banding would miss it. Two steps make the sets
comparable without losing a match: of a document only those shingles count
that occur in some test item, which leaves every containment as it is; and
documents and items are partitioned by the size of their sets, each pair of
partitions using as many hash functions as its least possible similarity asks
for. Candidates are then verified by exact containment. All of it is DataFrame
code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import shuffled, store

#: Natural logarithm of the chance that the search misses a true match.
LOG_MISS = -14.0


def shingle_hashes(text: str, words: int) -> tuple[Column, Column]:
    """Two projections, to be applied in turn: the hashed words of a text as
    ``word``, then the hashes of its word shingles.

    Words are runs of letters and digits in lower case. A text with fewer
    than ``words`` words is one shingle; one without any has none.
    """
    parts = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    count = F.greatest(F.size("word") - words + 1, F.least(F.size("word"), F.lit(1)))
    hashed = F.when(count > 0, F.transform(
        F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice("word", i, words))))
    return F.transform(parts, lambda w: F.xxhash64(w)), hashed


def shingles(rows: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``(key, shingle)`` for every shingle of every whole text, repeats included."""
    word, hashed = shingle_hashes("text", words)
    return (
        rows.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .select("key", word.alias("word")).select("key", F.explode(hashed).alias("shingle"))
    )


def hash_functions(item_class: Column, doc_class: Column, containment: float) -> Column:
    """How many hash functions a pair of size partitions needs.

    Partition ``n`` holds sets of 2**n to 2**(n + 1) - 1 shingles. The least
    similarity of a match is that of the smallest item in the largest document.
    """
    q, u = F.pow(F.lit(2.0), item_class), F.pow(F.lit(2.0), doc_class + 1) - 1
    least = F.least(containment * q / (u + q * (1 - containment)), F.lit(0.999))
    return F.ceil(LOG_MISS / F.log(1 - least)).cast("int")


def size_class(shingle_set: str) -> Column:
    return F.floor(F.log2(F.size(shingle_set))).cast("int")


def minima(functions: Column) -> Column:
    """The least hash of the row's ``shingles`` by each of so many functions."""
    return F.transform(F.sequence(F.lit(1), functions),
                       lambda i: F.array_min(F.transform("shingles", lambda s: F.xxhash64(s, i))))


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = 0.8, words: int = 5,
               key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """One row per document and test item whose shingles the document contains
    to at least ``containment``: document key, item key, ``containment``.

    Rows that share a key count as one document (or item). Rows with a null
    key or text, or without words, match nothing. An item of fewer than
    ``words`` words is found only as a document of its own, since it has no
    full shingle.
    """
    item_sets = store(
        shingles(items.where(F.col(item_key).isNotNull()), item_key, text, words)
        .groupBy(F.col("key").alias("item")).agg(F.collect_set("shingle").alias("shingles"))
        .withColumn("item_class", size_class("shingles")), "test-items")
    known = item_sets.select(F.explode("shingles").alias("shingle")).distinct()
    doc_sets = store(
        shingles(docs.where(F.col(key).isNotNull()), key, text, words)
        .join(known, "shingle", "left_semi")
        .groupBy(F.col("key").alias("doc")).agg(F.collect_set("shingle").alias("shingles"))
        .withColumn("doc_class", size_class("shingles")), "shared-shingles")

    # Partitions that can match at all: the document has at least the items' required share.
    # There are few of them, however many rows there are, so they are what travels to the sets.
    pairs = (
        item_sets.select("item_class").distinct()
        .join(doc_sets.select("doc_class").distinct(),
              F.pow(F.lit(2.0), F.col("doc_class") + 1) > containment * F.pow(F.lit(2.0), F.col("item_class")))
        .withColumn("functions", hash_functions(F.col("item_class"), F.col("doc_class"), containment))
    )
    doc_side = doc_sets.join(F.broadcast(pairs.groupBy("doc_class").agg(F.max("functions").alias("functions"))), "doc_class")
    item_side = item_sets.join(F.broadcast(pairs), "item_class")
    doc_hashes = doc_side.select("doc", "doc_class", F.posexplode(minima(F.col("functions"))).alias("nth", "least"))
    item_hashes = item_side.select("item", "doc_class", F.posexplode(minima(F.col("functions"))).alias("nth", "least"))
    candidates = doc_hashes.join(shuffled(item_hashes), ["doc_class", "nth", "least"]).select("doc", "item").distinct()

    common = F.size(F.array_intersect("shingles", "item_shingles")) / F.size("item_shingles")
    return (
        candidates.join(shuffled(doc_sets.select("doc", "shingles")), "doc")
        .join(item_sets.select("item", F.col("shingles").alias("item_shingles")), "item")
        .select(F.col("doc").alias(key), F.col("item").alias(item_key), common.alias("containment"))
        .where(F.col("containment") >= containment)
    )

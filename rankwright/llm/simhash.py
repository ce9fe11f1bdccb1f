"""Near-duplicate detection by SimHash with multi-index hashing.

A document's fingerprint has a bit for each bit position that is set in over
half of its word-shingle hashes. Two fingerprints with at most ``distance``
differing bits are linked. Cut into two halves, such a pair differs by at most
``distance // 2`` bits in one of them, so each fingerprint looks up a small
Hamming ball around each of its halves in the table of all halves, and only
the matches found there are compared in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import shuffled, store
from .components import connected_components

SEED = 42
HALF = 0xFFFFFFFF


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit fingerprint of a text: shingles of ``shingle`` words, repeats
    counted; a shorter text is one shingle, a text without words gives 0.
    Only A-Z are lower-cased, and only ASCII white space parts words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends, strict=False)], dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(into, found(F.col(text)))


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ by 1 to ``distance`` bits.

    ``prints`` has one column ``fingerprint`` without repeats. ``distance`` is
    0 to 3, so that one half of a pair differs by at most one bit. Of two
    halves that differ by a bit, the one that has it set looks for the other,
    which spares half of the look-ups.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3")
    fp = F.col("fingerprint")
    halves = F.array(fp.bitwiseAND(F.lit(HALF)), F.shiftrightunsigned(fp, 32))
    cut = prints.select("fingerprint", F.posexplode(halves).alias("side", "half"))
    key = F.shiftleft(F.col("side").cast("long"), 32).bitwiseOR(F.col("part")).alias("key")
    table = cut.withColumn("part", F.col("half")).select(F.col("fingerprint").alias("b"), key)
    ball = F.expr("""filter(transform(sequence(-1, 31), i -> if(i < 0, half, half ^ shiftleft(1L, i))),
                            x -> x <= half)""")
    lookups = cut.withColumn("part", F.explode(ball)).select(
        F.col("fingerprint").alias("a"), (F.col("part") == F.col("half")).alias("same"), key)
    return (
        lookups.join(shuffled(table), "key")
        .where((F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
               & (F.col("a") != F.col("b")) & (~F.col("same") | (F.col("a") < F.col("b"))))
        .select("a", "b")
    )


def keep_first(docs: DataFrame, shingle: int = 3, distance: int = 3,
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose key names their near-duplicate group.

    Rows without key are dropped. Of rows that share a key one stays, so a
    group never leaves two.
    """
    groups = near_duplicates(docs, shingle, distance, key, text)
    names = store(
        groups.groupBy(F.col(key).alias("__key"))
        .agg(F.count("*").alias("count"), F.max(F.col(key) == F.col("component_id")).alias("names")).where("names"),
        "group-names")
    names = shuffled(names)
    once = docs.join(names.where("count = 1"), F.col(key) == F.col("__key"), "left_semi")
    repeated = docs.join(names.where("count > 1"), F.col(key) == F.col("__key"), "left_semi")
    return once.unionByName(repeated.dropDuplicates([key]))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, fingerprint and ``component_id``, the
    smallest key that can be reached over links of near-equal fingerprints.

    Equal texts share a fingerprint, so only distinct fingerprints are linked,
    however many copies a text has. Rows without text, with an empty one or
    with white space only have fingerprint 0 and are linked like any other.
    A null key stays null and never names a component, unless it has no other
    member.
    """
    prints = store(
        with_fingerprint(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), shingle)
        .select("key", "fingerprint"), "fingerprints")
    least = prints.groupBy("fingerprint").agg(F.min("key").alias("least"))
    component = connected_components(near_links(least.select("fingerprint"), distance))
    named = least.join(shuffled(component), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    named = store(named, "fingerprint-groups")
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    group = named.join(shuffled(smallest), "component").select("fingerprint", "component_id")
    return prints.join(shuffled(group), "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")

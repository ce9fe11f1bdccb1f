"""Importance resampling: draw the documents that look most like a target.

Every run of words is a feature and falls into a hash bucket. A bucket gains
by how much more frequent it is in the target texts than in the documents; a
document weighs the mean gain of its features. Adding random noise to the
weights and taking the highest sums draws without replacement, in proportion
to the weights' exponentials.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import with_position
from .common import groups, store

#: Bytes as word characters (A-Z in lower case) or, for any other ASCII character, as a space.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Features longer than this are too rare to be worth a matrix and are hashed one by one.
LONG = 256


def crc_steps() -> np.ndarray:
    """What CRC-32 makes of each value of its lowest byte."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    return step


STEPS = crc_steps()


def checksums(features: list[bytes]) -> np.ndarray:
    """CRC-32 of every feature.

    Features of one length form a matrix with a row for each; all their
    checksums advance together, column by column, and go back to their places.
    """
    length = np.fromiter(map(len, features), dtype=np.int64, count=len(features))
    order = np.argsort(length, kind="stable")
    out = np.zeros(len(features), dtype=np.uint32)
    sizes, first = np.unique(length[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, first[1:]), strict=False):
        same = [features[i] for i in rows.tolist()]
        if size > LONG:
            out[rows] = [zlib.crc32(f) for f in same]
            continue
        columns = np.ascontiguousarray(np.frombuffer(b"".join(same), dtype=np.uint8).reshape(len(same), size).T)
        crc = np.full(len(same), 0xFFFFFFFF, dtype=np.uint32)
        for column in columns:
            crc = STEPS[(crc ^ column) & 0xFF] ^ crc >> np.uint32(8)
        out[rows] = ~crc
    return out


def word_runs(text: bytes, longest: int) -> tuple[int, list[bytes]]:
    """Number of words, and all runs of 1 to ``longest`` of them."""
    words = text.translate(FOLD).split()
    runs = list(words)
    for n in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    return len(words), runs


def hashed_features(rows: DataFrame, key: str, text: str, longest: int, buckets: int) -> DataFrame:
    """``(key, n_words, features)``: the buckets of a text's features as 32-bit integers."""

    @F.pandas_udf("n_words long, features binary")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out: list[tuple[int, bytes]] = []
            for part in groups([len(t or b"") for t in texts]):
                found = [word_runs(t or b"", longest) for t in texts.iloc[part]]
                distinct = list(dict.fromkeys(f for _, runs in found for f in runs))
                bucket = dict(zip(distinct, (checksums(distinct) % np.uint32(buckets)).tolist(), strict=True))
                out += [(n, np.array([bucket[f] for f in runs], dtype="<u4").tobytes()) for n, runs in found]
            yield pd.DataFrame(out, columns=["n_words", "features"])

    return rows.select(F.col(key).alias("key"), hashed(F.col(text).cast("binary")).alias("f")).select("key", "f.*")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the whole table fall into each bucket."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for features in batch["features"]:
                total += np.bincount(np.frombuffer(features, dtype="<u4"), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": seen, "n": total[seen]})

    found = hashed.select("features").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    for r in found.collect():  # ``buckets`` rows at most
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm, in thousandths, of how much more frequent each bucket is in the target."""
    buckets = len(source)
    whole_source, whole_target = float(source.sum() + buckets), float(target.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1) * whole_source / ((s + 1) * whole_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths that only the key and ``seed`` decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def importance(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
               buckets: int = 10_000, seed: int = 2024, key: str = "doc_id", text: str = "text",
               target_text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred with the highest scores are drawn and ranked from 1; ties go to the
    smaller key, and rows that are equal in everything get successive ranks.
    All others have a null rank. A null or empty text has no features and
    weight 0; a null key takes part like any other and loses ties. Words are
    letters and digits; only A-Z are lower-cased, and any other ASCII
    character parts words.
    """
    hashed = store(hashed_features(docs, key, text, longest, buckets), "word-features")
    wanted = bucket_counts(hashed_features(target, target_text, target_text, longest, buckets), buckets)
    gains = bucket_gains(bucket_counts(hashed, buckets), wanted)

    @F.pandas_udf("long")
    def mean_gain(features: pd.Series) -> pd.Series:
        found = (np.frombuffer(f, dtype="<u4") for f in features)
        return pd.Series([int(gains[b].sum()) // len(b) if len(b) else 0 for b in found], dtype="int64")

    weighed = hashed.select("key", "n_words", (F.length("features") / 4).cast("long").alias("n_features"), mean_gain("features").alias("weight"))
    scored = store(weighed.withColumn("score", F.col("weight") + noise(F.col("key"), seed)), "importance")
    enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(enough).count() // 100
    order = [F.col("score").desc(), F.col("key").asc_nulls_last(), "n_features", "weight"]
    ranked = with_position(scored.where(enough), [], order, "rank")
    columns = [F.col("key").alias(key), "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).union(
        scored.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", **options: int | str) -> DataFrame:
    """The rows of ``docs`` whose key :func:`importance` draws; rows that share a drawn key all stay."""
    drawn = importance(docs, target, key=key, **options).where("rank is not null").select(F.col(key).alias("__key")).distinct()
    return docs.join(drawn, F.col(key) == F.col("__key"), "left_semi")

"""Shared steps of the text-corpus operators: stored intermediates, bounded
training samples, and batches for Python stages."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import fresh_path

#: Bytes of text that a Python stage works on at once; a longer text is a group of its own.
GROUP_BYTES = 1 << 20


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a table in the shared work folder and read it back.

    Later steps then share one computation, and a lost executor repeats no
    step above the table.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, to be joined by a shuffle of both sides.

    Spark guesses the size of a table from its compressed files and doesn't
    count what ``explode`` adds. A table with a row or more per document can
    therefore look small enough to be sent whole to the driver and to every
    executor, where it takes many times that size.
    """
    return df.hint("merge")


def remainder(key: str, n: int) -> Column:
    """crc32 of the key's text modulo ``n``: a fixed fold for held-out rows."""
    return F.crc32(F.col(key).cast("string")) % n


def bounded_sample(rows: DataFrame, stratum: str, key: str, slots: int) -> DataFrame:
    """Keys of at most ``slots`` rows of each stratum, spread evenly by hash.

    Every key falls into one slot and each slot keeps the key with the least
    hash, so the choice doesn't depend on row order and needs no sort. Rows
    whose stratum or key is null are left out.
    """
    h = F.xxhash64(F.col(key))
    return (
        rows.where(F.col(stratum).isNotNull() & F.col(key).isNotNull())
        .groupBy(stratum, F.pmod(h, F.lit(slots)).alias("slot"))
        .agg(F.min_by(key, h).alias(key))
        .select(stratum, key)
    )


def groups(sizes: Sequence[int], most: int = GROUP_BYTES) -> Iterator[slice]:
    """Consecutive runs of rows whose sizes add up to ``most`` or little more."""
    start = total = 0
    for i, n in enumerate(sizes):
        total += n
        if total >= most:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(sizes):
        yield slice(start, len(sizes))

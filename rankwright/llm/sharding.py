"""Shards by rendezvous hashing.

Every shard bids for a record with a waiting time drawn from the record's key
and the shard's number, shorter on average the greater the shard's weight; the
shortest wait wins. A new shard only takes records that it wins itself, all
others stay where they are. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Columns that a shard folder adds.
OWN = ("part", "row", "shard")


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that wins ``key``. Shards take part in proportion to
    their weight; one with weight 0 gets nothing."""
    if min(weights, default=0) < 0 or not any(weights):
        raise ValueError("weights must not be negative, and one must be positive")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights) if w])

    def bid(shard: Column) -> Column:
        # 52 bits of the hash as a number between 0 and 1, both excluded.
        share = (F.shiftrightunsigned(F.xxhash64(key, shard["shard"]), 12) + 0.5) / float(1 << 52)
        return F.struct((-F.log(share) / shard["weight"]).alias("wait"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, bid))["shard"]


def record_key(key: str, text: str) -> Column:
    """The key as text; rows without one are spread by their text."""
    return F.coalesce(F.col(key).cast("string"), F.concat(F.lit("\0"), F.col(text)), F.lit(""))


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` to a new folder with a subfolder ``shard=N`` for each shard.

    Within a shard rows are ordered by the checksum of their text, which mixes
    documents well and keeps equal texts side by side, then by key. A shard
    consists of as many files as its size calls for. Columns of ``docs`` named
    ``shard``, ``part`` or ``row`` are left out.
    """
    order = [F.col("shard"), F.crc32(F.coalesce(text, F.lit(""))), F.col(key)]
    (docs.drop(*OWN).withColumn("shard", shard_of(record_key(key, text), weights))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The documents of a shard folder, whose written columns ``schema`` names,
    with ``shard`` and ``slot``, their place in it counted from 0 without gaps."""
    layout = StructType([f for f in schema if f.name not in OWN]).add("part", "integer").add("row", "long").add("shard", "integer")
    docs = spark.read.schema(layout).parquet(path)
    parts = docs.groupBy("shard", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))  # a row for each file
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    starts = parts.select("shard", "part", (before - F.col("first")).alias("shift"))
    return docs.join(starts, ["shard", "part"]).withColumn("slot", F.col("row") + F.col("shift")).drop("part", "row", "shift")

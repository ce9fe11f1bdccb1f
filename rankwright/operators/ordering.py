"""Order-dependent building blocks that stay parallel under skew.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to one
task. When one batch or one URL holds a large share of all rows, that task is
the whole job. The helpers here range-partition on ``(group, order)`` instead,
so a large group is spread over many tasks, and stitch positions together
from small per-partition counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import work_dir


def _parts(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def with_position(df: DataFrame, group_cols: list[str], order_cols: list, name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row within its group, in ``order_cols``
    order. ``group_cols + order_cols`` must order the rows totally (end with a
    unique column), so positions are the same on every recomputation."""
    keys = [F.col(c) if isinstance(c, str) else c for c in [*group_cols, *order_cols]]
    # Partition ids and row ids depend on the physical partitioning, which
    # adaptive execution may coalesce differently for each reader, and on
    # recomputation after a lost executor. The numbered rows are therefore
    # written once to the shared work folder and both readers use that copy.
    work_dir(df.sparkSession)
    s = (
        df.repartitionByRange(_parts(df), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    ).checkpoint()
    stats = s.groupBy("_pid", *group_cols).agg(F.min("_mid").alias("_start"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    stats = stats.select("_pid", *[F.col(c).alias(f"_g_{c}") for c in group_cols], "_start", "_before")
    cond = [s["_pid"] == stats["_pid"]] + [s[c].eqNullSafe(stats[f"_g_{c}"]) for c in group_cols]
    joined = s.join(stats, on=cond, how="inner").drop(stats["_pid"]).drop(*[f"_g_{c}" for c in group_cols])
    pos = F.col("_mid") - F.col("_start") + F.col("_before") + 1
    return joined.withColumn(name, pos).drop("_pid", "_mid", "_start", "_before")


def first_rows(df: DataFrame, group_cols: list[str], order_cols: list, n: int, name: str = "pos") -> DataFrame:
    """The first ``n`` rows of each group with their 1-based position. Spark
    drops the others before the shuffle, so a large group costs ``n`` rows a task."""
    place = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn(name, place).where(F.col(name) <= n)

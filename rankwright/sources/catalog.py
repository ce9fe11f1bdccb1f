"""Loads into catalog tables, and an index of the keys that a table holds.

A catalog table keeps its declared columns through every load: ``replace``
exchanges its rows, not its definition, so views and grants on it stay valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sinks import counted


def create_table(spark: SparkSession, name: str, layout: T.StructType, partition: str, path: str | None = None) -> None:
    """Create an empty Parquet table, in the warehouse folder or at ``path``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in layout.fields)
    place = " LOCATION '{}'".format(path.replace("'", "\\'")) if path else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{partition}`){place}")


def load_table(rows: DataFrame, name: str, layout: T.StructType, mode: str = "append",
               batch: str = "scrape_batch_id", path: str | None = None) -> int:
    """Load ``rows`` into the catalog table ``name`` and return how many there were.

    A table that doesn't exist is created with ``layout``, also for no rows.
    ``append`` adds the rows' batches, or puts them in place of what an earlier
    try of the same batches left; ``replace`` leaves nothing else in the table;
    ``fail`` refuses when the table exists. Columns are matched by name, and
    those that the table lacks are left out.
    """
    if mode not in ("append", "replace", "fail"):
        raise ValueError(f"unknown mode: {mode}")
    spark = rows.sparkSession
    known = spark.catalog.tableExists(name)
    if known and mode == "fail":
        raise FileExistsError(f"table already exists: {name}")
    if not known:
        create_table(spark, name, layout, batch, path)
    columns = spark.table(name).columns
    rows, written = counted(rows.select(*columns))
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "static" if mode == "replace" else "dynamic")
    try:
        rows.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(setting, before)
    return written()


def add_keys(rows: DataFrame, index: str, key: str, buckets: int = 64, path: str | None = None) -> None:
    """Add the keys of ``rows`` to a key index, a catalog table bucketed by ``key``.

    ``buckets`` counts only for the first load; give as many as keep a bucket
    at a few hundred MB. A key may be in the index more than once. Null keys
    are left out.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(index):
        about = spark.sql(f"DESCRIBE TABLE EXTENDED {index}").where("col_name = 'Num Buckets'").first()
        buckets, path = int(about["data_type"]), None
    keys = rows.select(key).where(F.col(key).isNotNull()).distinct().repartition(buckets, key)
    writer = keys.write.format("parquet").mode("append").bucketBy(buckets, key).sortBy(key)
    (writer.option("path", path) if path else writer).saveAsTable(index)


def without_known_keys(rows: DataFrame, index: str, key: str) -> DataFrame:
    """The rows whose key isn't in the index. Only ``rows`` are shuffled: the
    index lies in buckets already. Rows without a key stay."""
    return rows.join(rows.sparkSession.table(index), key, "left_anti")

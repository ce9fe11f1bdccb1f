"""File sinks: JSON Lines records (whole or chunked), CSV and JSON exports
with a manifest sidecar, Parquet snapshots, and fan-out to many sinks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stamps import stamped_name
from ..operators.ordering import with_position
from ..operators.reports import export_manifest

TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# A null marker that never occurs in text, so that on reading CSV an empty
# quoted field stays an empty string and an empty unquoted field is null.
_CSV_NULL_ON_READ = "\u0000"

#: How CSV is written everywhere: quotes doubled, white space kept.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "timestampNTZFormat": TIMESTAMP_TEXT,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def number_chunks(records: DataFrame, order_cols: list[str], chunk_size: int = 50) -> DataFrame:
    """Number consecutive runs of ``chunk_size`` records in ``order_cols``
    order from 1 (0 means one chunk). The order must be total."""
    if chunk_size <= 0:
        return records.withColumn("chunk_no", F.lit(1))
    pos = with_position(records, [], order_cols, "_n")
    return pos.withColumn("chunk_no", (F.floor((F.col("_n") - 1) / chunk_size) + 1).cast("int")).drop("_n")


def write_json_records(records: DataFrame, path: str, chunked: bool = True) -> None:
    """JSON Lines, UTF-8, null fields written out; one folder per chunk."""
    w = records.write.mode("overwrite").option("ignoreNullFields", False).option("timestampNTZFormat", TIMESTAMP_TEXT)
    if chunked and "chunk_no" in records.columns:
        w = w.partitionBy("chunk_no")
    w.json(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("timestampNTZFormat", TIMESTAMP_TEXT).json(path)
            .select(*schema.fieldNames()))


def write_snapshot(df: DataFrame, path: str) -> None:
    """Parquet keeps every type exactly (decimal precision, timestamps without
    time zone, nulls)."""
    df.write.mode("errorifexists").parquet(path)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def counted(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """``df``, and a function that tells how many rows its next write took,
    without reading them again."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("n")), lambda: seen.get.get("n") or 0


def numbered(df: DataFrame, order_cols: list[str], name: str = "index") -> DataFrame:
    """``df`` with a first column that counts its rows from 0 in ``order_cols``
    order, as spreadsheets and data frames expect of an export. The order must be total."""
    pos = with_position(df, [], order_cols, "_n")
    return pos.select((F.col("_n") - 1).alias(name), *df.columns)


def csv_export(df: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-8") -> None:
    """CSV with a header line. Fields holding the separator, quotes or line
    breaks are quoted with quotes doubled; nested columns are written as JSON
    text; null is an empty field and the empty string a quoted empty field."""
    (nested_as_json(df).write.mode("overwrite").options(**CSV_OPTIONS).option("sep", sep).option("encoding", encoding)
     .csv(path))


def nested_as_json(df: DataFrame) -> DataFrame:
    """Maps, arrays and structs as JSON text, for flat formats such as CSV."""
    return df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType))
        else F.col(f.name) for f in df.schema.fields
    ])


def read_csv_export(spark: SparkSession, path: str, columns: list[str], sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema).option("header", True).option("sep", sep).option("encoding", encoding)
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("nullValue", _CSV_NULL_ON_READ).csv(path))


def json_export(df: DataFrame, path: str, export_time: dt.datetime) -> None:
    """Record-oriented JSON under ``{path}/records`` and the table's manifest
    (count, column names and types, export time) under ``{path}/manifest``."""
    rows, written = counted(df)
    write_json_records(rows, f"{path}/records", chunked=False)
    export_manifest(df, export_time, written()).coalesce(1).write.mode("overwrite").json(f"{path}/manifest")


def finished(spark: SparkSession, folder: str) -> bool:
    """True when a write to ``folder`` completed (the writer's ``_SUCCESS`` marker)."""
    from .tables import exists

    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def union_batches(spark: SparkSession, folders: list[str], fmt: str = "parquet") -> DataFrame:
    """One table from the outputs of several runs or chunks, repeats kept.

    A folder whose write never completed (no ``_SUCCESS`` marker) is a failed
    run and is skipped, so the rest still count. Columns are matched by name;
    a column that one batch lacks is null in its rows. ``batch`` names the
    folder each row came from. Only folder listings touch the driver: the
    rows are read by one scan per batch and concatenated without a shuffle.
    """
    parts = [
        spark.read.format(fmt).load(f).withColumn("batch", F.lit(f.rstrip("/").rsplit("/", 1)[-1]))
        for f in folders
        if finished(spark, f)
    ]
    if not parts:
        return spark.createDataFrame([], "batch string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select("batch", *[c for c in out.columns if c != "batch"])


@dataclass
class Sink:
    """One export target. ``kind`` is a Spark data source name (``csv``,
    ``json``, ``parquet``, ``orc``, ``jdbc`` ...); names ignore case."""

    name: str
    kind: str
    enabled: bool = True
    path: str | None = None
    options: dict = field(default_factory=dict)


def export_fanout(df: DataFrame, sinks: list[Sink], when: dt.datetime | None = None) -> DataFrame:
    """Write ``df`` to every enabled sink; a failing sink does not stop the
    rest. Returns one status row per sink. ``{timestamp}`` in a sink's path
    stands for the run's time, if ``when`` gives it.

    Every sink reads ``df`` again. Pass a stored table (or one written first,
    as the full job does): re-reading Parquet is cheaper than caching a large
    table in executor memory, and survives the loss of an executor."""
    spark = df.sparkSession
    rows = []
    for s in sinks:
        kind = s.kind.lower()
        path = stamped_name(s.path, when) if s.path and when else s.path
        if not s.enabled:
            rows.append((s.name, kind, False, "skipped", path, None))
            continue
        try:
            out = nested_as_json(df) if kind == "csv" else df
            w = out.write.mode("overwrite").options(**{**(CSV_OPTIONS if kind == "csv" else {}), **s.options})
            if kind == "jdbc":
                w.format("jdbc").save()
            else:
                w.format(kind).save(path)
            rows.append((s.name, kind, True, "ok", path, None))
        except Exception as e:
            rows.append((s.name, kind, True, "failed", path, str(e)))
    schema = "sink string, kind string, enabled boolean, status string, path string, error string"
    return spark.createDataFrame(rows, schema)

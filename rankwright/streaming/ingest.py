"""Structured Streaming jobs: snapshot ingestion, newest-capture table and
running run-log totals.

Every job reads a file stream with a declared schema and writes through
``foreachBatch``. Each micro-batch lands in its own ``epoch=N`` partition,
written with dynamic partition overwrite, so a batch replayed after a crash
replaces its own output instead of adding a copy; together with the
checkpoint (which records the files already read and the aggregation state)
this makes restarts exact: no loss, no repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..sources import snapshots
from ..sources.tables import exists, work_dir


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of one input table (``{table}.parquet`` or
    files inside a ``{table}`` folder) as they appear in ``folder``."""
    r = spark.readStream.schema(schemas.schema(table))
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def snapshot_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw snapshot JSON files appearing in ``folder`` as (path, modified_at, content)."""
    raw = spark.readStream.format("text").option("wholetext", True).option("pathGlobFilter", "*.json").load(folder)
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("content"),
    )


def _epoch_writer(path: str, transform):
    def write(batch: DataFrame, epoch: int) -> None:
        out = transform(batch).withColumn("epoch", F.lit(epoch).cast("bigint"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(path))

    return write


def _run(stream_df: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    q = (stream_df.writeStream.outputMode(output_mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


# ------------------------------------------------------ snapshot records


def ingest_snapshots(files: DataFrame, records_path: str, checkpoint: str) -> None:
    """Append the ranking records (and error rows) of newly arrived snapshot
    files to a records table."""
    _run(files, _epoch_writer(records_path, snapshots.parse_snapshots), checkpoint)


def read_snapshot_records(spark: SparkSession, records_path: str) -> DataFrame:
    if not exists(spark, records_path):  # no file has arrived yet
        nothing = spark.createDataFrame([], "path string, modified_at timestamp_ntz, content string")
        return snapshots.parse_snapshots(nothing)
    return spark.read.parquet(records_path).select(*snapshots.RECORD_COLUMNS)


# ------------------------------------------------- newest capture per URL

CAPTURE_STATE = "url string, page_id bigint, captured_at timestamp_ntz, n_captures bigint, first_captured_at timestamp_ntz"


def _capture_summary(batch: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("page_id", "captured_at"), F.struct("captured_at", "page_id"))
    return batch.groupBy("url").agg(
        newest.alias("_n"), F.count(F.lit(1)).alias("n_captures"), F.min("captured_at").alias("first_captured_at")
    ).select("url", "_n.page_id", "_n.captured_at", "n_captures", "first_captured_at")


CAPTURE_BUCKETS = 64


def _bucket_of(url, buckets: int):
    return F.pmod(F.xxhash64(url), F.lit(buckets)).cast("int")


def _merge_summaries(rows: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("page_id", "captured_at"), F.struct("captured_at", "page_id"))
    return rows.groupBy("url").agg(
        newest.alias("_n"), F.sum("n_captures").alias("n_captures"), F.min("first_captured_at").alias("first_captured_at")
    ).select("url", "_n.page_id", "_n.captured_at", "n_captures", "first_captured_at")


def _merge_writer(table_path: str, buckets: int = CAPTURE_BUCKETS):
    """foreachBatch sink that merges a micro-batch into the table by URL.

    The table is partitioned by a hash bucket of the URL. A batch reads only
    the buckets it touches, merges its per-URL summary into them (the newer
    capture wins, counts add up, the first capture time is the least) and
    overwrites just those buckets. Every row of a rewritten bucket carries
    the batch's epoch, so a batch replayed after a crash skips the buckets it
    had already merged and merges the rest: nothing is counted twice.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        work_dir(spark)
        summary = _capture_summary(batch).withColumn("bucket", _bucket_of(F.col("url"), buckets)).checkpoint()
        touched = [r[0] for r in summary.select("bucket").distinct().collect()]
        if not touched:
            return
        if exists(spark, table_path):
            current = (spark.read.schema(CAPTURE_STATE + ", epoch bigint, bucket int").parquet(table_path)
                       .where(F.col("bucket").isin(touched)))
            done = [r[0] for r in current.where(F.col("epoch") >= epoch).select("bucket").distinct().collect()]
            summary = summary.where(~F.col("bucket").isin(done))
            current = current.where(~F.col("bucket").isin(done))
            merged = _merge_summaries(current.drop("epoch", "bucket").unionByName(summary.drop("bucket")))
            # Materialise before overwriting the buckets the merge has just read.
            out = merged.withColumns({"epoch": F.lit(epoch).cast("bigint"), "bucket": _bucket_of(F.col("url"), buckets)}).checkpoint()
        else:
            out = summary.withColumn("epoch", F.lit(epoch).cast("bigint"))
        # One writer per bucket, so a bucket is one file rather than one per task.
        (out.repartition(F.col("bucket")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(table_path))

    return write


def upsert_latest_captures(captures: DataFrame, table_path: str, checkpoint: str, buckets: int = CAPTURE_BUCKETS) -> None:
    """Keep the newest capture of each URL in a table, merging every
    micro-batch of captures into it by URL (see :func:`_merge_writer`). The
    result does not depend on arrival order or batch boundaries.

    A micro-batch rewrites the hash buckets that its URLs fall into. Choose
    ``buckets`` so that one stays a few hundred megabytes at the expected size,
    and keep it for the life of the table."""
    _run(captures, _merge_writer(table_path, buckets), checkpoint)


def read_latest_captures(spark: SparkSession, table_path: str, pages: DataFrame) -> DataFrame:
    """The newest capture of each URL with its page, one row per URL. The table
    holds page ids only; the pages themselves are read from ``pages``, where a
    repeated row counts once. No rows if no capture has arrived yet."""
    if not exists(spark, table_path):
        s = spark.createDataFrame([], CAPTURE_STATE)
        return s.withColumn("html", F.lit(None).cast("string")).select(
            "url", "page_id", "captured_at", "html", "n_captures", "first_captured_at")
    s = spark.read.schema(CAPTURE_STATE + ", epoch bigint, bucket int").parquet(table_path)
    return s.join(pages.select("page_id", "html"), "page_id").dropDuplicates(["page_id"]).select(
        "url", "page_id", "captured_at", "html", "n_captures", "first_captured_at")


# -------------------------------------------------------- run-log totals


def _daily(logs: DataFrame) -> DataFrame:
    return logs.groupBy("scrape_type", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.col("total_urls").cast("bigint")).alias("urls"),
        F.sum(F.col("successful_scrapes").cast("bigint")).alias("succeeded"),
        F.count_if(F.col("end_time").isNull()).alias("unfinished"),
    )


def maintain_daily_run_stats(logs: DataFrame, table_path: str, checkpoint: str) -> None:
    """Running daily totals per run type, updated every micro-batch.

    The streaming aggregation keeps the totals in the checkpointed state
    store with no watermark, so rows for any day, however late, still
    count; each micro-batch writes the keys it changed with their new totals.
    The key space is run types times days, which stays small.
    """
    _run(_daily(logs), _epoch_writer(table_path, lambda b: b), checkpoint, output_mode="update")


def read_daily_run_stats(spark: SparkSession, table_path: str) -> DataFrame:
    if exists(spark, table_path):
        s = spark.read.parquet(table_path)
    else:
        s = spark.createDataFrame([], "scrape_type string, day date, runs bigint, urls bigint, succeeded bigint, "
                                      "unfinished bigint, epoch bigint")
    latest = s.groupBy("scrape_type", "day").agg(
        F.max_by(F.struct("runs", "urls", "succeeded", "unfinished"), F.col("epoch")).alias("_t")
    ).select("scrape_type", "day", "_t.*")
    rate = F.when(F.col("urls") != 0, F.col("succeeded") / F.col("urls") * 100)
    return latest.withColumn("rate", rate.cast(T.DoubleType()))


# ------------------------------------------------------ capture sessions


def _periods(gap_seconds: int):
    """Sums up the captures of each URL by periods of the length of the gap.
    Captures within one are never further apart, so they share a session."""

    def summarize(batch: DataFrame) -> DataFrame:
        period = F.floor(F.unix_seconds(F.col("captured_at").cast("timestamp")) / gap_seconds)
        return batch.groupBy("url", period.alias("period")).agg(
            F.min("captured_at").alias("first_at"), F.max("captured_at").alias("last_at"), F.count(F.lit(1)).alias("captures"),
            F.count_if(F.col("html").isNull() | (F.col("html") == "")).alias("failed"))

    return summarize


PERIODS = ("url string, period bigint, first_at timestamp_ntz, last_at timestamp_ntz, captures bigint, failed bigint, epoch bigint")


def follow_captures(captures: DataFrame, table_path: str, checkpoint: str, gap_days: int = 14) -> None:
    """Keep the capture periods of each URL, from which :func:`capture_sessions`
    reads its sessions. However late a capture arrives, its period only grows;
    no watermark drops any. Keep ``gap_days`` for the life of the table."""
    _run(captures, _epoch_writer(table_path, _periods(gap_days * 86_400)), checkpoint)


def _read_periods(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(PERIODS).parquet(table_path) if exists(spark, table_path) else spark.createDataFrame([], PERIODS)


def capture_sessions(spark: SparkSession, table_path: str, gap_days: int = 14) -> DataFrame:
    """Each profile's unbroken periods of regular capture: a capture more than
    ``gap_days`` after the one before begins a new session."""
    periods = _read_periods(spark, table_path).groupBy("url", "period").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("captures").alias("captures"), F.sum("failed").alias("failed"))
    # A row for each URL and period, however many captures there are.
    in_order = Window.partitionBy("url").orderBy("period")
    apart = F.col("first_at") > F.lag("last_at").over(in_order) + F.make_dt_interval(F.lit(gap_days))
    numbered = periods.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("session", F.sum("new").over(in_order))
    return numbered.groupBy("url", "session").agg(
        F.min("first_at").alias("started_at"), F.max("last_at").alias("last_at"), F.sum("captures").alias("captures"),
        F.sum("failed").alias("failed")).drop("session")


def late_captures(spark: SparkSession, table_path: str) -> DataFrame:
    """Per URL, the captures that arrived in a micro-batch after one that
    already held a capture of a later period."""
    periods = _read_periods(spark, table_path)
    newest = periods.groupBy("url", "epoch").agg(F.max("period").alias("newest"))
    earlier = Window.partitionBy("url").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    seen = newest.withColumn("seen", F.max("newest").over(earlier)).drop("newest")
    return periods.join(seen, ["url", "epoch"]).where(F.col("period") < F.col("seen")).groupBy("url").agg(F.sum("captures").alias("late"))

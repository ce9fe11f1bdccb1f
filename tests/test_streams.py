"""Streaming jobs: results equal the batch answer, and a restart from the
checkpoint neither loses nor repeats input."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from rankwright.sources import snapshots
from rankwright.sources.tables import read_table
from rankwright.streaming import ingest

from .compare import rows_of, same_rows


def split_copy(spark, root, table, parts, dest):
    """Write ``table`` as several files so a stream sees several batches."""
    df = read_table(spark, root, table)
    chunks = df.randomSplit([1.0] * parts, seed=7)
    for i, c in enumerate(chunks):
        c.coalesce(1).write.parquet(os.path.join(dest, f"{table}_part{i}.parquet"))
    return df


def test_snapshot_ingest_restart(spark, odd):
    base = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(base, "in")
    df = read_table(spark, odd, "snapshot_files")
    half1, half2 = df.randomSplit([0.5, 0.5], seed=3)
    half1.write.parquet(os.path.join(src, "snapshot_files_a.parquet"))
    stream = ingest.table_stream(spark, src, "snapshot_files", files_per_batch=1)
    ingest.ingest_snapshots(stream, f"{base}/out", f"{base}/ckpt")
    half2.write.parquet(os.path.join(src, "snapshot_files_b.parquet"))
    ingest.ingest_snapshots(ingest.table_stream(spark, src, "snapshot_files", 1), f"{base}/out", f"{base}/ckpt")
    ingest.ingest_snapshots(ingest.table_stream(spark, src, "snapshot_files", 1), f"{base}/out", f"{base}/ckpt")
    got = ingest.read_snapshot_records(spark, f"{base}/out")
    want = snapshots.parse_snapshots(df)
    assert same_rows(rows_of(got), rows_of(want))


def test_latest_capture_table(spark, odd):
    base = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(base, "in")
    df = split_copy(spark, odd, "profile_pages", 3, src)
    ingest.upsert_latest_captures(ingest.table_stream(spark, src, "profile_pages", 1), f"{base}/t", f"{base}/c")
    got = ingest.read_latest_captures(spark, f"{base}/t", df)
    newest = F.max_by(F.struct("page_id", "captured_at", "html"), F.struct("captured_at", "page_id"))
    want = df.groupBy("url").agg(newest.alias("n"), F.count(F.lit(1)).alias("n_captures"),
                                 F.min("captured_at").alias("first_captured_at")).select(
        "url", "n.page_id", "n.captured_at", "n.html", "n_captures", "first_captured_at")
    assert same_rows(rows_of(got), rows_of(want))


def test_daily_run_stats_late_rows(spark, odd):
    base = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(base, "in")
    df = split_copy(spark, odd, "scrape_logs", 3, src)
    ingest.maintain_daily_run_stats(ingest.table_stream(spark, src, "scrape_logs", 1), f"{base}/t", f"{base}/c")
    ingest.maintain_daily_run_stats(ingest.table_stream(spark, src, "scrape_logs", 1), f"{base}/t", f"{base}/c")
    got = ingest.read_daily_run_stats(spark, f"{base}/t")
    want = df.groupBy("scrape_type", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.sum(F.col("total_urls").cast("bigint")).alias("urls"),
        F.sum(F.col("successful_scrapes").cast("bigint")).alias("succeeded"),
        F.count_if(F.col("end_time").isNull()).alias("unfinished"),
    ).withColumn("rate", F.when(F.col("urls") != 0, F.col("succeeded") / F.col("urls") * 100))
    assert same_rows(rows_of(got), rows_of(want))


def test_latest_capture_table_resumes_and_replays(spark, odd):
    base = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(base, "in")
    df = read_table(spark, odd, "profile_pages")
    first, second = df.randomSplit([0.5, 0.5], seed=11)
    first.write.parquet(os.path.join(src, "profile_pages_a.parquet"))
    ingest.upsert_latest_captures(ingest.table_stream(spark, src, "profile_pages", 1), f"{base}/t", f"{base}/c")
    # A batch replayed after a crash finds its buckets already merged.
    merge = ingest._merge_writer(f"{base}/t")
    table_before = rows_of(ingest.read_latest_captures(spark, f"{base}/t", df))
    merge(first, 0)
    assert same_rows(rows_of(ingest.read_latest_captures(spark, f"{base}/t", df)), table_before)
    second.write.parquet(os.path.join(src, "profile_pages_b.parquet"))
    ingest.upsert_latest_captures(ingest.table_stream(spark, src, "profile_pages", 1), f"{base}/t", f"{base}/c")
    got = ingest.read_latest_captures(spark, f"{base}/t", df)
    assert got.count() == got.select("url").distinct().count()
    newest = F.max_by(F.struct("page_id", "captured_at", "html"), F.struct("captured_at", "page_id"))
    want = df.groupBy("url").agg(newest.alias("n"), F.count(F.lit(1)).alias("n_captures"),
                                 F.min("captured_at").alias("first_captured_at")).select(
        "url", "n.page_id", "n.captured_at", "n.html", "n_captures", "first_captured_at")
    assert same_rows(rows_of(got), rows_of(want))


def test_latest_captures_of_repeated_rows_and_of_nothing(spark, tiny):
    base = tempfile.mkdtemp(prefix="stream-")
    pages = read_table(spark, tiny, "profile_pages")
    twice = pages.union(pages.limit(50))
    twice.write.parquet(os.path.join(base, "in", "profile_pages_0.parquet"))
    ingest.upsert_latest_captures(ingest.table_stream(spark, f"{base}/in", "profile_pages"), f"{base}/t", f"{base}/c", buckets=3)
    got = ingest.read_latest_captures(spark, f"{base}/t", twice)
    assert got.count() == pages.select("url").distinct().count()
    assert got.agg(F.sum("n_captures")).first()[0] == twice.count()
    nothing = ingest.read_latest_captures(spark, f"{base}/none", pages)
    assert nothing.columns == got.columns and nothing.collect() == []

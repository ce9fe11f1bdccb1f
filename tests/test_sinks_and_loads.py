"""Round trips of every sink, warehouse load modes and run-log rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rankwright import entrypoints
from rankwright.sources import pages, sinks, snapshots, warehouse
from rankwright.sources.tables import read_table

from .compare import norm, rows_of, same_rows


def scratch():
    return tempfile.mkdtemp(prefix="rankwright-test-")


def test_page_archive_round_trip_and_rewrite(spark, odd):
    src = read_table(spark, odd, "league_pages")
    out = os.path.join(scratch(), "archive")
    pages.archive_pages(src, out)
    pages.archive_pages(src, out)
    back = pages.read_archive(spark, out)
    assert dict(back.dtypes)["year"] == "string"
    assert same_rows(rows_of(back), rows_of(src))


def test_snapshot_round_trip_keeps_types(spark, odd):
    src = read_table(spark, odd, "stored_rankings")
    out = os.path.join(scratch(), "snap")
    sinks.write_snapshot(src, out)
    back = sinks.read_snapshot(spark, out, src.schema)
    assert back.schema == src.schema
    assert same_rows(rows_of(back), rows_of(src))


def test_csv_export_round_trip(spark, odd):
    src = read_table(spark, odd, "stored_details")
    out = os.path.join(scratch(), "csv")
    sinks.csv_export(src, out, sep=";")
    back = sinks.read_csv_export(spark, out, src.columns, sep=";")
    as_text = src.select(*[F.col(c).cast("string").alias(c) if c not in ("created_at", "updated_at") else F.col(c)
                           for c in src.columns])
    got = back.withColumns({c: F.to_timestamp_ntz(c, F.lit(sinks.TIMESTAMP_TEXT)) for c in ("created_at", "updated_at")})
    assert same_rows(rows_of(got), rows_of(as_text))


def test_empty_and_null_survive_csv(spark):
    df = spark.createDataFrame([(1, "", None, 'a;"b"\nc')], "id bigint, e string, n string, q string")
    out = os.path.join(scratch(), "csv2")
    sinks.csv_export(df, out, sep=";")
    r = sinks.read_csv_export(spark, out, df.columns, sep=";").first()
    assert (r["id"], r["e"], r["n"], r["q"]) == ("1", "", None, 'a;"b"\nc')


def test_json_export_and_manifest(spark, odd):
    src = read_table(spark, odd, "stored_rankings")
    out = os.path.join(scratch(), "json")
    sinks.json_export(src, out, dt.datetime(2026, 1, 1))
    back = sinks.read_json_records(spark, f"{out}/records", src.schema)
    assert same_rows(rows_of(back), rows_of(src))
    m = spark.read.json(f"{out}/manifest").first()
    assert m["record_count"] == src.count() and m["column_count"] == len(src.columns)


def test_json_records_chunks(spark, sf001):
    recs = snapshots.snapshot_records(read_table(spark, sf001, "snapshot_files"))
    chunked = sinks.number_chunks(recs, ["path", "pos"], 50)
    counts = {r["chunk_no"]: r["count"] for r in chunked.groupBy("chunk_no").count().collect()}
    n = recs.count()
    assert sorted(counts) == list(range(1, (n + 49) // 50 + 1))
    assert all(v == 50 for k, v in counts.items() if k < max(counts))
    out = os.path.join(scratch(), "chunks")
    sinks.write_json_records(chunked.select("path", "pos", "chunk_no", "name"), out)
    assert len([d for d in os.listdir(out) if d.startswith("chunk_no=")]) == len(counts)


def test_json_sink_parses_snapshots_once(spark, odd, monkeypatch):
    numbered = []
    number_chunks = sinks.number_chunks
    monkeypatch.setattr(sinks, "number_chunks", lambda df, *args: numbered.append(df) or number_chunks(df, *args))
    back = entrypoints.json_records_sink(spark, odd)
    plan = numbered[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan and "variant" not in plan  # numbering reads its input twice
    want = snapshots.snapshot_records(read_table(spark, odd, "snapshot_files"))
    assert same_rows(rows_of(back.drop("chunk_no")), rows_of(want.select(*back.drop("chunk_no").columns)))


def test_rankings_load_modes(spark, odd):
    stored = read_table(spark, odd, "stored_rankings")
    recs = snapshots.snapshot_records(read_table(spark, odd, "snapshot_files"))
    out = os.path.join(scratch(), "table")
    t = dt.datetime(2026, 2, 1)
    loaded, violations = warehouse.rankings_load(recs, stored, out, "b1", t, "append")
    n = loaded.count()
    assert n == recs.where(F.col("name").isNotNull()).count()
    ids = [r["id"] for r in loaded.select("id").collect()]
    top = stored.agg(F.max("id")).first()[0]
    assert len(set(ids)) == len(ids) and min(ids) > top
    assert violations.where("rule = 'name_null'").count() == recs.where(F.col("name").isNull()).count()
    warehouse.rankings_load(recs, stored, out, "b1", t, "replace")
    assert warehouse.read_table_folder(spark, out, "stored_rankings").count() == n
    with pytest.raises(FileExistsError):
        warehouse.rankings_load(recs, stored, out, "b2", t, "fail")
    empty = recs.where(F.lit(False))
    assert not warehouse.write_batch(empty, os.path.join(scratch(), "never"), "append")


def test_run_log_rows(spark):
    # Made-up run log rows, one with credentials in its configuration.
    rows = [(1, "b", "export_postgres", None, None, 3, 2, 1, None, None,
             json.dumps({"host": "h", "PassWord": "made-up", "nested": {"password": "kept"}}), None),
            (2, "b", "rankings", None, None, 0, 0, 0, None, "{\"e\": 1}", "{}", None)]
    schema = read_table.__globals__["schemas"].INPUTS["scrape_logs"]
    df = spark.createDataFrame(rows, schema)
    out = {r["id"]: r for r in warehouse.run_log_rows(df).collect()}
    assert str(out[1]["success_rate"]) == "66.67" and str(out[2]["success_rate"]) == "0.00"
    assert out[1]["error_details"] == "{}"
    assert json.loads(out[1]["config_used"]) == {"host": "h", "nested": {"password": "kept"}}


def test_export_fanout_continues(spark, odd):
    src = read_table(spark, odd, "stored_rankings")
    base = scratch()
    status = sinks.export_fanout(src, [
        sinks.Sink("bad", "no.such.format", True, f"{base}/bad"),
        sinks.Sink("csv", "CSV", True, f"{base}/csv", {"header": True}),
        sinks.Sink("off", "json", False, f"{base}/off"),
    ]).collect()
    got = {r["sink"]: r["status"] for r in status}
    assert got == {"bad": "failed", "csv": "ok", "off": "skipped"}


def test_enrich_never_multiplies(spark, odd):
    out = entrypoints.enrich_rankings(spark, odd)
    assert out.count() == read_table(spark, odd, "stored_rankings").count()


def test_norm_helper():
    assert norm([1.0000001, None]) == (1.0, None)


def test_union_batches_keeps_repeats_and_skips_unfinished_runs(spark):
    base = scratch()
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id long, name string")
    b = spark.createDataFrame([(2, 7.5)], "id long, score double")
    c = spark.createDataFrame([(3, "never finished")], "id long, name string")
    a.write.parquet(f"{base}/first")
    b.write.parquet(f"{base}/second")
    c.write.parquet(f"{base}/broken")
    # The third run stands for one that died before committing its output.
    os.remove(f"{base}/broken/_SUCCESS")
    out = sinks.union_batches(spark, [f"{base}/first", f"{base}/second", f"{base}/broken", f"{base}/absent"])
    assert out.columns == ["batch", "id", "name", "score"]
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("first", 1, "x", None), ("first", 1, "x", None), ("second", 2, None, 7.5)]


def test_union_batches_job_holds_both_runs(spark, tiny):
    out = entrypoints.union_batches(spark, tiny)
    counts = {r["batch"]: r["n"] for r in out.groupBy("batch").agg(F.count("*").alias("n")).collect()}
    assert counts["league_pages"] == entrypoints.rankings_job(spark, tiny).count()
    assert counts["snapshot_files"] == entrypoints.json_records_scan(spark, tiny).count()

"""End-to-end jobs and their parts on a few made-up pages."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from rankwright import schemas
from rankwright.operators import profile
from rankwright.plans import jobs
from rankwright.sources import pages, sinks, warehouse
from rankwright.sources.tables import read_table

AT = dt.datetime(2025, 1, 2)


def profile_pages(spark, *html):
    rows = [(i, f"https://u.example/{i}", h, AT) for i, h in enumerate(html)]
    return spark.createDataFrame(rows, schemas.schema("profile_pages"))


def metrics(spark, html, column):
    row = profile.detail_records(profile_pages(spark, html)).first()
    return row[column]


def test_free_text_keeps_only_ranking_labels(spark):
    text = "<p>World Rank: 7th</p><p>Gender ratio: 41 : 59</p><p>Position = 12</p>"
    for html in (text, "<section><h2>Rankings</h2>" + text + "</section>"):
        found = metrics(spark, html, "ranking_data")
        assert not any(k[:1].isdigit() or "gender" in k for k in found)
    assert {v for k, v in found.items() if k.endswith("_rank") or k.endswith("_score")} == {"7", "12"}


def test_empty_page_is_a_failed_capture(spark):
    rows = profile.detail_records(profile_pages(spark, "", None, "<h1>A</h1>")).orderBy("page_id").collect()
    assert [r["error"] is None for r in rows] == [False, False, True]


def test_csv_keeps_white_space_and_empty_text(spark):
    df = spark.createDataFrame([("  a ", " "), ("", None), ('"q" ', "x\n y ")], "a string, b string")
    folder = tempfile.mkdtemp(prefix="csv-")
    sinks.csv_export(df, f"{folder}/export")
    sinks.export_fanout(df, [sinks.Sink("c", "csv", True, f"{folder}/fanout")])
    for part in ("export", "fanout"):
        back = sinks.read_csv_export(spark, f"{folder}/{part}", df.columns)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_archive_keeps_empty_and_missing_editions_apart(spark):
    rows = [(1, "u", "h", "2024", "", AT, "f"), (2, "u", "h", None, None, AT, "f")]
    df = spark.createDataFrame(rows, schemas.schema("league_pages"))
    folder = os.path.join(tempfile.mkdtemp(prefix="archive-"), "t")
    pages.archive_pages(df, folder)
    got = pages.read_archive(spark, folder).orderBy("page_id").select("year", "view").collect()
    assert [tuple(r) for r in got] == [("2024", ""), (None, None)]


def test_replace_empties_the_table_and_violations_are_stored(spark, odd):
    stored = read_table(spark, odd, "stored_rankings")
    kinds = "path string, pos int, rank int, name string, country string, university_url string, " + ", ".join(
        f"{c} double" for c in schemas.SCORE_COLUMNS)
    record = ("f", 0, 1, "A", "X", None, *[1.0] * 6)
    folder = os.path.join(tempfile.mkdtemp(prefix="load-"), "t")
    both = spark.createDataFrame([record, ("f", 1, 2, None, "X", None, *[1.0] * 6)], kinds)
    warehouse.rankings_load(both, stored, folder, "b1", AT)
    warehouse.rankings_load(spark.createDataFrame([record], kinds), stored, folder, "b2", AT, "replace")
    assert [r[0] for r in warehouse.read_table_folder(spark, folder, "stored_rankings").select("scrape_batch_id").collect()] == ["b2"]
    assert spark.read.parquet(folder + "_violations").where("rule = 'name_null'").count() == 1
    assert warehouse.read_table_folder(spark, folder + "-never", "stored_rankings").count() == 0


def test_full_job_logs_missing_captures(spark, tiny):
    tables = {t: read_table(spark, tiny, t) for t in ("league_pages", "profile_pages", "stored_rankings", "stored_details")}
    out = jobs.run_full(spark, *tables.values(), tempfile.mkdtemp(prefix="full-"), AT)
    log = out["run_log"].first()
    urls = jobs.ranking_profile_urls(out["processed"]).select("url").distinct()
    good = tables["profile_pages"].groupBy("url").agg(F.max_by(F.length("html"), F.struct("captured_at", "page_id")).alias("n"))
    want = urls.join(good.where("n > 0"), "url", "left_semi").count()
    assert (log["total_urls"], log["successful_scrapes"]) == (urls.count(), want) and want < urls.count()
    assert log["end_time"] > log["start_time"]

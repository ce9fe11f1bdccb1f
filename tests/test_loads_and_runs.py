"""Loads that are tried again, one edition per batch, and runs that go on after a stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rankwright import entrypoints
from rankwright.operators import profile
from rankwright.plans import resumable
from rankwright.sources import sinks, warehouse
from rankwright.sources.tables import fresh_path, read_table

from .compare import rows_of, same_rows

NOW = dt.datetime(2025, 6, 1)


def records(spark, names):
    return spark.createDataFrame([(i, n, "A", f"https://x.example/{n}", *[1.0] * 6, 1, i) for i, n in enumerate(names)],
                                 "rank int, name string, country string, university_url string, overall_score double, teaching_score double, "
                                 "research_score double, citations_score double, industry_income_score double, "
                                 "international_outlook_score double, path long, pos int")


def test_a_load_tried_again_replaces_its_own_batch_only(spark, tiny):
    stored, path = read_table(spark, tiny, "stored_rankings"), fresh_path(spark, "loads")
    warehouse.rankings_load(records(spark, ["a"]), stored, path, "one", NOW)
    for names in (["b", "c"], ["b", "c", "d"]):
        warehouse.rankings_load(records(spark, names), stored, path, "two", NOW)
    loaded = warehouse.read_table_folder(spark, path, "stored_rankings")
    assert sorted((r.scrape_batch_id, r.university_name) for r in loaded.collect()) == [("one", "a"), ("two", "b"), ("two", "c"), ("two", "d")]
    with pytest.raises(FileExistsError):
        warehouse.rankings_load(records(spark, ["e"]), stored, path, "three", NOW, "fail")
    warehouse.rankings_load(records(spark, ["f"]), stored, path, "four", NOW, "replace")
    assert [r.university_name for r in warehouse.read_table_folder(spark, path, "stored_rankings").collect()] == ["f"]


def test_combined_load_takes_one_edition_without_repeats(spark, tiny):
    found = {r.table_name: r for r in entrypoints.combined_load(spark, tiny).collect()}
    pages = read_table(spark, tiny, "league_pages")
    every = entrypoints.ranking_rows(spark, tiny).join(pages.select("page_id", "year", "view"), "page_id").where("year is not null and view is not null")
    sizes = {r.n for r in every.groupBy("year", "view").agg(F.countDistinct("university_url").alias("n")).collect()}
    rankings = found["university_rankings"]
    assert rankings.batch_ok and 0 < rankings.rows < every.count() and rankings.rows <= 1.2 * max(sizes)
    urls = read_table(spark, tiny, "profile_pages").select("url").distinct().count()
    assert 0 < found["university_details"].rows <= urls


def test_details_load_adds_one_row_per_url(spark, tiny):
    stored = read_table(spark, tiny, "stored_details")
    new = entrypoints.details_load(spark, tiny).join(stored.select("id"), "id", "left_anti")
    assert new.count() == new.select("university_url").distinct().count() > 0
    assert new.select("scrape_batch_id").distinct().count() == 1
    assert new.agg(F.min("id")).first()[0] > stored.agg(F.max("id")).first()[0]


@pytest.mark.parametrize("job", ["details_job", "url_list_details_job"])
def test_details_jobs_give_clean_records_of_asked_urls(spark, tiny, job):
    got = getattr(entrypoints, job)(spark, tiny).collect()
    shots = {r.page_id: r for r in read_table(spark, tiny, "profile_pages").collect()}
    newest = {}
    for r in shots.values():
        newest[r.url] = max(newest.get(r.url, (dt.datetime.min, 0)), (r.captured_at, r.page_id))
    assert got and all(r.error is None and r.name and newest[r.url][1] == r.page_id for r in got)


def test_recent_rankings_are_the_newest_rows(spark, tiny):
    got = entrypoints.recent_rankings(spark, tiny).collect()
    times = sorted((r.created_at for r in read_table(spark, tiny, "stored_rankings").collect()), reverse=True)
    assert [r.created_at for r in got] == times[:5]


def plain(spark, root):
    """The combined table by separate queries."""
    shots = {}
    names = {r.page_id: r.name for r in entrypoints.detail_name(spark, root).collect()}
    for r in read_table(spark, root, "profile_pages").collect():
        if r.html:
            shots[r.url] = max(shots.get(r.url, (dt.datetime.min, 0)), (r.captured_at, r.page_id))
    for r in entrypoints.ranked_institutions(spark, root).collect():
        page = shots.get(r.university_url, (None, None))[1]
        yield r.page_id, r.row_pos, r.university_url, r.overall_score, r.score_category, page, names.get(page)


COLUMNS = ["page_id", "row_pos", "university_url", "overall_score", "score_category", "profile_page_id", "profile_name"]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_combined_table_matches_separate_queries(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = entrypoints.resumable_run(spark, root)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(plain(spark, root), key=repr)


def test_a_stopped_run_goes_on_after_its_last_step(spark, tiny, monkeypatch):
    tables = read_table(spark, tiny, "league_pages"), read_table(spark, tiny, "profile_pages")
    folder, whole = fresh_path(spark, "stopped"), fresh_path(spark, "whole")
    targets = [sinks.Sink("copy", "parquet", True, f"{folder}-copy")]
    with monkeypatch.context() as m:
        def stop(*_):
            raise KeyboardInterrupt("stopped while exporting")
        m.setattr(sinks, "export_fanout", stop)
        with pytest.raises(KeyboardInterrupt):
            resumable.run_in_steps(spark, *tables, folder, ("details", "processing", "export"), targets)

    def again(*_, **__):
        raise AssertionError("a finished step was done again")
    with monkeypatch.context() as m:
        for module, name in ((profile, "named_pages"), (resumable.league, "ranking_records_with_errors"), (resumable.scores, "normalize_scores")):
            m.setattr(module, name, again)
        got = resumable.run_in_steps(spark, *tables, folder, ("details", "processing", "export"), targets)
    want = resumable.run_in_steps(spark, *tables, whole)
    assert same_rows(rows_of(got), rows_of(want)) and spark.read.parquet(f"{folder}-copy").count() == want.count()
    run = resumable.Run(spark, folder)
    assert {r.step for r in run.ledger().collect()} == {"rankings", "processing", "details", "combined-processed-detailed", "export-combined-processed-detailed"}
    assert sorted((r.status, r.error is None) for r in run.summaries().collect()) == [("failed", False), ("finished", True)]


def test_steps_can_be_left_out(spark, tiny):
    tables = read_table(spark, tiny, "league_pages"), read_table(spark, tiny, "profile_pages")
    bare = resumable.run_in_steps(spark, *tables, fresh_path(spark, "bare"), ())
    assert bare.where("profile_page_id is not null or profile_name is not null or score_category is not null").count() == 0
    published = entrypoints.ranking_rows(spark, tiny).select("page_id", "row_pos", "overall_score")
    assert same_rows(rows_of(bare.select("page_id", "row_pos", "overall_score")), rows_of(published))
    with pytest.raises(ValueError):
        resumable.run_in_steps(spark, *tables, fresh_path(spark, "wrong"), ("detials",))

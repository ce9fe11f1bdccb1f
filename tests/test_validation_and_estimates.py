"""Validation of snapshot records, estimated scores and current league tables
against plain readings of the same tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rankwright import entrypoints
from rankwright.operators import league, scores
from rankwright.schemas import SCORE_COLUMNS
from rankwright.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_validation_follows_its_rules(spark, request, folder):
    root = request.getfixturevalue(folder)
    records = entrypoints.json_records_scan(spark, root).where("error is null").collect()
    first = {}
    for r in records:
        if (r.name or "").strip():
            first[r.path, r.name] = min(r.pos, first.get((r.path, r.name), r.pos))
    want = []
    for r in records:
        given = [r[c] for c in SCORE_COLUMNS if r[c] is not None]
        broken = {
            "country_missing": not (r.country or "").strip(), "duplicate_name": r.pos > first.get((r.path, r.name), r.pos),
            "name_missing": not (r.name or "").strip(), "rank_missing": r["rank"] is None,
            "score_range": any(math.isnan(v) or not 0 <= v <= 100 for v in given)}
        failures = [rule for rule, b in broken.items() if b]
        want.append((r.path, r.pos, r.name or "", not failures, failures))
    got = [(r.path, r.pos, r.name or "", r.accepted, r.failures) for r in entrypoints.rankings_validation_job(spark, root).collect()]
    assert sorted(got) == sorted(want) and len({w[3] for w in want}) == 2


def test_estimates_match_numpy(spark, sf001):
    rows = read_table(spark, sf001, "stored_rankings").collect()
    batches = {}
    for r in rows:
        if all(r[c] is not None for c in SCORE_COLUMNS):
            batches.setdefault(r.scrape_batch_id, []).append([float(r[c]) for c in SCORE_COLUMNS])
    got = {r.id: r for r in entrypoints.estimated_overall_scores(spark, sf001).collect()}
    assert set(got) == {r.id for r in rows if r.overall_score is None}
    checked = 0
    for r in rows:
        if r.overall_score is not None:
            continue
        known = np.array(batches.get(r.scrape_batch_id, []))
        assert got[r.id].training_rows == len(known)
        parts = [r[c] for c in SCORE_COLUMNS[1:]]
        if None in parts or len(known) < 6:
            assert got[r.id].estimate is None
            continue
        x = np.column_stack([np.ones(len(known)), known[:, 1:]])
        weight = np.linalg.lstsq(x, known[:, 0], rcond=None)[0]
        value = min(100.0, max(0.0, float(weight @ [1.0, *map(float, parts)])))
        assert got[r.id].estimate == pytest.approx(value, abs=1e-6)
        checked += 1
    assert checked or not any(r.overall_score is None and None not in [r[c] for c in SCORE_COLUMNS[1:]] for r in rows)


def test_undetermined_fit_gives_no_estimate():
    assert scores._least_squares([2, 4, 6, 4, 8, 12], 2) is None
    assert scores._least_squares([2, 3, 8, 3, 5, 13], 2) == [1.0, 2.0]


def test_current_tables_use_the_newest_good_capture(spark):
    """The pages are made up for the test."""
    def page(*names):
        rows = "".join(f"<tr><td>{i}</td><td><a href='/u/{n}'>{n}</a></td></tr>" for i, n in enumerate(names, 1))
        return f"<table class='ranking-table' id='datatable-1'><tr><th>Rank</th></tr>{rows}</table>"

    url = "https://t.example/2024/r?view=a"
    shots = [(1, url, page("A", "B"), 1), (2, url, page("B", "C"), 2), (3, url, "<p>error</p>", 3),
             (4, url + "&page=2", page("C", "D"), 1), (5, url + "x", page("E"), 5), (6, None, page("F"), 5)]
    pages = spark.createDataFrame(shots, "page_id long, url string, html string, day int").selectExpr(
        "page_id", "url", "html", "timestamp_ntz'2024-01-01' + make_dt_interval(day) AS captured_at")
    editions = spark.createDataFrame([(7, "2024", "a", url)], "edition_id int, year string, view string, results_url string")
    picked = {r.page_id for r in league.ranking_table_pick(pages).where("not error").collect()}
    rows = league.current_league_tables(pages, editions).collect()
    assert picked == {1, 2, 4, 5, 6}
    assert sorted((r.edition_id, r.page_id, r.row_pos, r.name) for r in rows) == [(7, 2, 0, "B"), (7, 2, 1, "C"), (7, 4, 1, "D")]

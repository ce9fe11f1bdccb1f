"""The HTML jobs agree row for row with a plain per-page reading of the same
pages, on the regular tables and on the copy with odd rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from rankwright import entrypoints

from . import plain_html


def _pages(root, table, cols):
    return pq.read_table(os.path.join(root, f"{table}.parquet"), columns=cols).to_pylist()


def _league(root):
    pages = _pages(root, "league_pages", ["page_id", "html"])
    return {
        "html_table_rows": [x for p in pages for x in plain_html.table_rows(p["page_id"], p["html"] or "")],
        "ranking_table_pick": [plain_html.pick(p["page_id"], p["html"] or "") for p in pages],
        "result_count": [plain_html.count(p["page_id"], p["html"] or "") for p in pages],
        "ranking_rows": [x for p in pages for x in plain_html.ranking_rows(p["page_id"], p["html"] or "")],
    }


def _profiles(root):
    pages = _pages(root, "profile_pages", ["page_id", "url", "html"])
    return {
        "detail_name": [plain_html.detail_name(p["page_id"], p["url"], p["html"]) for p in pages],
        "additional_info": [plain_html.additional_info(p["page_id"], p["html"]) for p in pages],
        "position_cards": [x for p in pages for x in plain_html.position_cards(p["page_id"], p["html"])],
        "subjects": [x for p in pages for x in plain_html.subjects(p["page_id"], p["html"])],
    }


def _as_tuples(rows):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
@pytest.mark.parametrize("kind", ["league", "profiles"])
def test_jobs_match_plain_reading(spark, request, folder, kind):
    root = request.getfixturevalue(folder)
    expected = _league(root) if kind == "league" else _profiles(root)
    for name, want in expected.items():
        got = getattr(entrypoints, name)(spark, root).collect()
        assert _as_tuples(got) == _as_tuples(want), name


def _rescaled(x, top):
    from decimal import ROUND_HALF_EVEN, Decimal

    if not top > 0:
        return x
    return float(Decimal(repr(x / top * 100)).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN))


def _band(s):
    for lo, hi, label in [(0, 30, "Poor"), (30, 50, "Fair"), (50, 70, "Good"), (70, 90, "Very Good"), (90, 100, "Excellent")]:
        if lo < s <= hi:
            return label
    return None


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_ranked_institutions_match_plain_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    pages = _pages(root, "league_pages", ["page_id", "html", "year", "view"])
    edition = {p["page_id"]: (p["year"], p["view"]) for p in pages}
    rows = [r for p in pages for r in plain_html.ranking_rows(p["page_id"], p["html"] or "")]
    top = {}
    for r in rows:
        key = edition[r[0]]
        top[key] = max(top.get(key, 0.0), r[6] if r[6] is not None else 0.0)
    want = []
    for r in rows:
        y, v = edition[r[0]]
        score = _rescaled(r[6] if r[6] is not None else 0.0, top[(y, v)])
        want.append((r[0], r[1], y, v, r[2], r[3], r[4], r[5], score, _band(score)))
    got = [tuple(x) for x in entrypoints.ranked_institutions(spark, root).collect()]
    assert _as_tuples(got) == _as_tuples(want)

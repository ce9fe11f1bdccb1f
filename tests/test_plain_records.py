"""Record-level jobs agree with plain Python readings of the same tables:
profile fields attached to rankings, profile URL picking and per-file heads."""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from rankwright import entrypoints

from . import plain_json

STATS = ["student_total", "international_percentage", "gender_ratio", "student_staff_ratio"]


def _obj(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(v, dict):
        return None
    return {k: (x if isinstance(x, str) or x is None else json.dumps(x)) for k, x in v.items()}


def _subjects(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(v, list):
        return None
    return [(x.get("category"), x.get("name")) if isinstance(x, dict) else (None, None) for x in v]


def _m(d):
    return None if d is None else tuple(sorted(d.items()))


def _n(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def _same(got, want):
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_enrich_rankings(spark, request, folder):
    root = request.getfixturevalue(folder)
    latest = {}
    for d in _table(root, "stored_details"):
        u = d["university_url"]
        if u and (u not in latest or d["id"] > latest[u]["id"]):
            latest[u] = d
    want = []
    for r in _table(root, "stored_rankings"):
        d = latest.get(r["university_url"]) if r["university_url"] else None
        fields = (None, None, None, None) if d is None else (
            _m(_obj(d["ranking_data"]) or {}), _m({k: d[k] for k in STATS if d[k] is not None}),
            tuple(_subjects(d["subjects_data"]) or []), _m(_obj(d["additional_info"]) or {}))
        want.append((r["id"], r["university_name"], r["university_url"], r["scrape_batch_id"], *fields))
    got = [(r.id, r.university_name, r.university_url, r.scrape_batch_id, _m(r.detailed_ranking_data), _m(r.key_stats),
            None if r.subjects is None else tuple((s.category, s.name) for s in r.subjects), _m(r.additional_info))
           for r in entrypoints.enrich_rankings(spark, root).collect()]
    _same(got, want)


def _records(root):
    return [r for f in _table(root, "snapshot_files") for r in plain_json.scan(f["path"], f["content"]) if r[-1] is None]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_url_pick(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = []
    for r in _records(root):
        for field, v in zip(["university_url", "url", "link", "detail_url"], r[5:9]):
            if isinstance(v, str) and v.strip().startswith("http"):
                want.append((r[0], r[1], field, v.strip()))
                break
    _same([tuple(x) for x in entrypoints.url_pick(spark, root).collect()], want)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_head_in_source_order(spark, request, folder):
    root = request.getfixturevalue(folder)
    by_path = {}
    for r in _records(root):
        by_path.setdefault(r[0], []).append(r)
    want = [(r[0], r[1], r[2], r[3], r[5], _n(r[9]))
            for rs in by_path.values() for r in sorted(rs, key=lambda x: x[1])[:10]]
    got = [tuple(_n(v) for v in x) for x in entrypoints.head_in_source_order(spark, root).collect()]
    _same(got, want)


def _stored_score(x):
    from decimal import ROUND_HALF_UP, Decimal

    if x is None or math.isnan(x):
        return None
    d = Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < 1000 else None


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_rankings_table_shape(spark, request, folder):
    import datetime as dt

    root = request.getfixturevalue(folder)
    load_time = dt.datetime(2025, 1, 2, 3, 4, 5)
    want = [(r[0], r[1], r[2], r[3], r[4], r[5], *[_stored_score(x) for x in r[9:15]], load_time, "b1")
            for r in _records(root)]
    from rankwright.operators import prepare
    from rankwright.sources import snapshots
    from rankwright.sources.tables import read_table

    recs = snapshots.snapshot_records(read_table(spark, root, "snapshot_files"))
    got = [tuple(x) for x in prepare.rankings_table_shape(recs, "b1", load_time).collect()]
    _same(got, want)

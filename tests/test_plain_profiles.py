"""Stored profile records, validated and cleaned, agree with a plain Python
statement of the rules, and cleaning twice changes nothing."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from rankwright import entrypoints
from rankwright.operators import prepare

STATS = ["student_total", "international_percentage", "gender_ratio", "student_staff_ratio"]


def _obj(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(v, dict):
        return None
    return {k: (x if isinstance(x, str) or x is None else json.dumps(x)) for k, x in v.items()}


def _clean_map(d):
    if d is None:
        return None
    return tuple(sorted((k, v.strip()) for k, v in d.items() if v is not None and v.strip()))


def _subjects(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(v, list):
        return None
    out = []
    for x in v:
        c, n = (x.get("category"), x.get("name")) if isinstance(x, dict) else (None, None)
        if n is not None and n.strip():
            out.append((c.strip() if isinstance(c, str) else c, n.strip()))
    return tuple(out)


def _rows(df):
    return sorted(
        [(r.id, r.url, r.name, None if r.ranking_data is None else tuple(sorted(r.ranking_data.items())),
          None if r.key_stats is None else tuple(sorted(r.key_stats.items())),
          None if r.subjects is None else tuple((s.category, s.name) for s in r.subjects)) for r in df.collect()],
        key=repr,
    )


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_valid_clean_details(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = []
    for d in pq.read_table(os.path.join(root, "stored_details.parquet")).to_pylist():
        if d["university_url"] == "" or d["university_name"] == "":
            continue
        want.append((d["id"], d["university_url"].strip(), d["university_name"].strip(),
                     _clean_map(_obj(d["ranking_data"])), _clean_map({k: d[k] for k in STATS}),
                     _subjects(d["subjects_data"])))
    got = entrypoints.valid_clean_details(spark, root)
    assert _rows(got) == sorted(want, key=repr)
    assert _rows(prepare.clean_details(prepare.valid_details(got))) == _rows(got)

"""Snapshot JSON reading against a plain-Python reading of the same files."""

from __future__ import annotations

import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rankwright.sources import snapshots

from .conftest import data_root

SCORES = ["overall_score", "teaching_score", "research_score", "citations_score",
          "industry_income_score", "international_outlook_score"]
STRINGS = ["name", "country", "university_url", "url", "link", "detail_url"]


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _record(path, pos, rec, year, view):
    out = {"path": path, "pos": pos, "rank": rec.get("rank") if _is_int(rec.get("rank")) else None}
    for k in STRINGS:
        out[k] = rec.get(k) if isinstance(rec.get(k), str) else None
    for k in SCORES:
        v = rec.get(k)
        out[k] = float(v) if (_is_int(v) or isinstance(v, float)) else None
    out.update(year=year, view=view, error=None)
    return out


def _text(v):
    if isinstance(v, str):
        return v
    if _is_int(v) or isinstance(v, float):
        return json.dumps(v)
    return None


def expected(path, content):
    """One file read by the envelope rules, with Python's json module."""
    name = path.rsplit("/", 1)[-1]
    if not re.fullmatch(r"rankings_.*\.json", name, re.S) or name == "rankings_summary.json":
        return []
    try:
        doc = json.loads(content, object_pairs_hook=lambda kv: dict(kv))
    except ValueError:
        return [dict(path=path, error="x")]
    if isinstance(doc, list):
        return [_record(path, i, r, None, None) for i, r in enumerate(doc) if isinstance(r, dict)]
    if not isinstance(doc, dict):
        return [dict(path=path, error="x")]
    year, view = _text(doc.get("year")), _text(doc.get("view"))
    if doc.get("success") is False:
        return [dict(path=path, error="x")]
    items = None
    for k in ["rankings", "data", "universities", "results"]:
        if isinstance(doc.get(k), list):
            items = doc[k]
            break
    if items is None:
        items = next((v for v in doc.values() if isinstance(v, list)), None)
    if items is None and all(isinstance(v, dict) for v in doc.values()):
        items = list(doc.values())
    if items is None:
        items = [doc]
    return [_record(path, i, r, year, view) for i, r in enumerate(items) if isinstance(r, dict)]


def _key(r):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_matches_python_reading(spark, folder):
    root = os.path.join(data_root(), folder)
    table = pq.read_table(f"{root}/snapshot_files.parquet").to_pylist()
    want_ok, want_err = [], set()
    for f in table:
        for r in expected(f["path"], f["content"]):
            if r.get("error"):
                want_err.add(r["path"])
            else:
                want_ok.append(_key(r[c] for c in snapshots.RECORD_COLUMNS[:-3]))
    df = snapshots.parse_snapshots(spark.createDataFrame(table, "path string, modified_at timestamp_ntz, content string"))
    rows = df.collect()
    got_ok = [_key(r[c] for c in snapshots.RECORD_COLUMNS[:-3]) for r in rows if r["error"] is None]
    got_err = {r["path"] for r in rows if r["error"] is not None}
    assert got_err == want_err
    assert sorted(got_ok, key=repr) == sorted(want_ok, key=repr)


def test_envelopes(spark):
    r = {"rank": 1, "name": "A"}
    # Made-up snapshot files covering each envelope.
    files = [
        ("x/rankings_a.json", json.dumps([r, 5, r])),
        ("x/rankings_b.json", json.dumps({"success": True, "data": [r]})),
        ("x/rankings_c.json", json.dumps({"n": 1, "items": [r]})),
        ("x/rankings_d.json", json.dumps({"data": [{"name": "a"}], "rankings": [{"name": "b"}]})),
        ("x/rankings_e.json", '{"success": false, "error": "boom"}'),
        ("x/rankings_f.json", '[{"name": "n", "overall_score": NaN}]'),
        ("x/rankings_g.json", '[{"name": "cut"'),
        ("x/rankings_summary.json", json.dumps([r])),
        ("x/other.json", json.dumps([r])),
    ]
    df = spark.createDataFrame([(p, None, c) for p, c in files], "path string, modified_at timestamp_ntz, content string")
    rows = {(x["path"].rsplit("/", 1)[-1], x["pos"]): x for x in snapshots.parse_snapshots(df).collect()}
    assert set(rows) == {("rankings_a.json", 0), ("rankings_a.json", 2), ("rankings_b.json", 0), ("rankings_c.json", 0),
                         ("rankings_d.json", 0), ("rankings_e.json", None), ("rankings_f.json", 0), ("rankings_g.json", None)}
    assert rows[("rankings_d.json", 0)]["name"] == "b"
    assert rows[("rankings_e.json", None)]["error"] == "boom"
    assert math.isnan(rows[("rankings_f.json", 0)]["overall_score"])
    assert rows[("rankings_g.json", None)]["error"] is not None


def test_snapshot_folder_reader(spark, tmp_path):
    import os
    import time

    from rankwright.sources import snapshots as snaps

    # Made-up snapshot files: an envelope, a bare list, a summary and a non-JSON file.
    (tmp_path / "run1").mkdir()
    (tmp_path / "run1" / "rankings_2025_reputation_20250101_000000.json").write_text(
        '{"success": true, "year": "2025", "data": [{"rank": 1, "name": "Alder"}]}', encoding="utf-8")
    (tmp_path / "rankings_2024_reputation_20240101_000000.json").write_text(
        '[{"rank": 2, "name": "Ash"}, 3]', encoding="utf-8")
    (tmp_path / "rankings_summary.json").write_text('{"total": 2}', encoding="utf-8")
    (tmp_path / "notes.txt").write_text("not a snapshot", encoding="utf-8")
    older = time.time() - 3600
    os.utime(tmp_path / "rankings_2024_reputation_20240101_000000.json", (older, older))
    files = snaps.read_snapshot_folder(spark, str(tmp_path))
    assert files.count() == 3
    got = sorted((r["name"], r["rank"], r["year"]) for r in snaps.parse_snapshots(files).collect())
    assert got == [("Alder", 1, "2025"), ("Ash", 2, None)]
    latest = [r["name"] for r in snaps.latest_snapshot(files).collect()]
    assert latest == ["Alder"]


def test_large_files_repeated_keys_and_nan_keep_every_record(spark):
    record = F.concat(F.lit('{"rank": '), F.col("id").cast("string"), F.lit(', "name": "'), F.repeat(F.lit("n"), 1000), F.lit('"}'))
    large = spark.range(0, 140_000, 1, 1).agg(F.array_join(F.collect_list(record), ",").alias("t"))
    at = F.lit(None).cast("timestamp_ntz").alias("modified_at")
    for wrap in ("[{}]", '{{"success": true, "year": "2024", "data": [{}]}}'):
        before, after = wrap.replace("{{", "{").replace("}}", "}").split("{}")
        files = large.select(F.lit("x/rankings_l.json").alias("path"), at, F.concat(F.lit(before), "t", F.lit(after)).alias("content"))
        rows = snapshots.parse_snapshots(files)
        assert rows.agg(F.count("rank"), F.count("error")).first() == (140_000, 0)
    odd = '[{"name": "a, NaN, b", "name": "c, NaN, d", "overall_score": NaN}, {"rank": "7"}]'
    files = spark.createDataFrame([("rankings_o.json", None, odd)], "path string, modified_at timestamp_ntz, content string")
    first, second = snapshots.parse_snapshots(files).orderBy("pos").collect()
    assert first["name"] == "c, NaN, d" and first["overall_score"] != first["overall_score"]
    assert second["rank"] is None and second["error"] is None


@pytest.mark.parametrize("content", [  # made-up envelopes whose list keys hold something else
    '{"data": {"a": 1}, "results": [{"name": "x"}], "year": "2024"}',
    '{"data": 5, "first": [{"name": "no"}], "results": [{"name": "x"}, 3, {"name": "y"}], "view": "v"}',
    '{"rankings": {"a": {"name": "x"}}, "success": false, "error": "stopped", "year": 2024}',
    '{"rankings": "none", "b": [{"name": "x"}]}', '{"universities": null, "results": [{"rank": 1}]}'])
def test_envelopes_with_other_values_under_list_keys(spark, content):
    files = spark.createDataFrame([("a/rankings_x.json", None, content)], "path string, modified_at timestamp_ntz, content string")
    got = [r.asDict() for r in snapshots.parse_snapshots(files).collect()]
    want = expected("a/rankings_x.json", content)
    for r in got + want:
        r["error"] = r.get("error") is not None
        if r["error"]:
            r.update(year=None, view=None)
    assert sorted(({k: v for k, v in r.items() if v is not None} for r in got), key=repr) == sorted(
        ({k: v for k, v in r.items() if v is not None} for r in want), key=repr)


def test_a_record_is_taken_apart_once(spark):
    """Not anew for each of its fields; the second time is the filter for records that are objects."""
    files = spark.createDataFrame([("a/rankings_1.json", '[{"name": "x", "rank": 1}, 5, null, {}]')], "path string, content string")
    found = snapshots.parse_snapshots(files)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("try_variant_get(_item") <= 2
    assert [tuple(r) for r in found.select("pos", "name", "rank", "error").collect()] == [(0, "x", 1, None), (3, None, None, None)]

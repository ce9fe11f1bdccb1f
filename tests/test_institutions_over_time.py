"""Merged profiles, similar names, tiers, versions, capture plans, sessions and
page templates against plain Python readings of the same definitions."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import tempfile
from collections import Counter, defaultdict
from html.parser import HTMLParser

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankwright import entrypoints
from rankwright.operators import institutions, templates, tiers, versions
from rankwright.sources.tables import materialize, read_table
from rankwright.streaming import ingest

FOLDERS = ["tiny", "odd"]


def table(spark, root, name):
    return [r.asDict() for r in read_table(spark, root, name).collect()]


def same(got, want):
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def blank(v):
    return v is None or not v.strip()


@pytest.mark.parametrize("folder", FOLDERS)
def test_consolidated_profiles(spark, request, folder):
    root = request.getfixturevalue(folder)
    extra = [  # made-up loads: gaps, blanks, JSON that isn't an object or isn't valid
        dict(id=1, university_url="u", university_name="Old", student_total="5", ranking_data='{"a": "1", "b": "2", "c": 3}', subjects_data='[{"name": "x"}]'),
        dict(id=9, university_url="u", university_name="Unknown", student_total=" ", ranking_data='{"a": " ", "b": "4", "b": "5"}', subjects_data="[]"),
        dict(id=5, university_url="u", university_name="", gender_ratio="1 : 1", ranking_data="[1]", additional_info='{"x"', subjects_data="{}"),
        dict(id=6, university_url="", university_name="no url")]
    schema = read_table(spark, root, "stored_details").schema
    made = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in extra], schema)
    details = read_table(spark, root, "stored_details").union(made)
    rows = defaultdict(dict)
    for r in details.collect():
        if r.university_url:
            rows[r.university_url][r.id] = r

    def parsed(text):
        try:
            return json.loads(text)
        except (TypeError, ValueError):
            return None

    want = []
    counts = Counter(r.university_url for r in details.collect())
    for url, by_id in rows.items():
        newest = [by_id[i] for i in sorted(by_id, reverse=True)]
        merged = []
        for c in ("ranking_data", "additional_info"):
            bag = {}
            for r in newest:
                doc = parsed(r[c])
                for k, v in (doc.items() if isinstance(doc, dict) else ()):
                    if isinstance(v, str) and v.strip():
                        bag.setdefault(k, v)
            merged.append(tuple(sorted(bag.items())))
        subjects = (r.subjects_data for r in newest if isinstance(parsed(r.subjects_data), list) and parsed(r.subjects_data))
        names = (r.university_name for r in newest if not blank(r.university_name) and r.university_name != "Unknown")
        stats = [next((r[c] for r in newest if not blank(r[c])), None) for c in versions_stats()]
        want.append((url, next(names, "Unknown"), *stats, merged[0], next(subjects, None), merged[1], counts[url]))
    got = [tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r) for r in institutions.consolidated_profiles(details).collect()]
    same(got, want)


def versions_stats():
    return ["student_total", "international_percentage", "gender_ratio", "student_staff_ratio"]


def test_country_student_report(spark):
    # Made-up profiles; "A" also has one without a usable total.
    profiles = spark.createDataFrame([
        ("u1", "approx. 1,000", "10%", "10"), ("u2", "3000 ", None, "~ 15"), ("u3", "n/a", "50%", "5"), ("u4", "~200", "20.5%", "0"), ("u5", "7", "1", "1")],
        "university_url string, student_total string, international_percentage string, student_staff_ratio string")
    rankings = spark.createDataFrame([(1, "u1", "B"), (2, "u1", "A"), (3, "u1", " "), (4, "u2", "A"), (5, "u3", "A"), (6, "u4", "C")],
                                     "id long, university_url string, country string")
    got = institutions.country_student_report(profiles, rankings).collect()
    assert {r.country: (r.institutions, r.students, r.international_pct, r.students_per_staff) for r in got} == {
        "A": (2, 4000.0, 10.0, 4000 / 300), "C": (1, 200.0, 20.5, None)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_similar_institutions(spark, tiny, most):
    # Made-up spellings, short and odd ones among them.
    names = {r["university_name"] for r in table(spark, tiny, "stored_rankings")}
    names = sorted(names)[:60] + ["", " ", "a", "B", "ab", "abc", "Élan Uni", "Elan Uni", " elan uni", "élan uni ", "nUi Élan", "Univrsity of X", "University of X",
                                  "University fo X", "Uinversity of Xy", "😀 College", "College", "xCollege", "University of  X"]
    rankings = spark.createDataFrame([(n,) for n in [*names, *names[:9], None]], "university_name string")
    want = [(a, b, edits(a.lower().strip(), b.lower().strip())) for a, b in itertools.combinations(sorted(set(names)), 2)
            if edits(a.lower().strip(), b.lower().strip()) <= most]
    same(institutions.similar_institutions(rankings, most).collect(), want)


def test_similar_long_names_and_common_words(spark):
    # Made-up names around the length from which names are searched by their parts.
    draw = np.random.default_rng(4)
    base = "".join(draw.choice(list("abcdefgh "), 70)).replace(" ", "x")
    names = sorted({base[:n] for n in range(institutions.LONG_NAME - 4, institutions.LONG_NAME + 6)} | {base[1:65], "y" + base[2:66], base * 9, base * 9 + "z"})
    want = [(a, b, edits(a, b)) for a, b in itertools.combinations(names, 2) if abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2]
    same(institutions.similar_institutions(spark.createDataFrame([(n,) for n in names], "university_name string")).collect(), want)

    # Names that have nothing but a common word in common never meet.
    words = ["".join(draw.choice(list("abcdefghijklmnop"), 12)) + " university" for _ in range(50)]
    plain = spark.createDataFrame([(w, len(w)) for w in words], "plain string, n int")
    assert institutions.sharing_a_form(plain, 2).count() == 0


def test_best_breaks_against_all_splits():
    draw = np.random.default_rng(3)
    cases = [draw.choice(30, 9, replace=False) for _ in range(40)] + [np.arange(9), np.array([1, 2, 3, 11, 12, 13, 21, 22, 23]), np.array([4]), np.array([1, 2, 5])]
    for value in map(np.sort, cases):
        count = draw.integers(1, 3, len(value)) if value[0] % 2 else np.ones(len(value), int)
        k = min(4, len(value))

        def spread(split):
            total = 0.0
            for a, b in zip([0, *split], [*split, len(value)], strict=True):
                x = np.repeat(value[a:b], count[a:b]).astype(float)
                total += ((x - x.mean()) ** 2).sum()
            return round(total, 6)

        assert tiers.best_breaks(value, count, 4) == list(min(itertools.combinations(range(1, len(value)), k - 1), key=lambda s: (spread(s), s)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_score_breaks_cover_every_score(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = entrypoints.score_breaks(spark, root).collect()
    scores = defaultdict(list)
    for r in table(spark, root, "stored_rankings"):
        if r["overall_score"] is not None:
            scores[r["scrape_batch_id"]].append(r["overall_score"])
    assert {r.scrape_batch_id for r in got} == set(scores)
    for batch, values in scores.items():
        own = sorted((r for r in got if r.scrape_batch_id == batch), key=lambda r: r.tier)
        assert [r.tier for r in own] == list(range(1, min(5, len(set(values))) + 1))
        assert [sum(r.min_score <= v <= r.max_score for v in values) for r in own] == [r.institutions for r in own]
        assert own[0].min_score == min(values) and own[-1].max_score == max(values)


def captures_by_url(spark, root):
    found = defaultdict(dict)
    for r in sorted(table(spark, root, "profile_pages"), key=lambda r: r["page_id"]):
        if r["html"]:
            found[r["url"]][r["captured_at"]] = r
    return {url: [shots[t] for t in sorted(shots)] for url, shots in found.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_versions(spark, request, folder):
    root = request.getfixturevalue(folder)
    loads = {(r["university_url"], r["created_at"], r["scrape_batch_id"]) for r in table(spark, root, "stored_rankings")}
    want = []
    for url, shots in captures_by_url(spark, root).items():
        runs = [list(g) for _, g in itertools.groupby(shots, key=lambda r: r["html"])]
        for i, run in enumerate(runs):
            since, until = run[0]["captured_at"], runs[i + 1][0]["captured_at"] if i + 1 < len(runs) else None
            batches = sorted({b for u, t, b in loads if u == url and since <= t and (until is None or t < until)})
            want.append((url, i + 1, run[0]["page_id"], since, until, len(run), batches))
    same(entrypoints.profile_versions(spark, root).collect(), want)


def test_recapture_plan(spark, tiny):
    got = {r.url: r for r in entrypoints.recapture_plan(spark, tiny).collect()}
    shots = captures_by_url(spark, tiny)
    assert set(got) == set(shots)

    def likelihood(rate, intervals):
        return sum(np.log(-np.expm1(-rate * t)) if changed else -rate * t for t, changed in intervals)

    for url, own in shots.items():
        steps = [((b["captured_at"] - a["captured_at"]) / dt.timedelta(days=1), a["html"] != b["html"]) for a, b in itertools.pairwise(own)]
        steps += [(30, True), (30, False)]
        best = likelihood(got[url].change_rate, steps)
        assert all(likelihood(got[url].change_rate * k, steps) <= best + 1e-9 for k in (0.99, 1.01))
    rate = np.array([r.change_rate for r in got.values()])
    share = np.array([r.captures_per_day for r in got.values()])
    assert share.sum() == pytest.approx(len(got) / 30) and share.min() >= 0

    def worth(f):  # of one more capture
        return (1 - np.exp(-rate / f) * (1 + rate / f)) / rate

    assert np.ptp(worth(share)) < 0.001 * worth(share).mean()


def test_visits_leave_out_hopeless_profiles():
    assert versions.visits(np.array([0.1, 100.0]), 1.0)[1] == 0 < versions.visits(np.array([0.1, 100.0]), 1.0)[0]


def sessions(rows, gap):
    by_url = defaultdict(list)
    for r in rows:
        by_url[r["url"]].append((r["captured_at"], not r["html"]))
    for url, shots in by_url.items():
        shots.sort()
        start = 0
        for i in range(1, len(shots) + 1):
            if i == len(shots) or shots[i][0] - shots[i - 1][0] > gap:
                yield url, shots[start][0], shots[i - 1][0], i - start, sum(f for _, f in shots[start:i])
                start = i


@pytest.mark.parametrize("days", [14, 60])
def test_capture_sessions_with_late_files_and_a_restart(spark, odd, days):
    base = tempfile.mkdtemp(prefix="sessions-")
    pages = read_table(spark, odd, "profile_pages")
    for i, part in enumerate([F.col("captured_at") > "2025-01-01", F.col("captured_at") <= "2025-01-01"]):  # the older captures arrive last
        pages.where(part).write.parquet(os.path.join(base, "in", f"profile_pages_{i}.parquet"))
        for _ in range(2):  # started again without new files
            ingest.follow_captures(ingest.table_stream(spark, f"{base}/in", "profile_pages", 1), f"{base}/table", f"{base}/checkpoint", days)
    same(ingest.capture_sessions(spark, f"{base}/table", days).collect(), sessions(table(spark, odd, "profile_pages"), dt.timedelta(days=days)))
    assert ingest.late_captures(spark, f"{base}/table").count() > 0
    assert ingest.capture_sessions(spark, f"{base}/none").collect() == []


def test_page_template_groups(spark, odd):
    base = "<html><body>" + "".join(f"<div class='c{i} x'><p>text</p></div>" for i in range(8))
    # Made-up pages: a template and small variants of it, then a redesign.
    extra = [base, base.upper().replace("CLASS='C", "class='c").replace(" X'", " x'"), base + "<b>new</b><!-- <i class='no'> --><script>'<u>'</script><em cla",
             base + "<b></b><i></i><u></u>", "<main>" + "".join(f"<section class='s{i}'>" for i in range(9)), "no markup", ""]
    pages = read_table(spark, odd, "profile_pages").select("page_id", "url", "html", "captured_at")
    made = spark.createDataFrame([(i, f"u{i % 2}", h, dt.datetime(2024, 1, i + 1)) for i, h in enumerate(extra)], pages.schema)
    rows = [r.asDict() for r in pages.union(made).collect()]
    sets = [(r, set(templates.markers(r["html"]))) for r in rows if r["html"]]
    sets = [(r, s) for r, s in sets if s]
    label = {id(r): r["page_id"] for r, _ in sets}
    distinct = {frozenset(s) for _, s in sets}
    group = {s: min(r["page_id"] for r, t in sets if t == s) for s in distinct}
    for _ in distinct:
        moved = {a: min(group[b] for b in distinct if 5 * len(a & b) >= 4 * len(a | b)) for a in distinct}
        if moved == group:
            break
        group = moved
    members = defaultdict(list)
    for r, s in sets:
        members[group[frozenset(s)]].append(r)
    want = [(k, len(v), len({r["url"] for r in v}), min(r["captured_at"] for r in v), max(r["captured_at"] for r in v)) for k, v in members.items()]
    same(templates.page_template_groups(pages.union(made)).collect(), want)
    assert templates.markers(extra[2]) == sorted(["html", "body", "p", "b", "script", *[f"div c{i} x" for i in range(8)]])
    assert len(label) == len(sets)


def test_template_markers_of_odd_markup():
    """Made-up markup: reading plain tags in one step finds what a parser finds tag by tag."""
    class Plain(HTMLParser):
        def handle_starttag(self, tag, attrs):
            found.add(" ".join([tag, *sorted(set((dict(reversed(attrs)).get("class") or "").split()))]))

    pieces = ['<div class="b a b">', "</div>", '<p class="x" class="y">', "<br/>", "<I CLASS=k>", "<b class>", '<a title="<b>">', '<a class="q&amp;r">', "<title>", "</title>",
              "<script>", "</script>", "<style>", "</style>", "<scripts>", "<textarea>", "<!-- ", "-->", "<!DOCTYPE html>", "</ p>", "<", ">", '"', "text &lt; 1\n", "<em cla"]
    for pair in itertools.product(pieces, repeat=3):
        html, found = "".join(pair) + "<u>", set()
        reader = Plain()
        reader.feed(html)
        reader.close()
        assert templates.markers(html) == sorted(found), html
    assert templates.markers(None) == templates.markers("") == []


def test_template_markers_are_read_once(spark, odd, monkeypatch):
    stored = []
    monkeypatch.setattr(templates, "materialize", lambda df: stored.append(df) or materialize(df))
    templates.page_template_groups(read_table(spark, odd, "profile_pages"))
    assert stored[0]._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1

"""Institution grouping on a long chain of links."""

from __future__ import annotations

from rankwright.operators import history


def test_long_chain_is_one_institution(spark):
    # Made-up rows: row i shares a URL with its neighbour on one side and a
    # (name, country) with its neighbour on the other, so the whole list is
    # one chain; a null country never links.
    n = 64
    rows = [(i, f"name{(i + 1) // 2}", "C", f"u{i // 2}") for i in range(n)]
    rows.append((n, "name0", None, None))
    df = spark.createDataFrame(rows, "id long, university_name string, country string, university_url string")
    got = {r.id: (r.institution_id, r.group_size) for r in history.institution_identity(df).collect()}
    assert all(got[i] == (0, n) for i in range(n))
    assert got[n] == (n, 1)


def _page(bars, total):
    # Made-up profile markup: a score chart and one key statistic.
    spans = "".join(f"<span class='barlabel-text'>{k}</span><span class='barlabel-score'>{v}</span>" for k, v in bars)
    return (f"<h1>Alder</h1><div data-testid='RankingOverviewChart'>{spans}</div>"
            f"<div data-testid='keyStats'><div class='css-1dvz8m0'><div>Student total</div><div>{total}</div></div></div>")


def test_profile_drift_between_successful_captures(spark):
    import datetime as dt

    from rankwright.operators import profile

    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    first = _page([("Overall", "80.0"), ("Teaching", "70.0")], "100")
    rows = [
        (1, "https://a.example/u", first, t[0]),
        (2, "https://a.example/u", first, t[1]),
        (3, "https://a.example/u", None, t[2]),
        (4, "https://a.example/u", _page([("Overall", "81.0"), ("Research", "60.0")], "120"), t[3]),
        (5, "https://b.example/u", first, t[4]),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, captured_at timestamp_ntz")
    recs = profile.detail_records(pages, carry=("captured_at",))
    got = {r.page_id: r for r in history.profile_drift(recs).collect()}
    assert set(got) == {2, 4}
    assert (got[2].prev_page_id, got[2].changed) == (1, False)
    r = got[4]
    assert r.prev_page_id == 2
    assert r.metrics_added == ["research_score"]
    assert r.metrics_removed == ["teaching_score"]
    assert r.metrics_changed == ["overall_score"]
    assert r.stats_changed == ["student_total"]
    assert r.name_changed is False and r.changed is True


def test_profile_drift_matches_plain_pairing(spark, odd):
    from rankwright.operators import profile
    from rankwright.sources.tables import read_table

    recs = profile.detail_records(read_table(spark, odd, "profile_pages"), carry=("captured_at",))
    by_url = {}
    for r in recs.where("error is null").collect():
        by_url.setdefault(r.url, []).append(r)
    want = {}
    for caps in by_url.values():
        caps.sort(key=lambda r: (r.captured_at, r.page_id))
        for prev, cur in zip(caps, caps[1:]):
            pm, cm = prev.ranking_data or {}, cur.ranking_data or {}
            pk, ck = prev.key_stats or {}, cur.key_stats or {}
            stats = sorted({k for k in set(pk) | set(ck) if pk.get(k) != ck.get(k) or (k in pk) != (k in ck)})
            want[cur.page_id] = (prev.page_id, cur.name != prev.name, sorted(set(cm) - set(pm)),
                                 sorted(set(pm) - set(cm)), sorted(k for k in set(cm) & set(pm) if cm[k] != pm[k]), stats)
    got = {r.page_id: (r.prev_page_id, r.name_changed, r.metrics_added, r.metrics_removed, r.metrics_changed,
                       r.stats_changed) for r in history.profile_drift(recs).collect()}
    assert got == want


def test_key_join_same_rows_either_way(spark):
    from pyspark.sql import functions as F

    from rankwright.operators import joins

    big = spark.range(0, 2000).withColumn("html", F.concat(F.lit("<p>"), F.col("id").cast("string")))
    keys = spark.range(0, 2000, 3).withColumnRenamed("id", "page").withColumn("id", F.col("page"))
    small_join, broadcast_used = joins.join_keys(big, keys, "id", max_broadcast=100_000)
    long_join, long_broadcast = joins.join_keys(big, keys, "id", max_broadcast=100)
    assert broadcast_used and not long_broadcast
    a = sorted(tuple(r) for r in small_join.select("id", "html", "page").collect())
    b = sorted(tuple(r) for r in long_join.select("id", "html", "page").collect())
    assert a == b and len(a) == 667

"""Profile-page extraction on a hand-built page (invented markup)."""

from __future__ import annotations

from rankwright.operators import profile

PAGE = """
<h1 class="css-y89yc2">Alder &amp; Ash</h1>
<span class="location">Port Alder, Freedonia</span>
<a href="https://www.alder.example">Website</a>
<div data-testid="RankingOverviewChart">
  <span class="barlabel-text">Overall</span><span class="barlabel-score">80.0</span>
  <span class="barlabel-text">Teaching</span><span class="barlabel-score">71.5</span>
</div>
<div class="chakra-card"><p>World University Rankings 2025</p><p>=3rd</p></div>
<div class="rankings-section">
  <div class="css-11m5q9m"><p>Teaching Score</p><p>72.0</p></div>
  <div class="css-11m5q9m"><p>Impact Rank</p><p>140th</p></div>
</div>
<div data-testid="profiles-section-wrapper"><h2>Key Student Statistics</h2>
  <div class="css-1dvz8m0"><div>Student total</div><div>12,400</div></div>
  <div class="css-1dvz8m0"><div>Students per staff</div><div>10.8</div></div>
</div>
<div data-testid="profiles-section-wrapper"><h2>Subjects Taught</h2>
  <h3>Science</h3><ul><li>Physics</li><li> </li><li>Geology</li></ul>
</div>
<p class="description">Too short to keep.</p>
"""


def pages(spark, docs):
    return spark.createDataFrame([(i, f"https://p.example/{i}", d) for i, d in enumerate(docs)],
                                 "page_id bigint, url string, html string")


def test_detail_record(spark):
    r = profile.detail_records(pages(spark, [PAGE])).first()
    assert r["name"] == "Alder & Ash"
    assert r["ranking_data"] == {
        "overall_score": "80.0", "teaching_score": "72.0", "world_university_rank": "3", "impact_rank": "140",
    }
    assert r["key_stats"] == {"student_total": "12,400", "students_per_staff": "10.8"}
    assert [(s["category"], s["name"]) for s in r["subjects"]] == [("Science", "Physics"), ("Science", "Geology")]
    assert r["additional_info"] == {"location": "Port Alder, Freedonia", "website": "https://www.alder.example"}
    assert r["error"] is None


def test_name_fallbacks(spark):
    docs = ["<h1 class='css-y89yc2'> </h1><div class='css-ejuz3m'><h1>Birch</h1></div>",
            "<div class='university-name'>Cedar</div><h1>Later</h1>", "<p>no title</p>", "", None]
    got = {r["page_id"]: r["name"] for r in profile.detail_name(pages(spark, docs)).collect()}
    assert got == {0: "Birch", 1: "Cedar", 2: "Unknown", 3: "Unknown", 4: "Unknown"}


def test_cards_later_wins(spark):
    doc = ("<div role='tab'><span>Overall ranking</span><br><span>50th</span></div>"
           "<div class='chakra-card'><p>Overall</p><p>12th</p></div><div class='chakra-card'><p>Solo</p></div>")
    got = {(r["metric"], r["value"]) for r in profile.position_cards(pages(spark, [doc])).collect()}
    assert got == {("overall_rank", "12")}


def test_subjects_borrow_next_list_and_fallback(spark):
    doc = ("<div data-testid='profiles-section-wrapper'><h2>subjects taught</h2><h3>Arts</h3><h3>Law</h3>"
           "<ul class='css-19cj1d2'><li>Law</li></ul></div>")
    fb = "<div class='css-ejuz3m'><h3>Eng</h3><ul><li>Civil</li></ul></div><div class='css-ejuz3m'><h3>Med</h3><ul><li>Nursing</li></ul></div>"
    rows = profile.subjects(pages(spark, [doc, fb])).orderBy("page_id", "item_pos").collect()
    assert [(r["page_id"], r["category"], r["name"]) for r in rows] == [
        (0, "Arts", "Law"), (0, "Law", "Law"), (1, "Eng", "Civil"), (1, "Med", "Nursing")]


def test_ranked_subjects(spark):
    doc = ("<div class='subject'><span class='subject-name'>Physics</span><span class='rank'>Rank 5th</span>"
           "<span class='score'>Score: 97.8/100</span></div><div class='subject'><span class='rank'>#2</span></div>"
           "<div class='discipline'>History\nand more</div>")
    rows = profile.ranked_subjects(pages(spark, [doc])).orderBy("item_pos").collect()
    assert [(r["item_pos"], r["name"], r["rank"], r["score"]) for r in rows] == [
        (0, "Physics", "5", "97.8"), (1, "#2", "2", None), (2, "History", None, None)]


def test_additional_info_clip(spark):
    long = "y" * 600
    doc = f"<a href='https://www.rankings.example/x'>a</a><a href='http://www.other.example'>b</a><div class='about'>{long}</div>"
    r = profile.additional_info(pages(spark, [doc, None])).orderBy("page_id").collect()
    assert r[0]["website"] == "http://www.other.example"
    assert r[0]["description"] == "y" * 500 + "..."
    assert (r[1]["location"], r[1]["website"], r[1]["description"]) == (None, None, None)


def test_failed_capture_is_error_record(spark):
    r = profile.detail_records(pages(spark, [None])).first()
    assert r["error"] is not None and r["name"] is None


# Made-up rendered-style markup: a chart with structured rows and two kinds of cards.
RENDERED = """
<div class="university-name">Static only</div>
<h1 class="hero">Rowan Institute</h1>
<div class="css-1heidyz">
  <div><div>Overall</div><div>88.1</div></div>
  <div><div>Teaching</div><div>n/a</div></div>
  <div><div>Research Environment</div><div>77.0</div></div>
</div>
<div class="chakra-card"><p>Impact Rankings</p><p>12th</p></div>
<div class="css-q24je2"><p>Impact Rankings</p><p>40th</p></div>
<div data-testid="keyStats"><div>Global rank</div><div>7th</div></div>
"""


def test_rendered_rules(spark):
    df = pages(spark, [RENDERED])
    assert profile.detail_name(df, "rendered").first()["name"] == "Rowan Institute"
    assert profile.detail_name(df).first()["name"] == "Static only"
    chart = {r["metric"]: r["value"] for r in profile.chart_scores(df, "rendered").collect()}
    # Three or more rows: lines 1 and 2 of each, with no numeric check.
    assert chart == {"overall_score": "88.1", "teaching_score": "n/a", "research_environment_score": "77.0"}
    # Card selectors are read one after another, so the chakra card (last selector) wins.
    cards = {r["metric"]: r["value"] for r in profile.position_cards(df, "rendered").collect()}
    assert cards == {"impact_rank": "12"}
    static_cards = {r["metric"]: r["value"] for r in profile.position_cards(df).collect()}
    assert static_cards == {"impact_rank": "40"}
    merged = {r["metric"]: r["value"] for r in profile.ranking_metrics(df, "rendered").collect()}
    assert merged == {**chart, **cards, "global_score": "7"}


def test_rendered_record_and_chart_fallbacks(spark):
    import datetime as dt

    pair = ("<div data-testid='RankingOverviewChart'><span class='barlabel-text'>Overall</span>"
            "<span class='barlabel-score'>61.2</span></div>")
    text = "<div class='css-ejuz3m'><div><p>Research 55.5 and Teaching 41</p></div></div>"
    when = dt.datetime(2024, 5, 6, 7, 8, 9)
    df = spark.createDataFrame([(0, "u0", pair, when), (1, "u1", text, when), (2, "u2", None, when)],
                               "page_id bigint, url string, html string, captured_at timestamp_ntz")
    rows = {r["page_id"]: r for r in profile.detail_records(df, profile="rendered").collect()}
    assert rows[0]["ranking_data"] == {"overall_score": "61.2"}
    assert rows[1]["ranking_data"] == {"teaching_score": "41", "research_score": "55.5"}
    assert rows[0]["additional_info"] is None
    assert rows[0]["scrape_timestamp"] == (when - dt.datetime(1970, 1, 1)).total_seconds()
    assert rows[2]["error"] is not None
    try:
        profile.detail_name(df, "browser")
        raise AssertionError("unknown profile accepted")
    except ValueError:
        pass


def test_static_chart_patterns(spark):
    # Made-up chart with neither label spans nor two-line rows: the patterns apply.
    doc = "<div class='css-1heidyz'><p>Overall 71.5 Teaching 60</p></div>"
    got = {r["metric"]: r["value"] for r in profile.chart_scores(pages(spark, [doc])).collect()}
    assert got == {"overall_score": "71.5", "teaching_score": "60"}


def test_rendered_key_stats(spark):
    # Made-up statistics blocks in the three shapes the rendered rules read.
    heading = ("<div data-testid='profiles-section-wrapper'><h2>Key Student Statistics</h2>"
               "<div class='css-1dvz8m0'><div>Student total</div><div>12,400</div></div>"
               "<div class='css-1dvz8m0'><div>Staff count</div><div>900</div></div></div>")
    containers = ("<div data-testid='keyStats'><div class='css-abc'><p>Students per staff</p><p>10.8</p></div></div>"
                  "<div data-testid='profiles-section-wrapper'><div class='css-11m5q9m'><p>Student gender ratio</p>"
                  "<p>41 : 59</p></div></div>")
    labels = "<section><div>International student percentage</div><div> 38% </div></section>"
    got = {}
    for r in profile.key_stats(pages(spark, [heading, containers, labels]), "rendered").collect():
        got.setdefault(r["page_id"], {})[r["stat"]] = r["value"]
    assert got[0] == {"student_total": "12,400", "staff_count": "900"}
    assert got[1] == {"students_per_staff": "10.8", "student_gender_ratio": "41 : 59"}
    assert got[2] == {"international_student_percentage": "38%"}


def test_rendered_subjects(spark):
    # Made-up subject blocks: a heading section whose first heading has no list of
    # its own (the rendered rules take only a sibling list), a test-id section,
    # and styled headings whose lists are found page-wide by heading text.
    heading = ("<div data-testid='profiles-section-wrapper'><h2>Subjects Taught</h2>"
               "<div><h3>Arts</h3></div><h3>Law</h3><ul><li>Law</li><li> </li></ul></div>")
    section = "<div data-testid='section-subjects'><h3>Eng</h3><p>x</p><ul><li>Civil</li></ul></div>"
    lookup = ("<div data-testid='subjects-block'><h3 class='css-1vd75my'>Med</h3></div>"
              "<div><h3>Med and more</h3><ul><li>Nursing</li></ul></div>")
    rows = profile.subjects(pages(spark, [heading, section, lookup]), "rendered").orderBy("page_id", "item_pos").collect()
    assert [(r["page_id"], r["category"], r["name"]) for r in rows] == [
        (0, "Law", "Law"), (1, "Eng", "Civil"), (2, "Med", "Nursing")]


def test_success_preview_picks_pages_before_extraction(spark, odd):
    from rankwright import entrypoints
    from rankwright.operators import reports
    from rankwright.sources.tables import read_table

    full = reports.success_preview(profile.detail_records(read_table(spark, odd, "profile_pages")))
    assert [tuple(r) for r in entrypoints.success_preview(spark, odd).collect()] == [tuple(r) for r in full.collect()]


def test_loose_scores_are_filed_under_the_label_beside_them(spark):
    html = "".join(
        f"<div><span class='barlabel-text'>{label}</span><i>of 100</i><span class='barlabel-score'>{score}</span></div>"
        for label, score in (("Teaching", "71.5"), ("Research Quality", "80"), ("Industry", "64.2"))
    ) + "<span class='barlabel-score score'>77</span>"
    rows = profile.loose_metrics(pages(spark, [html])).collect()
    assert {(r["metric"], r["value"]) for r in rows} == {
        ("teaching_score", "71.5"), ("research_quality_score", "80"), ("industry_score", "64.2"), ("overall_score", "77")}

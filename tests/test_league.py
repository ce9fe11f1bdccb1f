"""League-table extraction on hand-built pages (invented markup)."""

from __future__ import annotations

from rankwright.operators import league

FIXTURE = """
<table id="datatable-1">
<tr><th>Rank</th><th>Name</th><th>Overall</th><th>Teaching</th></tr>
<tr><td>=1</td><td><a class="ranking-institution-title" href="/u/alder">Alder &amp; Ash</a>
  <div class="location"><a href="/c/f">Freedonia</a></div></td><td>80.0</td><td>n/a</td></tr>
<tr><td>401-500</td><td><a href="u/birch">Birch</a>
  Sylvania</td><td>41.8</td><td>30.5</td></tr>
<tr><td colspan="4">Advertisement</td></tr>
<tr><td>1501+</td><td>Cedar</td></tr>
<tr><td>9</td><td><a class="ranking-institution-title" href="/u/x"></a>Dogwood</td></tr>
</table>
"""


def _rows(n, marker=""):
    body = "".join(f"<tr><td>{i}</td><td>N{i}</td></tr>" for i in range(n))
    return f"<table {marker}>{body}</table>"


def pages(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "page_id bigint, html string")


def test_fixture_rows(spark):
    out = league.ranking_rows(pages(spark, [FIXTURE]), base="https://b.example").orderBy("row_pos").collect()
    got = [(r["rank"], r["name"], r["country"], r["university_url"], r["overall_score"], r["teaching_score"]) for r in out]
    assert got == [
        (1, "Alder & Ash", "Freedonia", "https://b.example/u/alder", 80.0, None),
        (401, "Birch", "Sylvania", "https://b.example/u/birch", 41.8, 30.5),
        (None, "Cedar", "", None, None, None),
    ]
    assert [r["row_pos"] for r in out] == [0, 1, 2]
    assert all(r["research_score"] is None for r in out)


def test_table_pick_rules(spark):
    docs = [
        FIXTURE,
        "<table><tr><td>x</td></tr></table>" + _rows(3, 'class="rankings-table"'),
        _rows(3, 'class="x data-table"'),
        "<table><tr><td>a</td></tr></table>" + _rows(11),
        _rows(10),
        None,
    ]
    got = {r["page_id"]: (r["rule"], r["table_pos"], r["n_rows"], r["error"])
           for r in league.ranking_table_pick(pages(spark, docs)).collect()}
    assert got[0] == ("id", 0, 6, False)
    assert got[1] == ("class", 1, 3, False)
    assert got[2] == ("class", 0, 3, False)
    assert got[3] == ("size", 1, 11, False)
    assert got[4] == (None, None, None, True)
    assert got[5][3] is True


def test_html_table_rows_nested_and_lenient(spark):
    # Made-up page: a nested table, an unclosed cell and no closing tags at the end.
    doc = ("<table><tr><th> A </th><th>B&nbsp;</th></tr><tr><td>1<table><tr><td>inner</td></tr></table></td>"
           "<td>2</tr><tr></tr></table><table><tr><td>x")
    rows = league.html_table_rows(pages(spark, [doc])).orderBy("table_pos", "row_pos").collect()
    got = [(r["table_pos"], r["row_pos"], r["is_header"], r["cells"]) for r in rows]
    assert got == [
        (0, 0, True, ["A", "B"]),
        (0, 1, False, ["1inner", "2"]),
        (0, 2, False, []),
        (1, 0, True, []),
        (2, 0, True, []),
    ]
    plain = league.html_table_rows(pages(spark, [doc]), header=False).where("table_pos = 2").collect()
    assert [r["cells"] for r in plain] == [["x"]]


def test_result_count(spark):
    docs = ['<div class="results-count">Showing 4,025 results</div>',
            '<span class="total-count">none</span><table><tbody><tr></tr><tr></tr></tbody></table>',
            "<table><tr></tr></table>"]
    got = {r["page_id"]: (r["total"], r["source"]) for r in league.result_count(pages(spark, docs)).collect()}
    assert got == {0: (4025, "advertised"), 1: (2, "rows"), 2: (0, "rows")}


def test_errors_kept(spark):
    df = spark.createDataFrame([(1, FIXTURE, "2025", "world", None), (2, "<p>none</p>", None, None, None)],
                               "page_id bigint, html string, year string, view string, captured_at timestamp_ntz")
    out = league.ranking_records_with_errors(df).collect()
    assert sum(1 for r in out if r["error"]) == 1
    assert sum(1 for r in out if r["error"] is None) == 3

"""The stage that matches elements of pages works on bounded parts. All pages are made up for the tests."""

from __future__ import annotations

import gc

import pyarrow as pa

from rankwright.operators import dom, match
from rankwright.operators.match import All, Text


def test_matched_pages_leave_no_tree_behind():
    gc.collect()
    gc.disable()
    try:
        found = match._evaluate("<div><p>a<b>b</b></p></div><p>c", {"p": All("p", text=Text())})
        left = [x for x in gc.get_objects() if type(x) is dom.Node]
    finally:
        gc.enable()
    assert found == {"p": [{"text": "ab"}, {"text": "c"}]}
    assert not left


def test_pages_are_matched_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(match, "GROUP_BYTES", 1000)
    pages = ["<p>x" * 100, None, "", *["<p>é"] * 900, "<p>long" * 900, "<p>last"]
    batch = pa.record_batch({"page_id": range(len(pages)), "html": pages})
    parts = list(match.page_groups(batch, 1))
    assert pa.Table.from_batches(parts).to_pylist() == batch.to_pylist()
    sizes = [[len((p or "").encode()) for p in part.column(1).to_pylist()] for part in parts]
    assert all(sum(s[:-1]) < 1000 for s in sizes) and len(parts) > 3
    assert not list(match.page_groups(batch.slice(0, 0), 1))

    df = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string").coalesce(1)
    rows = match.match(df, {"p": All("p", text=Text())}, spread_input=False).orderBy("page_id").collect()
    assert [None if r.p is None else len(r.p) for r in rows] == [None if p is None else p.count("<p>") for p in pages]


def test_selectors_check_only_elements_that_can_match(monkeypatch):
    root = dom.parse("<div class='a b'><p class='a'>1</p><p id='x'>2</p><b class='c'><i class='a'>3</i></b></div>" + "<p>4</p>" * 50)
    full, checked = dom.Selector._match_complex, []
    monkeypatch.setattr(dom.Selector, "_match_complex", lambda self, parts, n, scope: checked.append(n) or full(self, parts, n, scope))
    for text in ("p", ".a", "p.a", ".a.b", "div .a", "b > .a", "p.a, i", "#x", "*", "p:nth-child(2)", "[class*='b']", ".a, .a"):
        one = dom.Selector(text)
        want = [n for n in root.doc[1:] if any(full(one, parts, n, root) for parts in one.alternatives)]
        checked.clear()
        assert one.select(root) == want and one.first(root) is want[0], text
        if text in ("p", ".a", "p.a", "div .a", "b > .a"):
            assert len(checked) <= 6, text


def test_plain_and_odd_tags_give_the_same_tree():
    plain = dom.parse('<div class="a b" id="x"><p title="1 > 0">one</p><br><script>"</p>"</script>two</div>')
    odd = dom.parse("<DIV  class='a b' id=x ><P title=\"1 &gt; 0\">one</P ><br><script>\"</p>\"</script>two</DIV >")
    assert [(n.tag, n.attrs, n.classes, n.order, n.end, n.text()) for n in plain.doc] == [(n.tag, n.attrs, n.classes, n.order, n.end, n.text()) for n in odd.doc]


def test_rendered_lines_of_an_element_are_read_once():
    root = dom.parse("<div>one<p>two<br>three</p></div>")
    assert dom.visible_lines(root) == ["one", "two", "three"]
    assert dom.visible_lines(root) is dom.visible_lines(root)


def test_tree_of_repeated_and_broken_tags():
    """Made-up markup: runs of plain tags, with tags that nothing opened or closed, comments and entities between them."""
    root = dom.parse('<div class="a  b">1 &amp; 2</p><p>3<!-- <p> -->4<br>5</div><div class="a  b"><i id="x">6</i></u> &lt;<li>7<LI>8</li></div>9 &am')
    tree = [(n.tag, n.attrs, n.classes, n.order, n.end, [c if type(c) is str else c.order for c in n.children]) for n in root.doc]
    assert tree == [
        ("#root", {}, (), 0, 8, [1, 4, "9 &am"]),
        ("div", {"class": "a  b"}, ("a", "b"), 1, 4, ["1 & 2", 2]),
        ("p", {}, (), 2, 4, ["3", "4", 3, "5"]),
        ("br", {}, (), 3, 4, []),
        ("div", {"class": "a  b"}, ("a", "b"), 4, 8, [5, " <", 6]),
        ("i", {"id": "x"}, (), 5, 6, ["6"]),
        ("li", {}, (), 6, 8, ["7", 7]),
        ("li", {}, (), 7, 8, ["8"]),
    ]
    assert root.doc[1].attrs is root.doc[4].attrs  # kept once for all tags written alike
    assert [dom.selector("li, i").after(n).order for n in root.doc[:7]] == [5, 5, 5, 5, 5, 6, 7]
    assert dom.selector("li").after(root.doc[7]) is None

"""A plain, page-at-a-time reading of league and profile pages.

It states the extraction rules directly in Python over a small lenient tree
(void elements never open, an end tag closes back to its nearest open
element of that name or is ignored, the end of input closes everything), so
the Spark jobs can be checked against it row for row. It shares no code with
the library.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
             "track", "wbr"}
BASE = "https://rankings.example.org"


class Element:
    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = dict(attrs)
        self.parent = parent
        self.children = []

    def text(self) -> str:
        """All text below the element, concatenated."""
        out, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def descendants(self):
        """Elements below this one, in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#root", {}, None)
        self.open = [self.root]

    def _add(self, tag, attrs):
        element = Element(tag, [(k, v if v is not None else "") for k, v in attrs], self.open[-1])
        self.open[-1].children.append(element)
        return element

    def handle_starttag(self, tag, attrs):
        element = self._add(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:
        pass
    return builder.root


def ancestors(element):
    node = element.parent
    while node is not None and node.tag != "#root":
        yield node
        node = node.parent


def _own(element, tag):
    """Descendants with ``tag`` that do not lie inside a nested table."""
    out, stack = [], list(reversed(element.children))
    while stack:
        node = stack.pop()
        if isinstance(node, Element):
            if node.tag == tag:
                out.append(node)
            if node.tag != "table":
                stack.extend(reversed(node.children))
    return out


# ----------------------------------------------------------- league pages


def table_rows(page_id, html):
    root = parse(html)
    out = []
    tables = [e for e in root.descendants() if e.tag == "table"]
    for table_pos, table in enumerate(tables):
        for row_pos, tr in enumerate(_own(table, "tr")):
            th = [c.text().strip() for c in _own(tr, "th")]
            td = [c.text().strip() for c in _own(tr, "td")]
            header = row_pos == 0
            cells = th if header else (td if td else th)
            out.append((page_id, table_pos, row_pos, header, tuple(cells)))
    return out


def _tr_count(table):
    return sum(1 for e in table.descendants() if e.tag == "tr")


def pick(page_id, html):
    """(page_id, rule, table position, row count, error) of the league table."""
    tables = [e for e in parse(html).descendants() if e.tag == "table"]
    rules = [
        ("id", lambda t: t.attrs.get("id") == "datatable-1"),
        ("class", lambda t: "rankings-table" in t.classes()),
        ("class", lambda t: "data-table" in t.classes()),
        ("size", lambda t: _tr_count(t) > 10),
    ]
    for rule, test in rules:
        for pos, table in enumerate(tables):
            if test(table):
                return (page_id, rule, pos, _tr_count(table), False)
    return (page_id, None, None, None, True)


def count(page_id, html):
    root = parse(html)
    for e in root.descendants():
        if "total-count" in e.classes() or "results-count" in e.classes():
            m = re.search(r"[0-9]+(?:,[0-9]+)*", e.text())
            if m:
                return (page_id, int(m.group(0).replace(",", "")), "advertised")
            break

    def in_table(node):
        return any(a.tag == "table" for a in ancestors(node))

    rows = sum(1 for e in root.descendants()
               if e.tag == "tr" and any(a.tag == "tbody" and in_table(a) for a in ancestors(e)))
    return (page_id, rows, "rows")


def _rank(text):
    if not text:
        return None
    if "-" in text:
        m = re.search(r"[0-9]+", text)
        return int(m.group(0)) if m else None
    if text.startswith("="):
        text = text[1:]
    return int(text) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", text) else None


def _score(text):
    if text is None or text in ("", "n/a", "N/A", "-", "–"):
        return None
    digits = re.sub(r"[^0-9.]", "", text)
    try:
        return float(digits)
    except ValueError:
        return None


def _first(element, test):
    return next((e for e in element.descendants() if test(e)), None)


def ranking_rows(page_id, html):
    """(page_id, row_pos, rank, name, country, url, six scores) per kept row."""
    choice = pick(page_id, html)
    if choice[4]:
        return []
    tables = [e for e in parse(html).descendants() if e.tag == "table"]
    body = [e for e in tables[choice[2]].descendants() if e.tag == "tr"][1:]
    out = []
    for tr in body:
        tds = [e for e in tr.descendants() if e.tag == "td"]
        if len(tds) < 2:
            continue
        cell = tds[1]
        title = _first(cell, lambda e: e.tag == "a" and "ranking-institution-title" in e.classes())
        anchor = _first(cell, lambda e: e.tag == "a")
        if title is not None:
            name, link = title.text().strip(), title.attrs.get("href")
        elif anchor is not None:
            name, link = anchor.text().strip(), anchor.attrs.get("href")
        else:
            name, link = cell.text().strip(), None
        if not name:
            continue
        if link:
            if link.startswith("/"):
                link = BASE + link
            elif not link.startswith("http"):
                link = BASE + "/" + link
        country = ""
        location = _first(cell, lambda e: e.tag == "div" and "location" in e.classes())
        if location is not None:
            a = _first(location, lambda e: e.tag == "a")
            country = a.text().strip() if a is not None else location.text().strip()
        if not country:
            lines = [line.strip() for line in cell.text().split("\n") if line.strip()]
            if len(lines) > 1:
                country = lines[1]
        texts = [c.text().strip() for c in tds]
        scores = [_score(texts[i]) if i < len(texts) else None for i in range(2, 8)]
        out.append((page_id, len(out), _rank(texts[0]), name, country, link, *scores))
    return out


# ---------------------------------------------------------- profile pages


def _has_ancestor(element, test):
    return any(test(a) for a in ancestors(element))


def _with_class(cls):
    return lambda e: cls in e.classes()


def _tag_with_class(tag, cls):
    return lambda e: e.tag == tag and cls in e.classes()


# Title selectors in priority order, as element tests.
NAME_RULES = [
    _tag_with_class("h1", "css-y89yc2"),
    lambda e: e.attrs.get("data-testid") == "institution-title",
    lambda e: e.tag == "h1" and _has_ancestor(e, lambda a: a.attrs.get("data-testid") == "institution-page-header"),
    lambda e: e.tag == "h1" and _has_ancestor(e, _tag_with_class("div", "css-ejuz3m")),
    _tag_with_class("h1", "profile-header__title"),
    _tag_with_class("h1", "hero-title"),
    lambda e: e.tag == "h1" and _has_ancestor(e, _with_class("profile-header")),
    _with_class("university-name"),
    _with_class("institution-name"),
    lambda e: e.tag == "h1",
]


def detail_name(page_id, url, html):
    if not html:
        return (page_id, url, "Unknown")
    elements = list(parse(html).descendants())
    for rule in NAME_RULES:
        first = next((e for e in elements if rule(e)), None)
        if first is not None and first.text().strip():
            return (page_id, url, first.text().strip())
    return (page_id, url, "Unknown")


def additional_info(page_id, html, publisher="rankings.example"):
    if html is None:
        return (page_id, None, None, None)
    elements = list(parse(html).descendants())
    location = next((e for e in elements if {"location", "address", "country"} & set(e.classes())), None)
    website = next((e.attrs["href"] for e in elements
                    if e.tag == "a" and "href" in e.attrs and "www." in e.attrs["href"]
                    and publisher not in e.attrs["href"]), None)
    about = next((e for e in elements if {"description", "about", "overview"} & set(e.classes())), None)
    description = None
    if about is not None:
        text = about.text().strip()
        if len(text) > 500:
            description = text[:500] + "..."
        elif len(text) > 50:
            description = text
    return (page_id, location.text().strip() if location is not None else None, website, description)


def _lines(element):
    """Text nodes, each stripped and split on line breaks, blanks dropped."""
    out, stack = [], list(reversed(element.children))
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            out.extend(line.strip() for line in node.strip().split("\n") if line.strip())
        elif node.tag not in ("script", "style"):
            stack.extend(reversed(node.children))
    return out


# Words removed from a metric label before it becomes a key.
STOP_WORDS = re.compile(r"\b(ranking|rankings|rank|score|position|the|and|in|of|for|year|#|-|–)\b")


def metric_key(label):
    if not label:
        return "unknown"
    spaced = STOP_WORDS.sub(" ", label.lower())
    if "world" in spaced and "university" in spaced and re.search(r"\b20\d{2}\b", spaced):
        return "world_university"
    key = re.sub(r"[^a-z0-9_]", "", re.sub(r"\s+", " ", spaced).strip().replace(" ", "_"))
    return key or "unknown"


CARD_CLASSES = {"css-q24je2", "css-ze6z4k", "css-ivje2h", "chakra-card"}


def position_cards(page_id, html):
    if not html:
        return []
    found = {}
    for e in parse(html).descendants():
        is_card = e.tag == "div" and (CARD_CLASSES & set(e.classes()) or e.attrs.get("role") == "tab")
        if not is_card:
            continue
        lines = _lines(e)
        if len(lines) < 2:
            continue
        position = None
        for line in lines[1:]:
            m = re.search(r"(\d+)(?:st|nd|rd|th)", line)
            if m:
                position = m.group(1)
                break
        if position is not None:
            found[metric_key(lines[0]) + "_rank"] = position
    return [(page_id, k, v) for k, v in found.items()]


def _wrapper_of_first_text(root, needle):
    """The nearest profile-section wrapper around the first text node that
    contains ``needle`` (case ignored), or None."""
    stack = [(child, root) for child in reversed(root.children)]
    while stack:
        node, parent = stack.pop()
        if isinstance(node, str):
            if needle in node.lower():
                for a in [parent, *ancestors(parent)]:
                    if a.tag == "div" and "profiles-section-wrapper" in (a.attrs.get("data-testid") or ""):
                        return a
                return None
        elif node.tag not in ("script", "style"):
            stack.extend((child, node) for child in reversed(node.children))
    return None


def _items(ul):
    return [li.text().strip() for li in ul.descendants() if li.tag == "li" and li.text().strip()]


def subjects(page_id, html):
    if not html:
        return []
    root = parse(html)
    doc = list(root.descendants())
    position = {id(e): i for i, e in enumerate(doc)}
    box = _wrapper_of_first_text(root, "subjects taught")
    if box is None:
        box = next((e for e in doc if e.tag == "div" and (
            (e.attrs.get("data-testid") == "profiles-section-wrapper" and e.attrs.get("id") == "subjects")
            or e.attrs.get("data-testid") == "subjects")), None)
    rows = []
    if box is not None:
        for h3 in [e for e in box.descendants() if e.tag == "h3"]:
            category = h3.text().strip()
            if not category:
                continue
            later = doc[position[id(h3)] + 1:]
            ul = (next((e for e in later if e.tag == "ul" and "css-19cj1d2" in e.classes()), None)
                  or next((e for e in later if e.tag == "ul"), None))
            if ul is not None:
                rows += [(category, name) for name in _items(ul)]
    if not rows:
        seen = set()
        for div in [e for e in doc if e.tag == "div" and "css-ejuz3m" in e.classes()]:
            for h3 in [e for e in div.descendants() if e.tag == "h3"]:
                if id(h3) in seen:
                    continue
                seen.add(id(h3))
                category = h3.text().strip()
                if not category:
                    continue
                siblings = [k for k in h3.parent.children if isinstance(k, Element)]
                ul = next((s for s in siblings[siblings.index(h3) + 1:] if s.tag == "ul"), None)
                if ul is not None:
                    rows += [(category, name) for name in _items(ul)]
    return [(page_id, i, category, name) for i, (category, name) in enumerate(rows)]

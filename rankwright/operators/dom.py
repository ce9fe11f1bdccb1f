"""A small, lenient HTML tree and CSS-selector matcher used inside Spark tasks.

Pages are tokenised with the standard library's ``html.parser``. The tree is
built with forgiving rules so that captured pages never fail a job:

* void elements (``br``, ``img`` ...) never open;
* an end tag closes back to its nearest open element of the same name, or is
  ignored when there is none;
* the end of input closes everything still open;
* ``script`` and ``style`` bodies are raw text, so ``"</p>"`` inside a script
  does not close anything, and their text is not part of any element's text.

Only the selector forms the extraction profiles need are supported: type,
``.class``, ``#id``, ``[attr]``, ``[attr='v']``, ``[attr*='v']``,
``[attr^='v']``, ``[attr~='v']``, ``:nth-child(n)``, descendant and child
combinators, and comma-separated groups (matched in document order).
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT = frozenset(("script", "style", "template"))

# Tags as most pages write them: lower-case names, quoted values without
# entities. They are read in one step; all others go the parser's own way.
PLAIN_START = re.compile(r'''<([a-z][a-z0-9]*)((?: [a-z][a-z0-9-]*="[^"&]*")*)>''')
PLAIN_ATTRIBUTE = re.compile(r''' ([a-z][a-z0-9-]*)="([^"]*)"''')
PLAIN_END = re.compile(r"</([a-z][a-z0-9]*)>")
#: Elements whose content a parser may read by other rules.
SPECIAL = frozenset("iframe noembed noframes noscript plaintext script style textarea title xmp".split())


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "classes", "order", "idx", "end", "doc", "lines")

    def __init__(self, tag, attrs, classes, parent, doc):
        self.tag = tag
        self.attrs = attrs
        self.classes = classes
        self.children = []
        self.parent = parent
        # Elements are made in document order; ``end`` grows when a container closes.
        self.order = self.idx = len(doc)
        self.end = self.idx + 1
        self.doc = doc
        doc.append(self)
        self.lines = None
        if parent is not None:
            parent.children.append(self)

    def text_nodes(self):
        """Text nodes below this element in document order, skipping raw-text bodies."""
        out = []
        stack = list(reversed(self.children))
        while stack:
            n = stack.pop()
            if type(n) is str:
                out.append(n)
            elif n.tag not in RAW_TEXT:
                stack.extend(reversed(n.children))
        return out

    def text(self):
        return "".join(self.text_nodes())


def _classes(attrs):
    return tuple((attrs.get("class") or "").split())


def _plain_tag(source):
    """``(name, attributes, classes)`` of a plain tag, without the last two if
    it ends an element; None for other markup."""
    if m := PLAIN_END.fullmatch(source):
        return m[1], None, None
    m = PLAIN_START.fullmatch(source)
    if m is None or m[1] in SPECIAL:
        return None
    attrs = dict(PLAIN_ATTRIBUTE.findall(m[2]))
    return m[1], attrs, _classes(attrs)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, (), None, [])
        self.stack = [self.root]
        self.plain = {}  # plain tags with no attribute but a class: few different ones make up most of a page

    def updatepos(self, i, j):
        """Line numbers aren't needed, so no line breaks are counted."""
        return j

    def parse_starttag(self, i):
        """Read plain tags and the text between them, up to other markup."""
        raw, plain, stack, doc, at = self.rawdata, self.plain, self.stack, self.root.doc, i
        while True:
            end = raw.find(">", at) + 1
            source = raw[at:end]
            found = plain.get(source)
            if found is None:
                found = _plain_tag(source)
                if found is None:
                    return at if at > i else super().parse_starttag(i)
                if not found[1] or found[1].keys() == {"class"}:
                    plain[source] = found
            tag, attrs, classes = found
            if attrs is None:
                if stack[-1].tag == tag:
                    stack.pop().end = len(doc)
                else:
                    self.handle_endtag(tag)
            else:
                self.open(tag, attrs, classes)
            at = raw.find("<", end)
            if at < 0:
                return end
            if at > end:
                self.handle_data(unescape(raw[end:at]))

    def parse_endtag(self, i):
        m = PLAIN_END.match(self.rawdata, i)
        if m is None or self.cdata_elem is not None:
            return super().parse_endtag(i)
        self.handle_endtag(m[1])
        return m.end()

    def handle_starttag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        self.open(tag, attrs, _classes(attrs))

    def open(self, tag, attrs, classes):
        stack = self.stack
        node = Node(tag, attrs, classes, stack[-1], self.root.doc)
        if tag not in VOID:
            stack.append(node)

    def handle_startendtag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        Node(tag, attrs, _classes(attrs), self.stack[-1], self.root.doc)

    def handle_endtag(self, tag):
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                self.close_from(i)
                return

    def close_from(self, i):
        """Close the open elements from the ``i``-th on."""
        end = len(self.root.doc)
        for node in self.stack[i:]:
            node.end = end
        del self.stack[i:]

    def handle_comment(self, data):
        """A comment ends the text node before it."""
        kids = self.stack[-1].children
        if kids and type(kids[-1]) is str and kids[-1]:
            kids.append("")

    def handle_data(self, data):
        kids = self.stack[-1].children
        if kids and type(kids[-1]) is str:
            kids[-1] += data
        else:
            kids.append(data)


def parse(html: str) -> Node:
    """Parse HTML text into a tree rooted at a synthetic ``#root`` node."""
    b = _Builder()
    b.feed(html)
    b.close()
    b.close_from(0)
    return b.root


def release(root: Node) -> None:
    """Take a tree apart that is no longer needed.

    Elements and their parents refer to each other, so an abandoned tree would
    stay in memory until the next full garbage collection.
    """
    for n in root.doc:
        n.parent = None
    root.doc.clear()


# ---------------------------------------------------------------- selectors

_TOKEN = re.compile(
    r"""\s*(?:
      (?P<comb>[>+~])\s* |
      (?P<tag>[a-zA-Z][\w-]*|\*) |
      \.(?P<cls>[\w-]+) |
      \#(?P<id>[\w-]+) |
      \[\s*(?P<an>[\w-]+)\s*(?:(?P<op>[*^$~|]?=)\s*(?:'(?P<v1>[^']*)'|"(?P<v2>[^"]*)"|(?P<v3>[^\]\s]+))\s*)?\] |
      :nth-child\(\s*(?P<nth>\d+)\s*\)
    )""",
    re.X,
)


class _Compound:
    __slots__ = ("tag", "classes", "id", "attrs", "nth")

    def __init__(self):
        self.tag = None
        self.classes = []
        self.id = None
        self.attrs = []
        self.nth = None

    def matches(self, n: Node) -> bool:
        if self.tag is not None and n.tag != self.tag:
            return False
        if self.id is not None and n.attrs.get("id") != self.id:
            return False
        for c in self.classes:
            if c not in n.classes:
                return False
        for name, op, val in self.attrs:
            v = n.attrs.get(name)
            if v is None:
                return False
            if op is None:
                continue
            if op == "=" and v != val:
                return False
            if op == "*=" and (not val or val not in v):
                return False
            if op == "^=" and (not val or not v.startswith(val)):
                return False
            if op == "$=" and (not val or not v.endswith(val)):
                return False
            if op == "~=" and val not in v.split():
                return False
        if self.nth is not None:
            p = n.parent
            if p is None:
                return False
            idx = 0
            for c in p.children:
                if type(c) is Node:
                    idx += 1
                    if c is n:
                        break
            if idx != self.nth:
                return False
        return True


def _parse_complex(text: str):
    """One comma-free selector -> list of (combinator, compound), left to right."""
    parts = []
    comb = None
    cur = None
    pos = 0
    text = text.strip()
    while pos < len(text):
        if text[pos].isspace():
            j = pos
            while j < len(text) and text[j].isspace():
                j += 1
            if cur is not None and j < len(text) and text[j] not in ">+~":
                parts.append((comb, cur))
                comb, cur = " ", None
            pos = j
            continue
        m = _TOKEN.match(text, pos)
        if not m or m.end() == pos:
            raise ValueError(f"unsupported selector: {text!r}")
        pos = m.end()
        if m.group("comb"):
            if cur is not None:
                parts.append((comb, cur))
            comb, cur = m.group("comb"), None
            continue
        if cur is None:
            cur = _Compound()
        if m.group("tag"):
            cur.tag = None if m.group("tag") == "*" else m.group("tag").lower()
        elif m.group("cls"):
            cur.classes.append(m.group("cls"))
        elif m.group("id"):
            cur.id = m.group("id")
        elif m.group("an"):
            val = m.group("v1")
            if val is None:
                val = m.group("v2")
            if val is None:
                val = m.group("v3")
            cur.attrs.append((m.group("an").lower(), m.group("op"), val))
        elif m.group("nth"):
            cur.nth = int(m.group("nth"))
    if cur is not None:
        parts.append((comb, cur))
    return parts


def _first_test(parts):
    """``(tag, class, rest)`` of a complex selector; ``rest`` is None if tag and class say it all."""
    last = parts[-1][1]
    simple = len(parts) == 1 and len(last.classes) < 2 and last.id is None and not last.attrs and last.nth is None
    return last.tag, last.classes[0] if last.classes else None, None if simple else parts


class Selector:
    """A compiled comma-separated selector group."""

    def __init__(self, text: str):
        self.text = text
        self.alternatives = [_parse_complex(p) for p in _split_commas(text)]
        last_tags = {parts[-1][1].tag for parts in self.alternatives}
        # Tags the matched element can have; None when any tag can match.
        self.tags = None if None in last_tags else frozenset(last_tags)
        # Tag and class that an alternative's element must have (None: any), and
        # what is left to check. Most elements fail here, without a function call.
        self.tests = [_first_test(parts) for parts in self.alternatives]

    def _match_complex(self, parts, n: Node, scope: Node) -> bool:
        i = len(parts) - 1
        if not parts[i][1].matches(n):
            return False
        return self._match_left(parts, i, n, scope)

    def _match_left(self, parts, i, n, scope) -> bool:
        if i == 0:
            return True
        comb = parts[i][0]
        want = parts[i - 1][1]
        if comb == ">":
            p = n.parent
            if p is None or p.tag == "#root":
                return False
            return want.matches(p) and self._match_left(parts, i - 1, p, scope)
        if comb in ("+", "~"):
            sibs = [c for c in n.parent.children if type(c) is Node] if n.parent else []
            k = sibs.index(n)
            cands = sibs[k - 1:k] if comb == "+" and k > 0 else (sibs[:k] if comb == "~" else [])
            for s in reversed(cands):
                if want.matches(s) and self._match_left(parts, i - 1, s, scope):
                    return True
            return False
        p = n.parent
        while p is not None and p.tag != "#root":
            if want.matches(p) and self._match_left(parts, i - 1, p, scope):
                return True
            p = p.parent
        return False

    # Ancestors named by combinators may lie outside the scope: only the
    # candidates are limited to the scope's descendants.
    def matches(self, n: Node, scope: Node | None = None) -> bool:
        if self.tags is not None and n.tag not in self.tags:
            return False
        for parts in self.alternatives:
            if self._match_complex(parts, n, scope):
                return True
        return False

    def select(self, scope: Node, boundary: str | None = None):
        """All matching descendants of ``scope`` in document order.

        With ``boundary`` set to a tag name, elements inside a nested element
        of that tag are left out (the rows of a table, not of its inner tables).
        """
        out = []
        doc, i, end = scope.doc, scope.idx + 1, scope.end
        tags, tests = self.tags, self.tests
        while i < end:
            n = doc[i]
            if tags is None or n.tag in tags:
                for tag, cls, rest in tests:
                    if ((tag is None or n.tag == tag) and (cls is None or cls in n.classes)
                            and (rest is None or self._match_complex(rest, n, scope))):
                        out.append(n)
                        break
            i = n.end if (boundary is not None and n.tag == boundary) else i + 1
        return out

    def first(self, scope: Node):
        """The first matching descendant of ``scope``."""
        return self._first(scope, scope.end)

    def after(self, n: Node):
        """The first match after the start of ``n``, anywhere later in the page."""
        return self._first(n, len(n.doc))

    def _first(self, scope: Node, end: int):
        doc, tags, tests = scope.doc, self.tags, self.tests
        for i in range(scope.idx + 1, end):
            n = doc[i]
            if tags is not None and n.tag not in tags:
                continue
            for tag, cls, rest in tests:
                if ((tag is None or n.tag == tag) and (cls is None or cls in n.classes)
                        and (rest is None or self._match_complex(rest, n, scope))):
                    return n
        return None


def _split_commas(text: str):
    out, depth, cur, quote = [], 0, [], None
    for ch in text:
        if quote:
            cur.append(ch)
            if ch == quote:
                quote = None
            continue
        if ch in "'\"":
            quote = ch
        elif ch in "[(":
            depth += 1
        elif ch in "])":
            depth -= 1
        elif ch == "," and depth == 0:
            out.append("".join(cur))
            cur = []
            continue
        cur.append(ch)
    out.append("".join(cur))
    return [p for p in (s.strip() for s in out) if p]


_CACHE: dict[str, Selector] = {}


def selector(text: str) -> Selector:
    s = _CACHE.get(text)
    if s is None:
        s = _CACHE[text] = Selector(text)
    return s


# ------------------------------------------------------------ text helpers


def raw_text(n: Node) -> str:
    """Concatenated text with the ends stripped."""
    return n.text().strip()


def lines(n: Node) -> list[str]:
    """Each text node stripped and split on line breaks, pieces stripped, blanks dropped."""
    out = []
    for t in n.text_nodes():
        t = t.strip()
        if not t:
            continue
        for piece in t.split("\n"):
            piece = piece.strip()
            if piece:
                out.append(piece)
    return out


def glued(n: Node) -> str:
    """Stripped text nodes joined with nothing."""
    return "".join(t.strip() for t in n.text_nodes())


BLOCK = frozenset(
    "address article aside blockquote dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table tbody thead tfoot tr td th ul".split()
)


def visible_lines(n: Node) -> list[str]:
    """An approximation of a browser's rendered text, as lines: blocks and
    ``br`` break lines, runs of white space collapse, hidden bodies are skipped."""
    if n.lines is not None:  # several selectors often match one element
        return n.lines
    parts: list[str] = []
    stack = n.children[::-1]
    while stack:
        item = stack.pop()
        if type(item) is str:
            parts.append(item)
        elif item.tag == "br":
            parts.append("\n")
        elif item.tag not in RAW_TEXT:
            if item.tag in BLOCK:
                parts.append("\n")
                stack.append("\n")
            stack += item.children[::-1]
    n.lines = [" ".join(words) for line in "".join(parts).split("\n") if (words := line.split())]
    return n.lines


def walk_text(root: Node):
    """Document-order events below ``root``: ``(True, text, parent)`` for a
    text node and ``(False, element, None)`` for an element start."""
    stack = [(c, root) for c in reversed(root.children)]
    while stack:
        n, parent = stack.pop()
        if type(n) is str:
            yield True, n, parent
        else:
            yield False, n, None
            if n.tag not in RAW_TEXT:
                stack.extend((c, n) for c in reversed(n.children))

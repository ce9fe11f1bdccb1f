"""The one Python stage of extraction: match elements of each page, once.

``match(df, request)`` runs a single ``mapInArrow`` pass. Each page's HTML is
tokenised once and the named requests are evaluated against the tree. The
result is one output row per input row, carrying the requested raw text,
lines and attributes as ordered arrays of structs. No value decisions are
taken here: picking, fallbacks, typing and merging are Spark expressions
applied to these columns afterwards, so extraction adds no shuffle.

A request is a mapping ``name -> spec`` built from the classes below, e.g.::

    {"tables": All("table", id=Attr("id"), n_tr=Count("tr"))}
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from . import dom

#: Bytes of HTML that are matched at once; a longer page is a group of its own.
GROUP_BYTES = 1 << 20


class Spec:
    def spark_type(self) -> T.DataType:
        raise NotImplementedError

    def eval(self, node, root):
        raise NotImplementedError


class Text(Spec):
    """Concatenated text with the ends stripped."""

    def spark_type(self):
        return T.StringType()

    def eval(self, node, root):
        return dom.raw_text(node)


class Lines(Spec):
    """Text nodes, each stripped and split on line breaks, blanks dropped."""

    def spark_type(self):
        return T.ArrayType(T.StringType())

    def eval(self, node, root):
        return dom.lines(node)


class SplitLines(Spec):
    """The whole text split on line breaks, pieces stripped, blanks dropped."""

    def spark_type(self):
        return T.ArrayType(T.StringType())

    def eval(self, node, root):
        return [p.strip() for p in node.text().split("\n") if p.strip()]


class Glued(Spec):
    """Stripped text nodes joined with nothing."""

    def spark_type(self):
        return T.StringType()

    def eval(self, node, root):
        return dom.glued(node)


class VisibleLines(Spec):
    """Lines of the element's rendered text (blocks and ``br`` break lines)."""

    def spark_type(self):
        return T.ArrayType(T.StringType())

    def eval(self, node, root):
        return dom.visible_lines(node)


class VisibleText(Spec):
    """The element's rendered text: its visible lines joined by line breaks."""

    def spark_type(self):
        return T.StringType()

    def eval(self, node, root):
        return "\n".join(dom.visible_lines(node))


class OwnText(Spec):
    """The element's own text nodes (direct children only), unstripped."""

    def spark_type(self):
        return T.ArrayType(T.StringType())

    def eval(self, node, root):
        return [c for c in node.children if type(c) is str]


class Order(Spec):
    """The element's position in document order, for merging match lists."""

    def spark_type(self):
        return T.IntegerType()

    def eval(self, node, root):
        return node.order


class Attr(Spec):
    def __init__(self, name: str):
        self.name = name

    def spark_type(self):
        return T.StringType()

    def eval(self, node, root):
        return node.attrs.get(self.name)


class Classes(Spec):
    def spark_type(self):
        return T.ArrayType(T.StringType())

    def eval(self, node, root):
        return list(node.classes)


class Count(Spec):
    def __init__(self, sel: str, boundary: str | None = None):
        self.sel, self.boundary = sel, boundary

    def spark_type(self):
        return T.IntegerType()

    def eval(self, node, root):
        return len(dom.selector(self.sel).select(node, self.boundary))


class _Struct(Spec):
    def __init__(self, fields: dict):
        self.fields = fields

    def struct_type(self):
        return T.StructType(
            [T.StructField(k, v.spark_type(), True) for k, v in self.fields.items()]
        )

    def row(self, node, root):
        if node is None:
            return None
        return {k: v.eval(node, root) for k, v in self.fields.items()}


class All(_Struct):
    """Every match below the node, in document order."""

    def __init__(self, sel: str, boundary: str | None = None, **fields):
        super().__init__(fields)
        self.sel, self.boundary = sel, boundary

    def spark_type(self):
        return T.ArrayType(self.struct_type())

    def eval(self, node, root):
        return [self.row(n, root) for n in dom.selector(self.sel).select(node, self.boundary)]


class First(_Struct):
    """The first match below the node, or null."""

    def __init__(self, sel: str, **fields):
        super().__init__(fields)
        self.sel = sel

    def spark_type(self):
        return self.struct_type()

    def eval(self, node, root):
        return self.row(dom.selector(self.sel).first(node), root)


class FirstOf(_Struct):
    """The first match of the first selector that matches at all. Each
    choice is ``(selector, up)``: the element taken is the match's ancestor
    ``up`` levels above it (0 for the match itself), which expresses "a div
    having a child div with a label span" as the grandparent of that span."""

    def __init__(self, choices: list[tuple[str, int]], **fields):
        super().__init__(fields)
        self.choices = list(choices)

    def spark_type(self):
        return self.struct_type()

    def eval(self, node, root):
        for sel, up in self.choices:
            found = dom.selector(sel).first(node)
            for _ in range(up):
                found = found.parent if found is not None else None
            if found is not None and found.tag != "#root":
                return self.row(found, root)
        return None


class Nth(_Struct):
    """The n-th (0-based) match below the node, or null."""

    def __init__(self, sel: str, n: int, boundary: str | None = None, **fields):
        super().__init__(fields)
        self.sel, self.n, self.boundary = sel, n, boundary

    def spark_type(self):
        return self.struct_type()

    def eval(self, node, root):
        found = dom.selector(self.sel).select(node, self.boundary)
        return self.row(found[self.n], root) if len(found) > self.n else None


class NextInDocument(_Struct):
    """The first element after the node, anywhere later in the page, matching."""

    def __init__(self, sel: str, **fields):
        super().__init__(fields)
        self.sel = sel

    def spark_type(self):
        return self.struct_type()

    def eval(self, node, root):
        return self.row(dom.selector(self.sel).after(node), root)


class NextSibling(_Struct):
    """The first following sibling element matching."""

    def __init__(self, sel: str, **fields):
        super().__init__(fields)
        self.sel = sel

    def spark_type(self):
        return self.struct_type()

    def eval(self, node, root):
        s = dom.selector(self.sel)
        p = node.parent
        if p is None:
            return None
        sibs = p.children
        k = sibs.index(node)
        for e in sibs[k + 1:]:
            if type(e) is dom.Node and s.matches(e):
                return self.row(e, root)
        return None


class Ancestor(_Struct):
    """The nearest enclosing element matching ``sel``."""

    def __init__(self, sel: str, **fields):
        super().__init__(fields)
        self.sel = sel

    def spark_type(self):
        return self.struct_type()

    def eval(self, node, root):
        s = dom.selector(self.sel)
        p = node.parent
        while p is not None and p.tag != "#root":
            if s.matches(p):
                return self.row(p, root)
            p = p.parent
        return None


class LabelNext(_Struct):
    """For each label: the first following sibling ``div`` of a ``div`` that
    has a direct text node equal to the label, taking labelled divs in
    document order until one has such a sibling."""

    def __init__(self, labels: dict, **fields):
        super().__init__(fields)
        self.labels = dict(labels)

    def spark_type(self):
        t = self.struct_type()
        return T.StructType([T.StructField(k, t, True) for k in self.labels])

    def eval(self, node, root):
        out = {}
        for key, label in self.labels.items():
            found = None
            for e in node.doc[node.idx + 1:node.end]:
                if e.tag == "div" and any(type(c) is str and c == label for c in e.children):
                    sibs = [c for c in e.parent.children if type(c) is dom.Node]
                    nxt = next((c for c in sibs[sibs.index(e) + 1:] if c.tag == "div"), None)
                    if nxt is not None:
                        found = self.row(nxt, root)
                        break
            out[key] = found
        return out


class TextAncestor(_Struct):
    """The nearest enclosing element matching ``sel`` of the first text node
    that contains ``needle`` (case ignored)."""

    def __init__(self, needle: str, sel: str, **fields):
        super().__init__(fields)
        self.needle, self.sel = needle.lower(), sel

    def spark_type(self):
        return self.struct_type()

    def eval(self, node, root):
        s = dom.selector(self.sel)
        stack = [(c, node) for c in reversed(node.children)]
        while stack:
            n, parent = stack.pop()
            if type(n) is str:
                if self.needle in n.lower():
                    p = parent
                    while p is not None and p.tag != "#root":
                        if s.matches(p):
                            return self.row(p, root)
                        p = p.parent
                    return None
            elif n.tag not in dom.RAW_TEXT:
                stack += [(c, n) for c in n.children[::-1]]
        return None


class TextNextEach(Spec):
    """For each needle (case kept): the first element matching ``sel`` after
    the first text node that contains it, anywhere later in the page. All
    needles are found in one walk over the page."""

    def __init__(self, needles: dict, sel: str, **fields):
        self.needles = dict(needles)
        self.sel = sel
        self.item = _Struct(fields)

    def spark_type(self):
        t = self.item.struct_type()
        return T.StructType([T.StructField(k, t, True) for k in self.needles])

    def eval(self, node, root):
        s = dom.selector(self.sel)
        waiting = dict(self.needles)
        found = {}
        armed = []
        for is_text, item, _ in dom.walk_text(node):
            if is_text:
                for key, needle in list(waiting.items()):
                    if needle in item:
                        armed.append(key)
                        del waiting[key]
            elif armed and s.matches(item):
                row = self.item.row(item, root)
                for key in armed:
                    found[key] = row
                armed = []
            if not waiting and not armed:
                break
        return {k: found.get(k) for k in self.needles}


class Page(_Struct):
    """Fields of the page itself (the synthetic root)."""

    def __init__(self, **fields):
        super().__init__(fields)

    def spark_type(self):
        return self.struct_type()

    def eval(self, node, root):
        return self.row(node, root)


def request_schema(request: dict) -> T.StructType:
    return T.StructType([T.StructField(k, v.spark_type(), True) for k, v in request.items()])


def _evaluate(html, request):
    if html is None:
        return {k: None for k in request}
    root = None
    try:
        root = dom.parse(html)
        return {k: spec.eval(root, root) for k, spec in request.items()}
    except (AssertionError, RecursionError, ValueError):  # markup beyond the parser: the whole page counts as failed
        return {k: None for k in request}
    finally:
        if root is not None:
            dom.release(root)


def page_groups(batch, column: int) -> Iterator:
    """The rows of an Arrow batch in parts of :data:`GROUP_BYTES` of HTML or little more.

    Matches take many times the room of the HTML they come from, so a task's
    memory depends on these parts and not on how many pages arrive at once.
    """
    import pyarrow.compute as pc

    start = total = 0
    for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist(), 1):
        total += n or 0
        if total >= GROUP_BYTES or i == batch.num_rows:
            yield batch.slice(start, i - start)
            start, total = i, 0


def match(df: DataFrame, request: dict, html_col: str = "html", keep: list[str] | None = None,
          spread_input: bool = True) -> DataFrame:
    """One output row per input row: ``keep`` columns plus one column per request.

    ``spread_input`` lets a scan with fewer splits than cores be spread first
    (see :func:`spread`). Pass False for an input that comes out of a shuffle:
    its partition count is only known once the shuffle has run, and asking for
    it would run the shuffle an extra time."""
    import pyarrow as pa
    from pyspark import cloudpickle
    from pyspark.sql.pandas.types import to_arrow_schema

    # Ship this package with the task so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])

    keep = list(keep) if keep is not None else [c for c in df.columns if c != html_col]
    src = df.select(*keep, html_col)
    out_schema = T.StructType(
        [src.schema[c] for c in keep] + list(request_schema(request).fields)
    )
    arrow_schema = to_arrow_schema(out_schema)
    names = list(request)
    n_keep = len(keep)

    def run(batches):
        for batch in (part for whole in batches for part in page_groups(whole, n_keep)):
            htmls = batch.column(n_keep).to_pylist()
            rows = [_evaluate(h, request) for h in htmls]
            cols = [batch.column(i) for i in range(n_keep)]
            for j, k in enumerate(names):
                cols.append(pa.array([r[k] for r in rows], type=arrow_schema.field(n_keep + j).type))
            yield pa.RecordBatch.from_arrays(
                [c.cast(arrow_schema.field(i).type) for i, c in enumerate(cols)],
                schema=arrow_schema,
            )

    return (spread(src) if spread_input else src).mapInArrow(run, out_schema)


def spread(df: DataFrame) -> DataFrame:
    """Give the Python stage enough tasks.

    A large scan already has many splits and is left alone, so no shuffle is
    added at scale; a scan that arrives in fewer partitions than the cluster
    has cores (one small file) is spread round-robin first.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df

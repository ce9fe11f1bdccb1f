"""Groups of captures that share a page template.

A template shows in the kinds of elements a page is built from, not in its
text. Pages with the same markers are one case; cases are linked by an exact
set-similarity join, and linked cases form a group.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .dom import PLAIN_ATTRIBUTE, PLAIN_START, SPECIAL
from .history import linked_groups

#: Plain tags and the text between them, up to other markup or an element whose content has its own rules.
PLAIN_MARKUP = re.compile(
    rf'''(?:<(?!(?:{'|'.join(sorted(SPECIAL))})[ >])[a-z][a-z0-9]*(?: [a-z][a-z0-9-]*="[^"&]*")*>|</[a-z][a-z0-9]*>|[^<]+)++''')


class _Markers(HTMLParser):
    """Collects the element name and class set of every start tag."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: set[str] = set()

    def parse_starttag(self, i: int) -> int:
        """Read plain markup in one step and each different tag in it once."""
        plain = PLAIN_MARKUP.match(self.rawdata, i)
        if plain is None:
            return super().parse_starttag(i)
        for tag, attrs in set(PLAIN_START.findall(plain[0])):
            self.handle_starttag(tag, PLAIN_ATTRIBUTE.findall(attrs))
        return plain.end()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        classes = next((v for k, v in attrs if k == "class"), None) or ""
        self.found.add(" ".join([tag, *sorted(set(classes.split()))]))


def markers(html: str | None) -> list[str]:
    """The page's distinct markers, sorted."""
    reader = _Markers()
    reader.feed(html or "")
    reader.close()
    return sorted(reader.found)


def similar_sets(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of ids whose ``items`` share at least ``similarity`` of
    those that either has.

    Such sets share one of their first ``n - ceil(similarity * n) + 1`` items
    in any common order. With rare items first few sets meet there.
    """
    items = sets.select("id", F.size("items").alias("n"), F.explode("items").alias("item"))
    uses = items.groupBy("item").agg(F.count(F.lit(1)).alias("uses"))
    ordered = items.join(uses, "item").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("uses", "item"))).alias("o"))
    kept = F.col("n") - F.ceil(F.col("n") * similarity - 1e-9).cast("int") + 1
    first = materialize(ordered.select("id", "n", F.explode(F.slice("o.item", F.lit(1), kept)).alias("item")))
    met = first.toDF("a", "na", "item").join(first.toDF("b", "nb", "item"), "item").where(
        (F.col("a") < F.col("b")) & (F.least("na", "nb") >= F.greatest("na", "nb") * similarity - 1e-9)).select("a", "b").distinct()
    side = sets.select("id", "items")
    both = met.join(side.toDF("a", "x"), "a").join(side.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common >= similarity * (F.size("x") + F.size("y") - common) - 1e-9).select("a", "b")


def page_template_groups(pages: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per page template: its least page id, pages, distinct URLs, and
    the first and last capture time. Pages without any element are left out."""
    from pyspark import cloudpickle

    # Ship this package with the task so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])

    @F.pandas_udf("array<string>")
    def found(html: pd.Series) -> pd.Series:
        return html.map(markers)

    # Filtered after it is stored: a filter on the markers before that would have them computed twice.
    marked = materialize(pages.where(F.col("html") != "").select("page_id", "url", "captured_at", found("html").alias("items"))).where(F.size("items") > 0)
    cases = materialize(marked.groupBy("items").agg(F.min("page_id").alias("id")))
    pair = F.concat_ws("/", "a", "b").alias("key")
    edges = similar_sets(cases, similarity).select(F.explode(F.array("a", "b")).alias("id"), pair)
    template = cases.join(linked_groups(cases.select("id"), edges), "id").select("items", F.col("label").alias("template_id"))
    return marked.join(template, "items").groupBy("template_id").agg(
        F.count(F.lit(1)).alias("pages"), F.countDistinct("url").alias("urls"), F.min("captured_at").alias("first_at"), F.max("captured_at").alias("last_at"))

"""Extraction from captured institution profile pages.

Every strategy is two parts: a *request* saying which elements to match
(evaluated once per page by :func:`rankwright.operators.match.match`) and
Spark expressions that turn the matched arrays into values. ``detail_records``
asks for every part in one request, so a page is tokenised once however many
strategies run. The selectors are one site's markup and live here as data.

Two rule sets exist. *Static* reads the HTML as served and tries every
fallback. *Rendered* follows what a browser-driven reader takes from the
shown page: its own title list, one chart section, the card selectors one
after another and labelled lines; its visible text is approximated from the
HTML (block elements and ``br`` break lines). Statistics and subjects use the
static rules in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.metrics import (
    classify_metric,
    clean_rank_text,
    clean_score_text,
    clip_description,
    metric_key,
    ordinal_position,
    stat_key,
)
from ..functions.text import last_wins_map, let, ustrip
from ..schemas import STRING_MAP
from .match import (
    All,
    Ancestor,
    Attr,
    Classes,
    Count,
    First,
    FirstOf,
    Glued,
    Lines,
    NextInDocument,
    LabelNext,
    NextSibling,
    Order,
    OwnText,
    Page,
    Text,
    TextAncestor,
    TextNextEach,
    VisibleLines,
    VisibleText,
    match,
)

# ------------------------------------------------------------ selectors
# Institution title, tried in this order; the first whose first match has text wins.
NAME_SELECTORS = [
    "h1.css-y89yc2",
    "[data-testid='institution-title']",
    "[data-testid='institution-page-header'] h1",
    "div.css-ejuz3m h1",
    "h1.profile-header__title",
    "h1.hero-title",
    ".profile-header h1",
    ".university-name",
    ".institution-name",
    "h1",
]
CHART = "div[data-testid='RankingOverviewChart'], div.css-1heidyz"
CHART_LABELS = ".barlabel-text, div[role='rowheader'], div.css-1kroxql"
CHART_SCORES = ".barlabel-score, div[role='cell']"
# Score-chart labels read from the chart's glued text when nothing else matched.
CHART_PATTERNS = [
    ("overall", r"Overall\s+(\d+\.?\d*)"),
    ("teaching", r"Teaching\s+(\d+\.?\d*)"),
    ("research_environment", r"Research Environment\s+(\d+\.?\d*)"),
    ("research_quality", r"Research Quality\s+(\d+\.?\d*)"),
    ("industry", r"Industry\s+(\d+\.?\d*)"),
    ("international_outlook", r"International Outlook\s+(\d+\.?\d*)"),
]
CARDS = "div.css-q24je2, div.css-ze6z4k, div.css-ivje2h, div[role='tab'], div.chakra-card"
# The rendered profile reads the same card selectors one after another.
CARD_SELECTORS = ["div.css-q24je2", "div.css-ze6z4k", "div.css-ivje2h", "div[role='tab']", "div.chakra-card"]

# Rendered profile (the page as a browser shows it): title selectors in order.
RENDERED_NAME_SELECTORS = [
    "h1.css-y89yc2",
    "h1[data-testid='institution-title']",
    "[data-testid='institution-page-header'] h1",
    "div.css-ejuz3m h1",
    "h1",
]
# Rendered score chart: the one section read, first selector that matches;
# the last stands for "a div having a child div with a label span" (the
# grandparent of that span).
RENDERED_CHART_SECTIONS = [
    ("div.css-1heidyz", 0),
    ("div[data-testid='RankingOverviewChart']", 0),
    ("div.css-ejuz3m > div:nth-child(1)", 0),
    ("div > div > span.barlabel-text", 2),
]
RENDERED_CHART_ROWS = "div.css-1heidyz > div"
# Rendered chart patterns, read from the section's text when nothing else matched.
RENDERED_CHART_PATTERNS = [
    ("overall", r"Overall\s+(\d+\.?\d*)"),
    ("teaching", r"Teaching\s+(\d+\.?\d*)"),
    ("research", r"Research\s+(\d+\.?\d*)"),
    ("research_environment", r"Research Environment\s+(\d+\.?\d*)"),
    ("research_quality", r"Research Quality\s+(\d+\.?\d*)"),
    ("industry", r"Industry\s+(\d+\.?\d*)"),
    ("international_outlook", r"International Outlook\s+(\d+\.?\d*)"),
]
SECTIONS = "div.rankings-section, div.css-ejuz3m > div:nth-child(1)"
ITEMS = "div.css-11m5q9m, div.css-1dvz8m0"
LOOSE_SPANS = "span.barlabel-text, span.barlabel-score"
# Labels whose score is the first later sibling with "score" or "value" in its class.
LOOSE_LABELS = "span.barlabel-text, td.ranking-label, div.ranking-name"
LOOSE_VALUES = "[class*='score'], [class*='value']"
LOOSE_ROWS = "div.css-11m5q9m, div.css-1dvz8m0, div[role='row']"
ADJACENT_CONTAINERS = ["div[data-testid='keyStats']", "div.css-ejuz3m", "div.css-1heidyz"]
WRAPPER = "div[data-testid*='profiles-section-wrapper']"
STATS_CONTAINERS = "div[data-testid='keyStats'], div[id='keyStats'], div[data-testid='profiles-section-wrapper']"
# The four known statistics: label on the page -> key.
KNOWN_STATS = [
    ("Student total", "student_total"),
    ("Student gender ratio", "student_gender_ratio"),
    ("International student percentage", "international_student_percentage"),
    ("Students per staff", "students_per_staff"),
]
SUBJECTS_DIRECT = "div[data-testid='profiles-section-wrapper'][id='subjects'], div[data-testid='subjects']"
SUBJECT_ITEMS = ".subject-item, .discipline, .subject-rank, .subject"
SUBJECT_NAME = ".subject-name, .discipline-name, h3, h4, .name"
SUBJECT_RANK = ".subject-rank, .rank, .position"
SUBJECT_SCORE = ".subject-score, .score"
LOCATION = ".location, .address, .country"
DESCRIPTION = ".description, .about, .overview"
DEFAULT_PUBLISHER = "rankings.example"

ENTRIES = "array<struct<key:string,value:string>>"

# ------------------------------------------------------------- requests


def _heads():
    items = All("li", text=Text())
    return All(
        "h3",
        text=Text(),
        list=NextInDocument("ul.css-19cj1d2", items=items),
        any_list=NextInDocument("ul", items=items),
    )


def _rendered_heads():
    """Category headings with the list right after each (rendered reading)."""
    return All("h3", text=VisibleText(), sibling=NextSibling("ul", items=All("li", text=VisibleText())))


# Rendered subjects: section containers tried after the heading's section.
RENDERED_SUBJECT_SECTIONS = [
    "div[data-testid='profiles-section-wrapper'][id='subjects']",
    "div[data-testid='section-subjects']",
    "div[data-testid='subjects']",
]
# Last resort: styled headings under any subjects block, looked up page-wide.
RENDERED_SUBJECT_HEADINGS = "div[data-testid*='subjects'] h3[class*='css-']"

# What the rendered statistics read inside a container: the item divs,
# else any div with a ``css-`` class, each as its rendered text.
_RENDERED_STATS_FIELDS = dict(items=All(ITEMS, text=VisibleText()), css_divs=All("div[class*='css-']", text=VisibleText()))

PARTS = {
    "name": lambda: {
        "names": Page(**{f"n{i}": First(sel, text=Text()) for i, sel in enumerate(NAME_SELECTORS)})
    },
    "chart": lambda: {
        "charts": All(
            CHART,
            labels=All(CHART_LABELS, text=Text()),
            scores=All(CHART_SCORES, text=Text()),
            rows=All("div > div", lines=Lines()),
            glued=Glued(),
        )
    },
    "cards": lambda: {"cards": All(CARDS, lines=Lines())},
    "sections": lambda: {
        "sections": All(SECTIONS, order=Order(), lines=Lines(), items=All(ITEMS, lines=Lines())),
        "section_tags": All(
            "section", order=Order(), h2=All("h2", text=Text()), lines=Lines(), items=All(ITEMS, lines=Lines())
        ),
    },
    "loose": lambda: {
        "spans": All(LOOSE_SPANS, order=Order(), text=Glued(), classes=Classes()),
        "loose_pairs": All(LOOSE_LABELS, text=Text(), value=NextSibling(LOOSE_VALUES, order=Order(), text=Text())),
        "loose_rows": All(LOOSE_ROWS, order=Order(), lines=Lines()),
        "label_rows": All("tr", order=Order(), labels=Count("td.ranking-label"), lines=Lines()),
    },
    "adjacent": lambda: {
        f"adjacent_{i}": All(sel, lines=VisibleLines()) for i, sel in enumerate(ADJACENT_CONTAINERS)
    },
    "stats": lambda: {
        "stats_heading": TextAncestor("Key Student Statistics", WRAPPER, items=All(ITEMS, lines=Lines()),
                                      divs=All("div", glued=Glued())),
        "stats_next": TextNextEach({key: label for label, key in KNOWN_STATS}, "div", text=Text()),
        "stats_containers": All(STATS_CONTAINERS, items=All(ITEMS, lines=Lines()), divs=All("div", glued=Glued())),
    },
    "subjects": lambda: {
        "subjects_heading": TextAncestor("Subjects Taught", WRAPPER, heads=_heads()),
        "subjects_direct": First(SUBJECTS_DIRECT, heads=_heads()),
        "subjects_fallback": All(
            "div.css-ejuz3m h3", text=Text(), sibling=NextSibling("ul", items=All("li", text=Text()))
        ),
    },
    "rendered_name": lambda: {
        "r_names": Page(**{f"n{i}": First(sel, text=VisibleText()) for i, sel in enumerate(RENDERED_NAME_SELECTORS)})
    },
    "rendered_chart": lambda: {
        "r_chart": FirstOf(
            RENDERED_CHART_SECTIONS,
            rows=All(RENDERED_CHART_ROWS, lines=VisibleLines()),
            labels=All(CHART_LABELS, text=VisibleText()),
            scores=All(CHART_SCORES, text=VisibleText()),
            text=VisibleText(),
        )
    },
    "rendered_stats": lambda: {
        "r_stats_heads": All("h2", own=OwnText(), wrapper=Ancestor(WRAPPER, **_RENDERED_STATS_FIELDS)),
        "r_stats_key": All("div[data-testid='keyStats']", **_RENDERED_STATS_FIELDS),
        "r_stats_wrap": All("div[data-testid='profiles-section-wrapper']", **_RENDERED_STATS_FIELDS),
        "r_stats_next": LabelNext({key: label for label, key in KNOWN_STATS}, text=VisibleText()),
    },
    "rendered_subjects": lambda: {
        "r_subj_heads": All("h2", own=OwnText(), wrapper=Ancestor(WRAPPER, heads=_rendered_heads())),
        **{f"r_subj_sec_{i}": First(sel, heads=_rendered_heads()) for i, sel in enumerate(RENDERED_SUBJECT_SECTIONS)},
        "r_subj_last": All(RENDERED_SUBJECT_HEADINGS, text=VisibleText()),
        "r_subj_all_h3": All("h3", own=OwnText(), sibling=NextSibling("ul", items=All("li", text=VisibleText()))),
    },
    "rendered_cards": lambda: {f"r_cards_{i}": All(sel, lines=VisibleLines()) for i, sel in enumerate(CARD_SELECTORS)},
    "ranked_subjects": lambda: {
        "subject_items": All(
            SUBJECT_ITEMS,
            text=Text(),
            name=First(SUBJECT_NAME, text=Text()),
            rank=First(SUBJECT_RANK, text=Text()),
            score=First(SUBJECT_SCORE, text=Text()),
        )
    },
    "info": lambda: {
        "location": First(LOCATION, text=Text()),
        "links": All("a", href=Attr("href")),
        "description": First(DESCRIPTION, text=Text()),
    },
}


def request(*parts: str) -> dict:
    out = {}
    for p in parts:
        out.update(PARTS[p]())
    return out


def matched(pages: DataFrame, *parts: str, keep=("page_id", "url"), spread_input: bool = True) -> DataFrame:
    """Match the named parts on each page; one row per page."""
    return match(pages, request(*parts), keep=list(keep), spread_input=spread_input)


# ---------------------------------------------------------- expressions


def _entry(key: Column, value: Column) -> Column:
    return F.struct(key.alias("key"), value.alias("value"))


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def name_value(profile: str = "static") -> Column:
    """First title selector whose first match has text, else ``Unknown``."""
    n = F.col("r_names" if profile == "rendered" else "names")
    count = len(RENDERED_NAME_SELECTORS if profile == "rendered" else NAME_SELECTORS)
    texts = [F.when(_nonempty(n[f"n{i}"]["text"]), n[f"n{i}"]["text"]) for i in range(count)]
    return F.coalesce(*texts, F.lit("Unknown"))


def _score_entry(key: str):
    """``v -> {key}_score entry`` when ``v`` is non-empty. A one-argument
    function: Spark reads a second lambda argument as the element index."""
    return lambda v: F.when(v != "", _entry(F.lit(f"{key}_score"), v))


def _chart_pairs(c: Column) -> Column:
    """Labels and scores of a chart paired by position, both non-empty."""
    zipped = F.arrays_zip(
        F.transform(c["labels"], lambda x: x["text"]).alias("l"),
        F.slice(F.transform(c["scores"], lambda x: x["text"]), 1, F.size(c["labels"])).alias("s"),
    )
    ok = F.filter(zipped, lambda z: _nonempty(z["l"]) & _nonempty(z["s"]))
    return F.transform(ok, lambda z: _entry(F.concat(metric_key(z["l"]), F.lit("_score")), z["s"]))


def chart_entries() -> Column:
    """Score-chart entries in the order they are found (later ones win)."""
    pairs = _chart_pairs

    def rows(c):
        two = F.filter(c["rows"], lambda r: (F.size(r["lines"]) >= 2) & F.get(r["lines"], 1).rlike(r"^[0-9.]+$"))
        return F.transform(two, lambda r: _entry(F.concat(metric_key(F.get(r["lines"], 0)), F.lit("_score")),
                                                 F.get(r["lines"], 1)))

    def patterns(c):
        found = [
            let(F.regexp_extract(c["glued"], p, 1), _score_entry(k))
            for k, p in CHART_PATTERNS
        ]
        return F.filter(F.array(*found), lambda e: e.isNotNull())

    def step(acc, c):
        # Pairs always; rows only when nothing was found so far; patterns
        # only when rows found nothing either.
        later = let(rows(c), lambda b: F.when(F.size(b) > 0, b).otherwise(patterns(c)))
        return let(F.concat(acc, pairs(c)), lambda a: F.when(F.size(a) > 0, a).otherwise(later))

    return F.aggregate(F.coalesce(F.col("charts"), F.array()), F.array().cast(ENTRIES), step)


def rendered_chart_entries() -> Column:
    """Score-chart entries as the rendered profile reads them: one section;
    with three or more rows, lines 1 and 2 of each row (no numeric check);
    otherwise labels paired with scores; failing both, the patterns on the
    section's text."""
    c = F.col("r_chart")
    rows = F.filter(F.coalesce(c["rows"], F.array()), lambda r: F.size(r["lines"]) >= 2)
    from_rows = F.transform(rows, lambda r: _entry(F.concat(metric_key(F.get(r["lines"], 0)), F.lit("_score")),
                                                   F.get(r["lines"], 1)))
    found = F.when(F.size(F.coalesce(c["rows"], F.array())) >= 3, from_rows).otherwise(_chart_pairs(c))
    patterns = F.filter(F.array(*[
        let(F.regexp_extract(c["text"], p, 1), _score_entry(k))
        for k, p in RENDERED_CHART_PATTERNS
    ]), lambda e: e.isNotNull())
    empty = F.array().cast(ENTRIES)
    return F.when(c.isNull(), empty).otherwise(let(found, lambda f: F.when(F.size(f) > 0, f).otherwise(patterns)))


def rendered_card_entries() -> Column:
    """Card positions with the card selectors read one after another."""
    return F.concat(*[card_entries(f"r_cards_{i}") for i in range(len(CARD_SELECTORS))])


def card_entries(column: str = "cards") -> Column:
    """``{key}_rank`` from cards: first line is the label, the first ordinal
    on a later line is the position."""

    def one(card):
        lines = card["lines"]
        later = F.filter(F.transform(F.slice(lines, 2, F.size(lines)), ordinal_position), lambda x: x.isNotNull())
        pos = F.get(later, 0)
        return F.when((F.size(lines) >= 2) & pos.isNotNull(),
                      _entry(F.concat(metric_key(F.get(lines, 0)), F.lit("_rank")), pos))

    return F.filter(F.transform(F.coalesce(F.col(column), F.array()), one), lambda e: e.isNotNull())


_RANKING_WORDS = r"(?i)rank|position|#|\d+(?:st|nd|rd|th)"


def _classified(items: Column, keep=None) -> Column:
    """Label/value items (lines 1 and 2) through the score-or-rank rule."""
    two = F.filter(items, lambda i: F.size(i["lines"]) >= 2)
    if keep is not None:
        two = F.filter(two, lambda i: keep(F.get(i["lines"], 0), F.get(i["lines"], 1)))
    out = F.transform(two, lambda i: classify_metric(metric_key(F.get(i["lines"], 0)), F.get(i["lines"], 1)))
    return F.filter(out, lambda e: e.isNotNull())


def ranking_sections() -> Column:
    """Ranking sections in document order: the marked divs and ``section``s
    whose ``h2`` mentions Rankings, kept when their text looks like rankings."""
    tagged = F.filter(
        F.coalesce(F.col("section_tags"), F.array()),
        lambda s: F.exists(s["h2"], lambda h: h["text"].contains("Rankings")),
    )
    divs = F.coalesce(F.col("sections"), F.array())
    merged = F.concat(
        F.transform(divs, lambda s: F.struct(s["order"].alias("order"), s["lines"].alias("lines"), s["items"].alias("items"))),
        F.transform(tagged, lambda s: F.struct(s["order"].alias("order"), s["lines"].alias("lines"), s["items"].alias("items"))),
    )
    ordered = F.array_sort(merged, lambda a, b: a["order"] - b["order"])
    return F.filter(ordered, lambda s: F.array_join(s["lines"], "\n").rlike(_RANKING_WORDS))


def section_entries() -> Column:
    """Label/value items inside ranking sections, filed as scores or ranks."""
    return F.flatten(F.transform(ranking_sections(), lambda s: _classified(s["items"])))


def _label_is_ranking(label: Column) -> Column:
    return F.lower(label).contains("rank") | F.lower(label).contains("position")


def free_text_entries() -> Column:
    """Within each ranking container: structured items whose label names a rank or position (or whose value
    starts with an ordinal); without any, every ``label: value`` and then
    ``label = value`` pair of its text whose label names a rank or position,
    filed as a score or a rank."""

    def one(s):
        items = _classified(
            s["items"], keep=lambda l, v: _label_is_ranking(l) | v.rlike(r"^[0-9]+(?:st|nd|rd|th)")
        )
        def pattern(p):
            # One line at a time, anchored: a line gives at most one pair and
            # long lines without a separator cost linear time.
            found = F.transform(s["lines"], lambda line: F.struct(
                F.regexp_extract(line, p, 1).alias("l"), F.regexp_extract(line, p, 2).alias("v")))
            z = F.transform(found, lambda x: F.struct(ustrip(x["l"]).alias("l"), ustrip(x["v"]).alias("v")))
            z = F.filter(z, lambda x: _label_is_ranking(x["l"]) & _nonempty(x["v"]))
            return F.filter(F.transform(z, lambda x: classify_metric(metric_key(x["l"]), x["v"])), lambda e: e.isNotNull())

        loose = F.concat(pattern(r"^:*([^:]+):\s*(.+)$"), pattern(r"^=*([^=]+)=\s*(.+)$"))
        return let(items, lambda it: F.when(F.size(it) > 0, it).otherwise(loose))

    return F.flatten(F.transform(ranking_sections(), one))


def loose_entries() -> Column:
    """Page-wide last resort: ``label=value`` spans, labels with a score beside them, then labelled rows."""
    pairs = F.filter(F.coalesce(F.col("loose_pairs"), F.array()),
                     lambda p: _nonempty(p["text"]) & ~p["text"].contains("=") & _nonempty(p["value"]["text"]))
    paired = F.transform(pairs, lambda p: p["value"]["order"])

    def span(sp):
        text = sp["text"]
        is_score = F.array_contains(sp["classes"], "score")
        suffix = F.when(is_score, F.lit("_score")).otherwise(F.lit("_rank"))
        label = ustrip(F.split(text, "=", 2)[0])
        value = ustrip(F.get(F.split(text, "=", 2), 1))
        bare_key = F.when(is_score, F.lit("overall_score")).otherwise(F.lit("rank_rank"))
        return (
            F.when(text.contains("="), _entry(F.concat(metric_key(label), suffix), value))
            .when(text.rlike(r"^[0-9.]+$") & ~F.array_contains(paired, sp["order"]), _entry(bare_key, text))
        )

    spans = F.filter(F.transform(F.coalesce(F.col("spans"), F.array()), span), lambda e: e.isNotNull())
    labelled = F.filter(F.coalesce(F.col("label_rows"), F.array()), lambda r: r["labels"] > 0)
    rows = F.concat(
        F.transform(F.coalesce(F.col("loose_rows"), F.array()), lambda r: F.struct(r["order"].alias("order"), r["lines"].alias("lines"))),
        F.transform(labelled, lambda r: F.struct(r["order"].alias("order"), r["lines"].alias("lines"))),
    )
    rows = F.array_sort(rows, lambda a, b: a["order"] - b["order"])
    picked = _classified(rows, keep=lambda l, v: F.lower(l).contains("rank") | v.rlike(r"^[0-9]+(?:st|nd|rd|th)"))
    scores = F.transform(pairs, lambda p: _entry(F.concat(metric_key(p["text"]), F.lit("_score")), p["value"]["text"]))
    return F.concat(spans, scores, picked)


def adjacent_entries() -> Column:
    """A label line naming a rank, position or score followed by a number or
    ordinal line; the ordinal suffix is removed before filing."""
    words = ["rank", "position", "score", "#"]

    def has_word(s):
        low = F.lower(s)
        out = None
        for w in words:
            out = low.contains(w) if out is None else out | low.contains(w)
        return out

    def per_container(c):
        lines = c["lines"]
        idx = F.sequence(F.lit(0), F.size(lines) - 2)
        pairs = F.transform(F.when(F.size(lines) >= 2, idx).otherwise(F.array().cast("array<int>")),
                            lambda i: F.struct(F.get(lines, i).alias("l"), F.get(lines, i + 1).alias("v")))
        ok = F.filter(pairs, lambda p: has_word(p["l"]) & p["v"].rlike(r"^[0-9.]+$|^[0-9]+(st|nd|rd|th)$"))
        ok = F.filter(ok, lambda p: has_word(F.array_join(lines, "\n")))
        return F.filter(
            F.transform(ok, lambda p: classify_metric(metric_key(p["l"]), F.regexp_replace(p["v"], "(st|nd|rd|th)$", ""))),
            lambda e: e.isNotNull(),
        )

    parts = [F.flatten(F.transform(F.coalesce(F.col(f"adjacent_{i}"), F.array()), per_container))
             for i in range(len(ADJACENT_CONTAINERS))]
    return F.concat(*parts)


def ranking_metrics_map(profile: str = "static") -> Column:
    """All strategies merged, later ones overwriting. Static: chart scores,
    cards, sections and free text, then the loose strategy only when all of
    them found nothing. Rendered: chart scores, cards, then labelled lines."""
    if profile == "rendered":
        return last_wins_map(F.concat(rendered_chart_entries(), rendered_card_entries(), adjacent_entries()))
    first = F.concat(chart_entries(), card_entries(), section_entries(), free_text_entries())
    return last_wins_map(let(first, lambda f: F.when(F.size(f) > 0, f).otherwise(loose_entries())))


def _container_stats(c: Column) -> Column:
    items = F.filter(c["items"], lambda i: F.size(i["lines"]) >= 2)
    pairs = F.transform(items, lambda i: _entry(stat_key(F.get(i["lines"], 0)), F.get(i["lines"], 1)))

    def from_div(d):
        g = d["glued"]
        total = F.regexp_extract(g, r"Student total\s*([\d,]+)", 1)
        ratio = F.regexp_extract(g, r"(?i)gender ratio\s*([^\n]+)", 1)
        intl = F.regexp_extract(g, r"International student percentage\s*(\d+%)", 1)
        return (
            F.when(g.contains("Student total"), F.when(total != "", _entry(F.lit("student_total"), total)))
            .when(F.lower(g).contains("gender ratio"), F.when(ratio != "", _entry(F.lit("student_gender_ratio"), ratio)))
            .when(g.contains("International student"),
                  F.when(intl != "", _entry(F.lit("international_student_percentage"), intl)))
        )

    texts = F.filter(F.transform(c["divs"], from_div), lambda e: e.isNotNull())
    return let(pairs, lambda p: F.when(F.size(p) > 0, p).otherwise(texts))


def _rendered_container_stats(c: Column) -> Column:
    """Entries of one statistics container as the rendered profile reads it:
    a known label takes the text after it (line breaks removed); any other
    multi-line item gives ``lower(line 1)`` with spaces as ``_`` -> line 2."""
    items = F.coalesce(c["items"], F.array())
    chosen = F.when(F.size(items) > 0, items).otherwise(F.coalesce(c["css_divs"], F.array()))

    def one(item):
        t = ustrip(item["text"])
        out = None
        for label, key in KNOWN_STATS:
            after = F.replace(ustrip(F.get(F.split(t, label), 1)), F.lit("\n"), F.lit(""))
            out = (F.when(t.contains(label), _entry(F.lit(key), after)) if out is None
                   else out.when(t.contains(label), _entry(F.lit(key), after)))
        lines = F.split(t, "\n")
        return out.when(t.contains("\n"), _entry(F.replace(F.lower(F.get(lines, 0)), F.lit(" "), F.lit("_")),
                                                  F.get(lines, 1)))

    return F.filter(F.transform(chosen, one), lambda e: e.isNotNull())


def rendered_key_stats_map() -> Column:
    """Student statistics as the rendered profile reads them: the section
    around the first "Key Student Statistics" heading that has one, else
    every keyStats container and then every section wrapper, else the div
    after each known label."""
    heads = F.filter(
        F.coalesce(F.col("r_stats_heads"), F.array()),
        lambda h: F.coalesce(F.get(h["own"], 0), F.lit("")).contains("Key Student Statistics") & h["wrapper"].isNotNull(),
    )
    first = F.coalesce(_rendered_container_stats(F.get(heads, 0)["wrapper"]), F.array().cast(ENTRIES))
    containers = F.concat(F.coalesce(F.col("r_stats_key"), F.array()), F.coalesce(F.col("r_stats_wrap"), F.array()))
    second = F.flatten(F.transform(containers, _rendered_container_stats))
    nxt = F.col("r_stats_next")
    third = F.filter(F.array(*[F.when(nxt[k].isNotNull(), _entry(F.lit(k), ustrip(nxt[k]["text"])))
                               for _, k in KNOWN_STATS]), lambda e: e.isNotNull())
    chosen = let(first, lambda a: F.when(F.size(a) > 0, a).otherwise(
        let(second, lambda b: F.when(F.size(b) > 0, b).otherwise(third))))
    return last_wins_map(chosen)


def key_stats_map() -> Column:
    """Student statistics: the heading's section, else the div after each
    known label, else every statistics container."""
    heading = F.col("stats_heading")
    first = F.when(heading.isNotNull(), _container_stats(heading)).otherwise(F.array().cast(ENTRIES))
    nxt = F.col("stats_next")
    second = F.filter(F.array(*[F.when(nxt[k].isNotNull(), _entry(F.lit(k), nxt[k]["text"])) for _, k in KNOWN_STATS]),
                      lambda e: e.isNotNull())
    third = F.flatten(F.transform(F.coalesce(F.col("stats_containers"), F.array()), _container_stats))
    chosen = let(first, lambda a: F.when(F.size(a) > 0, a).otherwise(
        let(second, lambda b: F.when(F.size(b) > 0, b).otherwise(third))))
    return last_wins_map(chosen)


def _subjects_from(container: Column) -> Column:
    heads = F.filter(container["heads"], lambda h: _nonempty(h["text"]))

    def one(h):
        lst = F.coalesce(h["list"], h["any_list"])
        items = F.filter(F.coalesce(lst["items"], F.array()), lambda i: _nonempty(i["text"]))
        return F.transform(items, lambda i: F.struct(h["text"].alias("category"), i["text"].alias("name")))

    return F.flatten(F.transform(heads, one))


def subjects_list() -> Column:
    """``(category, name)`` in page order, repeats kept."""
    container = F.coalesce(F.col("subjects_heading"), F.col("subjects_direct"))
    main = F.when(container.isNotNull(), _subjects_from(container))
    heads = F.filter(F.coalesce(F.col("subjects_fallback"), F.array()), lambda h: _nonempty(h["text"]))
    fb = F.flatten(
        F.transform(
            heads,
            lambda h: F.transform(
                F.filter(F.coalesce(h["sibling"]["items"], F.array()), lambda i: _nonempty(i["text"])),
                lambda i: F.struct(h["text"].alias("category"), i["text"].alias("name")),
            ),
        )
    )
    empty = F.array().cast("array<struct<category:string,name:string>>")
    main = F.coalesce(main, empty)
    return let(main, lambda a: F.when(F.size(a) > 0, a).otherwise(F.coalesce(fb, empty)))


def _rendered_subjects_from(section: Column) -> Column:
    heads = F.filter(F.coalesce(section["heads"], F.array()), lambda h: _nonempty(ustrip(h["text"])))

    def one(h):
        items = F.filter(F.coalesce(h["sibling"]["items"], F.array()), lambda i: _nonempty(ustrip(i["text"])))
        return F.transform(items, lambda i: F.struct(ustrip(h["text"]).alias("category"), ustrip(i["text"]).alias("name")))

    return F.flatten(F.transform(heads, one))


def rendered_subjects_list() -> Column:
    """``(category, name)`` as the rendered profile reads them: the section
    around the first "Subjects Taught" heading that has one, else the first
    of the subjects sections that yields any, else styled headings under a
    subjects block, each list found page-wide by its heading's text."""
    empty = F.array().cast("array<struct<category:string,name:string>>")
    heads = F.filter(
        F.coalesce(F.col("r_subj_heads"), F.array()),
        lambda h: F.coalesce(F.get(h["own"], 0), F.lit("")).contains("Subjects Taught") & h["wrapper"].isNotNull(),
    )
    first = F.coalesce(_rendered_subjects_from(F.get(heads, 0)["wrapper"]), empty)
    sections = [F.coalesce(_rendered_subjects_from(F.col(f"r_subj_sec_{i}")), empty)
                for i in range(len(RENDERED_SUBJECT_SECTIONS))]
    second = F.coalesce(*[F.when(F.size(x) > 0, x) for x in sections], empty)
    page_h3 = F.coalesce(F.col("r_subj_all_h3"), F.array())

    def by_heading(h):
        cat = ustrip(h["text"])
        # The first heading containing the text that has a list after it.
        target = F.get(F.filter(page_h3, lambda x: F.coalesce(F.get(x["own"], 0), F.lit("")).contains(cat)
                                & x["sibling"].isNotNull()), 0)
        items = F.filter(F.coalesce(target["sibling"]["items"], F.array()), lambda i: _nonempty(ustrip(i["text"])))
        return F.transform(items, lambda i: F.struct(cat.alias("category"), ustrip(i["text"]).alias("name")))

    last_heads = F.filter(F.coalesce(F.col("r_subj_last"), F.array()), lambda h: _nonempty(ustrip(h["text"])))
    third = F.coalesce(F.flatten(F.transform(last_heads, by_heading)), empty)
    return let(first, lambda a: F.when(F.size(a) > 0, a).otherwise(
        let(second, lambda b: F.when(F.size(b) > 0, b).otherwise(third))))


def ranked_subjects_list() -> Column:
    """Subject items with their own rank and score; nameless items dropped."""

    def one(it):
        first_line = ustrip(F.split(it["text"], "\n")[0])
        name = F.when(it["name"].isNotNull(), it["name"]["text"]).when(it["text"] != "", first_line)
        return F.struct(
            name.alias("name"),
            clean_rank_text(it["rank"]["text"]).alias("rank"),
            clean_score_text(it["score"]["text"]).alias("score"),
        )

    return F.filter(F.transform(F.coalesce(F.col("subject_items"), F.array()), one), lambda s: _nonempty(s["name"]))


def website(publisher: str) -> Column:
    hrefs = F.transform(F.coalesce(F.col("links"), F.array()), lambda a: a["href"])
    return F.get(F.filter(hrefs, lambda h: h.contains("www.") & ~h.contains(publisher)), 0)


def info_fields(publisher: str = DEFAULT_PUBLISHER) -> list[Column]:
    return [
        F.col("location.text").alias("location"),
        website(publisher).alias("website"),
        clip_description(F.col("description.text")).alias("description"),
    ]


# ----------------------------------------------------------------- jobs


def _long(df: DataFrame, entries: Column, key_name: str = "metric") -> DataFrame:
    """One row per page and key, later entries overwriting earlier ones."""
    m = df.select("page_id", last_wins_map(entries).alias("_m"))
    return m.select("page_id", F.explode("_m").alias(key_name, "value"))


PROFILES = ("static", "rendered")


def _check(profile: str) -> str:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, not {profile!r}")
    return profile


def detail_name(pages: DataFrame, profile: str = "static") -> DataFrame:
    return named_pages(pages, profile)


def named_pages(pages: DataFrame, profile: str = "static", spread_input: bool = True) -> DataFrame:
    """``(page_id, url, name)`` of every page."""
    part = "rendered_name" if _check(profile) == "rendered" else "name"
    m = matched(pages, part, spread_input=spread_input)
    return m.select("page_id", "url", name_value(profile).alias("name"))


def chart_scores(pages: DataFrame, profile: str = "static") -> DataFrame:
    if _check(profile) == "rendered":
        return _long(matched(pages, "rendered_chart"), rendered_chart_entries())
    return _long(matched(pages, "chart"), chart_entries())


def position_cards(pages: DataFrame, profile: str = "static") -> DataFrame:
    if _check(profile) == "rendered":
        return _long(matched(pages, "rendered_cards"), rendered_card_entries())
    return _long(matched(pages, "cards"), card_entries())


def section_metrics(pages: DataFrame) -> DataFrame:
    return _long(matched(pages, "sections"), section_entries())


def free_text_metrics(pages: DataFrame) -> DataFrame:
    return _long(matched(pages, "sections"), free_text_entries())


def loose_metrics(pages: DataFrame) -> DataFrame:
    return _long(matched(pages, "loose"), loose_entries())


def adjacent_line_metrics(pages: DataFrame) -> DataFrame:
    return _long(matched(pages, "adjacent"), adjacent_entries())


def ranking_metrics(pages: DataFrame, profile: str = "static") -> DataFrame:
    if _check(profile) == "rendered":
        m = matched(pages, *RENDERED_METRIC_PARTS)
    else:
        m = matched(pages, "chart", "cards", "sections", "loose")
    return m.select("page_id", F.explode(ranking_metrics_map(profile)).alias("metric", "value"))


def key_stats(pages: DataFrame, profile: str = "static") -> DataFrame:
    if _check(profile) == "rendered":
        m = matched(pages, "rendered_stats")
        return m.select("page_id", F.explode(rendered_key_stats_map()).alias("stat", "value"))
    m = matched(pages, "stats")
    return m.select("page_id", F.explode(key_stats_map()).alias("stat", "value"))


def subjects(pages: DataFrame, profile: str = "static") -> DataFrame:
    rendered = _check(profile) == "rendered"
    m = matched(pages, "rendered_subjects" if rendered else "subjects")
    found = rendered_subjects_list() if rendered else subjects_list()
    return m.select("page_id", F.posexplode(found).alias("item_pos", "s")).select(
        "page_id", F.col("item_pos").cast("int").alias("item_pos"), "s.category", "s.name"
    )


def ranked_subjects(pages: DataFrame) -> DataFrame:
    m = matched(pages, "ranked_subjects")
    return m.select("page_id", F.posexplode(ranked_subjects_list()).alias("item_pos", "s")).select(
        "page_id", F.col("item_pos").cast("int").alias("item_pos"), "s.name", "s.rank", "s.score"
    )


def additional_info(pages: DataFrame, publisher: str = DEFAULT_PUBLISHER) -> DataFrame:
    m = matched(pages, "info")
    return m.select("page_id", *info_fields(publisher))


NO_CAPTURE_ERROR = "no page content captured"
ALL_PARTS = ["name", "chart", "cards", "sections", "loose", "stats", "subjects", "info"]
RENDERED_METRIC_PARTS = ["rendered_chart", "rendered_cards", "adjacent"]
# The rendered record has no extra information.
RENDERED_PARTS = ["rendered_name", *RENDERED_METRIC_PARTS, "rendered_stats", "rendered_subjects"]


def detail_records(pages: DataFrame, publisher: str = DEFAULT_PUBLISHER, order_col: str = "page_id",
                   carry: tuple[str, ...] = (), spread_input: bool = True, profile: str = "static") -> DataFrame:
    """One nested profile record per page, or an error record when the page
    has no content. ``seq`` carries the input order; ``carry`` names input
    columns passed through unchanged after the record fields.

    ``profile`` picks the rule set: ``static`` reads the HTML as served, with
    every fallback; ``rendered`` follows what a browser shows (title, chart,
    cards and labelled lines as a browser-driven reader takes them), has no
    extra information and stamps ``scrape_timestamp`` from ``captured_at``
    when the pages carry it."""
    rendered = _check(profile) == "rendered"
    keep = list(dict.fromkeys(["page_id", "url", order_col, *carry]))
    if rendered and "captured_at" in pages.columns and "captured_at" not in keep:
        keep.append("captured_at")
    pages = pages.withColumn("html", F.nullif("html", F.lit("")))  # an empty page is a failed capture
    m = match(pages, request(*(RENDERED_PARTS if rendered else ALL_PARTS)), keep=keep, spread_input=spread_input)
    subj = F.transform(
        rendered_subjects_list() if rendered else subjects_list(),
        lambda s: F.struct(s["category"].alias("category"), s["name"].alias("name"),
                           F.lit(None).cast("string").alias("rank"), F.lit(None).cast("string").alias("score")),
    )
    if rendered:
        info = F.lit(None).cast(STRING_MAP)
        stamp = (F.unix_micros(F.col("captured_at").cast("timestamp")) / 1_000_000 if "captured_at" in m.columns
                 else F.lit(None)).cast("double")
        failed = F.col("r_names").isNull()
    else:
        info = F.map_filter(
            F.create_map(*[x for name, col in zip(["location", "website", "description"], info_fields(publisher))
                           for x in (F.lit(name), col)]),
            lambda k, v: v.isNotNull(),
        )
        stamp = F.lit(None).cast("double")
        failed = F.col("names").isNull()
    return m.select(
        "page_id",
        "url",
        F.when(~failed, name_value(profile)).alias("name"),
        F.when(~failed, ranking_metrics_map(profile)).alias("ranking_data"),
        F.when(~failed, rendered_key_stats_map() if rendered else key_stats_map()).alias("key_stats"),
        F.when(~failed, subj).alias("subjects"),
        F.when(~failed, info).alias("additional_info"),
        F.when(~failed, stamp).alias("scrape_timestamp"),
        F.when(failed, F.lit(NO_CAPTURE_ERROR)).alias("error"),
        F.col(order_col).cast("bigint").alias("seq"),
        *[c for c in carry if c not in ("page_id", "url")],
    )

"""Extraction from captured league-table pages.

Each function takes a DataFrame of pages (``page_id``, ``html`` and any other
columns) and returns a DataFrame. The HTML is matched once per page by
:func:`rankwright.operators.match.match`; everything after that is Spark
expressions over the matched arrays, so there is no shuffle and no Python
beyond the one tokenising pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import DEFAULT_BASE, absolute_url, parse_rank, parse_score
from ..schemas import SCORE_COLUMNS
from .match import All, Attr, Classes, Count, First, Nth, SplitLines, Text, match

BIG = 1 << 30

# Markers of the league table, in priority order: an id, then class tokens.
TABLE_ID = "datatable-1"
TABLE_CLASSES = ["rankings-table", "data-table"]
# An unmarked table is taken when it has more than this many rows.
MIN_ROWS = 10

NO_TABLE_ERROR = "page has no league table"

_IDENTITY = Nth(
    "td",
    1,
    text=Text(),
    lines=SplitLines(),
    title=First("a.ranking-institution-title", text=Text(), href=Attr("href")),
    anchor=First("a", text=Text(), href=Attr("href")),
    location=First("div.location", text=Text(), anchor=First("a", text=Text())),
)

TABLE_META = dict(id=Attr("id"), classes=Classes(), n_tr=Count("tr"))


def _first_index(arr: Column, pred) -> Column:
    pos = F.array_position(F.transform(arr, lambda t: F.coalesce(pred(t), F.lit(False))), True)
    return F.when(pos > 0, (pos - 1).cast("int"))


def _pick(tables: Column):
    """(rule, index) of the league table among a page's tables."""
    by_id = _first_index(tables, lambda t: t["id"] == TABLE_ID)
    by_class = [_first_index(tables, lambda t, c=c: F.array_contains(t["classes"], c)) for c in TABLE_CLASSES]
    by_size = _first_index(tables, lambda t: t["n_tr"] > MIN_ROWS)
    rule = (
        F.when(by_id.isNotNull(), F.lit("id"))
        .when(F.coalesce(*by_class).isNotNull(), F.lit("class"))
        .when(by_size.isNotNull(), F.lit("size"))
    )
    return rule, F.coalesce(by_id, *by_class, by_size)


def html_table_rows(pages: DataFrame, header: bool = True) -> DataFrame:
    """Every ``tr`` of every table as stripped cell texts.

    ``table_pos`` numbers tables in document order, ``row_pos`` a table's own
    rows (rows of a nested table belong to that table). With ``header`` on,
    row 0 is a header row whose cells are its ``th`` cells; other rows use
    their ``td`` cells, else their ``th`` cells.
    """
    cell = dict(text=Text())
    m = match(
        pages,
        {
            "tables": All(
                "table",
                rows=All("tr", boundary="table", th=All("th", boundary="table", **cell), td=All("td", boundary="table", **cell)),
            )
        },
        keep=["page_id"],
    )
    t = m.select("page_id", F.posexplode("tables").alias("table_pos", "t"))
    r = t.select("page_id", "table_pos", F.posexplode("t.rows").alias("row_pos", "r"))
    th = F.transform(F.col("r.th"), lambda c: c["text"])
    td = F.transform(F.col("r.td"), lambda c: c["text"])
    is_header = F.lit(header) & (F.col("row_pos") == 0)
    return r.select(
        "page_id",
        F.col("table_pos").cast("int").alias("table_pos"),
        F.col("row_pos").cast("int").alias("row_pos"),
        is_header.alias("is_header"),
        F.when(is_header, th).when(F.size(td) > 0, td).otherwise(th).alias("cells"),
    )


def ranking_table_pick(pages: DataFrame) -> DataFrame:
    """Which table of each page is its league table, and by which rule."""
    m = match(pages, {"tables": All("table", **TABLE_META)}, keep=["page_id"])
    rule, idx = _pick(F.col("tables"))
    return m.select(
        "page_id",
        rule.alias("rule"),
        idx.alias("table_pos"),
        F.get(F.col("tables"), idx)["n_tr"].alias("n_rows"),
        idx.isNull().alias("error"),
    )


def _row_record(r: Column, base: Column) -> Column:
    ident = r["ident"]
    title, anchor, loc = ident["title"], ident["anchor"], ident["location"]
    name = (
        F.when(title.isNotNull(), title["text"])
        .when(anchor.isNotNull(), anchor["text"])
        .otherwise(ident["text"])
    )
    link = F.when(title.isNotNull(), title["href"]).when(anchor.isNotNull(), anchor["href"])
    from_div = F.when(loc.isNotNull(), F.coalesce(loc["anchor"]["text"], loc["text"]))
    second_line = F.when(F.size(ident["lines"]) > 1, F.get(ident["lines"], 1))
    country = F.when(F.coalesce(from_div, F.lit("")) != "", from_div).otherwise(F.coalesce(second_line, F.lit("")))
    cells = F.transform(r["tds"], lambda c: c["text"])
    fields = [
        F.size(cells).alias("n_cells"),
        parse_rank(F.get(cells, 0)).alias("rank"),
        name.alias("name"),
        country.alias("country"),
        absolute_url(link, base).alias("university_url"),
    ] + [parse_score(F.get(cells, i + 2)).alias(c) for i, c in enumerate(SCORE_COLUMNS)]
    return F.struct(*fields)


def _ranking_request():
    return {"tables": All("table", **TABLE_META, rows=All("tr", tds=All("td", text=Text()), ident=_IDENTITY))}


def _records(m: DataFrame, base: str, keep: list[str]) -> DataFrame:
    """Matched tables -> one row per page with the kept ranking records."""
    rule, idx = _pick(F.col("tables"))
    chosen = F.get(F.col("tables"), idx)
    body = F.slice(chosen["rows"], 2, BIG)
    recs = F.transform(body, lambda r: _row_record(r, F.lit(base)))
    kept = F.filter(recs, lambda x: (x["n_cells"] >= 2) & x["name"].isNotNull() & (x["name"] != ""))
    return m.select(*keep, idx.isNotNull().alias("has_table"), kept.alias("records"))


RECORD_FIELDS = ["rank", "name", "country", "university_url"] + SCORE_COLUMNS


def ranking_rows(pages: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Typed ranking records from each page's league table.

    The first row of the table is skipped; later rows need at least two
    ``td`` cells and a name. ``row_pos`` counts the kept rows of a page from 0.
    Pages without a league table give no rows.
    """
    m = match(pages, _ranking_request(), keep=["page_id"])
    recs = _records(m, base, ["page_id"])
    out = recs.select("page_id", F.posexplode("records").alias("row_pos", "x"))
    return out.select("page_id", F.col("row_pos").cast("int").alias("row_pos"), *[F.col("x")[c].alias(c) for c in RECORD_FIELDS])


def ranking_records_with_errors(pages: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Ranking records tagged with the page's edition and capture time, plus
    one error row (record fields null) for each page without a league table.

    Both kinds of row come out of one explode over one matched row per page,
    so the HTML of each page is read once."""
    tags = ["page_id", "year", "view", "captured_at"]
    m = match(pages, _ranking_request(), keep=tags)
    recs = _records(m, base, tags)
    rec_type = recs.schema["records"].dataType.elementType
    items = F.when(
        F.col("has_table"),
        F.transform("records", lambda x: F.struct(x.alias("x"), F.lit(None).cast("string").alias("error"))),
    ).otherwise(F.array(F.struct(F.lit(None).cast(rec_type).alias("x"), F.lit(NO_TABLE_ERROR).alias("error"))))
    out = recs.select(*tags, F.posexplode(items).alias("row_pos", "it"))
    return out.select(
        "page_id",
        F.when(F.col("it.error").isNull(), F.col("row_pos")).cast("int").alias("row_pos"),
        *tags[1:],
        *[F.col("it.x")[c].alias(c) for c in RECORD_FIELDS],
        F.col("it.error").alias("error"),
    )


def current_league_tables(pages: DataFrame, editions: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Each edition's league table as its newest captures show it.

    A capture belongs to an edition if its URL is the edition's results URL,
    alone or followed by ``&`` and more. Of each URL the newest capture with a
    league table counts, and an institution that moved between pages is listed
    once, from the newest of them. Records without a profile URL all stay.
    """
    parts = F.split("url", "&")
    starts = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "&"))
    edition = editions.select("edition_id", "year", "view", "results_url").distinct()
    asked = pages.select("url").distinct().select("url", F.explode(starts).alias("results_url")).join(edition, "results_url").drop("results_url")
    tags = ["page_id", "url", "captured_at"]
    wanted = pages.select(*tags, "html").join(asked.select("url").distinct(), "url", "left_semi")
    read = _records(match(wanted, _ranking_request(), keep=tags, spread_input=False), base, tags).where("has_table")
    newest = read.groupBy("url").agg(
        F.max_by(F.struct("page_id", "captured_at", "records"), F.struct("captured_at", "page_id")).alias("c"))
    rows = newest.join(asked, "url").select(
        "edition_id", "year", "view", "c.page_id", "c.captured_at", F.posexplode("c.records").alias("row_pos", "x"))
    link = F.col("x.university_url")
    alone = F.when(link.isNull(), F.struct("page_id", "row_pos"))
    once = rows.groupBy("edition_id", "year", "view", link.alias("link"), alone.alias("alone")).agg(
        F.max_by(F.struct("page_id", "row_pos", "captured_at", "x"), F.struct("captured_at", "page_id", -F.col("row_pos"))).alias("r"))
    return once.select("edition_id", "r.page_id", "r.row_pos", "year", "view", "r.captured_at",
                       *[F.col("r.x")[c].alias(c) for c in RECORD_FIELDS])


def newest_edition(records: DataFrame, pages: DataFrame) -> DataFrame:
    """The ranking records of the edition captured last, as one load takes them.

    ``records`` come from :func:`ranking_records_with_errors`. Of each results
    URL the newest capture with records counts, and an institution that moved
    between pages is taken once. Records without a profile URL all stay.
    """
    good = records.where(F.col("error").isNull() & F.col("year").isNotNull() & F.col("view").isNotNull())
    shots = good.select("page_id", "year", "view", "captured_at").distinct().join(pages.select("page_id", "url").distinct(), "page_id")
    newest = shots.groupBy("url").agg(
        F.max_by(F.struct("page_id", "year", "view", "captured_at"), F.struct("captured_at", "page_id")).alias("c")).select("c.*")
    edition = newest.agg(F.max_by(F.struct("year", "view"), F.struct("captured_at", "page_id")).alias("e")).select("e.*")  # a single row
    chosen = newest.join(F.broadcast(edition), ["year", "view"]).select("page_id")
    link = F.col("university_url")
    alone = F.when(link.isNull(), F.struct("page_id", "row_pos"))
    once = good.join(chosen, "page_id", "left_semi").groupBy(link.alias("link"), alone.alias("alone")).agg(
        F.max_by(F.struct(*good.columns), F.struct("captured_at", "page_id", -F.col("row_pos"))).alias("r"))
    return once.select("r.*")


def result_count(pages: DataFrame) -> DataFrame:
    """The institution total a page advertises, else its table body row count."""
    m = match(
        pages,
        {
            "counter": First(".total-count, .results-count", text=Text()),
            "body_rows": Count("table tbody tr"),
        },
        keep=["page_id"],
    )
    digits = F.regexp_replace(F.regexp_extract(F.col("counter.text"), r"([0-9]+(?:,[0-9]+)*)", 1), ",", "")
    advertised = F.when(digits != "", digits.try_cast("bigint"))
    return m.select(
        "page_id",
        F.coalesce(advertised, F.col("body_rows").cast("bigint")).alias("total"),
        F.when(advertised.isNotNull(), F.lit("advertised")).otherwise(F.lit("rows")).alias("source"),
    )

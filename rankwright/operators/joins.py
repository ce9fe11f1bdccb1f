"""Joins between rankings, stored profiles, URL lists and captures.

Every "latest per key" side is reduced with ``max_by`` before it is joined,
so it holds one row per key: joins never multiply rows, and a key captured
very often is combined map-side instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import ranking_page_url
from ..functions.text import ustrip
from ..schemas import STAT_COLUMNS, STRING_MAP, SUBJECTS
from ..sources.tables import materialize



def _empty_map():
    return F.create_map().cast(STRING_MAP)


def _empty_subjects():
    return F.array().cast(SUBJECTS)


DEFAULT_RESULTS_BASE = "https://rankings.example.org/world-university-rankings"


def _nonempty(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def last_detail_per_url(details: DataFrame) -> DataFrame:
    """One stored profile row per URL: the one loaded last (greatest id)."""
    cols = ["id", "university_name", "ranking_data", "subjects_data", "additional_info", "scrape_batch_id"]
    g = details.where(_nonempty("university_url")).groupBy("university_url").agg(
        F.max_by(F.struct(*cols), F.col("id")).alias("_last"), F.count(F.lit(1)).alias("n_rows")
    )
    return g.select("university_url", *[F.col(f"_last.{c}").alias(c) for c in cols], "n_rows")


def profile_fields(latest: DataFrame) -> DataFrame:
    """The four profile fields attached to a ranking, from a stored profile
    row; absent parts become empty collections, so a matched row never
    carries null."""
    stats = F.map_from_entries(
        F.filter(
            F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).alias("value")) for c in STAT_COLUMNS]),
            lambda e: e["value"].isNotNull(),
        )
    )
    return latest.select(
        F.col("university_url").alias("_url"),
        F.coalesce(F.from_json("ranking_data", STRING_MAP), _empty_map()).alias("detailed_ranking_data"),
        F.coalesce(stats, _empty_map()).alias("key_stats"),
        F.coalesce(F.from_json("subjects_data", SUBJECTS), _empty_subjects()).alias("subjects"),
        F.coalesce(F.from_json("additional_info", STRING_MAP), _empty_map()).alias("additional_info"),
    )


def enrich_rankings(rankings: DataFrame, details: DataFrame) -> DataFrame:
    """Each ranking row with its institution's latest stored profile fields.

    A left join on the exact URL against one profile per URL, so the output
    has exactly the ranking rows; unmatched rows carry nulls.
    """
    cols = ["university_url", *STAT_COLUMNS, "ranking_data", "subjects_data", "additional_info"]
    latest = details.where(_nonempty("university_url")).groupBy("university_url").agg(
        F.max_by(F.struct(*cols[1:]), F.col("id")).alias("_p")
    ).select("university_url", "_p.*")
    fields = profile_fields(latest)
    j = rankings.join(fields, rankings["university_url"] == fields["_url"], "left")
    return j.select("id", "university_name", "university_url", "scrape_batch_id",
                    "detailed_ranking_data", "key_stats", "subjects", "additional_info")


# Key lists up to this many bytes are broadcast to every task; longer ones are
# joined with a shuffle.
BROADCAST_BYTES = 64 << 20


def join_keys(big: DataFrame, keys: DataFrame, on: str, max_broadcast: int = BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Inner join of a large table with a key list, moving the large table
    only when the list is too long to broadcast.

    The list is materialised in the shared work folder and measured; up to
    ``max_broadcast`` bytes it is broadcast, so the large side keeps its scan
    partitioning and its wide columns (page HTML) never cross the network.
    Returns the join and whether the list was broadcast.
    """
    keys = materialize(keys)
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in keys.columns), F.lit(0))
    small = (keys.agg(F.sum(width.cast("long"))).first()[0] or 0) <= max_broadcast
    return big.join(F.broadcast(keys) if small else keys, on, "inner"), small


def newest_capture_ids(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """``(url, page_id)`` of the newest capture (greatest time, then page id)
    of each URL, from the narrow columns only; with ``urls`` given, of those
    URLs only."""
    narrow = pages.select("url", "page_id", "captured_at")
    if urls is not None:
        narrow = narrow.join(urls.select("url").distinct(), "url", "left_semi")
    return narrow.groupBy("url").agg(F.max_by("page_id", F.struct("captured_at", "page_id")).alias("page_id"))


def list_lines(url_lists: DataFrame) -> DataFrame:
    """Non-blank lines of URL files, stripped, keeping their position."""
    u = ustrip(F.col("line"))
    return url_lists.select("list_id", "line_no", u.alias("url")).where(F.col("url") != "")


def latest_captures(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """The newest capture of each URL (greatest time, then page id) with
    whether it failed. With ``urls`` given, only those URLs are reduced."""
    # The failure flag is computed where the page is read, so the HTML itself
    # never enters the join or the aggregation's shuffle.
    failed = F.col("html").isNull() | (F.col("html") == "")
    narrow = pages.select("url", "page_id", "captured_at", failed.alias("failed"))
    if urls is not None:
        narrow = narrow.join(urls.select("url").distinct(), "url", "left_semi")
    return narrow.groupBy("url").agg(
        F.max_by(F.struct("page_id", "captured_at", "failed"), F.struct("captured_at", "page_id")).alias("_c")
    ).select("url", "_c.page_id", "_c.captured_at", "_c.failed")


def page_lookup(url_lists: DataFrame, pages: DataFrame) -> DataFrame:
    """Each listed URL resolved to its latest capture: ``ok``, ``failed`` or
    ``missing``. Repeated lines repeat their URL's result."""
    lines = list_lines(url_lists)
    latest = latest_captures(pages, lines)
    j = lines.join(latest, "url", "left")
    status = F.when(F.col("page_id").isNull(), "missing").when(F.col("failed"), "failed").otherwise("ok")
    return j.select("list_id", "line_no", "url", "page_id", "captured_at", status.alias("status"))


def outcome_stats(url_lists: DataFrame, pages: DataFrame) -> DataFrame:
    """Per URL file: URLs requested, resolved and failed, and the success
    percentage against URLs requested."""
    looked = page_lookup(url_lists, pages)
    per = looked.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("requested"), F.count_if(F.col("status") == "ok").alias("succeeded")
    )
    lists = url_lists.select("list_id").distinct()
    j = lists.join(per, "list_id", "left").select(
        "list_id", F.coalesce("requested", F.lit(0)).alias("requested"), F.coalesce("succeeded", F.lit(0)).alias("succeeded")
    )
    return j.select(
        "list_id", "requested", "succeeded", (F.col("requested") - F.col("succeeded")).alias("failed"),
        F.when(F.col("requested") > 0, F.col("succeeded") / F.col("requested") * 100).alias("success_pct"),
    )


def missing_captures(rankings: DataFrame, pages: DataFrame) -> DataFrame:
    """Ranked profile URLs with no capture yet."""
    ranked = rankings.where(_nonempty("university_url")).groupBy(F.col("university_url").alias("url")).agg(
        F.count(F.lit(1)).alias("n_ranked"), F.max("created_at").alias("last_ranked_at")
    )
    return ranked.join(pages.select("url").distinct(), "url", "left_anti")


def edition_capture_plan(editions: DataFrame, league_pages: DataFrame, base: str = DEFAULT_RESULTS_BASE) -> DataFrame:
    """Each edition's results URL with its capture count and latest capture."""
    caps = league_pages.groupBy("year", "view").agg(
        F.count(F.lit(1)).alias("captures"), F.max("captured_at").alias("last_captured_at")
    )
    cond = [editions["year"] == caps["year"], editions["view"] == caps["view"]]
    j = editions.join(caps, cond, "left")
    return j.select(
        "edition_id", editions["year"], editions["view"],
        ranking_page_url(editions["year"], editions["view"], base).alias("results_url"),
        F.coalesce("captures", F.lit(0)).cast("bigint").alias("captures"), "last_captured_at",
    )

"""Record preparation: URL picking and filtering, profile validation and
cleaning, and shaping records into the warehouse layouts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank, ustrip
from ..schemas import SCORE_COLUMNS, STAT_COLUMNS, STRING_MAP, SUBJECTS

# Link fields of a ranking record, in the order they are tried.
LINK_FIELDS = ["university_url", "url", "link", "detail_url"]

DEFAULT_DOMAIN = "rankings.example.org"
DEFAULT_PATH = "/world-university-rankings/"


def url_pick(records: DataFrame, fields: list[str] = LINK_FIELDS) -> DataFrame:
    """Each record's first link field whose stripped value starts with ``http``;
    records without one give no row. Repeated URLs stay."""
    present = [f for f in fields if f in records.columns]
    cands = F.array(*[F.struct(F.lit(f).alias("field"), ustrip(F.col(f)).alias("url")) for f in present])
    first = F.get(F.filter(cands, lambda c: c["url"].startswith("http")), 0)
    return records.withColumn("_pick", first).where(F.col("_pick").isNotNull()).withColumns(
        {"field": F.col("_pick.field"), "profile_url": F.col("_pick.url")}
    ).drop("_pick")


def is_profile_url(url: Column, domain: str = DEFAULT_DOMAIN, path: str = DEFAULT_PATH) -> Column:
    return url.startswith("http") & url.contains(domain) & url.contains(path)


def url_filter(url_lists: DataFrame, domain: str = DEFAULT_DOMAIN, path: str = DEFAULT_PATH) -> DataFrame:
    """Lines of URL files that are profile URLs of the rankings site, stripped."""
    u = ustrip(F.col("line"))
    return url_lists.select("list_id", "line_no", u.alias("url")).where(is_profile_url(F.col("url"), domain, path))


def stored_detail_records(details: DataFrame) -> DataFrame:
    """Profile records rebuilt from stored profile rows."""
    stats = F.map_from_arrays(F.array(*[F.lit(c) for c in STAT_COLUMNS]), F.array(*[F.col(c) for c in STAT_COLUMNS]))
    return details.select(
        "id",
        F.col("university_url").alias("url"),
        F.col("university_name").alias("name"),
        F.from_json("ranking_data", STRING_MAP).alias("ranking_data"),
        stats.alias("key_stats"),
        F.from_json("subjects_data", SUBJECTS).alias("subjects"),
    )


def valid_details(records: DataFrame) -> DataFrame:
    """Usable records: no error and a non-empty URL and name (``Unknown`` and
    a single space pass)."""
    ok = (F.col("url") != "") & (F.col("name") != "")
    if "error" in records.columns:
        ok = ok & F.col("error").isNull()
    return records.where(ok)


def _clean_map(m: Column) -> Column:
    stripped = F.transform_values(m, lambda k, v: ustrip(v))
    return F.map_filter(stripped, lambda k, v: v.isNotNull() & (v != ""))


def clean_details(records: DataFrame) -> DataFrame:
    """Strip name and URL, strip map values and drop blank ones, drop subjects
    without a name. Idempotent."""
    subj = F.transform(
        F.filter(F.col("subjects"), lambda s: ~is_blank(s["name"])),
        lambda s: s.withField("category", ustrip(s["category"])).withField("name", ustrip(s["name"])),
    )
    return records.withColumns(
        {
            "url": ustrip(F.col("url")),
            "name": ustrip(F.col("name")),
            "ranking_data": _clean_map(F.col("ranking_data")),
            "key_stats": _clean_map(F.col("key_stats")),
            "subjects": subj,
        }
    )


def to_stored_score(c: Column) -> Column:
    """A score as DECIMAL(5,2) rounded half up; null when null, NaN or out of
    range (1000 or more)."""
    d = c.cast("double")
    ok = d.isNotNull() & ~F.isnan(d) & (F.abs(F.round(d, 2)) < 1000)
    return F.when(ok, F.round(d.cast("decimal(20,10)"), 2).cast("decimal(5,2)"))


def rankings_table_shape(records: DataFrame, batch_id: str, load_time: dt.datetime) -> DataFrame:
    """Ranking records in the stored rankings layout with batch id and load time."""
    return records.select(
        *[c for c in ["path", "pos"] if c in records.columns],
        F.col("rank").alias("rank_position"),
        F.col("name").alias("university_name"),
        "country",
        "university_url",
        *[to_stored_score(F.col(c)).alias(c) for c in SCORE_COLUMNS],
        F.lit(load_time).cast("timestamp_ntz").alias("updated_at"),
        F.lit(batch_id).alias("scrape_batch_id"),
    )


def details_table_shape(details: DataFrame, batch_id: str, load_time: dt.datetime) -> DataFrame:
    """Extracted profile records in the stored profile layout.

    Error records are skipped. The four known statistics become columns: the
    warehouse's key is tried first, then the key the extractor emits for the
    same label. Metrics and subjects become JSON; every other field is packed
    into ``additional_info`` JSON. A missing name is ``Unknown`` and a
    missing URL the empty string.
    """
    stats = F.col("key_stats")
    alt = {
        "student_total": ["student_total"],
        "international_percentage": ["international_percentage", "international_student_percentage"],
        "gender_ratio": ["gender_ratio", "student_gender_ratio"],
        "student_staff_ratio": ["student_staff_ratio", "students_per_staff"],
    }
    ok = details.where(F.col("error").isNull())
    info = F.coalesce(F.col("additional_info"), F.create_map().cast(STRING_MAP))
    return ok.select(
        F.coalesce(F.col("name"), F.lit("Unknown")).alias("university_name"),
        F.coalesce(F.col("url"), F.lit("")).alias("university_url"),
        *[F.coalesce(*[F.try_element_at(stats, F.lit(k)) for k in keys]).alias(c) for c, keys in alt.items()],
        F.to_json(F.coalesce("ranking_data", F.create_map().cast(STRING_MAP))).alias("ranking_data"),
        F.to_json(F.coalesce(
            F.transform("subjects", lambda x: F.struct(x["category"].alias("category"), x["name"].alias("name"))),
            F.array().cast(SUBJECTS),
        )).alias("subjects_data"),
        F.to_json(info).alias("additional_info"),
        F.lit(load_time).cast("timestamp_ntz").alias("created_at"),
        F.lit(load_time).cast("timestamp_ntz").alias("updated_at"),
        F.lit(batch_id).alias("scrape_batch_id"),
    )

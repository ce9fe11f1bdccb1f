"""End-to-end jobs: league pages to ranking records, ranking records (or URL
files) to cleaned profile records, and the full run that joins, rescales,
stores, exports and logs.

Each job is one chain of DataFrame transformations ending in writes; the
tables that later steps read twice are written first and read back, which
also cuts the lineage of the HTML extraction.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.ranking import DEFAULT_BASE
from ..functions.stamps import new_batch_id
from ..operators import joins, league, prepare, profile, scores
from ..sources import sinks, warehouse
from ..sources.pages import by_edition

RECORDS_SCHEMA = (
    "page_id BIGINT, row_pos INT, captured_at TIMESTAMP_NTZ, rank INT, name STRING, country STRING, "
    "university_url STRING, " + ", ".join(f"{c} DOUBLE" for c in schemas.SCORE_COLUMNS)
    + ", error STRING, year STRING, view STRING"
)
RANKINGS_JOB_COLUMNS = [
    "page_id", "row_pos", "year", "view", "captured_at", "rank", "name", "country", "university_url",
    *schemas.SCORE_COLUMNS, "error",
]
DETAILS_SCHEMA = (
    "url STRING, name STRING, ranking_data MAP<STRING,STRING>, key_stats MAP<STRING,STRING>, "
    "subjects ARRAY<STRUCT<category:STRING,name:STRING,rank:STRING,score:STRING>>, "
    "additional_info MAP<STRING,STRING>, scrape_timestamp DOUBLE, error STRING, seq STRUCT<source:BIGINT,line:BIGINT>, page_id BIGINT"
)


# ----------------------------------------------------------------- rankings


def run_rankings(pages: DataFrame, out_path: str, base: str = DEFAULT_BASE) -> DataFrame:
    """League pages -> ranking records tagged with edition, plus one error row
    per page without a league table; written partitioned by year and view."""
    recs = league.ranking_records_with_errors(pages, base)
    by_edition(recs).parquet(out_path)
    return read_rankings(pages.sparkSession, out_path)


def read_rankings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORDS_SCHEMA).parquet(path).select(*RANKINGS_JOB_COLUMNS)


# ------------------------------------------------------------------ details


def captures_for(urls: DataFrame, pages: DataFrame) -> tuple[DataFrame, bool]:
    """The newest capture ``(url, page_id, html)`` of each listed URL.

    The newest page id per URL is found from the narrow columns (partial
    ``max_by``, so a URL captured very often does not gather in one task);
    the HTML is then fetched by a size-checked join on page id (see
    :func:`joins.join_keys`). Returns the captures and whether they kept the
    scan's partitioning."""
    ids = joins.newest_capture_ids(pages, urls)
    return joins.join_keys(pages.select("page_id", "html"), ids, "page_id")


def run_details(urls: DataFrame, pages: DataFrame, out_path: str) -> DataFrame:
    """Listed URLs -> newest captures -> nested profile records, validated and
    cleaned, written as JSON Lines. ``urls`` has ``url`` and an order column
    ``seq``; URLs never captured become error records. Each capture is
    extracted once, however often its URL is listed."""
    caps, scan_partitioned = captures_for(urls, pages)
    recs = profile.detail_records(caps, spread_input=scan_partitioned).drop("seq")
    looked = urls.select("url", "seq").join(recs, "url", "left")
    missing = F.when(F.col("page_id").isNull(), F.lit("no capture of this URL"))
    looked = looked.withColumn("error", F.coalesce(F.col("error"), missing))
    clean = prepare.clean_details(prepare.valid_details(looked))
    out = clean.select(*[f.name for f in schemas_struct(DETAILS_SCHEMA)])
    sinks.write_json_records(out, out_path, chunked=False)
    return sinks.read_json_records(pages.sparkSession, out_path, schemas_struct(DETAILS_SCHEMA))


def schemas_struct(ddl: str):
    from pyspark.sql import types as T

    return T.StructType.fromDDL(ddl)


def ranking_profile_urls(records: DataFrame, domain: str = prepare.DEFAULT_DOMAIN,
                         path: str = prepare.DEFAULT_PATH) -> DataFrame:
    """Profile URLs of ranking records (absolute links of the site's profile
    path), each with its record order as ``seq``."""
    picked = prepare.url_pick(records.where(F.col("error").isNull()), ["university_url"])
    ok = picked.where(prepare.is_profile_url(F.col("profile_url"), domain, path))
    seq = F.struct(F.col("page_id").alias("source"), F.col("row_pos").cast("bigint").alias("line"))
    return ok.select(F.col("profile_url").alias("url"), seq.alias("seq"))


def list_urls(url_lists: DataFrame, domain: str = prepare.DEFAULT_DOMAIN, path: str = prepare.DEFAULT_PATH) -> DataFrame:
    """Profile URLs listed in URL files, in file and line order as ``seq``."""
    lines = prepare.url_filter(url_lists, domain, path)
    seq = F.struct(F.col("list_id").alias("source"), F.col("line_no").cast("bigint").alias("line"))
    return lines.select("url", seq.alias("seq"))


# --------------------------------------------------------------------- full


def run_full(spark: SparkSession, league_pages: DataFrame, profile_pages: DataFrame, stored_rankings: DataFrame,
             stored_details: DataFrame, work: str, batch_stamp: dt.datetime) -> dict[str, DataFrame]:
    """Rankings and profiles, joined, filled and rescaled per edition; the
    newest edition and the profiles stored under one batch id; all exported to every enabled sink, and logged."""
    batch_id = new_batch_id("full_pipeline", batch_stamp)
    rankings = run_rankings(league_pages, f"{work}/rankings")
    began = time.monotonic()
    requested = ranking_profile_urls(rankings)
    details = run_details(requested, profile_pages, f"{work}/details")

    latest = details.where(F.col("error").isNull()).groupBy("url").agg(
        F.max_by(F.struct("ranking_data", "key_stats", "subjects", "additional_info"), F.col("seq")).alias("_d")
    ).select(F.col("url").alias("_url"), "_d.*")
    good = rankings.where(F.col("error").isNull())
    combined = good.join(latest, good["university_url"] == latest["_url"], "left").drop("_url").withColumnRenamed(
        "ranking_data", "detailed_ranking_data"
    )
    processed = scores.normalize_scores(scores.fill_scores(combined), ["year", "view"])
    processed = processed.withColumn("score_category", scores.score_category(F.col("overall_score")))
    processed_path = f"{work}/processed"
    processed.write.mode("overwrite").parquet(processed_path)
    processed = spark.read.parquet(processed_path)

    loaded_rankings, rank_violations = warehouse.rankings_load(
        rows_for_load(league.newest_edition(rankings, league_pages)), stored_rankings, f"{work}/warehouse/rankings", batch_id, batch_stamp)
    shaped_details = prepare.details_table_shape(details, batch_id, batch_stamp).withColumn("seq", F.lit(0))
    loaded_details, detail_violations = warehouse.details_load(shaped_details, stored_details, f"{work}/warehouse/details")

    status = sinks.export_fanout(
        processed,
        [
            sinks.Sink("csv", "csv", True, f"{work}/export/csv", {"header": True}),
            sinks.Sink("json", "json", True, f"{work}/export/json", {"ignoreNullFields": False}),
            sinks.Sink("parquet", "parquet", True, f"{work}/export/parquet"),
        ],
    )
    # Every URL asked for counts, also those never captured and those whose capture failed.
    urls = requested.select("url").distinct()
    found = joins.latest_captures(profile_pages, urls).where(~F.col("failed")).select("url", F.lit(True).alias("found"))
    outcomes = urls.join(found, "url", "left").select(F.col("found").isNotNull().alias("ok"))
    ended = batch_stamp + dt.timedelta(seconds=time.monotonic() - began)
    log = warehouse.run_record(spark, batch_id, "full_pipeline", batch_stamp, ended, outcomes,
                               {"mode": "full-pipeline"})
    warehouse.run_log_append(log, f"{work}/warehouse/logs")
    return {
        "processed": processed,
        "rankings_violations": rank_violations,
        "details_violations": detail_violations,
        "export_status": status,
        "run_log": log,
        "loaded_rankings": loaded_rankings,
        "loaded_details": loaded_details,
    }


def rows_for_load(records: DataFrame) -> DataFrame:
    """Ranking records as the rankings load takes them, with their order."""
    return records.select("rank", "name", "country", "university_url", *schemas.SCORE_COLUMNS,
                          F.col("page_id").alias("path"), F.col("row_pos").alias("pos"))


def details_rows_for_load(profile_pages: DataFrame, batch_id: str, load_time: dt.datetime) -> DataFrame:
    """Profile captures -> records -> stored profile layout, one per URL (the newest capture)."""
    ids = joins.newest_capture_ids(profile_pages).select("page_id")
    caps, scan_partitioned = joins.join_keys(profile_pages, ids, "page_id")
    recs = profile.detail_records(caps, spread_input=scan_partitioned)
    shaped = prepare.details_table_shape(recs, batch_id, load_time)
    return shaped.withColumn("seq", F.lit(0))

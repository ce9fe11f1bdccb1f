"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(``{root}/{table}.parquet``) and returns the job's result as a DataFrame.
Parameters have the defaults a routine run uses; where a job needs a point
in time or a batch, the default is taken from the data itself (the newest
run, the two newest batches), so results follow the tables as they grow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .operators import checks, history, institutions, joins, league, prepare, profile, reports, scores, templates, tiers, versions
from .plans import jobs, resumable
from .functions.stamps import new_batch_id
from .schemas import SCORE_COLUMNS
from .schemas import schema as table_schema
from .sources import catalog, pages, sinks, snapshots, warehouse
from .sources.tables import fresh_path, materialize, read_table, work_dir
from .streaming import ingest as streams


def _t(spark, root, name):
    return read_table(spark, root, name)


def _newest(df: DataFrame, col: str) -> dt.datetime:
    """The greatest value of a timestamp column (one scalar)."""
    v = df.agg(F.max(col)).first()[0]
    return v if v is not None else dt.datetime(1970, 1, 1)


# ----------------------------------------------------------- league pages


def html_table_rows(spark: SparkSession, root: str) -> DataFrame:
    return league.html_table_rows(_t(spark, root, "league_pages"))


def ranking_table_pick(spark: SparkSession, root: str) -> DataFrame:
    return league.ranking_table_pick(_t(spark, root, "league_pages"))


def ranking_rows(spark: SparkSession, root: str) -> DataFrame:
    return league.ranking_rows(_t(spark, root, "league_pages"))


def result_count(spark: SparkSession, root: str) -> DataFrame:
    return league.result_count(_t(spark, root, "league_pages"))


def current_league_tables(spark: SparkSession, root: str) -> DataFrame:
    return league.current_league_tables(_t(spark, root, "league_pages"), _t(spark, root, "ranking_editions"))


# ------------------------------------------------------- stored rankings


def estimated_overall_scores(spark: SparkSession, root: str) -> DataFrame:
    return scores.estimated_overall_scores(_t(spark, root, "stored_rankings"))


def subject_league_tables(spark: SparkSession, root: str) -> DataFrame:
    return reports.subject_league_tables(_t(spark, root, "stored_rankings"), _t(spark, root, "stored_details"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.run_summary(_t(spark, root, "scrape_logs"))


def rankings_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected records are written apart, the latter with the rules they break."""
    checked = checks.validated_records(snapshots.snapshot_records(_t(spark, root, "snapshot_files")))
    out = fresh_path(spark, "validated-records")
    checked.write.partitionBy("accepted").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).select("path", "pos", "name", "accepted", "failures")


def fill_scores(spark: SparkSession, root: str) -> DataFrame:
    r = _t(spark, root, "stored_rankings")
    return scores.fill_scores(r).select("id", "rank_position", *SCORE_COLUMNS)


def normalize_scores(spark: SparkSession, root: str) -> DataFrame:
    r = scores.fill_scores(_t(spark, root, "stored_rankings"))
    return scores.normalize_scores(r, ["scrape_batch_id"]).select("id", "scrape_batch_id", *SCORE_COLUMNS)


def score_category(spark: SparkSession, root: str) -> DataFrame:
    r = scores.fill_scores(_t(spark, root, "stored_rankings").select("id", "scrape_batch_id", "overall_score"),
                           ["overall_score"])
    n = scores.normalize_scores(r, ["scrape_batch_id"], ["overall_score"])
    return n.select("id", "scrape_batch_id", "overall_score", scores.score_category(F.col("overall_score")).alias("score_category"))


def score_outliers(spark: SparkSession, root: str) -> DataFrame:
    return scores.score_outliers(_t(spark, root, "stored_rankings"))


def rankings_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.rankings_constraint_check(_t(spark, root, "stored_rankings"))


def details_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.details_constraint_check(_t(spark, root, "stored_details"))


def chunk_assign(spark: SparkSession, root: str) -> DataFrame:
    r = _t(spark, root, "stored_rankings").select("id", "scrape_batch_id")
    return checks.chunk_assign(r)


def chunk_success_gate(spark: SparkSession, root: str) -> DataFrame:
    return checks.chunk_success_gate(_t(spark, root, "stored_rankings"))


def duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_names(_t(spark, root, "stored_rankings"))


def rank_sequence_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.rank_sequence_check(_t(spark, root, "stored_rankings"))


def low_success_runs(spark: SparkSession, root: str) -> DataFrame:
    return checks.low_success_runs(_t(spark, root, "scrape_logs"))


def rankings_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.rankings_summary(_t(spark, root, "stored_rankings"))


def details_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.details_coverage(_t(spark, root, "stored_details"))


def subject_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.subject_coverage(_t(spark, root, "stored_details"))


def extracted_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.extracted_totals(_t(spark, root, "stored_details"))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.table_counts(
        {
            "university_rankings": _t(spark, root, "stored_rankings"),
            "university_details": _t(spark, root, "stored_details"),
            "scraping_logs": _t(spark, root, "scrape_logs"),
        }
    )


def recent_sessions(spark: SparkSession, root: str) -> DataFrame:
    logs = _t(spark, root, "scrape_logs")
    return reports.recent_sessions(logs, _newest(logs, "created_at"))


def latest_rankings(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_rankings(_t(spark, root, "stored_rankings"))


def recent_rankings(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_rankings(_t(spark, root, "stored_rankings"))


def country_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_leaderboard(_t(spark, root, "stored_rankings"))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_score_quantiles(_t(spark, root, "stored_rankings"))


def approx_distinct_institutions(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_institutions(_t(spark, root, "stored_rankings"))


def export_manifest(spark: SparkSession, root: str) -> DataFrame:
    r = _t(spark, root, "stored_rankings")
    return reports.export_manifest(r, _newest(r, "updated_at"))


def rank_history(spark: SparkSession, root: str) -> DataFrame:
    return history.rank_history(_t(spark, root, "stored_rankings"))


def batch_diff(spark: SparkSession, root: str) -> DataFrame:
    r = _t(spark, root, "stored_rankings")
    newest = r.groupBy("scrape_batch_id").agg(F.max("created_at").alias("t")).orderBy(F.desc("t"), F.desc("scrape_batch_id")).limit(2).collect()
    new_batch = newest[0][0] if newest else ""
    old_batch = newest[1][0] if len(newest) > 1 else new_batch
    return history.batch_diff(r, old_batch, new_batch)


def institution_identity(spark: SparkSession, root: str) -> DataFrame:
    return history.institution_identity(_t(spark, root, "stored_rankings"))


# ---------------------------------------------------------- profile pages


def capture_freshness(spark: SparkSession, root: str) -> DataFrame:
    p = _t(spark, root, "profile_pages")
    return history.capture_freshness(p, _newest(p, "captured_at"))


def repeated_captures(spark: SparkSession, root: str) -> DataFrame:
    return history.repeated_captures(_t(spark, root, "profile_pages"))


def capture_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.capture_changes(_t(spark, root, "profile_pages"))


def profile_drift(spark: SparkSession, root: str) -> DataFrame:
    """Changes of extracted metrics and statistics between consecutive
    successful captures of each profile URL."""
    recs = profile.detail_records(_t(spark, root, "profile_pages"), carry=("captured_at",))
    return history.profile_drift(recs)


# ------------------------------------------------------- joins and lookups


def last_detail_per_url(spark: SparkSession, root: str) -> DataFrame:
    return joins.last_detail_per_url(_t(spark, root, "stored_details"))


def enrich_rankings(spark: SparkSession, root: str) -> DataFrame:
    return joins.enrich_rankings(_t(spark, root, "stored_rankings"), _t(spark, root, "stored_details"))


def page_lookup(spark: SparkSession, root: str) -> DataFrame:
    return joins.page_lookup(_t(spark, root, "url_lists"), _t(spark, root, "profile_pages"))


def outcome_stats(spark: SparkSession, root: str) -> DataFrame:
    return joins.outcome_stats(_t(spark, root, "url_lists"), _t(spark, root, "profile_pages"))


def missing_captures(spark: SparkSession, root: str) -> DataFrame:
    return joins.missing_captures(_t(spark, root, "stored_rankings"), _t(spark, root, "profile_pages"))


def edition_capture_plan(spark: SparkSession, root: str) -> DataFrame:
    return joins.edition_capture_plan(_t(spark, root, "ranking_editions"), _t(spark, root, "league_pages"))


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    return prepare.url_filter(_t(spark, root, "url_lists"))


def valid_clean_details(spark: SparkSession, root: str) -> DataFrame:
    recs = prepare.stored_detail_records(_t(spark, root, "stored_details"))
    return prepare.clean_details(prepare.valid_details(recs))


# ---------------------------------------------------------- snapshot files


def json_records_scan(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.parse_snapshots(_t(spark, root, "snapshot_files"))


def latest_snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.latest_snapshot(_t(spark, root, "snapshot_files"))


def url_pick(spark: SparkSession, root: str) -> DataFrame:
    recs = snapshots.snapshot_records(_t(spark, root, "snapshot_files"))
    return prepare.url_pick(recs).select("path", "pos", "field", "profile_url")


def rankings_table_shape(spark: SparkSession, root: str) -> DataFrame:
    files = _t(spark, root, "snapshot_files")
    load_time = _newest(files, "modified_at")
    batch = new_batch_id("rankings", load_time)
    return prepare.rankings_table_shape(snapshots.snapshot_records(files), batch, load_time)


def ranked_institutions(spark: SparkSession, root: str) -> DataFrame:
    """League-table pages to institutions with rank, country, rescaled overall
    score and band, per edition (year and view) so that editions never mix."""
    recs = league.ranking_records_with_errors(_t(spark, root, "league_pages")).where(F.col("error").isNull())
    # The rescaling joins per-edition maxima back to the records: extract once.
    filled = materialize(scores.fill_scores(recs))
    norm = scores.normalize_scores(filled, ["year", "view"])
    return norm.select(
        "page_id", "row_pos", "year", "view", "rank", "name", "country", "university_url", "overall_score",
        scores.score_category(F.col("overall_score")).alias("score_category"),
    )


# ---------------------------------------------------- profile extraction


def detail_name(spark: SparkSession, root: str) -> DataFrame:
    return profile.detail_name(_t(spark, root, "profile_pages"))


def chart_scores(spark: SparkSession, root: str) -> DataFrame:
    return profile.chart_scores(_t(spark, root, "profile_pages"))


def position_cards(spark: SparkSession, root: str) -> DataFrame:
    return profile.position_cards(_t(spark, root, "profile_pages"))


def section_metrics(spark: SparkSession, root: str) -> DataFrame:
    return profile.section_metrics(_t(spark, root, "profile_pages"))


def adjacent_line_metrics(spark: SparkSession, root: str) -> DataFrame:
    return profile.adjacent_line_metrics(_t(spark, root, "profile_pages"))


def loose_metrics(spark: SparkSession, root: str) -> DataFrame:
    return profile.loose_metrics(_t(spark, root, "profile_pages"))


def free_text_metrics(spark: SparkSession, root: str) -> DataFrame:
    return profile.free_text_metrics(_t(spark, root, "profile_pages"))


def ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    return profile.ranking_metrics(_t(spark, root, "profile_pages"))


def key_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.key_stats(_t(spark, root, "profile_pages"))


def subjects(spark: SparkSession, root: str) -> DataFrame:
    return profile.subjects(_t(spark, root, "profile_pages"))


def ranked_subjects(spark: SparkSession, root: str) -> DataFrame:
    return profile.ranked_subjects(_t(spark, root, "profile_pages"))


def additional_info(spark: SparkSession, root: str) -> DataFrame:
    return profile.additional_info(_t(spark, root, "profile_pages"))


def detail_records(spark: SparkSession, root: str) -> DataFrame:
    return profile.detail_records(_t(spark, root, "profile_pages"))


def rendered_detail_records(spark: SparkSession, root: str) -> DataFrame:
    """Profile records by the rendered rules, the ones a browser-driven run
    applies to the shown page; stamped with each capture's time."""
    return profile.detail_records(_t(spark, root, "profile_pages"), profile="rendered")


def success_preview(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The first ``n`` error-free profile records in page order. A record is
    an error exactly when its page has no content, so the ``n`` pages are
    chosen before extraction (a top-k over the scan) and only they are
    parsed."""
    pages = _t(spark, root, "profile_pages")
    first = pages.where(F.col("html") != "").orderBy("page_id").limit(n)
    return reports.success_preview(profile.detail_records(first, spread_input=False), n)


# ------------------------------------------------------- sources and sinks


def page_scan(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_scan(_t(spark, root, "league_pages"))


def raw_page_sink(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_path(spark, "page-archive")
    pages.archive_pages(_t(spark, root, "league_pages"), out)
    return pages.read_archive(spark, out)


def head_in_source_order(spark: SparkSession, root: str) -> DataFrame:
    recs = snapshots.snapshot_records(_t(spark, root, "snapshot_files"))
    return reports.head_in_source_order(recs, 10).select("path", "pos", "rank", "name", "university_url", "overall_score")


JSON_SINK_SCHEMA = (
    "path STRING, pos INT, chunk_no INT, rank INT, name STRING, country STRING, university_url STRING, "
    + ", ".join(f"{c} DOUBLE" for c in SCORE_COLUMNS)
)


def json_records_sink(spark: SparkSession, root: str) -> DataFrame:
    recs = snapshots.snapshot_records(_t(spark, root, "snapshot_files"))
    schema = T.StructType.fromDDL(JSON_SINK_SCHEMA)
    # Stored first: numbering samples its input, and would parse all files again.
    recs = materialize(recs.select(*[c for c in schema.fieldNames() if c != "chunk_no"]))
    chunked = sinks.number_chunks(recs, ["path", "pos"], 50)
    out = fresh_path(spark, "json-records")
    sinks.write_json_records(chunked.select(*schema.fieldNames()), out)
    return sinks.read_json_records(spark, out, schema)


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Ranking records of two runs, league-page extraction and snapshot files,
    each written as its own batch folder, read back as one table; a run whose
    folder was never completed would be left out."""
    out = fresh_path(spark, "runs")
    league.ranking_records_with_errors(_t(spark, root, "league_pages")).write.parquet(f"{out}/league_pages")
    snapshots.parse_snapshots(_t(spark, root, "snapshot_files")).write.parquet(f"{out}/snapshot_files")
    return sinks.union_batches(spark, [f"{out}/league_pages", f"{out}/snapshot_files"])


def snapshot_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    r = _t(spark, root, "stored_rankings")
    out = fresh_path(spark, "snapshot")
    sinks.write_snapshot(r, out)
    return sinks.read_snapshot(spark, out, r.schema)


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    d = _t(spark, root, "stored_details")
    out = fresh_path(spark, "csv-export")
    sinks.csv_export(d, out)
    return sinks.read_csv_export(spark, out, d.columns)


def json_export(spark: SparkSession, root: str) -> DataFrame:
    r = _t(spark, root, "stored_rankings")
    out = fresh_path(spark, "json-export")
    sinks.json_export(r, out, _newest(r, "updated_at"))
    return sinks.read_json_records(spark, f"{out}/records", r.schema)


def export_fanout(spark: SparkSession, root: str) -> DataFrame:
    r = _t(spark, root, "stored_rankings")
    out = fresh_path(spark, "export")
    targets = [
        sinks.Sink("csv", "CSV", True, f"{out}/csv", {"header": True}),
        sinks.Sink("json", "json", True, f"{out}/json", {"ignoreNullFields": False}),
        sinks.Sink("parquet", "parquet", True, f"{out}/parquet"),
        sinks.Sink("excel", "com.example.unavailable.excel", True, f"{out}/excel"),
        sinks.Sink("postgres", "jdbc", False, None, {"url": "jdbc:postgresql://localhost/rankings", "dbtable": "university_rankings"}),
    ]
    return sinks.export_fanout(r, targets)


# --------------------------------------------------------- warehouse loads


def _load_time(files: DataFrame) -> tuple[str, dt.datetime]:
    t = _newest(files, "modified_at")
    return new_batch_id("rankings", t), t


def rankings_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    files = _t(spark, root, "snapshot_files")
    stored = _t(spark, root, "stored_rankings")
    batch, when = _load_time(files)
    out = fresh_path(spark, "rankings-table")
    warehouse.rankings_load(snapshots.snapshot_records(files), stored, out, batch, when, "append")
    return stored.unionByName(warehouse.read_table_folder(spark, out, "stored_rankings"))


def details_load(spark: SparkSession, root: str) -> DataFrame:
    p = _t(spark, root, "profile_pages")
    stored = _t(spark, root, "stored_details")
    when = _newest(p, "captured_at")
    rows = jobs.details_rows_for_load(p, new_batch_id("universities", when), when)
    out = fresh_path(spark, "details-table")
    warehouse.details_load(rows, stored, out, "append")
    return stored.unionByName(warehouse.read_table_folder(spark, out, "stored_details"))


def catalog_rankings_load(spark: SparkSession, root: str) -> DataFrame:
    """Every stored ranking batch loaded into a new catalog table, and per
    batch the number of rows and of institutions that the table then holds."""
    out = fresh_path(spark, "rankings")
    name = f"rankings_{out.rsplit('-', 1)[-1]}"
    catalog.load_table(_t(spark, root, "stored_rankings"), name, table_schema("stored_rankings"), path=out)
    return spark.table(name).groupBy("scrape_batch_id").agg(
        F.count("*").alias("records"), F.countDistinct("university_name").alias("institutions"))


def unstored_profiles(spark: SparkSession, root: str) -> DataFrame:
    """URLs that have captures with content but no stored profile, and how many
    captures; the stored URLs are looked up in a key index."""
    out = fresh_path(spark, "profile-keys")
    index = f"profile_keys_{out.rsplit('-', 1)[-1]}"
    catalog.add_keys(_t(spark, root, "stored_details").select(F.col("university_url").alias("url")), index, "url", path=out)
    captured = _t(spark, root, "profile_pages").where("html is not null and url is not null").groupBy("url").agg(
        F.count("*").alias("captures"), F.max("captured_at").alias("newest_capture"))
    return catalog.without_known_keys(captured, index, "url")


def combined_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the newest edition's league table and all profiles under one batch
    id; ``batch_ok`` tells whether both loads succeeded."""
    lp, p = _t(spark, root, "league_pages"), _t(spark, root, "profile_pages")
    stored_r, stored_d = _t(spark, root, "stored_rankings"), _t(spark, root, "stored_details")
    when = _newest(p, "captured_at")
    batch = new_batch_id("full_pipeline", when)
    out = fresh_path(spark, "combined")
    results = []
    # Extracted once: choosing the edition and numbering the new rows both read them again.
    extracted = materialize(league.ranking_records_with_errors(lp))
    recs = jobs.rows_for_load(league.newest_edition(extracted, lp))
    for table, load in [
        ("university_rankings", lambda: warehouse.rankings_load(recs, stored_r, f"{out}/rankings", batch, when)),
        ("university_details", lambda: warehouse.details_load(jobs.details_rows_for_load(p, batch, when), stored_d,
                                                              f"{out}/details")),
    ]:
        try:
            loaded, violations = load()
            results.append((table, batch, loaded.count(), violations.count(), True, None))
        except Exception as e:
            results.append((table, batch, 0, 0, False, str(e)))
    ok = all(r[4] for r in results)
    rows = [r + (ok,) for r in results]
    return spark.createDataFrame(rows, "table_name string, batch_id string, rows bigint, violations bigint, "
                                       "loaded boolean, error string, batch_ok boolean")


def run_log_append(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_path(spark, "run-log")
    warehouse.run_log_append(_t(spark, root, "scrape_logs"), out)
    return warehouse.read_table_folder(spark, out, "scrape_logs")


# ------------------------------------------------------------------- jobs


def rankings_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.run_rankings(_t(spark, root, "league_pages"), fresh_path(spark, "rankings"))


def details_job(spark: SparkSession, root: str) -> DataFrame:
    recs = league.ranking_records_with_errors(_t(spark, root, "league_pages"))
    # The URL list is read twice (to pick captures and to order the results):
    # extract it once.
    urls = materialize(jobs.ranking_profile_urls(recs))
    return jobs.run_details(urls, _t(spark, root, "profile_pages"), fresh_path(spark, "details"))


def url_list_details_job(spark: SparkSession, root: str) -> DataFrame:
    urls = jobs.list_urls(_t(spark, root, "url_lists"))
    return jobs.run_details(urls, _t(spark, root, "profile_pages"), fresh_path(spark, "list-details"))


def full_job(spark: SparkSession, root: str) -> DataFrame:
    p = _t(spark, root, "profile_pages")
    out = jobs.run_full(spark, _t(spark, root, "league_pages"), p, _t(spark, root, "stored_rankings"),
                        _t(spark, root, "stored_details"), fresh_path(spark, "full"), _newest(p, "captured_at"))
    return out["processed"]


# -------------------------------------------------------------- streaming


def snapshot_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "snapshot-stream")
    files = streams.table_stream(spark, root, "snapshot_files")
    streams.ingest_snapshots(files, f"{base}/records", f"{base}/checkpoint")
    return streams.read_snapshot_records(spark, f"{base}/records")


def latest_profile_upsert(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "latest-captures")
    caps = streams.table_stream(spark, root, "profile_pages")
    streams.upsert_latest_captures(caps, f"{base}/table", f"{base}/checkpoint")
    return streams.read_latest_captures(spark, f"{base}/table", _t(spark, root, "profile_pages"))


def daily_run_stats(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_path(spark, "daily-runs")
    logs = streams.table_stream(spark, root, "scrape_logs")
    streams.maintain_daily_run_stats(logs, f"{base}/table", f"{base}/checkpoint")
    return streams.read_daily_run_stats(spark, f"{base}/table")


def capture_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each profile's unbroken periods of regular capture, kept up as captures stream in."""
    base = fresh_path(spark, "capture-periods")
    streams.follow_captures(streams.table_stream(spark, root, "profile_pages"), f"{base}/table", f"{base}/checkpoint")
    return streams.capture_sessions(spark, f"{base}/table")


# ------------------------------------------------ institutions and versions


def resumable_run(spark: SparkSession, root: str) -> DataFrame:
    """Captured pages to the combined table of institutions, in steps that a stopped run doesn't repeat."""
    table = resumable.run_in_steps(spark, _t(spark, root, "league_pages"), _t(spark, root, "profile_pages"), fresh_path(spark, "run"))
    return table.select("page_id", "row_pos", "university_url", "overall_score", "score_category", "profile_page_id", "profile_name")


def consolidated_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The stored profile table rebuilt with one row per URL, written as a table of its own."""
    found = institutions.consolidated_profiles(_t(spark, root, "stored_details"))
    out = fresh_path(spark, "consolidated-profiles")
    found.write.parquet(out)
    return spark.read.schema(found.schema).parquet(out)


def country_student_report(spark: SparkSession, root: str) -> DataFrame:
    """Student figures by country, from the newest known figures of each institution."""
    return institutions.country_student_report(institutions.consolidated_profiles(_t(spark, root, "stored_details")), _t(spark, root, "stored_rankings"))


def similar_institutions(spark: SparkSession, root: str) -> DataFrame:
    """Stored names that differ by a slip or two."""
    return institutions.similar_institutions(_t(spark, root, "stored_rankings"))


def score_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The five natural tiers of each stored batch's overall scores."""
    return tiers.score_breaks(_t(spark, root, "stored_rankings"))


def profile_versions(spark: SparkSession, root: str) -> DataFrame:
    """Profile versions with their validity and the rankings batches loaded meanwhile."""
    return versions.profile_versions(_t(spark, root, "profile_pages"), _t(spark, root, "stored_rankings"))


def recapture_plan(spark: SparkSession, root: str) -> DataFrame:
    """Change rate of each profile and its share of the capture budget."""
    return versions.recapture_plan(_t(spark, root, "profile_pages"))


def page_template_groups(spark: SparkSession, root: str) -> DataFrame:
    """Profile captures grouped by the page template behind them."""
    return templates.page_template_groups(_t(spark, root, "profile_pages"))

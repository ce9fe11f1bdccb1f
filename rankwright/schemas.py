"""Declared schemas of the input tables and of the records the jobs emit."""

from __future__ import annotations

from pyspark.sql import types as T

SCORE_COLUMNS = [
    "overall_score",
    "teaching_score",
    "research_score",
    "citations_score",
    "industry_income_score",
    "international_outlook_score",
]

# The four student statistics the profile table stores as columns.
STAT_COLUMNS = ["student_total", "international_percentage", "gender_ratio", "student_staff_ratio"]

INPUTS = {
    "league_pages": "page_id BIGINT, url STRING, html STRING, year STRING, view STRING, "
    "captured_at TIMESTAMP_NTZ, file_name STRING",
    "profile_pages": "page_id BIGINT, url STRING, html STRING, captured_at TIMESTAMP_NTZ",
    "snapshot_files": "path STRING, modified_at TIMESTAMP_NTZ, content STRING",
    "stored_rankings": "id BIGINT, rank_position INT, university_name STRING, country STRING, "
    "university_url STRING, "
    + ", ".join(f"{c} DECIMAL(5,2)" for c in SCORE_COLUMNS)
    + ", created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, scrape_batch_id STRING",
    "stored_details": "id BIGINT, university_name STRING, university_url STRING, student_total STRING, "
    "international_percentage STRING, gender_ratio STRING, student_staff_ratio STRING, "
    "ranking_data STRING, subjects_data STRING, additional_info STRING, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, scrape_batch_id STRING",
    "scrape_logs": "id BIGINT, batch_id STRING, scrape_type STRING, start_time TIMESTAMP_NTZ, "
    "end_time TIMESTAMP_NTZ, total_urls INT, successful_scrapes INT, failed_scrapes INT, "
    "success_rate DECIMAL(5,2), error_details STRING, config_used STRING, created_at TIMESTAMP_NTZ",
    "url_lists": "list_id BIGINT, line_no INT, line STRING",
    "ranking_editions": "edition_id INT, year STRING, view STRING, results_url STRING",
}

RANKING_RECORD = (
    "rank INT, name STRING, country STRING, university_url STRING, "
    + ", ".join(f"{c} DOUBLE" for c in SCORE_COLUMNS)
)

# Fields a snapshot record may carry, as typed on read.
SNAPSHOT_RECORD = (
    "rank INT, name STRING, country STRING, university_url STRING, url STRING, link STRING, "
    "detail_url STRING, " + ", ".join(f"{c} DOUBLE" for c in SCORE_COLUMNS)
)

SUBJECT = T.StructType(
    [T.StructField("category", T.StringType()), T.StructField("name", T.StringType())]
)
SUBJECTS = T.ArrayType(SUBJECT)
STRING_MAP = T.MapType(T.StringType(), T.StringType())


def schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(INPUTS[name])

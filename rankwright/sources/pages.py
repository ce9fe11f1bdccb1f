"""Captured pages: scanning with edition and time recovered from the capture's
file name, and archiving as a table partitioned by edition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

# rankings_{year}_{view}_{yyyyMMdd}_{HHmmss}.html
CAPTURE_NAME = r"^rankings_([0-9]{4})_([^_]+)_([0-9]{8}_[0-9]{6})\.html$"
STAMP_FORMAT = "yyyyMMdd_HHmmss"


def name_parts(file_name: Column) -> tuple[Column, Column, Column]:
    """(year, view, capture time) from a capture file name; all null unless the
    name matches exactly and its stamp is a valid date and time."""
    ok = file_name.rlike(CAPTURE_NAME)
    stamp = F.regexp_extract(file_name, CAPTURE_NAME, 3)
    valid = ok & F.try_to_timestamp(stamp, F.lit(STAMP_FORMAT)).isNotNull()
    when = F.when(valid, F.to_timestamp_ntz(stamp, F.lit(STAMP_FORMAT)))
    return (
        F.when(valid, F.regexp_extract(file_name, CAPTURE_NAME, 1)),
        F.when(valid, F.regexp_extract(file_name, CAPTURE_NAME, 2)),
        when,
    )


def page_scan(pages: DataFrame) -> DataFrame:
    """League page captures with edition and capture time from the file name."""
    year, view, at = name_parts(F.col("file_name"))
    return pages.select("page_id", "url", "html", "captured_at",
                        year.alias("name_year"), view.alias("name_view"), at.alias("name_time"))


def read_capture_files(spark: SparkSession, folder: str, glob: str = "rankings_*.html") -> DataFrame:
    """Raw capture files (one page per file) as a page table: whole-file text
    with the file name and modification time from the file metadata."""
    raw = spark.read.option("wholetext", True).option("pathGlobFilter", glob).option("recursiveFileLookup", True).text(folder)
    meta = raw.select(
        F.col("value").alias("html"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("captured_at"),
    )
    year, view, _ = name_parts(F.col("file_name"))
    return meta.select(F.xxhash64("url").alias("page_id"), "url", "html", year.alias("year"), view.alias("view"),
                       "captured_at", "file_name")


def archive_pages(pages: DataFrame, path: str) -> None:
    """Write pages partitioned by year and view. Only the partitions present
    in ``pages`` are replaced, so rewriting the same input is idempotent and
    other editions already archived are left alone."""
    by_edition(pages).parquet(path)


def by_edition(rows: DataFrame):
    """Writer that replaces the editions (year and view) present in ``rows``.

    Folders are named after copies of the two columns, since a folder name
    can't tell an empty value from a missing one; the columns stay as they are."""
    return (
        rows.withColumns({"edition_year": F.col("year"), "edition_view": F.col("view")})
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("edition_year", "edition_view")
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive back with the declared schema, so ``year`` stays a string."""
    s = schemas.schema("league_pages")
    return spark.read.schema(s).parquet(path).select(*s.fieldNames())

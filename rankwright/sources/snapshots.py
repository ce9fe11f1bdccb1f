"""Ranking snapshot files: JSON written by earlier runs, in several envelopes.

Files are a table of ``(path, modified_at, content)``. Each record becomes a
VARIANT of its own, so the JSON type of every value is known exactly (a string
``"12"`` is not a number, the text ``"[1]"`` is not a list) and a file may be far
larger than a single VARIANT. All of it is column expressions; no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import SCORE_COLUMNS

# Envelope keys that hold the record list, in priority order.
LIST_KEYS = ["rankings", "data", "universities", "results"]

STRING_FIELDS = ["name", "country", "university_url", "url", "link", "detail_url"]
INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

NO_RECORDS_ERROR = "not valid JSON"
FAILED_RUN_ERROR = "run reported failure"

RECORD_COLUMNS = (
    ["path", "pos", "rank", "name", "country", "university_url", "url", "link", "detail_url"]
    + SCORE_COLUMNS
    + ["year", "view", "error"]
)


def read_snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """JSON files under ``folder`` (any depth) as the snapshot table
    ``(path, modified_at, content)``: one row per file, whole-file text, with
    the path and modification time from the file listing. Which of them are
    rankings files is decided by :func:`parse_snapshots`."""
    raw = (spark.read.option("wholetext", True).option("pathGlobFilter", "*.json")
           .option("recursiveFileLookup", True).text(folder))
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("content"),
    )


def is_rankings_file(path: Column) -> Column:
    """``rankings_*.json`` as the last path segment, except the summary file."""
    name = F.substring_index(path, "/", -1)
    return name.rlike(r"^rankings_.*\.json$") & (name != "rankings_summary.json")


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _as_list(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _string(v: Column) -> Column:
    s = F.try_variant_get(v, "$", "string")
    return F.when(_type(v) == "STRING", s)


def _int(v: Column) -> Column:
    return F.when(_type(v).isin(INT_TYPES), F.try_variant_get(v, "$", "int"))


def _score(v: Column) -> Column:
    t = _type(v)
    numeric = t.isin(INT_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def _text(v: Column) -> Column:
    t = _type(v)
    return F.when(t == "STRING", _string(v)).when(
        t.isin(INT_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.try_variant_get(v, "$", "string")
    )


RUN_FIELDS = "success variant, error variant, year variant, view variant"


def _envelope_schema() -> str:
    lists = ", ".join(f"{k} array<variant>" for k in LIST_KEYS)
    return f"struct<{lists}, {RUN_FIELDS}, _corrupt_record string>"


def parse_snapshots(files: DataFrame) -> DataFrame:
    """One row per record of every rankings snapshot file, plus one error row
    per unreadable file or failed-run envelope. Columns: :data:`RECORD_COLUMNS`.

    Of a key that an object repeats the last value counts; the session's
    ``spark.sql.variant.allowDuplicateKeys`` is switched on for that.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.btrim("content", F.lit(" \t\r\n"))
    f = files.where(is_rankings_file(F.col("path"))).select("path", text.alias("_text"))
    listed = F.col("_text").startswith("[") & F.col("_text").endswith("]")
    keyed = F.col("_text").startswith("{") & F.col("_text").endswith("}")
    f = f.select(
        "path",
        F.when(listed, F.from_json("_text", "array<variant>")).alias("_list"),
        F.when(keyed, F.from_json("_text", "map<string,variant>")).alias("_members"),
        F.when(keyed, F.from_json("_text", _envelope_schema())).alias("_envelope"),
        "_text",
    )
    # A list key that holds something else spoils the whole envelope. Only then is each part read on its own.
    whole = F.col("_envelope").isNotNull() & F.col("_envelope._corrupt_record").isNull()
    alone = {k: F.from_json("_text", f"struct<{k} array<variant>>")[k] for k in LIST_KEYS}
    lists = [F.when(whole, F.col(f"_envelope.{k}")).when(keyed, alone[k]) for k in LIST_KEYS]
    run = F.when(whole, F.struct(*[F.col(f"_envelope.{k}").alias(k) for k in ("success", "error", "year", "view")])).when(
        keyed, F.from_json("_text", f"struct<{RUN_FIELDS}>"))
    f = f.select("path", "_list", "_members", F.coalesce(*lists).alias("_preferred"), run.alias("_run"))

    top_list, members = F.col("_list"), F.col("_members")
    values = F.coalesce(F.map_values(members), F.array().cast("array<variant>"))

    def is_list(x):
        return _as_list(x).isNotNull()

    envelope = F.col("_run")
    success = envelope["success"]
    failed = (_type(success) == "BOOLEAN") & (F.try_variant_get(success, "$", "boolean") == F.lit(False))
    preferred = F.col("_preferred")
    by_key = _as_list(F.get(F.filter(values, is_list), 0))
    all_objects = F.forall(values, lambda v: _as_map(v).isNotNull())
    is_object = members.isNotNull() | preferred.isNotNull()
    single = F.array(F.to_variant_object(members))
    items = (
        F.when(top_list.isNotNull(), top_list)
        .when(~is_object | failed, F.lit(None))
        .otherwise(F.coalesce(preferred, by_key, F.when(all_objects, values), single))
    )
    error = (
        F.when(top_list.isNull() & ~is_object, F.lit(NO_RECORDS_ERROR))
        .when(failed, F.coalesce(_text(envelope["error"]), F.lit(FAILED_RUN_ERROR)))
    )
    year, view = _text(envelope["year"]), _text(envelope["view"])
    shaped = f.select("path", items.alias("_items"), error.alias("error"), year.alias("year"), view.alias("view"))

    # One pass: good files explode into their records, failed files keep a
    # single row (exploding nothing) that becomes their error row.
    rows = shaped.select(
        "path", "year", "view", "error",
        F.posexplode_outer(F.when(F.col("error").isNull(), F.col("_items"))).alias("pos", "_item"),
    )
    # A column of its own: inside the fields below, the record would be taken apart anew for each of them.
    rows = rows.withColumn("_rec", _as_map(F.col("_item")))
    rec = F.col("_rec")
    good = F.col("error").isNull()
    rows = rows.where(~good | rec.isNotNull())

    def field(c):
        return F.when(good, c)

    out = rows.select(
        "path",
        field(F.col("pos")).cast("int").alias("pos"),
        field(_int(rec["rank"])).alias("rank"),
        *[field(_string(rec[c])).alias(c) for c in STRING_FIELDS],
        *[field(_score(rec[c])).alias(c) for c in SCORE_COLUMNS],
        "year",
        "view",
        "error",
    )
    return out


def snapshot_records(files: DataFrame) -> DataFrame:
    """The good records only (error rows left out)."""
    return parse_snapshots(files).where(F.col("error").isNull())


def latest_snapshot(files: DataFrame) -> DataFrame:
    """Rows of the most recently modified rankings file only (ties to the
    greatest path). An unreadable newest file gives its error row; older
    files are not tried."""
    f = files.where(is_rankings_file(F.col("path")))
    newest = f.agg(F.max_by("path", F.struct("modified_at", "path")).alias("path"))
    return parse_snapshots(f.join(newest, "path", "left_semi"))

"""Warehouse loads: the rankings table, the profile table and the run log.

The rankings and profile tables are Parquet folders partitioned by batch
id; the run log is one unpartitioned folder that runs append to. A load checks the
table's rules first and reports violating rows, then writes one batch
partition: ``replace`` empties the table first (the declared schema is always
used, so it never changes), ``append`` adds, and ``fail`` refuses when the table
exists. Violations are stored beside the table before it is written. JDBC
targets take the same DataFrames through ``write.jdbc``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import checks
from ..operators.ordering import with_position
from .tables import exists, work_dir

#: Which partitions a load overwrites: all of them, or those of its own batch.
MODES = {"replace": "static", "append": "dynamic", "fail": "dynamic"}


def assign_ids(rows: DataFrame, start_after: DataFrame | int, order_cols: list[str]) -> DataFrame:
    """Give new rows distinct ids above every id already stored, in ``order_cols`` order."""
    pos = with_position(rows, [], order_cols, "_n")
    if isinstance(start_after, int):
        return pos.withColumn("id", F.col("_n") + F.lit(start_after)).drop("_n")
    top = start_after.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    return pos.crossJoin(F.broadcast(top)).withColumn("id", F.col("_n") + F.col("_top")).drop("_n", "_top")


def write_batch(rows: DataFrame, path: str, mode: str = "append", table: str = "stored_rankings") -> bool:
    """Write rows in the table's declared layout, partitioned by batch id.
    Returns False (nothing written) when there are no rows.

    ``append`` adds the batch, or puts it in place of what an earlier try of
    the same batch left; ``replace`` leaves nothing else in the table."""
    if rows.isEmpty():
        return False
    spark = rows.sparkSession
    if mode == "fail" and exists(spark, path):
        raise FileExistsError(f"table already exists: {path}")
    cols = schemas.schema(table).fieldNames()
    batch_col = "batch_id" if table == "scrape_logs" else "scrape_batch_id"
    (rows.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", MODES[mode])
     .partitionBy(batch_col).parquet(path))
    return True


def read_table_folder(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The table's rows; none if nothing was ever written to it."""
    s = schemas.schema(table)
    if not exists(spark, path):
        return spark.createDataFrame([], s)
    return spark.read.schema(s).parquet(path).select(*s.fieldNames())


def report_violations(violations: DataFrame, path: str) -> DataFrame:
    """Store a load's violations in ``{path}_violations``, before the load writes."""
    violations = violations.checkpoint()
    violations.write.mode("append").parquet(f"{path.rstrip('/')}_violations")
    return violations


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    work_dir(df.sparkSession)


def rankings_load(records: DataFrame, stored: DataFrame, path: str, batch_id: str, load_time: dt.datetime,
                  mode: str = "append") -> tuple[DataFrame, DataFrame]:
    """Load ranking records (``rank``, ``name``, ``country``, ``university_url``
    and six scores) as one new batch of the rankings table.

    Returns ``(loaded, violations)``. Records without a name break the
    table's rules: they are reported and not loaded.
    """
    from ..operators.prepare import rankings_table_shape

    _ensure_checkpoint_dir(records)
    shaped = rankings_table_shape(records, batch_id, load_time).withColumn(
        "created_at", F.lit(load_time).cast("timestamp_ntz")
    )
    order = [c for c in ["path", "pos"] if c in shaped.columns] or ["university_name"]
    # Materialise once: the rows are checked, written and returned, and the
    # ids must not change if a stage is recomputed.
    with_ids = assign_ids(shaped, stored, order).checkpoint()
    violations = report_violations(checks.rankings_constraint_check(with_ids), path)
    bad_ids = violations.where(F.col("rule") == "name_null").select("id")
    good = with_ids.join(bad_ids, "id", "left_anti")
    write_batch(good, path, mode, "stored_rankings")
    return good.select(*schemas.schema("stored_rankings").fieldNames()), violations


def details_load(details_rows: DataFrame, stored: DataFrame, path: str, mode: str = "append") -> tuple[DataFrame, DataFrame]:
    """Load shaped profile rows (see ``details_table_shape``) as one batch.

    One row per URL is loaded, the last in input order. A URL that an earlier
    batch stored gets another row, so that no batch's state is lost; the rule
    report lists it as a violation. ``consolidated_profiles`` turns the table
    into one row per URL.
    """
    _ensure_checkpoint_dir(details_rows)
    order = "seq" if "seq" in details_rows.columns else "university_url"
    last = details_rows.groupBy("university_url").agg(F.max_by(F.struct(*details_rows.columns), F.col(order)).alias("_r"))
    one_per_url = last.select("_r.*")
    rows = one_per_url.drop("seq") if "seq" in one_per_url.columns else one_per_url
    with_ids = assign_ids(rows, stored, ["university_url"]).checkpoint()
    combined = with_ids.select(*schemas.schema("stored_details").fieldNames()).unionByName(
        stored.select(*schemas.schema("stored_details").fieldNames())
    )
    violations = report_violations(
        checks.details_constraint_check(combined).join(with_ids.select("id"), "id", "left_semi"), path)
    write_batch(with_ids, path, mode, "stored_details")
    return with_ids.select(*schemas.schema("stored_details").fieldNames()), violations


def success_rate(ok, total):
    """Percentage of successes rounded to 2 places, 0 when there is nothing."""
    return F.when(total > 0, F.round(ok.cast("decimal(20,6)") / total * 100, 2)).otherwise(F.lit(0)).cast("decimal(5,2)")


def without_credentials(config_json):
    """A JSON object without any top-level ``password`` key (any case); other
    keys and nested values unchanged."""
    obj = F.try_variant_get(F.try_parse_json(config_json), "$", "map<string,variant>")
    return F.when(obj.isNotNull(), F.to_json(F.map_filter(obj, lambda k, v: F.lower(k) != "password")))


def run_log_rows(logs: DataFrame) -> DataFrame:
    """Run log rows as they are appended: success rate from the counts,
    ``{}`` for missing error details, and no credentials in the config."""
    return logs.withColumns(
        {
            "success_rate": success_rate(F.col("successful_scrapes"), F.col("total_urls")),
            "error_details": F.coalesce(F.col("error_details"), F.lit("{}")),
            "config_used": F.coalesce(without_credentials(F.col("config_used")), F.lit("{}")),
        }
    ).select(*schemas.schema("scrape_logs").fieldNames())


def run_log_append(logs: DataFrame, path: str) -> DataFrame:
    """Append run log rows to the run log table. The table is not partitioned:
    a run adds one row, and a folder per batch would leave one tiny file per
    run."""
    rows = run_log_rows(logs)
    if not rows.isEmpty():
        rows.write.mode("append").parquet(path)
    return rows


def run_record(spark: SparkSession, batch_id: str, scrape_type: str, start: dt.datetime, end: dt.datetime,
               outcomes: DataFrame, config: dict) -> DataFrame:
    """One run log row computed from an outcome table (``ok`` boolean per
    requested item); the counts come from one aggregate."""
    import json

    safe = {k: v for k, v in config.items() if k.lower() != "password"}
    agg = outcomes.agg(F.count(F.lit(1)).cast("int").alias("total_urls"),
                       F.count_if(F.col("ok")).cast("int").alias("successful_scrapes"))
    return agg.select(
        F.abs(F.xxhash64(F.lit(batch_id))).alias("id"),
        F.lit(batch_id).alias("batch_id"),
        F.lit(scrape_type).alias("scrape_type"),
        F.lit(start).cast("timestamp_ntz").alias("start_time"),
        F.lit(end).cast("timestamp_ntz").alias("end_time"),
        "total_urls",
        "successful_scrapes",
        (F.col("total_urls") - F.col("successful_scrapes")).alias("failed_scrapes"),
        success_rate(F.col("successful_scrapes"), F.col("total_urls")).alias("success_rate"),
        F.lit("{}").alias("error_details"),
        F.lit(json.dumps(safe, sort_keys=True)).alias("config_used"),
        F.lit(end).cast("timestamp_ntz").alias("created_at"),
    )

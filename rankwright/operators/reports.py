"""Summaries, counts and top-k reports over stored batches and run logs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import STAT_COLUMNS, STRING_MAP, SUBJECTS
from ..functions.metrics import location_country
from ..functions.text import ustrip
from .ordering import first_rows, with_position

HEAD_ROWS = 10


def _nonempty(c):
    return F.col(c).isNotNull() & (F.col(c) != "")


def rankings_summary(df: DataFrame, head: int = HEAD_ROWS) -> DataFrame:
    """Per batch: size, distinct countries, URL coverage, overall score range
    (null counted as 0) and the names of its first ``head`` rows by id."""
    overall = F.coalesce(F.col("overall_score").cast("double"), F.lit(0.0))
    agg = df.groupBy("scrape_batch_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct(F.when(_nonempty("country"), F.col("country"))).alias("countries"),
        F.count_if(_nonempty("university_url")).alias("with_url"),
        F.min(overall).alias("min_overall"),
        F.max(overall).alias("max_overall"),
    )
    firsts = first_rows(df.select("scrape_batch_id", "id", "university_name"), ["scrape_batch_id"], ["id"], head, "_pos")
    firsts = firsts.groupBy("scrape_batch_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_pos", "university_name"))), lambda s: s["university_name"]).alias("first_ten")
    )
    out = agg.join(firsts, on="scrape_batch_id", how="left")
    return out.select(
        "scrape_batch_id", "total_rows", "countries", "with_url",
        (F.col("with_url") / F.col("total_rows") * 100).alias("url_pct"),
        "min_overall", "max_overall", "first_ten",
    )


def stored_profiles(df: DataFrame) -> DataFrame:
    """Stand-in profile records of stored profile rows: metrics, statistics,
    subjects and extra information parsed back from their JSON columns."""
    stats = F.map_from_entries(
        F.filter(
            F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).alias("value")) for c in STAT_COLUMNS]),
            lambda e: e["value"].isNotNull(),
        )
    )
    return df.withColumns(
        {
            "_metrics": F.from_json("ranking_data", STRING_MAP),
            "_stats": stats,
            "_subjects": F.from_json("subjects_data", SUBJECTS),
            "_info": F.from_json("additional_info", STRING_MAP),
        }
    )


def _any_stat():
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in STAT_COLUMNS])


def details_coverage(df: DataFrame) -> DataFrame:
    """Per load batch: records with metrics, statistics and subjects, and the
    distinct countries and subject names covered."""
    p = stored_profiles(df)
    agg = p.groupBy("scrape_batch_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.coalesce(F.size("_metrics") > 0, F.lit(False))).alias("with_metrics"),
        F.count_if(_any_stat()).alias("with_stats"),
        F.count_if(F.coalesce(F.size("_subjects") > 0, F.lit(False))).alias("with_subjects"),
        F.countDistinct(location_country(F.col("_info")["location"])).alias("countries"),
    )
    names = p.select("scrape_batch_id", F.explode("_subjects.name").alias("n")).where(F.col("n").isNotNull())
    subjects = names.groupBy("scrape_batch_id").agg(F.countDistinct("n").alias("subjects"))
    out = agg.join(subjects, on="scrape_batch_id", how="left")
    return out.select("scrape_batch_id", "total", "with_metrics", "with_stats", "with_subjects", "countries",
                      F.coalesce("subjects", F.lit(0)).alias("subjects"))


def subject_coverage(details: DataFrame) -> DataFrame:
    """Per subject name: how many institutions teach it and under how many
    category headings, over the latest stored profile of each URL.

    The profile rows are first reduced to one per URL (``max_by`` on id,
    combined map-side), then their subject lists are exploded and counted;
    a subject taught everywhere is counted with partial aggregation.
    """
    latest = details.where(_nonempty("university_url")).groupBy("university_url").agg(
        F.max_by(F.col("subjects_data"), F.col("id")).alias("subjects_data"))
    items = latest.select("university_url", F.explode(F.from_json("subjects_data", SUBJECTS)).alias("s")).select(
        "university_url", F.col("s.category").alias("category"), F.col("s.name").alias("subject"))
    items = items.where(F.col("subject").isNotNull() & (F.col("subject") != ""))
    return items.groupBy("subject").agg(
        F.countDistinct("university_url").alias("institutions"),
        F.countDistinct("category").alias("categories"),
        F.count(F.lit(1)).alias("listings"),
    )


def extracted_totals(df: DataFrame) -> DataFrame:
    """Per load batch: metric entries, statistic entries and subjects."""
    metrics = F.coalesce(F.size(F.json_object_keys("ranking_data")), F.lit(0))
    subjects = F.coalesce(F.json_array_length("subjects_data"), F.lit(0))
    stats = sum(F.col(c).isNotNull().cast("int") for c in STAT_COLUMNS)
    return df.groupBy("scrape_batch_id").agg(
        F.sum(F.greatest(metrics, F.lit(0))).cast("bigint").alias("metric_entries"),
        F.sum(stats).cast("bigint").alias("stat_entries"),
        F.sum(F.greatest(subjects, F.lit(0))).cast("bigint").alias("subject_entries"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recent_sessions(logs: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Per run type: runs and mean success rate of runs created at or after
    ``as_of - days`` (no upper bound)."""
    since = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(days)} DAYS")
    return logs.where(F.col("created_at") >= since).groupBy("scrape_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(F.col("success_rate").cast("double")).alias("avg_success_rate"),
    )


def latest_rankings(df: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recently loaded rows, best rank first within a load time."""
    order = [F.col("created_at").desc_nulls_last(), F.col("rank_position").asc_nulls_last(), F.col("id").asc()]
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn("_ord", F.row_number().over(Window.orderBy(*order)))  # n rows
    return ranked.select(
        F.col("_ord").cast("int").alias("ord"), "id", "rank_position", "university_name", "country",
        "overall_score", "created_at", "scrape_batch_id",
    )


def recent_rankings(df: DataFrame, n: int = 5) -> DataFrame:
    """Name, rank, country and load time of the ``n`` newest rows."""
    return df.orderBy(F.col("created_at").desc_nulls_last(), F.col("id")).limit(n).select(
        "university_name", "rank_position", "country", "created_at"
    )


def country_leaderboard(df: DataFrame) -> DataFrame:
    """Per batch and country: institutions, mean overall score, best rank, and
    their share of the batch's rows that have any country value."""
    with_country = df.where(F.col("country").isNotNull())
    per = with_country.where(F.col("country") != "").groupBy("scrape_batch_id", "country").agg(
        F.count(F.lit(1)).alias("institutions"),
        F.avg(F.col("overall_score").cast("double")).alias("mean_overall"),
        F.min("rank_position").alias("best_rank"),
    )
    totals = with_country.groupBy("scrape_batch_id").agg(F.count(F.lit(1)).alias("_rows"))
    j = per.join(totals, on="scrape_batch_id", how="inner")
    return j.select("scrape_batch_id", "country", "institutions", "mean_overall", "best_rank",
                    (F.col("institutions") / F.col("_rows") * 100).alias("share"))


def approx_score_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per batch: exact count and approximate quartiles of the overall score
    (``percentile_approx``, mergeable sketches; relative rank error 1/accuracy)."""
    s = df.where(F.col("overall_score").isNotNull())
    q = F.percentile_approx(F.col("overall_score"), [0.25, 0.5, 0.75], accuracy)
    out = s.groupBy("scrape_batch_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "scrape_batch_id", "n",
        *[F.col("_q")[i].cast("decimal(5,2)").alias(name) for i, name in enumerate(["q25", "q50", "q75"])],
    )


def approx_distinct_institutions(df: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Per country: approximate count of distinct institution URLs.

    HyperLogLog++ (``approx_count_distinct``) sketches are merged map-side,
    so a country with very many rows costs no more than a small one, and
    the estimate is within ``rsd`` relative error. Small counts must be
    exact, which a sketch does not promise (two URLs can share a register), so
    countries whose estimate is under twice ``exact_below`` are recounted
    exactly. Their distinct (country, URL) pairs are few by construction, so
    the recount shuffles little.
    """
    s = df.where(_nonempty("country") & _nonempty("university_url")).select("country", "university_url")
    approx = s.groupBy("country").agg(F.approx_count_distinct("university_url", rsd).alias("_approx"))
    small = approx.where(F.col("_approx") < 2 * exact_below).select("country")
    exact = (s.join(small, "country", "left_semi").select("country", "university_url").distinct()
             .groupBy("country").agg(F.count(F.lit(1)).alias("_exact")))
    out = approx.join(exact, "country", "left")
    return out.select("country", F.coalesce("_exact", "_approx").alias("approx_institutions"))


def export_manifest(df: DataFrame, export_time: dt.datetime, count: int | None = None) -> DataFrame:
    """One row describing a table: record count, column names and types in
    schema order, column count and export time. The rows are counted unless
    ``count`` gives their number."""
    names = [f.name for f in df.schema.fields]
    types = [f.dataType.simpleString() for f in df.schema.fields]
    if count is None:
        counts = df.agg(F.count(F.lit(1)).alias("record_count"))
    else:
        counts = df.sparkSession.range(1).select(F.lit(count).cast("long").alias("record_count"))
    return counts.select(
        "record_count",
        F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("column_names"),
        F.array(*[F.lit(t) for t in types]).cast("array<string>").alias("column_types"),
        F.lit(len(names)).cast("int").alias("column_count"),
        F.lit(export_time).cast("timestamp_ntz").alias("export_time"),
    )


def success_preview(details: DataFrame, n: int = 3, order_col: str = "seq") -> DataFrame:
    """The first ``n`` error-free profile records with their metric and
    statistic counts."""
    ok = details.where(F.col("error").isNull()).orderBy(order_col).limit(n)
    return ok.select(
        order_col, "url", "name",
        F.coalesce(F.size("ranking_data"), F.lit(0)).alias("metric_count"),
        F.coalesce(F.size("key_stats"), F.lit(0)).alias("stat_count"),
    )



def head_in_source_order(records: DataFrame, n: int | None = 10, group_col: str = "path", order_col: str = "pos") -> DataFrame:
    """The first ``n`` records of each file in file order (0 or None: all),
    as a run limit takes them before rescaling; not a sort by rank."""
    if not n:
        return records
    return first_rows(records, [group_col], [order_col], n, "_k").drop("_k")


def run_summary(logs: DataFrame) -> DataFrame:
    """One row per recorded invocation (``batch_id``): duration, status, steps,
    URL totals, finished export targets, and the errors its steps logged.

    Errors are the texts in the ``errors`` list of each step's details, in step
    order; details that are no valid JSON have none.
    """
    listed = F.try_variant_get(F.try_parse_json("error_details"), "$.errors", "array<variant>")
    texts = F.transform(F.filter(listed, lambda e: F.schema_of_variant(e) == "STRING"), lambda e: e.cast("string"))
    exported = F.when(F.col("scrape_type").startswith("export_") & F.col("end_time").isNotNull(),
                      F.substring("scrape_type", len("export_") + 1, 2**31 - 1))
    logged = F.struct("id", F.coalesce(texts, F.array().cast("array<string>")).alias("texts"))
    return logs.groupBy("batch_id").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.when(F.count_if(F.col("end_time").isNull()) == 0, "completed").otherwise("failed").alias("status"),
        F.array_sort(F.collect_set("scrape_type")).alias("steps"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("total_urls", "successful_scrapes", "failed_scrapes")],
        F.array_sort(F.collect_set(exported)).alias("exported_to"),
        F.flatten(F.transform(F.array_sort(F.collect_list(logged)), lambda x: x["texts"])).alias("errors"),
    )


def subject_league_tables(rankings: DataFrame, details: DataFrame) -> DataFrame:
    """Per batch and subject, the institutions that teach it in league order.

    Subjects come from an institution's latest stored profile. Equal rank and
    overall score share a position; the next one is skipped accordingly.
    """
    latest = details.where(_nonempty("university_url")).groupBy("university_url").agg(F.max_by("subjects_data", "id").alias("_s"))
    names = F.transform(F.from_json("_s", SUBJECTS), lambda s: ustrip(s["name"]))
    taught = latest.select("university_url", F.explode(F.array_distinct(names)).alias("subject")).where(_nonempty("subject"))
    columns = ["university_name", "rank_position", "overall_score"]
    listed = (
        rankings.where(_nonempty("university_url")).groupBy("scrape_batch_id", "university_url")
        .agg(F.min_by(F.struct(*columns), "id").alias("r")).select("scrape_batch_id", "university_url", "r.*")
    )
    order = [F.col("rank_position").asc_nulls_last(), F.col("overall_score").desc_nulls_last(), F.col("university_url")]
    placed = with_position(listed.join(taught, "university_url"), ["scrape_batch_id", "subject"], order, "_pos")
    level = ["scrape_batch_id", "subject", "rank_position", "overall_score"]
    best = placed.groupBy(*level).agg(F.min("_pos").cast("int").alias("position")).alias("b")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"b.{c}")) for c in level]
    return placed.alias("p").join(best, same).select(
        "p.scrape_batch_id", "p.subject", "university_url", "university_name", "p.rank_position", "p.overall_score", "position")

"""Table rules of the warehouse, load chunking, and data-quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..schemas import SCORE_COLUMNS
from ..sources.tables import materialize
from .ordering import with_position

# Length limits of the warehouse columns (characters).
NAME_MAX = 500
COUNTRY_MAX = 100
BATCH_MAX = 100
GENDER_RATIO_MAX = 100
STAT_MAX = 50

CHUNK_ROWS = 1000
PASS_SHARE = 0.8


def _repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values (all non-null) that occur on more than one row."""
    non_null = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    return non_null.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*keys, F.lit(True).alias("_dup"))


def _violations(df: DataFrame, rules: list[tuple[str, Column]], id_col: str = "id") -> DataFrame:
    flags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return df.select(id_col, F.explode(flags).alias("rule"))


def with_duplicate_flag(df: DataFrame, keys: list[str]) -> DataFrame:
    dup = _repeated_keys(df, keys)
    return df.join(dup, on=keys, how="left").withColumn("_dup", F.coalesce("_dup", F.lit(False)))


def rankings_rules(df: DataFrame) -> list[tuple[str, Column]]:
    name = F.col("university_name")
    return [
        ("name_null", name.isNull()),
        ("name_length", F.length(name) > NAME_MAX),
        ("country_length", F.length("country") > COUNTRY_MAX),
        ("batch_length", F.length("scrape_batch_id") > BATCH_MAX),
        ("duplicate_name_batch", F.col("_dup")),
    ]


def rankings_constraint_check(df: DataFrame) -> DataFrame:
    """One row per (row, broken rule) of the rankings table's rules."""
    flagged = with_duplicate_flag(df, ["university_name", "scrape_batch_id"])
    return _violations(flagged, rankings_rules(flagged))


def details_constraint_check(df: DataFrame) -> DataFrame:
    """One row per (row, broken rule) of the profile table's rules; every row
    of a repeated URL is listed, as a unique key would reject them."""
    flagged = with_duplicate_flag(df, ["university_url"])
    stat_long = (
        (F.length("student_total") > STAT_MAX)
        | (F.length("international_percentage") > STAT_MAX)
        | (F.length("student_staff_ratio") > STAT_MAX)
    )
    rules = [
        ("name_null", F.col("university_name").isNull()),
        ("name_length", F.length("university_name") > NAME_MAX),
        ("gender_ratio_length", F.length("gender_ratio") > GENDER_RATIO_MAX),
        ("batch_length", F.length("scrape_batch_id") > BATCH_MAX),
        ("stat_length", F.coalesce(stat_long, F.lit(False))),
        ("duplicate_url", F.col("_dup")),
    ]
    return _violations(flagged, rules)


def validated_records(records: DataFrame) -> DataFrame:
    """Ranking records of snapshot files with the validation rules they break
    (``failures``, alphabetical) and whether they are ``accepted``.

    Name, rank and country must be given, scores lie between 0 and 100, and of
    several records of a file with one name only the first is accepted.
    """
    named = records.where(~is_blank(F.col("name")))
    first = named.groupBy("path", "name").agg(F.min("pos").alias("_first"))
    later = F.coalesce(F.col("pos") > F.col("_first"), F.lit(False))
    outside = [F.coalesce(F.isnan(c) | (F.col(c) < 0) | (F.col(c) > 100), F.lit(False)) for c in SCORE_COLUMNS]
    rules = {
        "country_missing": is_blank(F.col("country")), "duplicate_name": later, "name_missing": is_blank(F.col("name")),
        "rank_missing": F.col("rank").isNull(), "score_range": reduce(lambda a, b: a | b, outside),
    }
    failures = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules.items()]))
    return (
        records.join(first, ["path", "name"], "left").withColumn("failures", failures)
        .withColumn("accepted", F.size("failures") == 0).drop("_first")
    )


def chunk_assign(df: DataFrame, size: int = CHUNK_ROWS, batch_col: str = "scrape_batch_id",
                 order_col: str = "id", kind: str = "rankings") -> DataFrame:
    """Number consecutive chunks of ``size`` rows within each batch, in
    ``order_col`` order. A batch larger than one chunk loads each chunk under
    ``{batch}_{kind}_{n}``; only chunk 1 uses the write mode."""
    pos = with_position(df, [batch_col], [order_col], "_pos")
    counts = df.groupBy(batch_col).agg(F.count(F.lit(1)).alias("_rows"))
    j = pos.join(counts, on=batch_col, how="inner")
    chunk = (F.floor((F.col("_pos") - 1) / size) + 1).cast("int")
    load_id = F.when(F.col("_rows") <= size, F.col(batch_col)).otherwise(
        F.concat(F.col(batch_col), F.lit(f"_{kind}_"), chunk.cast("string"))
    )
    return j.select(
        *[c for c in df.columns],
        chunk.alias("chunk_no"),
        load_id.alias("load_batch_id"),
        (chunk == 1).alias("first_chunk"),
    )


def chunk_success_gate(df: DataFrame, size: int = CHUNK_ROWS, share: float = PASS_SHARE) -> DataFrame:
    """Per batch, whether a chunked load passes: at least ``share`` of its
    chunks have no row breaking a rankings rule. Chunks are counted, not rows."""
    flagged = with_duplicate_flag(df, ["university_name", "scrape_batch_id"])
    bad = F.exists(F.array(*[cond for _, cond in rankings_rules(flagged)]), lambda x: F.coalesce(x, F.lit(False)))
    # Stored once: numbering samples, numbers and counts these rows.
    rows = chunk_assign(materialize(flagged.select("id", "scrape_batch_id", bad.alias("_bad"))), size=size)
    per_chunk = rows.groupBy("scrape_batch_id", "chunk_no").agg(F.bool_or("_bad").alias("_bad"))
    out = per_chunk.groupBy("scrape_batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("chunks"),
        F.sum(F.when(~F.col("_bad"), 1).otherwise(0)).cast("int").alias("ok_chunks"),
    )
    return out.withColumn("passed", (F.col("ok_chunks") / F.col("chunks")) >= share)


def duplicate_names(df: DataFrame) -> DataFrame:
    """Names listed more than once within one batch, with their ids ascending."""
    g = df.where(F.col("university_name").isNotNull()).groupBy("scrape_batch_id", "university_name")
    out = g.agg(F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list("id")).alias("ids"))
    return out.where("n_rows > 1")


def rank_sequence_check(df: DataFrame) -> DataFrame:
    """Rows whose rank is smaller than that of the previous ranked row of the
    batch in id order. The previous row is found by an equi-join on
    ``(batch, position - 1)``, which is unique, so no window holds a batch."""
    ranked = df.where(F.col("rank_position").isNotNull()).select("id", "scrape_batch_id", "rank_position")
    pos = with_position(ranked, ["scrape_batch_id"], ["id"], "_pos")
    prev = pos.select("scrape_batch_id", (F.col("_pos") + 1).alias("_pos"), F.col("rank_position").alias("prev_rank"))
    j = pos.join(prev, on=["scrape_batch_id", "_pos"], how="inner")
    return j.where(F.col("rank_position") < F.col("prev_rank")).select("id", "scrape_batch_id", "rank_position", "prev_rank")


def low_success_runs(df: DataFrame, min_rate: float = 70.0) -> DataFrame:
    """Runs with URLs whose success percentage is below ``min_rate``."""
    rate = F.col("successful_scrapes").cast("double") / F.col("total_urls") * 100
    return df.where((F.col("total_urls") > 0) & (rate < min_rate)).select(
        "id", "batch_id", "scrape_type", rate.alias("rate"), "error_details"
    )

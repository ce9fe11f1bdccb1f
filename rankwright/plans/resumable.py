"""From captured pages to the combined table of institutions, in steps that a
stopped run doesn't repeat.

A run has a folder. Every step writes its result there and is then entered in
the run's ledger with its start, end and number of rows. A run that is started
again with the same folder reads the results of the steps in the ledger and
goes on after them. A step that was stopped halfway has no entry and is done
anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.ranking import DEFAULT_BASE
from ..operators import joins, league, profile, scores
from ..sources import sinks
from ..sources.tables import exists

#: Steps that can be left out.
OPTIONAL = ("details", "processing", "export")
ENTRY = "step string, started timestamp, ended timestamp, n_rows long, output string"
SUMMARY = "started timestamp, ended timestamp, status string, steps array<string>, outputs array<string>, error string"


class Run:
    """The folder of a run: step results, ledger and summaries."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self.done: list[str] = []

    def step(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The result of step ``name``: the stored one, or what ``build`` returns, stored."""
        output, entry = f"{self.folder}/{name}", f"{self.folder}/ledger/{name}"
        if not exists(self.spark, f"{entry}/_SUCCESS"):
            started = dt.datetime.now()
            build().write.mode("overwrite").parquet(output)
            rows = self.spark.read.parquet(output).count()
            done = self.spark.createDataFrame([(name, started, dt.datetime.now(), rows, output)], ENTRY)
            done.coalesce(1).write.mode("overwrite").json(entry)
        self.done.append(name)
        return self.spark.read.parquet(output)

    def ledger(self) -> DataFrame:
        """One row per finished step."""
        if not exists(self.spark, f"{self.folder}/ledger"):
            return self.spark.createDataFrame([], ENTRY)
        return self.spark.read.schema(ENTRY).json(f"{self.folder}/ledger/*")

    def summarize(self, started: dt.datetime, error: BaseException | None) -> None:
        """Append how this start of the run went."""
        row = (started, dt.datetime.now(), "failed" if error else "finished", self.done,
               [f"{self.folder}/{name}" for name in self.done], repr(error) if error else None)
        self.spark.createDataFrame([row], SUMMARY).coalesce(1).write.mode("append").json(f"{self.folder}/summary")

    def summaries(self) -> DataFrame:
        """One row per start of the run."""
        return self.spark.read.schema(SUMMARY).json(f"{self.folder}/summary")


def profile_names(records: DataFrame, pages: DataFrame) -> DataFrame:
    """``(url, profile_page_id, profile_name)`` of the newest capture with
    content of every profile that the records link to."""
    urls = records.select(F.col("university_url").alias("url"))
    ids = joins.newest_capture_ids(pages.where(F.col("html") != ""), urls)
    captures, as_scanned = joins.join_keys(pages.select("page_id", "html"), ids, "page_id")
    named = profile.named_pages(captures, spread_input=as_scanned)
    return named.dropDuplicates(["url"]).select("url", F.col("page_id").alias("profile_page_id"), F.col("name").alias("profile_name"))


def run_in_steps(spark: SparkSession, league_pages: DataFrame, profile_pages: DataFrame, folder: str,
                 steps: Collection[str] = ("details", "processing"), targets: Sequence[sinks.Sink] = (),
                 base: str = DEFAULT_BASE) -> DataFrame:
    """League pages to institutions with their profile: one row per ranking record.

    ``steps`` names the optional steps to do. Without ``details`` the profile
    columns are null; without ``processing`` scores stay as published and have
    no band; ``export`` sends the table to ``targets``. Start the run again with
    the same ``folder`` and tables to go on after a stop. How each start went is
    appended to the run's summary.
    """
    if unknown := set(steps) - set(OPTIONAL):
        raise ValueError(f"unknown steps: {sorted(unknown)}")
    run, started = Run(spark, folder), dt.datetime.now()
    try:
        table = _combined(run, league_pages, profile_pages, steps, targets, base)
    except BaseException as e:
        run.summarize(started, e)
        raise
    run.summarize(started, None)
    return table


def _combined(run: Run, league_pages: DataFrame, profile_pages: DataFrame, steps: Collection[str],
              targets: Sequence[sinks.Sink], base: str) -> DataFrame:
    columns = ["page_id", "row_pos", "year", "view", "rank", "name", "country", "university_url", *schemas.SCORE_COLUMNS]
    table = run.step("rankings", lambda: league.ranking_records_with_errors(league_pages, base).where("error is null").select(*columns))
    records, name = table, "combined"
    if "processing" in steps:
        def processed() -> DataFrame:
            rescaled = scores.normalize_scores(scores.fill_scores(records), ["year", "view"])
            return rescaled.withColumn("score_category", scores.score_category(F.col("overall_score")))

        table, name = run.step("processing", processed), f"{name}-processed"
    else:
        table = table.withColumn("score_category", F.lit(None).cast("string"))
    if "details" in steps:
        details = run.step("details", lambda: profile_names(records, profile_pages))
        table, name = table.join(details, table["university_url"] == details["url"], "left").drop("url"), f"{name}-detailed"
    else:
        table = table.withColumns({"profile_page_id": F.lit(None).cast("long"), "profile_name": F.lit(None).cast("string")})
    combined = run.step(name, lambda: table)
    if "export" in steps:
        run.step(f"export-{name}", lambda: sinks.export_fanout(combined, list(targets)))
    return combined

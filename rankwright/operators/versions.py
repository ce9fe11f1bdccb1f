"""Profiles over time: versions with the time they were valid, how often each
profile changes, and how to spend a capture budget on them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .history import _digest
from .ordering import with_position

#: Every profile counts as seen once changed and once unchanged over so many days.
PRIOR_DAYS = 30.0
#: Intervals and rates are counted in steps of one part in so many.
STEPS = 20_000


def good_captures(pages: DataFrame) -> DataFrame:
    """``(url, captured_at, page_id, digest, pos)``: captures with content in
    time order, one for each moment (the greatest page id)."""
    narrow = pages.where(F.col("html") != "").select("url", "captured_at", "page_id", _digest(F.col("html")).alias("digest"))
    once = narrow.groupBy("url", "captured_at").agg(F.max_by(F.struct("page_id", "digest"), "page_id").alias("c"))
    # Digests are stored first: numbering samples its input, and would read all pages again.
    return with_position(materialize(once.select("url", "captured_at", "c.*")), ["url"], ["captured_at"], "pos")


def with_previous(captures: DataFrame) -> DataFrame:
    """Add ``changed`` and ``days`` since the capture before; null for the first of a URL."""
    before = captures.select("url", (F.col("pos") + 1).alias("pos"), F.col("digest").alias("was"), F.col("captured_at").alias("then"))
    micros = [F.unix_micros(F.col(c).cast("timestamp")) for c in ("captured_at", "then")]
    return captures.join(before, ["url", "pos"], "left").withColumns(
        {"changed": F.col("digest") != F.col("was"), "days": (micros[0] - micros[1]) / 86_400_000_000}).drop("was", "then")


def profile_versions(pages: DataFrame, rankings: DataFrame) -> DataFrame:
    """Each profile's versions, the time each was valid, and the rankings
    batches loaded in that time.

    Positions and joins on ``(url, position)`` take the place of windows, so a
    URL captured very often is never gathered in one task. Loads are looked up
    month by month for the same reason.
    """
    captures = good_captures(pages)
    starts = with_previous(captures).where(F.coalesce("changed", F.lit(True)))
    numbered = with_position(starts.select("url", "captured_at", "page_id", "pos"), ["url"], ["captured_at"], "version")
    after = numbered.select("url", (F.col("version") - 1).alias("version"), F.col("captured_at").alias("valid_to"), F.col("pos").alias("end"))
    total = captures.groupBy("url").agg((F.max("pos") + 1).alias("last"))
    versions = materialize(numbered.join(after, ["url", "version"], "left").join(total, "url").select(
        "url", F.col("version").cast("int").alias("version"), "page_id", F.col("captured_at").alias("valid_from"), "valid_to",
        (F.coalesce("end", "last") - F.col("pos")).alias("captures")))

    loads = rankings.select(F.col("university_url").alias("url"), "created_at", "scrape_batch_id").distinct()
    newest = F.broadcast(loads.agg(F.max("created_at").alias("newest")))  # a single row
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc(F.least("valid_to", "newest"), "month"), F.expr("interval 1 month"))
    valid = versions.join(newest, F.col("valid_from") <= F.col("newest")).select("url", "version", "valid_from", "valid_to", F.explode(months).alias("month"))
    loaded = valid.join(loads.withColumn("month", F.trunc("created_at", "month")), ["url", "month"]).where(
        (F.col("created_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("created_at") < F.col("valid_to"))))
    batches = loaded.groupBy("url", "version").agg(F.array_sort(F.collect_set("scrape_batch_id")).alias("batches"))
    return versions.join(batches, ["url", "version"], "left").select(
        "url", "version", "page_id", "valid_from", "valid_to", "captures", F.coalesce("batches", F.array().cast("array<string>")).alias("batches"))


def change_rate(changed: np.ndarray, times: np.ndarray, unchanged: float) -> float:
    """The most likely rate, if an interval of t days passes without a change with
    probability e^(-rate * t): there the changed intervals' weights balance the unchanged days."""
    low, high = np.log(1e-12), np.log(1e12)
    with np.errstate(over="ignore"):
        for _ in range(60):
            middle = (low + high) / 2
            if (times * changed / np.expm1(np.exp(middle) * changed)).sum() > unchanged:
                low = middle
            else:
                high = middle
    return float(np.exp((low + high) / 2))


def visits(rate: np.ndarray, price: float) -> np.ndarray:
    """Captures per day at which one more is worth ``price`` in freshness; none
    for a profile that changes so fast that even the first one isn't."""
    worth = rate * price
    low, high = np.full(len(rate), 1e-9), np.full(len(rate), 60.0)  # changes between two captures
    for _ in range(60):
        middle = (low + high) / 2
        less = -np.expm1(-middle) - middle * np.exp(-middle) < worth
        low, high = np.where(less, middle, low), np.where(less, high, middle)
    return np.where(worth < 1, rate / high, 0.0)


def recapture_plan(pages: DataFrame, budget: float | None = None) -> DataFrame:
    """How often each profile changes, and the captures per day it gets so that
    all are as fresh as possible with ``budget`` captures a day (by default one
    a month for each).

    At the best split the last capture of every profile is worth the same, its
    price. The price follows from how many profiles have which rate, a table
    whose size the rates' precision bounds, not the number of profiles.
    """
    passed = with_previous(good_captures(pages))
    step = F.exp(F.round(F.log("days") * STEPS) / STEPS)
    per_time = passed.groupBy("url", "changed", F.when(F.col("changed"), step).alias("step")).agg(
        F.sum("days").alias("days"), F.count(F.lit(1)).alias("n"))
    per_url = per_time.groupBy("url").agg(
        F.collect_list(F.when(F.col("changed"), F.struct("step", "n"))).alias("changes"),
        F.coalesce(F.sum(F.when(~F.col("changed"), F.col("days"))), F.lit(0.0)).alias("unchanged"))

    @F.pandas_udf("double")
    def rate_of(steps: pd.Series, times: pd.Series, unchanged: pd.Series) -> pd.Series:
        return pd.Series([change_rate(np.append(s, PRIOR_DAYS), np.append(n, 1.0), u + PRIOR_DAYS)
                          for s, n, u in zip(steps, times, unchanged, strict=True)], dtype="float64")

    rates = materialize(per_url.select("url", rate_of("changes.step", "changes.n", "unchanged").alias("change_rate")))
    counts = rates.groupBy(F.round(F.log("change_rate") * STEPS).alias("step")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    rate, n = np.exp(counts["step"].to_numpy(dtype=float) / STEPS), counts["n"].to_numpy(dtype=float)
    budget = n.sum() / 30 if budget is None else budget
    low, high = -60.0, float(-np.log(rate.min())) if len(rate) else 0.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if (n * visits(rate, np.exp(middle))).sum() > budget else (low, middle)
    price = float(np.exp(high))

    @F.pandas_udf("double")
    def visits_of(rates: pd.Series) -> pd.Series:
        return pd.Series(visits(rates.to_numpy(), price))

    planned = rates.withColumn("f", visits_of("change_rate") if budget > 0 else F.lit(0.0))
    spent = F.broadcast(planned.agg(F.sum("f").alias("spent")))  # a single row
    share = F.coalesce(F.try_divide(F.col("f") * F.lit(float(budget)), F.col("spent")), F.lit(0.0))
    return planned.crossJoin(spent).select("url", "change_rate", share.alias("captures_per_day"))

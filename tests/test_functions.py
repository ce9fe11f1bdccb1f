"""Column functions on hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rankwright.functions import metrics, ranking


def run(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_rank(spark):
    cases = {"1": 1, "=12": 12, "401-500": 401, "=401-500": 401, "201–250": None, "1501+": None,
             "Reporter": None, "-5": 5, "-": None, "1.0": None, "": None}
    assert run(spark, ranking.parse_rank, list(cases)) == list(cases.values())


def test_parse_score(spark):
    cases = {"98.5": 98.5, "n/a": None, "–": None, "42%": 42.0, "55.9–58.6": None, "10–20": 1020.0,
             "98,5": 985.0, "-3.5": 3.5, ".": None}
    assert run(spark, ranking.parse_score, list(cases)) == list(cases.values())


def test_absolute_url(spark):
    cases = {"/u/a": "https://b.example/u/a", "u/a": "https://b.example/u/a", "http://x/a": "http://x/a",
             "//cdn/a": "https://b.example//cdn/a", "": "", None: None}
    got = run(spark, lambda c: ranking.absolute_url(c, "https://b.example"), list(cases))
    assert got == list(cases.values())


def test_metric_key(spark):
    cases = {"World University Rankings 2025": "world_university", "Research Quality": "research_quality",
             "Arts and Humanities 2025": "arts_humanities_2025", "Arts & Humanities": "arts__humanities",
             "Pre-clinical": "pre_clinical", "A - B": "a__b", "Économie": "conomie", "Rank": "unknown", None: "unknown"}
    assert run(spark, metrics.metric_key, list(cases)) == list(cases.values())


def test_ordinal_position(spark):
    cases = {"1st": "1", "=23rd": "23", "201–250th": "250", "12": None, "1ST": None}
    assert run(spark, metrics.ordinal_position, list(cases)) == list(cases.values())


def test_classify_metric(spark):
    cases = {"96.8": "k_score=96.8", "100": "k_score=100", "101": "k_rank=101", "0": "k_rank=0",
             "5": "k_score=5", "5th": "k_rank=5", "North": "k_rank=Nor", "1.2.3": None}

    def fn(c):
        e = metrics.classify_metric(F.lit("k"), c)
        return F.when(e.isNotNull(), F.concat(e["key"], F.lit("="), e["value"]))

    assert run(spark, fn, list(cases)) == list(cases.values())


@pytest.mark.parametrize(
    "fn,cases",
    [
        (metrics.clean_rank_text, {"Rank 5th": "5", "#12": "12", "No. 3": "3", "=7TH": "=7", "Ranking 4": "ing 4", "#": None}),
        (metrics.clean_score_text, {"Score: 97.8/100": "97.8", "55.9–58.6": "55.9", "NA": None, " pending ": "pending", "": None}),
        (metrics.clean_stat_value, {"Approx. 12,400": "12,400", "~42%": "42%", "approximately 9": "imately 9", "about": None}),
        (metrics.stat_key, {"No. of FTE Students": "no_of_fte_students", "Female : Male": "female__male"}),
        (metrics.location_country, {"Port Alder, North, Freedonia": "Freedonia", "Freedonia": "Freedonia", "Port Alder,": None}),
    ],
)
def test_cleaners(spark, fn, cases):
    assert run(spark, fn, list(cases)) == list(cases.values())


def test_clip_description(spark):
    texts = ["x" * 50, "x" * 51, "x" * 500, "x" * 501]
    got = run(spark, metrics.clip_description, texts)
    assert got[0] is None and got[1] == texts[1] and got[2] == texts[2] and len(got[3]) == 503


def test_batch_stamps(spark):
    import datetime as dt

    from rankwright.functions.stamps import batch_stamp, new_batch_id, stamped_name

    t = dt.datetime(2025, 1, 31, 14, 25, 1)
    assert new_batch_id("rankings", t) == "rankings_20250131_142501"
    assert len(new_batch_id("rankings")) == 36
    assert stamped_name("rankings_{timestamp}.csv", t) == "rankings_20250131_142501.csv"
    df = spark.createDataFrame([(t,)], "t timestamp_ntz")
    assert df.select(batch_stamp("details", F.col("t"))).first()[0] == "details_20250131_142501"

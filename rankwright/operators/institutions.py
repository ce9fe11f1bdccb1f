"""Institutions across stored tables: profiles merged to one row per URL,
country figures, and names that differ by a slip."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.metrics import clean_stat_value
from ..functions.text import is_blank, ustrip
from ..schemas import STAT_COLUMNS
from ..sources.tables import materialize

UNKNOWN_NAME = "Unknown"
BAGS = ["ranking_data", "additional_info"]
#: Names of more characters are searched by their parts: a name of n characters has n * n / 2 shortened forms.
LONG_NAME = 60


def _json(c: str, kind: str) -> Column:
    return F.try_variant_get(F.try_parse_json(c), "$", kind)


def consolidated_profiles(details: DataFrame) -> DataFrame:
    """One stored profile per URL with the newest known value of every field.

    A greater id is newer. Statistics may come from different rows, and the
    JSON objects are merged key by key, so a load that missed a value hides
    nothing. Blank values never count. Of a key that an object repeats the last
    value counts; ``spark.sql.variant.allowDuplicateKeys`` is switched on for that.
    """
    details.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = details.where(F.col("university_url") != "")

    def newest(c: str, known: Column) -> Column:
        return F.max_by(c, F.when(known, F.col("id"))).alias(c)

    named = ~is_blank(F.col("university_name")) & (F.col("university_name") != UNKNOWN_NAME)
    fields = rows.groupBy("university_url").agg(
        newest("university_name", named), *[newest(c, ~is_blank(F.col(c))) for c in STAT_COLUMNS],
        newest("subjects_data", F.size(_json("subjects_data", "array<variant>")) > 0), F.count(F.lit(1)).alias("loads"))

    bags = F.array(*[F.struct(F.lit(c).alias("bag"), F.map_entries(_json(c, "map<string,variant>")).alias("entries")) for c in BAGS])
    entries = rows.select("university_url", "id", F.explode(bags).alias("b")).select(
        "university_url", "id", "b.bag", F.explode("b.entries").alias("e"))
    value = F.when(F.schema_of_variant("e.value") == "STRING", F.try_variant_get("e.value", "$", "string"))
    known = entries.select("university_url", "id", "bag", F.col("e.key").alias("key"), value.alias("value")).where(~is_blank(F.col("value")))
    merged = known.groupBy("university_url", "bag", "key").agg(F.max_by("value", "id").alias("value")).groupBy("university_url").agg(
        *[F.map_from_entries(F.collect_list(F.when(F.col("bag") == c, F.struct("key", "value")))).alias(c) for c in BAGS])

    empty = F.create_map().cast("map<string,string>")
    return fields.join(merged, "university_url", "left").select(
        "university_url", F.coalesce("university_name", F.lit(UNKNOWN_NAME)).alias("university_name"), *STAT_COLUMNS,
        F.coalesce("ranking_data", empty).alias("ranking_data"), "subjects_data",
        F.coalesce("additional_info", empty).alias("additional_info"), "loads")


def figure(c: Column) -> Column:
    """A printed figure (``approx. 12,400``, ``38%``) as a number, else null."""
    bare = F.regexp_replace(F.regexp_replace(clean_stat_value(ustrip(c)), ",", ""), "%$", "")
    return F.when(bare.rlike(r"^[0-9]+(\.[0-9]+)?$"), bare.cast("double"))


def country_student_report(profiles: DataFrame, rankings: DataFrame) -> DataFrame:
    """Students, international share and students per staff member by country.

    ``profiles`` has one row per URL; an institution's country is the newest
    one that its stored ranking rows name.
    """
    country = rankings.where((F.col("university_url") != "") & ~is_blank(F.col("country"))).groupBy("university_url").agg(
        F.max_by("country", "id").alias("country"))
    figures = profiles.select(
        "university_url", figure(F.col("student_total")).alias("students"),
        figure(F.col("international_percentage")).alias("share"), F.nullif(figure(F.col("student_staff_ratio")), F.lit(0.0)).alias("ratio"))
    known = figures.where(F.col("students").isNotNull()).join(country, "university_url")
    students = F.col("students")

    def total(x: Column, when: str) -> Column:
        return F.sum(F.when(F.col(when).isNotNull(), x))

    return known.groupBy("country").agg(
        F.count(F.lit(1)).alias("institutions"), F.sum("students").alias("students"),
        F.try_divide(total(students * F.col("share"), "share"), total(students, "share")).alias("international_pct"),
        F.try_divide(total(students, "ratio"), total(students / F.col("ratio"), "ratio")).alias("students_per_staff"))


def shortened(name: Column, most: int) -> Column:
    """Hashes of the name and of everything that deleting up to ``most`` characters leaves of it."""

    @F.pandas_udf("array<long>")
    def hashes(names: pd.Series) -> pd.Series:
        def forms(text: str) -> np.ndarray:
            found = last = {text}
            for _ in range(most):
                last = {x[:i] + x[i + 1 :] for x in last for i in range(len(x))}
                found = found | last
            return np.array([xxhash.xxh64_intdigest(x) for x in found], dtype=np.uint64).view(np.int64)

        return names.map(forms)

    return hashes(name)


def sharing_a_part(plain: DataFrame, max_distance: int) -> DataFrame:
    """Pairs of names ``(plain, n)`` that may be at most ``max_distance`` edits apart, for long names.

    Cut into ``max_distance + 1`` parts, a name keeps at least one of them
    through that many edits, moved by no more places than there were edits.
    """
    parts, slip = max_distance + 1, F.lit(max_distance)
    nth = F.explode(F.sequence(F.lit(0), F.lit(max_distance))).alias("part")

    def begin(n: Column, part: Column) -> Column:
        return F.floor(part * n / parts).cast("int")

    cut = plain.select("plain", "n", nth).select(
        F.col("plain").alias("b"), "n", "part",
        F.substring("plain", begin(F.col("n"), F.col("part")) + 1, begin(F.col("n"), F.col("part") + 1) - begin(F.col("n"), F.col("part"))).alias("piece"))
    # The longer name, or either of two equally long ones, looks for the parts of the other.
    asked = plain.select("plain", F.col("n").alias("own"), F.explode(F.sequence(F.greatest(F.col("n") - slip, F.lit(0)), "n")).alias("n"))
    asked = asked.select("*", nth)
    at, until = begin(F.col("n"), F.col("part")), begin(F.col("n"), F.col("part") + 1)
    starts = F.sequence(F.greatest(at - slip, F.lit(0)), F.greatest(F.least(at + slip, F.col("own") - (until - at)), F.greatest(at - slip, F.lit(0))))
    asked = asked.select(F.col("plain").alias("a"), "n", "part", (until - at).alias("size"), F.explode(starts).alias("start")).select(
        "a", "n", "part", F.substring("a", F.col("start") + 1, F.col("size")).alias("piece")).distinct()
    return asked.join(cut, ["n", "part", "piece"]).where((F.col("a") != F.col("b")) & ((F.length("a") > F.col("n")) | (F.col("a") < F.col("b")))).select("a", "b")


def sharing_a_form(plain: DataFrame, max_distance: int) -> DataFrame:
    """Pairs of names ``(plain, n)`` that may be at most ``max_distance`` edits apart, for short names.

    Two such names have a form in common after at most that many deletions
    from each. Words that very many names share, like "University", bring no
    names together.
    """
    numbered = materialize(plain.select("plain", F.monotonically_increasing_id().alias("id")))
    cut = numbered.select("id", F.explode(shortened(F.col("plain"), max_distance)).alias("form"))
    met = cut.toDF("one", "form").join(cut.toDF("other", "form").hint("merge"), "form").where("one < other").select("one", "other").distinct()
    return met.join(numbered.toDF("a", "one"), "one").join(numbered.toDF("b", "other"), "other").select("a", "b")


def similar_institutions(rankings: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of stored names that at most ``max_distance`` edits turn into one
    another; case and outer white space don't matter.

    The distance is measured for names that have a shortened form in common or,
    since long names have too many of those, a part.
    """
    names = rankings.select(F.col("university_name").alias("name")).where("name is not null").distinct()
    names = names.withColumn("plain", F.lower(ustrip(F.col("name"))))
    plain = materialize(names.select("plain", F.length("plain").alias("n")).distinct())
    # Two names of which one is too long for the first search are both long enough for the second.
    met = sharing_a_form(plain.where(F.col("n") <= LONG_NAME + max_distance), max_distance).union(
        sharing_a_part(plain.where(F.col("n") > LONG_NAME), max_distance))
    near = met.distinct().withColumn("distance", F.levenshtein("a", "b", max_distance)).where("distance >= 0")
    near = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance").distinct()
    same = plain.select(F.col("plain").alias("a"), F.col("plain").alias("b"), F.lit(0).alias("distance"))
    one, other = names.toDF("one", "a"), names.toDF("other", "b")
    pairs = near.union(same).join(one, "a").join(other, "b").where((F.col("a") != F.col("b")) | (F.col("one") < F.col("other")))
    return pairs.select(F.least("one", "other").alias("name_a"), F.greatest("one", "other").alias("name_b"), "distance")

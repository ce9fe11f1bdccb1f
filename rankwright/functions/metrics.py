"""Profile-page value cleaners: metric keys, ordinals and free-text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import let, ustrip

# Words removed from a metric label before it becomes a key (whole words only).
KEY_STOP_WORDS = r"(?U)\b(ranking|rankings|rank|score|position|the|and|in|of|for|year|#|-|–)\b"

# A plain number such as 96.8: filed as a score when in (0, 100].
NUM = r"^[0-9.]+$"
# First ordinal in a line; the suffix must be lower case.
ORDINAL = r"([0-9]+)(?:st|nd|rd|th)"


def metric_key(label: Column) -> Column:
    """Label to a snake-case key without stop words; ``world_university`` for
    the yearly headline ranking; ``unknown`` when nothing is left."""

    def from_spaced(spaced: Column) -> Column:
        headline = spaced.contains("world") & spaced.contains("university") & spaced.rlike(r"(?U)\b20[0-9]{2}\b")
        collapsed = ustrip(F.regexp_replace(spaced, r"(?U)\s+", " "))
        key = F.regexp_replace(F.replace(collapsed, F.lit(" "), F.lit("_")), r"[^a-z0-9_]", "")
        return F.when(headline, F.lit("world_university")).otherwise(
            let(key, lambda k: F.when(k == "", F.lit("unknown")).otherwise(k)))

    return F.when(label.isNull() | (label == ""), F.lit("unknown")).otherwise(
        let(F.regexp_replace(F.lower(label), KEY_STOP_WORDS, " "), from_spaced))


def ordinal_position(line: Column) -> Column:
    """Digits of the first ordinal (``1st``, ``250th``) in a line, else null."""
    d = F.regexp_extract(line, ORDINAL, 1)
    return F.when(d != "", d)


def classify_metric(key: Column, value: Column) -> Column:
    """``struct(key, value)``: a plain number in (0, 100] is ``{key}_score``,
    anything else ``{key}_rank`` with a trailing ordinal suffix removed.
    A value like ``1.2.3`` that looks numeric but is no number gives null."""
    num = value.try_cast("double")
    is_num = value.rlike(NUM)
    score = is_num & (num > 0) & (num <= 100)
    rank_value = F.regexp_replace(value, r"(st|nd|rd|th)$", "")
    return (
        F.when(is_num & num.isNull(), F.lit(None))
        .when(score, F.struct(F.concat(key, F.lit("_score")).alias("key"), value.alias("value")))
        .otherwise(F.struct(F.concat(key, F.lit("_rank")).alias("key"), rank_value.alias("value")))
    )


def clean_rank_text(c: Column) -> Column:
    """Drop a leading rank/position/#/no./no word and a trailing ordinal suffix,
    ignoring case; blank gives null."""
    a = F.regexp_replace(c, r"(?i)^(rank|position|#|no\.?)\s*", "")
    b = ustrip(F.regexp_replace(a, r"(?i)(st|nd|rd|th)$", ""))
    return F.when(c.isNotNull() & (c != "") & (b != ""), b)


def clean_score_text(c: Column) -> Column:
    """Placeholders give null; else the first number as text; else the stripped text."""
    first = F.regexp_extract(c, r"([0-9]+\.?[0-9]*)", 1)
    return (
        F.when(c.isNull() | (c == "") | F.lower(c).isin("n/a", "na", "-", "–"), F.lit(None))
        .when(first != "", first)
        .otherwise(ustrip(c))
    )


def clean_stat_value(c: Column) -> Column:
    """Drop a leading approx./about/around/~ ignoring case; blank gives null."""
    a = ustrip(F.regexp_replace(c, r"(?i)^(approx\.?|about|around|~)\s*", ""))
    return F.when(c.isNotNull() & (c != "") & (a != ""), a)


def stat_key(label: Column) -> Column:
    """Statistic label to a key: keep ASCII letters, digits and white space,
    lower-case, each space to ``_``."""
    kept = F.regexp_replace(F.lower(label), r"(?U)[^a-zA-Z0-9\s]", "")
    return F.replace(kept, F.lit(" "), F.lit("_"))


def clip_description(c: Column, keep: int = 500, minimum: int = 50) -> Column:
    """At most ``minimum`` characters gives null; over ``keep`` is cut and ``...`` added."""
    n = F.length(c)
    return (
        F.when(c.isNull() | (n <= minimum), F.lit(None))
        .when(n > keep, F.concat(F.substring(c, 1, keep), F.lit("...")))
        .otherwise(c)
    )


def location_country(c: Column) -> Column:
    """Stripped text after the last comma (the whole text when there is none);
    blank gives null."""
    s = ustrip(F.substring_index(c, ",", -1))
    return F.when(s != "", s)

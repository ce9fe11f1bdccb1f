"""URL filters that change over time.

Block and allow lists are edited: an entry states what holds for a domain or a
page from some moment on. Entries become validity intervals, and an as-of join
judges every capture by the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What an entry can state; ``remove`` ends the entry before it.
ACTIONS = ("allow", "block", "remove")


def address(url: str) -> Column:
    """The URL without scheme, user, port, query and fragment, its host in lower case."""
    bare = F.regexp_replace(F.trim(F.col(url)), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    bare = F.regexp_replace(bare, r"[?#].*$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^[^/]*", 0), r"^.*@|:\d*$|\.$", ""))
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, r"/.*$", 0), "/+$", ""))


def targets(place: str) -> Column:
    """Entries that can name an address, the most specific first: the page
    itself, its host, then each parent domain."""
    labels = F.split(F.regexp_extract(place, "^[^/]*", 0), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.array_distinct(F.concat(F.array(F.col(place)), domains))


def intervals(entries: DataFrame) -> DataFrame:
    """``(target, action, since, until)`` from entries ``(target, action, since)``.

    An entry holds until the next one for its target; the last has no end. Of
    several at the same moment the last by name holds (remove, block, allow).
    Entries are followed up month by month, so a target with a very long
    history is not gathered in one place.
    """
    month = F.trunc("since", "month")
    one = (
        entries.where(F.col("target").isNotNull() & F.col("since").isNotNull() & F.col("action").isin(*ACTIONS))
        .select(F.col("target"), F.col("since").cast("timestamp").alias("since"), "action")
        .groupBy("target", "since").agg(F.max("action").alias("action")).withColumn("month", month)
    )
    inner = Window.partitionBy("target", "month").orderBy("since")
    months = one.groupBy("target", "month").agg(F.min("since").alias("first"))
    months = months.select("target", "month", F.lead("first").over(Window.partitionBy("target").orderBy("month")).alias("next"))
    return (
        one.withColumn("later", F.lead("since").over(inner)).join(months, ["target", "month"])
        .select("target", "action", "since", F.coalesce("later", "next").alias("until")).where("action != 'remove'")
    )


def judge_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url",
                   fetched: str = "fetched_at") -> DataFrame:
    """Per capture: key, URL, fetch time, ``allowed``, and the ``target`` and
    ``action`` of the entry that decided (null if none was active).

    The most specific active entry decides: page, host, then parent domains.
    Without one a capture is allowed, as are captures with a null URL or fetch
    time. Equal rows count as one capture.
    """
    shots = captures.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(fetched).alias("fetched"))
    last = F.broadcast(shots.agg(F.max(F.col("fetched").cast("timestamp")).alias("last")))  # a single row
    month = F.trunc("since", "month")
    active = (
        intervals(entries).join(last, F.col("since") <= F.col("last"))
        .withColumn("month", F.explode(F.sequence(month, F.trunc(F.least("until", "last"), "month"), F.expr("interval 1 month"))))
        .select("target", "action", "since", "until", "month")
    )
    asked = (
        shots.withColumn("place", address("url"))
        .select("key", "url", "fetched", F.posexplode_outer(targets("place")).alias("rank", "target"))
        .withColumns({"at": F.col("fetched").cast("timestamp"), "month": F.trunc("fetched", "month")})
    )
    found = asked.alias("a").join(active.alias("e"), (
        (F.col("a.target") == F.col("e.target")) & (F.col("a.month") == F.col("e.month"))
        & (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))), "left")
    decided = F.min(F.when(F.col("action").isNotNull(), F.struct("rank", F.col("e.target").alias("target"), "action")))
    return found.groupBy("key", "url", "fetched").agg(decided.alias("entry")).select(
        F.col("key").alias(key), F.col("url").alias(url), F.col("fetched").alias(fetched),
        F.coalesce(F.col("entry.action") != "block", F.lit(True)).alias("allowed"), "entry.target", "entry.action")

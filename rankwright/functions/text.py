"""Text helpers shared by every job, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end; Spark's trim only removes ASCII spaces.
_ENDS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def ustrip(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode included."""
    return F.regexp_replace(c, _ENDS, "")


def is_blank(c: Column) -> Column:
    """True for null or all-white-space text."""
    return c.isNull() | (ustrip(c) == "")


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, which is evaluated once.

    Inside higher-order functions Spark does not share repeated
    subexpressions, so a value used several times by ``body`` would be
    recomputed each time; binding it as a lambda variable avoids that.
    """
    return F.get(F.transform(F.array(value), body), 0)


def last_wins_map(entries: Column) -> Column:
    """Build a map from an array of ``struct(key, value)``; a later entry
    overwrites the value of an earlier one with the same key, which keeps its
    first position (dictionary semantics). The input array is evaluated once:
    it is the argument of one ``aggregate``, never re-read inside a lambda."""
    t = "array<struct<key:string,value:string>>"

    def step(acc, e):
        seen = F.exists(acc, lambda x: x["key"] == e["key"])
        replaced = F.transform(acc, lambda x: F.when(x["key"] == e["key"], e).otherwise(x))
        return F.when(e["key"].isNull(), acc).when(seen, replaced).otherwise(F.concat(acc, F.array(e)))

    kept = F.aggregate(F.coalesce(entries.cast(t), F.array().cast(t)), F.array().cast(t), step)
    return F.map_from_entries(kept)

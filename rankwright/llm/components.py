"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import shuffled, store


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component
    is named by its least node.

    Each round a node takes the least name among its neighbours, then the name
    that its name's own node has, so chains shorten by doubling. Every round is
    written to the shared work folder: a lost executor repeats one round at
    most. Nodes without links, and links to themselves or to null, are absent.
    """
    links = store(
        links.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    both = links.union(links.select("b", "a"))
    names = store(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")),
                  "components")
    while True:
        near = (
            both.join(shuffled(names), F.col("a") == F.col("node"))
            .groupBy(F.col("b").alias("node")).agg(F.min("component").alias("near"))
        )
        lower = names.join(shuffled(near), "node").select("node", F.col("component").alias("was"), F.least("component", "near").alias("name"))
        lower = store(lower, "components")
        own = lower.select(F.col("node").alias("name"), F.col("name").alias("next"))
        after = store(lower.join(shuffled(own), "name").select("node", F.least("name", "next").alias("component"),
                                                    (F.least("name", "next") != F.col("was")).alias("moved")), "components")
        names = after.select("node", "component")
        if not after.where("moved").limit(1).count():
            return names

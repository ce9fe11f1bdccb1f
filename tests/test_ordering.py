"""Positions within groups stay exact when the input is spread over many
partitions and one group holds most rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rankwright.operators.ordering import with_position


def test_positions_with_hot_group_over_many_partitions(spark):
    rnd = random.Random(5)
    # Made-up rows: group "hot" holds most of them; order keys repeat across groups.
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randrange(40)}", rnd.randrange(1000), i) for i in range(6000)]
    df = spark.createDataFrame(rows, "grp string, k int, uid int").repartition(13)
    got = {r.uid: r.pos for r in with_position(df, ["grp"], ["k", "uid"], "pos").collect()}
    want = {}
    by_group = {}
    for g, k, uid in rows:
        by_group.setdefault(g, []).append((k, uid))
    for members in by_group.values():
        for n, (_, uid) in enumerate(sorted(members), start=1):
            want[uid] = n
    assert got == want


def test_positions_without_groups(spark):
    df = spark.range(0, 5000).withColumn("k", F.col("id") % 97).repartition(9)
    got = sorted((r.k, r.id, r.n) for r in with_position(df, [], ["k", "id"], "n").collect())
    assert [n for _, _, n in got] == list(range(1, 5001))

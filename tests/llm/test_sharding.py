"""Shards: which one a record falls into, and what the written files hold."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rankwright.llm import sharding


def test_more_shards_take_rows_only_into_the_new_one(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    rows = keys.select(*[sharding.shard_of(F.col("key"), [1] * n).alias(f"s{n}") for n in (7, 8)]).collect()
    sizes = Counter(r.s7 for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) < 1.1 * 20_000 / 7
    moved = [r for r in rows if r.s7 != r.s8]
    assert {r.s8 for r in moved} == {7} and abs(len(moved) - 20_000 / 8) < 300


def test_shards_take_part_by_weight(spark):
    rows = spark.range(20_000).select(sharding.shard_of(F.col("id").cast("string"), [1, 0, 3]).alias("s")).groupBy("s").count().collect()
    assert {r.s for r in rows} == {0, 2}
    assert abs({r.s: r["count"] for r in rows}[2] - 15_000) < 300
    with pytest.raises(ValueError):
        sharding.shard_of(F.lit("a"), [0, 0])


def test_written_shards_hold_every_row_in_gapless_slots(spark, tmp_path):
    # Made-up rows: a repeated key, a text that a third of the rows share, nulls, a long text, clashing names.
    rows = [(i, f"text {i}") for i in range(200)] + [(i, "shared") for i in range(200, 300)]
    rows += [(5, "text 5"), (5, "other"), (None, "no key"), (None, "no key either"), (300, None), (301, ""), (302, "long " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'mine' as shard", "'x' as slot_name", "1 as part")
    sharding.write_shards(docs.repartition(5), str(tmp_path / "shards"), [1] * 4)
    got = sharding.read_shards(spark, str(tmp_path / "shards"), docs.schema).collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=repr) == sorted(rows, key=repr)
    for shard in range(4):
        slots = sorted((r.slot, r.text) for r in got if r.shard == shard)
        assert [s for s, _ in slots] == list(range(len(slots)))
        shared = [s for s, text in slots if text == "shared"]
        assert shared == list(range(shared[0], shared[0] + len(shared)))
    assert len({r.shard for r in got if r.doc_id == 5}) == 1


def test_no_rows_give_no_shards(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    sharding.write_shards(docs, str(tmp_path / "none"), [1] * 4)
    assert sharding.read_shards(spark, str(tmp_path / "none"), docs.schema).collect() == []

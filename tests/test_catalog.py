"""Catalog tables and key indexes. All rows are made up for the tests."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import types as T

from rankwright.sources import catalog, sinks
from rankwright.sources.tables import fresh_path

LAYOUT = T.StructType().add("id", "long").add("name", "string").add("scrape_batch_id", "string")


@pytest.fixture()
def table(spark):
    name = f"t_{uuid.uuid4().hex}"
    yield name, fresh_path(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def load(spark, table, rows, mode="append"):
    name, path = table
    df = spark.createDataFrame(rows, "scrape_batch_id string, id long, name string, extra int")
    return catalog.load_table(df, name, LAYOUT, mode, path=path)


def stored(spark, table):
    return sorted(tuple(r) for r in spark.table(table[0]).collect())


def test_append_creates_the_table_and_replaces_a_retried_batch(spark, table):
    assert load(spark, table, [("a", 1, "x", 0), ("a", 2, None, 0)]) == 2
    assert load(spark, table, [("b", 3, "y", 0)]) == 1
    assert load(spark, table, [("a", 1, "x", 0)]) == 1
    assert stored(spark, table) == [(1, "x", "a"), (3, "y", "b")]


def test_replace_keeps_the_definition_only(spark, table):
    load(spark, table, [("a", 1, "x", 0)], "replace")
    before = spark.table(table[0]).schema
    load(spark, table, [("b", 2, "y", 0)], "replace")
    assert stored(spark, table) == [(2, "y", "b")]
    assert spark.table(table[0]).schema == before
    assert load(spark, table, [], "replace") == 0
    assert stored(spark, table) == []


def test_fail_refuses_an_existing_table(spark, table):
    assert load(spark, table, [("a", 1, "x", 0)], "fail") == 1
    with pytest.raises(FileExistsError):
        load(spark, table, [("b", 2, "y", 0)], "fail")
    assert stored(spark, table) == [(1, "x", "a")]
    with pytest.raises(ValueError):
        load(spark, table, [], "other")


def test_key_index_is_not_shuffled(spark, table):
    name, path = table
    catalog.add_keys(spark.createDataFrame([("u1",), ("u2",), ("u2",), (None,)], "url string"), name, "url", 4, path)
    catalog.add_keys(spark.createDataFrame([("u3",), ("u1",)], "url string"), name, "url")
    rows = spark.createDataFrame([("u1", 1), ("u3", 2), ("u4", 3), ("u4", 4), (None, 5)], "url string, n int")
    new = catalog.without_known_keys(rows, name, "url")
    assert sorted(r["n"] for r in new.collect()) == [3, 4, 5]
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = catalog.without_known_keys(rows, name, "url")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert plan.count("Exchange hashpartitioning") == 1  # the new rows
    assert "Bucketed: true" in plan


@pytest.mark.parametrize("n", [0, 1, 5])
def test_rows_are_counted_while_written(spark, n):
    rows, written = sinks.counted(spark.range(n))
    rows.write.parquet(fresh_path(spark, "counted"))
    assert written() == n


def test_no_rows_at_all_are_counted(spark):
    rows, written = sinks.counted(spark.createDataFrame([], "a int").where("a > 1"))
    rows.write.parquet(fresh_path(spark, "counted"))
    assert written() == 0


def test_export_names_carry_the_time_and_rows_a_number(spark):
    rows = sinks.numbered(spark.createDataFrame([("b",), ("a",), (None,)], "name string"), ["name"])
    assert sorted(tuple(r) for r in rows.where("name is not null").collect()) == [(1, "a"), (2, "b")]
    target = sinks.Sink("rows", "csv", path=fresh_path(spark, "export") + "/rows_{timestamp}")
    status = sinks.export_fanout(rows, [target], dt.datetime(2025, 3, 4, 5, 6, 7)).first()
    assert status["status"] == "ok" and status["path"].endswith("/rows_20250304_050607")
    assert sinks.read_csv_export(spark, status["path"], rows.columns).count() == 3

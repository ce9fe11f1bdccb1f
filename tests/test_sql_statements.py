"""Each job that has a SQL statement of its result agrees with DuckDB,
on the regular tables and on the copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from rankwright import entrypoints, oracles

from .compare import duck, norm, rows_of, same_rows

NAMES = sorted(oracles.all_sql())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    df = getattr(entrypoints, name)(spark, root)
    cols, expected = duck(root, oracles.sql(name))
    assert df.columns == cols
    got = rows_of(df)
    want = [tuple(norm(x) for x in r) for r in expected]
    assert len(got) == len(want)
    assert same_rows(got, want)


# Jobs whose answer depends on row order within a group or on one row per
# key: checked again on the larger tables, which arrive in several partitions.
ORDER_SENSITIVE = ["batch_diff", "capture_changes", "chunk_assign", "chunk_success_gate", "latest_rankings",
                   "rank_sequence_check", "rankings_summary"]


@pytest.mark.parametrize("name", ORDER_SENSITIVE)
def test_matches_sql_on_larger_tables(spark, sf01, name):
    df = getattr(entrypoints, name)(spark, sf01)
    cols, expected = duck(sf01, oracles.sql(name))
    assert df.columns == cols
    got = rows_of(df)
    want = [tuple(norm(x) for x in r) for r in expected]
    assert len(got) == len(want)
    assert same_rows(got, want)

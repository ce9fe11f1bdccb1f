"""Approximate aggregates stay within their stated error of the exact answer."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rankwright import entrypoints


def _rows(root):
    return pq.read_table(os.path.join(root, "stored_rankings.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_distinct_institutions_per_country(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = defaultdict(set)
    for r in _rows(root):
        if r["country"] and r["university_url"]:
            exact[r["country"]].add(r["university_url"])
    got = {r.country: r.approx_institutions for r in entrypoints.approx_distinct_institutions(spark, root).collect()}
    assert set(got) == set(exact)
    for country, urls in exact.items():
        c = len(urls)
        if c < 100:
            assert got[country] == c
        else:
            assert abs(got[country] - c) <= 0.05 * c


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_score_quartiles_per_batch(spark, request, folder):
    root = request.getfixturevalue(folder)
    values = defaultdict(list)
    for r in _rows(root):
        if r["overall_score"] is not None:
            values[r["scrape_batch_id"]].append(r["overall_score"])
    got = {r.scrape_batch_id: r for r in entrypoints.approx_score_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for batch, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[batch]
        assert row.n == n
        for q, v in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
            lo, hi = q * n - 0.01 * n - 1, q * n + 0.01 * n + 1
            ranks = [i + 1 for i, x in enumerate(vs) if Decimal(x) == Decimal(v)]
            assert any(lo <= k <= hi for k in ranks), (batch, q, v)

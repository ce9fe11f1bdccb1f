"""Run-log rows agree with a plain Python statement of the rules."""

from __future__ import annotations

import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from rankwright import entrypoints


def _rate(ok, total):
    if not total:
        return Decimal("0.00")
    return (Decimal(ok) * 100 / Decimal(total)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _config(text):
    obj = json.loads(text)
    return {k: v for k, v in obj.items() if k.lower() != "password"} if isinstance(obj, dict) else obj


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_run_log_rows(spark, request, folder):
    root = request.getfixturevalue(folder)
    logs = pq.read_table(os.path.join(root, "scrape_logs.parquet")).to_pylist()
    got = {r.id: r for r in entrypoints.run_log_append(spark, root).collect()}
    assert len(got) == len(logs)
    for row in logs:
        out = got[row["id"]]
        assert out.success_rate == _rate(row["successful_scrapes"], row["total_urls"])
        assert out.error_details == (row["error_details"] if row["error_details"] is not None else "{}")
        assert json.loads(out.config_used) == _config(row["config_used"])
        assert "password" not in {k.lower() for k in json.loads(out.config_used)}
        assert (out.batch_id, out.scrape_type, out.total_urls) == (row["batch_id"], row["scrape_type"], row["total_urls"])

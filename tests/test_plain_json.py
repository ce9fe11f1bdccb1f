"""The snapshot reader agrees with a plain json-module reading of every file."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from rankwright import entrypoints

from . import plain_json


def _n(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_snapshot_scan_matches_plain_reading(spark, request, folder):
    root = request.getfixturevalue(folder)
    files = pq.read_table(os.path.join(root, "snapshot_files.parquet")).to_pylist()
    want = [tuple(_n(x) for x in r) for f in files for r in plain_json.scan(f["path"], f["content"])]
    got = [tuple(_n(x) for x in r[:-1]) + ("E" if r[-1] is not None else None,)
           for r in entrypoints.json_records_scan(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
